"""Text scoring with a Kneser-Ney trigram model stored as sharded Elias-Fano tries.

The model counts every trigram and grows with the corpus, so no task loads all of it. Trigrams are sharded by context.
Training shuffles each text chunk's partial counts to the shards, aggregates cross-shard statistics, and writes one trie
per shard to the shared folder. Scoring shuffles trigrams the same way; tasks memory-map only the trie they need, and
the lookup results are grouped by source partition and summed per document.

Frequent words have global ids. Rare words are shuffled as 64-bit hashes and get local ids within each trie. A text's
log probability is its unigram log probability plus each context's gain (log probability ratio) over the unigram model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    log10,
    pmod,
    posexplode_outer,
    rint,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from creaseline.llm.arrays import (
    binary_array,
    group_offsets,
    chunk_slices,
    list_array,
    group_indices,
    concat_ranges,
    raw_bytes,
    find_runs,
    splitmix64,
)
from creaseline.llm.frames import join_results, shuffle_cleanup, staged, sanitize_text
from creaseline.llm.ngram_trie import (
    MAX_SPECTRUM_COUNT,
    TRIGRAM,
    CorpusStatistics,
    bigram_keys,
    continuation_counts,
    estimate_kneser_ney,
    estimate_spread_bigrams,
    log_probability_ratios,
    read_trie,
    spectrum_discounts,
    frequency_spectrum,
    trigram_keys,
    trigram_ranks,
    trigram_words,
    write_trie,
)
from creaseline.llm.vocabulary import (
    END_ID,
    Vocabulary,
    build_vocabulary,
    count_words,
    compute_signed_hashes,
    tokenize,
)
from creaseline.sources import files, versions
from creaseline.sources.scratch import create_scratch_folder, short_lived_scratch
from creaseline.sources.tables import read_table, write_table

# Logarithms are summed as fixed-point integers of this unit, so results do not depend on summation order.
_LOG_UNIT = 2.0**-32
# Number of scoring passes. Each pass frees its trigram shuffle data before the next one starts.
_SCORING_PARTS = 2
_SETTINGS_FILE = "settings.json"
_FORMAT_VERSION = 3
# Row types in the per-shard trigram statistics.
_BIGRAM_SPECTRUM, _TRIGRAM_SPECTRUM, _SPREAD_BIGRAM, _RARE_WORD = range(4)


@dataclass(frozen=True)
class ShardMap:
    """Maps each context to the shard whose trie stores it.

    Contexts are range-partitioned by middle word id, with about `shard_tokens` tokens per shard. A frequent word is
    salted by the preceding word. If its salt buckets span several shards, it is a "spread" word: its bigrams are then
    salted by their last word and stored in a separate range of bigram shards. A rare-word class is salted by the middle
    word itself, so rare words are never spread.
    """

    vocabulary: Vocabulary
    shard_tokens: int
    folder: str

    def path(self, shard: int) -> str:
        """Return the path of a shard's trie file."""
        return f"{self.folder}/trie-{shard:08d}.arrow"

    @cached_property
    def context_shards(self) -> int:
        """The number of context shards, which is also the id of the first bigram shard."""
        return int(self.vocabulary.counts.sum()) // self.shard_tokens + 1

    @cached_property
    def spread(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted ids of words that span multiple shards, with each word's first and last context shard."""
        counts = self.vocabulary.counts[: self.vocabulary.first_rare_id]
        offsets = group_offsets(counts)[:-1]
        num_salts = self._parts(counts)
        first_shards = offsets // self.shard_tokens
        last_shards = (
            offsets + (num_salts - 1) * (counts // num_salts)
        ) // self.shard_tokens
        word_ids = np.flatnonzero(first_shards < last_shards)
        return word_ids, first_shards[word_ids], last_shards[word_ids]

    def bigram_shards(self, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the shard of each spread-word bigram. Rare last words are passed as hashes."""
        return self.context_shards + self._shards(middle, last)

    def _parts(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(-(-counts // (self.shard_tokens // 8 + 1)), 1)

    def _shards(self, middle: np.ndarray, salt_keys: np.ndarray) -> np.ndarray:
        counts = self.vocabulary.counts
        offsets = group_offsets(counts)[middle]
        num_salts = self._parts(counts[middle])
        skewed_indices = np.flatnonzero(num_salts > 1)
        salts = (
            splitmix64(salt_keys[skewed_indices]).view(np.int64)
            % num_salts[skewed_indices]
        )
        offsets[skewed_indices] += salts * (
            counts[middle[skewed_indices]] // num_salts[skewed_indices]
        )
        return offsets // self.shard_tokens

    def deal(
        self, texts: pa.Array, *, with_bigrams: bool = False
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Partition trigrams by shard, yielding (shard id, keys in text order, rare-word hashes, text indices).

        The keys encode every rare word as `first_rare_id`, and the hashes identify those words in order.
        `with_bigrams` also routes spread-word bigrams to their shards, as keys whose first word is the end token.
        """
        tokens = tokenize(texts)
        rare_id = self.vocabulary.first_rare_id
        hashes = compute_signed_hashes(tokens.vocabulary)
        classes = self.vocabulary.ids_of(hashes)
        ids = np.minimum(classes, rare_id)
        word_keys = np.where(classes < rare_id, classes, hashes)
        # Each text's end token also serves as the start token of the next text.
        last = tokens.codes
        middle = np.roll(tokens.codes, 1)
        end_code = tokens.codes[-1]
        first = np.where(middle == end_code, end_code, np.roll(middle, 1))

        codes = trigram_keys(first, middle, last)
        text_indices = group_indices(tokens.sizes)
        shards = self._shards(
            classes[middle], word_keys[np.where(ids[middle] == rare_id, middle, first)]
        )
        if with_bigrams:
            indices = np.flatnonzero(np.isin(ids, self.spread[0])[middle])
            shards = np.append(
                shards,
                self.bigram_shards(ids[middle[indices]], word_keys[last[indices]]),
            )
            codes = np.append(
                codes, trigram_keys(end_code, middle[indices], last[indices])
            )
            text_indices = np.append(text_indices, text_indices[indices])

        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max())), kind="stable"
        )
        for start, size in zip(*find_runs(shards[order]), strict=True):
            indices = order[start : start + size]
            word_codes = codes.take(indices).view("<i4")
            word_ids = ids[word_codes]
            yield int(shards[indices[0]]), word_ids.view(TRIGRAM), hashes[
                word_codes[word_ids == rare_id]
            ], text_indices[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with `word_counts` for all tokens and a table of the `shards` that have a trie."""

    word_counts: DataFrame
    shard_map: ShardMap
    shards: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the latest published model version from `folder`."""
        version_path = versions.find_latest_published_version(spark, folder)
        if version_path is None:
            raise FileNotFoundError(f"{folder} holds no language model")
        settings = json.loads(
            files.read_text(spark, files.join(version_path, _SETTINGS_FILE))
        )
        if settings.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"the language model in {folder} has another format; fit it again"
            )
        word_counts, shards = (
            read_table(spark, version_path, name) for name in ("word_counts", "shards")
        )
        vocabulary = build_vocabulary(
            word_counts, settings["max_words"], settings["rare_classes"]
        )
        return cls(
            word_counts,
            ShardMap(vocabulary, settings["shard_tokens"], version_path),
            shards,
        )

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return int(self.shard_map.vocabulary.counts.sum())


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    max_words: int = 2**20,
    rare_classes: int = 2**16,
    shard_tokens: int = 2**21,
    text_column: str = "text",
) -> LanguageModel:
    """Count all tokens and trigrams in the corpus and publish the model to `folder`, an absolute path or a URI.

    If `folder` is omitted, the model is written to scratch space and lasts for the session.
    Every task holds the `max_words` most frequent words; the rest are routed to shards via `rare_classes` classes.
    Like `shard_tokens`, these settings only control partitioning and do not affect scores beyond quantisation.
    Null texts are treated as empty and count as one end token. Duplicate rows are each counted. Empty input produces
    a model for which every token is out of vocabulary.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    spark = docs.sparkSession
    version_path = versions.generate_version_path(
        spark, folder or create_scratch_folder(spark)
    )
    with shuffle_cleanup(spark):
        word_counts = write_table(count_words(texts), version_path, "word_counts")
    vocabulary = build_vocabulary(word_counts, max_words, rare_classes)
    shard_map = ShardMap(vocabulary, shard_tokens, version_path)
    with short_lived_scratch(spark), shuffle_cleanup(spark):
        counts_folder = create_scratch_folder(spark)
        shard_stats_df = staged(_count_trigrams(texts, shard_map, counts_folder))
        shards = write_table(
            _build_tries(shard_stats_df, word_counts, shard_map, counts_folder),
            version_path,
            "shards",
        )
    settings = {
        "format": _FORMAT_VERSION,
        "max_words": max_words,
        "rare_classes": rare_classes,
        "shard_tokens": shard_tokens,
    }
    files.write_text(
        spark, files.join(version_path, _SETTINGS_FILE), json.dumps(settings)
    )
    versions.publish(spark, version_path)
    return LanguageModel(word_counts, shard_map, shards)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens`, `n_known` and two log10 probabilities: `base_score` (add-one unigram) and `score` (trigram).

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null text is treated as empty
    and has only that token. Texts are never truncated. Identical texts get identical scores regardless of their ids,
    which may be null or duplicated. Empty input produces an empty result.
    """
    join_key = xxhash64(id_column, text_column)
    texts = docs.select(join_key.alias("key"), sanitize_text(text_column).alias("text"))
    part_dfs = (
        texts.filter(pmod("key", lit(_SCORING_PARTS)) == part)
        for part in range(_SCORING_PARTS)
    )
    gain_dfs = (staged(_context_gains(part_df, model)) for part_df in part_dfs)
    sums_df = staged(_unigram_sums(texts, model)).join(
        reduce(DataFrame.union, gain_dfs), "key", "left"
    )
    log_normaliser = math.log10(model.shard_map.vocabulary.normaliser)

    def build_score_columns(result: Column) -> dict[str, Column]:
        def average_per_row(name: str) -> Column:
            return call_function("div", coalesce(result[name], lit(0)), result["rows"])

        base_score = (
            average_per_row("log_counts") * _LOG_UNIT
            - average_per_row("tokens") * log_normaliser
        )
        score = base_score + average_per_row("gain") * _LOG_UNIT
        return {
            "n_tokens": average_per_row("tokens"),
            "n_known": average_per_row("known"),
            "base_score": base_score,
            "score": score,
        }

    return join_results(docs, join_key, sums_df, build_score_columns)


def _count_trigrams(
    texts: DataFrame, shard_map: ShardMap, counts_folder: str
) -> DataFrame:
    """Write each shard's trigram counts to `counts_folder` and return the statistics to aggregate across shards.

    In frequency spectrum rows, `count` is the number of n-grams that occur `last` times. In spread-word bigram rows,
    `count` is the shard-local continuation count and `home` is the bigram's shard. Rare-word rows list a `last` word
    for each `home` shard that needs its count.
    """
    rare_id = shard_map.vocabulary.first_rare_id

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_chunk in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        ):
            counts_by_shard = {
                shard: _merge_trigram_counts(
                    keys, hashes, np.ones(len(keys), np.int64), rare_id
                )
                for shard, keys, hashes, _ in shard_map.deal(text_chunk)
            }
            yield pa.record_batch(
                {
                    "shard": list(counts_by_shard),
                    "trigrams": [
                        _serialize_trigrams(*partial)
                        for partial in counts_by_shard.values()
                    ],
                }
            )

    def merge_shard_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, so release the memory Arrow still holds from tokenization.
        pa.default_memory_pool().release_unused()
        shard = key[0].as_py()
        keys = np.zeros(0, TRIGRAM)
        hashes = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        for payloads in (
            batch["trigrams"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["trigrams"], 2**24)
        ):
            keys, hashes, counts = map(
                np.append, (keys, hashes, counts), _deserialize_trigrams(payloads)
            )
            keys, hashes, counts = _merge_trigram_counts(keys, hashes, counts, rare_id)
        rare_hashes = _assign_rare_word_ids(keys, hashes, rare_id)
        write_trie(
            {"keys": keys.view("<i4"), "counts": counts, "rare": rare_hashes},
            f"{counts_folder}/{shard}",
            "zstd",
        )

        def build_stats_batch(*columns: np.ndarray | int) -> pa.RecordBatch:
            arrays = [
                np.array(column, np.int64)
                for column in np.broadcast_arrays(shard, *columns)
            ]
            return pa.record_batch(
                arrays, ["shard", "kind", "home", "middle", "last", "count"]
            )

        middle, last, predecessor_counts = continuation_counts(keys)
        is_spread = np.isin(middle, shard_map.spread[0])
        for kind, ngram_counts in (
            (_BIGRAM_SPECTRUM, predecessor_counts[~is_spread]),
            (_TRIGRAM_SPECTRUM, counts),
        ):
            yield build_stats_batch(
                kind,
                shard,
                END_ID,
                np.arange(MAX_SPECTRUM_COUNT + 1),
                frequency_spectrum(ngram_counts),
            )
        word_keys = np.append(np.arange(rare_id), rare_hashes)
        is_rare = last >= rare_id
        target_shards = shard_map.bigram_shards(
            middle[is_spread], word_keys[last[is_spread]]
        )
        yield build_stats_batch(
            _SPREAD_BIGRAM,
            target_shards,
            middle[is_spread],
            word_keys[last[is_spread]],
            predecessor_counts[is_spread],
        )
        yield build_stats_batch(
            _RARE_WORD,
            target_shards[is_rare[is_spread]],
            END_ID,
            word_keys[last[is_spread & is_rare]],
            0,
        )
        yield build_stats_batch(
            _RARE_WORD, shard, END_ID, word_keys[np.unique(last[is_rare])], 0
        )

    partial_counts_df = texts.mapInArrow(
        emit_partial_counts, "shard BIGINT, trigrams BINARY"
    )
    schema = "shard BIGINT, kind BIGINT, home BIGINT, middle BIGINT, last BIGINT, count BIGINT"
    return partial_counts_df.groupBy("shard").applyInArrow(merge_shard_counts, schema)


def _aggregate_corpus_statistics(
    shard_stats_df: DataFrame, spread_bigrams_df: DataFrame, spread_ids: np.ndarray
) -> CorpusStatistics:
    """Aggregate the shards' frequency spectra and the spread-word totals. There are fewer spread words than shards."""
    spectra = {
        kind: np.zeros(MAX_SPECTRUM_COUNT + 1, np.int64)
        for kind in (_BIGRAM_SPECTRUM, _TRIGRAM_SPECTRUM)
    }
    spectra_df = (
        shard_stats_df.filter(col("kind").isin(*spectra))
        .groupBy("kind", "last")
        .sum("count")
    )
    for kind, frequency, num_ngrams in spectra_df.collect():
        spectra[kind][frequency] = num_ngrams
    word_spectra = np.zeros((len(spread_ids), MAX_SPECTRUM_COUNT + 1), np.int64)
    totals = np.zeros(len(spread_ids), np.int64)
    grouped = spread_bigrams_df.groupBy(
        "middle", least("count", lit(MAX_SPECTRUM_COUNT))
    )
    for middle, frequency, num_ngrams, total in grouped.agg(
        count("*"), F.sum("count")
    ).collect():
        word_index = np.searchsorted(spread_ids, middle)
        word_spectra[word_index, frequency] = num_ngrams
        totals[word_index] += total
    discount = spectrum_discounts(spectra[_BIGRAM_SPECTRUM] + word_spectra.sum(axis=0))
    backoffs = (
        word_spectra[:, 1:]
        @ discount[np.minimum(np.arange(MAX_SPECTRUM_COUNT), 2)]
        / totals
    )
    return CorpusStatistics(
        discount,
        spectrum_discounts(spectra[_TRIGRAM_SPECTRUM]),
        spread_ids,
        totals,
        backoffs,
    )


def _build_tries(
    shard_stats_df: DataFrame,
    word_counts: DataFrame,
    shard_map: ShardMap,
    counts_folder: str,
) -> DataFrame:
    """Estimate and write each trie using corpus-wide statistics, and return the `shard` ids written."""
    context_shards, (spread_ids, first_shards, last_shards) = (
        shard_map.context_shards,
        shard_map.spread,
    )
    partial_counts_df = shard_stats_df.filter(col("kind") == _SPREAD_BIGRAM)
    # Each context belongs to exactly one shard, so a bigram's predecessors are never double-counted.
    bigrams_df = staged(
        partial_counts_df.groupBy("middle", "last").agg(
            F.min("home").alias("home"), F.sum("count").alias("count")
        )
    )
    corpus_stats = _aggregate_corpus_statistics(shard_stats_df, bigrams_df, spread_ids)
    vocabulary = shard_map.vocabulary

    def build_shard_trie(key: tuple[pa.Scalar, ...], shard_rows: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        shard = key[0].as_py()
        count_rows = shard_rows.filter(shard_rows["count"].is_valid())
        word_rows = count_rows.filter(count_rows["middle"].is_null())
        bigram_rows = count_rows.drop_null()
        trigram_data = (
            read_trie(f"{counts_folder}/{shard}") if shard < context_shards else None
        )
        rare_hashes = (
            trigram_data["rare"]
            if trigram_data
            else np.unique(word_rows["last"].to_numpy())
        )
        # Unigram probabilities are only needed for the last word of an n-gram.
        rare_counts = np.zeros(
            len(rare_hashes),
            np.min_scalar_type(word_rows["count"].to_numpy().max(initial=0)),
        )
        rare_counts[np.searchsorted(rare_hashes, word_rows["last"].to_numpy())] = (
            word_rows["count"].to_numpy()
        )
        unigram_probs = vocabulary.chances(rare_counts)

        middle, last, predecessor_counts = (
            bigram_rows[name].to_numpy() for name in ("middle", "last", "count")
        )
        is_id = (last >= 0) & (last < vocabulary.first_rare_id)
        bigrams = bigram_keys(
            middle, np.where(is_id, last, vocabulary.rare_ids(last, rare_hashes))
        )
        order = np.argsort(bigrams)
        if trigram_data:
            arrays = estimate_kneser_ney(
                trigram_data["keys"].view(TRIGRAM),
                trigram_data["counts"],
                unigram_probs,
                corpus_stats,
                predecessor_counts[order],
            )
        else:
            middle_ids = spread_ids[
                (first_shards <= shard - context_shards)
                & (shard - context_shards <= last_shards)
            ]
            arrays = estimate_spread_bigrams(
                middle_ids,
                bigrams[order],
                predecessor_counts[order],
                unigram_probs,
                corpus_stats,
            )
        write_trie(
            arrays | {"rare": rare_hashes, "rare_counts": rare_counts},
            shard_map.path(shard),
        )
        return pa.table({"shard": [shard]})

    # A bigram shard is needed even if it has no bigrams, because it stores its words' backoff weights.
    bigram_shard_ids = context_shards + np.unique(
        concat_ranges(first_shards, last_shards - first_shards + 1)
    )
    rare_words_df = shard_stats_df.filter(col("kind") == _RARE_WORD).select(
        col("home").alias("shard"), "last"
    )
    input_dfs = [
        rare_words_df.join(word_counts.withColumnRenamed("word", "last"), "last"),
        partial_counts_df.select("shard", "middle", "last").join(
            bigrams_df.drop("home"), ["middle", "last"]
        ),
        bigrams_df.withColumnRenamed("home", "shard"),
        shard_stats_df.filter(col("kind") == _TRIGRAM_SPECTRUM).select("shard"),
        shard_stats_df.sparkSession.createDataFrame(
            pa.table({"shard": bigram_shard_ids})
        ),
    ]
    trie_inputs_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )
    # Most of a shard's input is in its counts file, so Spark must not coalesce partitions by the size of these rows.
    return (
        trie_inputs_df.repartition(context_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard_trie, "shard BIGINT")
    )


def _unigram_sums(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Count `rows`, `tokens` and `known` tokens per key, and sum log10(count + 1) as `log_counts`.

    Frequent words are looked up map-side because they would skew a join. Only rare words are joined to their counts.
    """
    vocabulary = model.shard_map.vocabulary

    def look_up_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_counts = vocabulary.counts * (
            np.arange(len(vocabulary.counts)) < vocabulary.first_rare_id
        )
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            tokens = tokenize(rows["text"])
            hashes = compute_signed_hashes(tokens.vocabulary)
            ids = vocabulary.ids_of(hashes)
            log_counts = _to_fixed_point(np.log10(frequent_counts[ids] + 1))[
                tokens.codes
            ]
            rare_indices = np.flatnonzero(
                (ids >= vocabulary.first_rare_id)[tokens.codes]
            )
            rare_words = list_array(
                hashes[tokens.codes[rare_indices]],
                np.searchsorted(rare_indices, tokens.bounds),
            )
            sums = [
                np.add.reduceat(values, tokens.bounds[:-1], dtype=np.int64)
                for values in (log_counts > 0, log_counts)
            ]
            columns = [rows["key"], tokens.sizes, *sums, rare_words]
            yield pa.record_batch(
                columns, ["key", "tokens", "known", "log_counts", "rare"]
            )

    schema = (
        "key BIGINT, tokens BIGINT, known BIGINT, log_counts BIGINT, rare ARRAY<BIGINT>"
    )
    exploded_df = texts.mapInArrow(look_up_frequent_words, schema).select(
        "*", posexplode_outer("rare").alias("number", "word")
    )
    # Keep a document's sums on its first exploded row only. With no rare words, it joins on its key to avoid null skew.
    doc_sums = when(
        coalesce("number", lit(0)) == 0, struct("tokens", "known", "log_counts")
    )
    lookups_df = exploded_df.select(
        "key", doc_sums.alias("own"), coalesce("word", "key").alias("word")
    )
    rare_log_count = rint(log10(col("count") + 1) / _LOG_UNIT).cast("long")
    return (
        lookups_df.join(model.word_counts, "word", "left")
        .groupBy("key")
        .agg(
            count("own").alias("rows"),
            F.sum("own.tokens").alias("tokens"),
            (F.sum("own.known") + count("count")).alias("known"),
            (F.sum("own.log_counts") + coalesce(F.sum(rare_log_count), lit(0))).alias(
                "log_counts"
            ),
        )
    )


def _context_gains(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute `gain` per key: the log10 ratio of its tokens' in-context probability to their unigram probability."""
    shard_map = model.shard_map
    vocabulary = model.shard_map.vocabulary
    has_trie = np.zeros(2 * shard_map.context_shards, bool)
    has_trie[model.shards.toArrow()["shard"].to_numpy()] = True

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            requests = []
            for shard, keys, hashes, text_indices in shard_map.deal(
                rows["text"], with_bigrams=True
            ):
                if has_trie[shard]:
                    is_text_start = np.diff(text_indices, prepend=-1) > 0
                    doc_keys = (
                        rows["key"].to_numpy()[text_indices[is_text_start]].tobytes()
                    )
                    requests.append(
                        {
                            "shard": shard,
                            "askers": doc_keys,
                            "trigrams": _serialize_trigrams(
                                keys, hashes, is_text_start
                            ),
                        }
                    )
            if requests:
                yield pa.RecordBatch.from_pylist(requests)

    def look_up_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in (
                batch.slice(*run)
                for run in zip(*find_runs(batch["shard"].to_numpy()), strict=True)
            ):
                trie = read_trie(shard_map.path(group["shard"][0].as_py()))
                unigram_probs = vocabulary.chances(trie["rare_counts"])
                for rows in (group[chunk] for chunk in chunk_slices(group["trigrams"])):
                    keys, hashes, is_text_start = _deserialize_trigrams(
                        rows["trigrams"]
                    )
                    word_ids = keys.view("<i4")
                    word_ids[word_ids == vocabulary.first_rare_id] = (
                        vocabulary.rare_ids(hashes, trie["rare"])
                    )
                    order = np.argsort(trigram_ranks(keys))
                    gains = np.empty(len(keys), np.int64)
                    gains[order] = _to_fixed_point(
                        log_probability_ratios(trie, keys.take(order), unigram_probs)
                    )
                    doc_gains = np.add.reduceat(gains, np.flatnonzero(is_text_start))
                    packed_gains = binary_array(
                        doc_gains, raw_bytes(rows["askers"])[1] // doc_gains.itemsize
                    )
                    yield rows.select(["origin", "askers"]).append_column(
                        "gains", packed_gains
                    )

    def sum_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_keys = gains = np.zeros(0, np.int64)
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["askers"])
        ):
            chunk_arrays = (
                raw_bytes(rows[name])[0].view(np.int64) for name in ("askers", "gains")
            )
            doc_keys, gains = _sum_by_key(doc_keys, gains, *chunk_arrays)
        yield pa.record_batch({"key": doc_keys, "gain": gains})

    requests_df = texts.mapInArrow(
        build_requests, "shard BIGINT, askers BINARY, trigrams BINARY"
    )
    # Any task can memory-map any trie, so requests for a skewed shard can be split across tasks.
    rebalanced_df = requests_df.withColumn("origin", spark_partition_id()).hint(
        "rebalance", "shard"
    )
    responses_df = rebalanced_df.sortWithinPartitions("shard").mapInArrow(
        look_up_gains, "origin INT, askers BINARY, gains BINARY"
    )
    partition_gains_df = responses_df.groupBy("origin").applyInArrow(
        sum_gains, "key BIGINT, gain BIGINT"
    )
    return partition_gains_df.groupBy("key").agg(F.sum("gain").alias("gain"))


def _to_fixed_point(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values / _LOG_UNIT).astype(np.int64)


def _serialize_trigrams(
    keys: np.ndarray, hashes: np.ndarray, values: np.ndarray
) -> bytes:
    """Serialize trigrams with one value each. Byte-shuffles before compressing, since the high bytes are mostly 0."""
    fields = np.stack([*trigram_words(keys), values]).astype("<u4")
    byte_planes = fields.view(np.uint8).reshape(4, -1, 4).transpose(0, 2, 1)
    return np.append(len(hashes), hashes).astype("<i8").tobytes() + zstandard.compress(
        byte_planes.tobytes(), 1
    )


def _deserialize_trigrams(
    payloads: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, fields = [], []
    for payload in payloads.to_pylist():
        hashes.append(
            np.frombuffer(payload, "<i8", int.from_bytes(payload[:8], "little"), 8)
        )
        byte_planes = np.frombuffer(
            zstandard.decompress(payload[8 + hashes[-1].nbytes :]), np.uint8
        ).reshape(4, 4, -1)
        fields.append(np.ascontiguousarray(byte_planes.transpose(0, 2, 1)))
    first, middle, last, values = np.concatenate(fields, axis=1).view("<u4")[:, :, 0]
    return trigram_keys(first, middle, last), np.concatenate(hashes), values.copy()


def _assign_rare_word_ids(
    keys: np.ndarray, hashes: np.ndarray, rare_id: int
) -> np.ndarray:
    """Assign ids in hash order to the rare words in `keys`, in place, and return the sorted distinct hashes."""
    word_ids, (rare_hashes, inverse_indices) = keys.view("<i4"), np.unique(
        hashes, return_inverse=True
    )
    word_ids[word_ids == rare_id] = rare_id + inverse_indices
    return rare_hashes


def _merge_trigram_counts(
    keys: np.ndarray, hashes: np.ndarray, counts: np.ndarray, rare_id: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct trigrams, their rare-word hashes and their summed counts. Mutates `keys`."""
    rare_hashes = _assign_rare_word_ids(keys, hashes, rare_id)
    ranks = trigram_ranks(keys)
    order = np.argsort(ranks)
    starts, _ = find_runs(ranks[order])
    word_ids = keys.take(order[starts]).view("<i4")
    hashes = rare_hashes[word_ids[word_ids >= rare_id] - rare_id]
    return (
        np.minimum(word_ids, rare_id, out=word_ids).view(TRIGRAM),
        hashes,
        np.add.reduceat(counts[order], starts),
    )


def _sum_by_key(
    keys: np.ndarray, sums: np.ndarray, new_keys: np.ndarray, new_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge new values into the running sums and return the sorted distinct keys with their totals."""
    keys = np.append(keys, new_keys)
    sums = np.append(sums, new_values)
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(sums[order], starts)
