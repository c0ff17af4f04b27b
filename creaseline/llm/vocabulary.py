"""Language model vocabulary: exact token counts and compact ids for n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from creaseline.llm.arrays import chunk_slices
from creaseline.llm.words import TokenizedTexts, hash_strings, split_words

# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
END_ID = 0


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, split on ASCII whitespace and append an end-of-text token to each text."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes + 1, words.bounds[1:], 0)
    vocabulary = pa.concat_arrays(
        [pa.array([_END_TOKEN], words.vocabulary.type), words.vocabulary]
    )
    return TokenizedTexts(
        words.bounds + np.arange(len(words.bounds)), codes, vocabulary
    )


@dataclass(frozen=True)
class Vocabulary:
    """The word count summary held in memory by every task. Its size is independent of the corpus size.

    Ids are assigned to the end-of-text token, then to frequent words by descending count, then to `rare_classes` hash
    buckets shared by all other words. `hashes` is sorted and `ids` is aligned with it. `counts` and `types` hold the
    token count and distinct word count for each id.

    A bucket only determines which shard holds a rare word's contexts. In n-grams, a rare word is identified by its
    hash, or by its index in a sorted array of rare hashes, offset by `first_rare_id`.
    """

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    types: np.ndarray
    rare_classes: int

    @property
    def first_rare_id(self) -> int:
        """The id of the first hash bucket."""
        return len(self.counts) - self.rare_classes

    @property
    def normaliser(self) -> int:
        """The add-one smoothing denominator: total tokens, plus distinct tokens, plus one for unknown tokens."""
        return int(self.counts.sum() + self.types.sum()) + 1

    def chances(self, rare_counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities for frequent words, rare words with these counts and an unseen word."""
        return (
            np.concatenate(
                [self.counts[: self.first_rare_id] + 1, rare_counts + 1.0, [1]]
            )
            / self.normaliser
        )

    def rare_ids(self, hashes: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        """Look up rare word ids by index in the sorted `rare_hashes`. Unknown words get the id after the last entry."""
        indices = np.searchsorted(rare_hashes, hashes)
        return self.first_rare_id + np.where(
            np.append(rare_hashes, 0)[indices] == hashes, indices, len(rare_hashes)
        )

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up word ids by signed hash, falling back to the hash bucket id for rare words."""
        order = np.argsort(hashes)
        indices = np.empty_like(order)
        indices[order] = np.minimum(
            np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1
        )
        bucket_ids = self.first_rare_id + hashes % self.rare_classes
        return np.where(
            self.hashes[indices] == hashes, self.ids[indices], bucket_ids
        ).astype(np.int32)


def compute_signed_hashes(words: pa.Array) -> np.ndarray:
    """Return the signed 64-bit hashes used as word keys in Spark tables."""
    return hash_strings(words).view(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """Count the tokens in the `text` column, returning each token's hash (`word`) and `count`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][span]
            for batch in batches
            for span in chunk_slices(batch["text"], 16 * 2**20)
        ):
            tokens = tokenize(chunk)
            counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
            yield pa.record_batch(
                {"word": compute_signed_hashes(tokens.vocabulary), "count": counts}
            ).filter(counts > 0)

    partial_counts = texts.mapInArrow(count_batches, "word BIGINT, count BIGINT")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_vocabulary(
    word_counts: DataFrame, max_words: int, rare_classes: int
) -> Vocabulary:
    """Assign dedicated ids to at most `max_words` of the most frequent words. Ties are all included or all excluded."""
    end_hash = int(compute_signed_hashes(pa.array([_END_TOKEN]))[0])
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = (
        word_counts.groupBy(col("count").alias("times"))
        .count()
        .toArrow()
        .sort_by([("times", "descending")])
    )
    max_rare_count = (
        histogram["times"]
        .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > max_words]
        .max(initial=0)
    )
    has_own_id = (col("count") > int(max_rare_count)) | (col("word") == end_hash)

    frequent = word_counts.filter(has_own_id).toArrow()
    words = frequent["word"].to_numpy()
    counts = frequent["count"].to_numpy()
    order = np.lexsort((words, -counts))
    order = order[words[order] != end_hash]
    words, counts = np.append(end_hash, words[order]), np.append(
        counts[words == end_hash].sum(), counts[order]
    )

    buckets = word_counts.filter(~has_own_id).groupBy(
        pmod("word", lit(rare_classes)).alias("class")
    )
    rare = buckets.agg(
        F.sum("count").alias("tokens"), count("*").alias("types")
    ).toArrow()
    rare_counts = np.zeros(rare_classes, np.int64)
    rare_types = np.zeros(rare_classes, np.int32)
    rare_counts[rare["class"].to_numpy()], rare_types[rare["class"].to_numpy()] = (
        rare["tokens"],
        rare["types"],
    )

    ids = np.argsort(words).astype(np.int32)
    return Vocabulary(
        words[ids],
        ids,
        np.append(counts, rare_counts),
        np.append(counts > 0, rare_types),
        rare_classes,
    )
