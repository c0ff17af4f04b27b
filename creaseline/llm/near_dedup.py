"""Near-duplicate document detection using Order MinHash (Marçais et al., 2019), verified by banded alignment.

Each shingle is labelled with its occurrence index within its text. A sketch takes the few labelled shingles with the
smallest hashes and keeps them in text order, so two texts share a sketch only if they share both content and order.

Texts that share a sketch fall into the same LSH bucket. The resulting clusters (the `class` column) are the same as if
all candidate pairs were aligned, regardless of bucket size, but pairs that are already in the same cluster or cannot be
similar are skipped:

1. Deduplicate exact copies.
2. Align each text with the most common representative of its buckets, which merges large groups of near duplicates.
3. Search buckets that still span multiple clusters for edges between them. Hot buckets, such as those caused by
   boilerplate, are split on progressively more sketches as in an LSH forest (Bawa et al., 2005), and all pairs are
   generated within the sub-buckets that are small enough.
4. Join the texts in hot buckets that still span multiple clusters on their rarest words (Xiao et al., 2008), a prefix
   filter with no false negatives. Texts just below the threshold can all pass it with each other, so these pairs are
   aligned in tiles of bounded size. A text is sent to a tile only once, however many of its pairs the tile contains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    mode,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from creaseline.functions.joins import join_summary
from creaseline.llm.alignment import within_edit_distance
from creaseline.llm.arrays import (
    binary_array,
    group_offsets,
    chunk_slices,
    hash_windows,
    list_array,
    concat_ranges,
    find_runs,
    splitmix64,
)
from creaseline.llm.components import connected_components, with_component_root
from creaseline.llm.frames import (
    join_results,
    document_key,
    staged,
    sanitize_text,
    unique_column_name,
    with_text_results,
)
from creaseline.llm.rarity import explode_prefix_words
from creaseline.llm.words import hash_strings, split_words

_SMALL_BUCKET = 16
_TEXTS_PER_SALT = 256
_PARITY_LONGS = 16
_PAIRS_PER_TILE = 2048
_WORDS_PER_BLOCK = 2**20
_PAIRS_PER_TASK = 2**15
# Sketching keeps about a dozen 64-bit values in memory for every word in a chunk.
_SKETCH_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `count` sketches of `picks` shingles each. Texts are candidates if at least `min_shared` sketches match.

    For texts whose shingles are in the same order and have Jaccard similarity J, a sketch matches with probability
    about J ** picks. With the defaults, recall is nearly 100% at 0.8, 99.6% at 0.6, 92% at 0.5 and 62% at 0.4.
    """

    shingle_words: int = 5
    picks: int = 3
    count: int = 32
    min_shared: int = 2

    def describe(self, texts: pa.Array) -> dict[str, object]:
        """Compute each text's `text_id` (a hash of all its words), word count (`words`) and `sketches`."""
        hashes, offsets = _word_hashes(texts)
        sketches = self._sketches(*self._labelled_shingles(hashes, offsets)).view(
            np.int64
        )
        return {
            "text_id": hash_strings(binary_array(hashes, offsets)).view(np.int64),
            "words": np.diff(offsets),
            "sketches": list_array(
                sketches.ravel(), np.arange(len(texts) + 1) * self.count
            ),
        }

    def _labelled_shingles(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the occurrence-labelled shingles and their offsets. Short texts are padded to `picks` shingles."""
        sizes = np.maximum(np.diff(offsets) - self.shingle_words + 1, self.picks)
        padded_offsets = group_offsets(sizes + self.shingle_words - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = hashes
        shingles = hash_windows(padded, list(range(self.shingle_words)))[
            concat_ranges(padded_offsets[:-1], sizes)
        ]
        return _hash_occurrences(shingles, sizes), group_offsets(sizes)

    def _sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # A rank packs the shingle's hash into the high 32 bits and its position into the low 32, so one min gives both.
        high_bits = shingles << np.uint64(32)
        positions = np.arange(len(shingles), dtype=np.uint64)
        sketches = np.empty((len(offsets) - 1, self.count), np.uint64)
        for sketch_index, multiplier in enumerate(
            splitmix64(np.arange(self.count)) | np.uint64(1)
        ):
            ranks = high_bits * multiplier + positions
            min_positions = []
            for _ in range(self.picks):
                min_positions.append(
                    np.minimum.reduceat(ranks, offsets[:-1]).astype(np.uint32)
                )
                ranks[min_positions[-1]] = np.iinfo(np.uint64).max
            sketch = multiplier
            for position in np.sort(min_positions, axis=0):
                sketch = splitmix64(shingles[position] + sketch)
            sketches[:, sketch_index] = sketch
        return sketches


DEFAULT_SKETCHING = OrderMinHash()


def mark_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    sketching: OrderMinHash = DEFAULT_SKETCHING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `class_id` (the id of the first document in the row's cluster), `class_size` (in rows) and `is_duplicate`.

    Candidates are linked if their edit similarity, 1 - word-level edit distance / word count of the longer text, is at
    least `threshold`. Clusters are the connected components. Words are split on whitespace and compared in lowercase.

    Texts are sketched and aligned without truncation. Null and empty texts form one cluster. Null ids sort first, and
    texts that share an id are ordered by hash. Rows with the same id and text are treated as one document and get the
    same result. Empty input gives an empty result.
    """
    key = document_key(id_column, text_column)
    return join_results(
        docs,
        key,
        _compute_memberships(
            docs.select(key.alias("key"), col(text_column).alias("text")),
            sketching,
            threshold,
        ),
        lambda result: {
            "class_id": when(result.isNull(), col(id_column)).otherwise(
                result["first"]["id"]
            ),
            "class_size": coalesce(result["size"], lit(1)),
            "is_duplicate": coalesce(result["first"] != result["key"], lit(False)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    sketching: OrderMinHash = DEFAULT_SKETCHING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `mark_near_duplicates` cluster: its first document, even if that row is duplicated."""
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, document_key(id_column, text_column))
    members = _compute_memberships(
        keyed_docs.select(key_col, text_column).toDF("key", "text"),
        sketching,
        threshold,
    )
    duplicate_keys = members.filter(col("key") != col("first")).select(
        col("key").alias(key_col)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _compute_memberships(
    keyed_docs: DataFrame, sketching: OrderMinHash, threshold: float
) -> DataFrame:
    """Return each `key` in a multi-row cluster, with the cluster's `first` key and `size`."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    schema = "text_id BIGINT, words BIGINT, sketches ARRAY<BIGINT>"
    members = staged(
        with_text_results(
            keyed_docs, "text", sketching.describe, schema, _SKETCH_CHUNK_BYTES
        ).drop("text")
    )
    invariant_aggs = (first(name).alias(name) for name in ("words", "sketches"))
    texts = members.groupBy("text_id").agg(
        F.min("key").alias("key"), F.count("*").alias("rows"), *invariant_aggs
    )

    clustered = staged(_assign_classes(staged(texts), keyed_docs, sketching, threshold))
    clusters = clustered.groupBy("class").agg(
        F.min("key").alias("first"), F.sum("rows").alias("size")
    )
    duplicated = join_summary(
        clustered.drop("key"), clusters.filter(col("size") > 1), ["class"]
    )
    return staged(
        members.select("key", "text_id")
        .distinct()
        .join(duplicated, "text_id")
        .select("key", "first", "size")
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_strings(pc.utf8_lower(words.vocabulary))[words.codes], words.bounds


def _hash_occurrences(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each element together with its occurrence index within its text."""
    salted_hashes = hashes + np.repeat(splitmix64(np.arange(len(sizes))), sizes)
    order = np.argsort(salted_hashes, kind="stable")
    occurrence_indices = np.empty_like(hashes)
    run_starts, run_lengths = find_runs(salted_hashes[order])
    occurrence_indices[order] = concat_ranges(
        np.zeros_like(run_starts), run_lengths
    ).view(np.uint64)
    return splitmix64(hashes + occurrence_indices)


def _assign_classes(
    texts: DataFrame, keyed_docs: DataFrame, sketching: OrderMinHash, threshold: float
) -> DataFrame:
    """Assign each distinct text a `class`, the minimum text id in its cluster."""
    entries = texts.select("text_id", posexplode("sketches").alias("number", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("text_id").alias("leader"), F.count("*").alias("size")
    )
    collisions = staged(
        join_summary(entries, buckets.filter(col("size") > 1), ["bucket"])
    )

    # Fetch and stage only the few texts that can be candidates for alignment.
    representative = mode(nullif("leader", "text_id"), deterministic=True).alias(
        "favourite"
    )
    collision_stats = collisions.groupBy("text_id").agg(
        representative, F.count("*").alias("buckets")
    )
    eligible = texts.join(
        collision_stats.filter(col("buckets") >= sketching.min_shared), "text_id"
    )
    fetched = keyed_docs.join(eligible, "key").dropDuplicates(["key"])
    candidates = staged(
        fetched.select(
            "text_id",
            "favourite",
            "words",
            "sketches",
            sanitize_text("text").alias("text"),
        )
    )

    def with_prefix(prefix: str) -> DataFrame:
        return candidates.select(
            *(col(column).alias(f"{prefix}_{column}") for column in candidates.columns)
        )

    shares_sketches = (
        size(array_intersect("a_sketches", "b_sketches")) >= sketching.min_shared
    )
    is_candidate = (
        _passes_length_filter("a_words", "b_words", threshold) & shares_sketches
    )
    initial_pairs = with_prefix("a").join(
        with_prefix("b"), (col("a_favourite") == col("b_text_id")) & is_candidate
    )
    initial_clusters = connected_components(_aligned(initial_pairs, threshold))

    def merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
        merged = connected_components(
            with_component_root(
                with_component_root(edges, clusters, "a", "a"), clusters, "b", "b"
            )
        )
        return staged(
            merged.union(
                with_component_root(
                    clusters.toDF("text_id", "class"), merged, "class", "class"
                )
            )
        )

    pairs = _pairs_across_classes(
        with_component_root(collisions, initial_clusters, "text_id", "class"),
        candidates,
        sketching,
        threshold,
    )
    with_sketches = (
        pairs.join(with_prefix("a").drop("a_text"), "a_text_id")
        .join(with_prefix("b"), "b_text_id")
        .filter(is_candidate)
    )
    with_texts = with_sketches.join(
        with_prefix("a").select("a_text_id", "a_text"), "a_text_id"
    )
    clusters = merge_clusters(initial_clusters, _aligned(with_texts, threshold))
    hot_texts = staged(_find_hot_bucket_texts(collisions, clusters, sketching))
    if not hot_texts.isEmpty():
        hot_texts = staged(hot_texts.join(candidates.drop("favourite"), "text_id"))
        remaining_pairs = staged(
            _pairs_by_rare_words(hot_texts.drop("sketches"), threshold)
        )
        clusters = merge_clusters(
            clusters,
            _verify_pairs_by_tile(remaining_pairs, hot_texts, sketching, threshold),
        )
    return with_component_root(
        texts.select("text_id", "key", "rows"), clusters, "text_id", "class"
    )


def _filter_multi_class_buckets(entries: DataFrame) -> DataFrame:
    mixed_buckets = (
        entries.groupBy("bucket")
        .agg((F.min("class") < F.max("class")).alias("mixed"))
        .filter("mixed")
    )
    return join_summary(entries, mixed_buckets, ["bucket"], "left_semi")


def _pairs_across_classes(
    collisions: DataFrame,
    candidates: DataFrame,
    sketching: OrderMinHash,
    threshold: float,
) -> DataFrame:
    """Return cross-cluster pairs: all pairs in small cells, and pairs with the representative in large cells.

    A cell is a bucket, or a sub-bucket of a large bucket whose texts match on 2, 4, 8, ... consecutive sketches. A
    large cell that matches on all sketches cannot be split, so each of its texts outside the representative's cluster
    is paired with all the others.
    """
    entries = _filter_multi_class_buckets(collisions).join(
        candidates.drop("text"), "text_id"
    )
    split_depths = sorted(
        {
            min(2**power, sketching.count)
            for power in range(sketching.count.bit_length() + 1)
        }
    )
    depths = when(col("size") > _SMALL_BUCKET, lit(split_depths)).otherwise(lit([1]))
    cell = xxhash64(
        F.slice(concat("sketches", "sketches"), col("number") + 1, col("depth"))
    )
    cell_entries = entries.withColumn("depth", explode(depths))
    cell_entries = staged(
        cell_entries.select(cell.alias("cell"), "depth", "text_id", "class", "words")
    )

    cell_stats = cell_entries.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.min("text_id").alias("leader"),
        min_by("class", "text_id").alias("leading_class"),
        (F.min("class") < F.max("class")).alias("mixed"),
    )
    needs_all_pairs = (col("depth") == sketching.count) & (
        col("class") != col("leading_class")
    )
    is_small_cell = col("size") <= _SMALL_BUCKET
    is_anchor = is_small_cell | needs_all_pairs | (col("text_id") == col("leader"))
    anchors = join_summary(cell_entries, cell_stats.filter("mixed"), ["cell"]).filter(
        is_anchor
    )
    join_condition = (
        (col("a.cell") == col("b.cell"))
        & (col("a.class") != col("b.class"))
        & (~is_small_cell | (col("a.text_id") > col("b.text_id")))
        & _passes_length_filter("a.words", "b.words", threshold)
    )
    return _distinct_pairs(
        cell_entries.alias("a").join(anchors.alias("b"), join_condition)
    )


def _find_hot_bucket_texts(
    collisions: DataFrame, clusters: DataFrame, sketching: OrderMinHash
) -> DataFrame:
    """Return the `text_id` and `class` of texts that can be cross-cluster candidates through hot buckets alone."""
    entries = with_component_root(
        collisions.filter(col("size") > _SMALL_BUCKET), clusters, "text_id", "class"
    )
    bucket_counts = (
        _filter_multi_class_buckets(entries).groupBy("text_id", "class").count()
    )
    return bucket_counts.filter(col("count") >= sketching.min_shared).drop("count")


def _pairs_by_rare_words(texts: DataFrame, threshold: float) -> DataFrame:
    """Return cross-cluster candidate pairs, including all those whose edit similarity meets the threshold.

    Similar texts share at least a `threshold` fraction of the longer text's occurrence-labelled words. With words
    sorted rarest first, both texts therefore have at least that many remaining (`left`) from the first shared word
    onward. Shingles give no such bound, since editing every fifth word changes all of them.
    """
    sets = staged(
        with_text_results(
            texts, "text", _word_sets, "set ARRAY<BIGINT>, parity ARRAY<BIGINT>"
        ).drop("text")
    )
    prefixes = staged(explode_prefix_words(sets, threshold))

    per_cluster = prefixes.groupBy("word", "class").count()
    per_word = per_cluster.groupBy("word").agg(
        F.max(struct("count", "class"))["class"].alias("largest_class"),
        ceil(F.sum("count") / _TEXTS_PER_SALT).alias("salts"),
        (F.count("*") > 1).alias("mixed"),
    )
    postings = staged(join_summary(prefixes, per_word.filter("mixed"), ["word"]))
    # Salt the join to spread a word's texts across tasks. Replicate only those outside its largest cluster.
    salted = postings.withColumn("salt", pmod("text_id", "salts"))
    minority_postings = postings.filter(col("class") != col("largest_class"))
    replicated = minority_postings.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )

    min_overlap = greatest("a.words", "b.words") * threshold - 1e-6
    hamming = sum(
        bit_count(col("a.parity")[i].bitwiseXOR(col("b.parity")[i]))
        for i in range(_PARITY_LONGS)
    )
    join_condition = (
        (col("a.word") == col("b.word"))
        & (col("a.salt") == col("b.salt"))
        & (
            (col("a.class") == col("a.largest_class"))
            | (col("a.class") < col("b.class"))
        )
        & (least("a.left", "b.left") >= min_overlap)
        & (col("a.words") + col("b.words") - hamming >= 2 * min_overlap)
        & ~arrays_overlap("a.earlier", "b.earlier")
    )
    return _distinct_pairs(
        salted.alias("a").join(replicated.alias("b"), join_condition)
    )


def _word_sets(texts: pa.Array) -> dict[str, object]:
    """Compute each text's `set` of occurrence-labelled words and a `parity` bitmap in which each word flips one bit.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference
    (Sandes et al., 2020).
    """
    hashes, offsets = _word_hashes(texts)
    labelled_words = _hash_occurrences(hashes, np.diff(offsets)).view(np.int64)
    width = 64 * _PARITY_LONGS
    bits = np.zeros(len(texts) * width, np.uint8)
    np.bitwise_xor.at(
        bits,
        np.repeat(np.arange(len(texts)) * width, np.diff(offsets))
        + labelled_words % width,
        1,
    )
    parity = list_array(
        np.packbits(bits).view(np.int64), np.arange(len(texts) + 1) * _PARITY_LONGS
    )
    return {"set": list_array(labelled_words, offsets), "parity": parity}


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    id_cols = ("a.text_id", "b.text_id")
    return joined.select(
        greatest(*id_cols).alias("a_text_id"), least(*id_cols).alias("b_text_id")
    ).distinct()


def _passes_length_filter(
    left_length_col: str, right_length_col: str, threshold: float
) -> Column:
    return (
        least(left_length_col, right_length_col)
        >= greatest(left_length_col, right_length_col) * threshold - 1e-9
    )


def _is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    return within_edit_distance(
        left, right, int((1 - threshold) * max(len(left), len(right)) + 1e-9)
    )


def _aligned(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the text ids, `a` and `b`, of the pairs whose edit similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["a_text"])
        ):
            hashes, offsets = _word_hashes(
                pa.concat_arrays([chunk["a_text"], chunk["b_text"]])
            )
            sequences = np.split(hashes, offsets[1:-1])
            similar_mask = [
                _is_similar(left, right, threshold)
                for left, right in zip(
                    sequences[: len(chunk)], sequences[len(chunk) :], strict=True
                )
            ]
            yield chunk.select(["a", "b"]).filter(pa.array(similar_mask))

    texts = pairs.selectExpr("a_text_id AS a", "b_text_id AS b", "a_text", "b_text")
    return texts.mapInArrow(verify_batches, "a BIGINT, b BIGINT")


def _partition_into_tiles(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per text and `tile` that needs it, with the text's `partners` in that tile.

    Each pair is listed only under its first text. Texts are hash-partitioned into blocks, and a tile holds the pairs
    between two blocks. The block count grows with the word and pair counts, which bounds memory and work per tile.
    """
    n_pairs = pairs.count()
    n_words = texts.agg(F.sum("words")).first()[0] or 0
    n_blocks = 1 + max(
        math.isqrt(n_pairs // _PAIRS_PER_TILE), n_words // _WORDS_PER_BLOCK
    )
    tile = pmod("a_text_id", lit(n_blocks)) * n_blocks + pmod(
        "b_text_id", lit(n_blocks)
    )
    endpoints_sql = "array(struct(a_text_id AS text_id, b_text_id AS partner), struct(b_text_id AS text_id, NULL AS partner))"
    endpoints = pairs.select(tile.alias("tile"), inline(expr(endpoints_sql)))
    adjacency = endpoints.groupBy("tile", "text_id").agg(
        collect_list("partner").alias("partners")
    )
    # Cost depends on the pair count rather than data size, so Spark must not coalesce these small partitions.
    n_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism, n_pairs // _PAIRS_PER_TASK
    )
    return adjacency.join(texts, "text_id").repartition(n_partitions, "tile")


def _verify_pairs_by_tile(
    pairs: DataFrame, texts: DataFrame, sketching: OrderMinHash, threshold: float
) -> DataFrame:
    """Return edges (`a`, `b`) that connect the same clusters as all similar candidate pairs would.

    Within a tile, union-find skips pairs whose clusters are already merged, so a tile has fewer edges than texts.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["text_id"].to_pylist()
        hashes, offsets = _word_hashes(tile["text"].combine_chunks())
        sequences = dict(zip(ids, np.split(hashes, offsets[1:-1]), strict=True))
        sketches = dict(zip(ids, map(set, tile["sketches"].to_pylist()), strict=True))
        clusters = dict(zip(ids, tile["class"].to_pylist(), strict=True))
        edges = []
        parents = {cluster_id: cluster_id for cluster_id in clusters.values()}

        def find_root(text_id: int) -> int:
            cluster_id = clusters[text_id]
            while parents[cluster_id] != cluster_id:
                parents[cluster_id] = parents[parents[cluster_id]]
                cluster_id = parents[cluster_id]
            return cluster_id

        for a, neighbours in zip(ids, tile["partners"].to_pylist(), strict=True):
            for b in neighbours:
                is_candidate = (
                    find_root(a) != find_root(b)
                    and len(sketches[a] & sketches[b]) >= sketching.min_shared
                )
                if is_candidate and _is_similar(sequences[a], sequences[b], threshold):
                    parents[find_root(a)] = find_root(b)
                    edges.append({"a": a, "b": b})
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    return (
        _partition_into_tiles(pairs, texts)
        .groupBy("tile")
        .applyInArrow(verify_tile, "a BIGINT, b BIGINT")
    )
