"""Exact top-k inner product search over a pivot-distance index (iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorting by this key groups vectors into
concentric rings, stored as annuli of bounded size. By the triangle inequality, a query at distance d from a pivot and
a vector at distance r are at least |d - r| apart, which gives an upper bound on their inner product,
(|q|^2 + |x|^2 - |q - x|^2) / 2.

Each query first probes its home annulus, the one it falls in. The k-th best score there is used to prune the other
annuli in a range join against their metadata. Within an annulus, rings are scanned until the bound rules out the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from creaseline.llm.arrays import list_array, group_indices, concat_ranges, find_runs
from creaseline.llm.frames import arrow_schema, bounded_sample, staged

_RING_SIZE = 256
_QUERIES_PER_BLOCK = 512
# Widen bounds by this fraction of their squared-norm terms so that rounding error cannot prune a valid result.
_TOLERANCE = 1e-6
_LOWEST, _HIGHEST = -(2**63) + 1, 2**63 - 1
_ANNULUS_SCHEMA = "pivot BIGINT, inner DOUBLE, outer DOUBLE, longest DOUBLE, ids BINARY, distances BINARY, vectors BINARY"


@dataclass(frozen=True)
class PivotIndex:
    """Pivots and a table of annuli, each with its `inner` and `outer` radius and maximum squared norm (`longest`)."""

    pivots: np.ndarray
    annuli: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    sample_size: int = 4096,
    annulus_size: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> PivotIndex:
    """Index integer vectors, using up to sqrt(n) k-means centroids of n <= `sample_size` sampled vectors as pivots.

    Rows with a null id, vector or component are dropped. Short vectors are zero-padded. Duplicate rows are all indexed,
    and annuli hold at most `annulus_size` vectors even when the vectors are identical. The input may be empty.
    """
    valid_df = _select_valid_vectors(vectors, id_column, vector_column)
    count, dimensions = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
    fraction = min(1.0, sample_size / max(count, 1))
    sample = bounded_sample(
        valid_df.withColumn("draw", xxhash64("id")), fraction, sample_size
    ).toArrow()
    pivots = _fit_centroids(
        _to_matrix(sample["vector"].combine_chunks(), dimensions or 1)
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _compute_distances(
                _to_matrix(batch["vector"], pivots.shape[1]), pivots
            )
            columns = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                batch["id"],
                batch["vector"],
            ]
            yield pa.record_batch(columns, ["pivot", "distance", "id", "vector"])

    def pack_annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pivot_rows in (
                batch.slice(*run)
                for run in zip(*find_runs(batch["pivot"].to_numpy()), strict=True)
            ):
                chunks = (
                    pivot_rows.slice(start, annulus_size)
                    for start in range(0, len(pivot_rows), annulus_size)
                )
                yield pa.RecordBatch.from_pylist(
                    [_build_annulus(chunk, pivots.shape[1]) for chunk in chunks], schema
                )

    schema = arrow_schema(_ANNULUS_SCHEMA)
    sort_key = ("pivot", "distance", "id")
    keyed = valid_df.mapInArrow(
        assign_pivots, "pivot BIGINT, distance DOUBLE, id BIGINT, vector ARRAY<BIGINT>"
    )
    annuli = (
        keyed.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .mapInArrow(pack_annuli, _ANNULUS_SCHEMA)
    )
    return PivotIndex(
        pivots, staged(annuli.withColumn("annulus", monotonically_increasing_id()))
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return each query's top `k` matches by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Vectors with the query's own id are excluded. Ranks start at 1, ties go to the smaller id, and a query with fewer
    than `k` candidates returns all of them. Scores are exact and clamped to the range of a long. Queries with a null
    id, vector or component are dropped and the rest are deduplicated. Different vectors that share an id are ranked
    as separate queries.
    """
    pivots = index.pivots

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], pivots.shape[1])
            distances = list_array(
                _compute_distances(matrix, pivots).ravel(),
                np.arange(len(batch) + 1) * len(pivots),
            )
            columns = [*batch.columns, _squared_lengths(matrix), distances]
            yield pa.record_batch(columns, ["id", "vector", "length", "distances"])

    schema = "id BIGINT, vector ARRAY<BIGINT>, length DOUBLE, distances ARRAY<DOUBLE>"
    with_distances = (
        _select_valid_vectors(queries, id_column, vector_column)
        .distinct()
        .mapInArrow(add_distances, schema)
    )
    keyed_queries = staged(
        with_distances.withColumn("query", monotonically_increasing_id())
    )
    num_blocks = keyed_queries.count() // _QUERIES_PER_BLOCK + 1
    query_pivots = keyed_queries.select(
        "*", posexplode("distances").alias("pivot", "distance")
    )
    metadata = index.annuli.select("annulus", "pivot", "inner", "outer", "longest")
    gap = greatest(
        col("inner") - col("distance"), col("distance") - col("outer"), lit(0.0)
    )

    nearest = query_pivots.filter(col("distance") == array_min("distances")).join(
        metadata, "pivot"
    )
    home_probe = min_by(
        struct("annulus", "id", "vector", "distance"), struct(gap, "annulus")
    )
    home_probes = staged(
        nearest.groupBy("query").agg(home_probe.alias("home")).select("query", "home.*")
    )
    home_hits = staged(
        _probe_annuli(
            home_probes.withColumn("floor", lit(_LOWEST)), index, k, num_blocks
        )
    )

    kth_scores = home_hits.groupBy("query").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    thresholds = home_probes.select("query", col("annulus").alias("home")).join(
        kth_scores, "query", "left"
    )
    thresholds = thresholds.withColumn("floor", coalesce("floor", lit(_LOWEST)))
    upper_bound = _score_upper_bound(
        col("length"), col("longest"), col("distance"), gap
    )
    candidates = (
        query_pivots.join(thresholds, "query")
        .join(metadata, "pivot")
        .filter(upper_bound >= col("floor"))
    )
    hits = home_hits.union(
        _probe_annuli(
            candidates.filter(col("annulus") != col("home")), index, k, num_blocks
        )
    )

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = rows.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return df.filter(col("id").isNotNull() & ~exists("vector", isnull))


def _score_upper_bound(query_sq_norm, longest, distance, gap):
    """Return an upper bound on a query's score for vectors at least `gap` away. Accepts Columns or NumPy arrays."""
    return (query_sq_norm + longest - gap * gap) / 2 + _TOLERANCE * (
        query_sq_norm + longest + distance * distance
    )


def _probe_annuli(
    probes_df: DataFrame, index: PivotIndex, k: int, num_blocks: int
) -> DataFrame:
    """Return the top `k` matches for each (query, annulus) pair, batching each annulus's queries into blocks."""
    probe = struct("query", "id", "vector", "distance", "floor")
    block = pmod(xxhash64("query"), lit(num_blocks)).alias("block")
    probe_blocks = probes_df.groupBy("annulus", block).agg(
        collect_list(probe).alias("visitors")
    )
    dimensions = index.pivots.shape[1]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, ids, distances, vectors in zip(*batch.columns, strict=True):
                ids = np.frombuffer(ids.as_buffer(), "<i8")
                distances = np.frombuffer(distances.as_buffer(), "<f8")
                itemsize = len(vectors.as_buffer()) // (len(ids) * dimensions)
                vectors = np.frombuffer(vectors.as_buffer(), f"<i{itemsize}").reshape(
                    len(ids), dimensions
                )
                yield _search_annulus(probes.values, ids, distances, vectors, k)

    joined = probe_blocks.join(index.annuli, "annulus").select(
        "visitors", "ids", "distances", "vectors"
    )
    return joined.mapInArrow(
        search_batches, "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"
    )


def _search_annulus(
    probes: pa.StructArray,
    ids: np.ndarray,
    distances: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Scan rings by descending upper bound for each query, stopping once the bound is below its k-th best score."""
    query_keys, query_ids, distance, floor = (
        probes.field(name).to_numpy() for name in ("query", "id", "distance", "floor")
    )
    queries = _to_matrix(probes.field("vector"), vectors.shape[1])
    starts = np.arange(0, len(ids), _RING_SIZE)
    inner = distances[starts]
    outer = np.maximum.reduceat(distances, starts)
    gaps = np.maximum(
        np.maximum(inner - distance[:, None], distance[:, None] - outer), 0
    )
    max_sq_norms = np.maximum.reduceat(_squared_lengths(vectors), starts)
    upper_bounds = _score_upper_bound(
        _squared_lengths(queries)[:, None], max_sq_norms, distance[:, None], gaps
    )

    top_scores = np.repeat(floor[:, None], k, axis=1)
    hits = [np.zeros((3, 0), np.int64)]
    for rings in np.argsort(-upper_bounds, axis=1).T:
        is_active = upper_bounds[np.arange(len(rings)), rings] >= top_scores[:, 0]
        for ring in np.unique(rings[is_active]):
            active = np.flatnonzero(is_active & (rings == ring))
            members = slice(starts[ring], starts[ring] + _RING_SIZE)
            scores = _inner_products(queries[active], vectors[members])
            not_self = query_ids[active, None] != ids[members]
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], np.where(not_self, scores, _LOWEST)]),
                -k,
                axis=1,
            )[:, -k:]
            row, column = np.nonzero(not_self & (scores >= top_scores[active, :1]))
            hits.append(
                np.stack([active[row], ids[members][column], scores[row, column]])
            )

    query_idx, vec_id, score = np.hstack(hits)
    order = np.lexsort((vec_id, -score, query_idx))
    run_starts, run_lengths = find_runs(query_idx[order])
    top_idx = order[concat_ranges(run_starts, np.minimum(run_lengths, k))]
    columns = [
        query_keys[query_idx[top_idx]],
        query_ids[query_idx[top_idx]],
        vec_id[top_idx],
        score[top_idx],
    ]
    return pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])


def _build_annulus(batch: pa.RecordBatch, dimensions: int) -> dict[str, object]:
    matrix = _to_matrix(batch["vector"], dimensions)
    distances = batch["distance"].to_numpy()
    smallest_dtype = np.min_scalar_type(min(int(matrix.min()), -int(matrix.max()) - 1))
    return {
        "pivot": batch["pivot"][0].as_py(),
        "inner": distances[0],
        "outer": distances[-1],
        "longest": _squared_lengths(matrix).max(),
        "ids": batch["id"].to_numpy().tobytes(),
        "distances": distances.tobytes(),
        "vectors": matrix.astype(smallest_dtype).tobytes(),
    }


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated. Truncated components would only be multiplied by zero."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_slice(vectors, 0, dimensions).flatten()
    sizes = np.minimum(sizes, dimensions)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[group_indices(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = (
        values.to_numpy()
    )
    return matrix


def _squared_lengths(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def _compute_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_lengths(matrix)[:, None]
        + _squared_lengths(pivots)
        - 2 * (matrix.astype(np.float64) @ pivots.T)
    )
    return np.sqrt(np.maximum(squared, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products in float64, falling back to Python integers if a partial sum could reach 2**53."""
    if _squared_lengths(queries).max() * _squared_lengths(vectors).max() < 2.0**104:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)


def _fit_centroids(sample: np.ndarray, iterations: int = 5) -> np.ndarray:
    """Fit k-means centroids, rounding them so that distances are reproducible across machines."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = np.unique(sample[: math.isqrt(len(sample))], axis=0).astype(np.float64)
    for _ in range(iterations):
        labels = _compute_distances(sample, centroids).argmin(axis=1)
        centroids = np.rint(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
