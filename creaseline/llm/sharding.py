"""Uniform shuffle into exact-size shards using a hypergeometric communication matrix (Gustedt, 2003).

Rows are hashed into blocks. The communication matrix holds the number of rows each block sends to each shard, sampled
from the distribution a uniform permutation induces given the block and shard sizes. Each block permutes its rows and
splits them according to its matrix row. After the exchange, each shard is permuted again.

Blocks are based on row hashes rather than Spark partitions, so task retries are deterministic. No task holds a whole
shard, and the full matrix exists only as a DataFrame.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from creaseline.llm.arrays import list_array
from creaseline.llm.frames import staged, unique_column_name

_MIN_BLOCKS = 1024
# The matrix is sampled in two stages: once across all block groups, then in one task per group for its blocks.
_BLOCKS_PER_GROUP = 256
# NumPy's hypergeometric sampler requires a population smaller than this.
_MAX_HYPERGEOMETRIC_POPULATION = 10**9


def assign_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, rows_per_block: int = 50_000
) -> DataFrame:
    """Shuffle rows uniformly, adding a zero-based `shard` and a contiguous `slot` index within each shard.

    Shard sizes differ by at most one row, with the larger shards first. With fewer rows than shards, the trailing
    shards are empty. Values pass through unchanged, so nulls, empty strings and long texts need no special handling.
    Duplicate rows get distinct positions but hash to the same block; add an id column to avoid skew. Empty input
    returns an empty result. The input is scanned twice and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_blocks = max(_MIN_BLOCKS, df.count() // rows_per_block)
    hashed = df.select(struct("*").alias("row")).withColumn(
        "draw", _row_hash("row", seed)
    )
    hashed = hashed.withColumn("block", pmod("draw", lit(num_blocks)))
    matrix = staged(
        _communication_matrix(staged(hashed.groupBy("block").count()), num_shards, seed)
    )

    ranked = hashed.withColumn(
        "rank",
        row_number().over(Window.partitionBy("block").orderBy("draw")).cast("long") - 1,
    )
    num_sections = -(-num_blocks // num_shards)
    routed = _assign_destinations(
        ranked.join(matrix, "block"), num_shards, num_sections, seed
    )
    section_window = Window.partitionBy("shard", "section").orderBy(
        "second_draw", "draw"
    )
    numbered = routed.select(
        "row",
        "shard",
        "section",
        (row_number().over(section_window) - 1).alias("place"),
    )

    # Destinations depend only on block and rank, so section sizes can be computed without rescanning the input.
    ranks = matrix.withColumn(
        "rank", explode(sequence(lit(0), element_at("ends", -1) - 1))
    )
    sizes = (
        _assign_destinations(ranks, num_shards, num_sections, seed)
        .groupBy("shard", "section")
        .count()
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("section")) - col(
        "count"
    )
    joined = numbered.join(
        sizes.select("shard", "section", offset.alias("before")), ["shard", "section"]
    )

    tmp_col = unique_column_name(df, "address")
    address = struct("shard", (col("before") + col("place")).alias("slot")).alias(
        tmp_col
    )
    return (
        joined.select("row.*", address)
        .withColumns({c: col(tmp_col)[c] for c in ("shard", "slot")})
        .drop(tmp_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_contingency_table(
    row_sums: np.ndarray, column_sums: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a contingency table with the given margins from the distribution induced by a uniform permutation."""
    matrix = np.zeros((len(row_sums), len(column_sums)), np.int64)
    remaining = np.array(column_sums, np.int64)
    for row, row_sum in zip(matrix, row_sums, strict=True):
        row += sample_multivariate_hypergeometric(remaining, int(row_sum), rng)
        remaining -= row
    return matrix


def sample_multivariate_hypergeometric(
    population: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for `num_draws` draws without replacement from a population of any size.

    Large populations are first reduced by binomial thinning, which yields a uniform subset of roughly the target size.
    If the subset is too large, sampling continues within it; otherwise the shortfall is drawn from its complement.
    """
    sampled = np.zeros_like(population)
    while num_draws and population.sum() >= _MAX_HYPERGEOMETRIC_POPULATION:
        subset = rng.binomial(population, num_draws / population.sum())
        if subset.sum() > num_draws:
            population = subset
        else:
            sampled = sampled + subset
            population = population - subset
            num_draws = num_draws - int(subset.sum())
    return (
        sampled + rng.multivariate_hypergeometric(population, num_draws)
        if num_draws
        else sampled
    )


def _row_hash(column: str, seed: int) -> Column:
    # Cast to string because Spark cannot hash map types.
    return xxhash64(lit(seed), col(column).cast("string"))


def _communication_matrix(
    block_sizes: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return one row per block, where `ends` holds the cumulative row counts it sends to the shards."""
    grouped = block_sizes.withColumn("group", floor(col("block") / _BLOCKS_PER_GROUP))
    group_sizes = dict(sorted(grouped.groupBy("group").sum("count").collect()))
    base_size, remainder = divmod(sum(group_sizes.values()), num_shards)
    shard_sizes = base_size + (np.arange(num_shards) < remainder)
    coarse = sample_contingency_table(
        np.array([*group_sizes.values()]), shard_sizes, np.random.default_rng([seed, 0])
    )
    group_margins = dict(zip(group_sizes, coarse, strict=True))

    def sample_group_matrix(blocks: pa.Table) -> pa.Table:
        blocks, group = blocks.sort_by("block"), blocks["group"][0].as_py()
        fine = sample_contingency_table(
            blocks["count"].to_numpy(),
            group_margins[group],
            np.random.default_rng([seed, group + 1]),
        )
        ends = list_array(
            fine.cumsum(axis=1).ravel(), np.arange(len(fine) + 1) * num_shards
        )
        return pa.table({"block": blocks["block"], "ends": ends})

    return grouped.groupBy("group").applyInArrow(
        sample_group_matrix, "block BIGINT, ends ARRAY<BIGINT>"
    )


def _assign_destinations(
    ranked: DataFrame, num_shards: int, num_sections: int, seed: int
) -> DataFrame:
    """Add the destination shard for each (block, rank), plus a random section and sort key within that shard."""

    def binary_search_step(shard: Column, step: Column) -> Column:
        return when(
            try_element_at("ends", shard + step) <= col("rank"), shard + step
        ).otherwise(shard)

    step_sizes = lit([2**power for power in reversed(range(num_shards.bit_length()))])
    sort_key = xxhash64(lit(seed), "block", "rank")
    return ranked.withColumns(
        {
            "shard": aggregate(step_sizes, lit(0), binary_search_step),
            "section": pmod(sort_key, lit(num_sections)),
            "second_draw": sort_key,
        }
    )
