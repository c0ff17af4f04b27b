"""Top-N and row numbering helpers that stay distributed on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from creaseline.sources.scratch import materialize


def desc_with_tie_breaks(metric: str, *tie_breakers: str) -> list[Column]:
    """Return sort expressions for the metric descending, then the tie-breakers ascending with nulls last."""
    return [desc(metric), *(asc_nulls_last(col_name) for col_name in tie_breakers)]


def top(df: DataFrame, n: int, metric: str, *tie_breakers: str) -> DataFrame:
    """Return the `n` rows with the highest `metric`."""
    return df.orderBy(*desc_with_tie_breaks(metric, *tie_breakers)).limit(n)


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit before and after the shuffle, so each task shuffles at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_keys, order_by, 1, "_place").drop("_place")


def flag_top_n(
    df: DataFrame, key_col: str, order_by: Sequence[Column], n: int, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for the first `n` rows. Ties are broken by `key_col`, which must be unique and non-null."""
    df = materialize(df)
    top_df = (
        df.orderBy(*order_by, key_col)
        .limit(n)
        .select(key_col, lit(True).alias(flag_col))
    )
    return df.join(top_df, key_col, "left").fillna({flag_col: False})


def with_row_number(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per group without shuffling a whole group to a single task, as a window would.

    Rows are sorted into evenly sized range partitions. A row's number is its offset within the partition plus its
    group's row count in earlier partitions. The sorted rows are materialized first because partition bounds are sampled,
    and both reads must see the same bounds, even after an executor is lost. Group keys must not be null.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group_keys, *order_by)
        .sortWithinPartitions(*group_keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats_df = sorted_df.groupBy(*group_keys, "_range").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last_row")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_keys).orderBy("_range")
    )
    offsets_df = partition_stats_df.select(
        *group_keys, "_range", (cumulative_count - col("_last_row")).alias("_shift")
    )
    return sorted_df.join(offsets_df, [*group_keys, "_range"]).select(
        *df.columns, (col("_row") + col("_shift")).alias(rank_col)
    )


def exact_medians(df: DataFrame, col_names: Sequence[str]) -> list[float | None]:
    """Compute each column's exact median by distributed ranking, since Spark's built-in gathers values in one task."""
    values_df = (
        df.select(*col_names).unpivot([], list(col_names), "name", "value").dropna()
    )
    ranked_df = with_row_number(values_df, ["name"], [asc("value")], "place")
    midpoints_df = values_df.groupBy("name").agg(((count("*") + 1) / 2).alias("middle"))
    middle_values_df = ranked_df.join(midpoints_df, "name").filter(
        F.abs(col("place") - col("middle")) < 1
    )
    medians = dict(middle_values_df.groupBy("name").agg(avg("value")).collect())
    return [medians.get(col_name) for col_name in col_names]
