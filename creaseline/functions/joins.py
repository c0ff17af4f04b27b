"""Joins that handle data skew, such as one team or venue accounting for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate that has one row per join key.

    AQE broadcasts the summary if it is small at runtime, and otherwise splits skewed partitions across tasks. Skew
    handling requires both sides to come directly from a shuffle, so the rebalance hint gives the aggregate its own stage.
    """
    return df.join(summary_df.hint("rebalance"), list(join_keys), how)
