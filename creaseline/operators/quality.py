"""Data quality profiling of the stored tables, for review after each load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from creaseline.scorebook import Scorebook
from creaseline.sources.schemas import (
    DELIVERIES,
    MATCH_TEAM_COLUMNS,
    MATCHES,
    PLAYER_COLUMNS,
)


def data_quality_report(book: Scorebook, *, worst_columns: int = 10) -> DataFrame:
    """Profile the stored tables: shape, date range, distinct teams and players, and the columns with most nulls."""
    matches = book.matches
    deliveries = book.deliveries
    date_metrics = [
        _build_metric_struct("first_date", date="min(match_date)"),
        _build_metric_struct("last_date", date="max(match_date)"),
    ]
    return (
        _profile_table(matches, MATCHES, worst_columns, date_metrics)
        .union(_count_distinct_names(matches, MATCHES, "teams", MATCH_TEAM_COLUMNS))
        .union(_profile_table(deliveries, DELIVERIES, worst_columns))
        .union(_count_distinct_names(deliveries, DELIVERIES, "players", PLAYER_COLUMNS))
    )


def _build_metric_struct(
    metric: str, count: str = "NULL", date: str = "NULL", column: str = "''"
) -> str:
    """Build the SQL struct for one report row. `count`, `date` and `column` are SQL expressions."""
    value_fields = f"bigint({count}) AS count_value, date({date}) AS date_value"
    return f"struct('{metric}' AS metric, {column} AS column_name, {value_fields})"


def _profile_table(
    df: DataFrame,
    table_name: str,
    worst_columns: int,
    extra_metrics: Sequence[str] = (),
) -> DataFrame:
    """Compute a table's row, column and null counts in a single pass."""
    table_metrics = [
        _build_metric_struct("rows", "count(*)"),
        _build_metric_struct("columns", str(len(df.columns))),
        *extra_metrics,
    ]
    stats_df = df.agg(
        expr(f"array({', '.join(table_metrics)}) AS shape"),
        expr(
            f"array({', '.join(f'count(`{column}`)' for column in df.columns)}) AS filled"
        ),
        lit(df.columns).alias("name"),
        F.count("*").alias("row_count"),
    )
    sparsest_columns = (
        f"slice(sort_array(arrays_zip(filled, name)), 1, {worst_columns})"
    )
    null_metrics = f"transform({sparsest_columns}, it -> {_build_metric_struct('nulls', 'row_count - it.filled', column='it.name')})"
    return stats_df.selectExpr(
        f"'{table_name}' AS table_name", f"inline(shape || {null_metrics})"
    )


def _count_distinct_names(
    df: DataFrame, table_name: str, metric: str, columns: Sequence[str]
) -> DataFrame:
    names_df = df.select(explode(array(*columns)).alias("name"))
    return names_df.selectExpr(
        f"{_build_metric_struct(metric, 'count(DISTINCT name)')} AS fact"
    ).select(lit(table_name), "fact.*")
