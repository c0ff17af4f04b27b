"""Helpers for ratios, sums and variance. Division by zero always returns null."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)


def ratio(
    numerator: Column | str, denominator: Column | str, scale: float = 1
) -> Column:
    """Return `scale * numerator / denominator` as a double."""
    numerator_col = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator_col * float(scale), denominator)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`."""
    return ratio(part, total, 100)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def percent_where(condition: Column) -> Column:
    """Return an aggregate for the percentage of rows matching the condition. A null condition counts as false."""
    return percent(count_if(condition), F.count("*"))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching the condition, returning null if none match."""
    return F.sum(when(condition, col(col_name)))


def variance(col_name: str, *, sample: bool) -> Column:
    """Return an aggregate for the sample or population variance of an integer column.

    Sums of integers do not depend on task completion order, unlike the running mean in Spark's built-in variance.
    Identical values therefore give exactly 0, which matters for ratios that divide by the standard deviation.
    """
    value = col(col_name).cast("double")
    count = F.count(value).cast("double")
    total = F.sum(value)
    numerator = greatest(count * F.sum(value * value) - total * total, lit(0.0))
    return try_divide(numerator, count * (count - 1 if sample else count))


def sums(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({col_name}) AS {col_name}") for col_name in col_names]


def totals(
    df: DataFrame, group_keys: Sequence[str | Column], *col_names: str
) -> DataFrame:
    """Group by `group_keys` and sum the given columns."""
    return df.groupBy(*group_keys).agg(*sums(*col_names))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, falling back to `default`."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)
