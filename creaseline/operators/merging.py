"""Upsert a cleaned batch into stored tables by `match_id`. An incoming match replaces all of its existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, isnull, struct, when

from creaseline.operators.cleaning import select_match_context


def select_distinct_match_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null match ids."""
    return df.select("match_id").dropna().distinct()


def classify_merge_actions(
    existing_df: DataFrame, incoming_df: DataFrame, *, if_both: str
) -> DataFrame:
    """Return each match's `merge_action`: 'kept' (existing only), 'inserted' (incoming only) or `if_both`."""
    match_ids = existing_df.selectExpr("match_id", "false AS dropped").union(
        incoming_df.selectExpr("match_id", "true")
    )
    action = (
        when(bool_and("dropped"), "inserted")
        .when(bool_or("dropped"), if_both)
        .otherwise("kept")
    )
    return match_ids.groupBy("match_id").agg(action.alias("merge_action"))


def exclude_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows whose `match_id` is not in `matches`."""
    return df.join(matches, "match_id", "left_anti").select(*df.columns)


def append_incoming_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Append incoming rows to the existing ones, dropping extra columns and filling missing ones with null."""
    aligned_df = incoming_df.select(
        *(name for name in existing_df.columns if name in incoming_df.columns)
    )
    return existing_df.unionByName(aligned_df, allowMissingColumns=True)


def update_match_context(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Refresh the denormalised match columns on deliveries from `matches`, leaving unmatched rows unchanged."""
    context = select_match_context(matches)
    context_columns = [name for name in context.columns[1:] if name in balls.columns]
    updates_df = context.select("match_id", struct(*context_columns).alias("_now"))
    updated_columns = {
        name: when(isnull("_now"), col(name)).otherwise(col("_now")[name])
        for name in context_columns
    }
    return (
        balls.join(updates_df, "match_id", "left")
        .withColumns(updated_columns)
        .select(*balls.columns)
    )
