"""Ingest scorer CSV files into tables. Invalid files are quarantined in a separate table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creaseline.functions.cricket import INNINGS
from creaseline.operators.scorer_files import (
    BALL_FILES,
    MATCH_FILES,
    check_file_headers,
    parse_delivery_records,
    parse_match_records,
    rejected_files,
)
from creaseline.sources.files import exists, join
from creaseline.sources.raw import resolve_lookup, read_inbox
from creaseline.sources.schemas import SOURCE_FILES, TEAM_ALIASES
from creaseline.sources.tables import read_table, write_table
from creaseline.sources.versions import new_version

log = logging.getLogger(__name__)

MATCH_COLUMNS = (
    "match_id",
    "season",
    "match_date",
    "team1",
    "team2",
    "winner",
    "venue",
    "neutral_venue",
)
BALL_COLUMNS = (
    *INNINGS,
    "over_number",
    "ball",
    "batsman",
    "bowler",
    "batsman_runs",
    "total_runs",
    "is_wicket",
)


def collect_scorer_files(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Append new CSVs from the inbox's `matches` and `deliveries` directories to `source_files`; validate all headers.

    The table is append-only, so `stream_file_intake` can stream from it. A modified file is treated as a resubmission.
    """
    path = join(output, f"{SOURCE_FILES}.parquet")
    new_files_df = read_inbox(spark, inbox)
    if exists(spark, path):
        new_files_df = new_files_df.join(
            spark.read.schema("file_id BIGINT").parquet(path), "file_id", "left_anti"
        )
    new_files_df.write.mode("append").parquet(path)
    return check_file_headers(spark.read.parquet(path))


def ingest_match_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest match files with varying schemas into `ingested_matches`; rejects go to `rejected_matches`."""
    files_df = read_table(spark, source, SOURCE_FILES)
    aliases_df = resolve_lookup(spark, TEAM_ALIASES, source)
    return _publish(
        parse_match_records(files_df, aliases_df, MATCH_COLUMNS),
        files_df,
        MATCH_FILES,
        output,
    )


def ingest_delivery_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest delivery files with varying schemas into `ingested_deliveries`; rejects go to `rejected_deliveries`."""
    files_df = read_table(spark, source, SOURCE_FILES)
    return _publish(
        parse_delivery_records(files_df, BALL_COLUMNS), files_df, BALL_FILES, output
    )


def _publish(
    records_df: DataFrame, files_df: DataFrame, file_kind: str, output: str
) -> DataFrame:
    with new_version(files_df.sparkSession, output) as version_dir:
        rejected_df = write_table(
            rejected_files(files_df.filter(col("file_kind") == file_kind)),
            version_dir,
            f"rejected_{file_kind}",
        )
        for reason, count in rejected_df.groupBy("reason").count().collect():
            log.warning(
                "%d files of %s were rejected as %s; see the table rejected_%s",
                count,
                file_kind,
                reason,
                file_kind,
            )
        return write_table(
            records_df.drop("received_at"), version_dir, f"ingested_{file_kind}"
        )
