"""Streaming ingestion of scorer CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from creaseline.operators.scorer_files import (
    STATUS_OK,
    record_count,
    rejected_files,
    with_header,
)
from creaseline.sources.schemas import SCHEMAS, SOURCE_FILES
from creaseline.streaming.keyed_table import KeyedTable
from creaseline.streaming.running import start_foreach_batch

FILE_REGISTRY = KeyedTable(
    "file_register",
    "file_name STRING, files_received BIGINT, files_rejected BIGINT, current_file_id BIGINT, records BIGINT",
    keys=("file_name",),
)
ACCEPTED_FILES = KeyedTable("accepted_files", SCHEMAS[SOURCE_FILES], keys=("file_id",))
REJECTED_FILES = KeyedTable(
    "rejected_files", f"{SCHEMAS[SOURCE_FILES]}, reason STRING", keys=("file_id",)
)


def start_file_ingestion_streams(
    source_files: DataFrame, folder: str, *, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start streams that route incoming files to ACCEPTED_FILES or REJECTED_FILES and maintain FILE_REGISTRY.

    The registry tracks the latest accepted file for each file name, by `received_at`. The state store holds only a
    few numbers per name, never file contents.
    """
    is_accepted = col("status") == STATUS_OK
    latest_accepted = F.max(
        when(is_accepted, struct("received_at", "file_id", "records"))
    )
    registry_df = (
        with_header(source_files)
        .withColumn("records", record_count())
        .groupBy("file_name")
        .agg(
            count("*").alias("files_received"),
            count_if(~is_accepted).alias("files_rejected"),
            latest_accepted["file_id"].alias("current_file_id"),
            latest_accepted["records"].alias("records"),
        )
    )

    def upsert_registry(updates_df: DataFrame, batch_id: int) -> None:
        FILE_REGISTRY.upsert(updates_df, folder, revision=batch_id)

    def route_files(batch_df: DataFrame, batch_id: int) -> None:
        ACCEPTED_FILES.upsert(
            with_header(batch_df).filter(is_accepted), folder, revision=batch_id
        )
        REJECTED_FILES.upsert(rejected_files(batch_df), folder, revision=batch_id)

    return (
        start_foreach_batch(
            registry_df, folder, FILE_REGISTRY.name, upsert_registry, every
        ),
        start_foreach_batch(
            source_files, folder, ACCEPTED_FILES.name, route_files, every
        ),
    )


def read_latest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest accepted file per file name, with its contents, for `creaseline.operators.scorer_files`."""
    latest_file_ids = FILE_REGISTRY.read(spark, folder).select(
        col("current_file_id").alias("file_id")
    )
    return ACCEPTED_FILES.read(spark, folder).join(
        latest_file_ids, "file_id", "left_semi"
    )
