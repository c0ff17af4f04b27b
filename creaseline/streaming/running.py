"""Helpers for reading streaming sources and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creaseline.sources import files
from creaseline.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in `<folder>/<name>.parquet`, using the table's declared schema."""
    if not files.exists(spark, files.join(folder, f"{name}.parquet")):
        raise FileNotFoundError(
            f"{folder} has no file or folder {name}.parquet to follow"
        )
    return stream_files(spark, folder, name, files_per_batch=files_per_batch)


def stream_files(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files like `stream_table`, without requiring the table to exist."""
    # Use a glob so the path matches either a single file or a directory of files.
    path = files.join(folder, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch(df, batch_id)` on each micro-batch of new or changed rows. A restart may replay a batch.

    If `every` is a trigger interval such as '10 seconds', run until stopped. Otherwise, process available data and stop.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", files.join(folder, "checkpoints", name)
    ).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
