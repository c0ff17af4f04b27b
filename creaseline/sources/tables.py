"""Read and write Parquet tables by name.

A table `name` resolves to the file or folder `name.parquet` in a folder's current version.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creaseline.sources import files, partitions, versions

# An input below this size often has a single row group, which a scan cannot split.
_SMALL_INPUT_BYTES = 16 * 2**20
_BYTES_PER_TASK = 128 * 2**10


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table, or None if the folder has no such table."""
    return versions.find_current(spark, folder, f"{name}.parquet")


def require_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table, or raise FileNotFoundError if it is missing."""
    path = find_table(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"{folder} has no table {name}")
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the columns it was written with."""
    return partitions.read_rows(spark, require_table_path(spark, folder, name))


def write_table(rows: DataFrame, version: str, name: str) -> DataFrame:
    """Write a table to an unpublished version and read it back."""
    path = files.join(version, f"{name}.parquet")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_store_table(
    rows: DataFrame, version: str, name: str, **layout: Sequence[Column | str]
) -> DataFrame:
    """Write matches or balls like `write_table`, but partitioned. Passes `layout` to `partitions.write_partitioned`."""
    return partitions.write_partitioned(
        rows, files.join(version, f"{name}.parquet"), **layout
    )


def drop_table(spark: SparkSession, version: str, name: str) -> None:
    """Write a tombstone that hides the table from this version onward, until it is written again."""
    versions.write_tombstone(spark, version, f"{name}.parquet")


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or replace a table by publishing a new version, and read it back."""
    with versions.new_version(rows.sparkSession, folder) as version:
        return write_table(rows, version, name)


def repartition_small_input(rows: DataFrame, partition_key: Column | str) -> DataFrame:
    """Repartition a small input to parallelise expensive work. Larger inputs are already split by the scan."""
    size_bytes = (
        rows._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    num_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    return (
        rows.repartition(num_tasks, partition_key)
        if num_tasks > 1 and size_bytes < _SMALL_INPUT_BYTES
        else rows
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
