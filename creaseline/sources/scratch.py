"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from creaseline.session import is_local
from creaseline.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("short_lived")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="creaseline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder under the checkpoint folder. It is deleted when the application exits."""
    folder = files.join(get_checkpoint_folder(spark), f"creaseline-{uuid.uuid4().hex}")
    files.create_temporary_folder(spark, folder)
    _scoped_scratch_paths.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the `with` block."""
    token = _scoped_scratch_paths.set(created_folders := [])
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in created_folders:
            files.remove_temporary_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage, enables column pruning in later queries, and gives the planner accurate size
    statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_folder(spark), "rows.parquet")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame within the `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
