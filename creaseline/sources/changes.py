"""Per-version change tracking for the deliveries table, so that downstream consumers can avoid a full table scan."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from creaseline.sources import files

_CHANGED_MATCHES = "changed_matches.parquet"
_REVISED_TABLE = "_REVISES"


def record_changes(
    changed_matches: DataFrame, base_path: str, version_path: str
) -> None:
    """Record the IDs of all matches whose deliveries changed in a version, and its base table in the same store."""
    changed_matches.select("match_id").write.parquet(
        files.join(version_path, _CHANGED_MATCHES)
    )
    relative_path = posixpath.relpath(base_path, posixpath.dirname(version_path))
    files.write_text(
        changed_matches.sparkSession,
        files.join(version_path, _REVISED_TABLE),
        relative_path,
    )


def find_changed_matches(
    spark: SparkSession, store_path: str, base_path: str, current_path: str
) -> DataFrame | None:
    """Return the IDs of matches that may differ between two versions of the deliveries table.

    The two paths must be distinct and relative to the store. Return None if the base is not an ancestor version.
    """
    change_log_paths = []
    while current_path != base_path:
        version_path = files.join(store_path, posixpath.dirname(current_path))
        current_path = files.read_text(spark, files.join(version_path, _REVISED_TABLE))
        if current_path is None:
            return None
        change_log_paths.append(files.join(version_path, _CHANGED_MATCHES))
    return spark.read.schema("match_id BIGINT").parquet(*change_log_paths)
