"""Change data capture for a store's ball table, covering appended files and versions published by loads or merges."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from creaseline.sources import files
from creaseline.sources.changes import find_changed_matches
from creaseline.sources.partitions import PartitionedTable, read_rows
from creaseline.sources.schemas import DELIVERIES
from creaseline.sources.tables import require_table_path
from creaseline.sources.versions import PUBLISHED_MARKER, VERSION_PATTERN
from creaseline.streaming.running import start_foreach_batch, stream_files

_UNVERSIONED_TABLE = f"{DELIVERIES}.parquet"


@dataclass(frozen=True)
class BallChanges:
    """Ball rows with a `sign` of 1 (insert) or -1 (retraction). `afresh` marks a full refresh replacing all prior rows."""

    balls: DataFrame
    afresh: bool = False


def start_store_change_stream(
    spark: SparkSession,
    store: str,
    folder: str,
    name: str,
    process_changes: Callable[[BallChanges, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_changes(changes, batch_id)` when the ball table changes. A replayed batch has the same changes.

    The stream reads the files of an unversioned ball table and the markers of published versions. After merges, it
    reads only the before and after rows of the changed matches. A rebuild triggers a full refresh.
    """
    require_table_path(spark, store, DELIVERIES)
    markers_df = spark.readStream.text(
        files.join(store, VERSION_PATTERN, PUBLISHED_MARKER)
    ).toDF("published")
    events_df = stream_files(spark, store, DELIVERIES).unionByName(
        markers_df, allowMissingColumns=True
    )

    def pin_table(batch_id: int) -> str:
        """Return the batch's table path, checkpointing it first as newer versions may be published before a replay."""
        checkpoint_path = files.join(
            folder, "checkpoints", f"{name}-tables", str(batch_id)
        )
        if not files.exists(spark, checkpoint_path):
            files.write_text(
                spark,
                checkpoint_path,
                posixpath.relpath(require_table_path(spark, store, DELIVERIES), store),
            )
        return files.read_text(spark, checkpoint_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        old_table = pin_table(batch_id - 1) if batch_id else _UNVERSIONED_TABLE
        new_table = pin_table(batch_id)
        if new_table == _UNVERSIONED_TABLE:
            process_changes(
                BallChanges(
                    batch_df.filter(isnull("published")).withColumn("sign", lit(1))
                ),
                batch_id,
            )
        elif new_table != old_table:
            process_changes(
                _diff_versions(batch_df.sparkSession, store, old_table, new_table),
                batch_id,
            )

    return start_foreach_batch(events_df, folder, name, process_batch, every)


def _diff_versions(
    spark: SparkSession, store: str, old_table: str, new_table: str
) -> BallChanges:
    # An unversioned table may have been only partially consumed, and an old version may have expired.
    can_diff = old_table != _UNVERSIONED_TABLE and files.exists(
        spark, files.join(store, old_table)
    )
    changed_matches_df = (
        find_changed_matches(spark, store, old_table, new_table) if can_diff else None
    )
    if changed_matches_df is None:
        return BallChanges(
            read_rows(spark, files.join(store, new_table)).withColumn("sign", lit(1)),
            afresh=True,
        )

    def read_changed_rows(table: str, sign: int) -> DataFrame:
        affected_df, _ = PartitionedTable.open(
            spark, files.join(store, table)
        ).split_by(changed_matches_df)
        return affected_df.join(changed_matches_df, "match_id", "left_semi").withColumn(
            "sign", lit(sign)
        )

    return BallChanges(
        read_changed_rows(new_table, 1).unionByName(read_changed_rows(old_table, -1))
    )
