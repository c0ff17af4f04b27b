"""Upserts and deletes on plain Parquet, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from creaseline.functions.ranking import first_per_group
from creaseline.sources import files
from creaseline.sources.tables import create_small_dataframe

SHARDS = 256
# A shard is compacted once its append count exceeds this threshold.
MAX_APPENDS = 12

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Changes are appended with a `revision`, and reads keep the highest revision per key.

    Writes are idempotent and order-independent, so a batch replayed after a restart is applied exactly once. A delete
    is a tombstone row flagged `deleted`, which is retained to supersede older changes that arrive late.

    `locality` is an integer SQL expression with the same value for rows that tend to change together. It partitions
    the files into shards, so a batch reads only the shards it affects. When a shard accumulates too many appends, the
    writer compacts its latest rows into a new generation, and older generations are never read again. Concurrent
    writers are not supported.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    locality: str = "0"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return (
            self._latest(self._changes(spark, folder))
            .filter(~col("deleted"))
            .select(*self._columns())
        )

    def upsert(
        self,
        rows: DataFrame,
        folder: str,
        revision: Column | int,
        deleted: Column | bool = False,
    ) -> None:
        """Insert or replace rows by key, writing tombstones for rows where `deleted` is true."""
        spark = rows.sparkSession
        meta_cols = (
            lit(revision).cast("bigint").alias("revision"),
            lit(deleted).alias("deleted"),
            self._shard(),
        )
        generations = self._generations(spark, folder)
        self._append(rows.select(*self._columns(), *meta_cols), folder, generations)
        paths = {
            shard: self._part(folder, shard, generation)
            for shard, generation in generations.items()
        }
        if shards_to_compact := [
            shard
            for shard, path in paths.items()
            if _count_appends(spark, path) > MAX_APPENDS
        ]:
            self.compact(spark, folder, shards_to_compact)

    def touched_by(self, batch_df: DataFrame, folder: str, group_col: str) -> DataFrame:
        """Return the latest rows, including tombstones, whose `group_col` value appears in the batch.

        `group_col` must determine the locality. At most SHARDS rows are collected to the driver. For an integer
        column, filtering on the batch's min/max range lets predicate pushdown skip older rows in these shards.
        """
        groups_df = batch_df.select(col(group_col).alias("wanted")).distinct()
        bounds = (
            batch_df.groupBy(self._shard())
            .agg(F.min(group_col).alias("low"), F.max(group_col).alias("high"))
            .collect()
        )
        stored_df = self._changes(
            batch_df.sparkSession, folder, [row.shard for row in bounds]
        )
        if bounds and isinstance(bounds[0].low, int):
            stored_df = stored_df.filter(
                col(group_col).between(
                    min(b.low for b in bounds), max(b.high for b in bounds)
                )
            )
        return self._latest(
            stored_df.join(
                groups_df, col(group_col).eqNullSafe(col("wanted")), "left_semi"
            )
        )

    def compact(
        self, spark: SparkSession, folder: str, shards: Iterable[int] | None = None
    ) -> None:
        """Rewrite the latest rows of `shards` (default: all) into a new generation, visible only once complete."""
        last_started = self._generations(spark, folder, shards, complete_only=False)
        generations = {
            shard: generation + 1 for shard, generation in last_started.items()
        }
        self._append(
            self._latest(self._changes(spark, folder, generations)), folder, generations
        )
        for shard, generation in generations.items():
            files.create_marker(
                spark, files.join(self._part(folder, shard, generation), _COMPLETE)
            )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _shard(self) -> Column:
        return expr(f"int(pmod({self.locality}, {SHARDS})) AS shard")

    def _path(self, folder: str) -> str:
        return files.join(folder, f"{self.name}.parquet")

    def _part(self, folder: str, shard: int, generation: int) -> str:
        return files.join(
            self._path(folder), f"shard={shard}", f"generation={generation}"
        )

    def _generations(
        self,
        spark: SparkSession,
        folder: str,
        shards: Iterable[int] | None = None,
        *,
        complete_only: bool = True,
    ) -> dict[int, int]:
        """Return the latest generation of each requested shard that exists. Generation 0 is always complete."""
        latest = {}
        target_shards = set(range(SHARDS) if shards is None else shards)
        for shard_dir in files.list_matching(spark, self._path(folder), "shard=*"):
            paths = (
                files.list_matching(spark, shard_dir, "generation=*")
                if _parse_partition_value(shard_dir) in target_shards
                else []
            )
            for path in sorted(paths, key=_parse_partition_value, reverse=True):
                if (
                    not complete_only
                    or _parse_partition_value(path) == 0
                    or files.exists(spark, files.join(path, _COMPLETE))
                ):
                    latest[_parse_partition_value(shard_dir)] = _parse_partition_value(
                        path
                    )
                    break
        return latest

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_group(changes_df, self.keys, [desc("revision")])

    def _changes(
        self, spark: SparkSession, folder: str, shards: Iterable[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, revision BIGINT, deleted BOOLEAN, shard INT, generation INT"
        paths = [
            self._part(folder, *partition)
            for partition in self._generations(spark, folder, shards).items()
        ]
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self._path(folder))
            .parquet(*paths)
        )

    def _append(
        self, changes_df: DataFrame, folder: str, generations: dict[int, int]
    ) -> None:
        """Append changes, rebalancing so small shards get one file per batch and large ones are split across tasks."""
        generations_sql = ", ".join(
            str(generations.get(shard, 0)) for shard in range(SHARDS)
        )
        output_df = changes_df.hint("rebalance", "shard").withColumn(
            "generation", expr(f"array({generations_sql})[shard]")
        )
        writer = output_df.sortWithinPartitions("shard", "generation", *self.keys).write
        writer.mode("append").partitionBy("shard", "generation").parquet(
            self._path(folder)
        )


def _parse_partition_value(partition: str) -> int:
    return int(partition.rpartition("=")[2])


def _count_appends(spark: SparkSession, part: str) -> int:
    """Count the writes to a partition directory. Spark uses the same random ID in every file name of a write."""
    return len(
        {
            posixpath.basename(path).split("-")[2]
            for path in files.list_matching(spark, part, "part-*")
        }
    )
