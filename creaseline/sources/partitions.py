"""Partition layout and incremental partition rewrites for the store's tables.

Matches and balls are partitioned by `match_block`, a range of consecutive match ids. The partitions affected by an
incoming batch can therefore be derived from its ids without a table scan. The column is hidden from readers. A table
that its owner has partitioned by other columns keeps that partitioning.

A fully written table is plain partitioned Parquet. An incrementally updated table contains only its rewritten
partitions, under `_rewritten`, and a `_partitions.json` manifest of all its partitions, including the unchanged ones
in earlier versions of the same store. Other Parquet readers ignore both paths, so they find no table instead of
reading a partial one.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    explode,
    expr,
    from_json,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sequence,
)
from pyspark.sql.types import StructType

from creaseline.sources import files

MATCH_BLOCK = "match_block"
MATCHES_PER_BLOCK = 1024
# Block numbers wrap around, so a table never has more partitions than this.
BLOCKS = 4096
# Target average number of rows per task in a sorted write.
ROWS_PER_SORT = 2**19
# Columns added by `copartition_balls_and_matches`.
COPARTITION_KEYS = (MATCH_BLOCK, "_task")

_REWRITTEN = "_rewritten/rows"
_PARTITION_LIST = "_partitions.json"


@dataclass(frozen=True)
class PartitionedTable:
    """A snapshot of a table's rows, partition columns and top-level partition folders, taken when it is opened."""

    path: str
    rows: DataFrame
    columns: list[str]
    partitions: list[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PartitionedTable:
        """Open the table at a path. `columns` and `partitions` are empty for an unpartitioned table."""
        manifest = _read_partition_manifest(spark, path)
        partitions = (
            manifest[1] if manifest else files.list_matching(spark, path, "*=*")
        )
        columns, level_paths = [], partitions
        while level_paths:
            columns.append(posixpath.basename(level_paths[0]).split("=")[0])
            level_paths = files.list_matching(spark, level_paths[0], "*=*")
        return cls(path, read_rows(spark, path), columns, partitions)

    def split_by(self, matches: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return all rows of the partitions that may contain these matches, and the unaffected partitions' paths."""
        if not self.partitions:
            return self.rows, []
        if self.columns[0] == MATCH_BLOCK:
            names_df = matches.select(concat(lit(f"{MATCH_BLOCK}="), match_block()))
        else:
            name_col = regexp_extract(
                input_file_name(), rf".*/(\Q{self.columns[0]}\E=[^/]*)/", 1
            ).alias("name")
            names_df = (
                self.rows.select("match_id", name_col)
                .join(matches, "match_id", "left_semi")
                .select("name")
            )
        affected_names = {unquote(name) for (name,) in names_df.distinct().collect()}
        affected = [
            folder
            for folder in self.partitions
            if posixpath.basename(folder) in affected_names
        ]
        unaffected = [
            folder
            for folder in self.partitions
            if posixpath.basename(folder) not in affected_names
        ]
        rows = (
            _read_partitions(self.rows.sparkSession, self.rows.schema, affected)
            if affected
            else self.rows.limit(0)
        )
        return rows, unaffected


def match_block() -> Column:
    """Return an expression that derives the partition value from `match_id`."""
    return expr(f"pmod(match_id div {MATCHES_PER_BLOCK}, {BLOCKS})")


def copartition_balls_and_matches(
    balls: DataFrame, matches: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Repartition balls by write task, and replicate each match to every task that may contain its balls.

    Joining the results on COPARTITION_KEYS and `match_id` needs no further shuffle, and the write reuses the join's
    sort order. Each ball is therefore shuffled and sorted once, before the match columns are added, regardless of the
    number of matches.

    Block sizes are estimated from `lines`, the source rows of `balls`, which are cheaper to count. Small blocks share
    a task, and large blocks are salted by `line_id`.
    """
    match_ids = lines.select("match_id").union(matches.select("match_id"))
    block_sizes = dict(match_ids.groupBy(match_block()).count().collect())
    starts, spans = _allocate_tasks_to_blocks(
        block_sizes, balls.sparkSession.sparkContext.defaultParallelism
    )
    start, span = (
        from_json(lit(json.dumps(values)), "ARRAY<INT>")[match_block()]
        for values in (starts, spans)
    )

    def repartition_by_task(rows: DataFrame, task_id: Column) -> DataFrame:
        keyed_df = rows.select(
            "*", match_block().alias(MATCH_BLOCK), task_id.alias("_task")
        )
        return keyed_df.repartitionById(starts[-1] + spans[-1], "_task")

    ball_task_id = start + pmod(expr("hash(line_id div 1024)"), span)
    return repartition_by_task(balls, ball_task_id), repartition_by_task(
        matches, explode(sequence(start, start + span - 1))
    ).hint("merge")


def _allocate_tasks_to_blocks(
    block_sizes: Mapping[int, int], num_cores: int
) -> tuple[list[int], list[int]]:
    """Return the first task id and the task count for each block."""
    rows_per_task = min(ROWS_PER_SORT, sum(block_sizes.values()) / num_cores)
    starts = []
    spans = []
    task_id = 0
    assigned_rows = 0
    for size in (block_sizes.get(block, 0) for block in range(BLOCKS)):
        if (
            size
            and assigned_rows
            and (assigned_rows >= rows_per_task or size > ROWS_PER_SORT)
        ):
            task_id, assigned_rows = task_id + 1, 0
        starts.append(task_id)
        spans.append(max(1, -(-size // ROWS_PER_SORT)))
        task_id = task_id + spans[-1] - 1
        assigned_rows = assigned_rows + size
    return starts, spans


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at a path, using its partition manifest if it has one."""
    manifest = _read_partition_manifest(spark, path)
    return (
        _read_partitions(spark, *manifest)
        if manifest
        else spark.read.parquet(path).drop(MATCH_BLOCK)
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    columns: Sequence[str] = (),
    *,
    carried: Sequence[str] = (),
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Write a table to `<store>/<version>/<table>`, partitioned by match block by default, and read it back.

    `carried` lists existing partitions in the same store to include by reference. Without an `order`, a small
    partition is written as one file, and a large one is split across tasks. Rows that already have the
    COPARTITION_KEYS from `copartition_balls_and_matches` are written without another shuffle.
    """
    spark = rows.sparkSession
    columns = list(columns or [MATCH_BLOCK])
    if set(COPARTITION_KEYS) <= set(rows.columns):
        output_df = rows.drop("_task")
        rows = rows.drop(*COPARTITION_KEYS)
    else:
        output_df = (
            rows.withColumn(MATCH_BLOCK, match_block())
            if MATCH_BLOCK in columns
            else rows
        )
        output_df = (
            _range_partition_and_sort(output_df, columns, order)
            if order
            else output_df.hint("rebalance", *columns)
        )
    output_path = files.join(path, _REWRITTEN) if carried else path
    output_df.write.partitionBy(*columns).parquet(output_path)

    partitions = [*carried, *files.list_matching(spark, output_path, "*=*")]
    if carried:
        relative_paths = sorted(
            posixpath.relpath(folder, _get_store_root(path)) for folder in partitions
        )
        manifest = {"schema": rows.schema.jsonValue(), "partitions": relative_paths}
        files.write_text(
            spark, files.join(path, _PARTITION_LIST), json.dumps(manifest, indent=1)
        )
        return _read_partitions(spark, rows.schema, partitions)
    if not partitions:
        # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
        rows.limit(0).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _range_partition_and_sort(
    rows: DataFrame, columns: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Repartition and sort rows so that tasks hold non-overlapping ranges of each table partition.

    The task count scales with the row count so that each sort fits in memory. When there are many small partitions,
    hash partitioning is used instead, which avoids the scan of all columns that Spark runs to sample range boundaries.
    """
    partition_sizes = rows.groupBy(*columns).agg(count("*").alias("_rows"))
    total_rows, max_partition_rows = (
        partition_sizes.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
    )
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-total_rows // ROWS_PER_SORT),
    )
    if max_partition_rows * num_tasks <= total_rows:
        return rows.repartition(num_tasks, *columns).sortWithinPartitions(
            *columns, *order
        )
    # Break ties by scan position so that heavily duplicated rows still spread across tasks.
    scan_position = monotonically_increasing_id()
    if total_rows <= ROWS_PER_SORT:
        return rows.orderBy(*columns, *order, scan_position)
    partitioned_df = rows.withColumn("_place", scan_position).repartitionByRange(
        num_tasks, *columns, *order, "_place"
    )
    return partitioned_df.drop("_place").sortWithinPartitions(*columns, *order)


def _get_store_root(path: str) -> str:
    return posixpath.dirname(posixpath.dirname(path))


def _read_partition_manifest(
    spark: SparkSession, path: str
) -> tuple[StructType, list[str]] | None:
    text = files.read_text(spark, files.join(path, _PARTITION_LIST))
    if text is None:
        return None
    manifest = json.loads(text)
    return StructType.fromJson(manifest["schema"]), [
        files.join(_get_store_root(path), name) for name in manifest["partitions"]
    ]


def _read_partitions(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    if posixpath.basename(folders[0]).startswith(f"{MATCH_BLOCK}="):
        return spark.read.schema(schema).parquet(*folders)
    # Spark's partition discovery only supports a single base path per read.
    dfs = (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*partition_paths)
        .select(*schema.names)
        for base_path, partition_paths in groupby(sorted(folders), posixpath.dirname)
    )
    return reduce(DataFrame.union, dfs)
