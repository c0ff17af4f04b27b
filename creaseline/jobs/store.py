"""Jobs that build the store from raw input and maintain it."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from creaseline.concurrency import run_in_parallel
from creaseline.functions.cricket import INNINGS
from creaseline.functions.numbers import totals
from creaseline.operators.cleaning import (
    clean_deliveries,
    clean_matches,
    enrich_deliveries,
)
from creaseline.operators.quality import data_quality_report
from creaseline.scorebook import Scorebook
from creaseline.sources import files
from creaseline.sources.changes import record_changes
from creaseline.sources.partitions import (
    COPARTITION_KEYS,
    PartitionedTable,
    copartition_balls_and_matches,
)
from creaseline.sources.raw import (
    build_default_lookup,
    find_input,
    resolve_lookup,
    read_lookup,
    read_raw_deliveries,
    read_raw_matches,
)
from creaseline.sources.schemas import DELIVERIES, HOME_CITIES, MATCHES, TEAM_ALIASES
from creaseline.sources.tables import (
    find_table,
    replace_table,
    create_small_dataframe,
    require_table_path,
    drop_table,
    write_store_table,
    write_table,
)
from creaseline.sources.versions import new_version, revised_version

log = logging.getLogger(__name__)

QUALITY_REPORT = "data_quality_report"
CLEAN_DELIVERIES = "clean_deliveries"
LOOKUPS = (TEAM_ALIASES, HOME_CITIES)

# Preferred sort order for each store table.
STORE_SORT_KEYS = {
    MATCHES: ("match_id",),
    DELIVERIES: (*INNINGS, "over_number", "ball"),
}


def write_default_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the built-in Indian league team aliases and home cities as starter lookup tables."""
    with new_version(spark, folder) as version:
        row_counts = [
            (
                name,
                write_table(build_default_lookup(spark, name), version, name).count(),
            )
            for name in LOOKUPS
        ]
    return create_small_dataframe(
        spark, row_counts, "table_name STRING, row_count BIGINT"
    )


def load_matches(
    spark: SparkSession, source: str, output: str, *, date_format: str | None = None
) -> DataFrame:
    """Clean the raw match records and overwrite the match table."""
    raw_matches = read_raw_matches(spark, source)
    aliases = resolve_lookup(spark, TEAM_ALIASES, source, output)
    with new_version(spark, output) as version:
        drop_table(spark, version, QUALITY_REPORT)
        return write_store_table(
            clean_matches(raw_matches, aliases, date_format=date_format),
            version,
            MATCHES,
        )


def load_deliveries(
    spark: SparkSession, source: str, output: str, *, derive_extras: bool = False
) -> DataFrame:
    """Clean the raw delivery records and overwrite `clean_deliveries`, without joining match details."""
    raw_deliveries = read_raw_deliveries(spark, source)
    aliases = resolve_lookup(spark, TEAM_ALIASES, source, output)
    return replace_table(
        clean_deliveries(raw_deliveries, aliases, derive_extras=derive_extras),
        output,
        CLEAN_DELIVERIES,
    )


def rebuild_store(
    spark: SparkSession,
    source: str,
    store: str,
    *,
    lookups: str | None = None,
    date_format: str | None = None,
    derive_extras: bool = False,
) -> DataFrame:
    """Overwrite both store tables with the cleaned raw input, write the quality report, and return a load summary.

    All inputs are opened before any write, so a missing input or match id column leaves the store unchanged. Team
    aliases and home cities are saved with the store. They come from `lookups` or the source, falling back to the
    store's existing lookups and then the built-in defaults. `date_format` is a Spark pattern such as dd/MM/yyyy, for
    dates that are not yyyy-MM-dd. `derive_extras` derives wides, no-balls and other extras from the extra type.
    """
    raw_matches = read_raw_matches(spark, source)
    raw_deliveries = read_raw_deliveries(spark, source)
    lookup_tables = {
        name: resolve_lookup(spark, name, lookups or source, store) for name in LOOKUPS
    }
    aliases = lookup_tables[TEAM_ALIASES]
    observation = Observation()
    with new_version(spark, store) as version:
        run_in_parallel(
            spark, lambda name: write_table(lookup_tables[name], version, name), LOOKUPS
        )
        matches = write_store_table(
            clean_matches(raw_matches, aliases, date_format=date_format),
            version,
            MATCHES,
        )
        require_unique_matches(matches)
        observed_df = raw_deliveries.observe(observation, count("*").alias("lines"))
        cleaned_df = clean_deliveries(observed_df, aliases, derive_extras=derive_extras)
        enriched_df = enrich_deliveries(
            *copartition_balls_and_matches(cleaned_df, matches, raw_deliveries),
            within=COPARTITION_KEYS,
        )
        deliveries = write_store_table(enriched_df, version, DELIVERIES)
        scorebook = Scorebook.of(cricket_matches=matches, deliveries=deliveries)
        report = write_table(data_quality_report(scorebook), version, QUALITY_REPORT)
    return _summarize_load(
        report, lines_read=raw_matches.count() + observation.get["lines"]
    )


def is_same_folder(store: str, output: str | None) -> bool:
    """Return whether `output` is unset or is the store path, meaning the job writes in place."""
    return output is None or posixpath.normpath(output) == posixpath.normpath(store)


def copy_lookups(spark: SparkSession, store: str, version: str) -> None:
    """Copy the store's existing lookup tables into `version`."""
    existing_lookups = [name for name in LOOKUPS if find_input(spark, store, name)]
    run_in_parallel(
        spark,
        lambda name: write_table(read_lookup(spark, store, name), version, name),
        existing_lookups,
    )


def require_unique_matches(matches: DataFrame) -> None:
    """Raise on a duplicate match id, which would fan out that match's deliveries in every join."""
    duplicate = matches.groupBy("match_id").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"match {duplicate['match_id']} occurs {duplicate['count']} times in the match table"
        )


def _summarize_load(report: DataFrame, lines_read: int) -> DataFrame:
    def get_metric(table: str, metric: str, value_column: str = "count_value"):
        return F.max(
            when(
                (col("table_name") == table) & (col("metric") == metric),
                col(value_column),
            )
        )

    match_rows = get_metric(MATCHES, "rows")
    delivery_rows = get_metric(DELIVERIES, "rows")
    return report.agg(
        match_rows.alias("match_rows"),
        delivery_rows.alias("delivery_rows"),
        (lines_read - match_rows - delivery_rows).alias("skipped_lines"),
        get_metric(MATCHES, "first_date", "date_value").alias("first_date"),
        get_metric(MATCHES, "last_date", "date_value").alias("last_date"),
        get_metric(MATCHES, "teams").alias("teams"),
        get_metric(DELIVERIES, "players").alias("players"),
    )


def is_complete(spark: SparkSession, store: str) -> bool:
    """Return whether both store tables exist. Unpublished versions and partial writes do not count."""
    paths = [find_table(spark, store, name) for name in (MATCHES, DELIVERIES)]
    return all(
        path and not files.exists(spark, files.join(path, "_temporary"))
        for path in paths
    )


def build_store_if_missing(
    spark: SparkSession,
    source: str,
    store: str,
    *,
    date_format: str | None = None,
    derive_extras: bool = False,
) -> DataFrame:
    """Build the store if it is missing or incomplete, and return match, delivery and run totals by season.

    If the store is already complete, it is left unchanged and the raw input is not opened.
    """
    if not is_complete(spark, store):
        log.info("%s holds no complete store; building it from %s", store, source)
        rebuild_store(
            spark, source, store, date_format=date_format, derive_extras=derive_extras
        )
    scorebook = Scorebook.open(spark, store)
    matches = scorebook.matches.selectExpr(
        "season", "1 AS match_rows", "0 AS delivery_rows", "0 AS total_runs"
    )
    deliveries = scorebook.deliveries.selectExpr(
        "season", "0 AS match_rows", "1 AS delivery_rows", "total_runs"
    )
    return totals(
        matches.unionByName(deliveries),
        ["season"],
        "match_rows",
        "delivery_rows",
        "total_runs",
    )


def compact_store(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Rewrite both tables sorted by `STORE_SORT_KEYS` and return their row and match counts.

    The compacted tables are plain Parquet that any tool can read, and reference no partitions of earlier versions.
    """
    with revised_version(spark, output or store) as version:
        paths = {
            name: require_table_path(spark, store, name) for name in STORE_SORT_KEYS
        }

        def compact_table(name: str) -> DataFrame:
            table = PartitionedTable.open(spark, paths[name])
            written_df = write_store_table(
                table.rows,
                version,
                name,
                columns=table.columns,
                order=STORE_SORT_KEYS[name],
            )
            count_exprs = count("*").alias("row_count"), count_distinct(
                "match_id"
            ).alias("matches")
            return written_df.agg(lit(name).alias("table_name"), *count_exprs)

        match_stats, delivery_stats = run_in_parallel(
            spark, compact_table, STORE_SORT_KEYS
        )
        if is_same_folder(store, output):
            record_changes(
                create_small_dataframe(spark, [], "match_id BIGINT"),
                paths[DELIVERIES],
                version,
            )
        else:
            copy_lookups(spark, store, version)
            drop_table(spark, version, QUALITY_REPORT)
    return match_stats.union(delivery_stats)
