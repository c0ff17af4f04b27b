"""Incrementally merge a data drop (an incoming batch) into a store.

The merged table is published as a new version of `output`, which defaults to the store. An in-place merge rewrites
only the partitions containing a changed match; any other output gets a full table. Existing files are never modified,
so an interrupted merge loses no data, and merging is idempotent. The store's quality report is stale after a merge
and is dropped.

The incoming matches and match ids are materialized to scratch storage first so that Spark knows their size. If they
are small enough to broadcast, the existing deliveries are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from creaseline.concurrency import run_in_parallel
from creaseline.functions.cricket import INNINGS
from creaseline.functions.ranking import first_per_group
from creaseline.jobs.store import QUALITY_REPORT, copy_lookups, is_same_folder
from creaseline.operators import scorer_files
from creaseline.operators.cleaning import (
    clean_deliveries,
    clean_matches,
    enrich_deliveries,
    standardise_team_names,
)
from creaseline.operators.merging import (
    select_distinct_match_ids,
    classify_merge_actions,
    append_incoming_rows,
    update_match_context,
    exclude_matches,
)
from creaseline.scorebook import Scorebook
from creaseline.sources.changes import record_changes
from creaseline.sources.partitions import PartitionedTable
from creaseline.sources.raw import resolve_lookup, read_raw_deliveries, read_raw_matches
from creaseline.sources.schemas import (
    BALL_TEAM_COLUMNS,
    DELIVERIES,
    MATCHES,
    SOURCE_FILES,
    TEAM_ALIASES,
    column_names,
)
from creaseline.sources.scratch import materialize
from creaseline.sources.tables import (
    read_table,
    require_table_path,
    drop_table,
    write_store_table,
)
from creaseline.sources.versions import revised_version


@dataclass(frozen=True)
class IncomingBatch:
    """A cleaned batch: one row per match, the deliveries, and the distinct match ids of those deliveries."""

    matches: DataFrame
    balls: DataFrame
    rescored: DataFrame


@dataclass(frozen=True)
class _Revision:
    """An in-progress version derived from a store's current tables."""

    spark: SparkSession
    store: str
    version: str
    in_place: bool
    _opened: dict[str, PartitionedTable] = field(default_factory=dict)

    def stored(self, name: str) -> PartitionedTable:
        """Return a store table, memoized because opening it lists all of its partitions."""
        if name not in self._opened:
            self._opened[name] = PartitionedTable.open(
                self.spark, require_table_path(self.spark, self.store, name)
            )
        return self._opened[name]

    def scorebook(self) -> Scorebook:
        """Return the pre-merge snapshot of the store."""
        return Scorebook.of(
            **{name: self.stored(name).rows for name in (MATCHES, DELIVERIES)}
        )

    def rewrite(
        self,
        name: str,
        changed_matches: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `merge_fn` to the existing rows and write the result. It must only affect `changed_matches`."""
        table = self.stored(name)
        affected_rows, unchanged_partitions = (
            table.split_by(changed_matches) if self.in_place else (table.rows, [])
        )
        if self.in_place and name == DELIVERIES:
            record_changes(changed_matches, table.path, self.version)
        return write_store_table(
            merge_fn(affected_rows),
            self.version,
            name,
            columns=table.columns,
            carried=unchanged_partitions,
        )


@contextmanager
def _open_revision(
    spark: SparkSession, store: str, output: str | None
) -> Iterator[_Revision]:
    with revised_version(spark, output or store) as version:
        drop_table(spark, version, QUALITY_REPORT)
        yield _Revision(spark, store, version, is_same_folder(store, output))


def upsert_matches(
    spark: SparkSession,
    source: str,
    store: str,
    output: str | None = None,
    *,
    date_format: str | None = None,
) -> DataFrame:
    """Upsert the incoming matches and return every match with its merge action: inserted, updated or kept."""
    raw_matches = read_raw_matches(spark, source)
    aliases = resolve_lookup(spark, TEAM_ALIASES, source, store)
    drop = materialize(clean_matches(raw_matches, aliases, date_format=date_format))
    with _open_revision(spark, store, output) as revision:
        existing = revision.stored(MATCHES).rows
        merged = revision.rewrite(MATCHES, drop, lambda df: _upsert_matches(df, drop))
    return merged.join(
        classify_merge_actions(existing, drop, if_both="updated"), "match_id"
    ).select(
        "match_id",
        "merge_action",
        "season",
        "match_date",
        "team1",
        "team2",
        "winner",
        "venue",
    )


def merge_deliveries(
    spark: SparkSession,
    source: str,
    store: str,
    output: str | None = None,
    *,
    date_format: str | None = None,
    derive_extras: bool = False,
) -> DataFrame:
    """Replace all deliveries of each incoming match; return innings totals labelled inserted, replaced or kept."""
    drop = _load_raw_batch(spark, source, store, date_format, derive_extras)
    with _open_revision(spark, store, output) as revision:
        scorebook = revision.scorebook()
        merged = revision.rewrite(
            DELIVERIES,
            drop.rescored,
            lambda df: _upsert_deliveries(df, scorebook.matches, drop),
        )
    innings_totals = merged.groupBy(*INNINGS).agg(
        count("*").alias("delivery_rows"),
        F.sum("total_runs").alias("runs"),
        count_if(col("is_wicket") == 1).alias("wickets"),
    )
    actions = classify_merge_actions(
        scorebook.deliveries, drop.rescored, if_both="replaced"
    )
    return innings_totals.join(actions, "match_id").select(
        *INNINGS, "merge_action", "delivery_rows", "runs", "wickets"
    )


def merge_drop(
    spark: SparkSession,
    source: str,
    store: str,
    output: str | None = None,
    *,
    date_format: str | None = None,
    derive_extras: bool = False,
) -> DataFrame:
    """Merge matches and deliveries, publish them in one version, and return match counts by table and merge action.

    If a match is updated without new deliveries, its existing deliveries get the new season, venue and winner.
    """
    return _merge_batch(
        spark,
        _load_raw_batch(spark, source, store, date_format, derive_extras),
        store,
        output,
    )


def merge_scorer_files(
    spark: SparkSession, source: str, store: str, output: str | None = None
) -> DataFrame:
    """Merge scorer CSV files into the store as one batch and return match counts by table and merge action.

    A resent file replaces its earlier version. If a match appears in several files, the latest received is used.
    """
    return _merge_batch(spark, _load_scorer_batch(spark, source, store), store, output)


def _load_raw_batch(
    spark: SparkSession,
    source: str,
    store: str,
    date_format: str | None,
    derive_extras: bool,
) -> IncomingBatch:
    raw_deliveries = read_raw_deliveries(spark, source)
    aliases = resolve_lookup(spark, TEAM_ALIASES, source, store)
    matches = clean_matches(
        read_raw_matches(spark, source), aliases, date_format=date_format
    )
    matches, delivery_match_ids = run_in_parallel(
        spark, materialize, [matches, select_distinct_match_ids(raw_deliveries)]
    )
    return IncomingBatch(
        matches,
        clean_deliveries(raw_deliveries, aliases, derive_extras=derive_extras),
        delivery_match_ids,
    )


def _load_scorer_batch(spark: SparkSession, source: str, store: str) -> IncomingBatch:
    source_files = read_table(spark, source, SOURCE_FILES)
    aliases = resolve_lookup(spark, TEAM_ALIASES, source, store)
    latest_file_ids = materialize(scorer_files.get_latest_file_ids(source_files))
    latest_files = source_files.join(latest_file_ids, "file_id", "left_semi")
    matches = scorer_files.parse_match_records(
        latest_files, aliases, column_names(MATCHES)
    )
    deliveries = scorer_files.parse_delivery_records(
        latest_files, column_names(DELIVERIES)
    )
    deliveries = standardise_team_names(deliveries, aliases, BALL_TEAM_COLUMNS)

    latest_first = scorer_files.order_by_latest()
    matches = first_per_group(
        matches.dropna(subset="match_id"),
        ["match_id"],
        [*latest_first, desc("record_no")],
    )
    matches, deliveries = run_in_parallel(
        spark, materialize, [matches, deliveries.dropna(subset="match_id")]
    )
    candidate_files = deliveries.select("match_id", "received_at", "file_id").distinct()
    file_per_match = materialize(
        first_per_group(candidate_files, ["match_id"], latest_first)
    )
    return IncomingBatch(
        matches,
        deliveries.join(file_per_match, ["match_id", "file_id"], "left_semi"),
        file_per_match.select("match_id"),
    )


def _upsert_matches(existing: DataFrame, drop: DataFrame) -> DataFrame:
    return append_incoming_rows(exclude_matches(existing, drop), drop)


def _upsert_deliveries(
    existing: DataFrame, existing_matches: DataFrame, drop: IncomingBatch
) -> DataFrame:
    """Replace deliveries by match, taking season, venue and winner from the incoming match, else the existing one."""
    match_context = _upsert_matches(
        existing_matches.join(drop.rescored, "match_id", "left_semi"), drop.matches
    )
    return append_incoming_rows(
        exclude_matches(existing, drop.rescored),
        enrich_deliveries(drop.balls, match_context),
    )


def _merge_batch(
    spark: SparkSession, drop: IncomingBatch, store: str, output: str | None
) -> DataFrame:
    def apply_delivery_changes(existing: DataFrame) -> DataFrame:
        return _upsert_deliveries(
            update_match_context(existing, drop.matches), scorebook.matches, drop
        )

    with _open_revision(spark, store, output) as revision:
        scorebook = revision.scorebook()
        rewrites = [
            (
                MATCHES,
                drop.matches,
                lambda existing: _upsert_matches(existing, drop.matches),
            ),
            (
                DELIVERIES,
                drop.rescored.union(drop.matches.select("match_id")),
                apply_delivery_changes,
            ),
        ]
        run_in_parallel(spark, lambda args: revision.rewrite(*args), rewrites)
        if not revision.in_place:
            copy_lookups(spark, store, revision.version)
    match_actions = classify_merge_actions(
        scorebook.matches, drop.matches, if_both="updated"
    ).withColumn("table_name", lit(MATCHES))
    delivery_actions = classify_merge_actions(
        scorebook.deliveries, drop.rescored, if_both="replaced"
    )
    actions = match_actions.unionByName(
        delivery_actions.withColumn("table_name", lit(DELIVERIES))
    )
    return actions.groupBy("table_name", "merge_action").agg(
        count("*").alias("matches")
    )
