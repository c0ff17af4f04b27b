"""Data access layer that exposes the stored matches and deliveries as DataFrames for the analyses."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Sequence
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creaseline.functions.cricket import ALL_SEASONS, INNINGS, PHASES, in_phase
from creaseline.functions.measures import phase_measure_names, with_measures
from creaseline.functions.numbers import first_match, totals
from creaseline.sources.partitions import read_rows
from creaseline.sources.raw import read_lookup
from creaseline.sources.schemas import DELIVERIES, HOME_CITIES, MATCHES
from creaseline.sources.scratch import materialize
from creaseline.sources.tables import find_table, require_table_path

Result = TypeVar("Result")

BATTING_GROUP_KEYS = (*INNINGS, "batsman", "season", "batting_team", "bowling_team")
BATTING_MEASURES = (
    "batsman_runs",
    "balls_faced",
    "legal_balls",
    "batsman_dots",
    "fours",
    "sixes",
    "boundary_runs",
    *phase_measure_names("batsman_runs", "balls_faced", "legal_balls"),
)
BOWLING_GROUP_KEYS = ("bowler", "season", "over_number")
BOWLING_MEASURES = (
    "recorded_balls",
    "legal_balls",
    "wide_balls",
    "noballs",
    "scoreless_balls",
    "runs_conceded",
    "all_wickets",
    "bowler_wickets",
)
INNINGS_GROUP_KEYS = (
    *INNINGS,
    "over_number",
    "season",
    "batting_team",
    "bowling_team",
    "match_winner",
)
INNINGS_MEASURES = (
    "legal_balls",
    "total_runs",
    "runs_conceded",
    "sixes",
    "boundary_runs",
    "all_wickets",
    "bowler_wickets",
)
DISMISSAL_COLUMNS = (
    "season",
    "over_number",
    "bowler",
    "player_dismissed",
    "dismissal_kind",
    "is_wicket",
    "bowler_wickets",
    "bowler_wickets_any_case",
)

_WICKET_PREDICATE = "is_wicket = 1"
_DISMISSAL_PREDICATE = "player_dismissed IS NOT NULL"


class Scorebook:
    """Provides the input tables for every analysis, loading each lazily on first access.

    `batting`, `bowling` and `innings` contain grouping keys and additive measures. Analyses only sum the measures,
    and use `over_number` only to identify the phase. For a single analysis they are projections of the deliveries
    table, so Spark can prune unused columns. A job that runs many analyses calls `with_rollups()` to pre-aggregate
    each one into a much smaller table. A per-over rollup would cost more than it saves, so analyses that need
    over-level granularity read `balls`.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], *, rollups: bool = False
    ):
        self._open_table = open_table
        self._rollups = rollups
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, store_path: str, lookups: str | None = None
    ) -> Scorebook:
        """Open the store's currently published version. Home cities are read from `lookups` (default: the store)."""
        table_paths = {
            name: find_table(spark, store_path, name) for name in (MATCHES, DELIVERIES)
        }

        def open_table(name: str) -> DataFrame:
            if name == HOME_CITIES:
                return read_lookup(spark, lookups or store_path, name)
            return read_rows(
                spark, table_paths[name] or require_table_path(spark, store_path, name)
            )

        return cls(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Scorebook:
        """Create a scorebook from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    def in_season(self, season: str) -> Scorebook:
        """Return a scorebook with matches and deliveries filtered to one season; 'All' applies no filter."""

        def open_table(name: str) -> DataFrame:
            df = self._open_table(name)
            return (
                df.filter(col("season") == season)
                if name in (MATCHES, DELIVERIES)
                else df
            )

        return (
            self
            if season == ALL_SEASONS
            else Scorebook(open_table, rollups=self._rollups)
        )

    def with_rollups(self) -> Scorebook:
        """Return a scorebook that materializes rollups and other `shared` DataFrames once for reuse across analyses."""
        return self if self._rollups else Scorebook(self._open_table, rollups=True)

    def once(self, compute: Callable[..., Result], *arguments: Hashable) -> Result:
        """Memoize `compute(self, *arguments)`, such as a model fit, so it runs only once even across threads."""
        cache_key = compute, arguments
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = compute(self, *arguments)
            return self._results[cache_key]

    def shared(
        self, build: Callable[..., DataFrame], *arguments: Hashable
    ) -> DataFrame:
        """Return `build(self, *arguments)` for use by several analyses, materializing it if rollups are enabled."""
        return (
            self.written_down(build, *arguments)
            if self._rollups
            else build(self, *arguments)
        )

    def written_down(
        self, build: Callable[..., DataFrame], *arguments: Hashable
    ) -> DataFrame:
        """Materialize `build(self, *arguments)` to a scratch table once, and reuse it on later calls."""
        return self.once(_build_materialized, build, *arguments)

    def create_views(self) -> None:
        """Register the temporary views `matches`, `deliveries` and `balls` (deliveries with measures).

        The views also expose `date`, `result` and `over` as aliases, matching the column names in scorer files.
        """
        matches = self.matches.selectExpr(
            "*", "match_date AS date", "result_type AS result"
        )
        matches.createOrReplaceTempView("matches")
        for name, df in (("deliveries", self.deliveries), ("balls", self.balls)):
            df.withColumn("over", col("over_number")).createOrReplaceTempView(name)

    @property
    def matches(self) -> DataFrame:
        """One row per match."""
        return self.once(Scorebook._table, MATCHES)

    @property
    def deliveries(self) -> DataFrame:
        """One row per recorded delivery, as stored."""
        return self.once(Scorebook._table, DELIVERIES)

    @property
    def home_cities(self) -> DataFrame:
        """One row per team and home city."""
        return self.once(Scorebook._table, HOME_CITIES)

    @property
    def balls(self) -> DataFrame:
        """One row per recorded delivery, with all measure columns added."""
        return self.once(Scorebook._measured)

    @property
    def wickets(self) -> DataFrame:
        """DISMISSAL_COLUMNS for deliveries flagged as a wicket."""
        return self._dismissals_where(_WICKET_PREDICATE)

    @property
    def outs(self) -> DataFrame:
        """DISMISSAL_COLUMNS for deliveries with a non-null `player_dismissed`, regardless of `is_wicket`."""
        return self._dismissals_where(_DISMISSAL_PREDICATE)

    @property
    def batting(self) -> DataFrame:
        """BATTING_MEASURES, additive across any subset of BATTING_GROUP_KEYS."""
        return self._subtotals(BATTING_GROUP_KEYS, BATTING_MEASURES)

    @property
    def bowling(self) -> DataFrame:
        """BOWLING_MEASURES, additive across any subset of BOWLING_GROUP_KEYS."""
        return self._subtotals(BOWLING_GROUP_KEYS, BOWLING_MEASURES)

    @property
    def innings(self) -> DataFrame:
        """INNINGS_MEASURES, additive across any subset of INNINGS_GROUP_KEYS."""
        return self._subtotals(INNINGS_GROUP_KEYS, INNINGS_MEASURES)

    @property
    def sides(self) -> DataFrame:
        """Two rows per match, with `team`, `opponent` and `won` from each team's perspective.

        `first_listing` is false only for the second row of an invalid match where `team1` and `team2` are the same.
        """
        unpivot_expr = """inline(array(
            struct(team1 AS team, team2 AS opponent, true AS first_listing),
            struct(team2 AS team, team1 AS opponent, NOT team1 <=> team2 AS first_listing)
        ))"""
        return self.matches.selectExpr("*", unpivot_expr).selectExpr(
            "*", "coalesce(team = winner, false) AS won"
        )

    def _table(self, name: str) -> DataFrame:
        return self._open_table(name)

    def _measured(self) -> DataFrame:
        return with_measures(self.deliveries)

    def _dismissals_where(self, condition: str) -> DataFrame:
        df = (
            self.shared(_select_dismissals)
            if self._rollups
            else self.balls.selectExpr(*DISMISSAL_COLUMNS)
        )
        return df.filter(condition)

    def _subtotals(self, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
        return (
            self.shared(_rollup, keys, measures)
            if self._rollups
            else self.balls.selectExpr(*keys, *measures)
        )


def _build_materialized(
    book: Scorebook, build: Callable[..., DataFrame], *arguments: Hashable
) -> DataFrame:
    return materialize(build(book, *arguments))


def _rollup(book: Scorebook, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum `measures` by `keys`, after mapping each `over_number` to the first over of its phase."""
    phase_start = first_match(
        (in_phase(phase), first_over) for phase, (first_over, _) in PHASES.items()
    )
    return totals(book.balls.withColumn("over_number", phase_start), keys, *measures)


def _select_dismissals(book: Scorebook) -> DataFrame:
    return book.balls.filter(
        f"{_WICKET_PREDICATE} OR {_DISMISSAL_PREDICATE}"
    ).selectExpr(*DISMISSAL_COLUMNS)
