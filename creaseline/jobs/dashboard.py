"""Dashboard tables, precomputed for every filter selection so that pages only perform lookups."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creaseline.jobs.reports import publish_sectioned_report
from creaseline.plans.reports import DASHBOARD_PAGES
from creaseline.scorebook import Scorebook
from creaseline.sources.tables import read_table

# Columns used to filter results by season, player or team.
SEASON_COLUMNS = ("season",)
PLAYER_COLUMNS = (
    "batsman",
    "bowler",
    "player",
    "player_a",
    "player_b",
    "batter1",
    "batter2",
)
TEAM_COLUMNS = (
    "team",
    "team_a",
    "team_b",
    "team1",
    "team2",
    "batting_team",
    "opposition",
    "champion",
)


def dashboard_tables(
    spark: SparkSession, store: str, output: str, *, lookups: str | None = None
) -> DataFrame:
    """Publish the tables for all dashboard pages. Home cities are read from `lookups` or the store."""
    scorebook = Scorebook.open(spark, store, lookups)
    filter_cols = (*SEASON_COLUMNS, *PLAYER_COLUMNS, *TEAM_COLUMNS)
    return publish_sectioned_report(
        spark, scorebook, DASHBOARD_PAGES, output, "page", filter_cols
    )


def look_up(
    spark: SparkSession,
    folder: str,
    table: str,
    *,
    season: str | None = None,
    players: Sequence[str] = (),
    teams: Sequence[str] = (),
) -> DataFrame:
    """Filter a published table by season, player, team, or a pair of players or teams in either order.

    An unknown name returns no rows. The filters are equality predicates, which are pushed down to the Parquet scan.
    """
    df = read_table(spark, folder, table)
    seasons = () if season is None else (season,)
    for names, candidate_cols in (
        (seasons, SEASON_COLUMNS),
        (players, PLAYER_COLUMNS),
        (teams, TEAM_COLUMNS),
    ):
        df = filter_by_names(df, names, candidate_cols)
    return df


def filter_by_names(
    df: DataFrame,
    names: Sequence[str],
    candidate_cols: Sequence[str] = (*PLAYER_COLUMNS, *TEAM_COLUMNS),
) -> DataFrame:
    """Return the rows in which every name appears in at least one candidate column."""
    filter_cols = [col_name for col_name in candidate_cols if col_name in df.columns]
    if names and not filter_cols:
        raise ValueError(
            f"the table has none of the columns {', '.join(candidate_cols)}"
        )
    for name in names:
        df = df.filter(
            reduce(operator.or_, (col(col_name) == name for col_name in filter_cols))
        )
    return df
