"""Toss decisions and their relationship to match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    stack,
    when,
)

from creaseline.functions.cricket import (
    toss_decision_is,
    opponent_of,
    team_batting_first,
)
from creaseline.functions.numbers import percent_where
from creaseline.operators.teams import aggregate_win_record
from creaseline.scorebook import Scorebook


def toss_role_win_rate(book: Scorebook) -> DataFrame:
    """Compare each team's win rate batting first and chasing, at neutral venues and at all others ('home')."""
    batting_first = team_batting_first()
    roles = stack(
        lit(2),
        batting_first,
        lit("bat_first"),
        opponent_of(batting_first),
        lit("chase"),
    )
    venue_type = when(col("neutral_venue") == 1, "neutral").otherwise("home")
    team_roles = book.matches.select(
        roles.alias("team", "batting_role"), venue_type.alias("venue_type"), "winner"
    )
    won = col("team") == col("winner")
    return aggregate_win_record(
        team_roles.withColumn("won", won),
        ["team", "venue_type", "batting_role"],
        "win_rate",
    )


def toss_decision_win_rate(book: Scorebook) -> DataFrame:
    """Compute each team's match win rate after winning the toss, grouped by the toss decision as recorded."""
    tosses = book.matches.filter(isnotnull("toss_winner") & isnotnull("toss_decision"))
    outcomes = tosses.selectExpr(
        "toss_winner AS team", "toss_decision", "toss_winner = winner AS won"
    )
    return aggregate_win_record(
        outcomes, ["team", "toss_decision"], "win_rate"
    ).withColumnRenamed("matches", "tosses_won")


def toss_field_trend(book: Scorebook) -> DataFrame:
    """Compute the percentage of toss winners who choose to field in each season, and flag the largest increase."""
    seasons = book.matches.groupBy("season").agg(
        count("*").alias("matches"),
        percent_where(toss_decision_is("field")).alias("field_first_pct"),
    )
    # The window input is only one row per season. The null season gets its own partition, so it has no previous row.
    window_spec = Window.partitionBy(isnull("season"))
    delta = col("field_first_pct") - lag("field_first_pct").over(
        window_spec.orderBy("season")
    )
    is_max_delta = (
        row_number().over(window_spec.orderBy(desc("pct_change"), "season")) == 1
    )
    return seasons.withColumn("pct_change", delta).withColumn(
        "is_inflection", is_max_delta & isnotnull("pct_change")
    )
