"""Innings scoring patterns of winning and losing teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, sqrt, when

from creaseline.functions.cricket import HALFWAY_OVER, INNINGS, in_phase, team_won
from creaseline.functions.numbers import sum_where, variance
from creaseline.scorebook import Scorebook


def aggregate_runs_with_outcome(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `runs` by `keys` and batting team, with `outcome` 'win' if that team won the match and 'loss' otherwise."""
    outcome = when(team_won("batting_team"), "win").otherwise("loss")
    return df.groupBy(*keys, "batting_team").agg(
        F.sum("total_runs").alias("runs"), outcome.alias("outcome")
    )


def powerplay_by_outcome(book: Scorebook) -> DataFrame:
    """Compare the powerplay scores of winning and losing teams by season: mean, min, max and standard deviation."""
    return (
        aggregate_runs_with_outcome(
            book.innings.filter(in_phase("powerplay")), [*INNINGS, "season"]
        )
        .groupBy("season", "outcome")
        .agg(
            avg("runs").alias("avg_powerplay_runs"),
            F.min("runs").alias("min_powerplay_runs"),
            F.max("runs").alias("max_powerplay_runs"),
            sqrt(variance("runs", sample=False)).alias("stddev_powerplay_runs"),
            count("*").alias("innings"),
        )
    )


def _average_by_over_and_outcome(overs: DataFrame) -> DataFrame:
    agg_exprs = avg("runs").alias("avg_runs_per_over"), count("*").alias("overs")
    return overs.groupBy("over_number", "outcome").agg(*agg_exprs)


def run_rate_by_over(book: Scorebook) -> DataFrame:
    """Compare winning and losing teams' average runs by over. Super-over runs count towards the team's first over."""
    return _average_by_over_and_outcome(
        aggregate_runs_with_outcome(book.balls, ["match_id", "season", "over_number"])
    )


def run_rate_by_result(book: Scorebook) -> DataFrame:
    """Compare non-null teams' runs by over, using the matches table's winner instead of the copy on deliveries."""
    outcome = when(col("batting_team") == col("winner"), "win").otherwise("loss")
    return _average_by_over_and_outcome(
        book.balls.filter(isnotnull("batting_team"))
        .groupBy("match_id", "over_number", "batting_team")
        .agg(F.sum("total_runs").alias("runs"))
        .join(book.matches.select("match_id", "winner"), "match_id", "left")
        .withColumn("outcome", outcome)
    )


def powerplay_aggregates() -> list[Column]:
    """Build aggregates for powerplay runs and wickets lost; both are null if a group has no powerplay deliveries."""
    aliases = {"total_runs": "powerplay_score", "all_wickets": "pp_wickets_lost"}
    return [
        sum_where(in_phase("powerplay"), measure).alias(name)
        for measure, name in aliases.items()
    ]


def innings_milestones(book: Scorebook) -> DataFrame:
    """Summarise each innings: runs and wickets after the powerplay and ten overs, first-wicket over and total."""
    is_first_half = col("over_number") <= HALFWAY_OVER
    return book.balls.groupBy(*INNINGS, "batting_team").agg(
        *powerplay_aggregates(),
        sum_where(is_first_half, "total_runs").alias("runs_at_over10"),
        sum_where(is_first_half, "all_wickets").alias("wickets_at_over10"),
        F.min(when(col("all_wickets") > 0, col("over_number"))).alias("wicket_over"),
        F.sum("total_runs").alias("total_runs"),
    )


def average_powerplays_by_team(powerplays: DataFrame) -> DataFrame:
    """Average powerplay runs and wickets lost by team. Expects one row per innings that had a powerplay."""
    return powerplays.groupBy(col("batting_team").alias("team")).agg(
        count("*").alias("innings"),
        avg("powerplay_score").alias("powerplay_score"),
        avg("pp_wickets_lost").alias("pp_wickets_lost"),
    )


def team_powerplay_averages(book: Scorebook) -> DataFrame:
    """Return each team's average powerplay score and wickets lost."""
    powerplay_rows = book.innings.filter(
        in_phase("powerplay") & isnotnull("batting_team")
    )
    return average_powerplays_by_team(
        powerplay_rows.groupBy(*INNINGS, "batting_team").agg(*powerplay_aggregates())
    )
