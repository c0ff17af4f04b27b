"""Feature tables for model training and inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, isnotnull, when

from creaseline.functions.cricket import INNINGS, strike_rate
from creaseline.functions.joins import join_summary
from creaseline.functions.numbers import zero_if_null, percent
from creaseline.operators.batting import aggregate_career_totals, filter_known_batsmen
from creaseline.operators.scoring_patterns import (
    innings_milestones,
    average_powerplays_by_team,
)
from creaseline.operators.venues import compute_venue_averages
from creaseline.scorebook import Scorebook

EXAMPLE_KEYS = (*INNINGS, "batting_team")
FIXTURE_DETAIL_COLUMNS = ("team_a", "team_b", "venue")


def _to_indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _get_innings_with_feature(book: Scorebook, feature: str) -> DataFrame:
    return book.written_down(innings_milestones).filter(
        isnotnull("batting_team") & isnotnull(feature)
    )


def compute_venue_features(book: Scorebook) -> DataFrame:
    """Compute each venue's match count and mean first-innings score for use as model features."""
    return compute_venue_averages(book.matches, book.written_down(innings_milestones))


def compute_team_features(book: Scorebook) -> DataFrame:
    """Compute each team's powerplay averages for the win model."""
    return average_powerplays_by_team(
        _get_innings_with_feature(book, "powerplay_score")
    )


def compute_global_venue_average(venues: DataFrame) -> DataFrame:
    """Return one row with the mean of all venue averages, used as a fallback for new or unknown venues."""
    return venues.agg(avg("venue_avg_score"))


def _get_matches_with_venue_average(book: Scorebook) -> DataFrame:
    """Return the matches whose venue has a mean first-innings score. The mean includes the match itself."""
    return join_summary(
        book.matches,
        compute_venue_features(book).filter(isnotnull("venue_avg_score")),
        ["venue"],
    )


def win_model_features(book: Scorebook) -> DataFrame:
    """Build per-innings powerplay, toss, batting order and venue features, with `win` as the label."""
    team = col("batting_team")
    return (
        _get_innings_with_feature(book, "powerplay_score")
        .join(_get_matches_with_venue_average(book), "match_id")
        .select(
            *EXAMPLE_KEYS,
            "powerplay_score",
            "pp_wickets_lost",
            _to_indicator(team == col("toss_winner")).alias("toss_won"),
            _to_indicator(col("inning") == 1).alias("batting_first"),
            "venue_avg_score",
            _to_indicator(team == col("winner")).alias("win"),
        )
    )


def score_model_features(book: Scorebook) -> DataFrame:
    """Build per-innings features from the venue and the score after ten overs, with `final_score` as the label."""
    return (
        _get_innings_with_feature(book, "runs_at_over10")
        .join(_get_matches_with_venue_average(book), "match_id")
        .select(
            *EXAMPLE_KEYS,
            "runs_at_over10",
            "wickets_at_over10",
            col("total_runs").alias("final_score"),
            "venue",
            col("venue_avg_score").alias("venue_avg"),
        )
    )


def batting_style_features(book: Scorebook, *, min_innings: int = 50) -> DataFrame:
    """Compute mean runs, strike rate, and dot ball and boundary percentages for batsmen with at least `min_innings`."""
    return (
        aggregate_career_totals(
            filter_known_batsmen(book), "legal_balls", "batsman_dots", "boundary_runs"
        )
        .filter(col("innings") >= min_innings)
        .select(
            "batsman",
            "innings",
            "avg_runs",
            strike_rate("batsman_runs", "legal_balls").alias("strike_rate"),
            percent("batsman_dots", "legal_balls").alias("dot_ball_pct"),
            percent("boundary_runs", "batsman_runs").alias("boundary_pct"),
        )
    )


def build_fixture_features(
    fixtures: DataFrame, teams: DataFrame, venues: DataFrame
) -> DataFrame:
    """Return each fixture's teams, venue and win model features for `team_a`, using its powerplay averages.

    Venues with no history fall back to the mean of all venues. Any toss decision other than 'bat' counts as fielding.
    """
    team_a_averages = teams.withColumnRenamed("team", "team_a")
    won_toss, lost_toss = (
        col("toss_winner") == col(team) for team in ("team_a", "team_b")
    )
    with_powerplay = join_summary(fixtures, team_a_averages, ["team_a"], "left")
    return join_summary(with_powerplay, venues, ["venue"], "left").select(
        "fixture_id",
        *FIXTURE_DETAIL_COLUMNS,
        "powerplay_score",
        "pp_wickets_lost",
        _to_indicator(won_toss).alias("toss_won"),
        _to_indicator(
            when(col("toss_decision") == "bat", won_toss).otherwise(lost_toss)
        ).alias("batting_first"),
        coalesce(
            "venue_avg_score", compute_global_venue_average(venues).scalar()
        ).alias("venue_avg_score"),
        zero_if_null("venue_matches").alias("venue_matches"),
    )
