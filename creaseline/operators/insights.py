"""Queries for refreshing the published findings when the stored data changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    first,
    inline,
    isnotnull,
    map_from_entries,
    struct,
    substring,
    when,
)

from creaseline.functions.cricket import INNINGS, toss_decision_is, in_phase, team_won
from creaseline.functions.numbers import percent_where, ratio, sums, variance
from creaseline.functions.ranking import top
from creaseline.operators.batting import aggregate_innings_scores, filter_known_batsmen
from creaseline.operators.bowling import economy
from creaseline.operators.rivalries import head_to_head
from creaseline.operators.scoring_patterns import aggregate_runs_with_outcome
from creaseline.operators.teams import upsets, aggregate_win_record
from creaseline.operators.venues import venue_analysis
from creaseline.scorebook import Scorebook


def _with_band_value_map(
    bands: DataFrame, band_column: str, value_column: str
) -> DataFrame:
    """Add a `by_band` column, mapping each band to its value, to both rows of a two-band summary."""
    by_band = map_from_entries(collect_list(struct(band_column, value_column)))
    aggregated_df = bands.agg(
        collect_list(struct("*")).alias("bands"), by_band.alias("by_band")
    )
    return aggregated_df.select(inline("bands"), "by_band")


def tenure_variance(book: Scorebook, *, long_after_seasons: int = 5) -> DataFrame:
    """Compare the mean score variance of long-tenure and short-tenure batsmen."""
    batting = filter_known_batsmen(book)
    variances = (
        aggregate_innings_scores(batting)
        .groupBy("batsman")
        .agg(variance("batsman_runs", sample=True).alias("variance"))
    )
    tenure = when(count_distinct("season") > long_after_seasons, "long").otherwise(
        "short"
    )
    bands = (
        variances.filter(isnotnull("variance"))
        .join(batting.groupBy("batsman").agg(tenure.alias("tenure")), "batsman")
        .groupBy("tenure")
        .agg(count("*").alias("batsmen"), avg("variance").alias("mean_variance"))
    )
    pct_above_short = 100 * (ratio("mean_variance", col("by_band")["short"]) - 1)
    return _with_band_value_map(bands, "tenure", "mean_variance").select(
        *bands.columns, pct_above_short.alias("pct_above_short")
    )


def death_economy_effect(book: Scorebook, *, cut: float = 9.29) -> DataFrame:
    """Compare team win rates when death-over economy is below `cut` versus at or above it."""
    below, above = "below", "at_or_above"
    death_bowling = (
        book.innings.filter(in_phase("death") & isnotnull("bowling_team"))
        .groupBy("match_id", "bowling_team")
        .agg(
            *sums("runs_conceded", "legal_balls"), team_won("bowling_team").alias("won")
        )
        .filter(col("legal_balls") > 0)
        .withColumn("economy_band", when(economy() < cut, below).otherwise(above))
    )
    other_band = when(col("economy_band") == below, above).otherwise(below)
    return _with_band_value_map(
        aggregate_win_record(death_bowling, ["economy_band"], "win_rate"),
        "economy_band",
        "win_rate",
    ).select(
        "economy_band",
        col("matches").alias("team_matches"),
        "win_rate",
        (col("win_rate") - col("by_band")[other_band]).alias("gap_points"),
    )


def headline_insights(
    book: Scorebook, *, after_year: int = 2016, min_meetings: int = 10
) -> DataFrame:
    """Compute the recent field-first percentage, the winners' powerplay lead and the most one-sided rivalry."""
    is_recent = col("season").rlike("^[0-9]{4}") & (
        substring("season", 1, 4).try_cast("int") > after_year
    )
    field_first = book.matches.filter(is_recent).agg(
        percent_where(toss_decision_is("field"))
    )

    avg_win_runs, avg_loss_runs = (
        avg(when(col("outcome") == outcome, col("runs"))) for outcome in ("win", "loss")
    )
    powerplay_gap = aggregate_runs_with_outcome(
        book.innings.filter(in_phase("powerplay")), INNINGS
    ).agg(avg_win_runs - avg_loss_runs)

    lopsided_rivalry = (
        head_to_head(book)
        .filter(col("matches") >= min_meetings)
        .orderBy(desc("team_a_win_pct"), desc("matches"), "team_a", "team_b")
        .limit(1)
        .agg(
            first("team_a").alias("lopsided_team"),
            first("team_b").alias("lopsided_opponent"),
            first("team_a_win_pct").alias("lopsided_win_pct"),
            first("matches").alias("lopsided_matches"),
        )
    )
    return lopsided_rivalry.select(
        field_first.scalar().alias("field_first_pct"),
        powerplay_gap.scalar().alias("powerplay_gap"),
        "*",
    )


def highest_scoring_venue(book: Scorebook, *, min_matches: int = 10) -> DataFrame:
    """Find the venue with the highest mean first-innings score among those with at least `min_matches` matches."""
    venues = venue_analysis(book, min_matches=min_matches).select(
        "venue", "matches", "avg_first_innings_score"
    )
    return top(venues.dropna(), 1, "avg_first_innings_score", "venue")


def biggest_upset(book: Scorebook) -> DataFrame:
    """Find the match whose winner had the worst season record compared with the loser's."""
    return top(upsets(book), 1, "gap", "match_id")
