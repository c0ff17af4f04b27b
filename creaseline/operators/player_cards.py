"""Per-player career statistics for the comparison cards, profile pages and radar chart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
)

from creaseline.functions.cricket import (
    PHASES,
    in_phase,
    runs_per_over,
    explode_season_with_all,
    strike_rate,
)
from creaseline.functions.measures import phase_measure_names
from creaseline.functions.numbers import zero_if_null, percent, ratio, sum_where, sums
from creaseline.functions.ranking import top
from creaseline.operators.batting import (
    aggregate_career_totals,
    filter_known_batsmen,
    phase_strike_rates,
    with_outs,
)
from creaseline.operators.bowling import economy, overs_bowled
from creaseline.scorebook import Scorebook
from creaseline.sources.scratch import materialize

# Maps each radar chart axis to its source column in the batting summary.
RADAR_AXES = {
    "average_score": "average",
    "strike_rate_score": "strike_rate",
    "boundary_score": "boundary_pct",
    "consistency_score": "consistency",
    "powerplay_score": "powerplay_sr",
    "death_score": "death_sr",
}


def _compute_career_stats(book: Scorebook) -> DataFrame:
    measures = [
        "balls_faced",
        "legal_balls",
        "boundary_runs",
        *phase_measure_names("batsman_runs", "balls_faced", "legal_balls"),
    ]
    return with_outs(
        aggregate_career_totals(filter_known_batsmen(book), *measures), book
    )


def batting_summary(book: Scorebook) -> DataFrame:
    """Build a career comparison card for each non-null batsman. Ball counts include only legal deliveries."""
    return book.shared(_compute_career_stats).select(
        "batsman",
        "matches",
        col("batsman_runs").alias("runs"),
        col("legal_balls").alias("balls"),
        "boundary_runs",
        "innings",
        "avg_runs",
        col("sample_deviation").alias("std_runs"),
        "fifties",
        "hundreds",
        "outs",
        *phase_strike_rates("legal_balls"),
        ratio("batsman_runs", "outs").alias("average"),
        strike_rate("batsman_runs", "legal_balls").alias("strike_rate"),
        percent("boundary_runs", "batsman_runs").alias("boundary_pct"),
        ratio("avg_runs", "sample_deviation").alias("consistency"),
    )


def batsman_profile(book: Scorebook) -> DataFrame:
    """Build batting profiles. Unlike `batting_summary`, no-balls count as faced and null overall rates become 0."""
    return book.shared(_compute_career_stats).select(
        "batsman",
        "matches",
        col("batsman_runs").alias("runs"),
        col("balls_faced").alias("balls"),
        zero_if_null(ratio("batsman_runs", "outs")).alias("average"),
        zero_if_null(strike_rate("batsman_runs", "balls_faced")).alias("strike_rate"),
        "fifties",
        "hundreds",
        *phase_strike_rates("balls_faced"),
    )


def _build_scored_cards(book: Scorebook, min_innings: int) -> DataFrame:
    """Add min-max scaled axis scores to the batting cards, materialised because the bounds need a separate pass."""
    measures = RADAR_AXES.values()
    cards = materialize(
        batting_summary(book).select("batsman", "innings", "runs", *measures)
    )
    ranges = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in measures
    ]
    scaling_bounds = (
        cards.filter(col("innings") >= min_innings).agg(struct(*ranges)).scalar()
    )

    def min_max_scale(name: str) -> Column:
        low = col(f"regular_range.{name}.low")
        high = col(f"regular_range.{name}.high")
        return zero_if_null(percent(col(name) - low, high - low))

    scores = {axis: min_max_scale(name) for axis, name in RADAR_AXES.items()}
    return cards.withColumn("regular_range", scaling_bounds).withColumns(scores)


def batting_radar(book: Scorebook, *, min_innings: int = 30) -> DataFrame:
    """Scale six batting measures to 0-100 across batsmen who meet `min_innings`. Others can fall outside that range."""
    return _build_scored_cards(book, min_innings).select(
        "batsman", "innings", *RADAR_AXES
    )


def radar_comparison(
    book: Scorebook, *, players: Sequence[str] = (), min_innings: int = 30
) -> DataFrame:
    """Return the raw value and radar score per batsman and axis, defaulting to the top two qualifying run scorers."""
    cards = _build_scored_cards(book, min_innings)
    qualified_df = cards.filter(col("innings") >= min_innings)
    selected_df = (
        cards.filter(col("batsman").isin(*players))
        if players
        else top(qualified_df, 2, "runs", "batsman")
    )
    axes = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("value"),
            col(axis).alias("score"),
        )
        for axis, name in RADAR_AXES.items()
    ]
    return selected_df.select("batsman", inline(array(*axes)))


def bowling_summary(book: Scorebook) -> DataFrame:
    """Build a career comparison card for each non-null bowler."""
    return (
        book.balls.filter(isnotnull("bowler"))
        .groupBy("bowler")
        .agg(
            count_distinct("match_id").alias("matches"),
            *sums("legal_balls", "runs_conceded"),
            F.sum("bowler_wickets_any_case").alias("wickets"),
            *sums("dot_balls"),
        )
        .select(
            "*",
            overs_bowled().alias("overs"),
            economy().alias("economy"),
            ratio("runs_conceded", "wickets").alias("average"),
            ratio("legal_balls", "wickets").alias("strike_rate"),
            percent("dot_balls", "legal_balls").alias("dot_ball_pct"),
        )
    )


def bowler_profile(book: Scorebook) -> DataFrame:
    """Build bowling profiles per season and overall ('All'). Unlike `bowling_summary`, every dismissal counts."""
    measures = ("legal_balls", "runs_conceded", "all_wickets")
    phase_totals = {
        f"{phase}_{name}": sum_where(in_phase(phase), name)
        for phase in PHASES
        for name in ("runs_conceded", "legal_balls")
    }
    match_totals = (
        book.balls.filter(isnotnull("bowler"))
        .groupBy("bowler", "season", "match_id")
        .agg(
            *sums(*measures),
            *(total.alias(name) for name, total in phase_totals.items()),
        )
    )
    return (
        match_totals.withColumn("season", explode_season_with_all())
        .groupBy("bowler", "season")
        .agg(
            count_distinct("match_id").alias("matches"), *sums(*measures, *phase_totals)
        )
        .select(
            "bowler",
            "season",
            "matches",
            col("all_wickets").alias("wickets"),
            zero_if_null(economy()).alias("economy"),
            zero_if_null(ratio("runs_conceded", "all_wickets")).alias("average"),
            zero_if_null(ratio("legal_balls", "all_wickets")).alias("strike_rate"),
            *(
                runs_per_over(f"{phase}_runs_conceded", f"{phase}_legal_balls").alias(
                    f"{phase}_economy"
                )
                for phase in PHASES
            ),
        )
    )
