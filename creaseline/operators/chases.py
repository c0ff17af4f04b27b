"""Run chase analyses: second-innings outcomes by target and required run rate.

Deliveries are pre-aggregated to over or innings level before any window function, so each window partition holds
only a couple of dozen rows per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    isnotnull,
    lit,
    when,
)

from creaseline.functions.cricket import INNINGS, OVERS_PER_INNINGS, required_rate
from creaseline.functions.numbers import (
    first_match,
    percent,
    percent_where,
    ratio,
    sum_where,
    totals,
)
from creaseline.scorebook import Scorebook

# Required run rate buckets with exclusive upper bounds, followed by the catch-all bucket.
RATE_BUCKETS = {"<6": 6, "6-8": 8, "8-10": 10, "10-12": 12, "12-14": 14}
TOP_RATE_BUCKET = "14+"

# Target buckets with inclusive upper bounds, followed by the catch-all bucket.
TARGET_BUCKETS = {
    "<140": 139,
    "140-150": 150,
    "151-160": 160,
    "161-170": 170,
    "171-180": 180,
    "181-190": 190,
    "191-200": 200,
}
TOP_TARGET_BUCKET = "200+"


def _is_second_innings() -> Column:
    return col("inning") == 2


def _aggregate_chase_inputs(book: Scorebook) -> DataFrame:
    """Sum runs and wickets by over and batting team for each chase.

    Only the total of the first innings is needed, so its over and team keys are set to null to produce a single row.
    """
    chase_keys = [
        when(_is_second_innings(), col(name)).alias(name)
        for name in ("over_number", "batting_team")
    ]
    return totals(
        book.balls.filter(col("inning").isin(1, 2)),
        [*INNINGS, *chase_keys],
        "total_runs",
        "all_wickets",
    )


def _build_chase_overs(book: Scorebook) -> DataFrame:
    """Return one row per chase, over and batting team, with the `target` and that over's runs and wickets."""
    target = (
        sum_where(~_is_second_innings(), "total_runs").over(
            Window.partitionBy("match_id")
        )
        + 1
    )
    overs_df = book.shared(_aggregate_chase_inputs)
    return overs_df.withColumn("target", target).filter(
        _is_second_innings() & isnotnull("target")
    )


def win_rate_by_required_rate(book: Scorebook) -> DataFrame:
    """Compute the chase win rate, bucketed by the required run rate after each over.

    The rate is null after the final over. Those rows fall into the top bucket, matching the published results.
    `win_rate_without_over_20` excludes them.
    """
    match_window = Window.partitionBy("match_id")
    required_run_rate = required_rate(
        col("target"), F.sum("total_runs").over(match_window.orderBy("over_number"))
    )
    observations_df = (
        _build_chase_overs(book)
        .select(
            "match_id",
            "over_number",
            required_run_rate.alias("rate"),
            F.max("batting_team").over(match_window).alias("chasers"),
        )
        .distinct()
        .join(book.matches.select("match_id", "winner"), "match_id")
    )
    bucket = first_match(
        (
            (col("rate") < upper_bound, name)
            for name, upper_bound in RATE_BUCKETS.items()
        ),
        TOP_RATE_BUCKET,
    )
    is_win = col("chasers") == col("winner")
    has_rate = col("over_number") != OVERS_PER_INNINGS
    return observations_df.groupBy(bucket.alias("rr_bucket")).agg(
        count("*").alias("overs_observed"),
        percent_where(is_win).alias("win_rate"),
        percent(count_if(is_win & has_rate), count_if(has_rate)).alias(
            "win_rate_without_over_20"
        ),
    )


def clutch_chases(
    book: Scorebook, *, from_over: int = 16, min_rate: float = 10
) -> DataFrame:
    """Summarise each team's late-chase results when the required rate exceeds `min_rate`. `win_rate` is in [0, 1]."""
    cumulative_runs = F.sum("total_runs").over(
        Window.partitionBy("match_id").orderBy("over_number", "batting_team")
    )
    match_stats_df = (
        _build_chase_overs(book)
        .filter(isnotnull("batting_team"))
        .withColumn(
            "under_pressure", required_rate(col("target"), cumulative_runs) > min_rate
        )
        .filter(col("over_number") >= from_over)
        .groupBy("match_id", "batting_team")
        .agg(
            avg(when(col("under_pressure"), col("total_runs"))).alias(
                "runs_under_pressure"
            ),
            F.sum("all_wickets").alias("late_wickets"),
        )
        .filter(isnotnull("runs_under_pressure"))
        .join(book.matches.select("match_id", "winner"), "match_id", "left")
    )
    return match_stats_df.groupBy("batting_team").agg(
        count("*").alias("clutch_matches"),
        avg("runs_under_pressure").alias("avg_runs_per_over"),
        avg("late_wickets").alias("avg_wickets_lost"),
        ratio(count_if(col("batting_team") == col("winner")), count("*")).alias(
            "win_rate"
        ),
    )


def chase_by_target(book: Scorebook, *, unknown_as_lost: bool = False) -> DataFrame:
    """Compute the chase success rate by target bucket.

    If an innings is recorded under several teams, each first-innings total counts once per second-innings total.
    Chases with no row in the matches table are excluded, or counted as losses if `unknown_as_lost` is set.
    """
    match_window = Window.partitionBy("match_id")
    targets_df = (
        totals(
            book.innings.filter(col("inning").isin(1, 2)),
            [*INNINGS, "batting_team"],
            "total_runs",
        )
        .join(
            book.matches.select("match_id", "winner"),
            "match_id",
            "left" if unknown_as_lost else "inner",
        )
        .select(
            "inning",
            (col("total_runs") + 1).alias("target"),
            count_if(_is_second_innings()).over(match_window).alias("chases"),
            count_if(_is_second_innings() & (col("batting_team") == col("winner")))
            .over(match_window)
            .alias("chases_won"),
        )
        .filter(~_is_second_innings() & (col("chases") > 0))
    )
    bucket_order = 1 + sum(
        (col("target") > upper_bound).cast("int")
        for upper_bound in TARGET_BUCKETS.values()
    )
    bucket = element_at(lit([*TARGET_BUCKETS, TOP_TARGET_BUCKET]), bucket_order)
    return targets_df.groupBy(
        bucket.alias("target_bucket"), bucket_order.alias("bucket_order")
    ).agg(
        F.sum("chases").alias("matches"),
        percent(F.sum("chases_won"), F.sum("chases")).alias("chase_success_rate"),
    )
