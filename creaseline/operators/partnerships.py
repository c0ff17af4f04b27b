"""Statistics for batting pairs, opening partnerships and the impact of the first wicket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    INNINGS,
    PHASES,
    batting_pair,
    strike_rate,
)
from creaseline.functions.numbers import (
    zero_if_null,
    percent_where,
    ratio,
    sum_where,
    totals,
)
from creaseline.functions.ranking import first_per_group, top
from creaseline.operators.scoring_patterns import innings_milestones
from creaseline.scorebook import Scorebook


def top_partnerships(book: Scorebook, *, top_n: int = 20) -> DataFrame:
    """List the batting pairs with the most runs off the bat together."""
    pairs = totals(book.balls, batting_pair(), "batsman_runs", "balls_faced")
    return top(pairs, top_n, "batsman_runs", "batter1", "batter2").select(
        "batter1",
        "batter2",
        col("batsman_runs").alias("runs"),
        col("balls_faced").alias("balls"),
        strike_rate("batsman_runs", "balls_faced").alias("strike_rate"),
    )


def _ball_position() -> Column:
    """Return a ball's position in the innings. An over's seventh ball ties with the first ball of the next over."""
    return (col("over_number").cast("bigint") - 1) * BALLS_PER_OVER + col("ball")


def _get_opening_pairs(balls: DataFrame) -> DataFrame:
    sort_order = [
        asc("position"),
        asc("over_number"),
        asc_nulls_last("batsman"),
        asc_nulls_last("non_striker"),
    ]
    return first_per_group(balls, INNINGS, sort_order).select(*INNINGS, *batting_pair())


def _compute_opening_partnerships(balls: DataFrame) -> DataFrame:
    """Sum each innings' runs up to and including the position of its first wicket, or all runs if no wicket fell.

    Balls are pre-aggregated into blocks of six positions, with one column per position. This shuffles a sixth of the
    rows while still allowing a cutoff at any position.
    """
    offsets = range(BALLS_PER_OVER)
    offset = pmod("position", lit(BALLS_PER_OVER))
    blocks = balls.groupBy(
        *INNINGS, (col("position") - offset).alias("block_start")
    ).agg(
        F.min(when(col("is_wicket") == 1, col("position"))).alias("wicket_at"),
        *(
            zero_if_null(sum_where(offset == index, "total_runs")).alias(
                f"runs_{index}"
            )
            for index in offsets
        ),
    )
    wicket_offset = F.min("wicket_at").over(Window.partitionBy(*INNINGS)) - col(
        "block_start"
    )
    opening_runs = sum(
        when(col("last_slot") < index, 0).otherwise(col(f"runs_{index}"))
        for index in offsets
    )
    return (
        blocks.withColumn("last_slot", wicket_offset)
        .groupBy(*INNINGS)
        .agg(F.sum(opening_runs).alias("stand"))
    )


def opening_partnerships(
    book: Scorebook, *, min_innings: int = 10, good_stand: int = 50
) -> DataFrame:
    """Compute each qualifying opening pair's average partnership and how often it reaches `good_stand` runs."""
    balls = book.deliveries.withColumn("position", _ball_position())
    return (
        _get_opening_pairs(balls)
        .join(_compute_opening_partnerships(balls), list(INNINGS))
        .groupBy("batter1", "batter2")
        .agg(
            count("*").alias("innings_together"),
            avg("stand").alias("avg_partnership_runs"),
            percent_where(col("stand") >= good_stand).alias("fifty_plus_pct"),
            (avg("stand") >= good_stand).alias("fifty_plus_flag"),
        )
        .filter(col("innings_together") >= min_innings)
    )


def first_wicket_impact(book: Scorebook) -> DataFrame:
    """Compute the average final score by the over of the first wicket, using two published bucketing schemes.

    Scheme 'overs' counts an innings once for each batting team recorded in it; scheme 'phase' counts it once.
    """
    wicket_over = col("wicket_over")
    innings = (
        book.shared(innings_milestones)
        .groupBy(*INNINGS)
        .agg(
            F.sum("total_runs").alias("runs"),
            F.min(wicket_over).alias("wicket_over"),
            count("*").alias("teams"),
        )
    )
    over_bucket = (
        when(wicket_over.between(1, 3), "1-3")
        .when(wicket_over.between(4, 6), "4-6")
        .when(wicket_over >= 7, "7+")
        .otherwise("No Wicket")
    )
    phase_bucket = (
        when(wicket_over.between(*PHASES["powerplay"]), "early")
        .when(wicket_over.between(*PHASES["middle"]), "middle")
        .otherwise("late")
    )

    def build_scheme(name: str, bucket: Column, weight: Column) -> Column:
        return struct(
            lit(name).alias("scheme"),
            bucket.alias("wicket_bucket"),
            weight.alias("weight"),
        )

    schemes = array(
        build_scheme("overs", over_bucket, col("teams")),
        build_scheme("phase", phase_bucket, lit(1)),
    )
    return (
        innings.select("runs", inline(schemes))
        .groupBy("scheme", "wicket_bucket")
        .agg(
            ratio(F.sum("runs"), F.sum("weight")).alias("avg_final_score"),
            F.sum("weight").alias("innings"),
        )
    )
