"""Dot-ball streak analyses, which depend on delivery order.

Each uses a single shuffle and windows partitioned by innings and player, normally a few dozen rows each. However,
stored deliveries can contain any number of duplicates. For skewed matches, identical rows are pre-aggregated into
one row with a `copies` count, which the window calculations take into account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lead, lit, when

from creaseline.functions.cricket import INNINGS
from creaseline.functions.numbers import zero_if_null, percent, ratio, sum_where
from creaseline.scorebook import Scorebook

# A typical match has about 250 rows. If too many matches are skewed for an IN filter, all are pre-aggregated.
CROWDED_MATCH_ROWS = 20_000
MAX_LISTED_MATCHES = 1_000


def _find_skewed_match_ids(book: Scorebook) -> list[int]:
    skewed_matches = (
        book.deliveries.groupBy("match_id")
        .count()
        .filter(col("count") > CROWDED_MATCH_ROWS)
    )
    return [row.match_id for row in skewed_matches.take(MAX_LISTED_MATCHES + 1)]


def _preaggregate_legal_balls(
    book: Scorebook, player_column: str, *outcome_columns: Column | str
) -> DataFrame:
    legal_balls = book.balls.filter((col("wide_runs") == 0) & (col("noball_runs") == 0))
    balls = legal_balls.select(
        *INNINGS, player_column, "over_number", "ball", *outcome_columns
    )
    aggregated_df = balls.groupBy(*balls.columns).agg(count("*").alias("copies"))
    skewed_match_ids = book.once(_find_skewed_match_ids)
    if len(skewed_match_ids) > MAX_LISTED_MATCHES:
        return aggregated_df
    is_skewed = col("match_id").isin(skewed_match_ids)
    return (
        balls.filter(~is_skewed)
        .withColumn("copies", lit(1))
        .union(aggregated_df.filter(is_skewed))
    )


def _build_ball_order_window(player_column: str, *tie_breaks: str) -> WindowSpec:
    return Window.partitionBy(*INNINGS, player_column).orderBy(
        "over_number", "ball", *tie_breaks
    )


def runs_after_dot_streak(book: Scorebook, *, min_sequences: int = 10) -> DataFrame:
    """Compute each batsman's average runs over three balls, starting with a scoring ball that follows two dots."""
    window = _build_ball_order_window("batsman", "batsman_runs")
    runs = col("batsman_runs")
    copies = col("copies")

    def shift(column: Column, offset: int) -> Column:
        return lead(column, offset).over(window)

    after_two_dots = (shift(runs, -1) == 0) & (
        (shift(copies, -1) > 1) | (shift(runs, -2) == 0)
    )
    next_runs = when(copies > 1, runs).otherwise(shift(runs, 1))
    second_next_runs = (
        when(copies > 2, runs)
        .when(copies + shift(copies, 1) > 2, shift(runs, 1))
        .otherwise(shift(runs, 2))
    )
    sequence_runs = when(
        (runs > 0) & after_two_dots,
        runs.cast("bigint") + zero_if_null(next_runs) + zero_if_null(second_next_runs),
    )
    return (
        _preaggregate_legal_balls(book, "batsman", "batsman_runs")
        .select("batsman", sequence_runs.alias("breakout"))
        .groupBy("batsman")
        .agg(
            count("breakout").alias("sequences"),
            avg("breakout").alias("avg_runs_next_3_balls"),
        )
        .filter(col("sequences") >= min_sequences)
    )


def dot_group_before_wicket(book: Scorebook, *, min_wickets: int = 30) -> DataFrame:
    """Compute the published pressure metric: the mean size of the dot group containing the ball before a wicket.

    A group spans one scoring ball up to the next, so it includes that scoring ball and any dots after the wicket.
    A wicket that follows a scoring ball counts as 0. Use `dots_before_wicket` for the plain streak length.
    """
    is_dot = col("total_runs") == 0
    wicket = col("wicket")
    copies = col("copies")
    next_is_wicket = lead(wicket, 1, 0).over(
        _build_ball_order_window("bowler", "total_runs", "wicket")
    )
    dot_groups = (
        _preaggregate_legal_balls(
            book, "bowler", "total_runs", col("bowler_wickets").alias("wicket")
        )
        .withColumn(
            "wickets_set_up",
            when(is_dot, (copies - 1) * wicket + next_is_wicket).otherwise(0),
        )
        .withColumn(
            "dot_group", count_if(~is_dot).over(_build_ball_order_window("bowler"))
        )
        .groupBy(*INNINGS, "bowler", "dot_group")
        .agg(
            (F.sum(copies) * F.sum("wickets_set_up")).alias("pressure"),
            F.sum(copies * wicket).alias("taken"),
        )
    )
    return (
        dot_groups.groupBy("bowler")
        .agg(
            ratio(F.sum("pressure"), F.sum("taken")).alias("avg_dots_before_wicket"),
            F.sum("taken").alias("wickets"),
        )
        .filter(col("wickets") >= min_wickets)
    )


def dots_before_wicket(
    book: Scorebook, *, min_balls: int = 200, min_wickets: int = 30
) -> DataFrame:
    """Compute the mean dot streak immediately before a wicket for each non-null bowler. Streaks can span overs."""
    is_dot = col("total_runs") == 0
    wicket = col("wicket")
    copies = col("copies")
    preceding_window = _build_ball_order_window(
        "bowler", "total_runs", "wicket"
    ).rowsBetween(Window.unboundedPreceding, -1)
    dots_at_last_score = zero_if_null(
        F.max(when(~is_dot, col("dots_so_far"))).over(preceding_window)
    )
    # Each duplicate of a dot ball extends the streak by one; duplicates of a scoring ball have a streak of 0.
    streak_sum = when(is_dot, copies * (col("streak") + (copies - 1) / 2)).otherwise(
        col("streak")
    )
    return (
        _preaggregate_legal_balls(
            book, "bowler", "total_runs", col("bowler_wickets_any_case").alias("wicket")
        )
        .filter(isnotnull("bowler"))
        .withColumn(
            "dots_so_far",
            zero_if_null(sum_where(is_dot, "copies").over(preceding_window)),
        )
        .withColumn("streak", col("dots_so_far") - dots_at_last_score)
        .groupBy("bowler")
        .agg(
            ratio(F.sum(streak_sum * wicket), F.sum(copies * wicket)).alias(
                "avg_dots_before_wicket"
            ),
            F.sum(copies * wicket).alias("wickets"),
            percent(zero_if_null(sum_where(is_dot, "copies")), F.sum(copies)).alias(
                "dot_ball_pct"
            ),
            F.sum(copies).alias("balls"),
        )
        .filter((col("balls") >= min_balls) & (col("wickets") >= min_wickets))
    )
