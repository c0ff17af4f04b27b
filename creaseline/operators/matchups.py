"""Batsman-bowler matchups and head-to-head batsman comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from creaseline.functions.cricket import runs_per_over, strike_rate
from creaseline.functions.numbers import sum_where, totals
from creaseline.functions.ranking import top
from creaseline.operators.batting import filter_known_batsmen
from creaseline.operators.bowling import get_top_bowlers
from creaseline.scorebook import Scorebook

# A valid match has at most 22 batsmen and fits in one salt bucket; a skewed match id is split across several.
BATSMEN_PER_PIECE = 32


def _filter_top_player_balls(
    book: Scorebook, top_n: int, wickets_column: str
) -> DataFrame:
    batsmen = top(
        totals(filter_known_batsmen(book), ["batsman"], "batsman_runs"),
        top_n,
        "batsman_runs",
        "batsman",
    )
    bowlers = get_top_bowlers(book, top_n, wickets_column)
    return book.balls.join(batsmen, "batsman", "left_semi").join(
        bowlers, "bowler", "left_semi"
    )


def top_matchup_strike_rate(book: Scorebook, *, top_n: int = 10) -> DataFrame:
    """Compute the strike rates of the top batsmen against the top bowlers they have faced."""
    return (
        _filter_top_player_balls(book, top_n, "bowler_wickets")
        .groupBy("batsman", "bowler")
        .agg(F.sum("batsman_runs").alias("runs"), F.sum("balls_faced").alias("balls"))
        .withColumn("strike_rate", strike_rate("runs", "balls"))
    )


def top_matchup_economy(book: Scorebook, *, top_n: int = 15) -> DataFrame:
    """Compute balls, runs off the bat, dismissals and economy for the top batsmen against the top bowlers."""
    is_striker_out = (col("bowler_wickets_any_case") == 1) & (
        col("player_dismissed") == col("batsman")
    )
    return (
        _filter_top_player_balls(book, top_n, "bowler_wickets_any_case")
        .groupBy("batsman", "bowler")
        .agg(
            F.sum("legal_balls").alias("balls"),
            F.sum("batsman_runs").alias("runs"),
            count_if(is_striker_out).alias("dismissals"),
        )
        .withColumn("economy", runs_per_over("runs", "balls"))
    )


def _head_to_head_counts() -> list[Column]:
    run_difference = col("runs_a") - col("runs_b")
    return [
        count("*").alias("matches"),
        count_if(run_difference > 0).alias("player_a_better"),
        count_if(run_difference < 0).alias("player_b_better"),
        count_if(run_difference == 0).alias("ties"),
    ]


def batsman_duel(
    book: Scorebook, *, player_a: str | None = None, player_b: str | None = None
) -> DataFrame:
    """Count how often each of two batsmen outscored the other; empty if they never batted in the same match.

    An omitted player defaults to the highest run scorer not already selected.
    """
    if player_a is None or player_b is None:
        leaders = top(
            totals(filter_known_batsmen(book), ["batsman"], "batsman_runs"),
            2,
            "batsman_runs",
            "batsman",
        ).collect()
        candidates = [
            row.batsman for row in leaders if row.batsman not in (player_a, player_b)
        ] + [None, None]
        player_a, player_b = (
            candidates.pop(0) if name is None else name for name in (player_a, player_b)
        )
    batsman = col("batsman")
    return (
        book.batting.filter(batsman.isin(player_a, player_b))
        .groupBy("match_id")
        .agg(
            sum_where(batsman == player_a, "batsman_runs").alias("runs_a"),
            sum_where(batsman == player_b, "batsman_runs").alias("runs_b"),
        )
        .dropna()
        .groupBy(
            lit(player_a).cast("string").alias("player_a"),
            lit(player_b).cast("string").alias("player_b"),
        )
        .agg(*_head_to_head_counts())
    )


def batsman_head_to_head(book: Scorebook) -> DataFrame:
    """For every pair of non-null batsmen who batted in the same match, count how often each outscored the other.

    Runs are aggregated before the self-join, but producing all pairs is quadratic in the distinct batsmen per match.
    The join key is salted by a hash of player_a to spread skewed matches across tasks. For a single pair,
    `batsman_duel` is far cheaper.
    """
    num_salts = ceil(
        count("*").over(Window.partitionBy("match_id")) / BATSMEN_PER_PIECE
    )
    scores = totals(
        filter_known_batsmen(book), ["match_id", "batsman"], "batsman_runs"
    ).withColumn("pieces", num_salts)

    def build_join_side(suffix: str, salt: Column) -> DataFrame:
        player = col("batsman").alias(f"player_{suffix}")
        runs = col("batsman_runs").alias(f"runs_{suffix}")
        return scores.select("match_id", salt.alias("piece"), player, runs)

    salted_df = build_join_side("a", pmod(xxhash64("batsman"), "pieces"))
    replicated_df = build_join_side("b", explode(sequence(lit(0), col("pieces") - 1)))
    return (
        salted_df.join(replicated_df, ["match_id", "piece"])
        .filter(col("player_a") < col("player_b"))
        .groupBy("player_a", "player_b")
        .agg(*_head_to_head_counts())
    )
