"""Per-season and all-time leaderboards of run scorers and wicket takers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, row_number

from creaseline.functions.cricket import PHASES, phase_economy, strike_rate
from creaseline.functions.numbers import zero_if_null, totals
from creaseline.functions.ranking import first_per_group, desc_with_tie_breaks, top
from creaseline.operators.batting import (
    filter_known_batsmen,
    aggregate_runs_with_main_team,
)
from creaseline.scorebook import Scorebook


def season_top_scorer(book: Scorebook) -> DataFrame:
    """Find each season's leading run scorer."""
    scorers = book.batting.groupBy("season", "batsman").agg(
        F.sum("batsman_runs").alias("total_runs")
    )
    return first_per_group(
        scorers, ["season"], desc_with_tie_breaks("total_runs", "batsman")
    )


def season_top_wicket_taker(book: Scorebook) -> DataFrame:
    """Find each season's leading wicket taker."""
    bowlers = book.bowling.groupBy("season", "bowler").agg(
        F.sum("bowler_wickets").alias("wickets")
    )
    return first_per_group(
        bowlers, ["season"], desc_with_tie_breaks("wickets", "bowler")
    )


def all_time_leaders(book: Scorebook, *, top_n: int = 15) -> DataFrame:
    """Rank the top run scorers, with the team they scored most for, and the top wicket takers."""
    bowlers = totals(book.bowling, ["bowler"], "bowler_wickets").toDF("player", "total")
    run_leaders = top(
        aggregate_runs_with_main_team(book.batting), top_n, "total", "player"
    ).withColumn("board", lit("runs"))
    wicket_leaders = top(bowlers, top_n, "total", "player").withColumn(
        "board", lit("wickets")
    )
    rank = row_number().over(
        Window.partitionBy("board").orderBy(*desc_with_tie_breaks("total", "player"))
    )
    leaderboards = run_leaders.unionByName(wicket_leaders, allowMissingColumns=True)
    return leaderboards.select("board", rank.alias("place"), "player", "total", "team")


def phase_heatmaps(book: Scorebook, *, top_n: int = 20) -> DataFrame:
    """Compute per-phase strike rate and economy for the top batsmen and bowlers by ball count, with nulls as 0."""
    batsmen = (
        filter_known_batsmen(book)
        .groupBy(lit("strike_rate").alias("metric"), col("batsman").alias("player"))
        .agg(
            F.sum("balls_faced").alias("balls"),
            *(
                zero_if_null(
                    strike_rate(
                        F.sum(f"{phase}_batsman_runs"), F.sum(f"{phase}_balls_faced")
                    )
                ).alias(phase)
                for phase in PHASES
            ),
        )
    )
    bowlers = (
        book.bowling.filter(isnotnull("bowler"))
        .groupBy(lit("economy").alias("metric"), col("bowler").alias("player"))
        .agg(
            F.sum("legal_balls").alias("balls"),
            *(zero_if_null(phase_economy(phase)).alias(phase) for phase in PHASES),
        )
    )
    return top(batsmen, top_n, "balls", "player").unionByName(
        top(bowlers, top_n, "balls", "player")
    )
