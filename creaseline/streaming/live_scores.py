"""Maintain the ball, scoreboard and chase tables from the live ball feed.

Each event is a full ball record, and the highest event_id takes precedence regardless of arrival order. The ball
table holds the state: each batch is upserted into it, and the affected matches are then re-aggregated. Corrections
and voided balls therefore need no retraction logic, and no state store grows with the history of the feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, desc, isnull, when
from pyspark.sql.streaming import StreamingQuery

from creaseline.functions.cricket import INNINGS, in_phase, runs_per_over, required_rate
from creaseline.functions.numbers import zero_if_null, sum_where
from creaseline.functions.ranking import first_per_group
from creaseline.sources.scratch import cached
from creaseline.streaming.keyed_table import KeyedTable
from creaseline.streaming.running import start_foreach_batch

# Concurrent matches have nearby IDs, so sharding by ID range co-locates them.
_MATCH_BLOCK_EXPR = "match_id div 1024"

LIVE_BALLS = KeyedTable(
    "live_balls",
    """
    match_id BIGINT, inning INT, over_number INT, ball INT, event_id BIGINT, bowled_at TIMESTAMP,
    batting_team STRING, batsman STRING, bowler STRING, batsman_runs INT, total_runs INT,
    wide_runs INT, noball_runs INT, is_wicket INT, dismissal_kind STRING, player_dismissed STRING
    """,
    keys=(*INNINGS, "over_number", "ball"),
    locality=_MATCH_BLOCK_EXPR,
)
SCOREBOARD = KeyedTable(
    "scoreboard",
    """
    match_id BIGINT, inning INT, runs BIGINT, wickets BIGINT, legal_balls BIGINT, run_rate DOUBLE,
    powerplay_score BIGINT, pp_wickets_lost BIGINT, last_ball_at TIMESTAMP
    """,
    keys=INNINGS,
    locality=_MATCH_BLOCK_EXPR,
)
CHASES = KeyedTable(
    "chases",
    "match_id BIGINT, over_number INT, target BIGINT, runs_scored BIGINT, required_run_rate DOUBLE",
    keys=("match_id", "over_number"),
    locality=_MATCH_BLOCK_EXPR,
)


def _build_scoreboard(balls: DataFrame) -> DataFrame:
    is_active = ~col("deleted")
    is_wicket = is_active & (col("is_wicket") == 1)
    is_legal = (
        is_active
        & (zero_if_null("wide_runs") == 0)
        & (zero_if_null("noball_runs") == 0)
    )
    return (
        balls.groupBy(*INNINGS)
        .agg(
            zero_if_null(sum_where(is_active, "total_runs")).alias("runs"),
            count_if(is_wicket).alias("wickets"),
            count_if(is_legal).alias("legal_balls"),
            zero_if_null(
                sum_where(is_active & in_phase("powerplay"), "total_runs")
            ).alias("powerplay_score"),
            count_if(is_wicket & in_phase("powerplay")).alias("pp_wickets_lost"),
            F.max(when(is_active, col("bowled_at"))).alias("last_ball_at"),
            bool_and("deleted").alias("deleted"),
        )
        .withColumn("run_rate", runs_per_over("runs", "legal_balls"))
    )


def _build_chases(balls: DataFrame) -> DataFrame:
    match_window = Window.partitionBy("match_id")
    is_chasing = col("inning") == 2
    return (
        balls.filter(col("inning").isin(1, 2))
        .groupBy(*INNINGS, "over_number")
        .agg(F.sum(when(~col("deleted"), zero_if_null("total_runs"))).alias("runs"))
        .withColumn(
            "runs_scored",
            sum_where(is_chasing, "runs").over(match_window.orderBy("over_number")),
        )
        .withColumn("target", sum_where(~is_chasing, "runs").over(match_window) + 1)
        .filter(is_chasing)
        .withColumn(
            "required_run_rate", required_rate(col("target"), col("runs_scored"))
        )
        .withColumn("deleted", isnull("runs"))
    )


# Builders also receive tombstones, so a summary row is marked deleted when all of its balls are voided.
_SUMMARY_BUILDERS = {SCOREBOARD: _build_scoreboard, CHASES: _build_chases}


def start_live_scores_stream(
    events_df: DataFrame,
    folder: str,
    *,
    summaries: Sequence[KeyedTable] = (SCOREBOARD, CHASES),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates LIVE_BALLS and the selected summary tables from a stream of ball events."""

    def update_summaries(batch_df: DataFrame, batch_id: int) -> None:
        if summaries:
            with cached(LIVE_BALLS.touched_by(batch_df, folder, "match_id")) as balls:
                for table in summaries:
                    table.upsert(
                        _SUMMARY_BUILDERS[table](balls),
                        folder,
                        revision=batch_id,
                        deleted=col("deleted"),
                    )

    return start_live_balls_stream(
        events_df, folder, summaries, update_summaries, every
    )


def start_live_balls_stream(
    events_df: DataFrame,
    folder: str,
    summaries: Sequence[KeyedTable],
    update_summaries: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Deduplicate and upsert each micro-batch into LIVE_BALLS, then call `update_summaries(df, batch_id)`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            first_per_group(batch_df, LIVE_BALLS.keys, [desc("event_id")])
        ) as latest_df:
            LIVE_BALLS.upsert(
                latest_df, folder, revision=col("event_id"), deleted=col("voided")
            )
            update_summaries(latest_df, batch_id)

    return start_foreach_batch(
        events_df,
        folder,
        "-".join(table.name for table in (LIVE_BALLS, *summaries)),
        process_batch,
        every,
    )
