"""Streaming jobs that read from and write to directories.

Each job processes the data added to its source directory since the last run and returns its output table. If `every`
is set to a trigger interval such as '10 seconds', it keeps running instead. Each job needs its own output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.jobs.training import train_score_model
from creaseline.models.features import compute_global_venue_average
from creaseline.models.linear import LinearModel
from creaseline.models.score import SCORE_MODEL, SCORE_MODEL_VENUES
from creaseline.sources.schemas import BALL_FEED, SOURCE_FILES
from creaseline.sources.tables import find_table, read_table, create_small_dataframe
from creaseline.streaming.feed_quality import (
    ARRIVALS,
    FEED_QUALITY,
    start_feed_quality_stream,
)
from creaseline.streaming.file_intake import (
    ACCEPTED_FILES,
    FILE_REGISTRY,
    REJECTED_FILES,
    start_file_ingestion_streams,
)
from creaseline.streaming.live_scores import (
    CHASES,
    LIVE_BALLS,
    SCOREBOARD,
    start_live_scores_stream,
)
from creaseline.streaming.running import stream_table, await_queries
from creaseline.streaming.score_forecast import FORECASTS, start_score_forecast_stream
from creaseline.streaming.season_leaders import (
    PLAYER_TOTALS,
    SEASON_LEADERS,
    start_season_leaders_stream,
    read_totals_with_leader_flag,
)

LIVE_TABLES = (
    LIVE_BALLS,
    SCOREBOARD,
    CHASES,
    FORECASTS,
    ARRIVALS,
    FEED_QUALITY,
    PLAYER_TOTALS,
    SEASON_LEADERS,
    FILE_REGISTRY,
    ACCEPTED_FILES,
    REJECTED_FILES,
)


def stream_live_scores(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Update the ball, scoreboard and chase tables in a single pass over the live feed, and return the scoreboard."""
    await_queries(
        start_live_scores_stream(
            stream_table(spark, source, BALL_FEED), output, every=every
        )
    )
    return SCOREBOARD.read(spark, output)


def stream_ball_upsert(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Upsert live feed events into the ball table, applying corrections and retractions."""
    await_queries(
        start_live_scores_stream(
            stream_table(spark, source, BALL_FEED), output, summaries=[], every=every
        )
    )
    return LIVE_BALLS.read(spark, output)


def stream_live_scoreboard(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Update the score, wickets, run rate and powerplay status of each live innings."""
    await_queries(
        start_live_scores_stream(
            stream_table(spark, source, BALL_FEED),
            output,
            summaries=[SCOREBOARD],
            every=every,
        )
    )
    return SCOREBOARD.read(spark, output)


def stream_required_rate(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Track the target, cumulative runs and required run rate after each over of every live chase."""
    await_queries(
        start_live_scores_stream(
            stream_table(spark, source, BALL_FEED),
            output,
            summaries=[CHASES],
            every=every,
        )
    )
    return CHASES.read(spark, output)


def stream_feed_quality(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    late_after_seconds: int = 600,
    every: str | None = None,
) -> DataFrame:
    """Track feed quality metrics per hour of play: duplicates, retractions, late events and missing values."""
    events_df = stream_table(spark, source, BALL_FEED)
    await_queries(
        start_feed_quality_stream(
            events_df, output, late_after_seconds=late_after_seconds, every=every
        )
    )
    return FEED_QUALITY.read(spark, output)


def stream_score_forecast(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    *,
    models: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Forecast the final score of each live innings from its state after at most ten overs.

    The model is loaded from `models`. If that is not set, the first run trains a model on the store and saves it to the
    output directory for all later runs to reuse.
    """
    events_df = stream_table(spark, source, BALL_FEED)
    if not models and not find_table(spark, output, SCORE_MODEL):
        train_score_model(spark, store, output)
    model = LinearModel.load(spark, models or output, SCORE_MODEL)
    (venue_avg,) = compute_global_venue_average(
        read_table(spark, models or output, SCORE_MODEL_VENUES)
    ).first()
    await_queries(
        start_score_forecast_stream(events_df, output, model, venue_avg, every=every)
    )
    return FORECASTS.read(spark, output)


def stream_season_leaders(
    spark: SparkSession, store: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Track each season's top run scorer and wicket taker as a store's deliveries are appended, merged or reloaded."""
    await_queries(start_season_leaders_stream(spark, store, output, every=every))
    return SEASON_LEADERS.read(spark, output)


def stream_store_changes(
    spark: SparkSession, store: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Update player season totals as the store changes, retracting deliveries from replaced or corrected matches."""
    await_queries(start_season_leaders_stream(spark, store, output, every=every))
    return read_totals_with_leader_flag(spark, output)


def stream_file_intake(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Ingest scorer files, rejecting invalid ones and replacing earlier versions of resubmitted files."""
    await_queries(
        *start_file_ingestion_streams(
            stream_table(spark, source, SOURCE_FILES), output, every=every
        )
    )
    return FILE_REGISTRY.read(spark, output)


def compact_live_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact all shards of a stopped streaming job and return table row counts. Running jobs compact their hot shards."""
    tables = [table for table in LIVE_TABLES if find_table(spark, folder, table.name)]
    for table in tables:
        table.compact(spark, folder)
    row_counts = [(table.name, table.read(spark, folder).count()) for table in tables]
    return create_small_dataframe(
        spark, row_counts, "table_name STRING, row_count BIGINT"
    )
