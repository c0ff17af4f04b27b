"""Hourly data quality metrics for the live feed: duplicate, voided, late and incomplete events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from creaseline.sources.scratch import cached
from creaseline.streaming.keyed_table import KeyedTable
from creaseline.streaming.running import start_foreach_batch

_HOUR_SECONDS = 3600
_QUALITY_FLAGS = ("voided", "late", "incomplete")

# Arrival counts per event and micro-batch, used to detect duplicates no matter how late they arrive.
# Hours are stored as integers because Parquet predicate pushdown works on integer ranges but not on Spark's timestamps.
ARRIVALS = KeyedTable(
    "feed_arrivals",
    "hour BIGINT, event_id BIGINT, batch_id BIGINT, voided BOOLEAN, late BOOLEAN, incomplete BOOLEAN, copies BIGINT",
    keys=("hour", "event_id", "batch_id"),
    locality="hour div (7 * 24)",
)
FEED_QUALITY = KeyedTable(
    "feed_quality",
    """
    hour_start TIMESTAMP, events BIGINT, repeats BIGINT, voided_events BIGINT, late_events BIGINT,
    incomplete_events BIGINT
    """,
    keys=("hour_start",),
    locality="unix_seconds(hour_start) div (365 * 24 * 3600)",
)


def _aggregate_arrivals(events: DataFrame, late_after_seconds: int) -> DataFrame:
    delay_micros = unix_micros("sent_at") - unix_micros("bowled_at")
    has_missing_values = (
        isnull("batting_team")
        | isnull("batsman")
        | isnull("bowler")
        | isnull("total_runs")
    )
    return events.groupBy(
        floor(unix_seconds("bowled_at") / _HOUR_SECONDS).alias("hour"),
        "event_id",
        "voided",
        (delay_micros > late_after_seconds * 1_000_000).alias("late"),
        (~col("voided") & has_missing_values).alias("incomplete"),
    ).agg(count("*").alias("copies"))


def _aggregate_hourly_quality(arrivals: DataFrame) -> DataFrame:
    return (
        arrivals.groupBy("hour", "event_id", *_QUALITY_FLAGS)
        .agg(F.sum("copies").alias("copies"))
        .groupBy(timestamp_seconds(col("hour") * _HOUR_SECONDS).alias("hour_start"))
        .agg(
            count("*").alias("events"),
            F.sum(col("copies") - 1).alias("repeats"),
            *(count_if(flag).alias(f"{flag}_events") for flag in _QUALITY_FLAGS),
        )
    )


def start_feed_quality_stream(
    events: DataFrame,
    folder: str,
    *,
    late_after_seconds: int = 600,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts metrics into FEED_QUALITY, grouping events by the UTC hour of `bowled_at`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = _aggregate_arrivals(batch_df, late_after_seconds).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        with cached(arrivals):
            ARRIVALS.upsert(arrivals, folder, revision=batch_id)
            FEED_QUALITY.upsert(
                _aggregate_hourly_quality(
                    ARRIVALS.touched_by(arrivals, folder, "hour")
                ),
                folder,
                revision=batch_id,
            )

    return start_foreach_batch(events, folder, FEED_QUALITY.name, process_batch, every)
