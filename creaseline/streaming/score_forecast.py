"""Forecast the final score of each live innings using a pre-trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from creaseline.functions.cricket import HALFWAY_OVER
from creaseline.functions.numbers import zero_if_null
from creaseline.models.features import EXAMPLE_KEYS
from creaseline.models.linear import LinearModel
from creaseline.streaming.keyed_table import KeyedTable
from creaseline.streaming.live_scores import LIVE_BALLS, start_live_balls_stream

FORECASTS = KeyedTable(
    "score_forecasts",
    """
    match_id BIGINT, inning INT, batting_team STRING, runs_at_over10 BIGINT, wickets_at_over10 BIGINT,
    venue_avg DOUBLE, predicted_score DOUBLE
    """,
    keys=EXAMPLE_KEYS,
    locality=LIVE_BALLS.locality,
)


def start_score_forecast_stream(
    events_df: DataFrame,
    folder: str,
    model: LinearModel,
    venue_avg: float | None,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Keep LIVE_BALLS and FORECASTS up to date. The feed has no venue column, so all matches use `venue_avg`."""

    def update_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        is_eligible = (
            ~col("deleted")
            & isnotnull("batting_team")
            & (col("over_number") <= HALFWAY_OVER)
        )
        balls = LIVE_BALLS.touched_by(batch_df, folder, "match_id").filter(is_eligible)
        # A correction, such as a changed batting team, can leave an existing forecast with no balls, so it is deleted.
        existing_keys_df = (
            FORECASTS.touched_by(batch_df, folder, "match_id")
            .filter(~col("deleted"))
            .select(*EXAMPLE_KEYS)
        )
        forecasts_df = (
            balls.unionByName(existing_keys_df, allowMissingColumns=True)
            .groupBy(*EXAMPLE_KEYS)
            .agg(
                zero_if_null(F.sum("total_runs")).alias("runs_at_over10"),
                count_if(col("is_wicket") == 1).alias("wickets_at_over10"),
                count("event_id").alias("balls"),
            )
            .withColumn("venue_avg", lit(venue_avg).cast("double"))
            .withColumn("predicted_score", model.score())
        )
        FORECASTS.upsert(
            forecasts_df, folder, revision=batch_id, deleted=col("balls") == 0
        )

    return start_live_balls_stream(
        events_df, folder, [FORECASTS], update_forecasts, every
    )
