"""Incrementally update each season's player run and wicket totals, and its leaders, as the store changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from creaseline.functions.measures import with_measures
from creaseline.functions.numbers import sums
from creaseline.functions.ranking import first_per_group, desc_with_tie_breaks
from creaseline.sources.scratch import materialize, short_lived_scratch
from creaseline.streaming.keyed_table import KeyedTable
from creaseline.streaming.store_changes import BallChanges, start_store_change_stream

_KEY_SCHEMA = "season STRING, board STRING, player STRING"

PLAYER_TOTALS = KeyedTable(
    "player_totals",
    f"{_KEY_SCHEMA}, delivery_rows BIGINT, total BIGINT",
    keys=("season", "board", "player"),
    locality="hash(season)",
)
SEASON_LEADERS = KeyedTable(
    "season_leaders", f"{_KEY_SCHEMA}, total BIGINT", keys=("season", "board")
)


def start_season_leaders_stream(
    spark: SparkSession, store: str, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Keep PLAYER_TOTALS and SEASON_LEADERS up to date. Each micro-batch reads the totals of the affected seasons."""

    def process_changes(changes: BallChanges, batch_id: int) -> None:
        with short_lived_scratch(spark):
            _apply_changes(changes, folder, batch_id)

    return start_store_change_stream(
        spark, store, folder, SEASON_LEADERS.name, process_changes, every
    )


def read_totals_with_leader_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current PLAYER_TOTALS rows with an `is_leader` flag."""
    join_key = struct(*PLAYER_TOTALS.keys)
    leaders_df = SEASON_LEADERS.read(spark, folder).select(join_key.alias("leader"))
    joined_df = PLAYER_TOTALS.read(spark, folder).join(
        leaders_df, join_key == col("leader"), "left"
    )
    return joined_df.withColumn("is_leader", isnotnull("leader")).drop("leader")


def _apply_changes(changes: BallChanges, folder: str, batch_id: int) -> None:
    deltas_df = _compute_deltas(changes.balls)
    if changes.afresh:
        current_df = PLAYER_TOTALS.read(deltas_df.sparkSession, folder)
        deltas_df = deltas_df.union(
            current_df.selectExpr(*PLAYER_TOTALS.keys, "-delivery_rows", "-total")
        )
    deltas_df = materialize(deltas_df)

    # Keep replays idempotent: totals already at this batch's revision were written before a restart, so skip them.
    stored_df = PLAYER_TOTALS.touched_by(deltas_df, folder, "season")
    is_pending = bool_or(isnull("revision")) & ~F.max("revision").eqNullSafe(batch_id)
    by_player = deltas_df.unionByName(stored_df, allowMissingColumns=True).groupBy(
        *PLAYER_TOTALS.keys
    )
    updated_df = by_player.agg(
        *sums("delivery_rows", "total"), is_pending.alias("pending")
    ).filter("pending")
    PLAYER_TOTALS.upsert(
        updated_df, folder, revision=batch_id, deleted=col("delivery_rows") == 0
    )

    seasons_df = deltas_df.select("season")
    if changes.afresh:
        seasons_df = seasons_df.union(
            SEASON_LEADERS.read(seasons_df.sparkSession, folder).select("season")
        )
    candidates_df = PLAYER_TOTALS.touched_by(seasons_df, folder, "season")
    order_by = desc_with_tie_breaks("total", "player")
    leaders_df = first_per_group(
        candidates_df, SEASON_LEADERS.keys, [asc("deleted"), *order_by]
    )
    SEASON_LEADERS.upsert(leaders_df, folder, revision=batch_id, deleted=col("deleted"))


def _compute_deltas(balls: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, 'runs', batsman, batsman_runs, 'wickets', bowler, bowler_wickets) AS (board, player, total)"
    return (
        with_measures(balls)
        .selectExpr("string(season) AS season", "bigint(sign) AS sign", unpivot_expr)
        .groupBy(*PLAYER_TOTALS.keys)
        .agg(
            F.sum("sign").alias("delivery_rows"),
            F.sum(col("sign") * col("total")).alias("total"),
        )
    )
