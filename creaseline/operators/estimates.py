"""Approximate distinct counts and percentiles using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from creaseline.functions.cricket import explode_season_with_all
from creaseline.operators.batting import aggregate_innings_scores, filter_known_batsmen
from creaseline.scorebook import Scorebook
from creaseline.sources.schemas import PLAYER_COLUMNS

MERGE_BUCKETS = 256
PERCENTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def approx_distinct_players(book: Scorebook, *, precision: int = 14) -> DataFrame:
    """Estimate distinct players and batsman-bowler matchups per season and overall ('All') in a single pass.

    Each HyperLogLog sketch has 2 ** precision buckets; 14 gives a standard error of 0.8%. Only sketches are shuffled.
    They are merged in two stages so that no single task receives them all. 'All' is the union across seasons.
    """

    def hash_if_not_null(*columns: str) -> Column:
        return when(reduce(operator.and_, map(isnotnull, columns)), xxhash64(*columns))

    def build_sketch(name: str) -> Column:
        return hll_sketch_agg(name, precision)

    def estimate_cardinality(name: str) -> Column:
        # Union the sketch with itself, because an unmerged sketch's estimate depends on input row order.
        return hll_sketch_estimate(hll_union(name, name)).alias(name)

    sketch_columns = ("players", "matchups")
    hashes = {
        "matchup": hash_if_not_null("batsman", "bowler"),
        **{name: hash_if_not_null(name) for name in PLAYER_COLUMNS},
    }
    return (
        book.deliveries.withColumns(
            {**hashes, "lane": spark_partition_id() % MERGE_BUCKETS}
        )
        .groupBy("season", "lane")
        .agg(
            count("*").alias("delivery_rows"),
            reduce(hll_union, map(build_sketch, PLAYER_COLUMNS)).alias("players"),
            build_sketch("matchup").alias("matchups"),
        )
        .withColumn("season", explode_season_with_all())
        .groupBy("season")
        .agg(
            F.sum("delivery_rows").alias("delivery_rows"),
            *(hll_union_agg(name).alias(name) for name in sketch_columns),
        )
        .select("season", "delivery_rows", *map(estimate_cardinality, sketch_columns))
    )


def approx_score_percentiles(book: Scorebook, *, accuracy: int = 2000) -> DataFrame:
    """Estimate the median and upper percentiles of each season's scores, with relative rank error 1 / accuracy."""
    estimates = percentile_approx("batsman_runs", list(PERCENTILES.values()), accuracy)
    return (
        aggregate_innings_scores(
            filter_known_batsmen(book).filter(isnotnull("season")), by=["season"]
        )
        .groupBy("season")
        .agg(
            count("*").alias("innings"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
