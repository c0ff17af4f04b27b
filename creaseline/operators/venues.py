"""Scoring and chase statistics by venue."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from creaseline.functions.cricket import INNINGS
from creaseline.functions.numbers import zero_if_null, percent, ratio, sum_where, totals
from creaseline.scorebook import Scorebook


def compute_venue_averages(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute match count and mean first-innings total per non-null venue, from `runs` at innings grain or finer."""
    first_innings = totals(runs.filter(col("inning") == 1), ["match_id"], "total_runs")
    return (
        matches.filter(isnotnull("venue"))
        .join(first_innings, "match_id", "left")
        .groupBy("venue")
        .agg(
            count("*").alias("venue_matches"),
            avg("total_runs").alias("venue_avg_score"),
        )
    )


def venue_averages(book: Scorebook) -> DataFrame:
    """Return each non-null venue's match count and mean first-innings total (null if it has no deliveries)."""
    return compute_venue_averages(book.matches, book.innings)


def venue_analysis(book: Scorebook, *, min_matches: int = 10) -> DataFrame:
    """Return each venue's mean first-innings score, mean winning score and chase success rate.

    As in the published results, a match counts once per combination of its first-innings, winning-team and
    second-innings totals, so a super-over win counts twice.
    """
    return _compute_venue_stats(book, ["first", "winning", "second"]).filter(
        col("matches") >= min_matches
    )


def venue_chase_rates(book: Scorebook, *, min_matches: int = 10) -> DataFrame:
    """Return each venue's mean first-innings score and chase success rate. A super-over win counts once."""
    return (
        _compute_venue_stats(book, ["first", "second"])
        .filter(col("matches") >= min_matches)
        .drop("avg_winning_score")
    )


def _compute_venue_stats(book: Scorebook, weight_by: Sequence[str]) -> DataFrame:
    """Aggregate by venue, weighting each match by the product of its innings counts for the `weight_by` kinds."""
    is_winner = col("batting_team") == col("winner")
    filters = {
        "first": col("inning") == 1,
        "winning": is_winner,
        "second": col("inning") == 2,
    }
    per_match = (
        book.matches.join(
            totals(book.innings, [*INNINGS, "batting_team"], "total_runs"),
            "match_id",
            "left",
        )
        .groupBy("match_id", "venue")
        .agg(
            *(
                greatest(count_if(cond), lit(1)).alias(f"{kind}_totals")
                for kind, cond in filters.items()
            ),
            avg(when(filters["first"], col("total_runs"))).alias("first_innings_score"),
            avg(when(is_winner, col("total_runs"))).alias("winning_score"),
            count_if(filters["second"] & is_winner).alias("chases_won"),
        )
        .withColumn("weight", math.prod(col(f"{kind}_totals") for kind in weight_by))
    )
    weight = col("weight")
    weighted_avgs = [
        ratio(F.sum(weight * col(score)), sum_where(isnotnull(score), "weight")).alias(
            f"avg_{score}"
        )
        for score in ("first_innings_score", "winning_score")
    ]
    chase_wins = zero_if_null(F.sum(weight * col("chases_won") / col("second_totals")))
    return per_match.groupBy("venue").agg(
        F.sum(weight).alias("matches"),
        *weighted_avgs,
        percent(chase_wins, F.sum(weight)).alias("chasing_success_rate"),
    )
