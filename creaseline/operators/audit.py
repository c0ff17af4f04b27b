"""Data quality checks for duplicate, inconsistent and orphaned rows that pass ingestion and affect every analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    floor,
    inline,
    isnull,
    lit,
    struct,
)

from creaseline.functions.cricket import INNINGS, NO_RESULT, OVERS_PER_INNINGS
from creaseline.functions.numbers import zero_if_null, percent, sum_where
from creaseline.scorebook import Scorebook
from creaseline.sources.schemas import DELIVERIES, MATCHES

# Row-level checks, mapping each check name to the SQL predicate that identifies a violation.
BALL_QUALITY_CHECKS = {
    "impossible_over": f"inning < 1 OR over_number NOT BETWEEN 1 AND {OVERS_PER_INNINGS}",
    "unnamed_player": "batsman IS NULL OR non_striker IS NULL OR bowler IS NULL",
    "total_does_not_add_up": "total_runs <> bigint(batsman_runs) + extra_runs",
    "extras_do_not_add_up": "extra_runs <> bigint(wide_runs) + noball_runs + bye_runs + legbye_runs + penalty_runs",
    "wicket_flag_disagrees": "(is_wicket <=> 1) <> (player_dismissed IS NOT NULL)",
}
MATCH_QUALITY_CHECKS = {
    "not_two_teams": "(team1 <> team2) IS NOT TRUE",
    "winner_did_not_play": f"winner NOT IN (team1, team2, '{NO_RESULT}')",
    "toss_winner_did_not_play": "toss_winner NOT IN (team1, team2)",
}

_BITMASK_WIDTH = 64


def store_audit(book: Scorebook) -> DataFrame:
    """Count stored rows that fail uniqueness, consistency or referential integrity checks.

    Returns one row per table and check, including checks with no violations. `repeated_ball` counts every row after
    the first with the same match, innings, over and ball number. `stale_match_details` counts deliveries whose
    denormalised season, venue or winner differs from the matches table.
    """
    delivery_stats_df = (
        book.deliveries.groupBy("match_id", "season", "venue", "match_winner")
        .agg(
            F.count("*").alias("balls"),
            *(
                count.alias(name)
                for name, count in _count_violations(BALL_QUALITY_CHECKS).items()
            ),
        )
        .selectExpr(
            "match_id",
            "balls",
            *BALL_QUALITY_CHECKS,
            "array(season, venue, match_winner) AS copied",
        )
        .join(
            book.matches.selectExpr("match_id", "array(season, venue, winner) AS own"),
            "match_id",
            "left",
        )
    )
    delivery_count = zero_if_null(F.sum("balls"))
    delivery_violations = {
        **dict(zip(BALL_QUALITY_CHECKS, map(F.sum, BALL_QUALITY_CHECKS))),
        "unknown_match": sum_where(isnull("own"), "balls"),
        "stale_match_details": sum_where(col("own") != col("copied"), "balls"),
    }
    delivery_match_ids_df = book.deliveries.select(
        "match_id", lit(True).alias("scored")
    ).distinct()
    match_violations = {
        **_count_violations(MATCH_QUALITY_CHECKS),
        "no_balls_stored": count_if(isnull("scored")),
    }
    return (
        _unpivot_violation_counts(
            delivery_stats_df, DELIVERIES, delivery_count, delivery_violations
        )
        .union(
            _unpivot_violation_counts(
                _count_balls_per_over(book),
                DELIVERIES,
                delivery_count,
                {"repeated_ball": delivery_count - F.sum("distinct")},
            )
        )
        .union(
            _unpivot_violation_counts(
                book.matches.join(delivery_match_ids_df, "match_id", "left"),
                MATCHES,
                F.count("*"),
                match_violations,
            )
        )
        .withColumn("faulty_pct", percent("faulty_rows", "table_rows"))
    )


def _count_violations(checks: Mapping[str, str]) -> dict[str, Column]:
    return {name: count_if(expr(condition)) for name, condition in checks.items()}


def _count_balls_per_over(book: Scorebook) -> DataFrame:
    """Count rows and distinct ball numbers per over, using a bitmask to avoid shuffling individual deliveries."""
    ball_bitmask = bit_or(expr(f"shiftleft(1L, pmod(ball, {_BITMASK_WIDTH}))"))
    return book.deliveries.groupBy(
        *INNINGS, "over_number", floor(col("ball") / _BITMASK_WIDTH)
    ).agg(F.count("*").alias("balls"), bit_count(ball_bitmask).alias("distinct"))


def _unpivot_violation_counts(
    df: DataFrame,
    table_name: str,
    row_count: Column,
    violation_counts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate the violation counts and unpivot them to one row per check."""
    check_structs = [
        struct(lit(name).alias("fault"), zero_if_null(count).alias("faulty_rows"))
        for name, count in violation_counts.items()
    ]
    counts_df = df.agg(
        array(*check_structs).alias("found"), row_count.alias("table_rows")
    )
    return counts_df.select(
        lit(table_name).alias("table_name"), inline("found"), "table_rows"
    )
