"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from creaseline import Scorebook
from creaseline.operators.estimates import approx_distinct_players
from creaseline.queries import analyses
from tests.support import assert_same_table, read_rows

PLAYER_COLUMNS = ("batsman", "non_striker", "bowler", "player_dismissed", "fielder")


@pytest.fixture(params=["league", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    row_counts = Counter()
    players = defaultdict(set)
    matchups = defaultdict(set)
    for delivery in read_rows(folder, "deliveries"):
        for season in {delivery["season"], "All"} - {None}:
            row_counts[season] += 1
            players[season] |= {delivery[column] for column in PLAYER_COLUMNS}
            matchups[season].add((delivery["batsman"], delivery["bowler"]))
    estimates = analyses.approx_distinct_players(spark, folder).collect()
    assert {row.season: row.delivery_rows for row in estimates} == row_counts
    for row in estimates:
        assert row.players == pytest.approx(len(players[row.season] - {None}), rel=0.03)
        assert row.matchups == pytest.approx(
            sum(None not in pair for pair in matchups[row.season]), rel=0.03
        )


def test_estimates_are_invariant_to_duplicates_order_and_partitioning(spark):
    player_exprs = (f"concat('{column} ', id) AS {column}" for column in PLAYER_COLUMNS)
    deliveries_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "'2024' AS season", *player_exprs
    )
    shuffled_df = (
        deliveries_df.union(deliveries_df.limit(500))
        .repartition(5, "bowler")
        .sortWithinPartitions("batsman")
    )
    estimates = [
        approx_distinct_players(Scorebook.of(deliveries=df))
        for df in (deliveries_df, shuffled_df)
    ]
    assert_same_table(*(df.drop("delivery_rows") for df in estimates))


def test_approx_percentiles_are_observed_scores_within_rank_tolerance(spark, folder):
    scores_by_season = defaultdict(Counter)
    for delivery in read_rows(folder, "deliveries"):
        if None not in (delivery["season"], delivery["batsman"]):
            scores_by_season[delivery["season"]][
                delivery["match_id"], delivery["inning"], delivery["batsman"]
            ] += delivery["batsman_runs"]
    estimates = analyses.approx_score_percentiles(spark, folder).collect()
    assert {row.season: row.innings for row in estimates} == {
        season: len(innings) for season, innings in scores_by_season.items()
    }
    for row in estimates:
        scores = sorted(scores_by_season[row.season].values())
        rank_tolerance = 0.001 * row.innings + 1
        assert row.p50 <= row.p75 <= row.p90 <= row.p99
        for quantile, estimate in zip((0.5, 0.75, 0.9, 0.99), row[2:]):
            assert estimate in scores
            min_rank = bisect_left(scores, estimate) + 1
            max_rank = bisect_right(scores, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * row.innings
                <= max_rank + rank_tolerance
            )
