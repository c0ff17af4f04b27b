"""Tests for cluster scalability: column pruning, predicate pushdown, no forced broadcasts, and skew handling."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import asc

from creaseline import Scorebook
from creaseline.functions import ranking
from creaseline.jobs.ingest import BALL_COLUMNS
from creaseline.operators import cleaning, dot_streaks, matchups, scorer_files, teams
from creaseline.plans.catalog import ANALYSES
from creaseline.plans.statements import load_sql_statements
from creaseline.queries import analyses
from creaseline.sources import files, partitions
from creaseline.sources.raw import read_lookup, read_raw_deliveries
from creaseline.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)
from creaseline.sources.tables import read_table
from tests.support import (
    assert_rows,
    assert_same_table,
    in_background,
    run_sql,
    session_settings,
)

STATEMENTS = load_sql_statements()
# team_vs_all pairs every team with every team, so it is a cross join whatever the plan. Use one_team_vs_all at scale.
CROSS_JOIN_QUERIES = {"team_vs_all"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.fixture(scope="module")
def plans_without_broadcasts(spark, tiny, request):
    with session_settings(spark, NO_BROADCAST_CONF):
        with in_background(
            request, lambda name: getattr(analyses, name)(spark, tiny)
        ) as futures:
            return {
                name: get_query_plan(future.result())
                for name, future in futures.items()
            }


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in ANALYSES
        if hasattr(analyses, name) and name not in CROSS_JOIN_QUERIES
    ],
)
def test_plan_has_no_broadcast_cross_join_or_python_udf(plans_without_broadcasts, name):
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython|InPandas|InArrow",
        plans_without_broadcasts[name],
    )


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("season_top_scorer", "batsman batsman_runs season", ""),
        (
            "expensive_overs",
            "match_id inning over_number batsman bowler batsman_runs",
            "In(match_id",
        ),
        (
            "wicket_timing",
            "over_number bowler is_wicket dismissal_kind",
            "EqualTo(is_wicket,1)",
        ),
        (
            "powerplay_by_outcome",
            "match_id inning over_number batting_team total_runs season match_winner",
            "LessThanOrEqual(over_number,6)",
        ),
    ],
)
def test_scan_prunes_columns_and_pushes_down_filters(
    spark, tiny, name, columns, pushed
):
    plan = get_query_plan(ANALYSES[name].build(Scorebook.open(spark, tiny)))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert pushed in plan


def test_season_filter_is_pushed_down(spark, tiny):
    book = Scorebook.open(spark, tiny).in_season("2024")
    assert "EqualTo(season,2024)" in get_query_plan(
        ANALYSES["economy_by_phase"].build(book)
    )


def test_row_numbers_for_skewed_key_are_correct_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'hot', concat('cold ', id % 7)) AS name", "-id AS value"
    )
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY name ORDER BY value)"
    ).collect()
    with session_settings(spark, NO_COALESCE_CONF):
        assert_rows(
            ranking.with_row_number(df, ["name"], [asc("value")], "place"), expected
        )


@pytest.mark.parametrize(
    ("count", "expected"), [(0, None), (1, 0.0), (100, 49.5), (101, 50.0)]
)
def test_median_is_exact_across_partitions(spark, count, expected):
    with session_settings(spark, NO_COALESCE_CONF):
        assert ranking.exact_medians(spark.range(count), ["id"]) == [expected]


@pytest.mark.parametrize(
    "name", ["runs_after_dot_streak", "dot_group_before_wicket", "dots_before_wicket"]
)
@pytest.mark.parametrize(
    "listed", [1000, 2], ids=["crowded matches folded", "all matches folded"]
)
def test_dot_streaks_are_unchanged_when_duplicates_are_preaggregated(
    spark, awkward, monkeypatch, name, listed
):
    monkeypatch.setattr(dot_streaks, "CROWDED_MATCH_ROWS", 200)
    monkeypatch.setattr(dot_streaks, "MAX_LISTED_MATCHES", listed)
    result_df = getattr(analyses, name)(spark, awkward)
    assert ("Union" in get_query_plan(result_df)) == (listed == 1000)
    assert_same_table(result_df, run_sql(awkward, STATEMENTS[name]))


@pytest.mark.parametrize(
    "forced", ["true", "false"], ids=["library session", "plain session"]
)
def test_skew_join_splits_skewed_team_when_broadcast_is_disabled(spark, forced):
    team_expr = "if(id % 3 = 0, 'Owls', concat('Team ', id % 997))"
    detail_exprs = (
        f"'{name}' AS {name}"
        for name in ("season", "venue", "toss_winner", "toss_decision", "result_margin")
    )
    matches_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS match_id",
        f"{team_expr} AS team1",
        "concat('Team ', id % 991) AS team2",
        f"{team_expr} AS winner",
        *detail_exprs,
    )
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": forced,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_conf):
        upsets_df = teams.upsets(Scorebook.of(cricket_matches=materialize(matches_df)))
        assert upsets_df.collect()
        assert "skew=true" in get_query_plan(upsets_df)


def test_copartitioned_join_shuffles_each_side_once_and_splits_skewed_match(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_SORT", 5000)
    balls_df = spark.range(30_000).selectExpr(
        "id AS line_id", "if(id % 2 = 0, 7, id % 9 * 1024 - 2048) AS match_id"
    )
    detail_exprs = (
        f"concat('{name} ', id) AS {name}"
        for name in (*cleaning.MATCH_CONTEXT_COLUMNS, "winner")
    )
    matches_df = spark.range(-2048, 5000).selectExpr("id AS match_id", *detail_exprs)
    with session_settings(spark, NO_BROADCAST_CONF):
        copartitioned_dfs = partitions.copartition_balls_and_matches(
            balls_df, matches_df, balls_df
        )
        enriched_df = cleaning.enrich_deliveries(
            *copartitioned_dfs, within=partitions.COPARTITION_KEYS
        )
        assert get_query_plan(enriched_df, "simple").count("Exchange") == 2
        written_df = partitions.write_partitioned(enriched_df, str(tmp_path / "balls"))
    expected_df = cleaning.enrich_deliveries(balls_df, matches_df)
    assert written_df.dtypes == expected_df.dtypes and sorted(
        written_df.collect()
    ) == sorted(expected_df.collect())
    file_counts = {
        folder.name: len(list(folder.glob("part-*")))
        for folder in (tmp_path / "balls").glob("match_block=*")
    }
    assert (
        file_counts.pop("match_block=0") == 4 and list(file_counts.values()) == [1] * 8
    )


def test_load_codegen_stays_under_jit_method_size_limit(spark, tiny):
    balls_df = cleaning.clean_deliveries(
        read_raw_deliveries(spark, tiny), read_lookup(spark, tiny, "team_aliases")
    )
    load_dfs = [
        cleaning.enrich_deliveries(
            balls_df, read_table(spark, tiny, "cricket_matches")
        ),
        scorer_files.parse_delivery_records(
            read_table(spark, tiny, "source_files"), BALL_COLUMNS
        ),
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in load_dfs:
            assert (
                max(
                    map(
                        int,
                        re.findall(
                            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
                        ),
                    )
                )
                < 8000
            )


@pytest.mark.parametrize(("stretch", "window"), [(1, 1), (2, 5), (4, 3), (7, 5)])
def test_rolling_form_is_unchanged_when_season_is_chunked(
    spark, awkward, monkeypatch, stretch, window
):
    monkeypatch.setattr(teams, "MATCHES_PER_STRETCH", stretch)
    expected = run_sql(
        awkward,
        STATEMENTS["rolling_form"].replace("4 PRECEDING", f"{window - 1} PRECEDING"),
    )
    with session_settings(spark, NO_COALESCE_CONF):
        assert_same_table(
            teams.rolling_form(Scorebook.open(spark, awkward), window=window), expected
        )


def test_batsman_pairs_are_unchanged_when_match_is_chunked(spark, awkward, monkeypatch):
    monkeypatch.setattr(matchups, "BATSMEN_PER_PIECE", 3)
    pairs_df = matchups.batsman_head_to_head(Scorebook.open(spark, awkward))
    assert_same_table(pairs_df, run_sql(awkward, STATEMENTS["batsman_head_to_head"]))


def test_materialize_writes_to_checkpoint_folder(spark):
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(5))
    with short_lived_scratch(spark):
        path, *_ = materialize(outer_df).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path) and outer_df.count() == 5


def test_cluster_session_requires_checkpoint_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_folder(cluster_session) == "hdfs:///shared"
