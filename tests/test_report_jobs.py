"""Tests for the report, dashboard, CSV export and release jobs."""

import csv
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creaseline.jobs import dashboard, release, reports
from creaseline.jobs.export import export_named_query, query_store
from creaseline.models.linear import LinearModel
from creaseline.plans.statements import load_sql_statements
from creaseline.sources import versions
from creaseline.sources.tables import find_table, read_table
from tests.support import (
    assert_rows,
    assert_same_table,
    ball,
    read_rows,
    run_sql,
    stop_before_writing,
    collect_tuples,
    write_tables,
)

STATEMENTS = load_sql_statements()


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (reports.batting_report, 12),
        (reports.bowling_report, 11),
        (reports.team_report, 13),
        (reports.advanced_report, 18),
        (reports.chart_tables, 18),
        (dashboard.dashboard_tables, 19),
    ],
)
def test_report_writes_every_table_in_full(spark, awkward, tmp_path, job, tables):
    manifest = job(spark, awkward, str(tmp_path / "new folder")).collect()
    assert len({row.report for row in manifest}) == len(manifest) == tables
    for row in manifest:
        written_df = read_table(spark, str(tmp_path / "new folder"), row.report)
        assert written_df.count() == row.row_count
        if row.report in STATEMENTS:
            assert_same_table(written_df, run_sql(awkward, STATEMENTS[row.report]))


def test_rerun_overwrites_tables_only_on_success(spark, tmp_path, capsys):
    output = str(tmp_path / "report")
    first_store, second_store = (
        write_tables(tmp_path / name, deliveries=[ball(runs=4, batsman=name)])
        for name in ("Ash", "Bo")
    )
    row_counts = dict(
        collect_tuples(reports.batting_report(spark, first_store, output))
    )
    assert (
        row_counts["season_top_scorer"] == 1 and row_counts["batting_consistency"] == 0
    )
    stdout = capsys.readouterr().out
    assert "== season_top_scorer ==" in stdout and "Ash" in stdout

    with stop_before_writing("career_trajectory"):
        reports.batting_report(spark, second_store, output)
    assert_rows(read_table(spark, output, "season_top_scorer"), [("2024", "Ash", 4)])
    assert (
        dict(collect_tuples(reports.batting_report(spark, second_store, output)))
        == row_counts
    )
    assert_rows(read_table(spark, output, "season_top_scorer"), [("2024", "Bo", 4)])


def test_bowler_vs_hand_is_skipped_only_when_hand_column_is_missing(
    spark, tmp_path, caplog
):
    store = write_tables(tmp_path / "store", deliveries=[ball(batsman_hand=None)])
    output = str(tmp_path / "report")
    assert ("bowler_vs_hand", 0) in collect_tuples(
        reports.bowling_report(spark, store, output)
    )

    (tmp_path / "older").mkdir()
    balls = pq.read_table(f"{store}/deliveries.parquet").drop_columns("batsman_hand")
    pq.write_table(balls, tmp_path / "older" / "deliveries.parquet")
    row_counts = dict(
        collect_tuples(reports.bowling_report(spark, str(tmp_path / "older"), output))
    )
    assert len(row_counts) == 10 and "bowler_vs_hand" not in row_counts
    assert "skipping bowler_vs_hand" in caplog.text
    assert find_table(spark, output, "bowler_vs_hand") is None


def test_team_section_fits_each_model_once_and_saves_it(spark, tiny, tmp_path, caplog):
    output = str(tmp_path)
    with caplog.at_level(logging.INFO, logger="creaseline"):
        manifest = reports.advanced_report(
            spark, tiny, output, section="team"
        ).collect()
    assert {row.section for row in manifest} == {"team"}
    assert caplog.text.count("test accuracy") == caplog.text.count("R squared") == 1
    accuracy = LinearModel.load(spark, output, "win_model").metrics["accuracy"]
    assert read_table(spark, output, "win_factors").first().accuracy == accuracy
    with pytest.raises(ValueError, match="unknown section"):
        reports.advanced_report(spark, tiny, output, section="fielding")


def test_dashboard_lookup_filters_by_player_team_and_season(spark, awkward, tmp_path):
    output = str(tmp_path)
    dashboard.dashboard_tables(spark, awkward, output)

    def look_up_keys(table, **filters):
        return [
            row[:2]
            for row in dashboard.look_up(spark, output, table, **filters).collect()
        ]

    assert look_up_keys("bowler_profile", players=["Bo"], season="All") == [
        ("Bo", "All")
    ]
    assert look_up_keys("batsman_head_to_head", players=["Bo", "Ash"]) == [
        ("Ash", "Bo")
    ]
    assert look_up_keys("rivalry_summary", teams=["Owls", "Foxes"]) == [
        ("Foxes", "Owls")
    ]
    assert sorted(look_up_keys("home_away_by_city", teams=["Owls"])) == [
        ("Owls", "away"),
        ("Owls", "home"),
    ]
    assert (
        look_up_keys("batsman_profile", players=["Nobody"])
        == look_up_keys("season_overview", season="1900")
        == []
    )
    with pytest.raises(ValueError, match="has none of the columns"):
        look_up_keys("season_overview", teams=["Owls"])


@pytest.mark.parametrize(
    "name",
    ["boundary_analysis", "season_runs", "rivalry_recent_meetings", "toss_field_trend"],
)
def test_export_round_trips(spark, awkward, tmp_path, name):
    assert_same_table(
        export_named_query(spark, awkward, str(tmp_path), name),
        run_sql(awkward, STATEMENTS[name]),
    )


def test_export_writes_standard_csv_and_replaces_previous_export(spark, tmp_path):
    # Synthetic names that exercise CSV writer edge cases.
    names = ['a, "b"', " padded ", "two\nlines", "back\\slash", "#hash", "Šárka\u00a0Ø"]
    names += ["", "NA", "null", '""', "a\r\nb"]
    output = str(tmp_path / "export")
    export_named_query(
        spark,
        write_tables(tmp_path / "old", deliveries=[ball()]),
        output,
        "season_runs",
    )
    store = write_tables(
        tmp_path / "new",
        deliveries=[ball(runs=1, batsman=name, season=None) for name in names],
    )
    assert_rows(
        export_named_query(spark, store, output, "season_runs"),
        [(name, None, 1) for name in names],
    )

    (part_file,) = Path(versions.find_current(spark, output, "season_runs.csv")).glob(
        "part-*.csv"
    )
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert [row["batsman"] for row in csv.DictReader(csv_file)] == sorted(names)


def test_export_rejects_unknown_analysis(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="unknown analysis 'sixes'.*boundary_analysis"):
        export_named_query(spark, awkward, str(tmp_path / "export"), "sixes")
    assert not (tmp_path / "export").exists()


def test_query_store_supports_stored_names_and_aliases(spark, awkward):
    query_template = "SELECT {}, {}, {}, count(*) FROM {} JOIN {} USING (match_id) WHERE {} GROUP BY ALL"
    stored_names = (
        "match_date",
        "result_type",
        "over_number",
        "cricket_matches",
        "deliveries",
    )
    expected = collect_tuples(
        run_sql(awkward, query_template.format(*stored_names, "batsman_runs = 6"))
    )
    for view, predicate in (("deliveries", "batsman_runs = 6"), ("balls", "sixes = 1")):
        statement = query_template.format(
            "date", "result", "over", "matches", view, predicate
        )
        assert_rows(query_store(spark, awkward, statement), expected)


def test_release_is_published_atomically_and_resumes_after_interruption(
    spark, tiny, tmp_path
):
    source = tmp_path / "raw"
    releases_dir = str(tmp_path / "releases")
    raw_rows = read_rows(tiny, "raw_deliveries")
    write_tables(source, raw_deliveries=raw_rows[:1000])
    for name in ("raw_matches", "team_aliases", "team_home_cities"):
        shutil.copy(f"{tiny}/{name}.parquet", source)

    def run_interrupted_release():
        with stop_before_writing("season_top_scorer"):
            release.full_refresh(spark, str(source), releases_dir)
        return versions.list_versions(spark, releases_dir)[0]

    abandoned_version = run_interrupted_release()
    with pytest.raises(FileNotFoundError):
        release.get_latest_release(spark, releases_dir)

    write_tables(source, raw_deliveries=raw_rows)
    match_count = len({row["id"] for row in read_rows(tiny, "raw_matches")} - {None})
    ball_count = sum(row["id"] is not None for row in raw_rows)
    table_counts = {
        "rebuild_store": 2,
        "batting_report": 12,
        "bowling_report": 10,
        "team_report": 13,
        "chart_tables": 18,
    }
    expected = [
        (stage, count, match_count, ball_count) for stage, count in table_counts.items()
    ]
    assert_rows(release.full_refresh(spark, str(source), releases_dir), expected)
    published_version = release.get_latest_release(spark, releases_dir)
    assert published_version != abandoned_version

    incomplete_version = run_interrupted_release()
    assert release.get_latest_release(spark, releases_dir) == published_version
    assert (
        read_table(spark, f"{published_version}/store", "deliveries").count()
        == ball_count
    )
    assert_rows(release.full_refresh(spark, str(source), releases_dir), expected)
    assert release.get_latest_release(spark, releases_dir) == incomplete_version
    assert len(versions.list_versions(spark, f"{incomplete_version}/store")) == 1
