"""Tests for the jobs that build the store. The malformed input is synthetic."""

import csv
import io
from datetime import date
from pathlib import Path

import pytest

from creaseline import Scorebook
from creaseline.jobs import store
from creaseline.operators.teams import home_away_by_city
from creaseline.sources.raw import read_raw_deliveries
from creaseline.sources.tables import read_table
from tests.csv_input import write_csv_input
from tests.support import (
    assert_rows,
    assert_same_table,
    ball,
    get_file_mtimes,
    create_df,
    make_match,
    session_settings,
    stop_before_writing,
    collect_tuples,
    write_tables,
)


def test_builds_store_from_csv_files(spark, tmp_path):
    target = str(tmp_path / "store")
    summary_df = store.rebuild_store(spark, write_csv_input(tmp_path / "raw"), target)
    assert_rows(summary_df, [(2, 3, 3, date(2023, 4, 9), date(2024, 5, 2), 3, 3)])

    matches_df = read_table(spark, target, "cricket_matches")
    assert_rows(
        matches_df.select(
            "match_id",
            "season",
            "team1",
            "winner",
            "venue",
            "result_type",
            "match_type",
            "neutral_venue",
        ),
        [
            (1, "2023", "Owls", "Owls", "Oval", "wickets", "League", 0),
            (2, "2024", "Owls", "No Result", 'Park, "North"', "no result", "Final", 0),
        ],
    )
    columns = "over_number ball bowling_team batsman batsman_runs extra_runs wide_runs is_wicket season match_winner"
    assert_rows(
        read_table(spark, target, "deliveries").select(*columns.split()),
        [
            (1, 1, "Foxes", "A.B. O'Neil", 4, 0, 0, 0, "2023", "Owls"),
            (20, 2, "Foxes", "A.B. O'Neil", 0, 1, 0, 1, "2023", "Owls"),
            (6, 1, "Owls", "AB de Wet", 0, 2, 0, 0, None, "No Result"),
        ],
    )
    assert ("deliveries", "rows", "", 3, None) in collect_tuples(
        read_table(spark, target, "data_quality_report")
    )


def test_csv_and_parquet_inputs_produce_same_store(spark, tmp_path):
    names = ["Oval\nNorth", 'The "Park",\n\nEast ', " padded ", None]
    names_by_id = {2**63 - 1 - i: name for i, name in enumerate(names)}
    raw_tables = {
        "raw_matches": [
            {"line_id": key, "id": key, "venue": name, "winner": "Foxes"}
            for key, name in names_by_id.items()
        ],
        "raw_deliveries": [
            {"line_id": key, "id": key, "wicket_type": name}
            for key, name in names_by_id.items()
        ],
    }
    csv_texts = []
    for rows in raw_tables.values():
        writer = csv.DictWriter(
            buffer := io.StringIO(), rows[0], quoting=csv.QUOTE_ALL, lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
        csv_texts.append(buffer.getvalue())
    for name, source in (
        ("a", write_tables(tmp_path / "tables", **raw_tables)),
        ("b", write_csv_input(tmp_path / "csv", *csv_texts)),
    ):
        assert store.rebuild_store(spark, source, str(tmp_path / name)).first()[:3] == (
            4,
            4,
            0,
        )
    for table in ("cricket_matches", "deliveries"):
        assert_same_table(
            *(read_table(spark, str(tmp_path / name), table) for name in "ab")
        )


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    source = write_csv_input(
        tmp_path / "raw",
        deliveries="id,fielder,bowler\n" + '1,"Bo, ""Jr""",6" Zed\n' * 200,
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        raw_df = read_raw_deliveries(spark, source)
        assert raw_df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert_rows(
            raw_df.groupBy("fielder", "bowler").count(), [('Bo, "Jr"', '6" Zed', 200)]
        )


def test_store_retains_lookups_and_is_self_contained(spark, tmp_path):
    target = str(tmp_path / "store")
    source = write_csv_input(tmp_path / "raw", "id\n")
    write_tables(source, team_home_cities=[{"team": "Owls", "city": "Elm"}])
    store.rebuild_store(spark, source, target)
    raw_match = {
        "line_id": 1,
        "id": 1,
        "team1": "old owls",
        "team2": "Foxes",
        "city": "Elm",
        "winner": "Foxes",
    }
    store.rebuild_store(
        spark,
        write_tables(tmp_path / "bare", raw_matches=[raw_match], raw_deliveries=[]),
        target,
    )
    home_away_df = home_away_by_city(Scorebook.open(spark, target))
    assert_rows(
        home_away_df, [("Owls", "home", 1, 0, 0.0), ("Foxes", "away", 1, 1, 100.0)]
    )


def test_final_is_detected_from_stage_or_match_type(spark, tmp_path):
    source = write_csv_input(
        tmp_path / "raw", "id,match_type,stage\n1,T20,Final\n2,T20,\n3,Final,Playoffs\n"
    )
    matches_df = store.load_matches(spark, source, str(tmp_path / "out"))
    assert_rows(
        matches_df.select("match_id", "match_type"),
        [(1, "Final"), (2, "T20"), (3, "Final")],
    )


def test_extras_can_be_derived_from_extra_type(spark, tmp_path):
    balls_df = store.load_deliveries(
        spark,
        write_csv_input(tmp_path / "raw"),
        str(tmp_path / "out"),
        derive_extras=True,
    )
    assert_rows(
        balls_df.select("extra_type", "wide_runs", "bye_runs"),
        [(None, 0, 0), ("wides", 1, 0), ("byes", 0, 2)],
    )


def test_non_iso_dates_require_explicit_date_format(spark, tmp_path):
    source = write_csv_input(
        tmp_path / "raw",
        "id,date\n1,21/04/2024\n2,30/02/2024\n3,2023-04-01\n4,21/04/2024 or later\n",
    )

    def load_dated_matches(**options):
        matches_df = store.load_matches(spark, source, str(tmp_path / "out"), **options)
        return matches_df.select("match_id", "match_date", "season").dropna()

    assert_rows(load_dated_matches(), [(3, date(2023, 4, 1), "2023")])
    assert_rows(
        load_dated_matches(date_format="dd/MM/yyyy"), [(1, date(2024, 4, 21), "2024")]
    )


def test_existing_input_columns_are_not_derived(spark, tmp_path):
    csv_text = "id,over,ball,total_runs,extras_type,wide_runs,is_wicket,batsman_hand\n1,1,1,5,2,1,1,left\n1,2,1,0,NA,x,0,\n"
    balls_df = store.load_deliveries(
        spark,
        write_csv_input(tmp_path / "raw", deliveries=csv_text),
        str(tmp_path / "out"),
    )
    assert_rows(
        balls_df.select(
            "over_number",
            "extra_runs",
            "extra_type",
            "wide_runs",
            "is_wicket",
            "batsman_hand",
        ),
        [(1, 2, None, 1, 1, "left"), (2, 0, None, 0, 0, None)],
    )


def test_match_deduplication_keeps_last_row_across_files_and_splits(spark, tmp_path):
    source = write_csv_input(tmp_path / "raw", matches=None)
    matches_dir = Path(source) / "matches.csv"
    matches_dir.mkdir()
    (matches_dir / "a.csv").write_text("id,venue\n1,early\n2,only\n")
    (matches_dir / "b.csv").write_text(
        "id,venue\n" + "".join(f"1,line {i}\n" for i in range(500))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        matches_df = store.load_matches(spark, source, str(tmp_path / "out"))
    assert_rows(matches_df.select("match_id", "venue"), [(1, "line 499"), (2, "only")])


@pytest.mark.parametrize(
    ("fault", "error", "message"),
    [
        ({"matches": None}, FileNotFoundError, "no input raw_matches"),
        ({"deliveries": None}, FileNotFoundError, "no input raw_deliveries"),
        ({"matches": "game,venue\n1,Oval\n"}, ValueError, "no match id column"),
        ({"deliveries": "game,over\n1,1\n"}, ValueError, "no match id column"),
    ],
)
def test_invalid_input_is_rejected_before_any_write(
    spark, tmp_path, fault, error, message
):
    with pytest.raises(error, match=message):
        store.build_store_if_missing(
            spark, write_csv_input(tmp_path / "raw", **fault), str(tmp_path / "store")
        )
    assert not (tmp_path / "store").exists()


def test_duplicate_match_id_is_rejected(spark):
    with pytest.raises(ValueError, match="match 1 occurs 2 times"):
        store.require_unique_matches(
            create_df(
                spark, "cricket_matches", [make_match(1), make_match(1), make_match(2)]
            )
        )


def test_rebuild_replaces_both_tables_atomically(spark, tmp_path):
    target = str(tmp_path / "store")
    store.rebuild_store(spark, write_csv_input(tmp_path / "first"), target)
    second_source = write_csv_input(tmp_path / "second", "id\n7\n", "id\n7\n")

    def read_match_ids():
        tables = ("cricket_matches", "deliveries")
        return [
            {row.match_id for row in read_table(spark, target, name).collect()}
            for name in tables
        ]

    with stop_before_writing("deliveries"):
        store.rebuild_store(spark, second_source, target)
    assert read_match_ids() == [{1, 2}, {1, 3}]
    store.rebuild_store(spark, second_source, target)
    assert read_match_ids() == [{7}, {7}]


def test_build_if_missing_rebuilds_incomplete_store_and_skips_complete_store(
    spark, tmp_path
):
    source = write_csv_input(tmp_path / "raw")
    target = str(tmp_path / "store")
    with stop_before_writing("data_quality_report"):
        store.build_store_if_missing(spark, source, target)
    assert get_file_mtimes(target) and not store.is_complete(spark, target)

    expected = [("2023", 1, 2, 5), ("2024", 1, 0, 0), (None, 0, 1, 2)]
    assert_rows(store.build_store_if_missing(spark, source, target), expected)
    mtimes_before = get_file_mtimes(target)
    assert_rows(
        store.build_store_if_missing(spark, str(tmp_path / "no input here"), target),
        expected,
    )
    assert get_file_mtimes(target) == mtimes_before


def test_store_with_uncommitted_write_is_incomplete(spark, tmp_path):
    for name, row in (("cricket_matches", make_match(1)), ("deliveries", ball())):
        create_df(spark, name, [row]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert store.is_complete(spark, str(tmp_path))
    (tmp_path / "deliveries.parquet" / "_temporary").mkdir()
    assert not store.is_complete(spark, str(tmp_path))


def test_default_lookups_resolve_former_team_names_and_home_cities(spark, tmp_path):
    matches_csv = "id,team1,team2,winner,city\n1,KINGS XI PUNJAB,delhi  daredevils,Kings XI Punjab,Mohali\n"
    source = write_csv_input(tmp_path / "raw", matches_csv)
    target = str(tmp_path / "store")
    assert_rows(
        store.write_default_lookups(spark, source),
        [("team_aliases", 21), ("team_home_cities", 13)],
    )
    store.rebuild_store(spark, source, target)
    home_away_df = home_away_by_city(Scorebook.open(spark, target, lookups=source))
    assert_rows(
        home_away_df,
        [("Punjab Kings", "home", 1, 1, 100.0), ("Delhi Capitals", "away", 1, 0, 0.0)],
    )
