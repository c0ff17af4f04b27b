"""Tests for the store merge and compaction jobs. All file contents are synthetic."""

import re
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from creaseline import Scorebook
from creaseline.jobs import merge, store
from creaseline.queries import analyses, jobs
from creaseline.sources import partitions, tables
from creaseline.sources.tables import find_table, read_table, require_table_path
from tests.csv_input import write_csv_input
from tests.support import (
    create_arrow_table,
    assert_rows,
    assert_same_table,
    ball,
    get_file_mtimes,
    create_df,
    make_match,
    read_rows,
    session_settings,
    stop_before_writing,
    collect_tuples,
    write_tables,
)


def create_multi_file_store(folder, match_ids_by_file):
    """Create a store with deliveries split across the given files, one row per listed match ID."""
    write_tables(
        folder,
        cricket_matches=[
            make_match(match_id)
            for ids in match_ids_by_file.values()
            for match_id in ids
        ],
    )
    for file_name, ids in match_ids_by_file.items():
        path = folder / "deliveries.parquet" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(
                "deliveries", [ball(match_id=match_id) for match_id in ids]
            ),
            path,
        )
    return str(folder)


def test_merge_is_idempotent_after_partial_failure(spark, awkward, tmp_path):
    original_mtimes = get_file_mtimes(awkward)
    target = str(tmp_path / "store")
    merge.merge_drop(spark, awkward, awkward, target)
    merged_rows = {
        name: collect_tuples(read_table(spark, target, name))
        for name in ("cricket_matches", "deliveries")
    }

    with stop_before_writing("deliveries"):
        merge.merge_drop(spark, awkward, target)
    assert "inserted" not in {
        row.merge_action
        for row in merge.upsert_matches(spark, awkward, target).collect()
    }
    assert "inserted" not in {
        row.merge_action
        for row in merge.merge_deliveries(spark, awkward, target).collect()
    }
    for name, rows in merged_rows.items():
        assert (
            read_table(spark, target, name).dtypes
            == read_table(spark, awkward, name).dtypes
        )
        assert_rows(read_table(spark, target, name), rows)
    assert get_file_mtimes(awkward) == original_mtimes


def test_new_deliveries_use_incoming_match_details_with_store_fallback(spark, tmp_path):
    target = str(tmp_path / "store")
    store.rebuild_store(spark, write_csv_input(tmp_path / "first"), target)
    source = write_csv_input(
        tmp_path / "drop",
        "id,season,venue,winner\n2,2025,,Foxes\n",
        "id,total_runs\n1,6\n2,6\n4,6\n",
    )
    merge.merge_deliveries(spark, source, target)
    assert_rows(
        read_table(spark, target, "deliveries").select(
            "match_id", "total_runs", "season", "venue", "match_winner"
        ),
        [
            (1, 6, "2023", "Oval", "Owls"),
            (2, 6, "2025", None, "Foxes"),
            (3, 2, None, None, "No Result"),
            (4, 6, None, None, "No Result"),
        ],
    )


def get_partition_versions(spark, store_path):
    """Return the (partition directory, version) pairs of the deliveries table."""
    paths = (
        unquote(uri) for uri in read_table(spark, store_path, "deliveries").inputFiles()
    )
    return {
        (Path(path).parent.name, sum(map(int, re.findall(r"version-(\d+)", path))))
        for path in paths
    }


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    target = str(tmp_path / "a 100%+ store")
    ids_csv = "id\n1\n2\n1024\n2048\n"
    store.rebuild_store(
        spark, write_csv_input(tmp_path / "raw", ids_csv, ids_csv), target
    )
    expected_runs = dict.fromkeys([1, 2, 1024, 2048], 0)

    def upsert_and_verify(match_id, expected_versions):
        source, expected_runs[match_id] = (
            write_csv_input(
                tmp_path / f"drop{match_id}", "id\n", f"id,total_runs\n{match_id},6\n"
            ),
            6,
        )
        assert (
            dict(
                collect_tuples(
                    merge.merge_deliveries(spark, source, target).select(
                        "match_id", "runs"
                    )
                )
            )
            == expected_runs
        )
        assert_rows(
            read_table(spark, target, "deliveries").select("match_id", "total_runs"),
            expected_runs.items(),
        )
        assert get_partition_versions(spark, target) == {
            (f"match_block={block}", version)
            for block, version in enumerate(expected_versions)
        }

    upsert_and_verify(3072, expected_versions=[1, 1, 1, 2])
    upsert_and_verify(1, expected_versions=[3, 1, 1, 2])
    upsert_and_verify(2048, expected_versions=[3, 1, 4, 2])
    assert find_table(spark, target, "data_quality_report") is None
    with pytest.raises(AnalysisException):
        spark.read.parquet(require_table_path(spark, target, "deliveries"))

    uncompacted_df = read_table(spark, target, "deliveries")
    assert_rows(
        store.compact_store(spark, target),
        [("cricket_matches", 4, 4), ("deliveries", 5, 5)],
    )
    assert_same_table(
        spark.read.parquet(require_table_path(spark, target, "deliveries")).drop(
            "match_block"
        ),
        uncompacted_df,
    )


def test_merge_to_separate_output_writes_full_table(spark, tmp_path):
    target = str(tmp_path / "store")
    output_dir = str(tmp_path / "copy")
    ids_csv = "id\n1\n1024\n"
    store.rebuild_store(
        spark, write_csv_input(tmp_path / "raw", ids_csv, ids_csv), target
    )
    merge.merge_drop(
        spark,
        write_csv_input(tmp_path / "drop", "id\n", "id,total_runs\n1,6\n"),
        target,
        output_dir,
    )
    deliveries_df = spark.read.parquet(
        require_table_path(spark, output_dir, "deliveries")
    )
    assert_rows(
        deliveries_df.select("match_id", "total_runs", "match_block"),
        [(1, 6, 0), (1024, 0, 1)],
    )
    assert_same_table(
        read_table(spark, output_dir, "team_aliases"),
        read_table(spark, target, "team_aliases"),
    )


def test_conflicting_merge_fails_and_preserves_concurrent_write(
    spark, tmp_path, monkeypatch
):
    target = write_tables(tmp_path / "store", cricket_matches=[make_match(1)])
    source, concurrent_source = (
        write_csv_input(tmp_path / f"drop{match_id}", f"id\n{match_id}\n")
        for match_id in (2, 3)
    )

    def write_after_concurrent_merge(*args, **kwargs):
        monkeypatch.setattr(merge, "write_store_table", tables.write_store_table)
        merge.upsert_matches(spark, concurrent_source, target)
        return tables.write_store_table(*args, **kwargs)

    monkeypatch.setattr(merge, "write_store_table", write_after_concurrent_merge)
    with pytest.raises(FileExistsError, match="run this one again"):
        merge.upsert_matches(spark, source, target)
    retry_df = merge.upsert_matches(spark, source, target).select(
        "match_id", "merge_action"
    )
    assert_rows(retry_df, [(1, "kept"), (2, "inserted"), (3, "kept")])


def test_open_scorebook_is_isolated_from_later_merge(spark, tmp_path):
    target = write_tables(tmp_path / "store", cricket_matches=[make_match(1)])
    book = Scorebook.open(spark, target)
    merge.upsert_matches(spark, write_csv_input(tmp_path / "drop", "id\n2\n"), target)
    assert (book.matches.count(), Scorebook.open(spark, target).matches.count()) == (
        1,
        2,
    )


def test_merge_preserves_partition_column(spark, tmp_path):
    target = create_multi_file_store(
        tmp_path / "store",
        {"league=north/a.parquet": [1], "league=south/a.parquet": [2]},
    )
    merge.merge_deliveries(
        spark,
        write_csv_input(tmp_path / "drop", "id\n", "id,total_runs\n1,6\n"),
        target,
    )
    deliveries_df = read_table(spark, target, "deliveries").select(
        "match_id", "total_runs", "league"
    )
    assert_rows(deliveries_df, [(1, 6, None), (2, 0, "south")])


def test_merge_preserves_season_partitioning_and_unaffected_partitions(spark, tmp_path):
    seasons = {1: "2014/15", 2: "2014/15", 3: "2016", 4: None}
    target = write_tables(
        tmp_path / "store",
        cricket_matches=[make_match(key, season=seasons[key]) for key in seasons],
    )
    deliveries_df = create_df(
        spark,
        "deliveries",
        [ball(match_id=key, season=seasons[key]) for key in seasons],
    )
    deliveries_df.write.partitionBy("season").parquet(f"{target}/deliveries.parquet")
    null_partition = "season=__HIVE_DEFAULT_PARTITION__", 0

    def update_season(match_id, season):
        seasons[match_id] = season
        merge.merge_drop(
            spark,
            write_csv_input(
                tmp_path / season, f"id,season\n{match_id},{season}\n", "id\n"
            ),
            target,
        )
        assert_rows(
            read_table(spark, target, "deliveries").select("match_id", "season"),
            seasons.items(),
        )
        return get_partition_versions(spark, target)

    assert update_season(1, "2016") == {
        ("season=2014%2F15", 1),
        ("season=2016", 0),
        ("season=2016", 1),
        null_partition,
    }
    assert update_season(3, "2017") == {
        ("season=2014%2F15", 1),
        ("season=2016", 2),
        ("season=2017", 2),
        null_partition,
    }


def test_merge_propagates_match_corrections_to_existing_deliveries(spark, tmp_path):
    target = create_multi_file_store(
        tmp_path / "store", {"a.parquet": [1, 2], "b.parquet": [3]}
    )
    source = write_csv_input(
        tmp_path / "drop", "id,season,venue,winner\n1,,Oval,Foxes\n", "id\n"
    )

    def count_stale_deliveries():
        return (
            analyses.store_audit(spark, target)
            .filter("fault = 'stale_match_details'")
            .first()
            .faulty_rows
        )

    merge.upsert_matches(spark, source, target)
    assert count_stale_deliveries() == 1
    merge.merge_drop(spark, source, target)
    assert count_stale_deliveries() == 0
    deliveries_df = read_table(spark, target, "deliveries").select(
        "match_id", "season", "venue", "match_winner"
    )
    assert_rows(
        deliveries_df,
        [
            (1, None, "Oval", "Foxes"),
            (2, "2024", None, "Owls"),
            (3, "2024", None, "Owls"),
        ],
    )


def test_compaction_distributes_duplicate_rows_across_files(spark, tmp_path):
    target = write_tables(
        tmp_path, cricket_matches=[make_match(1)], deliveries=[ball()] * 4000
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.compact_store(spark, target)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(require_table_path(spark, target, "deliveries")).rglob(
            "part-*"
        )
    ]
    assert sum(row_counts) == 4000 and max(row_counts) < 1500


@pytest.mark.parametrize("blocks", [1, 40])
def test_compaction_limits_rows_sorted_per_task(spark, tmp_path, monkeypatch, blocks):
    monkeypatch.setattr(partitions, "ROWS_PER_SORT", 200, raising=False)
    sort_keys = [(i % blocks * 1024 + i % 7, i % 19) for i in range(4000)]
    deliveries = [
        ball() | {"match_id": match_id, "over_number": over}
        for match_id, over in sort_keys
    ]
    target = write_tables(
        tmp_path, cricket_matches=[make_match(1)], deliveries=deliveries
    )
    store.compact_store(spark, target)

    part_files = Path(require_table_path(spark, target, "deliveries")).rglob("part-*")
    written_keys, rows_per_task = [], Counter()
    for path in sorted(
        part_files, key=lambda path: (int(path.parent.name.split("=")[1]), path.name)
    ):
        rows = pq.ParquetFile(path).read().to_pylist()
        written_keys += [(row["match_id"], row["over_number"]) for row in rows]
        rows_per_task[path.name.split("-")[1]] += len(rows)
    assert written_keys == sorted(sort_keys) and max(rows_per_task.values()) <= 800


def test_merge_scorer_files_populates_all_store_columns(spark, tmp_path):
    csv_files = [
        ("m.csv", "id,venue\n8,Withdrawn"),
        (
            "m.csv",
            "ID,Start Date,Team1,Winner,Result,Stage\n2,TBC,,,,\n2,2025-04-01,old owls,NA,tie,Final",
        ),
        ("m.csv", "game\n3"),
        ("early.csv", "id,over,total_runs\n2,1,99\n1,1,99"),
        (
            "b.csv",
            "id,over,ball,fielding team,batter,runs off bat,total runs,extras type\n2,0,1,OWLS,cy lee,1,3,byes",
        ),
        (
            "c.csv",
            "id,over,ball,total_runs,extras_type,wide_runs,wicket_player_dismissed\n1,4,2,5,1,1,bo\nx,4,3",
        ),
    ]
    received_at = datetime(2025, 4, 1, tzinfo=timezone.utc)
    source_files = [
        {
            "file_id": file_id,
            "file_name": name,
            "file_kind": "deliveries",
            "received_at": received_at,
            "csv_text": text,
        }
        | ({"file_kind": "matches"} if name == "m.csv" else {})
        for file_id, (name, text) in enumerate(csv_files)
    ]
    aliases = [{"alias_name": name, "team": "Owls"} for name in ("owls", "old owls")]
    source = write_tables(
        tmp_path / "inbox", source_files=source_files, team_aliases=aliases
    )
    target = create_multi_file_store(tmp_path / "store", {"a.parquet": [1]})
    actions = {
        "cricket_matches": ("kept", "inserted"),
        "deliveries": ("replaced", "inserted"),
    }
    expected_counts = [
        (table, action, 1) for table in actions for action in actions[table]
    ]
    assert_rows(merge.merge_scorer_files(spark, source, target), expected_counts)

    inserted_df = read_table(spark, target, "cricket_matches").filter("match_id <> 1")
    columns = (
        "match_id season match_date team1 winner result_type match_type neutral_venue"
    )
    assert_rows(
        inserted_df.select(*columns.split()),
        [(2, "2025", date(2025, 4, 1), "Owls", "No Result", "tie", "Final", 0)],
    )
    columns = "match_id over_number bowling_team batsman extra_runs wide_runs is_wicket player_dismissed season"
    assert_rows(
        read_table(spark, target, "deliveries").select(*columns.split()),
        [
            (1, 4, None, None, 1, 1, 1, "Bo", "2024"),
            (2, 1, "Owls", "Cy Lee", 2, 0, 0, None, "2025"),
        ],
    )


def test_merge_uses_deliveries_from_latest_current_file_per_match(
    spark, awkward, tmp_path
):
    current_file_ids = {
        row.current_file_id for row in jobs.stream_file_intake(spark, awkward).collect()
    }
    arrival_order = {
        file["file_id"]: (file["received_at"], file["file_id"])
        for file in read_rows(awkward, "source_files")
    }
    ingested_df = jobs.ingest_delivery_files(spark, awkward)
    records = [
        row
        for row in ingested_df.collect()
        if row.file_id in current_file_ids and row.match_id is not None
    ]
    latest_file_by_match = {
        row.match_id: row.file_id
        for row in sorted(records, key=lambda row: arrival_order[row.file_id])
    }

    target = write_tables(tmp_path, cricket_matches=[], deliveries=[])
    merge.merge_scorer_files(spark, awkward, target)
    expected = [
        row[2:] for row in records if row.file_id == latest_file_by_match[row.match_id]
    ]
    assert expected
    assert_rows(
        read_table(spark, target, "deliveries").select(*ingested_df.columns[2:]),
        expected,
    )
