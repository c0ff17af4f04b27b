"""Tests for scorer CSV ingestion, using Python's csv module as the reference. All file contents are synthetic."""

import csv
import logging
import re
from datetime import date

import pytest

from creaseline.jobs.ingest import (
    collect_scorer_files,
    ingest_delivery_files,
    ingest_match_files,
)
from creaseline.jobs.live import stream_file_intake
from creaseline.operators import scorer_files
from creaseline.queries import jobs
from creaseline.sources.tables import read_table
from tests.support import (
    assert_rows,
    assert_same_table,
    create_df,
    read_rows,
    collect_tuples,
    write_tables,
)

COLUMN_ALIASES = {
    "matches": "start_date:date season_year:season year:season",
    "deliveries": "batter:batsman striker:batsman ball_number:ball runs_off_bat:batsman_runs "
    "wicket_player_dismissed:player_dismissed wicket_type:dismissal_kind",
}


def parse_file(file):
    """Return the file's normalized column names (None if it has no header) and its records as dicts."""
    lines = [line for line in re.split(r"\r?\n", file["csv_text"] or "") if line]
    if not lines:
        return None, []
    header, *rows = (next(csv.reader([line])) for line in lines)
    columns = ["_".join(name.lower().split()) for name in header]
    for alias, canonical in (
        pair.split(":")
        for pair in f"id:match_id {COLUMN_ALIASES.get(file['file_kind'], '')}".split()
    ):
        if alias in columns and canonical not in columns:
            columns[columns.index(alias)] = canonical
    return columns, [
        {name: cell for name, cell in zip(columns, row) if cell not in ("", "NA")}
        for row in rows
    ]


def iter_usable_records(folder, kind):
    for file in read_rows(folder, "source_files"):
        columns, records = parse_file(file)
        if file["file_kind"] == kind and "match_id" in (columns or ()):
            yield file["file_id"], columns, records


def parse_int(text, bits=32):
    match = re.fullmatch(r" *(-?[0-9]+)(\.0)? *", text or "")
    return (
        int(match[1])
        if match and -(2 ** (bits - 1)) <= int(match[1]) < 2 ** (bits - 1)
        else None
    )


def normalize_whitespace(text):
    return None if text is None else " ".join(text.split())


def parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


@pytest.fixture(params=["league", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_header_checks_agree_with_reference_parser(spark, folder):
    expected = []
    for file in read_rows(folder, "source_files"):
        columns, records = parse_file(file)
        if (
            file["file_kind"] == "deliveries"
            and columns
            and "extras_type" in columns
            and "extra_runs" not in columns
        ):
            is_numeric = all(
                re.fullmatch(r" *-?[0-9.]+ *", record.get("extras_type", "0"))
                for record in records
            )
            columns[columns.index("extras_type")] = (
                "extra_runs" if is_numeric else "extra_type"
            )
        status = (
            "empty"
            if columns is None
            else "ok" if "match_id" in columns else "no_match_id"
        )
        expected.append(
            (
                file["file_id"],
                file["file_kind"],
                status,
                columns and ",".join(columns),
                len(records),
            )
        )
    assert_rows(jobs.check_file_headers(spark, folder), expected)


def test_match_records_agree_with_reference_parser(spark, folder):
    aliases = {
        row["alias_name"]: row["team"] for row in read_rows(folder, "team_aliases")
    }

    def normalize_team(text, default=None):
        return (
            default
            if text is None
            else aliases.get(
                normalize_whitespace(text).lower(), normalize_whitespace(text)
            )
        )

    expected = []
    for file_id, columns, records in iter_usable_records(folder, "matches"):
        for record_number, record in enumerate(records, start=1):
            match_date = parse_date(record.get("date"))
            season = (
                record.get("season")
                if "season" in columns
                else match_date and str(match_date.year)
            )
            teams = (
                normalize_team(record.get("team1")),
                normalize_team(record.get("team2")),
                normalize_team(record.get("winner"), "No Result"),
            )
            neutral_venue = (
                parse_int(record.get("neutral_venue"))
                if "neutral_venue" in columns
                else 0
            )
            match_id = parse_int(record.get("match_id"), 64)
            expected.append(
                (
                    file_id,
                    record_number,
                    match_id,
                    season,
                    match_date,
                    *teams,
                    record.get("venue"),
                    neutral_venue,
                )
            )
    assert_rows(jobs.ingest_match_files(spark, folder), expected)


def test_delivery_records_agree_with_reference_parser(spark, folder):
    def normalize_player(text):
        return (
            normalize_whitespace(text).title()
            if text and text.islower()
            else normalize_whitespace(text)
        )

    def parse_int_column(records, name, one_based=False):
        values = [parse_int(record.get(name)) or 0 for record in records]
        return [value + (one_based and min(values) == 0) for value in values]

    expected = []
    for file_id, columns, records in iter_usable_records(folder, "deliveries"):
        dismissal_flags = [int("player_dismissed" in record) for record in records]
        expected += zip(
            [file_id] * len(records),
            range(1, len(records) + 1),
            [parse_int(record.get("match_id"), 64) for record in records],
            parse_int_column(records, "inning"),
            *(
                parse_int_column(records, name, one_based=True)
                for name in ("over", "ball")
            ),
            *(
                [normalize_player(record.get(name)) for record in records]
                for name in ("batsman", "bowler")
            ),
            *(
                parse_int_column(records, name)
                for name in ("batsman_runs", "total_runs")
            ),
            (
                parse_int_column(records, "is_wicket")
                if "is_wicket" in columns
                else dismissal_flags
            ),
        )
    assert_rows(jobs.ingest_delivery_files(spark, folder), expected)


@pytest.mark.parametrize("job", [jobs.ingest_match_files, jobs.ingest_delivery_files])
def test_records_are_unchanged_when_large_files_are_chunked(
    spark, awkward, monkeypatch, job
):
    expected_df = job(spark, awkward)
    monkeypatch.setattr(scorer_files, "LONG_FILE_BYTES", 200)
    monkeypatch.setattr(scorer_files, "LINES_PER_PIECE", 2)
    assert_same_table(job(spark, awkward), expected_df)


def test_collects_csv_files_from_inbox(spark, tmp_path):
    file_contents = {
        "matches/day 1+2.csv": "game\n1\n",
        "deliveries/day 1.csv": "id,batter\r\n1,éda\r\n2,Bo",
        "deliveries/notes.txt": "id\n3\n",
    }
    for name, text in file_contents.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(text.encode())
    source = str(tmp_path / "source")
    header_checks_df = collect_scorer_files(
        spark, str(tmp_path / "inbox"), source
    ).drop("file_id")
    assert_rows(
        header_checks_df,
        [
            ("matches", "no_match_id", "game", 1),
            ("deliveries", "ok", "match_id,batsman", 2),
        ],
    )
    assert_rows(
        read_table(spark, source, "source_files").select("file_name", "csv_text"),
        list(file_contents.items())[:2],
    )
    balls_df = ingest_delivery_files(spark, source, str(tmp_path / "out"))
    assert_rows(balls_df.select("match_id", "batsman"), [(1, "Éda"), (2, "Bo")])


def test_intake_stream_consumes_collected_files(spark, tmp_path):
    source = str(tmp_path / "source")
    output = str(tmp_path / "live")
    file = tmp_path / "inbox" / "matches" / "day.csv"
    file.parent.mkdir(parents=True)

    def run_intake():
        collect_scorer_files(spark, str(tmp_path / "inbox"), source)
        return stream_file_intake(spark, source, output).select(
            "file_name", "files_received", "records"
        )

    file.write_text("id\n1\n")
    assert_rows(run_intake(), [("matches/day.csv", 1, 1)])
    collect_scorer_files(spark, str(tmp_path / "inbox"), source)
    file.write_text("id\n1\n2\n")
    assert_rows(run_intake(), [("matches/day.csv", 2, 2)])


def test_integer_range_is_limited_only_by_column_type(spark, tmp_path):
    file_contents = {
        "matches": f"id,neutral_venue\n{2**63 - 1},1234567890\n{2**63},{2**31}",
        "deliveries": f"id,batsman_runs,total_runs\n{-(2**63)}.0,{-(2**31)},{2**31 - 1}\n{2**63},{2**31},00000000004",
    }
    files = [
        {"file_id": len(kind), "file_kind": kind, "csv_text": text}
        for kind, text in file_contents.items()
    ]
    source = write_tables(tmp_path, source_files=files)
    matches_df = jobs.ingest_match_files(spark, source).select(
        "match_id", "neutral_venue"
    )
    assert_rows(matches_df, [(2**63 - 1, 1234567890), (None, None)])
    balls_df = jobs.ingest_delivery_files(spark, source).select(
        "match_id", "batsman_runs", "total_runs"
    )
    assert_rows(balls_df, [(-(2**63), -(2**31), 2**31 - 1), (None, 0, 4)])


def test_intake_tracks_counts_and_latest_accepted_file_per_name(spark, folder):
    versions_by_name = {}
    for file in read_rows(folder, "source_files"):
        versions_by_name.setdefault(file["file_name"], []).append(
            (file["received_at"], file["file_id"], *parse_file(file))
        )
    expected = []
    for name, received in versions_by_name.items():
        accepted = [
            (received_at, file_id, len(rows))
            for received_at, file_id, columns, rows in received
            if "match_id" in (columns or ())
        ]
        _, file_id, record_count = max(accepted, default=(None, None, None))
        expected.append(
            (name, len(received), len(received) - len(accepted), file_id, record_count)
        )
    assert_rows(jobs.stream_file_intake(spark, folder), expected)


@pytest.mark.parametrize(
    ("job", "kind"),
    [(ingest_match_files, "matches"), (ingest_delivery_files, "deliveries")],
)
def test_rejected_files_are_logged_and_quarantined(
    spark, awkward, tmp_path, caplog, job, kind
):
    with caplog.at_level(logging.WARNING):
        job(spark, awkward, str(tmp_path))
    file_ids = {
        file["file_id"]
        for file in read_rows(awkward, "source_files")
        if file["file_kind"] == kind
    }
    invalid_file_ids = file_ids - {
        file_id for file_id, _, _ in iter_usable_records(awkward, kind)
    }
    rejection_reasons = dict(
        collect_tuples(
            read_table(spark, str(tmp_path), f"rejected_{kind}").select(
                "file_id", "reason"
            )
        )
    )
    assert rejection_reasons.keys() == invalid_file_ids
    assert set(rejection_reasons.values()) == {"empty", "no_match_id"}
    assert "rejected as no_match_id" in caplog.text


@pytest.mark.parametrize(
    ("text", "status", "names", "records"),
    [
        ("\ufeffID,Batter\n1,Ash", "ok", "match_id,batsman", 1),
        ('"Match\tId","a,b","say ""x"""\r\n\r\n1\r\n', "ok", 'match_id,a,b,say_"x"', 1),
        ("id,id,striker,batter", "ok", "match_id,id,striker,batsman", 0),
        (" \nid\n", "no_match_id", "", 1),
        ("id,,\n \n", "ok", "match_id,,", 1),
        ("id,extras_type\n1\n1,NA\n1,\n", "ok", "match_id,extra_runs", 3),
        (
            "id,extra_type,extras_type\n1,byes,byes",
            "ok",
            "match_id,extra_type,extras_type",
            1,
        ),
        (
            "id,extras_type,extras_type\n1,1,byes",
            "ok",
            "match_id,extra_runs,extras_type",
            1,
        ),
        (
            'id,note,extras_type\n1,"' + "long, " * 20_000 + '",wides',
            "ok",
            "match_id,note,extra_type",
            1,
        ),
    ],
    ids=[
        *("byte order mark", "quotes", "name twice", "blank header", "empty names"),
        *("no extras", "type already there", "extras twice", "long cell"),
    ],
)
def test_header_edge_cases(spark, text, status, names, records):
    files_df = create_df(
        spark,
        "source_files",
        [{"file_id": 1, "file_kind": "deliveries", "csv_text": text}],
    )
    assert_rows(
        scorer_files.check_file_headers(files_df),
        [(1, "deliveries", status, names, records)],
    )
