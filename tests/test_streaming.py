"""The live tables must not depend on arrival order, batch boundaries, restarts or compaction."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creaseline.jobs import live, merge, store
from creaseline.models.linear import LinearModel
from creaseline.queries import analyses
from creaseline.streaming import keyed_table
from creaseline.streaming.file_intake import REJECTED_FILES, read_latest_files
from creaseline.streaming.keyed_table import KeyedTable
from creaseline.streaming.live_scores import (
    CHASES,
    LIVE_BALLS,
    SCOREBOARD,
    start_live_scores_stream,
)
from creaseline.streaming.running import stream_table, await_queries
from creaseline.streaming.store_changes import start_store_change_stream
from tests.csv_input import write_csv_input
from tests.support import (
    create_arrow_table,
    assert_rows,
    ball,
    make_match,
    read_rows,
    collect_tuples,
    write_tables,
)

NOON = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)

JOBS = [
    (live.stream_ball_upsert, "ball_feed"),
    (live.stream_live_scoreboard, "ball_feed"),
    (live.stream_required_rate, "ball_feed"),
    (live.stream_feed_quality, "ball_feed"),
    (live.stream_season_leaders, "deliveries"),
    (live.stream_file_intake, "source_files"),
]


class FileStreamSource:
    """A source folder in which a table's rows arrive file by file."""

    def __init__(self, folder, table):
        self.folder = str(folder)
        self.table = table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir(parents=True)

    def deliver(self, *rows):
        pq.write_table(
            create_arrow_table(self.table, rows),
            self.files / f"part-{len(list(self.files.iterdir()))}.parquet",
        )


def make_event(event_id, inning=1, over_number=1, runs=0, **changes):
    place = {"match_id": 1, "inning": inning, "over_number": over_number, "ball": 1}
    times = {"bowled_at": NOON, "sent_at": NOON}
    return {
        "event_id": event_id,
        **place,
        "voided": False,
        **times,
        "total_runs": runs,
        **changes,
    }


@pytest.mark.parametrize(("job", "table"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_an_interrupted_run_in_shuffled_parts_equals_one_batch(
    spark, awkward, tmp_path, monkeypatch, job, table
):
    inbox = FileStreamSource(tmp_path / "inbox", table)
    output = str(tmp_path / "live")
    rows = read_rows(awkward, table)
    random.Random(7).shuffle(rows)
    inbox.deliver(*rows[0::3])
    job(spark, inbox.folder, output)

    upsert = KeyedTable.upsert

    def write_and_fail(*arguments, **options):
        upsert(*arguments, **options)
        raise RuntimeError("stopped after a write, before the batch was committed")

    inbox.deliver(*rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", write_and_fail)
        job(spark, inbox.folder, output)
    live.compact_live_tables(spark, output)

    inbox.deliver(*rows[2::3])
    expected = collect_tuples(job(spark, awkward, str(tmp_path / "at_once")))
    assert_rows(job(spark, inbox.folder, output), expected)
    assert_rows(job(spark, inbox.folder, output), expected)


def test_a_missing_source_is_an_error_but_an_empty_one_is_not(spark, tmp_path):
    output = str(tmp_path / "live")
    with pytest.raises(FileNotFoundError, match="ball_feed.parquet"):
        live.stream_ball_upsert(spark, str(tmp_path / "inbox"), output)
    assert live.stream_ball_upsert(
        spark, FileStreamSource(tmp_path / "inbox", "ball_feed").folder, output
    ).isEmpty()


def test_corrections_and_withdrawals_reach_all_tables_while_the_stream_runs(
    spark, tmp_path
):
    inbox = FileStreamSource(tmp_path / "inbox", "ball_feed")
    output = str(tmp_path / "live")
    query = start_live_scores_stream(
        stream_table(spark, inbox.folder, "ball_feed"), output, every="100 milliseconds"
    )

    def after(*events, current, runs, chase):
        staged = tmp_path / f"events-{events[0]['event_id']}.parquet"
        pq.write_table(create_arrow_table("ball_feed", events), staged)
        (inbox.files / staged.name).hardlink_to(staged)
        query.processAllAvailable()
        query.processAllAvailable()
        assert {
            row.event_id for row in LIVE_BALLS.read(spark, output).collect()
        } == current
        assert (
            dict(
                collect_tuples(SCOREBOARD.read(spark, output).select("inning", "runs"))
            )
            == runs
        )
        assert_rows(CHASES.read(spark, output).drop("match_id"), chase)

    try:
        opening = (
            make_event(10, runs=41),
            make_event(11, 2, runs=4),
            make_event(12, 2, 20, runs=6),
        )
        after(
            *opening,
            current={10, 11, 12},
            runs={1: 41, 2: 10},
            chase=[(1, 42, 4, 2.0), (20, 42, 10, None)],
        )
        correction = make_event(20, runs=60)
        after(
            correction,
            current={20, 11, 12},
            runs={1: 60, 2: 10},
            chase=[(1, 61, 4, 3.0), (20, 61, 10, None)],
        )
        withdrawals = make_event(30, voided=True), make_event(31, 2, voided=True)
        after(*withdrawals, current={12}, runs={2: 6}, chase=[(20, None, 6, None)])
        too_old = make_event(15, runs=1)
        after(too_old, current={12}, runs={2: 6}, chase=[(20, None, 6, None)])
        entered_again = make_event(40, runs=None)
        after(
            entered_again, current={40, 12}, runs={1: 0, 2: 6}, chase=[(20, 1, 6, None)]
        )
    finally:
        query.stop()


def test_a_batch_reads_and_rewrites_only_the_matches_it_touches(spark, tmp_path):
    inbox = FileStreamSource(tmp_path / "inbox", "ball_feed")
    output = str(tmp_path / "live")
    inbox.deliver(
        make_event(1, match_id=1),
        make_event(2, match_id=2),
        make_event(3, match_id=9000),
    )
    inbox.deliver(make_event(4, match_id=1, runs=4))
    await_queries(
        start_live_scores_stream(
            stream_table(spark, inbox.folder, "ball_feed", files_per_batch=1), output
        )
    )
    written = (
        spark.read.parquet(f"{output}/scoreboard.parquet").groupBy("match_id").count()
    )
    assert dict(collect_tuples(written)) == {1: 2, 2: 1, 9000: 1}

    touched = LIVE_BALLS.touched_by(
        spark.range(9000, 9001).toDF("match_id"), output, "match_id"
    )
    assert [row.event_id for row in touched.collect()] == [3]
    assert len(touched.inputFiles()) == 1


def test_a_negative_correction_hands_the_lead_back(spark, tmp_path):
    inbox = FileStreamSource(tmp_path / "inbox", "deliveries")
    output = str(tmp_path / "live")
    inbox.deliver(ball(runs=6, batsman="Ash"), ball(runs=4, batsman="Bo"))
    assert ("2024", "runs", "Ash", 6) in collect_tuples(
        live.stream_season_leaders(spark, inbox.folder, output)
    )
    inbox.deliver(ball(runs=-6, batsman="Ash"))
    leaders = live.stream_season_leaders(spark, inbox.folder, output)
    assert_rows(leaders, [("2024", "runs", "Bo", 4), ("2024", "wickets", "Zed", 0)])


def drop(folder, matches, balls):
    return write_csv_input(
        folder,
        "\n".join(["id,season", *matches]),
        "\n".join(["id,batsman,batsman_runs", *balls]),
    )


def test_the_totals_follow_a_store_through_merges_and_rebuilds(spark, tmp_path):
    target = str(tmp_path / "store")
    output = str(tmp_path / "live")
    seen = []

    def note(changes, batch_id):
        seen.append(
            (
                changes.afresh,
                sorted(collect_tuples(changes.balls.select("match_id", "sign"))),
            )
        )

    def assert_runs(expected):
        await_queries(
            start_store_change_stream(spark, target, output, "noted", note, None)
        )
        assert_rows(
            live.stream_store_changes(spark, target, output)
            .filter("board = 'runs'")
            .drop("board"),
            expected,
        )
        leaders = (
            live.stream_season_leaders(spark, target, output)
            .filter("board = 'runs'")
            .drop("board")
        )
        assert_rows(leaders, collect_tuples(analyses.season_top_scorer(spark, target)))

    first = drop(
        tmp_path / "first",
        ["1,2024", "2,2024", "3,2023"],
        ["1,Ash,6", "2,Bo,4", "3,Cy,1"],
    )
    store.rebuild_store(spark, first, target)
    assert_runs(
        [
            ("2024", "Ash", 1, 6, True),
            ("2024", "Bo", 1, 4, False),
            ("2023", "Cy", 1, 1, True),
        ]
    )

    merge.merge_drop(
        spark, drop(tmp_path / "second", ["9000,2024"], ["1,Bo,1", "9000,Cy,2"]), target
    )
    store.compact_store(spark, target)
    merge.merge_drop(spark, drop(tmp_path / "third", ["3,2024"], []), target)
    assert_runs([("2024", "Bo", 2, 5, True), ("2024", "Cy", 2, 3, False)])
    assert seen[-1] == (False, [(1, -1), (1, 1), (3, -1), (3, 1), (9000, 1)])

    store.rebuild_store(spark, drop(tmp_path / "fourth", [], ["5,,3"]), target)
    assert_runs([(None, None, 1, 3, True)])


def test_the_leaders_follow_a_plain_store_into_its_first_merge(spark, tmp_path):
    target = write_tables(
        tmp_path / "store", cricket_matches=[make_match(1)], deliveries=[ball(runs=1)]
    )
    output = str(tmp_path / "live")
    assert ("2024", "runs", "Ash", 1) in collect_tuples(
        live.stream_season_leaders(spark, target, output)
    )
    merge.merge_drop(spark, drop(tmp_path / "drop", [], ["1,Bo,6"]), target)
    leaders = live.stream_season_leaders(spark, target, output)
    assert_rows(leaders, [("2024", "runs", "Bo", 6), ("2024", "wickets", None, 0)])


def test_what_a_batch_reads_levels_off_while_the_stream_runs(
    spark, tmp_path, monkeypatch
):
    inbox = FileStreamSource(tmp_path / "inbox", "ball_feed")
    output = str(tmp_path / "live")
    read = []
    for event_id in [*range(100, 111), 1]:
        inbox.deliver(make_event(event_id, runs=event_id))
    touched_by = KeyedTable.touched_by

    def measured(*arguments):
        rows = touched_by(*arguments)
        read.append(
            (len(rows.inputFiles()), spark.read.parquet(*rows.inputFiles()).count())
        )
        return rows

    monkeypatch.setattr(keyed_table, "MAX_APPENDS", 3)
    monkeypatch.setattr(KeyedTable, "touched_by", measured)
    events = stream_table(spark, inbox.folder, "ball_feed", files_per_batch=1)
    await_queries(start_live_scores_stream(events, output, summaries=[SCOREBOARD]))
    assert read == [(1, 1), (2, 2), (3, 3)] * 4
    assert_rows(SCOREBOARD.read(spark, output).select("runs"), [(110,)])


def test_feed_faults_are_counted_once_per_event_in_the_hour_of_play(spark, tmp_path):
    names = dict.fromkeys(("batting_team", "batsman", "bowler"), "Ash")
    late = make_event(2, sent_at=NOON + timedelta(seconds=601), **names)
    one_o_clock = NOON + timedelta(hours=1)
    events = [
        make_event(1, sent_at=NOON + timedelta(seconds=600), **names),
        late,
        late,
        late,
        make_event(3, voided=True),
    ]
    source = write_tables(
        tmp_path / "inbox", ball_feed=[*events, make_event(4, bowled_at=one_o_clock)]
    )
    quality = live.stream_feed_quality(spark, source, str(tmp_path / "live"))
    hours = (hour.replace(tzinfo=None) for hour in (NOON, one_o_clock))
    assert_rows(quality, [(next(hours), 3, 2, 1, 1, 0), (next(hours), 1, 0, 0, 0, 1)])


def test_forecasts_follow_corrections_with_the_model_of_the_first_run(
    spark, tiny, tmp_path
):
    inbox = FileStreamSource(tmp_path / "inbox", "ball_feed")
    output = str(tmp_path / "live")
    (venue_avg,) = (
        analyses.venue_averages(spark, tiny).selectExpr("avg(venue_avg_score)").first()
    )

    def assert_forecasts(found, positions):
        model = LinearModel.load(spark, output, "score_model")
        base = model.intercept + model.weights["venue_avg"] * venue_avg
        per_run = model.weights["runs_at_over10"]
        per_wicket = model.weights["wickets_at_over10"]
        assert_rows(
            found,
            [
                (1, *row, venue_avg, base + per_run * row[2] + per_wicket * row[3])
                for row in positions
            ],
        )

    owls = {"batting_team": "Owls"}
    first_innings = (
        make_event(1, runs=4, **owls),
        make_event(2, 1, 10, None, is_wicket=1, **owls),
        make_event(3, 1, 11, 6, **owls),
    )
    inbox.deliver(
        *first_innings, make_event(4, 2, runs=2, **owls), make_event(5, 3, runs=1)
    )
    started = live.stream_score_forecast(spark, inbox.folder, tiny, output)
    assert_forecasts(started, [(1, "Owls", 4, 1), (2, "Owls", 2, 0)])
    inbox.deliver(
        make_event(6, 2, runs=3, batting_team="Foxes"),
        make_event(7, voided=True, **owls),
        *first_innings,
    )
    resumed = live.stream_score_forecast(
        spark, inbox.folder, str(tmp_path / "no store"), output
    )
    assert_forecasts(resumed, [(1, "Owls", 0, 1), (2, "Foxes", 3, 0)])


def test_a_rejected_file_is_set_aside_and_displaces_nothing(spark, tmp_path):
    inbox = FileStreamSource(tmp_path / "inbox", "source_files")
    output = str(tmp_path / "live")
    file = {"file_name": "day1.csv", "file_kind": "matches", "received_at": NOON}
    texts = ["id\n1", "id\n1\n2", "game\n1", None]
    inbox.deliver(
        *(
            {**file, "file_id": file_id, "csv_text": text}
            for file_id, text in enumerate(texts)
        )
    )
    assert_rows(
        live.stream_file_intake(spark, inbox.folder, output), [("day1.csv", 4, 2, 1, 2)]
    )
    rejected = REJECTED_FILES.read(spark, output).select(
        "file_id", "csv_text", "reason"
    )
    assert_rows(rejected, [(2, "game\n1", "no_match_id"), (3, None, "empty")])
    assert_rows(
        read_latest_files(spark, output).select("file_name", "csv_text"),
        [("day1.csv", "id\n1\n2")],
    )
