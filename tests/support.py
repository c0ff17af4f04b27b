"""Helpers for building small test tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from creaseline import Scorebook
from creaseline.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def _raw_schema(string_columns):
    return ", ".join(
        [
            "line_id BIGINT",
            "id BIGINT",
            *(f"{name} STRING" for name in string_columns.split()),
        ]
    )


TABLE_SCHEMAS = {
    **SCHEMAS,
    "raw_matches": _raw_schema(
        "season_year start_date team1 team2 venue city toss_winner toss_decision winner result_type result_margin "
        "player_of_match umpire1 umpire2 match_type"
    ),
    "raw_deliveries": _raw_schema(
        "inning over_number ball_number batting_team bowling_team striker non_striker bowler runs_off_bat total_runs "
        "extras_type wicket_type wicket_player_dismissed fielder"
    ),
}


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema. Missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), Path(folder) / f"{table_name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def create_df(spark, table_name, rows):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def scorebook(spark, **tables):
    return Scorebook.of(
        **{
            table_name: create_df(spark, table_name, rows)
            for table_name, rows in tables.items()
        }
    )


def ball(over_number=1, number=1, runs=0, **overrides):
    """Build a deliveries row, defaulting to a legal ball on which Ash scores `runs` off Zed."""
    extras_columns = (
        "extra_runs",
        "wide_runs",
        "noball_runs",
        "bye_runs",
        "legbye_runs",
        "penalty_runs",
    )
    return {
        "match_id": 1,
        "inning": 1,
        "over_number": over_number,
        "ball": number,
        "batting_team": "Owls",
        "bowling_team": "Foxes",
        "batsman": "Ash",
        "non_striker": "Bo",
        "bowler": "Zed",
        "batsman_runs": runs,
        "total_runs": runs,
        **dict.fromkeys(extras_columns, 0),
        "is_wicket": 0,
        "season": "2024",
        "match_winner": "Owls",
        **overrides,
    }


def make_match(match_id, **overrides):
    """Build a cricket_matches row, defaulting to a win for the Owls against the Foxes."""
    return {
        "match_id": match_id,
        "season": "2024",
        "team1": "Owls",
        "team2": "Foxes",
        "winner": "Owls",
        **overrides,
    }


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedFailure(Exception):
    pass


@contextmanager
def stop_before_writing(table):
    """Inject a failure just before the enclosed job writes `table`, and assert that it is raised."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path):
        if f"{table}.parquet" in Path(path).parts:
            raise SimulatedFailure
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


def run_sql(folder, statement):
    """Run a DuckDB SQL statement against the tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def _as_arrow(result):
    """Convert a DataFrame or Arrow table to an Arrow table with nullable columns and naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def _sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_equal(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_rows(result, expected):
    """Assert that `result` contains exactly the expected tuples, ignoring row order."""
    actual_rows = sorted(collect_tuples(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} and {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_same_table(result, expected):
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual_table = _as_arrow(result)
    expected_table = _as_arrow(expected)
    assert actual_table.schema == expected_table.schema, (
        actual_table.schema,
        expected_table.schema,
    )
    sort_keys = [(name, "ascending") for name in expected_table.column_names]
    if not actual_table.sort_by(sort_keys).equals(expected_table.sort_by(sort_keys)):
        assert_rows(actual_table, collect_tuples(expected_table))


@contextmanager
def in_background(request, compute):
    """Submit `compute(name)` calls to a thread pool and yield the futures, keyed by name.

    The names are the `name` parameters of the selected tests that use the calling fixture.
    A query on small tables uses only one core, so running several concurrently makes the tests much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compute, name) for name in names}
        pool.shutdown(cancel_futures=True)
