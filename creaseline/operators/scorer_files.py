"""Parse scorer CSV files, stored one file per row and each with its own schema.

Each header is parsed once to resolve the positions of the requested columns. The lines are then exploded into rows,
and values are extracted by position. A normal-sized file is parsed within its row, so no records are shuffled; a very
large file is split into chunks that are repartitioned across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    transform,
    try_add,
    try_subtract,
    when,
    year,
)

from creaseline.functions.cricket import NO_RESULT
from creaseline.functions.csv_text import (
    cell_value,
    header_cells,
    record_lines,
    split_cells,
)
from creaseline.functions.joins import join_summary
from creaseline.functions.numbers import first_match, zero_if_null
from creaseline.functions.ranking import first_per_group
from creaseline.functions.text import (
    column_name,
    parse_id,
    is_number,
    parse_iso_date,
    parse_integer,
)
from creaseline.operators.cleaning import (
    derive_match_type,
    standardise_player_names,
    standardise_team_names,
)
from creaseline.sources.schemas import (
    BALL_STORE_NAMES,
    BALL_SYNONYMS,
    DELIVERIES,
    ID_SYNONYMS,
    MATCH_STORE_NAMES,
    MATCH_SYNONYMS,
    MATCH_TEAM_COLUMNS,
    PLAYER_COLUMNS,
    column_names,
)
from creaseline.sources.tables import repartition_small_input

MATCH_FILES = "matches"
BALL_FILES = "deliveries"
STATUS_OK = "ok"

# The deliveries for one match take about 40 KB.
LONG_FILE_BYTES = 2**20
LINES_PER_PIECE = 5_000

_EXTRAS_TYPE = "extras_type"
# Source names for the two columns whose stored names never appear in scorer files.
_SOURCE_COLUMN_NAMES = {"match_date": "date", "over_number": "over"}
_SYNONYMS = {
    MATCH_FILES: MATCH_SYNONYMS | MATCH_STORE_NAMES,
    BALL_FILES: BALL_SYNONYMS | BALL_STORE_NAMES,
}


def with_header(files: DataFrame) -> DataFrame:
    """Add `header` (the file's normalised column names) and `status` ('ok', 'empty' or 'no_match_id')."""
    header_names = transform(header_cells(col("csv_text")), column_name)
    has_match_id = isnotnull(_find_column_position("match_id", ID_SYNONYMS))
    status = (
        when(isnull("header"), "empty")
        .when(has_match_id, STATUS_OK)
        .otherwise("no_match_id")
    )
    # Exploding a one-element array stops Spark from inlining the parsing expression into each filter on the header.
    return files.withColumn("header", explode(array(header_names))).withColumn(
        "status", status
    )


def _find_column_position(name: str, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Return a column's 1-based header position, trying `name` and then its synonyms in order; null if absent."""
    lookups = (
        f"nullif(array_position(header, '{candidate}'), 0)"
        for candidate in (name, *synonyms.get(name, ()))
    )
    return expr(f"int(coalesce({', '.join(lookups)}))")


def record_count() -> Column:
    """Count the non-empty lines after a file's header."""
    return zero_if_null(array_size(record_lines(col("csv_text")))).cast("bigint")


def _parse_cells(lines: Column) -> Column:
    """Split each line into an array of cells."""
    return transform(lines, split_cells)


def _get_distinct_column_values(rows: Column, position: Column) -> Column:
    """Return the distinct values in one column of a file, including null."""
    return array_distinct(transform(rows, lambda cells: cell_value(cells, position)))


def _is_numeric_column(rows: Column, position: Column) -> Column:
    return forall(
        _get_distinct_column_values(rows, position),
        lambda value: value.isNull() | is_number(value),
    )


def _standardise_header(
    synonyms: Mapping[str, Sequence[str]], *extra_renames: tuple[Column, Column]
) -> Column:
    """Replace synonyms in the header with standard names and apply any extra (position, name) renames."""
    renames = [
        *(
            (_find_column_position(standard, synonyms), standard)
            for standard in synonyms
        ),
        *extra_renames,
    ]
    return transform(
        "header",
        lambda name, idx: first_match(
            ((pos == idx + 1, new) for pos, new in renames), name
        ),
    )


def _infer_extras_rename() -> tuple[Column, Column]:
    """In a ball file without extra_runs, extras_type is taken for those runs if it holds nothing but numbers."""
    position = col("extras_at")
    inferred_name = (
        when(array_contains("header", "extra_runs"), _EXTRAS_TYPE)
        .when(
            _is_numeric_column(_parse_cells(record_lines(col("csv_text"))), position),
            "extra_runs",
        )
        .when(array_contains("header", "extra_type"), _EXTRAS_TYPE)
        .otherwise("extra_type")
    )
    return position, inferred_name


def check_file_headers(files: DataFrame) -> DataFrame:
    """Return each file's status, standardised column names and record count."""
    standard_names = (
        when(col("file_kind") == MATCH_FILES, _standardise_header(MATCH_SYNONYMS))
        .when(
            col("file_kind") == BALL_FILES,
            _standardise_header(BALL_SYNONYMS, _infer_extras_rename()),
        )
        .otherwise(_standardise_header(ID_SYNONYMS))
    )
    return (
        with_header(files)
        .withColumn("extras_at", _find_column_position(_EXTRAS_TYPE, {}))
        .withColumns(
            {"column_names": array_join(standard_names, ","), "records": record_count()}
        )
        .select("file_id", "file_kind", "status", "column_names", "records")
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that fail header validation, with all input columns and the rejection reason."""
    invalid_files = with_header(files).filter(col("status") != STATUS_OK)
    return invalid_files.select(*files.columns, col("status").alias("reason"))


def order_by_latest() -> list[Column]:
    """Return sort keys that put the most recently received file first, breaking ties by highest `file_id`."""
    return [desc("received_at"), desc("file_id")]


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """Return the `file_id` of the latest valid file for each file name."""
    valid_files = with_header(files).filter(col("status") == STATUS_OK)
    return first_per_group(valid_files, ["file_name"], order_by_latest()).select(
        "file_id"
    )


def _opened(
    files: DataFrame, kind: str, names: Sequence[str], stat_cols: Mapping[str, Column]
) -> DataFrame:
    """Parse the valid files of one kind, or their chunks, into a `grid` of cells and `<name>_at` column positions.

    `stat_cols` are extra columns computed from `grid`. For a chunked file, each chunk gets the file-level minimum.
    """
    positions = [
        _find_column_position(
            _SOURCE_COLUMN_NAMES.get(name, name), _SYNONYMS[kind]
        ).alias(f"{name}_at")
        for name in names
    ]
    line_cols = {"lines": record_lines(col("csv_text")), "lines_before": lit(0)}

    def prepare_valid_files(df: DataFrame) -> DataFrame:
        return with_header(df).filter(col("status") == STATUS_OK).withColumns(line_cols)

    def parse_with_stats(df: DataFrame) -> DataFrame:
        parsed = df.select(
            "file_id",
            "received_at",
            "lines_before",
            _parse_cells(col("lines")).alias("grid"),
            *positions,
        )
        return parsed.withColumns(dict(stat_cols))

    files = files.filter(col("file_kind") == kind)
    is_large = octet_length("csv_text") > LONG_FILE_BYTES
    parsed_files = parse_with_stats(
        prepare_valid_files(repartition_small_input(files.filter(~is_large), "file_id"))
    )
    if files.filter(is_large).isEmpty():
        return parsed_files
    parsed_chunks = parse_with_stats(
        _split_into_chunks(prepare_valid_files(files.filter(is_large)))
    )
    if stat_cols:
        file_stats = parsed_chunks.groupBy("file_id").agg(
            *(F.min(name).alias(name) for name in stat_cols)
        )
        parsed_chunks = join_summary(
            parsed_chunks.drop(*stat_cols), file_stats, ["file_id"]
        )
    return parsed_files.unionByName(parsed_chunks)


def _split_into_chunks(files: DataFrame) -> DataFrame:
    chunks_expr = f"""inline(transform(
        sequence(0, size(lines), {LINES_PER_PIECE}),
        start -> struct(start AS lines_before, slice(lines, start + 1, {LINES_PER_PIECE}) AS lines)
    ))"""
    return files.selectExpr(
        "file_id", "received_at", "header", chunks_expr
    ).repartition("file_id", "lines_before")


def _parse_records(parsed_files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode parsed files into one row per record, with its `record_no` and each column as a string."""
    string_cols = {name: cell_value(col("cells"), col(f"{name}_at")) for name in names}
    # With an inner explode, Spark would parse each file a second time just to check that it has records.
    rows = parsed_files.select(
        "*", posexplode_outer("grid").alias("index", "cells")
    ).filter(isnotnull("index"))
    return rows.withColumns(
        {"record_no": col("lines_before") + col("index") + 1, **string_cols}
    )


def _parse_number_or_zero(text: Column) -> Column:
    return zero_if_null(parse_integer(text))


def _column_or_default(name: str, value: Column, default: Column | int) -> Column:
    return when(isnotnull(f"{name}_at"), value).otherwise(default)


def parse_match_records(
    files: DataFrame, aliases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse all valid match files into typed records with the requested columns of the matches table.

    If a file has no season column, the year of the match date is used. A missing neutral_venue column defaults to 0.
    """
    match_date = parse_iso_date(col("match_date"))
    typed_cols = {
        "match_id": parse_id(col("match_id")),
        "season": _column_or_default(
            "season", col("season"), year(match_date).cast("string")
        ),
        "match_date": match_date,
        "result_margin": parse_integer(col("result_margin")),
        "neutral_venue": _column_or_default(
            "neutral_venue", parse_integer(col("neutral_venue")), 0
        ),
        "match_type": derive_match_type(),
    }
    names = list(dict.fromkeys([*columns, *typed_cols, "winner", "stage"]))
    records = _parse_records(_opened(files, MATCH_FILES, names, {}), names).withColumns(
        typed_cols
    )
    records = standardise_team_names(
        records, aliases, [name for name in MATCH_TEAM_COLUMNS if name in columns]
    )
    return records.fillna({"winner": NO_RESULT}).select(
        "file_id", "received_at", "record_no", *columns
    )


def parse_delivery_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse all valid delivery files into typed records with the requested columns. Team names are not standardised.

    Zero-based over and ball numbers are converted to 1-based per file. A missing is_wicket column is derived from
    player_dismissed, and missing extra runs are computed as total_runs minus batsman_runs. Numbers that cannot be
    parsed or that overflow their column type become 0.
    """
    counter_cols = ["over_number", "ball"]
    rows = col("grid")
    required = [
        "match_id",
        *counter_cols,
        "batsman_runs",
        "total_runs",
        "extra_runs",
        "is_wicket",
        "player_dismissed",
    ]
    names = list(dict.fromkeys([*columns, *required]))

    extras_position = col(f"{_EXTRAS_TYPE}_at")
    stat_cols = {"extras_are_runs": _is_numeric_column(rows, extras_position)}
    for name in counter_cols:
        stat_cols[f"least_{name}"] = array_min(
            transform(
                _get_distinct_column_values(rows, col(f"{name}_at")),
                _parse_number_or_zero,
            )
        )
    parsed_files = _opened(
        files, BALL_FILES, [*names, _EXTRAS_TYPE], stat_cols
    ).withColumn(
        "extra_runs_at",
        coalesce("extra_runs_at", when(col("extras_are_runs"), extras_position)),
    )

    int_cols = {
        name: _parse_number_or_zero(col(name))
        for name in column_names(DELIVERIES, "INT")
        if name in names
    }
    default_extra_runs = zero_if_null(try_subtract("total_runs", "batsman_runs"))
    derived_cols = {
        "match_id": parse_id(col("match_id")),
        **{
            name: zero_if_null(try_add(name, (col(f"least_{name}") == 0).cast("int")))
            for name in counter_cols
        },
        "extra_runs": _column_or_default(
            "extra_runs", col("extra_runs"), default_extra_runs
        ),
        "is_wicket": _column_or_default(
            "is_wicket", col("is_wicket"), isnotnull("player_dismissed").cast("int")
        ),
    }
    records = (
        _parse_records(parsed_files, names)
        .withColumns(int_cols)
        .withColumns(derived_cols)
    )
    records = records.select("file_id", "received_at", "record_no", *columns)
    return standardise_player_names(
        records, [name for name in PLAYER_COLUMNS if name in columns]
    )
