"""Readers for external inputs: raw records, lookups and fixtures (Parquet or CSV with a header), and scorer files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from creaseline.functions.text import parse_id, is_number
from creaseline.sources import files, versions
from creaseline.sources.lookups import FRANCHISE_CITIES, FRANCHISE_NAMES
from creaseline.sources.schemas import (
    BALL_STORE_NAMES,
    BALL_SYNONYMS,
    FIXTURES,
    HOME_CITIES,
    MATCH_STORE_NAMES,
    MATCH_SYNONYMS,
    RAW_DELIVERIES,
    RAW_MATCHES,
    SCHEMAS,
    TEAM_ALIASES,
    column_names,
    get_column_types,
)
from creaseline.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Conventional file names for the two raw inputs, accepted in addition to `<table>.parquet` and `<table>.csv`.
FALLBACK_FILE_NAMES = {
    RAW_MATCHES: ("matches.csv",),
    RAW_DELIVERIES: ("deliveries.csv",),
}

# Matches a CSV line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def find_input(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of an input in the folder, or None if it is missing."""
    return next(
        filter(
            None,
            (
                versions.find_current(spark, folder, file)
                for file in _get_candidate_file_names(name)
            ),
        ),
        None,
    )


def require_input_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of an input in the folder, or raise FileNotFoundError listing the file names tried."""
    if path := find_input(spark, folder, name):
        return path
    raise FileNotFoundError(
        f"{folder} has no input {name}; looked for {', '.join(_get_candidate_file_names(name))}"
    )


def _get_candidate_file_names(name: str) -> tuple[str, ...]:
    return f"{name}.parquet", f"{name}.csv", *FALLBACK_FILE_NAMES.get(name, ())


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the team alias or home city lookup table."""
    return _read_input(spark, require_input_path(spark, folder, name)).select(
        *column_names(name)
    )


def resolve_lookup(spark: SparkSession, name: str, *folders: str) -> DataFrame:
    """Read a lookup table from the first folder that has it, falling back to the Indian league defaults."""
    for folder in folders:
        if find_input(spark, folder, name):
            return read_lookup(spark, folder, name)
    log.warning(
        "found no %s in %s; using the built-in list", name, " or ".join(folders)
    )
    return build_default_lookup(spark, name)


def build_default_lookup(spark: SparkSession, name: str) -> DataFrame:
    """Build the team alias or home city lookup table for the Indian league."""
    rows_by_table = {
        TEAM_ALIASES: [
            (alias.lower(), team)
            for team, aliases in FRANCHISE_NAMES.items()
            for alias in (team, *aliases)
        ],
        HOME_CITIES: [
            (team, city) for team, cities in FRANCHISE_CITIES.items() for city in cities
        ],
    }
    return create_small_dataframe(spark, rows_by_table[name], SCHEMAS[name]).coalesce(1)


def read_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the upcoming fixtures to be scored by the win model."""
    fixtures = _read_input(spark, require_input_path(spark, folder, FIXTURES)).select(
        *column_names(FIXTURES)
    )
    return fixtures.withColumn("fixture_id", col("fixture_id").cast("bigint"))


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Read each UTF-8 CSV file in the inbox's subfolders as one row of the source_files table.

    `file_kind` is the subfolder name and `received_at` is the file's modification time. Empty files produce no row.
    """
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    # The path is a URI with literal plus signs, so escape them to stop url_decode from turning them into spaces.
    file_name = url_decode(
        replace(substring_index(path, "/", -2), lit("+"), lit("%2B"))
    )
    return spark.read.text(
        files.join(inbox, "*"), wholetext=True, pathGlobFilter="*.csv"
    ).select(
        xxhash64(file_name, modified_at).alias("file_id"),
        file_name.alias("file_name"),
        substring_index(file_name, "/", 1).alias("file_kind"),
        modified_at.alias("received_at"),
        col("value").alias("csv_text"),
    )


def read_raw_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw matches with the store's column names: `line_id` and `match_id` as BIGINT, the rest as STRING."""
    path = require_input_path(spark, folder, RAW_MATCHES)
    raw_df = (
        _sort_by_file_position(_read_csv(spark, path))
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return _conform_to_schema(
        _standardise_column_names(raw_df, MATCH_SYNONYMS | MATCH_STORE_NAMES, path),
        RAW_MATCHES,
    )


def read_raw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw deliveries with the store's column names: `line_id` and `match_id` as BIGINT, the rest as STRING."""
    path = require_input_path(spark, folder, RAW_DELIVERIES)
    raw_df = _standardise_column_names(
        _read_input(spark, path), BALL_SYNONYMS | BALL_STORE_NAMES, path
    )
    if _is_extra_type_numeric(raw_df, is_csv=path.endswith(".csv")):
        raw_df = raw_df.withColumnRenamed("extra_type", "extra_runs")
    return _conform_to_schema(raw_df, RAW_DELIVERIES)


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    return _read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings, treating empty and NA values as null. Mismatched headers raise an error.

    Spark can only split a file across tasks if every record is on a single line. A quick text scan checks for fields
    with embedded newlines; only then is `multiLine` enabled, which reads each file in a single task.
    """
    line = col("value")
    unclosed_quote_lines = spark.read.text(path).filter(
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    options = {
        "header": True,
        "escape": '"',
        "nullValue": "NA",
        "emptyValue": "NA",
        "enforceSchema": False,
    }
    options["multiLine"] = unclosed_quote_lines.count() > 0
    columns = spark.read.options(**options).csv(path).columns
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.options(**options).schema(string_schema).csv(path)


def _sort_by_file_position(df: DataFrame) -> DataFrame:
    """Sort CSV rows by file path and position in the file, since Spark does not read file splits in that order."""
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.withColumn("_place", position).orderBy("_place").drop("_place")


def _standardise_column_names(
    df: DataFrame, synonyms: Mapping[str, Sequence[str]], path: str
) -> DataFrame:
    columns = ["_".join(name.lower().split()) for name in df.columns]
    for canonical_name, aliases in synonyms.items():
        matching_names = [
            name for name in (canonical_name, *aliases) if name in columns
        ]
        if matching_names:
            columns[columns.index(matching_names[0])] = canonical_name
    if "match_id" not in columns:
        raise ValueError(
            f"{path} has no match id column (match_id or id); its columns are {', '.join(columns)}"
        )
    return df.toDF(*columns)


def _is_extra_type_numeric(df: DataFrame, is_csv: bool) -> bool:
    """Return whether `extra_type` holds the number of extra runs instead of the type, as it does in some sources."""
    if "extra_type" not in df.columns or "extra_runs" in df.columns:
        return False
    if not is_csv:
        return isinstance(df.schema["extra_type"].dataType, NumericType)
    non_empty_df = df.filter(col("extra_type") != "")
    return (
        non_empty_df.filter(~is_number(col("extra_type"))).isEmpty()
        and not non_empty_df.isEmpty()
    )


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the schema's columns that are present in the input, generating `line_id` if it is missing."""
    if not isinstance(df.schema["match_id"].dataType, IntegralType):
        df = df.withColumn("match_id", parse_id(col("match_id").cast("string")))
    if "line_id" not in df.columns:
        df = df.withColumn("line_id", monotonically_increasing_id())
    input_columns = set(df.columns)
    column_types = get_column_types(table).items()
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types
            if name in input_columns
        )
    )
