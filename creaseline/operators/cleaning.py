"""Clean raw records read by `creaseline.sources.raw` into the schemas of the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    lower,
    trim,
    try_to_date,
    when,
    year,
)

from creaseline.functions.cricket import NO_RESULT
from creaseline.functions.numbers import zero_if_null
from creaseline.functions.ranking import first_per_group
from creaseline.functions.text import (
    parse_iso_date,
    normalize_player_name,
    normalize_whitespace,
    parse_integer,
)
from creaseline.sources.schemas import (
    BALL_TEAM_COLUMNS,
    BATSMAN_HAND,
    MATCH_TEAM_COLUMNS,
    MATCHES,
    PLAYER_COLUMNS,
    RAW_DELIVERIES,
    column_names,
)
from creaseline.sources.tables import repartition_small_input

# Maps each extra type to its runs column.
EXTRA_COLUMNS = {
    "wides": "wide_runs",
    "noballs": "noball_runs",
    "byes": "bye_runs",
    "legbyes": "legbye_runs",
    "penalty": "penalty_runs",
}

CLEAN_BALL_COLUMNS = [
    name for name in column_names(RAW_DELIVERIES) if name != BATSMAN_HAND
]

# Match columns denormalised onto each delivery, in addition to the winner.
MATCH_CONTEXT_COLUMNS = (
    "season",
    "venue",
    "team1",
    "team2",
    "toss_winner",
    "toss_decision",
)


def _parse_raw_number(text: Column) -> Column:
    """Parse an integer of at most nine digits, so that subtracting two values cannot overflow an INT."""
    return parse_integer(text, max_digits=9)


def parse_count_or_zero(text: Column) -> Column:
    """Parse a count of runs, overs or balls, defaulting to 0 for null or invalid input."""
    return zero_if_null(_parse_raw_number(text))


def standardise_team_names(
    df: DataFrame, aliases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Normalise whitespace in team names and map aliases to their canonical names, ignoring case."""
    alias_lookup = aliases.select(
        col("alias_name").alias("_alias"), col("team").alias("_standard")
    )
    df = df.withColumns({name: normalize_whitespace(col(name)) for name in columns})
    for name in columns:
        df = (
            df.join(alias_lookup, lower(name) == col("_alias"), "left")
            .withColumn(name, coalesce("_standard", name))
            .drop("_alias", "_standard")
        )
    return df


def standardise_player_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalise player names, capitalising any that are entirely lower case."""
    return df.withColumns({name: normalize_player_name(col(name)) for name in columns})


def _add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: lit(None).cast("string")
            for name in columns
            if name not in existing_columns
        }
    )


def derive_match_type() -> Column:
    """Derive the match type. Sources that store the format (e.g. T20) in `match_type` mark finals in `stage`."""
    return when(lower("stage") == "final", col("stage")).otherwise(col("match_type"))


def clean_matches(
    raw_df: DataFrame, aliases: DataFrame, *, date_format: str | None = None
) -> DataFrame:
    """Deduplicate matches by `match_id`, keeping the last record, and parse the typed columns.

    If the source lacks the column, `season` defaults to the year of the match date and `neutral_venue` to 0.
    Dates are parsed as yyyy-MM-dd unless `date_format` gives another Spark pattern; invalid dates become null.
    """
    columns = column_names(MATCHES)
    match_date = (
        try_to_date("match_date", date_format)
        if date_format
        else parse_iso_date(col("match_date"))
    )
    typed_columns = {
        "match_date": match_date,
        "season": (
            col("season")
            if "season" in raw_df.columns
            else year(match_date).cast("string")
        ),
        "result_margin": _parse_raw_number(col("result_margin")),
        "neutral_venue": (
            _parse_raw_number(col("neutral_venue"))
            if "neutral_venue" in raw_df.columns
            else lit(0)
        ),
        "match_type": derive_match_type(),
    }
    latest = first_per_group(
        raw_df.filter(isnotnull("match_id")), ["match_id"], [desc("line_id")]
    )
    matches = (
        _add_missing_columns(latest, [*columns, "stage"])
        .withColumns(typed_columns)
        .select(*columns)
    )
    return standardise_team_names(matches, aliases, MATCH_TEAM_COLUMNS).fillna(
        {"winner": NO_RESULT}
    )


def _parse_run_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the run columns, deriving `extra_runs` as `total_runs - batsman_runs` if the column is missing."""
    run_columns = ["batsman_runs", "total_runs", "extra_runs", *EXTRA_COLUMNS.values()]
    input_columns = set(raw_df.columns)
    parsed_df = raw_df.withColumns(
        {
            name: parse_count_or_zero(col(name)) if name in input_columns else lit(0)
            for name in run_columns
        }
    )
    if "extra_runs" in input_columns:
        return parsed_df
    return parsed_df.withColumn("extra_runs", col("total_runs") - col("batsman_runs"))


def _extras_by_type() -> dict[str, Column]:
    extra_type = lower(trim("extra_type"))
    runs = col("extra_runs")
    return {
        column: when(extra_type == name, runs).otherwise(0)
        for name, column in EXTRA_COLUMNS.items()
    }


def split_extras(raw_df: DataFrame) -> DataFrame:
    """Assign each row's extra runs to the column for its `extra_type`, falling back to `unassigned_runs`."""
    return (
        _parse_run_columns(_add_missing_columns(raw_df, ["extra_type"]))
        .withColumns(_extras_by_type())
        .select(
            "line_id",
            "match_id",
            "extra_runs",
            *EXTRA_COLUMNS.values(),
            (col("extra_runs") - sum(map(col, EXTRA_COLUMNS.values()))).alias(
                "unassigned_runs"
            ),
            ((col("wide_runs") == 0) & (col("noball_runs") == 0)).alias("legal_ball"),
        )
    )


def _parse_one_based_counters(
    raw_df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Parse counter columns, adding 1 to any whose global minimum is 0. Triggers a full scan of the input."""
    counters = {name: parse_count_or_zero(col(name)) for name in columns}
    min_values = raw_df.agg(
        *(F.min(value).alias(name) for name, value in counters.items())
    ).first()
    return {
        name: value + int(min_values[name] == 0) for name, value in counters.items()
    }


def clean_deliveries(
    raw_df: DataFrame, aliases: DataFrame, *, derive_extras: bool = False
) -> DataFrame:
    """Parse raw deliveries into typed rows, dropping those without a `match_id` and keeping duplicates.

    If the source only identifies extras by `extra_type`, wides and no-balls default to 0, so every ball counts as
    legal. Set `derive_extras` to populate the missing columns from `extra_type` instead.
    """
    input_columns = set(raw_df.columns)
    raw_df = raw_df.filter(isnotnull("match_id"))
    counter_columns = ["over_number", "ball"]
    # Keep adjacent rows in the same partition so the stored table stays compact and fast to aggregate.
    balls = repartition_small_input(raw_df, expr("line_id div 1024"))
    balls = _add_missing_columns(_parse_run_columns(balls), CLEAN_BALL_COLUMNS)
    dismissal_flag = isnotnull("player_dismissed").cast("int")
    typed_columns = {
        "inning": parse_count_or_zero(col("inning")),
        **_parse_one_based_counters(
            _add_missing_columns(raw_df, counter_columns), counter_columns
        ),
        "is_wicket": (
            parse_count_or_zero(col("is_wicket"))
            if "is_wicket" in input_columns
            else dismissal_flag
        ),
    }
    if derive_extras:
        typed_columns |= {
            name: runs
            for name, runs in _extras_by_type().items()
            if name not in input_columns
        }
    balls = balls.withColumns(typed_columns).select(
        *CLEAN_BALL_COLUMNS, *(input_columns & {BATSMAN_HAND})
    )
    return standardise_player_names(
        standardise_team_names(balls, aliases, BALL_TEAM_COLUMNS), PLAYER_COLUMNS
    )


def select_match_context(
    matches: DataFrame, join_keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Select the join keys and the match columns that are denormalised onto deliveries."""
    return matches.select(
        *join_keys, *MATCH_CONTEXT_COLUMNS, col("winner").alias("match_winner")
    )


def enrich_deliveries(
    balls: DataFrame, matches: DataFrame, *, within: Sequence[str] = ()
) -> DataFrame:
    """Join the match's season, venue, teams, toss and winner onto each delivery.

    `within` lists additional join keys present in both tables. `matches` must be unique on those keys and `match_id`.
    """
    join_keys = [*within, "match_id"]
    context = select_match_context(matches, join_keys)
    context_columns = context.columns[len(join_keys) :]
    base_df = balls.drop(*context_columns)
    return (
        base_df.join(context, join_keys, "left")
        .select(*base_df.columns, *context_columns)
        .fillna({"match_winner": NO_RESULT})
    )
