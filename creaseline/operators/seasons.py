"""Overview analyses: season totals, champions and selector options."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    lit,
    lower,
    when,
)

from creaseline.functions.cricket import ALL_SEASONS, INNINGS, explode_season_with_all
from creaseline.functions.numbers import zero_if_null, percent, ratio, sums, totals
from creaseline.functions.ranking import first_per_group, with_row_number
from creaseline.scorebook import Scorebook
from creaseline.sources.tables import create_small_dataframe


def season_overview(book: Scorebook) -> DataFrame:
    """Return totals and scoring metrics for each season, plus a grand total row labelled 'All'."""
    measures = ("total_runs", "sixes", "boundary_runs", "all_wickets")
    keys = ["season", *INNINGS, "batting_team"]
    scores = totals(
        totals(book.innings, keys, *measures).withColumn(
            "season", explode_season_with_all()
        ),
        keys,
        *measures,
    )
    match_rows = book.matches.select(
        explode_season_with_all().alias("season"), lit(1).alias("matches")
    )
    default_all_row = create_small_dataframe(
        match_rows.sparkSession, [(ALL_SEASONS, 0)], "season STRING, matches INT"
    )
    season_totals = (
        scores.unionByName(match_rows.union(default_all_row), allowMissingColumns=True)
        .groupBy("season")
        .agg(
            *sums("matches", *measures),
            F.max(when(isnotnull("batting_team"), col("total_runs"))).alias(
                "highest_score"
            ),
            count_distinct("match_id").alias("scored_matches"),
        )
    )
    return season_totals.select(
        "season",
        *(
            zero_if_null(name).alias(name)
            for name in ("matches", "total_runs", "sixes", "highest_score")
        ),
        ratio("total_runs", "scored_matches").alias("avg_runs_per_match"),
        ratio("all_wickets", "scored_matches").alias("avg_wickets_per_match"),
        percent("boundary_runs", "total_runs").alias("boundary_pct"),
    )


def season_champions(book: Scorebook) -> DataFrame:
    """Count each team's titles by season and overall. If the dataset has no finals, use each season's last match."""
    finals = book.matches.filter(lower("match_type") == "final")
    if finals.isEmpty():
        finals = first_per_group(
            book.matches, ["season"], [desc_nulls_first("match_date"), desc("match_id")]
        )
    return (
        finals.filter(isnotnull("season"))
        .groupBy("season", col("winner").alias("champion"))
        .agg(count("*").alias("titles"))
        .withColumn("total_titles", expr("sum(titles) OVER (PARTITION BY champion)"))
    )


def selector_lists(book: Scorebook) -> DataFrame:
    """List the distinct seasons, teams, venues, batsmen and bowlers as selector options, numbered in name order."""
    match_options = book.matches.selectExpr(
        "stack(4, 'season', season, 'team', team1, 'team', team2, 'venue', venue) AS (list_name, entry)"
    )
    batsmen = (
        book.batting.select("batsman").distinct().select(lit("batsman"), "batsman")
    )
    bowlers = (
        book.deliveries.select("bowler").distinct().select(lit("bowler"), "bowler")
    )
    options = (
        match_options.distinct()
        .union(batsmen)
        .union(bowlers)
        .filter(isnotnull("entry"))
    )
    return with_row_number(options, ["list_name"], [asc("entry")], "place")
