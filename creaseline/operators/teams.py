"""Team statistics: season trends, home and away splits, and upsets. A match with no result counts as a non-win."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    lit,
    sequence,
    when,
)

from creaseline.functions.cricket import NO_RESULT, runs_per_over, team_batting_first
from creaseline.functions.joins import join_summary
from creaseline.functions.numbers import zero_if_null, percent, ratio, totals
from creaseline.functions.ranking import (
    first_per_group,
    desc_with_tie_breaks,
    with_row_number,
)
from creaseline.scorebook import Scorebook

# Chunk size for rolling form; limits how many of a team's matches fall into one window partition.
MATCHES_PER_STRETCH = 10_000


def aggregate_win_record(
    df: DataFrame, keys: Sequence[str], rate_col: str
) -> DataFrame:
    """Aggregate rows with a `won` flag by `keys` into matches, wins and a win percentage named `rate_col`."""
    counts = df.groupBy(*keys).agg(
        count("*").alias("matches"), count_if("won").alias("wins")
    )
    return counts.withColumn(rate_col, percent("wins", "matches"))


def _filter_known_teams(book: Scorebook) -> DataFrame:
    return book.sides.filter(isnotnull("team"))


def team_season_change(book: Scorebook) -> DataFrame:
    """Compute each team's win rate, run rate and wickets per match, and their change from its previous season."""
    measures = ("total_runs", "legal_balls", "bowler_wickets")
    pair_totals = totals(
        book.innings, ["season", "batting_team", "bowling_team"], *measures
    )
    unpivot_expr = """stack(2,
        batting_team, total_runs, legal_balls, NULL,
        bowling_team, NULL, NULL, bowler_wickets
    ) AS (team, total_runs, legal_balls, bowler_wickets)"""
    team_totals = totals(
        pair_totals.selectExpr("season", unpivot_expr), ["team", "season"], *measures
    )
    rates = (
        aggregate_win_record(book.sides, ["team", "season"], "win_pct")
        .join(team_totals, ["team", "season"], "left")
        .withColumn("runs_per_over", runs_per_over("total_runs", "legal_balls"))
        .withColumn("wickets_per_match", ratio("bowler_wickets", "matches"))
        .drop(*measures)
    )
    team_window = Window.partitionBy("team").orderBy(asc_nulls_first("season"))
    yoy_cols = {
        "win_pct_yoy": "win_pct",
        "rpo_yoy": "runs_per_over",
        "wickets_yoy": "wickets_per_match",
    }
    return rates.withColumns(
        {
            name: col(rate) - lag(rate).over(team_window)
            for name, rate in yoy_cols.items()
        }
    )


def upsets(book: Scorebook) -> DataFrame:
    """List the matches won by the team with the lower full-season win rate, which includes later matches."""
    win_records = aggregate_win_record(book.sides, ["team", "season"], "win_pct")
    decided_matches = book.matches.filter(col("winner") != NO_RESULT)
    for side in ("team1", "team2"):
        win_rates = win_records.select(
            col("team").alias(side), "season", col("win_pct").alias(f"{side}_pct")
        )
        decided_matches = join_summary(decided_matches, win_rates, [side, "season"])
    team1_won = col("winner") == col("team1")
    winner_pct = when(team1_won, col("team1_pct")).otherwise(col("team2_pct"))
    loser_pct = when(team1_won, col("team2_pct")).otherwise(col("team1_pct"))
    return decided_matches.filter(winner_pct < loser_pct).select(
        "match_id",
        "season",
        "team1",
        "team2",
        "winner",
        winner_pct.alias("winner_win_pct"),
        loser_pct.alias("loser_win_pct"),
        (loser_pct - winner_pct).alias("gap"),
        "venue",
        "toss_winner",
        "toss_decision",
        team_batting_first().alias("batting_first"),
        "result_margin",
    )


def rolling_form(book: Scorebook, *, window: int = 5) -> DataFrame:
    """Compute each team's rolling win percentage over its most recent matches within each season.

    Each team's season is split into chunks that are processed in parallel. The last matches of a chunk are also
    copied into the next chunk, so that its first window frames are complete.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    team_matches = _filter_known_teams(book).filter(
        col("first_listing") & isnotnull("season")
    )
    numbered_matches = with_row_number(
        team_matches.select("team", "season", "match_id", "match_date", "won"),
        ["team", "season"],
        [asc_nulls_last("match_date"), asc("match_id")],
        "match_number",
    )
    match_number = col("match_number")
    chunk_size = max(MATCHES_PER_STRETCH, window)
    primary_chunk = floor(match_number / chunk_size)
    last_chunk = floor((match_number + window - 1) / chunk_size)
    window_spec = (
        Window.partitionBy("team", "season", "stretch")
        .orderBy(match_number)
        .rowsBetween(1 - window, 0)
    )
    return (
        numbered_matches.withColumn(
            "stretch", explode(sequence(primary_chunk, last_chunk))
        )
        .withColumn(
            "rolling_win_pct",
            percent(count_if("won").over(window_spec), count("*").over(window_spec)),
        )
        .filter(col("stretch") == primary_chunk)
        .select(
            "team", "season", "match_id", match_number.cast("int"), "rolling_win_pct"
        )
    )


def match_ledger(book: Scorebook) -> DataFrame:
    """List every match in the matches or deliveries table, with its delivery count, runs and per-team home flags."""
    ball_totals = book.deliveries.groupBy("match_id").agg(
        count("*").alias("balls"), F.sum("total_runs").alias("runs")
    )
    matches = book.matches
    for side in ("team1", "team2"):
        home_cities = book.home_cities.select(
            col("team").alias(side), "city", lit(True).alias(f"{side}_home")
        )
        matches = join_summary(matches, home_cities.distinct(), [side, "city"], "left")
    return matches.join(ball_totals, "match_id", "full").select(
        "match_id",
        "venue",
        "team1",
        "team2",
        "winner",
        *(isnotnull(name).alias(name) for name in ("team1_home", "team2_home")),
        zero_if_null("balls").alias("delivery_rows"),
        zero_if_null("runs").alias("runs"),
    )


def home_away_by_city(book: Scorebook) -> DataFrame:
    """Compare each team's win rate in its listed home cities and elsewhere."""
    by_city = (
        _filter_known_teams(book)
        .groupBy("team", "city")
        .agg(count_if("first_listing").alias("matches"), count_if("won").alias("wins"))
        .join(
            book.home_cities.withColumn("home_away", lit("home")),
            ["team", "city"],
            "left",
        )
        .fillna({"home_away": "away"})
    )
    return totals(by_city, ["team", "home_away"], "matches", "wins").withColumn(
        "win_rate", percent("wins", "matches")
    )


def home_away_by_venue(book: Scorebook) -> DataFrame:
    """Compare each team's win rate at home (its most frequent venue), away and at neutral venues."""
    by_venue = aggregate_win_record(
        _filter_known_teams(book), ["team", "venue", "neutral_venue"], "win_pct"
    )
    match_counts = totals(
        by_venue.filter(isnotnull("venue")),
        ["team", col("venue").alias("home_venue")],
        "matches",
    )
    home_venues = first_per_group(
        match_counts, ["team"], desc_with_tie_breaks("matches", "home_venue")
    ).drop("matches")
    venue_type = (
        when(col("neutral_venue") == 1, "neutral")
        .when(col("venue") == col("home_venue"), "home")
        .otherwise("away")
    )
    keys = ["team", venue_type.alias("venue_type"), "home_venue"]
    win_records = totals(
        by_venue.join(home_venues, "team", "left"), keys, "matches", "wins"
    )
    return win_records.withColumn("win_pct", percent("wins", "matches"))


def team_best_venue(book: Scorebook, *, min_matches: int = 5) -> DataFrame:
    """Find the venue where each team has its highest win rate, among those that meet the minimum match count."""
    team_matches = _filter_known_teams(book).filter(
        col("first_listing") & isnotnull("venue")
    )
    eligible = aggregate_win_record(team_matches, ["team", "venue"], "win_rate").filter(
        col("matches") >= min_matches
    )
    return first_per_group(
        eligible, ["team"], desc_with_tie_breaks("win_rate", "venue")
    )
