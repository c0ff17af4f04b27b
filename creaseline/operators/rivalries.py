"""Head-to-head team statistics. A rivalry is all matches between two teams; team_a is the one that sorts first."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    when,
)

from creaseline.functions.numbers import zero_if_null, percent, totals
from creaseline.functions.ranking import with_row_number, top, top_n_per_group
from creaseline.operators.teams import aggregate_win_record
from creaseline.scorebook import Scorebook

TEAM_PAIR_KEYS = ["team_a", "team_b"]


def _get_head_to_head_matches(book: Scorebook) -> DataFrame:
    pair_cols = {
        "team_a": least("team1", "team2"),
        "team_b": greatest("team1", "team2"),
    }
    return book.matches.filter(col("team1") != col("team2")).withColumns(pair_cols)


def _compute_opponent_records(book: Scorebook) -> DataFrame:
    return aggregate_win_record(
        book.sides.filter(col("team1") != col("team2")), ["team", "opponent"], "win_pct"
    )


def _get_distinct_teams(book: Scorebook) -> DataFrame:
    return book.sides.select("team").filter(isnotnull("team")).distinct()


def _join_opponent_records(team_pairs: DataFrame, book: Scorebook) -> DataFrame:
    return team_pairs.join(
        _compute_opponent_records(book), ["team", "opponent"], "left"
    ).select(
        "team",
        "opponent",
        zero_if_null("matches").alias("matches"),
        zero_if_null("win_pct").alias("win_pct"),
    )


def head_to_head(book: Scorebook) -> DataFrame:
    """Return each team's all-time record against every opponent it has played; each pair appears in both orders."""
    return _compute_opponent_records(book).toDF(
        "team_a", "team_b", "matches", "team_a_wins", "team_a_win_pct"
    )


def one_team_vs_all(book: Scorebook, *, team: str | None = None) -> DataFrame:
    """Return one team's win rate against every team, with zero for teams it has never played.

    `team` defaults to the team with the most matches.
    """
    if team is None:
        match_counts = book.sides.filter(isnotnull("team")).groupBy("team").count()
        team = next(
            (row.team for row in top(match_counts, 1, "count", "team").collect()), None
        )
    return _join_opponent_records(
        _get_distinct_teams(book)
        .toDF("opponent")
        .withColumn("team", lit(team).cast("string")),
        book,
    )


def team_vs_all(book: Scorebook) -> DataFrame:
    """Return the win rate for every (team, opponent) pair, with zero for pairs that have never played.

    The result has n * n rows for n teams, regardless of the match count; `head_to_head` is its sparse form. Teams are
    repartitioned and each row explodes a sequence of opponent indices, so no task needs the full list of teams.
    """
    teams = with_row_number(_get_distinct_teams(book), [], [asc("team")], "number")
    team_count = teams.count()
    team_pairs = (
        teams.repartition(teams.sparkSession.sparkContext.defaultParallelism, "team")
        .select("team", explode(sequence(lit(1), lit(team_count))).alias("number"))
        .join(teams.withColumnRenamed("team", "opponent"), "number")
    )
    return _join_opponent_records(team_pairs, book)


def _aggregate_both_teams(
    prefix: str, agg_func: Callable[[Column], Column]
) -> list[Column]:
    return [agg_func(col(f"team_{side}")).alias(f"{prefix}_{side}") for side in "ab"]


def rivalry_summary(book: Scorebook) -> DataFrame:
    """Summarise each rivalry: both teams' wins, first-innings averages, win rates after a toss win and top margins."""
    winner = col("winner")
    toss_winner = col("toss_winner")

    def count_wins(team: Column) -> Column:
        return count_if(winner == team)

    def compute_toss_win_rate(team: Column) -> Column:
        return percent(
            count_if((toss_winner == team) & (winner == team)),
            count_if(toss_winner == team),
        )

    def get_max_win_margin(team: Column) -> Column:
        return F.max(when(winner == team, col("result_margin")))

    def sum_team_runs(team: Column) -> Column:
        return F.sum(when(col("batting_team") == team, col("total_runs")))

    first_innings_totals = totals(
        book.innings.filter(col("inning") == 1),
        ["match_id", "batting_team"],
        "total_runs",
    )
    return (
        _get_head_to_head_matches(book)
        .join(first_innings_totals, "match_id", "left")
        .groupBy("match_id", *TEAM_PAIR_KEYS, "winner", "toss_winner", "result_margin")
        .agg(*_aggregate_both_teams("first_innings", sum_team_runs))
        .groupBy(*TEAM_PAIR_KEYS)
        .agg(
            count("*").alias("matches"),
            *_aggregate_both_teams("wins", count_wins),
            (count("*") - count_wins(col("team_a")) - count_wins(col("team_b"))).alias(
                "no_result"
            ),
            *(
                avg(f"first_innings_{side}").alias(f"avg_first_innings_{side}")
                for side in "ab"
            ),
            *_aggregate_both_teams("toss_win_rate", compute_toss_win_rate),
            *_aggregate_both_teams("biggest_margin", get_max_win_margin),
        )
    )


def rivalry_venues(book: Scorebook) -> DataFrame:
    """Count each rivalry's results by non-null venue. 'No Result' is treated as a separate winner value."""
    matches_with_venue = _get_head_to_head_matches(book).filter(isnotnull("venue"))
    return matches_with_venue.groupBy(*TEAM_PAIR_KEYS, "venue", "winner").agg(
        count("*").alias("wins")
    )


def rivalry_recent_meetings(book: Scorebook, *, meetings: int = 10) -> DataFrame:
    """List each rivalry's most recent matches and the current streak within them. Null dates sort as most recent."""
    recency_order = [desc_nulls_first("match_date"), desc("match_id")]
    recent = top_n_per_group(
        _get_head_to_head_matches(book),
        TEAM_PAIR_KEYS,
        recency_order,
        meetings,
        "recency",
    )
    pair_window = Window.partitionBy(*TEAM_PAIR_KEYS)
    streak_break_rank = F.min(
        when(col("winner") != col("streak_team"), col("recency"))
    ).over(pair_window)
    return (
        recent.select(
            *TEAM_PAIR_KEYS, "recency", "match_id", "season", "match_date", "winner"
        )
        .withColumn("streak_team", min_by("winner", "recency").over(pair_window))
        .withColumn(
            "streak",
            coalesce(streak_break_rank - 1, F.max("recency").over(pair_window)),
        )
    )
