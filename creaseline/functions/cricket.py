"""Column expressions for T20 cricket rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    lower,
    when,
)

from creaseline.functions.numbers import first_match, percent_where, ratio, sum_where

NO_RESULT = "No Result"
ALL_SEASONS = "All"
BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
HALFWAY_OVER = 10

# Composite key of an innings.
INNINGS = ("match_id", "inning")

# Inclusive range of overs in each innings phase.
PHASES = {"powerplay": (1, 6), "middle": (7, 15), "death": (16, 20)}

# Dismissals that are not credited to the bowler.
UNCREDITED_DISMISSALS = (
    "run out",
    "retired hurt",
    "retired out",
    "obstructing the field",
)


def in_phase(phase: str) -> Column:
    """Return whether the row's over falls within the phase."""
    return col("over_number").between(*PHASES[phase])


def strike_rate(runs: Column | str, balls: Column | str) -> Column:
    """Compute runs per 100 balls."""
    return ratio(runs, balls, 100)


def runs_per_over(runs: Column | str, balls: Column | str) -> Column:
    """Compute runs per six balls (a team's run rate or a bowler's economy rate)."""
    return ratio(runs, balls, BALLS_PER_OVER)


def phase_economy(phase: str) -> Column:
    """Return an aggregate of runs conceded per over in a phase, or null if the phase has no legal balls."""
    return runs_per_over(
        sum_where(in_phase(phase), "runs_conceded"),
        sum_where(in_phase(phase), "legal_balls"),
    )


def required_rate(target: Column, runs_scored: Column) -> Column:
    """Compute the required run rate after the row's over, or null after the final over."""
    return ratio(target - runs_scored, OVERS_PER_INNINGS - col("over_number"))


def opponent_of(team: Column) -> Column:
    """Return the team's opponent in a match row. An unknown team is treated as team2."""
    return when(team == col("team1"), col("team2")).otherwise(col("team1"))


def toss_decision_is(decision: str) -> Column:
    """Return whether the lowercased toss decision equals `decision` ('bat' or 'field')."""
    return lower("toss_decision") == decision


def team_batting_first() -> Column:
    """Derive the team that batted first from the toss, or null if the decision is unknown."""
    toss_winner = col("toss_winner")
    return when(toss_decision_is("bat"), toss_winner).when(
        toss_decision_is("field"), opponent_of(toss_winner)
    )


def team_won(team_col: str) -> Column:
    """Return an aggregate indicating whether the team won the group's match. `team_col` must be a grouping column.

    If a match's deliveries disagree on the winner, the lexicographically greatest name is used. Checking that one value
    equals the team and none is greater allows hash aggregation, whereas `max` on a string requires a sort.
    """
    winner = col("match_winner")
    return coalesce(
        bool_or(winner == col(team_col)) & ~bool_or(winner > col(team_col)), lit(False)
    )


def batting_pair() -> list[Column]:
    """Return the two batters as batter1 and batter2, sorted by name regardless of who is on strike."""
    striker = col("batsman")
    non_striker = col("non_striker")
    return [
        when(striker < non_striker, striker).otherwise(non_striker).alias("batter1"),
        when(striker < non_striker, non_striker).otherwise(striker).alias("batter2"),
    ]


def dismissal_percentages(dismissal_types: Sequence[str]) -> list[Column]:
    """Return aggregates for the percentage of rows per type, using the first substring match in `dismissal_kind`."""
    dismissal_kind = lower("dismissal_kind")
    matched_type = first_match(
        (dismissal_kind.contains(name), name) for name in dismissal_types
    )
    return [
        percent_where(matched_type == name).alias(f"{name.replace(' ', '_')}_pct")
        for name in dismissal_types
    ]


def explode_season_with_all() -> Column:
    """Explode each row into an 'All' row, plus a row for its season unless that is null or already 'All'."""
    all_seasons = lit(ALL_SEASONS)
    has_specific_season = col("season") != all_seasons
    return explode(
        when(has_specific_season, array("season", all_seasons)).otherwise(
            array(all_seasons)
        )
    )
