"""Opponent-adjusted team strength ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creaseline.scorebook import Scorebook
from creaseline.sources.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5


def team_strength_ratings(book: Scorebook, *, iterations: int = 20) -> DataFrame:
    """Rate teams across leagues by fitting a Bradley-Terry model to matches that have a winner.

    Uses the minorise-maximise (MM) update of Hunter (2004). As regularisation, each team gets one win and one loss
    against a virtual opponent of strength 1, which keeps ratings finite and positive for unbeaten and winless teams.

    Matches are pre-aggregated to one row per team and opponent, so iteration cost does not depend on how often they
    played. Each row stores the opponent's strength, so an iteration needs a single shuffle and no join.
    """
    if iterations < 0:
        raise ValueError("iterations must not be negative")
    decided_matches = book.sides.filter("team1 <> team2 AND winner IN (team1, team2)")
    # The row where opponent = team holds the team's totals; on other rows, `met` counts matches against that opponent.
    stack_expr = "stack(2, team, 0, 1, int(won), opponent, 1, 0, 0) AS (opponent, met, matches, wins)"
    pairings = (
        decided_matches.selectExpr("team", stack_expr)
        .groupBy("team", "opponent")
        .agg(
            *(F.sum(name).alias(name) for name in ("met", "matches", "wins")),
            lit(1.0).alias("opponent_strength"),
        )
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            pairings = materialize(pairings)
        pairings = _update_strengths(pairings)
    return pairings.filter("matches > 0").selectExpr(
        "team", "matches", "wins", "opponent_strength AS strength"
    )


def _update_strengths(pairings: DataFrame) -> DataFrame:
    """Compute each team's new strength and propagate it to opponents by swapping `team` and `opponent`."""
    team_window = "OVER (PARTITION BY team)"
    strengths_df = pairings.selectExpr(
        "*", f"max(if(matches > 0, opponent_strength, NULL)) {team_window} AS strength"
    )
    denominator = (
        f"2 / (strength + 1) + sum(met / (strength + opponent_strength)) {team_window}"
    )
    updated_strength = (
        f"(sum(wins) {team_window} + 1) / ({denominator}) AS opponent_strength"
    )
    return strengths_df.selectExpr(
        "opponent AS team",
        "team AS opponent",
        "met",
        "matches",
        "wins",
        updated_strength,
    )
