"""Chart datasets derived from the analyses: the points to plot and flags for which to label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, isnotnull

from creaseline.functions.ranking import flag_top_n
from creaseline.operators.batting import batting_consistency
from creaseline.operators.bowling import death_specialists
from creaseline.scorebook import Scorebook


def consistency_scatter(
    book: Scorebook, *, min_innings: int = 50, labels: int = 10
) -> DataFrame:
    """Return scatter data of named batsmen's mean score against consistency, with the most consistent labelled.

    Consistency is the mean score divided by the sample standard deviation.
    """
    points_df = batting_consistency(book, min_innings=min_innings).select(
        "batsman",
        "primary_team",
        "innings",
        "avg_runs",
        col("sample_consistency_index").alias("consistency"),
    )
    valid_points_df = points_df.dropna(subset=["batsman", "consistency"])
    return flag_top_n(
        valid_points_df, "batsman", [desc("consistency")], labels, "labelled"
    )


def death_bowling_bubbles(
    book: Scorebook, *, min_overs: int = 20, labels: int = 10
) -> DataFrame:
    """Return bubble chart data of named death bowlers' economy against wickets, with the most economical labelled.

    Wickets include dismissals not credited to the bowler.
    """
    points_df = death_specialists(book, min_overs=min_overs).selectExpr(
        "bowler", "death_economy AS economy", "all_wickets AS wickets", "dot_ball_pct"
    )
    sort_order = [asc("economy"), desc("wickets")]
    return flag_top_n(
        points_df.filter(isnotnull("bowler")), "bowler", sort_order, labels, "labelled"
    )
