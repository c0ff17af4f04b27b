"""Batting analyses: strike rate, consistency, boundaries and dismissals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
)

from creaseline.functions.cricket import (
    INNINGS,
    PHASES,
    dismissal_percentages,
    strike_rate,
)
from creaseline.functions.measures import phase_measure_names
from creaseline.functions.numbers import (
    zero_if_null,
    percent,
    percent_where,
    ratio,
    sums,
    totals,
    variance,
)
from creaseline.functions.ranking import top
from creaseline.scorebook import Scorebook

# Published score brackets with inclusive (min, max) bounds. `pct_50_99` starts at 51 despite its name.
SCORE_BRACKETS = {
    "pct_0_10": (0, 10),
    "pct_11_30": (11, 30),
    "pct_31_50": (31, 50),
    "pct_50_99": (51, 99),
}


def filter_known_batsmen(book: Scorebook) -> DataFrame:
    """Return the batting measures, excluding rows with a null batsman."""
    return book.batting.filter(isnotnull("batsman"))


def aggregate_innings_scores(
    batting_df: DataFrame, *measures: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum runs and any additional measures, grouped by batsman, innings and the `by` columns."""
    return totals(batting_df, ["batsman", *by, *INNINGS], "batsman_runs", *measures)


def aggregate_career_totals(
    batting_df: DataFrame, *measures: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute totals and innings score statistics, grouped by batsman and the `by` columns."""
    score = col("batsman_runs")
    return (
        aggregate_innings_scores(batting_df, *measures, by=by)
        .groupBy("batsman", *by)
        .agg(
            *sums("batsman_runs", *measures),
            count("*").alias("innings"),
            count_distinct("match_id").alias("matches"),
            avg(score).alias("avg_runs"),
            sqrt(variance("batsman_runs", sample=False)).alias("population_deviation"),
            sqrt(variance("batsman_runs", sample=True)).alias("sample_deviation"),
            count_if(score.between(50, 99)).alias("fifties"),
            count_if(score >= 100).alias("hundreds"),
        )
    )


def with_outs(
    batsmen_df: DataFrame, book: Scorebook, by: Sequence[str] = ()
) -> DataFrame:
    """Add `outs`, the number of times the batsman was dismissed as either striker or non-striker."""
    outs_df = book.outs.groupBy(col("player_dismissed").alias("batsman"), *by).agg(
        count("*").alias("outs")
    )
    return batsmen_df.join(outs_df, ["batsman", *by], "left").withColumn(
        "outs", zero_if_null("outs")
    )


def aggregate_runs_with_main_team(batting_df: DataFrame) -> DataFrame:
    """Return each batsman as `player`, with their `total` runs and the `team` they scored the most runs for."""
    top_team = F.min(
        struct(-col("batsman_runs"), isnull("batting_team"), "batting_team")
    )
    return (
        totals(batting_df, ["batsman", "batting_team"], "batsman_runs")
        .groupBy(col("batsman").alias("player"))
        .agg(
            F.sum("batsman_runs").alias("total"), top_team["batting_team"].alias("team")
        )
    )


def phase_strike_rates(balls_measure: str) -> list[Column]:
    """Return a strike rate column per phase from phase totals, using `balls_measure` as the ball count."""
    return [
        strike_rate(f"{phase}_batsman_runs", f"{phase}_{balls_measure}").alias(
            f"{phase}_sr"
        )
        for phase in PHASES
    ]


def batting_consistency(book: Scorebook, *, min_innings: int = 50) -> DataFrame:
    """Compute the consistency index (mean score / standard deviation) for batsmen with at least `min_innings`."""
    qualified_df = aggregate_career_totals(book.batting, "balls_faced").filter(
        col("innings") >= min_innings
    )
    primary_teams_df = aggregate_runs_with_main_team(
        book.batting.filter(isnotnull("batting_team"))
    )
    return qualified_df.join(
        primary_teams_df, col("batsman").eqNullSafe(col("player")), "left"
    ).select(
        "batsman",
        "innings",
        "avg_runs",
        col("population_deviation").alias("stddev_runs"),
        ratio("avg_runs", "population_deviation").alias("consistency_index"),
        ratio("avg_runs", "sample_deviation").alias("sample_consistency_index"),
        strike_rate("batsman_runs", "balls_faced").alias("strike_rate"),
        col("team").alias("primary_team"),
    )


def strike_rate_by_phase(book: Scorebook, *, min_balls: int = 200) -> DataFrame:
    """Compute each batsman's strike rate in the powerplay, middle overs and death overs."""
    return (
        totals(
            book.batting,
            ["batsman"],
            "balls_faced",
            *phase_measure_names("batsman_runs", "balls_faced"),
        )
        .filter(col("balls_faced") >= min_balls)
        .select(
            "batsman",
            *phase_strike_rates("balls_faced"),
            col("balls_faced").alias("total_balls"),
        )
    )


def boundary_analysis(book: Scorebook) -> DataFrame:
    """Compute each named batsman's boundary counts and percentage of runs from fours and sixes."""
    return aggregate_career_totals(
        filter_known_batsmen(book), "fours", "sixes", "boundary_runs"
    ).select(
        "batsman",
        "fours",
        "sixes",
        percent("boundary_runs", "batsman_runs").alias("boundary_percentage"),
        ratio(col("fours") + col("sixes"), "innings").alias(
            "avg_boundaries_per_innings"
        ),
        col("batsman_runs").alias("total_runs"),
    )


def batsman_vs_team(book: Scorebook, *, min_innings: int = 3) -> DataFrame:
    """Compute each batsman's mean score and strike rate against each opposing team."""
    return (
        aggregate_career_totals(book.batting, "balls_faced", by=["bowling_team"])
        .filter(col("innings") >= min_innings)
        .select(
            "batsman",
            col("bowling_team").alias("opposition"),
            "avg_runs",
            strike_rate("batsman_runs", "balls_faced").alias("strike_rate"),
            "innings",
        )
    )


def score_brackets(book: Scorebook, *, min_innings: int = 30) -> DataFrame:
    """Compute the percentage of innings in each score bracket for named batsmen with at least `min_innings`.

    `pct_100_plus` covers every score outside 0-99.
    """
    score = col("batsman_runs")
    return (
        aggregate_innings_scores(filter_known_batsmen(book))
        .groupBy("batsman")
        .agg(
            count("*").alias("innings"),
            *(
                percent_where(score.between(*bounds)).alias(name)
                for name, bounds in SCORE_BRACKETS.items()
            ),
            percent_where(~score.between(0, 99)).alias("pct_100_plus"),
        )
        .filter(col("innings") >= min_innings)
    )


def innings_run_histogram(book: Scorebook, *, bin_width: int = 10) -> DataFrame:
    """Compute a histogram of each named batsman's innings scores. Empty bins are omitted."""
    if bin_width < 1:
        raise ValueError("bin_width must be at least 1")
    score = col("batsman_runs")
    bin_start = (score - pmod(score, lit(bin_width))).alias("bin_start")
    return (
        aggregate_innings_scores(filter_known_batsmen(book))
        .groupBy("batsman", bin_start)
        .agg(count("*").alias("innings"))
    )


def dismissal_breakdown(book: Scorebook, *, top_n: int = 30) -> DataFrame:
    """Show how the highest run scorers get out. 'caught and bowled' counts as bowled."""
    top_scorers_df = top(
        totals(book.batting, ["batsman"], "batsman_runs"),
        top_n,
        "batsman_runs",
        "batsman",
    )
    return (
        book.outs.select(col("player_dismissed").alias("batsman"), "dismissal_kind")
        .join(top_scorers_df, "batsman", "left_semi")
        .groupBy("batsman")
        .agg(
            *dismissal_percentages(["bowled", "caught", "lbw", "run out", "stumped"]),
            count("*").alias("dismissals"),
        )
    )


def season_runs(book: Scorebook) -> DataFrame:
    """Sum runs by batsman and season. Null keys are included so that the result reconciles with the overall total."""
    return book.batting.groupBy("batsman", "season").agg(
        F.sum("batsman_runs").alias("runs")
    )


def _aggregate_season_totals(book: Scorebook) -> DataFrame:
    return aggregate_career_totals(
        filter_known_batsmen(book).filter(isnotnull("season")),
        "legal_balls",
        by=["season"],
    )


def career_trajectory(book: Scorebook) -> DataFrame:
    """Compute each named batsman's runs, average and strike rate by season."""
    return with_outs(_aggregate_season_totals(book), book, by=["season"]).select(
        "batsman",
        "season",
        col("batsman_runs").alias("runs"),
        col("legal_balls").alias("balls"),
        "innings",
        "outs",
        ratio("batsman_runs", "outs").alias("average"),
        strike_rate("batsman_runs", "legal_balls").alias("strike_rate"),
    )


def experience_curve(book: Scorebook) -> DataFrame:
    """Aggregate batting performance by career year. Seasons played are numbered consecutively, ignoring gaps."""
    career_year = row_number().over(Window.partitionBy("batsman").orderBy("season"))
    return (
        _aggregate_season_totals(book)
        .withColumn("career_year", career_year)
        .groupBy("career_year")
        .agg(
            avg("batsman_runs").alias("avg_runs"),
            strike_rate(F.sum("batsman_runs"), F.sum("legal_balls")).alias(
                "strike_rate"
            ),
            F.sum("innings").alias("innings"),
        )
    )
