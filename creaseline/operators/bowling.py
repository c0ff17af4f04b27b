"""Bowling analyses: economy rate, dot balls, discipline and wickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    INNINGS,
    PHASES,
    dismissal_percentages,
    in_phase,
    runs_per_over,
    phase_economy,
)
from creaseline.functions.numbers import zero_if_null, percent, ratio, sum_where, totals
from creaseline.functions.ranking import first_per_group, desc_with_tie_breaks, top
from creaseline.scorebook import Scorebook
from creaseline.sources.schemas import BATSMAN_HAND
from creaseline.sources.tables import create_small_dataframe


def economy() -> Column:
    """Return the economy rate (runs conceded per over) from aggregated totals."""
    return runs_per_over("runs_conceded", "legal_balls")


def overs_bowled(legal_balls: Column | str = "legal_balls") -> Column:
    """Convert a count of legal balls to a decimal number of overs."""
    return ratio(legal_balls, lit(BALLS_PER_OVER))


def phase_economies() -> list[Column]:
    """Return aggregate expressions for the economy rate in each phase."""
    return [phase_economy(phase).alias(f"{phase}_economy") for phase in PHASES]


def economy_by_phase(book: Scorebook, *, min_balls: int = 200) -> DataFrame:
    """Compute each bowler's economy rate in the powerplay, middle overs and death overs."""
    return (
        book.bowling.groupBy("bowler")
        .agg(*phase_economies(), F.sum("legal_balls").alias("balls"))
        .filter(col("balls") >= min_balls)
    )


def dot_ball_pressure(book: Scorebook, *, min_balls: int = 200) -> DataFrame:
    """Compute each bowler's dot ball percentage, economy and pressure index (economy * fraction of non-dot balls)."""
    dot_ball_pct = percent("scoreless_balls", "legal_balls")
    return (
        totals(
            book.bowling,
            ["bowler"],
            "legal_balls",
            "scoreless_balls",
            "runs_conceded",
            "bowler_wickets",
        )
        .filter(col("legal_balls") >= min_balls)
        .select(
            "bowler",
            dot_ball_pct.alias("dot_ball_pct"),
            economy().alias("economy"),
            (economy() * (1 - dot_ball_pct / 100)).alias("economy_pressure_index"),
            col("bowler_wickets").alias("wickets"),
            col("legal_balls").alias("balls"),
        )
    )


def death_specialists(book: Scorebook, *, min_overs: int = 20) -> DataFrame:
    """Compute bowling statistics in the last five overs for bowlers with at least `min_overs` in that phase.

    `all_wickets` includes dismissals not credited to the bowler, such as run outs.
    """
    death_overs_df = book.bowling.filter(in_phase("death"))
    return (
        totals(
            death_overs_df,
            ["bowler"],
            "legal_balls",
            "scoreless_balls",
            "runs_conceded",
            "bowler_wickets",
            "all_wickets",
        )
        .filter(overs_bowled() >= min_overs)
        .select(
            "bowler",
            economy().alias("death_economy"),
            col("bowler_wickets").alias("wickets"),
            "all_wickets",
            percent("scoreless_balls", "legal_balls").alias("dot_ball_pct"),
            overs_bowled().alias("overs"),
        )
    )


def powerplay_vs_death(book: Scorebook, *, min_overs: int = 20) -> DataFrame:
    """Compare economy and wickets in the powerplay and death overs for bowlers with at least `min_overs` in each."""
    phases = ("powerplay", "death")
    return (
        book.bowling.filter(in_phase("powerplay") | in_phase("death"))
        .groupBy("bowler")
        .agg(
            *(phase_economy(phase).alias(f"{phase}_economy") for phase in phases),
            *(
                sum_where(in_phase(phase), "bowler_wickets").alias(f"{phase}_wickets")
                for phase in phases
            ),
            *(
                overs_bowled(sum_where(in_phase(phase), "legal_balls")).alias(
                    f"{phase}_overs"
                )
                for phase in phases
            ),
        )
        .filter(
            (col("powerplay_overs") >= min_overs) & (col("death_overs") >= min_overs)
        )
    )


def bowler_vs_hand(book: Scorebook, *, min_balls: int = 100) -> DataFrame:
    """Compare each bowler's record against left-handers and right-handers. Requires the `batsman_hand` column."""
    known_hand_df = book.balls.withColumnRenamed(BATSMAN_HAND, "hand").filter(
        isnotnull("hand")
    )
    return (
        totals(
            known_hand_df,
            ["bowler", "hand"],
            "legal_balls",
            "runs_conceded",
            "bowler_wickets",
        )
        .filter(col("legal_balls") >= min_balls)
        .select(
            "bowler",
            "hand",
            economy().alias("economy"),
            col("bowler_wickets").alias("wickets"),
            col("legal_balls").alias("balls"),
        )
    )


def bowling_discipline(
    book: Scorebook, *, min_balls: int = 200, established_balls: int = 500
) -> DataFrame:
    """Compute each bowler's percentage of wides and no-balls.

    `established` flags named bowlers with at least `established_balls` deliveries.
    """
    balls_bowled = col("recorded_balls")
    return (
        totals(book.bowling, ["bowler"], "wide_balls", "noballs", "recorded_balls")
        .filter(balls_bowled >= min_balls)
        .select(
            "bowler",
            "wide_balls",
            "noballs",
            balls_bowled.alias("total_balls"),
            percent(col("wide_balls") + col("noballs"), balls_bowled).alias(
                "discipline_score"
            ),
            (isnotnull("bowler") & (balls_bowled >= established_balls)).alias(
                "established"
            ),
        )
    )


def expensive_overs(book: Scorebook, *, top_n: int = 30) -> DataFrame:
    """Return the most expensive overs, each with its top-scoring batsman if the bowler is not null.

    The `top_n` overs are collected first so that their match IDs can filter the deliveries scan. Data skipping then
    avoids reading most of the table when it is stored in match order.
    """
    over_keys = [*INNINGS, "over_number"]
    ranked_df = top(
        totals(book.balls, [*over_keys, "bowler"], "runs_conceded"),
        top_n,
        "runs_conceded",
        *over_keys,
        "bowler",
    )
    top_over_rows = ranked_df.collect()
    top_overs_df = create_small_dataframe(
        ranked_df.sparkSession, top_over_rows, ranked_df.schema.toDDL()
    )
    deliveries_df = book.deliveries.filter(
        col("match_id").isin([row.match_id for row in top_over_rows])
    ).select(*over_keys, col("bowler").alias("bowled_by"), "batsman", "batsman_runs")
    batsman_runs_df = totals(
        deliveries_df.join(top_overs_df, over_keys).filter(
            col("bowler").eqNullSafe(col("bowled_by"))
        ),
        [
            *over_keys,
            "bowler",
            when(isnotnull("bowler"), col("batsman")).alias("batsman"),
            "runs_conceded",
        ],
        "batsman_runs",
    )
    return first_per_group(
        batsman_runs_df,
        [*over_keys, "bowler"],
        desc_with_tie_breaks("batsman_runs", "batsman"),
    ).drop("batsman_runs")


def wicket_timing(book: Scorebook) -> DataFrame:
    """Count each bowler's wickets by over of the innings."""
    wickets_df = book.wickets.filter(col("bowler_wickets") == 1)
    return wickets_df.groupBy("bowler", "over_number").agg(count("*").alias("wickets"))


def get_top_bowlers(book: Scorebook, top_n: int, wickets_measure: str) -> DataFrame:
    """Return the `top_n` named bowlers by `wickets_measure`, excluding those with no wickets."""
    wickets_df = book.wickets.filter(isnotnull("bowler") & (col(wickets_measure) == 1))
    return top(wickets_df.groupBy("bowler").count(), top_n, "count", "bowler").select(
        "bowler"
    )


def wicket_timing_matrix(book: Scorebook, *, top_n: int = 20) -> DataFrame:
    """Count the top bowlers' wickets by over, zero-filling every over in which any of them took a wicket.

    The bowler array and each over's map of counts hold at most `top_n` entries.
    """
    top_bowlers = (
        get_top_bowlers(book, top_n, "bowler_wickets_any_case")
        .agg(collect_list("bowler"))
        .scalar()
    )
    return (
        book.wickets.filter(
            (col("bowler_wickets_any_case") == 1)
            & array_contains(top_bowlers, col("bowler"))
        )
        .groupBy("over_number", "bowler")
        .count()
        .groupBy("over_number")
        .agg(map_from_entries(collect_list(struct("bowler", "count"))).alias("counts"))
        .withColumn("leaders", top_bowlers)
        .withColumn("bowler", explode("leaders"))
        .select(
            "bowler",
            "over_number",
            zero_if_null(try_element_at("counts", col("bowler"))).alias("wickets"),
        )
    )


def wicket_kinds(book: Scorebook) -> DataFrame:
    """Count dismissals by bowler and raw `dismissal_kind`, including those not credited to the bowler."""
    dismissals_df = book.wickets.filter(isnotnull("dismissal_kind"))
    return dismissals_df.groupBy("bowler", "dismissal_kind").agg(
        count("*").alias("wickets")
    )


def wicket_type_shares(book: Scorebook, *, top_n: int = 20) -> DataFrame:
    """Compute dismissal percentages by kind for the named bowlers with the most wickets of any kind."""
    percentage_cols = dismissal_percentages(
        ["bowled", "caught", "lbw", "stumped", "run out"]
    )
    wickets_df = book.wickets.filter(isnotnull("bowler"))
    bowler_stats_df = wickets_df.groupBy("bowler").agg(
        count("*").alias("total_wickets"), *percentage_cols
    )
    return top(bowler_stats_df, top_n, "total_wickets", "bowler")
