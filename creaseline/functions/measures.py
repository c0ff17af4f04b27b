"""Per-delivery measures that the analyses aggregate.

Every measure is additive: summing over deliveries or over their subtotals gives the same result. This lets an
analysis run unchanged on the deliveries table or on a much smaller rollup of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creaseline.functions.cricket import PHASES, UNCREDITED_DISMISSALS

_FACED = "wide_runs = 0"
_LEGAL = "wide_runs = 0 AND noball_runs = 0"


def _indicator_sql(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def _bowler_wicket_sql(dismissal_expr: str) -> str:
    return _indicator_sql(
        f"is_wicket = 1 AND coalesce({dismissal_expr}, '') NOT IN {UNCREDITED_DISMISSALS}"
    )


def _phase_batting_measures(phase: str) -> dict[str, str]:
    first_over, last_over = PHASES[phase]
    phase_condition = f"over_number BETWEEN {first_over} AND {last_over}"
    return {
        f"{phase}_batsman_runs": f"if({phase_condition}, batsman_runs, 0)",
        f"{phase}_balls_faced": _indicator_sql(f"{phase_condition} AND {_FACED}"),
        f"{phase}_legal_balls": _indicator_sql(f"{phase_condition} AND {_LEGAL}"),
    }


MEASURES = {
    "recorded_balls": "1",
    # A no-ball counts as a ball faced but a wide does not; neither counts towards the bowler's over.
    "balls_faced": _indicator_sql(_FACED),
    "legal_balls": _indicator_sql(_LEGAL),
    "wide_balls": _indicator_sql("wide_runs > 0"),
    "noballs": _indicator_sql("noball_runs > 0"),
    "fours": _indicator_sql("batsman_runs = 4"),
    "sixes": _indicator_sql("batsman_runs = 6"),
    "boundary_runs": "if(batsman_runs IN (4, 6), batsman_runs, 0)",
    "runs_conceded": "bigint(total_runs) - bye_runs - legbye_runs - penalty_runs",
    "scoreless_balls": _indicator_sql("total_runs = 0"),
    "dot_balls": _indicator_sql(f"{_LEGAL} AND total_runs = 0"),
    "batsman_dots": _indicator_sql(f"{_LEGAL} AND batsman_runs = 0"),
    "all_wickets": _indicator_sql("is_wicket = 1"),
    # Some published tables match dismissal_kind case-sensitively, crediting 'Run Out' to the bowler; others ignore case.
    "bowler_wickets": _bowler_wicket_sql("dismissal_kind"),
    "bowler_wickets_any_case": _bowler_wicket_sql("lower(dismissal_kind)"),
    **{
        name: sql_expr
        for phase in PHASES
        for name, sql_expr in _phase_batting_measures(phase).items()
    },
}


def phase_measure_names(*measure_names: str) -> list[str]:
    """Return the powerplay, middle and death column names for the given batting measures."""
    return [f"{phase}_{name}" for phase in PHASES for name in measure_names]


def with_measures(deliveries_df: DataFrame) -> DataFrame:
    """Add one column per measure to the deliveries. Spark prunes the columns a query does not use."""
    return deliveries_df.selectExpr(
        "*", *(f"{sql_expr} AS {name}" for name, sql_expr in MEASURES.items())
    )
