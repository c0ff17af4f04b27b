"""Command-line interface. Each job and analysis is a subcommand with arguments derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.cricket import ALL_SEASONS
from creaseline.jobs import (
    dashboard,
    export,
    ingest,
    live,
    merge,
    release,
    reports,
    store,
    training,
)
from creaseline.plans.catalog import ANALYSES, TOPICS
from creaseline.scorebook import Scorebook
from creaseline.session import build_session

JOBS = (
    store.rebuild_store,
    store.build_store_if_missing,
    store.load_matches,
    store.load_deliveries,
    store.compact_store,
    store.write_default_lookups,
    merge.merge_drop,
    merge.merge_scorer_files,
    merge.upsert_matches,
    merge.merge_deliveries,
    ingest.collect_scorer_files,
    ingest.ingest_match_files,
    ingest.ingest_delivery_files,
    reports.batting_report,
    reports.bowling_report,
    reports.team_report,
    reports.advanced_report,
    reports.chart_tables,
    dashboard.dashboard_tables,
    dashboard.look_up,
    export.export_named_query,
    export.query_store,
    release.full_refresh,
    training.train_win_model,
    training.train_score_model,
    training.predict_final_scores,
    training.find_batting_styles,
    training.score_fixtures,
    training.publish_fixture_forecasts,
    live.stream_live_scores,
    live.stream_ball_upsert,
    live.stream_live_scoreboard,
    live.stream_required_rate,
    live.stream_feed_quality,
    live.stream_score_forecast,
    live.stream_season_leaders,
    live.stream_store_changes,
    live.stream_file_intake,
    live.compact_live_tables,
)

# argparse options for each parameter type; other types are parsed as strings.
ARGUMENT_STYLES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for topic, analyses in TOPICS.items():
            print(
                topic,
                *(f"  {analysis.name:<26} {analysis.purpose}" for analysis in analyses),
                sep="\n",
            )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creaseline").setLevel(logging.INFO)
    spark = build_session(options.local)
    try:
        result_df = (
            _run_analysis(spark, options)
            if options.command == "run"
            else _call_with_options(options.function, spark, options)
        )
    except (AnalysisException, OSError, ValueError) as exc:
        print(f"creaseline: {exc}", file=sys.stderr)
        return 1
    result_df.show(options.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creaseline", description="Ball-by-ball cricket analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the analyses by topic.")
    run_parser = subparsers.add_parser(
        "run", help="Run one analysis on a store and print its first rows."
    )
    analysis_subparsers = run_parser.add_subparsers(
        dest="analysis", required=True, metavar="ANALYSIS"
    )
    for analysis in ANALYSES.values():
        subparser = _add_command(analysis_subparsers, analysis.build)
        subparser.add_argument("store")
        subparser.add_argument(
            "--season",
            default=ALL_SEASONS,
            help="use only this season's matches and balls",
        )
        subparser.add_argument(
            "--about",
            nargs="+",
            default=(),
            metavar="NAME",
            help="only these players or teams",
        )
        subparser.add_argument(
            "--lookups", help="the folder with the home cities, if it is not the store"
        )
        if analysis.matrix:
            subparser.add_argument(
                "--wide", action="store_true", help="lay the result out as a matrix"
            )
    for job in JOBS:
        _add_command(subparsers, job)
    return parser


def _add_command(
    subparsers: Any, func: Callable[..., DataFrame]
) -> argparse.ArgumentParser:
    """Add a subcommand for `func`. Required positional parameters stay positional; the rest become options."""
    description = inspect.getdoc(func)
    subparser = subparsers.add_parser(
        func.__name__, help=description.splitlines()[0], description=description
    )
    type_hints = get_type_hints(func)
    for parameter in _get_cli_parameters(func):
        type_kwargs = ARGUMENT_STYLES.get(type_hints[parameter.name], {})
        required = parameter.default is parameter.empty
        if required and parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(parameter.name, **type_kwargs)
        else:
            option_kwargs = (
                {"required": True}
                if required
                else {"default": parameter.default, "help": "default: %(default)s"}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **option_kwargs, **type_kwargs
            )
    subparser.add_argument(
        "--rows", type=int, default=20, help="rows to print; default: %(default)s"
    )
    subparser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with so many cores",
    )
    subparser.set_defaults(function=func, wide=False)
    return subparser


def _get_cli_parameters(func: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the SparkSession or Scorebook."""
    return list(inspect.signature(func).parameters.values())[1:]


def _call_with_options(
    func: Callable[..., DataFrame],
    first_arg: SparkSession | Scorebook,
    options: argparse.Namespace,
) -> DataFrame:
    return func(
        first_arg,
        **{
            parameter.name: getattr(options, parameter.name)
            for parameter in _get_cli_parameters(func)
        },
    )


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    analysis = ANALYSES[options.analysis]
    scorebook = Scorebook.open(spark, options.store, options.lookups).in_season(
        options.season
    )
    result_df = dashboard.filter_by_names(
        _call_with_options(analysis.build, scorebook, options), options.about
    )
    return (
        analysis.as_matrix(result_df) if options.wide else analysis.in_order(result_df)
    )
