"""Dry runs of the jobs in `creaseline.jobs`: read all inputs from one folder and write outputs to scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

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
from creaseline.operators import cleaning, scorer_files
from creaseline.sources.raw import read_lookup, read_raw_deliveries, read_raw_matches
from creaseline.sources.schemas import SOURCE_FILES, TEAM_ALIASES
from creaseline.sources.scratch import materialize, create_scratch_folder
from creaseline.sources.tables import read_table


def load_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw match records into one typed row per match, with normalised team names."""
    return store.load_matches(spark, folder, create_scratch_folder(spark))


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw delivery records into typed rows, with normalised names and 1-based over numbers."""
    return store.load_deliveries(spark, folder, create_scratch_folder(spark))


def enrich_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Join each raw delivery to its match to add the season, venue, teams, toss and winner."""
    matches = cleaning.clean_matches(
        read_raw_matches(spark, folder), read_lookup(spark, folder, TEAM_ALIASES)
    )
    deliveries = (
        read_raw_deliveries(spark, folder)
        .select("line_id", "match_id")
        .filter("match_id IS NOT NULL")
    )
    # Materialize the matches so Spark knows their size. If they can be broadcast, the deliveries are not shuffled.
    return cleaning.enrich_deliveries(deliveries, materialize(matches))


def split_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Derive wides, no-balls, byes, leg byes and penalties from raw deliveries that only specify the extras type."""
    return cleaning.split_extras(read_raw_deliveries(spark, folder))


def rebuild_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build both store tables and their data quality report from the raw input, and return a load summary."""
    return store.rebuild_store(spark, folder, create_scratch_folder(spark))


def build_store_if_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure that a complete store exists, and return match, delivery and run counts by season."""
    return store.build_store_if_missing(spark, folder, create_scratch_folder(spark))


def check_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each scorer file's header and return its normalised column names."""
    return scorer_files.check_file_headers(read_table(spark, folder, SOURCE_FILES))


def ingest_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest scorers' match files with varying schemas into one typed table."""
    return ingest.ingest_match_files(spark, folder, create_scratch_folder(spark))


def ingest_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest scorers' delivery files with varying schemas into one typed table."""
    return ingest.ingest_delivery_files(spark, folder, create_scratch_folder(spark))


def upsert_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw matches into the store, and list each match as inserted, updated or kept."""
    return merge.upsert_matches(spark, folder, folder, create_scratch_folder(spark))


def merge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw deliveries into the store by match, and return the resulting innings totals."""
    return merge.merge_deliveries(spark, folder, folder, create_scratch_folder(spark))


def merge_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw matches and deliveries into the store together, and return match counts by table and action."""
    return merge.merge_drop(spark, folder, folder, create_scratch_folder(spark))


def merge_scorer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current scorer files into the store, and return match counts by table and action."""
    return merge.merge_scorer_files(spark, folder, folder, create_scratch_folder(spark))


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store by rewriting its tables in full, sorted in playing order, and return output counts."""
    return store.compact_store(spark, folder, create_scratch_folder(spark))


def batting_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every batting analysis as a table, and return the row counts."""
    return reports.batting_report(spark, folder, create_scratch_folder(spark))


def bowling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every bowling analysis that the store's schema supports, and return the row counts."""
    return reports.bowling_report(spark, folder, create_scratch_folder(spark))


def team_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every toss, venue, chase and team analysis as a table, and return the row counts."""
    return reports.team_report(spark, folder, create_scratch_folder(spark))


def advanced_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the models, write their results and the advanced analyses as tables, and return the row counts."""
    return reports.advanced_report(spark, folder, create_scratch_folder(spark))


def chart_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chart data tables, and return the row counts."""
    return reports.chart_tables(spark, folder, create_scratch_folder(spark))


def dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard tables for every filter selection, and return the row counts."""
    return dashboard.dashboard_tables(spark, folder, create_scratch_folder(spark))


def export_named_query(
    spark: SparkSession, folder: str, name: str = "boundary_analysis"
) -> DataFrame:
    """Export an analysis as CSV, and read the export back as a DataFrame."""
    return export.export_named_query(spark, folder, create_scratch_folder(spark), name)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full release (the store and all reports) from the raw input, and return a summary of its stages."""
    return release.full_refresh(spark, folder, create_scratch_folder(spark))


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the win model, and predict the win probability of every innings."""
    return training.train_win_model(spark, folder, create_scratch_folder(spark))


def score_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the score predictor, and predict the final score of every innings."""
    return training.train_score_model(spark, folder, create_scratch_folder(spark))


def batting_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster experienced batsmen into anchors and aggressors, and save both centroids."""
    return training.find_batting_styles(spark, folder, create_scratch_folder(spark))


def score_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the win model, and predict team_a's win probability for each upcoming match."""
    return training.score_fixtures(spark, folder, folder, create_scratch_folder(spark))


def publish_fixture_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the win model, then publish fixture win probabilities with model accuracy and top features."""
    model_folder = create_scratch_folder(spark)
    training.train_win_model(spark, folder, model_folder)
    return training.publish_fixture_forecasts(
        spark, folder, model_folder, create_scratch_folder(spark)
    )


def stream_ball_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the live feed into a deliveries table, applying corrections and deletes."""
    return live.stream_ball_upsert(spark, folder, create_scratch_folder(spark))


def stream_live_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the live feed to compute the score, wickets, run rate and powerplay state of every innings."""
    return live.stream_live_scoreboard(spark, folder, create_scratch_folder(spark))


def stream_required_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the live feed to compute the target, cumulative runs and required rate after each over of a chase."""
    return live.stream_required_rate(spark, folder, create_scratch_folder(spark))


def stream_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the live feed to count duplicates, deletes, late events and missing values per hour of play."""
    return live.stream_feed_quality(spark, folder, create_scratch_folder(spark))


def stream_season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored deliveries to find each season's leading run scorer and wicket taker."""
    return live.stream_season_leaders(spark, folder, create_scratch_folder(spark))


def stream_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update player season totals from a copy of the store, before and after merging the raw batch."""
    store_copy = create_scratch_folder(spark)
    totals_folder = create_scratch_folder(spark)
    store.compact_store(spark, folder, store_copy)
    live.stream_store_changes(spark, store_copy, totals_folder)
    merge.merge_drop(spark, folder, store_copy)
    return live.stream_store_changes(spark, store_copy, totals_folder)


def stream_score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the score predictor, then stream the live feed to predict the final score of every innings."""
    return live.stream_score_forecast(
        spark, folder, folder, create_scratch_folder(spark)
    )


def stream_file_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream scorer files into a registry of the current version per file name, quarantining invalid files."""
    return live.stream_file_intake(spark, folder, create_scratch_folder(spark))
