"""Build a release: a rebuilt store and all of its reports, published as one version."""

from __future__ import annotations

import hashlib
import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from creaseline.concurrency import run_in_parallel
from creaseline.jobs.reports import publish_analyses
from creaseline.jobs.store import LOOKUPS, is_complete, rebuild_store
from creaseline.plans import reports
from creaseline.scorebook import Scorebook
from creaseline.sources import files, versions
from creaseline.sources.raw import find_input, require_input_path
from creaseline.sources.schemas import DELIVERIES, MATCHES, RAW_DELIVERIES, RAW_MATCHES
from creaseline.sources.tables import find_table, create_small_dataframe

log = logging.getLogger(__name__)

STORE = "store"
REPORT_STAGES = {
    "batting_report": reports.BATTING_REPORT,
    "bowling_report": reports.BOWLING_REPORT,
    "team_report": reports.TEAM_REPORT,
    "chart_tables": reports.CHART_TABLES,
}
_ANALYSIS_USE_COUNTS = Counter(
    name for names in REPORT_STAGES.values() for name in names
)
_SHARED_ANALYSES = {name for name, count in _ANALYSIS_USE_COUNTS.items() if count > 1}


def full_refresh(
    spark: SparkSession,
    source: str,
    releases: str,
    *,
    date_format: str | None = None,
    derive_extras: bool = False,
) -> DataFrame:
    """Rebuild the store, its reports and its chart tables, and publish them as the latest release.

    If a stage fails, the release is not published. A rerun with the same input resumes it and skips completed stages;
    if the input or options have changed, it starts a new release.
    """
    release = _resume_or_create_release(
        spark, source, releases, date_format, derive_extras
    )
    store = files.join(release, STORE)
    if not is_complete(spark, store):
        rebuild_store(
            spark, source, store, date_format=date_format, derive_extras=derive_extras
        )
    scorebook = Scorebook.open(spark, store).with_rollups()

    def run_stage(stage: str) -> None:
        stage_path = files.join(release, stage)
        if not versions.find_latest_published_version(spark, stage_path):
            publish_analyses(
                spark,
                scorebook,
                REPORT_STAGES[stage],
                stage_path,
                reused=_SHARED_ANALYSES,
            )

    run_in_parallel(spark, run_stage, REPORT_STAGES)
    versions.publish(spark, release)
    return _summarize_release(spark, release, scorebook)


def get_latest_release(spark: SparkSession, releases: str) -> str:
    """Return the path of the latest published release, which has a `store` directory and one per report."""
    release = versions.find_latest_published_version(spark, releases)
    if release is None:
        raise FileNotFoundError(f"{releases} has no published release")
    return release


def _resume_or_create_release(
    spark: SparkSession, source: str, releases: str, *options: object
) -> str:
    input_paths = [
        require_input_path(spark, source, name)
        for name in (RAW_MATCHES, RAW_DELIVERIES)
    ]
    input_paths += filter(None, (find_input(spark, source, name) for name in LOOKUPS))
    run_signature = [
        *(files.compute_fingerprint(spark, path) for path in input_paths),
        *options,
    ]
    marker = f"_INPUT-{hashlib.sha256(repr(run_signature).encode()).hexdigest()}"
    for latest in versions.list_versions(spark, releases)[:1]:
        if not versions.is_published(spark, latest) and files.exists(
            spark, files.join(latest, marker)
        ):
            log.info("completing the unfinished release %s", latest)
            return latest
    release = versions.generate_version_path(spark, releases)
    files.create_marker(spark, files.join(release, marker))
    return release


def _summarize_release(
    spark: SparkSession, release: str, scorebook: Scorebook
) -> DataFrame:
    def count_published_tables(subdir: str, names: tuple[str, ...]) -> int:
        return sum(
            find_table(spark, files.join(release, subdir), name) is not None
            for name in names
        )

    table_counts = {
        "rebuild_store": count_published_tables(STORE, (MATCHES, DELIVERIES))
    }
    table_counts |= {
        stage: count_published_tables(stage, names)
        for stage, names in REPORT_STAGES.items()
    }
    row_counts = scorebook.matches.count(), scorebook.deliveries.count()
    rows = [(stage, count, *row_counts) for stage, count in table_counts.items()]
    return create_small_dataframe(
        spark,
        rows,
        "stage STRING, result_tables BIGINT, match_rows BIGINT, delivery_rows BIGINT",
    )
