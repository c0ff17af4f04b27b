"""Run analyses on a store and publish each result as a table named after the analysis."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from creaseline.concurrency import run_in_parallel
from creaseline.plans import reports
from creaseline.plans.catalog import Analysis, find_analysis
from creaseline.scorebook import Scorebook
from creaseline.sources.tables import create_small_dataframe, drop_table, write_table
from creaseline.sources.versions import new_version

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


def publish_analyses(
    spark: SparkSession,
    scorebook: Scorebook,
    names: Iterable[str],
    output: str,
    *,
    preview: int = 0,
    lookup_columns: Sequence[str] = (),
    reused: Collection[str] = (),
) -> dict[str, int]:
    """Write the named analyses in parallel, publish them in one version, and return each written table's row count.

    `preview` is the number of rows to print from each result. Each file is sorted by whichever `lookup_columns` its
    table has, enabling data skipping on point lookups. Analyses in `reused` are shared with other reports and are
    computed only once per scorebook. If an analysis is skipped, its previous table is dropped.
    """
    requested = list(map(find_analysis, names))
    runnable = [analysis for analysis in requested if _can_run(analysis, scorebook)]
    with new_version(spark, output) as version:
        for skipped in set(requested) - set(runnable):
            drop_table(spark, version, skipped.name)

        def write_analysis(analysis: Analysis) -> tuple[str, int]:
            df = (
                scorebook.written_down(analysis.build)
                if analysis.name in reused
                else analysis.build(scorebook)
            )
            sort_keys = [name for name in df.columns if name in lookup_columns]
            written_df = write_table(
                df.sortWithinPartitions(*sort_keys) if sort_keys else df,
                version,
                analysis.name,
            )
            if analysis.keep:
                analysis.keep(scorebook, version)
            if preview:
                preview_pdf = analysis.in_order(written_df).limit(preview).toPandas()
                print(
                    f"== {analysis.name} ==\n{preview_pdf.to_string(index=False)}\n\n",
                    end="",
                )
            return analysis.name, written_df.count()

        return dict(run_in_parallel(spark, write_analysis, runnable))


def _can_run(analysis: Analysis, scorebook: Scorebook) -> bool:
    if analysis.needs and analysis.needs not in scorebook.deliveries.columns:
        log.warning(
            "skipping %s: the ball table has no %s column",
            analysis.name,
            analysis.needs,
        )
        return False
    return True


def _publish_report(
    spark: SparkSession,
    scorebook: Scorebook,
    names: Sequence[str],
    output: str,
    preview: int = 0,
) -> DataFrame:
    row_counts = publish_analyses(
        spark, scorebook.with_rollups(), names, output, preview=preview
    )
    return create_small_dataframe(
        spark, list(row_counts.items()), "report STRING, row_count BIGINT"
    )


def publish_sectioned_report(
    spark: SparkSession,
    scorebook: Scorebook,
    sections: Mapping[str, Sequence[str]],
    output: str,
    section_column: str,
    lookup_columns: Sequence[str] = (),
) -> DataFrame:
    """Publish the analyses of all sections in one version and return row counts by section and table."""
    names = dict.fromkeys(name for section in sections.values() for name in section)
    row_counts = publish_analyses(
        spark, scorebook.with_rollups(), names, output, lookup_columns=lookup_columns
    )
    rows = [
        (title, name, row_counts[name])
        for title, section in sections.items()
        for name in section
    ]
    return create_small_dataframe(
        spark, rows, f"{section_column} STRING, report STRING, row_count BIGINT"
    )


def batting_report(
    spark: SparkSession, store: str, output: str, *, preview: int = PREVIEW_ROWS
) -> DataFrame:
    """Run and publish the batting analyses."""
    return _publish_report(
        spark, Scorebook.open(spark, store), reports.BATTING_REPORT, output, preview
    )


def bowling_report(
    spark: SparkSession, store: str, output: str, *, preview: int = PREVIEW_ROWS
) -> DataFrame:
    """Run and publish the bowling analyses, skipping any whose required column is missing."""
    return _publish_report(
        spark, Scorebook.open(spark, store), reports.BOWLING_REPORT, output, preview
    )


def team_report(
    spark: SparkSession,
    store: str,
    output: str,
    *,
    lookups: str | None = None,
    preview: int = PREVIEW_ROWS,
) -> DataFrame:
    """Run and publish the toss, venue, chase and team analyses. Home cities come from `lookups` or the store."""
    return _publish_report(
        spark,
        Scorebook.open(spark, store, lookups),
        reports.TEAM_REPORT,
        output,
        preview,
    )


def chart_tables(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Publish the source tables for the charts."""
    return _publish_report(
        spark, Scorebook.open(spark, store), reports.CHART_TABLES, output
    )


def advanced_report(
    spark: SparkSession, store: str, output: str, *, section: str | None = None
) -> DataFrame:
    """Fit and publish the models and advanced analyses for 'batting', 'bowling' or 'team' (default: all three)."""
    sections = reports.ADVANCED_SECTIONS
    if section is not None:
        if section not in sections:
            raise ValueError(
                f"unknown section {section!r}; choose from {', '.join(sections)}"
            )
        sections = {section: sections[section]}
    return publish_sectioned_report(
        spark, Scorebook.open(spark, store), sections, output, "section"
    )
