"""Export analyses as CSV and run ad hoc SQL queries against the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.catalog import find_analysis
from creaseline.scorebook import Scorebook
from creaseline.sources import files
from creaseline.sources.versions import new_version

# Standard CSV that round-trips: quotes are doubled, whitespace is preserved, and nulls differ from empty strings.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty cell is always read as null. Overriding nullValue stops Spark from also reading a quoted "" as null.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "nullValue": "\0",
    "lineSep": "\n",
}


def export_named_query(
    spark: SparkSession,
    store: str,
    output: str,
    name: str,
    *,
    lookups: str | None = None,
) -> DataFrame:
    """Export an analysis's full result to `<name>.csv` in display order, then read it back and return it.

    The export is a directory of part files, each with a header. A small result produces a single part file.
    """
    analysis = find_analysis(name)
    result_df = analysis.in_order(analysis.build(Scorebook.open(spark, store, lookups)))
    with new_version(spark, output) as version_dir:
        path = files.join(version_dir, f"{name}.csv")
        result_df.write.options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(result_df.schema).options(**CSV_READ_OPTIONS).csv(path)


def query_store(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the store's `matches`, `deliveries` and `balls` views."""
    Scorebook.open(spark, store).create_views()
    return spark.sql(statement)
