"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and sequence packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Every stage except the last
preserves its input columns, and extra columns pass through unchanged regardless of name. Nulls, empty or long texts,
duplicate rows and empty tables are handled as documented by the stage's operator in `creaseline.llm`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from creaseline.llm.decontamination import mark_contamination
from creaseline.llm.frames import apply_preserving_columns
from creaseline.llm.language_id import fit_language_identifier, identify_languages
from creaseline.llm.line_dedup import remove_duplicate_lines
from creaseline.llm.near_dedup import drop_near_duplicates
from creaseline.llm.packing import pack_mixture
from creaseline.llm.queries import default_tokenizer_file, read_documents
from creaseline.sources.scratch import create_scratch_folder, short_lived_scratch
from creaseline.sources.tables import read_table, write_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on `lang` and drop rejected documents, including those with null text or no letters."""
    model = fit_language_identifier(docs)
    return apply_preserving_columns(
        docs, lambda df: identify_languages(df, model).filter(~col("rejected"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop emptied documents and recompute `n_chars`."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return remove_duplicate_lines(df, drop_emptied=True)

    return apply_preserving_columns(docs, deduplicate_lines).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs,
        lambda df: mark_contamination(df, benchmark_df).filter(~col("contaminated")),
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token windows that each match the source mixture; return segments with token IDs."""
    return pack_mixture(docs, default_tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), scratch_dir, name)
    return docs
