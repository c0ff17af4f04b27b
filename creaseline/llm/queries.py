"""Queries that apply the corpus operators to the full tables in a folder. Each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    transform,
    when,
)

from creaseline.llm.decontamination import mark_contamination
from creaseline.llm.html_templates import infer_templates, extract_main_text
from creaseline.llm.language_id import fit_language_identifier, identify_languages
from creaseline.llm.language_model import fit_language_model, score_texts
from creaseline.llm.line_dedup import remove_duplicate_lines
from creaseline.llm.near_dedup import mark_near_duplicates
from creaseline.llm.packing import pack_mixture
from creaseline.llm.quality import fit_quality_model, score_quality
from creaseline.llm.sharding import assign_shards
from creaseline.llm.vector_search import build_index, top_k
from creaseline.sources.tables import read_table, repartition_small_input

SHARDS = 24
GOOD_QUALITY_SCORE = 0.3
VECTOR_SCALE = 1024


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer (50,257 tokens) in the directory set by $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table from the folder."""
    return repartition_small_input(read_table(spark, folder, "documents"), "doc_id")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, folder).withColumn("held_out", _is_in_fold(2, of=4))
    model = fit_language_identifier(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, and report each document's stored size and text checksum."""
    sharded_df = assign_shards(
        read_documents(spark, folder).select("doc_id", "text"), SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_input(read_table(spark, folder, "pages"), "page_id")
    articles = extract_main_text(pages, infer_templates(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated_df = remove_duplicate_lines(read_documents(spark, folder))
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token windows that each match the corpus source mixture, and return the pieces."""
    pieces = pack_mixture(read_documents(spark, folder), default_tokenizer_file())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where the overlaps occur."""
    flagged_df = mark_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "overlaps")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth id by fixed-point inner product, excluding self-matches."""

    def to_fixed_point(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"),
            floor(component.cast("double") * VECTOR_SCALE),
        )

    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("vector")
    )
    return top_k(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_documents(spark, folder)
    is_held_out = _is_in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of the documents from training."""
    docs = read_documents(spark, folder).withColumn("held_out", _is_in_fold(2, of=7))
    model = fit_language_model(docs.filter(~col("held_out")))
    scored_df = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    flagged_df = mark_near_duplicates(read_documents(spark, folder))
    return flagged_df.select("doc_id", "class_id", "class_size", "is_duplicate")


def _is_in_fold(fold: int, *, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
