"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creaseline.llm.arrays import CHUNK_BYTES, chunk_slices
from creaseline.sources.scratch import materialize


def sanitize_text(name: str) -> Column:
    """Convert nulls in a text column to empty strings, and invalid UTF-8 bytes to replacement characters."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that sorts by id, nulls first. Rows with the same id and text share a key."""
    # Make the hash nullable to match its type when read back from storage, so joins on the key need no cast.
    text_hash = when(isnotnull(text_column), xxhash64(text_column))
    return struct(col(id_column).alias("id"), text_hash.alias("text_hash"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. If concurrent threads set the same value, only the first restores the config."""
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which writes eagerly delete their shuffle files, since these are never reused."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` on `key` and add `build_columns(result)`, where `result` is the matching row or null."""
    key_column = unique_column_name(df, "key")
    result_column = unique_column_name(df, "result")
    result_structs = results.select(struct(*results.columns).alias(result_column))
    # Compute the key before the join to avoid shuffling text that is only needed to derive it.
    joined = df.withColumn(key_column, key).join(
        result_structs, col(key_column) == col(result_column)["key"], "left"
    )
    return (
        joined.drop(key_column)
        .withColumns(build_columns(col(result_column)))
        .drop(result_column)
    )


def apply_preserving_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    core_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply `transform`, allowing it to overwrite only `core_columns`. The result has the same columns as `docs`."""
    aliases = [
        name if name in core_columns else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def with_text_results(
    df: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by running `compute` on chunks of texts. Only the text column is sent to Python."""
    pa_schema = arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        parts = (
            pa.record_batch(compute(texts[chunk]), schema=pa_schema)
            for chunk in chunk_slices(texts, chunk_bytes)
        )
        results = pa.concat_arrays([part.to_struct_array() for part in parts])
        # Python workers are reused across tasks and would otherwise retain freed Arrow memory during later stages.
        pa.default_memory_pool().release_unused()
        return results

    name = unique_column_name(df, "result")
    result = arrow_udf(process_batch, schema)(sanitize_text(text_column))
    return (
        df.withColumn(name, result)
        .withColumns({field: col(name)[field] for field in pa_schema.names})
        .drop(name)
    )


def bounded_sample(df: DataFrame, fraction: Column | float, limit: int) -> DataFrame:
    """Deterministically sample rows with probability `fraction` using the hash column `draw`, up to `limit` rows."""
    sample_key = shiftrightunsigned("draw", 11) / 2.0**53 / fraction
    return df.where(sample_key < 1).orderBy(sample_key, *df.columns).limit(limit)
