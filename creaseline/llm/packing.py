"""Pack tokens into training windows with a fixed source mixture, using deficit round-robin.

Each source is a queue of tokens. In each round a queue is credited its quantum (its share of a window), emits as many
whole tokens as its credit allows, and carries the remaining fraction into the next round (Shreedhar and Varghese,
1996). Documents can be split at any token, so after r rounds a queue has emitted floor(r * quantum) tokens. This closed
form lets each task compute the deficits left by all earlier windows and partitions without waiting for them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    floor,
    lit,
    nullif,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from creaseline.functions.joins import join_summary
from creaseline.llm.arrays import (
    binary_array,
    group_offsets,
    chunk_slices,
    group_indices,
    concat_ranges,
    raw_bytes,
)
from creaseline.llm.frames import staged, sanitize_text
from creaseline.llm.tokens import id_type_for, shared_encoder

# Token offsets within a queue are computed per bucket, so that no task holds an entire source.
_MIN_RANGE_BUCKETS = 256
_TOKENS_PER_RANGE_BUCKET = 2**24
# Limit the chunk size, since every token of a small source can become a separate row.
_TURN_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class RoundRobin:
    """Schedule for queues that hold `totals` tokens and are credited `quanta` per round. Empty queues are skipped."""

    totals: np.ndarray
    quanta: np.ndarray
    window: int

    def position(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        """Map each token's offset within its queue to its position in the packed stream."""
        quantum = self.quanta[queue]
        turn = np.ceil((token_offset + 1) / quantum) - 1
        turn -= np.floor(turn * quantum) > token_offset
        turn += np.floor((turn + 1) * quantum) <= token_offset
        position = token_offset.copy()
        for other_queue, (total, other_quantum) in enumerate(
            zip(self.totals, self.quanta, strict=True)
        ):
            emitted = np.minimum(
                np.floor((turn + (other_queue < queue)) * other_quantum), total
            ).astype(np.int64)
            position += emitted * (other_queue != queue)
        return position

    def cut(
        self, queue: np.ndarray, token_offset: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents at turn and window boundaries into (document index, start, length, stream position) arrays."""
        doc_idx, start, length = _split_at_turns(
            token_offset, size, self.quanta[queue], np.zeros(len(queue))
        )
        position = self.position(queue[doc_idx], token_offset[doc_idx] + start)
        head_len = np.minimum(length, self.window - position % self.window)
        splits = (
            (doc_idx, doc_idx),
            (start, start + head_len),
            (head_len, length - head_len),
            (position, position + head_len),
        )
        doc_idx, start, length, position = (
            np.column_stack(pair).ravel() for pair in splits
        )
        return tuple(
            values[length > 0] for values in (doc_idx, start, length, position)
        )


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    window: int = 1024,
    end_id: int = 0,
    weights: Mapping[str, float] | None = None,
    max_queues: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Pack every token of every document exactly once, and return one row per document piece.

    Each document is encoded as its token ids followed by `end_id`. A piece has the document's id, `start` (its token
    offset in the document), `length`, `ids` (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id` and its
    `offset` in that window. All windows except the last are full. Documents are ordered randomly within each source.

    A source's target share of each window is its share of all tokens multiplied by its entry in `weights` (default 1).
    Without weights, all queues last until the end; when a queue is exhausted, its capacity goes to the others. The
    `max_queues` largest sources and all sources in `weights` each get a dedicated queue. The rest, regardless of their
    number, are interleaved in one shared queue, each with its own share and deficit. Rows with a null source are
    treated as one source.

    A null or empty text is encoded as just `end_id`. A long text spans as many windows as it needs. Duplicate rows are
    each packed, and null ids are preserved. Empty input produces no rows.
    """
    if window < 1 or any(weight <= 0 for weight in (weights or {}).values()):
        raise ValueError("the window and all weights must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = id_type_for(tokenizer_json, end_id)
    input_df = docs.select(
        col(id_column).alias("id"),
        col(source_column).cast("string").alias("source"),
        xxhash64(lit(seed), id_column, text_column).alias("draw"),
        sanitize_text(text_column).alias("text"),
    )
    encoded_df = staged(_encode_documents(input_df, tokenizer_json, id_type, end_id))
    dedicated_sources, num_shared_sources, schedule = _build_schedule(
        encoded_df, window, weights or {}, max_queues
    )
    num_buckets = max(
        _MIN_RANGE_BUCKETS, int(schedule.totals.max()) // _TOKENS_PER_RANGE_BUCKET
    )
    dedicated_queue = (
        nullif(
            array_position(lit(dedicated_sources).cast("array<string>"), col("source")),
            lit(0),
        )
        - 1
    )
    assigned_df = encoded_df.withColumn(
        "queue", coalesce(dedicated_queue, lit(len(dedicated_sources)))
    )
    if num_shared_sources > 1:
        is_shared = col("queue") == len(dedicated_sources)
        interleaved_df = _interleave_sources(
            assigned_df.filter(is_shared),
            schedule.quanta[-1] / schedule.totals[-1],
            id_type,
            num_buckets,
        )
        queued_df = _enqueue_documents(
            assigned_df.filter(~is_shared), num_buckets
        ).unionByName(interleaved_df)
    else:
        queued_df = _enqueue_documents(assigned_df, num_buckets)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["ids"])
        ):
            queue, token_offset, size = (
                chunk[name].to_numpy() for name in ("queue", "first", "size")
            )
            doc_idx, start, length, position = schedule.cut(queue, token_offset, size)
            ids = binary_array(
                raw_bytes(chunk["ids"])[0].view(id_type).astype("<u4"),
                group_offsets(length),
            )
            start = start + chunk["start"].to_numpy()[doc_idx]
            doc_tokens = chunk["doc_tokens"].take(doc_idx)
            columns = [
                chunk["id"].take(doc_idx),
                start,
                length,
                ids,
                doc_tokens,
                *np.divmod(position, window),
            ]
            yield pa.record_batch(
                columns,
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    schema = (
        f"id {input_df.schema['id'].dataType.simpleString()}, start BIGINT, length BIGINT, ids BINARY, "
        "doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"
    )
    return queued_df.mapInArrow(split_into_pieces, schema).withColumnRenamed(
        "id", id_column
    )


def assemble_windows(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_mixture` output into one row per window, with its ordered `ids` and piece start `offsets`."""
    windows = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return windows.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _encode_documents(
    df: DataFrame, tokenizer_json: str, id_type: str, end_id: int
) -> DataFrame:
    """Tokenise each row, replacing `text` with the token `ids` and the token count `size`."""
    end_bytes = np.array([end_id], id_type).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json, id_type)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            ids = pc.binary_join_element_wise(
                encoder.encode(chunk["text"]), end_bytes, b""
            )
            size = pc.binary_length(ids).to_numpy().astype(np.int64) // len(end_bytes)
            yield chunk.drop_columns("text").append_column("ids", ids).append_column(
                "size", pa.array(size)
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        encode, df.drop("text").schema.add("ids", "binary").add("size", "long")
    )


def _build_schedule(
    encoded_df: DataFrame, window: int, weights: Mapping[str, float], max_queues: int
) -> tuple[list[str], int, RoundRobin]:
    """Return the sources with a dedicated queue, the number of sources sharing the last queue, and the schedule."""
    source_totals = encoded_df.groupBy("source").agg(F.sum("size").alias("tokens"))
    largest_sources = (
        source_totals.filter(col("source").isNotNull())
        .orderBy(desc("tokens"), "source")
        .take(max_queues)
    )
    weighted_sources = (
        source_totals.filter(col("source").isin(list(weights))).collect()
        if weights
        else []
    )
    dedicated_totals = dict(sorted(largest_sources + weighted_sources))
    num_sources, total_tokens = source_totals.agg(count("*"), F.sum("tokens")).first()
    totals = np.array(
        [
            *dedicated_totals.values(),
            (total_tokens or 0) - sum(dedicated_totals.values()),
        ],
        np.int64,
    )
    demand = totals * np.array(
        [*(weights.get(source, 1.0) for source in dedicated_totals), 1.0]
    )
    return (
        list(dedicated_totals),
        num_sources - len(dedicated_totals),
        RoundRobin(totals, window * (demand / (demand.sum() or 1)), window),
    )


def _enqueue_documents(df: DataFrame, num_buckets: int) -> DataFrame:
    """Order whole documents randomly and add `first`, each document's token offset within its queue."""
    offsets_df = _with_token_offsets(
        df, "queue", pmod("draw", lit(num_buckets)), ["draw"]
    )
    whole_doc_columns = (
        lit(0).cast("long").alias("start"),
        col("size").alias("doc_tokens"),
    )
    return offsets_df.select("id", "queue", "first", "size", "ids", *whole_doc_columns)


def _interleave_sources(
    df: DataFrame, rate: float, id_type: str, num_buckets: int
) -> DataFrame:
    """Like `_enqueue_documents`, but for a shared queue where each source's quantum is `rate` times its token count.

    Documents are split at their source's turn boundaries. The segments are ordered by `due`, the fraction of their
    source's tokens that precede their midpoint, so no task needs a list of the sources.
    """
    # Wrap the source in an array to make it a null-safe join key.
    df = df.withColumn("source", array("source"))
    source_totals = df.groupBy("source").agg(F.sum("size").alias("total"))
    offsets_df = _with_token_offsets(
        df, "source", pmod("draw", lit(num_buckets)), ["draw"]
    )
    # Sources that emit in every round (at most `window` of them) pass on their fractional credit to keep rounds full.
    carry_window = Window.partitionBy(
        when(col("total") * rate < 1, col("source"))
    ).orderBy("source")
    source_totals = source_totals.withColumn(
        "before", F.sum("total").over(carry_window) - col("total")
    )
    # Without a phase offset, all sources with only a few tokens would be scheduled in the same windows.
    phase = pmod(xxhash64("source"), lit(2**20)) / 2**20
    joined_df = join_summary(offsets_df, source_totals, ["source"]).withColumn(
        "phase", phase
    )

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["ids"], _TURN_CHUNK_BYTES)
        ):
            token_offset, size, total, preceding_total = (
                chunk[name].to_numpy() for name in ("first", "size", "total", "before")
            )
            doc_idx, start, length = _split_at_turns(
                token_offset, size, total * rate, preceding_total * rate
            )
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(doc_idx)
                        for name in ("id", "queue", "source")
                    },
                    "doc_tokens": size[doc_idx],
                    "start": start,
                    "size": length,
                    "ids": binary_array(
                        raw_bytes(chunk["ids"])[0].view(id_type), group_offsets(length)
                    ),
                    "due": (
                        token_offset[doc_idx]
                        + start
                        + (length - 1) / 2
                        + chunk["phase"].to_numpy()[doc_idx]
                    )
                    / total[doc_idx],
                }
            )

    schema = (
        f"id {df.schema['id'].dataType.simpleString()}, queue BIGINT, source ARRAY<STRING>, doc_tokens BIGINT, "
        "start BIGINT, size BIGINT, ids BINARY, due DOUBLE"
    )
    segments = staged(joined_df.mapInArrow(split_into_segments, schema))
    interleaved_df = _with_token_offsets(
        segments, "queue", floor(col("due") * num_buckets), ["due", "source"]
    )
    return interleaved_df.select(
        "id", "queue", "first", "size", "ids", "start", "doc_tokens"
    )


def _with_token_offsets(
    df: DataFrame, group_column: str, bucket: Column, order_columns: list[str]
) -> DataFrame:
    """Add `first`, each row's token offset within its group, ordering by `bucket` and then by `order_columns`."""
    bucketed_df = df.withColumn("stretch", bucket)
    bucket_sizes = bucketed_df.groupBy(group_column, "stretch").agg(
        F.sum("size").alias("size")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy(group_column).orderBy("stretch")
    ) - col("size")
    bucket_offsets = bucket_sizes.select(
        group_column, "stretch", preceding_tokens.alias("ahead")
    )

    cumulative_window = (
        Window.partitionBy(group_column, "stretch")
        .orderBy(*order_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = bucketed_df.withColumn(
        "within", F.sum("size").over(cumulative_window) - col("size")
    )
    token_offset = (col("ahead") + col("within")).alias("first")
    return offsets_df.join(bucket_offsets, [group_column, "stretch"]).select(
        *df.columns, token_offset
    )


def _split_at_turns(
    token_offset: np.ndarray,
    size: np.ndarray,
    quantum: np.ndarray,
    preceding_quanta: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Split documents at turn boundaries and return each segment's document index, start and length.

    A turn may also use the fractional credit left by preceding sources, whose quanta sum to `preceding_quanta`.
    """
    step = np.maximum(quantum, 1)
    first_turn = (token_offset / step).astype(np.int64) - 1
    num_turns = (size / step).astype(np.int64) + 4
    doc_idx = group_indices(num_turns)
    turn = concat_ranges(first_turn, num_turns)
    start, stop = (
        np.floor(t * step[doc_idx] + t * preceding_quanta[doc_idx] % 1).astype(np.int64)
        for t in (turn, turn + 1)
    )
    start, stop = np.maximum(start - token_offset[doc_idx], 0), np.minimum(
        stop - token_offset[doc_idx], size[doc_idx]
    )
    return tuple(values[stop > start] for values in (doc_idx, start, stop - start))
