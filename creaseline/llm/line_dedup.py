"""Line-level deduplication using an exact set-similarity join (PPJoin; Xiao et al., 2008).

Each line is represented as a set of words, sorted by ascending frequency. Two similar lines must share a word in their
prefixes (prefix filter), have similar sizes (length filter), and have enough words remaining after the first shared one
(positional filter). A bitmap filter further bounds the difference between the sets (Sandes et al., 2020). Only pairs
that pass every filter are verified against their actual words. All steps use built-in Spark functions.

One earlier match is enough to remove a line, which avoids generating all pairs in large clusters of similar lines:

1. Deduplicate lines with identical word sets using an aggregation.
2. Find the few lines that pass the filters against any other line, using a semi join that stops at the first match.
3. Verify these candidates against the earliest line for each of their prefix words, which resolves the large clusters.
4. Verify the remaining unmatched lines against all their earlier candidates.
"""

from __future__ import annotations

from contextlib import ExitStack
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    log2,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from creaseline.llm.frames import join_results, document_key, staged, unique_column_name
from creaseline.sources.scratch import cached

# A token is a word's frequency level followed by 56 bits of its hash, so that tokens sort by ascending frequency.
_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 3
# Tokens at or above this level are hot keys that would skew the semi join.
_HOT_TOKEN_LEVEL = 64
_MIN_CROWD = 1024
# Sets of at least this size would saturate a 64-bit bitmap, so they use 128 bits.
_LARGE_SET = 72
# Pack 16 bucket counters into each row so that the aggregation's hash map fits in the CPU cache.
_ROW_BITS = 4
# Maximum ratio between set sizes in the same size class.
_SIZE_CLASS_WIDTH = 1.5


def remove_duplicate_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    drop_emptied: bool = False,
    rarity_bits: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least `threshold` with any earlier line's.

    Returns all rows with the deduplicated text, and adds `n_lines` and `n_removed`. Lines are split on line feeds and
    ordered by id, then by position in the text; an earlier line counts as a match even if it is also removed. Words are
    split on spaces, tabs and carriage returns, and compared exactly. Word frequencies are counted over the whole corpus
    in `2 ** rarity_bits` hash buckets; the bucket count affects performance but never the result.

    Blank lines are kept. A null text stays null and has no lines. A text that loses all its lines becomes empty, or its
    row is dropped if `drop_emptied` is set. Null ids sort first, and texts that share an id are ordered by hash. Rows
    with the same id and text are treated as one document and get the same result. Empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if rarity_bits < 8:
        raise ValueError("rarity_bits must be at least 8")
    min_sim = Fraction(threshold).limit_denominator(10_000)
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), col(text_column).alias("text"))
    lines = texts.select("key", posexplode(split("text", "\n")).alias("number", "line"))

    distinct_sets = _deduplicate_word_sets(lines, rarity_bits, min_sim)
    candidates = staged(_prefilter_sets(distinct_sets, min_sim))
    candidate_lines = staged(_fetch_candidate_lines(candidates, texts))

    initial_matches = staged(
        _verify_pairs(
            staged(_pairs_with_earliest_document(candidates, min_sim)),
            candidate_lines,
            min_sim,
        )
    )
    unmatched = candidates.join(initial_matches, "place", "left_anti")
    remaining_pairs = staged(
        _find_candidate_pairs(
            _build_postings(unmatched), _build_postings(candidates), min_sim
        )
    )
    matches = initial_matches.union(
        staged(_verify_pairs(remaining_pairs, candidate_lines, min_sim))
    )

    positions = distinct_sets.selectExpr("place.*", "true AS first").union(
        matches.selectExpr("place.*", "false")
    )
    first_seen, duplicates = (
        collect_list(when(cond, col("number")))
        for cond in (col("first"), ~col("first"))
    )
    # A document's lines are scattered across partitions, so map-side aggregation would barely reduce the shuffle.
    by_document = positions.repartition("key").groupBy("key")
    retained = staged(
        by_document.agg(
            sort_array(array_except(first_seen, duplicates)).alias("numbers")
        )
    )

    tmp_col = unique_column_name(docs, "shortened")
    result = join_results(
        docs,
        key,
        retained,
        lambda row: {tmp_col: _select_lines(col(text_column), row["numbers"])},
    )
    fields = {text_column: "text", "n_lines": "n_lines", "n_removed": "n_removed"}
    result = result.withColumns(
        {column: col(tmp_col)[field] for column, field in fields.items()}
    ).drop(tmp_col)
    return (
        result.filter(col("n_removed") < greatest("n_lines", lit(1)))
        if drop_emptied
        else result
    )


def _select_lines(text: Column, line_numbers: Column) -> Column:
    """Keep only the given lines, returning a struct of `text`, `n_lines` and `n_removed`.

    `n_lines` is the original line count. The text is split only once.
    """
    line_numbers = coalesce(line_numbers, array())

    def build_result(lines: Column) -> Column:
        n_lines = coalesce(array_size(lines), lit(0)).cast("long")
        n_removed = n_lines - F.size(line_numbers)
        filtered_text = array_join(
            transform(line_numbers, lambda number: lines[number]), "\n"
        )
        output_text = when(n_removed == 0, text).otherwise(filtered_text)
        return struct(
            output_text.alias("text"),
            n_lines.alias("n_lines"),
            n_removed.alias("n_removed"),
        )

    return transform(array(split(text, "\n")), build_result)[0]


def _split_words(line: Column) -> Column:
    """Split a line into words, with empty strings between adjacent separators.

    Normalizing to a single separator avoids a regex.
    """
    return split(replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" ")), " ")


def _deduplicate_word_sets(lines: DataFrame, bits: int, min_sim: Fraction) -> DataFrame:
    """Return each distinct word set's hash (`set_id`), `size`, bitmaps, `prefix` and first occurrence (`place`).

    Lines are tokenized and hashed once, then reused for both counting and ranking words. The cached hashes take eight
    bytes per word on executor disks and are unpersisted before the signatures are shuffled.
    """
    with ExitStack() as cache_stack:
        with cached(_word_sets(lines), StorageLevel.DISK_ONLY) as sets:
            signatures = _compute_signatures(
                sets, _level_masks(sets, bits), bits, min_sim
            )
            cache_stack.enter_context(
                cached(signatures, StorageLevel.DISK_ONLY)
            ).count()
        by_set = signatures.groupBy("set_id", "size", "bitmap")
        invariant_aggs = (first(name).alias(name) for name in ("upper_half", "prefix"))
        return staged(by_set.agg(F.min("place").alias("place"), *invariant_aggs))


def _word_sets(lines: DataFrame) -> DataFrame:
    """Return each line's position (`place`) and the `hashes` of its distinct words."""
    hashes = transform(_split_words(col("line")), lambda word: xxhash64(word))
    distinct_hashes = array_except(hashes, array(xxhash64(lit(""))))
    return lines.select(
        struct("key", "number").alias("place"), distinct_hashes.alias("hashes")
    )


def _level_masks(sets: DataFrame, bits: int) -> Column:
    """Build a scalar subquery with one mask byte per hash bucket.

    A word's bucket is the top `bits` bits of its hash. XORing the mask with the top byte of the hash gives the bucket's
    frequency level, which grows logarithmically with the bucket's count.
    """
    words = sets.select(explode("hashes").alias("word"))
    bucket = shiftrightunsigned("word", 64 - bits).cast("int")
    slots = range(2**_ROW_BITS)
    indices = words.select(
        shiftright(bucket, _ROW_BITS).alias("id"),
        bucket.bitwiseAND(slots[-1]).alias("slot"),
    )
    counters = (expr(f"sum(shiftright({1 << slot}L, slot) & 1)") for slot in slots)
    counts = staged(indices.groupBy("id").agg(array(*counters).alias("counts")))
    total_words = (
        counts.select(explode("counts").alias("count")).agg(F.sum("count")).first()[0]
        or 0
    )
    hot_threshold = max(_MIN_CROWD, 8 * total_words >> bits)

    def compute_mask(count: Column, slot: Column) -> Column:
        level = (
            floor(_LEVELS_PER_DOUBLING * log2(count / hot_threshold)) + _HOT_TOKEN_LEVEL
        )
        signed_top_byte = shiftright(
            shiftleft(col("id") * len(slots) + slot, 64 - bits), _LEVEL_SHIFT
        )
        return (
            least(greatest(level, lit(0)), lit(127))
            .bitwiseXOR(signed_top_byte)
            .cast("byte")
        )

    dense = sets.sparkSession.range(2 ** (bits - _ROW_BITS)).join(counts, "id", "left")
    masks = transform(
        coalesce("counts", array_repeat(lit(0), len(slots))), compute_mask
    )
    return dense.agg(
        flatten(sort_array(collect_list(struct("id", masks.alias("masks"))))["masks"])
    ).scalar()


def _compute_signatures(
    sets: DataFrame, masks: Column, bits: int, min_sim: Fraction
) -> DataFrame:
    """Return each line's `place` with the hash (`set_id`), `size`, bitmaps and `prefix` of its word set."""

    def to_token(word_hash: Column) -> Column:
        # Non-nullable elements let Spark sort the array as primitives.
        mask = coalesce(
            col("masks")[shiftrightunsigned(word_hash, 64 - bits)].cast("long"), lit(0)
        )
        return shiftleft(mask, _LEVEL_SHIFT).bitwiseXOR(word_hash)

    size = F.size("tokens")
    tokens = sort_array(transform("hashes", to_token))
    ranked = sets.withColumn("masks", masks).select("place", tokens.alias("tokens"))
    return ranked.select(
        "place",
        when(size > 0, xxhash64("tokens")).otherwise(xxhash64("place")).alias("set_id"),
        size.alias("size"),
        _bitmap(first_bit=0).alias("bitmap"),
        when(size >= _LARGE_SET, _bitmap(first_bit=64)).alias("upper_half"),
        F.slice("tokens", 1, _prefix_length(size, min_sim)).alias("prefix"),
    )


def _bitmap(first_bit: int) -> Column:
    """Build a bitmap where each token flips one of 128 bits, XOR-folding those from `first_bit` onward into 64."""
    bit_masks = ", ".join(
        f"shiftleft({int(bit >= first_bit)}L, {bit % 64})" for bit in range(128)
    )
    return expr(
        f"aggregate(tokens, 0L, (bitmap, token) -> bitmap ^ array({bit_masks})[token & 127L])"
    )


def _prefix_length(size: Column, min_sim: Fraction) -> Column:
    return (
        size.cast("long")
        * (min_sim.denominator - min_sim.numerator)
        / min_sim.denominator
    ).cast("int") + 1


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, min_sim: Fraction
) -> Column:
    """Check whether two sets with this overlap meet the Jaccard threshold, using exact integer arithmetic."""
    return (
        overlap.cast("long") * (min_sim.numerator + min_sim.denominator)
        >= size_sum.cast("long") * min_sim.numerator
    )


def _build_postings(sets: DataFrame, *carried: str) -> DataFrame:
    """Return one row per prefix token, with its document `id` and the token count from it to the end of its set."""
    signatures = sets.select(
        "place.key.id", "set_id", "size", "bitmap", "upper_half", "prefix", *carried
    )
    exploded = signatures.select("*", posexplode("prefix").alias("position", "token"))
    return exploded.withColumn("rest", col("size") - col("position")).drop(
        "prefix", "position"
    )


def _postings_by_size_class(sets: DataFrame, min_sim: Fraction) -> DataFrame:
    """Build postings with a `size_class` join key, so that sets of very different sizes are never compared.

    A pair is joined in the larger set's class. A posting is replicated to a higher class only if it passes the
    positional filter against that class's minimum size.
    """
    min_class, max_class = (
        floor(log(_SIZE_CLASS_WIDTH, size))
        for size in (col("size"), col("size") / float(min_sim) + 1)
    )
    exploded = sets.withColumn("size_class", explode(sequence(min_class, max_class)))
    min_size = when(
        col("size_class") > min_class, floor(F.pow(_SIZE_CLASS_WIDTH, "size_class"))
    ).otherwise(0)
    postings = _build_postings(
        exploded.withColumn("least_sizes", col("size") + min_size),
        "size_class",
        "least_sizes",
    )
    return postings.filter(
        _meets_jaccard_threshold(col("rest"), col("least_sizes"), min_sim)
    )


def _candidate_join_condition(min_sim: Fraction) -> Column:
    """Build the join condition for postings `a` and `b`. Similar sets satisfy it at their first shared token."""
    size_sum = col("a.size") + col("b.size")
    folded_xor, upper_xor = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))
        for name in ("bitmap", "upper_half")
    )
    hamming = coalesce(
        bit_count(upper_xor) + bit_count(folded_xor.bitwiseXOR(upper_xor)),
        bit_count(folded_xor),
    )
    prefix_filter = col("a.token") == col("b.token")
    slack = min_sim.denominator - min_sim.numerator
    # A looser form of the bitmap filter that rejects most pairs in a few instructions.
    bitmap_prefilter = (
        bit_count(folded_xor) * min_sim.numerator <= col("a.size").cast("long") * slack
    )
    bitmap_filter = _meets_jaccard_threshold(
        shiftright(size_sum - hamming, 1), size_sum, min_sim
    )
    length_filter = _meets_jaccard_threshold(
        least("a.size", "b.size"), size_sum, min_sim
    )
    positional_filter = _meets_jaccard_threshold(
        least("a.rest", "b.rest"), size_sum, min_sim
    )
    not_self_pair = col("a.set_id") != col("b.set_id")
    return (
        prefix_filter
        & bitmap_prefilter
        & length_filter
        & positional_filter
        & bitmap_filter
        & not_self_pair
    )


def _prefilter_sets(distinct_sets: DataFrame, min_sim: Fraction) -> DataFrame:
    """Return the sets that may be similar to another set. Sets with a hot prefix token pass without a pair check."""
    # The most similar distinct set possible is a superset with one extra word.
    sets = distinct_sets.filter(
        _meets_jaccard_threshold(col("size"), 2 * col("size") + 1, min_sim)
    )
    min_hot_token = _HOT_TOKEN_LEVEL << _LEVEL_SHIFT
    rare_postings = _postings_by_size_class(sets, min_sim).filter(
        col("token") < min_hot_token
    )
    postings = rare_postings.withColumn("token", F.hash("token", "size_class"))
    matched = postings.alias("a").join(
        postings.alias("b").hint("merge"),
        _candidate_join_condition(min_sim),
        "left_semi",
    )
    hot_sets = sets.filter(element_at("prefix", -1) >= min_hot_token)
    return sets.join(
        staged(matched.select("set_id").union(hot_sets.select("set_id")).distinct()),
        "set_id",
        "left_semi",
    )


def _fetch_candidate_lines(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the first `line` of each candidate set, with its `place`, `set_id` and `size`."""
    line_refs = candidates.groupBy("place.key").agg(
        collect_list(struct("place", "set_id", "size")).alias("wanted")
    )
    doc_lines = (
        texts.join(line_refs, "key")
        .dropDuplicates(["key"])
        .select("wanted", split("text", "\n").alias("lines"))
    )
    with_lines = transform(
        "wanted",
        lambda ref: ref.withField("line", col("lines")[ref["place"]["number"]]),
    )
    return doc_lines.select(inline(with_lines))


def _pairs_with_earliest_document(
    candidates: DataFrame, min_sim: Fraction
) -> DataFrame:
    """Pair each set with a set from the earliest document for each of its prefix tokens, if they pass the filters."""
    postings = _build_postings(candidates)
    earliest = F.min(struct(*postings.drop("token").columns))
    per_token = postings.groupBy("token").agg(
        earliest.alias("leader"), F.count("*").alias("sets")
    )
    # Rebalancing puts the earliest postings in a separate stage, so Spark can split a hot token's skewed partition.
    return _find_candidate_pairs(
        postings,
        per_token.filter(col("sets") > 1).select("token", "leader.*").hint("rebalance"),
        min_sim,
    )


def _find_candidate_pairs(
    later: DataFrame, earlier: DataFrame, min_sim: Fraction
) -> DataFrame:
    """Return pairs that pass the filters and are in document order. Verification checks order within a document."""
    in_order = isnull("b.id") | (col("b.id") <= col("a.id"))
    pairs = later.alias("a").join(
        earlier.alias("b"), _candidate_join_condition(min_sim) & in_order
    )
    return pairs.select(
        col("a.set_id").alias("later"), col("b.set_id").alias("earlier")
    ).distinct()


def _verify_pairs(pairs: DataFrame, lines: DataFrame, min_sim: Fraction) -> DataFrame:
    """Return the distinct positions of the later sets in pairs whose Jaccard similarity meets the threshold."""
    with_earlier = pairs.join(lines.alias("b"), col("earlier") == col("b.set_id"))
    line_pairs = with_earlier.join(
        lines.alias("a"), col("later") == col("a.set_id")
    ).filter("b.place < a.place")
    shared_words = array_remove(
        array_intersect(_split_words(col("a.line")), _split_words(col("b.line"))), ""
    )
    is_similar = _meets_jaccard_threshold(
        F.size(shared_words), col("a.size") + col("b.size"), min_sim
    )
    return (
        line_pairs.groupBy("a.place")
        .agg(bool_or(is_similar).alias("similar"))
        .filter("similar")
        .select("place")
    )
