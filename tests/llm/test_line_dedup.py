import random
from collections import Counter

import pytest

from creaseline.llm import line_dedup
from creaseline.llm.line_dedup import remove_duplicate_lines
from tests.llm.corpus import (
    collect_and_check_rows,
    create_documents_df,
    make_edge_case_rows,
    words,
)


def brute_force_dedup(rows, threshold):
    seen_sets, result = [], {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            word_set = set(line.split())
            if not word_set or all(
                len(word_set & seen) / len(word_set | seen) < threshold
                for seen in seen_sets
            ):
                retained_lines.append(line)
            seen_sets.append(word_set)
        result[doc_id] = "\n".join(retained_lines)
    return result


def generate_near_duplicate_lines(rng, count):
    """Generate lines, mostly by lightly editing earlier ones, so many pairs are near the similarity threshold."""
    lines = [words(rng, 12)]
    while len(lines) < count:
        line = (
            list(rng.choice(lines))
            if rng.random() < 0.8
            else words(rng, rng.choice([0, 1, 3, 4, 9, 25, 200]))
        )
        for _ in range(rng.randint(0, 1 + len(line) // 5)):
            position = rng.randint(0, len(line))
            line[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(0, 1)
            )
        lines.append(line)
    return [
        rng.choice([" ", "  ", "\t"]).join(line) for line in rng.sample(lines, count)
    ]


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(0.8, 1024), (0.6, 8)], ids=["rare words", "crowded words"]
)
def test_matches_brute_force_deduplication(spark, monkeypatch, threshold, crowd):
    monkeypatch.setattr(line_dedup, "_MIN_CROWD", crowd)
    lines = generate_near_duplicate_lines(random.Random(crowd), 1500)
    rows = [(-i, "\n".join(lines[5 * i : 5 * i + 5])) for i in range(300)]
    actual = remove_duplicate_lines(
        create_documents_df(spark, rows), threshold=threshold, rarity_bits=16
    ).collect()
    assert {row.doc_id: row.text for row in actual} == brute_force_dedup(
        rows, threshold
    )
    assert 500 < sum(row.n_removed for row in actual) < 1400 and {
        row.n_lines for row in actual
    } == {5}


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    edge_rows = make_edge_case_rows(100)
    long_line = edge_rows[3][1].split("\n")[1]
    expected_by_row = {
        (1, "a b c d\n\nd c b a a\na b c d e\r"): "a b c d\n",
        (2, "a b c d e f\na b c\nA B C D"): "a b c\nA B C D",
        (3, "c b a"): "",
        (4, edge_rows[7][1]): "",
        (200, f"{long_line} more\nlast"): "last",
    }
    actual = collect_and_check_rows(
        remove_duplicate_lines(
            create_documents_df(spark, [*edge_rows, *expected_by_row], clashing=True),
            rarity_bits=16,
        )
    )
    expected = [row[:2] for row in edge_rows] + [
        (doc_id, text) for (doc_id, _), text in expected_by_row.items()
    ]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    counts = {row["doc_id"]: (row["n_lines"], row["n_removed"]) for row in actual}
    assert [counts[doc_id] for doc_id in (1, 3, 100, 101)] == [
        (4, 2),
        (1, 1),
        (0, 0),
        (1, 0),
    ]


def test_handles_empty_input(spark):
    assert (
        remove_duplicate_lines(create_documents_df(spark, []), rarity_bits=8).collect()
        == []
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_detects_duplicates_at_maximum_length_difference(spark, threshold):
    rows = []
    for size in range(1, 90):
        longest = [f"w{size}_{position}" for position in range(int(size / threshold))]
        pair = [" ".join(longest[:size]), " ".join(longest)]
        rows.append((size, "\n".join(pair if size % 2 else reversed(pair))))
    actual = remove_duplicate_lines(
        create_documents_df(spark, rows), threshold=threshold
    ).collect()
    assert {row.doc_id: row.text for row in actual} == brute_force_dedup(
        rows, threshold
    )
    assert {row.n_removed for row in actual} == {1}


def test_plan_splits_text_once_for_line_removal_and_counts(spark):
    result_df = remove_duplicate_lines(
        create_documents_df(spark, [(1, "a b\nc"), (2, "b a\nd")]), rarity_bits=8
    )
    actual = result_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sorted(actual) == [(1, "a b\nc", 2, 0), (2, "d", 2, 1)]
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )


def test_counts_and_ranks_words_in_one_scan_without_leaking_persisted_rdds(spark):
    sc = spark.sparkContext
    rows = [(1, "a b c d e\nx"), (2, "a b c d e f\ny")]
    reads = sc.accumulator(0)
    persisted_before = set(sc._jsc.getPersistentRDDs())

    def record_read(row):
        reads.add(1)
        return row

    docs = spark.createDataFrame(
        sc.parallelize(rows, 1).map(record_read), "doc_id BIGINT, text STRING"
    )
    result_df = remove_duplicate_lines(docs, rarity_bits=8)
    # The second scan fetches the candidate lines for verification.
    assert reads.value == 2 * len(rows)
    assert set(sc._jsc.getPersistentRDDs()) <= persisted_before
    assert sorted(result_df.select("doc_id", "text").collect()) == [rows[0], (2, "y")]
