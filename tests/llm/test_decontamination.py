import random
import re
from collections import defaultdict

import pytest

from creaseline.llm.decontamination import SpacedSeeds, mark_contamination
from tests.llm.corpus import (
    collect_and_check_rows,
    create_documents_df,
    make_edge_case_rows,
    words,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def tokenize(text):
    return re.sub(r"[^\w\s]", "", (text or "").lower()).split()


def is_contaminated(doc_tokens, item_tokens):
    """Check for overlap by brute force, comparing every alignment of the document and the benchmark item."""
    item_positions = defaultdict(list)
    diagonals = defaultdict(list)
    for item_pos, word in enumerate(item_tokens):
        item_positions[word].append(item_pos)
    for doc_pos, word in enumerate(doc_tokens):
        for item_pos in item_positions.get(word, ()):
            diagonals[doc_pos - item_pos].append(doc_pos)
    min_matches = min(11, len(item_tokens))
    spans = (
        last - first
        for matches in diagonals.values()
        for first, last in zip(matches, matches[min_matches - 1 :])
    )
    return len(item_tokens) >= 8 and any(span < 13 for span in spans)


def test_overlaps_match_brute_force_reference(spark):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(words(rng, size)))
        for item_id, size in enumerate([5, 8, 10, 11, 12, 13, 14, 20, 40])
    ]
    rows = make_edge_case_rows(1000)
    for doc_id in range(400):
        passage = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :]
        for pos in rng.sample(range(len(passage)), rng.randint(0, len(passage) // 3)):
            passage[pos] = "changed"
        passage = [
            rng.choice([word, word.upper(), f"{word},", f"- {word}"])
            for word in passage
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    words(rng, rng.choice([0, 1, 30]))
                    + passage
                    + words(rng, rng.choice([0, 30]))
                ),
            )
        )
    rows += [(None, items[8][1]), (7, items[7][1]), (7, items[7][1])]
    items += [items[7], (20, None), (21, "")]

    actual = collect_and_check_rows(
        mark_contamination(
            create_documents_df(spark, rows, clashing=True),
            create_benchmark_df(spark, items),
        )
    )
    assert (
        len(actual) == len(rows)
        and 100 < sum(row["contaminated"] for row in actual) < 300
    )
    for row in actual:
        doc_tokens = tokenize(row["text"])
        expected = sorted(
            {
                item_id
                for item_id, item in items
                if is_contaminated(doc_tokens, tokenize(item))
            }
        )
        assert [overlap["item_id"] for overlap in row["overlaps"]] == expected
        assert row["contaminated"] == bool(expected)


def test_locates_overlap_at_end_of_long_document(spark):
    rng = random.Random(2)
    item_tokens = words(rng, 30, "south")
    passage = [
        word if pos % 7 != 6 else "changed" for pos, word in enumerate(item_tokens)
    ]
    docs_df = create_documents_df(spark, [(1, " ".join(words(rng, 100_000) + passage))])
    (row,) = mark_contamination(
        docs_df, create_benchmark_df(spark, [(None, " ".join(item_tokens))])
    ).collect()
    assert row.overlaps == [(None, 100_000, 100_029)]


def test_handles_empty_inputs(spark):
    text = " ".join(words(random.Random(3), 20))
    assert (
        mark_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, text)])
        ).collect()
        == []
    )
    result_df = mark_contamination(
        create_documents_df(spark, [(1, text)]), create_benchmark_df(spark, [])
    )
    assert result_df.select("contaminated", "overlaps").collect() == [(False, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("11111111",))
