import random
import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creaseline.llm import near_dedup
from creaseline.llm.alignment import banded_distance, within_edit_distance
from creaseline.llm.components import connected_components
from creaseline.llm.frames import staged
from creaseline.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    mark_near_duplicates,
)
from creaseline.llm.rarity import explode_prefix_words
from tests.llm.corpus import (
    collect_and_check_rows,
    create_documents_df,
    make_edge_case_rows,
    words,
)


def edit_distance(source, target):
    offsets = row = np.arange(len(target) + 1)
    for element in source:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (target != element))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def apply_random_edits(rng, sequence, num_edits, sample_element):
    sequence = list(sequence)
    for _ in range(num_edits):
        position, (removed, added) = rng.randint(0, len(sequence)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        sequence[position : position + removed] = [sample_element()] * added
    return sequence


@pytest.mark.parametrize("seed", range(40))
def test_banded_distance_matches_full_edit_distance(seed):
    rng = random.Random(seed)
    alphabet_size = rng.choice([2, 50])
    source = [
        rng.randrange(alphabet_size)
        for _ in range(rng.choice([0, 1, 7, 128, 300, 700]))
    ]
    target = apply_random_edits(
        rng,
        np.roll(source, rng.choice([0, 0, 60])),
        rng.choice([0, 2, 90]),
        lambda: rng.randrange(alphabet_size),
    )
    source = np.array(source)
    target = np.array(target)
    distance = edit_distance(source, target)
    assert banded_distance(source, target, distance) == distance
    assert banded_distance(source, target, abs(len(source) - len(target))) >= distance
    assert within_edit_distance(source, target, distance) and not within_edit_distance(
        source, target, distance - 1
    )


def test_sketches_are_sensitive_to_word_order_and_repetition():
    def compute_similarity(left, right):
        features = OrderMinHash(shingle_words=1, count=400).describe(
            pa.array([" ".join(left), " ".join(right)])
        )
        return np.equal(*features["sketches"].to_pylist()).mean()

    text = [f"word{i}" for i in range(200)]
    assert compute_similarity(text, [word.upper() for word in text]) == 1
    assert compute_similarity(text, text[::-1]) == 0
    assert compute_similarity(text, text[:160]) == pytest.approx(0.8**3, abs=0.08)
    assert compute_similarity(text, text * 2) == pytest.approx(0.5**3, abs=0.06)


def test_connected_components_match_union_find(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1040), 40)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(120)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    actual = connected_components(
        spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_recovers_known_clusters_among_texts_with_shared_passage(spark):
    rng = random.Random(2)

    def make_variant(text, num_edits):
        return apply_random_edits(
            rng, text, num_edits, lambda: words(rng, 1, "east")[0]
        )

    base_text = words(rng, 150)
    passage = words(rng, 70)
    chain = [words(rng, 200)]
    for _ in range(15):
        chain.append(chain[-1][8:] + words(rng, 8))
    overlapping_texts = [passage + words(rng, 40) for _ in range(150)]
    halves = words(rng, 100), words(rng, 100)
    groups = [
        [make_variant(base_text, rng.randint(0, 2)) for _ in range(200)],
        chain,
        *([text, make_variant(text, 1)] for text in overlapping_texts[:40]),
        *([text] for text in overlapping_texts[40:]),
        [halves[0] + halves[1]],
        [halves[1] + halves[0]],
        [["one", "two"], ["One", "two"]],
        [["two", "one"]],
    ]
    texts = [
        (group, " ".join(text))
        for group, members in enumerate(groups)
        for text in members
    ]
    rng.shuffle(texts)
    members = defaultdict(list)
    for doc_id, (group, _) in enumerate(texts):
        members[group].append(doc_id)

    result_df = mark_near_duplicates(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(texts)]
        )
    )
    expected = [
        (doc_id, ids[0], len(ids), doc_id != ids[0])
        for ids in members.values()
        for doc_id in ids
    ]
    assert sorted(
        result_df.select("doc_id", "class_id", "class_size", "is_duplicate").collect()
    ) == sorted(expected)


def test_clusters_match_brute_force_on_large_corpus_with_shared_passage(spark):
    # Synthetic texts of numbered words. The 220-word texts are near duplicates due to the shared passage alone.
    rng = random.Random(3)
    suffix_lengths = (
        [20] * 4 + [35, 45, 50, 51] + [rng.randint(60, 150) for _ in range(2000)]
    )
    texts = [
        np.array([*range(200), *rng.sample(range(200, 20_000), count)])
        for count in suffix_lengths
    ]
    term_matrix = np.zeros((len(texts), 20_000), np.float32)
    for row, text in zip(term_matrix, texts):
        row[text] = 1
    max_lengths = np.maximum.outer(term_matrix.sum(axis=1), term_matrix.sum(axis=1))
    expected = np.arange(len(texts))
    for a, b in np.argwhere(
        np.triu(max_lengths - term_matrix @ term_matrix.T <= max_lengths // 5, 1)
    ):
        if edit_distance(texts[a], texts[b]) <= max_lengths[a, b] // 5:
            expected[np.isin(expected, expected[[a, b]])] = expected[[a, b]].min()

    rows = [
        (doc_id, " ".join(f"word{word_id}" for word_id in text))
        for doc_id, text in enumerate(texts)
    ]
    actual = (
        mark_near_duplicates(create_documents_df(spark, rows))
        .select("doc_id", "class_id")
        .collect()
    )
    assert np.count_nonzero(expected == 0) >= 7
    assert sorted(actual) == list(enumerate(expected.tolist()))


def test_words_confined_to_one_cluster_produce_no_rows(spark, monkeypatch):
    # Synthetic texts of numbered words: 500 near duplicates in one cluster and two similar texts in singleton clusters.
    cluster_text, pair_text = (
        " ".join(f"{name}{i}" for i in range(100)) for name in ("crowd", "pair")
    )
    rows = [(text_id, 0, 101, f"{cluster_text} own{text_id}") for text_id in range(500)]
    rows += [
        (text_id, text_id, 101, f"{pair_text} own{text_id}") for text_id in (500, 501)
    ]
    texts_df = spark.createDataFrame(
        rows, "text_id BIGINT, class BIGINT, words BIGINT, text STRING"
    )
    staged_dfs = []
    monkeypatch.setattr(
        near_dedup, "staged", lambda df: staged_dfs.append(staged(df)) or staged_dfs[-1]
    )
    assert near_dedup._pairs_by_rare_words(texts_df, 0.8).collect() == [(501, 500)]
    assert {
        staged_df.count() for staged_df in staged_dfs if "word" in staged_df.columns
    } == {2 * 20}


def test_rare_word_join_emits_each_pair_once(spark, monkeypatch):
    # Synthetic texts of numbered words, all similar, each in a singleton cluster.
    passage = " ".join(f"word{i}" for i in range(100))
    rows = [(text_id, text_id, 101, f"{passage} own{text_id}") for text_id in range(12)]
    texts_df = spark.createDataFrame(
        rows, "text_id BIGINT, class BIGINT, words BIGINT, text STRING"
    )
    monkeypatch.setattr(
        near_dedup,
        "_distinct_pairs",
        lambda joined: joined.select("a.text_id", "b.text_id"),
    )
    actual = near_dedup._pairs_by_rare_words(texts_df, 0.8).collect()
    assert sorted(tuple(sorted(pair)) for pair in actual) == list(
        combinations(range(12), 2)
    )


def test_dense_candidate_texts_are_not_shuffled_once_per_pair(spark, monkeypatch):
    # Synthetic texts: a shared passage, then a permutation of the same 80 words. Only ten have a near duplicate.
    rng = random.Random(4)
    texts = [[*range(200), *rng.sample(range(200, 280), 80)] for _ in range(200)]
    texts += [text[:-1] for text in texts[:10]]
    rows = [
        (doc_id, " ".join(f"word{word_id}" for word_id in text))
        for doc_id, text in enumerate(texts)
    ]
    original_aligned = near_dedup._aligned
    captured_dfs = []
    monkeypatch.setattr(
        near_dedup,
        "_aligned",
        lambda pairs, threshold: captured_dfs.append(pairs)
        or original_aligned(pairs, threshold),
    )
    actual = (
        mark_near_duplicates(create_documents_df(spark, rows))
        .select("doc_id", "class_id")
        .collect()
    )
    assert sorted(actual) == [(doc_id, doc_id % 200) for doc_id in range(210)]
    assert sum(pairs.count() for pairs in captured_dfs) < 25 * len(texts)


def test_tiles_store_each_text_once_and_preserve_connectivity(spark):
    # Synthetic texts of numbered words in three groups of near duplicates. Every pair is a candidate.
    texts = [
        " ".join([*(f"word{text_id % 3}_{i}" for i in range(60)), f"own{text_id}"])
        for text_id in range(150)
    ]
    sketches = OrderMinHash().describe(pa.array(texts))["sketches"]
    columns = {
        "text_id": range(150),
        "class": range(150),
        "words": [61] * 150,
        "sketches": sketches,
        "text": texts,
    }
    features_df = spark.createDataFrame(pa.table(columns))
    candidate_pairs = list(combinations(range(150), 2))
    pairs_df = spark.createDataFrame(
        pa.table(dict(zip(["a_text_id", "b_text_id"], zip(*candidate_pairs))))
    )

    tiles = near_dedup._partition_into_tiles(pairs_df, features_df).collect()
    assert (
        sorted((row.text_id, partner) for row in tiles for partner in row.partners)
        == candidate_pairs
    )
    assert (
        len({row.tile for row in tiles}) > 1 and len(tiles) < len(candidate_pairs) / 10
    )
    edges_df = staged(
        near_dedup._verify_pairs_by_tile(pairs_df, features_df, OrderMinHash(), 0.8)
    )
    assert edges_df.count() < len(tiles)
    assert sorted(connected_components(edges_df).collect()) == [
        (text_id, text_id % 3) for text_id in range(3, 150)
    ]


@pytest.mark.parametrize("slots", [64, 2**16])
def test_similar_sets_share_prefix_word_regardless_of_slot_count(spark, slots):
    rng = random.Random(slots)
    pools = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)]
        for size in (1, 5, 10, 40) * 5
    ]
    sets = [
        rng.sample(pool, rng.randint(len(pool) * 3 // 4, len(pool)))
        for pool in pools
        for _ in range(6)
    ]
    rows = [
        (set_id, set_id // 2 - 30, word_hashes)
        for set_id, word_hashes in enumerate(sets)
    ]
    prefixes = defaultdict(dict)
    for row in explode_prefix_words(
        spark.createDataFrame(rows, "id INT, class BIGINT, set ARRAY<LONG>"), 0.8, slots
    ).collect():
        prefixes[row.id][row.word] = row.left
    for (a, a_cluster, a_words), (b, b_cluster, b_words) in combinations(rows, 2):
        overlap = len({*a_words} & {*b_words})
        if a_cluster != b_cluster and 5 * overlap >= 4 * max(
            len(a_words), len(b_words), 1
        ):
            assert any(
                min(remaining, prefixes[b].get(word, 0)) >= overlap
                for word, remaining in prefixes[a].items()
            )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rows = make_edge_case_rows(10)
    long_text = rows[3][1].split()
    rows.append((99, " ".join(long_text[:20_000] + long_text[23_000:])))
    actual = collect_and_check_rows(
        drop_near_duplicates(create_documents_df(spark, rows, clashing=True))
    )
    assert sorted(map(repr, (tuple(row.values())[:4] for row in actual))) == sorted(
        map(repr, [rows[3], *rows[5:9]])
    )


def test_handles_empty_input(spark):
    assert (
        mark_near_duplicates(create_documents_df(spark, [], clashing=True)).collect()
        == []
    )


def test_word_ranking_uses_bounded_driver_memory_per_slot(spark):
    slots = 2**20
    rows = [(1, 1, [5, 6]), (2, 2, [5, 6]), (3, 3, [6])]
    sets_df = spark.createDataFrame(rows, "id INT, class BIGINT, set ARRAY<LONG>")
    tracemalloc.start()
    try:
        prefixes_df = explode_prefix_words(sets_df, 0.8, slots)
        current, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak - current < 12 * slots
    assert sorted(prefixes_df.select("id", "word").collect()) == [(1, 5), (2, 5)]


def test_large_batch_is_sketched_in_chunks(spark):
    class SizeCheckingMinHash(OrderMinHash):
        def describe(self, texts):
            assert texts.nbytes < 2 * 2**20
            return super().describe(texts)

    docs = spark.range(100, numPartitions=1).selectExpr(
        "id doc_id", "repeat(' the', 10000) text"
    )
    result_df = mark_near_duplicates(docs, sketching=SizeCheckingMinHash())
    assert result_df.select("class_id", "class_size").collect() == [(0, 100)] * 100
