import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from creaseline.llm.quality import ChainBatch, fit_quality_model, score_quality
from tests.llm.corpus import (
    collect_and_check_rows,
    create_documents_df,
    make_edge_case_rows,
    prose,
)

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(text.split()[:1] * 40),
)


def examples(seed, count):
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(15, 120)) for _ in range(count)]
    return [
        (
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, rng.choice(TEXT_CORRUPTIONS)(text), 0)
        )
        for doc_id, text in enumerate(texts)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def model(spark):
    training_rows = examples(1, 300)
    docs = create_documents_df(
        spark,
        [row[:2] for row in training_rows] + make_edge_case_rows(1000),
        clashing=True,
    )
    edge_case_labels = [
        (1000, 0),
        (1001, None),
        (1003, 1),
        (1004, 1),
        (None, 1),
        (5000, 0),
    ]
    return fit_quality_model(
        docs,
        labels(spark, [row[::2] for row in training_rows] + edge_case_labels),
        max_examples=280,
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    sizes = np.array([3, 1, 6, 2])
    unary_potentials = np.random.default_rng(0).normal(0, 2, 12)
    positive_probs, agreement_probs = [], []
    for log_odds in np.split(unary_potentials, np.cumsum(sizes)[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(log_odds))))
        same_label = np.diff(labellings) == 0
        weights = np.exp(labellings @ log_odds + coupling * same_label.sum(axis=1))
        positive_probs += list(weights @ labellings / weights.sum())
        agreement_probs += list(weights @ same_label / weights.sum())
    actual = ChainBatch(sizes).marginals(unary_potentials, coupling)
    assert actual[0] == pytest.approx(positive_probs) and actual[1] == pytest.approx(
        agreement_probs
    )


def test_potentials_include_adjacent_lines_only_within_same_document():
    contributions = np.array([[1, 10, 100], [2, 20, 200], [3, 30, 300]])
    assert ChainBatch(np.array([2, 1])).potentials(contributions).tolist() == [
        210,
        21,
        30,
    ]


def test_classifies_held_out_documents_accurately(model):
    _, texts, expected_labels = zip(*examples(2, 400))
    assert (
        np.mean((model.predict(pa.array(texts))["score"] >= 0.3) == expected_labels)
        > 0.98
    )


def test_mixed_text_score_matches_fraction_of_clean_characters(model):
    rng = random.Random(3)
    clean, corrupted = prose(rng, 400), prose(rng, 200).replace(" ", "### ")
    predictions = model.predict(pa.array([f"{clean}\n{corrupted}"]))
    (line_scores,) = predictions["line_scores"].to_pylist()
    assert min(line_scores[:18]) > 0.9 and max(line_scores[22:]) < 0.1
    assert predictions["score"][0] == pytest.approx(
        len(clean) / (len(clean) + len(corrupted)), abs=0.06
    )


def test_handles_edge_case_rows(spark, model):
    actual = collect_and_check_rows(
        score_quality(
            create_documents_df(spark, make_edge_case_rows(0), clashing=True), model
        )
    )
    assert len(actual) == len(make_edge_case_rows(0))
    for row in actual:
        assert len(row["line_scores"]) == (row["text"] or "").count("\n") + 1
        assert 0 <= row["score"] <= 1 if row["text"] else row["score"] == 0


def test_model_fitted_on_empty_input_predicts_uniform_probability(spark):
    empty_model = fit_quality_model(create_documents_df(spark, []), labels(spark, []))
    assert score_quality(create_documents_df(spark, []), empty_model).collect() == []
    assert empty_model.predict(pa.array(["one\ntwo"]))["score"] == pytest.approx([0.5])
