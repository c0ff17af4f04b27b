import random
import string
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from creaseline.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_and_check_rows,
    create_documents_df,
    make_edge_case_rows,
    prose,
    words,
)


def make_labelled_texts(seed, count, length):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (doc_id, prose(rng, length, language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    return create_documents_df(
        spark, make_labelled_texts(1, 400, 60) + make_edge_case_rows(1000)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_identifier(training, max_examples=150, steps=300)


def test_held_out_predictions_are_accurate_and_calibrated(model):
    _, texts, languages = zip(*make_labelled_texts(2, 500, 4))
    predictions = model.predict(pa.array(texts))
    accuracy = np.mean(predictions["lang_pred"] == languages)
    assert accuracy > 0.98
    assert predictions["score"].mean() == pytest.approx(accuracy, abs=0.02)
    assert predictions["rejected"].mean() < 0.02


def test_label_noise_lowers_scores_without_rejecting_clean_text(spark):
    rows = make_labelled_texts(4, 600, 60)
    mislabelled = [
        (doc_id, text, "east" if doc_id % 40 == 0 else language)
        for doc_id, text, language in rows
    ]
    model = fit_language_identifier(create_documents_df(spark, mislabelled), steps=300)
    _, texts, languages = zip(*make_labelled_texts(5, 200, 300))
    predictions = model.predict(pa.array(texts))
    assert np.median(predictions["score"]) < 0.99
    assert (predictions["lang_pred"] == languages).all() and not predictions[
        "rejected"
    ].any()


def test_mixed_language_text_is_rejected_only_near_even_split(model):
    south, east = (
        words(random.Random(6), 200, language) for language in ("south", "east")
    )
    texts = pa.array(" ".join(south[:split] + east[split:]) for split in range(201))
    (rejected,) = np.nonzero(replace(model, min_score=0.9).predict(texts)["rejected"])
    assert 60 < rejected.min() <= rejected.max() < 140


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    text = prose(rng, 2000, "south") + "\n" + prose(rng, 20_000, "east")
    assert model.predict(pa.array([text]))["lang_pred"].tolist() == ["east"]


def test_unknown_script_is_rejected_but_assigned_a_language(model):
    predictions = model.predict(
        pa.array(["Это совсем другой язык и другое письмо", "これは別の言語です"])
    )
    assert predictions["rejected"].all() and set(predictions["lang_pred"]) <= set(
        SYLLABLES
    )


def test_fit_is_independent_of_partitioning(training, model):
    refitted = fit_language_identifier(
        training.repartition(5), max_examples=150, steps=300
    )
    assert (
        np.array_equal(refitted.evidence, model.evidence)
        and refitted.min_score == model.min_score
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(0), (50, "12 345 ?!")]
    actual = collect_and_check_rows(
        identify_languages(create_documents_df(spark, rows, clashing=True), model)
    )
    assert len(actual) == len(rows)
    for row in actual:
        if any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["rejected"]) == (
                "north",
                False,
            ) and 0.9 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_invalid_utf8_bytes_are_treated_as_non_letters(spark, model):
    # Synthetic text with deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(x'FFFE' AS STRING) AS text, 'replaced' AS score")
    assert identify_languages(docs, model).select("lang_pred", "score").collect() == [
        ("und", 0.0)
    ]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_identifier(create_documents_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )
    result_df = identify_languages(
        create_documents_df(spark, [(1, "some words")]), empty_model
    )
    assert result_df.select("lang_pred", "score", "rejected").collect() == [
        ("und", 0.0, False)
    ]


def test_fit_memory_is_bounded_with_mostly_unique_words(spark):
    rng = random.Random(7)
    # Synthetic words made of random letters.
    texts = [
        "".join(rng.choices(string.ascii_lowercase + "   ", k=600)) for _ in range(4000)
    ]
    docs = create_documents_df(
        spark,
        [
            (doc_id, text, rng.choice(["north", "south"]))
            for doc_id, text in enumerate(texts)
        ],
    )
    tracemalloc.start()
    try:
        fitted = fit_language_identifier(docs)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fitted.languages == ("north", "south") and peak < 100 * 2**20


def test_predict_memory_is_bounded_with_mostly_unique_words(model):
    rng = random.Random(8)
    # Synthetic words made of random letters.
    texts = pa.array(
        "".join(rng.choices(string.ascii_lowercase + "   ", k=20_000))
        for _ in range(100)
    )
    tracemalloc.start()
    try:
        predictions = model.predict(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 50 * 2**20
    unbatched = [model.predict(texts[i : i + 1]) for i in range(len(texts))]
    assert all(
        values.tolist() == [result[name][0] for result in unbatched]
        for name, values in predictions.items()
    )


def test_multi_language_logits_match_single_language_models():
    weights = np.random.default_rng(9).random((40, 2**18), np.float32)
    known_mask = np.arange(2**18) % 2 == 0
    texts = pa.array(["", *(text for _, text, _ in make_labelled_texts(9, 5, 30))])
    logits, *stats = LanguageIdentifier(
        tuple(map(str, range(40))), weights, known_mask
    ).read(texts)
    for i, row in enumerate(weights):
        single_logits, *single_stats = LanguageIdentifier(
            ("one",), row[None], known_mask
        ).read(texts)
        assert np.array_equal(single_logits[:, 0], logits[:, i]) and np.array_equal(
            single_stats, stats
        )
