import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm import language_model
from creaseline.llm.elias_fano import EliasFano, encode_monotone
from creaseline.llm.language_model import LanguageModel, fit_language_model, score_texts
from creaseline.llm.ngram_trie import (
    estimate_discounts,
    estimate_kneser_ney,
    log_probability_ratios,
    read_trie,
    trigram_keys,
    trigram_ranks,
    write_trie,
)
from tests.llm.corpus import (
    collect_and_check_rows,
    create_documents_df,
    make_edge_case_rows,
    words,
)


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


def trigrams(text):
    padded = [b"", b"", *tokens(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def fit_laplace_unigram(texts):
    counts = Counter(token for text in texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    return counts, lambda ngram: (counts[ngram[-1]] + 1) / total


def interpolate_kneser_ney(counts, lower_order_model):
    """Return a dictionary-based probability function for one order of Kneser-Ney smoothing."""
    discounts = [0, *estimate_discounts(np.array(list(counts.values())))]
    totals = Counter()
    backoff_mass = Counter()
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram):
        count, context = counts[ngram], ngram[:-1]
        lower_prob = lower_order_model(ngram[1:])
        discounted = count - discounts[min(count, 3)]
        return (
            (discounted + backoff_mass[context] * lower_prob) / totals[context]
            if totals[context]
            else lower_prob
        )

    return probability


def generate_markov_texts(rng, count):
    """Generate texts from a Markov chain in which each word has a few likely successors."""
    vocabulary = words(rng, 150)
    successors = defaultdict(lambda: rng.choices(vocabulary, k=3) + ["the"] * 2)
    texts = [[rng.choice(vocabulary)] for _ in range(count)]
    for text in texts * 40:
        text.append(
            rng.choice(vocabulary if text[-1] == "the" else successors[text[-1]])
        )
    return [" ".join(text) for text in texts]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 2, 700, 5000]),
    st.sampled_from([1, 3, 1000, 2**40]),
)
def test_elias_fano_lookups_match_uncompressed_array(seed, count, universe):
    rng = np.random.default_rng(seed)
    values = np.sort(
        (universe * rng.random(count) ** rng.choice([1, 8])).astype(np.int64)
    )
    encoded = EliasFano(encode_monotone(values))
    indices = rng.integers(count, size=rng.choice([0, 3, 500]))
    assert np.array_equal(encoded[indices], values[indices])
    queries = np.concatenate(
        [values[indices], values[indices] + 1, rng.integers(2 * universe + 2, size=5)]
    )
    index, is_match = encoded.successor(queries)
    assert np.array_equal(index, np.searchsorted(values, queries)) and np.array_equal(
        is_match, np.isin(queries, values)
    )


def test_memory_mapped_trie_is_compact_and_normalised_per_context(tmp_path):
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 999)
    keys, counts = np.unique(
        trigram_keys(ids[:-2], ids[1:-1], ids[2:]), return_counts=True
    )
    unigrams = (np.bincount(ids) + 1) / (len(ids) + 1000)
    write_trie(estimate_kneser_ney(keys, counts, unigrams), str(tmp_path / "a trie"))
    allocated = pa.total_allocated_bytes()
    trie = read_trie(str(tmp_path / "a trie"))
    assert pa.total_allocated_bytes() <= allocated
    assert (tmp_path / "a trie").stat().st_size < 5 * len(keys)
    for first, middle in [(1, 1), (2, 5), (0, 1), (1, 0), (ids[7], ids[8])]:
        log_ratios = log_probability_ratios(
            trie,
            trigram_keys(np.full(1000, first), np.full(1000, middle), np.arange(1000)),
            unigrams,
        )
        assert (unigrams * 10**log_ratios).sum() == pytest.approx(1, abs=0.02)


def test_scores_match_reference_model_within_quantisation_error(spark):
    texts = generate_markov_texts(random.Random(1), 260)
    training_rows = [*enumerate(texts[:200]), *make_edge_case_rows(1000)]
    rows = [
        *enumerate(texts[180:]),
        *make_edge_case_rows(1000),
        *make_edge_case_rows(2000),
        (3000, "THE Ünknown\x0bÜNKNOWN\xa0word"),
    ]
    model = fit_language_model(create_documents_df(spark, training_rows, clashing=True))
    actual = collect_and_check_rows(
        score_texts(create_documents_df(spark, rows, clashing=True), model)
    )

    counts, unigram = fit_laplace_unigram(row[1] for row in training_rows)
    trigram_counts = Counter(
        trigram for row in training_rows for trigram in trigrams(row[1])
    )
    probability = interpolate_kneser_ney(
        trigram_counts,
        interpolate_kneser_ney(
            Counter(trigram[1:] for trigram in trigram_counts), unigram
        ),
    )
    assert len(actual) == len(rows) and model.train_tokens == counts.total()
    for row in actual:
        ngrams = trigrams(row["text"])
        assert (row["n_tokens"], row["n_known"]) == (
            len(ngrams),
            sum(last in counts for *_, last in ngrams),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10(unigram(ngram)) for ngram in ngrams), rel=1e-9
        )
        assert row["score"] == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in ngrams),
            abs=0.012 * len(ngrams),
        )


def test_sharded_small_vocabulary_model_has_exact_base_scores_and_detects_word_order(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = generate_markov_texts(rng, 330)
    training_df = create_documents_df(spark, list(enumerate(texts[:300]))).repartition(
        3
    )
    fit_language_model(training_df, str(tmp_path), max_words=40, shard_tokens=1000)
    model = LanguageModel.load(spark, str(tmp_path))
    shuffled = [" ".join(rng.sample(text.split(), 41)) for text in texts[300:]]
    actual = (
        score_texts(
            create_documents_df(spark, list(enumerate(texts[300:] + shuffled))), model
        )
        .orderBy("doc_id")
        .collect()
    )

    _, unigram = fit_laplace_unigram(texts[:300])
    assert model.shards.count() > 10 and model.shard_map.vocabulary.counts.max() > 2000
    for row in actual:
        assert row.base_score == pytest.approx(
            sum(math.log10(unigram(ngram)) for ngram in trigrams(row.text))
        )
    assert all(
        original.score > original.base_score + 5 > permuted.score
        for original, permuted in zip(actual[:30], actual[30:])
    )


def assert_scores_match_reference(spark, training_texts, texts, **options):
    model = fit_language_model(
        create_documents_df(spark, list(enumerate(training_texts))).repartition(3),
        **options,
    )
    actual = score_texts(
        create_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    trigram_counts = Counter(
        trigram for text in training_texts for trigram in trigrams(text)
    )
    probability = interpolate_kneser_ney(
        trigram_counts,
        interpolate_kneser_ney(
            Counter(trigram[1:] for trigram in trigram_counts),
            fit_laplace_unigram(training_texts)[1],
        ),
    )
    assert len(actual) == len(texts)
    for row in actual:
        ngrams = trigrams(row.text)
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in ngrams),
            abs=0.004 * len(ngrams),
        )


@pytest.mark.parametrize("shard_tokens", [300, 2000])
def test_scores_are_independent_of_shard_size(spark, shard_tokens):
    rng = random.Random(3)
    texts = generate_markov_texts(rng, 230)
    shuffled = [" ".join(rng.sample(text.split(), 41)) for text in texts[:30]]
    assert_scores_match_reference(
        spark, texts[:200], texts[170:] + shuffled, shard_tokens=shard_tokens
    )


@pytest.mark.parametrize(("max_words", "shard_tokens"), [(0, 2**21), (10, 500)])
def test_rare_words_retain_distinct_trigrams(spark, max_words, shard_tokens):
    rng = random.Random(4)
    texts = generate_markov_texts(rng, 230)
    oov_texts = [
        " ".join(rng.choice([word, word, "unseen"]) for word in text.split())
        for text in texts[:30]
    ]
    options = {"max_words": max_words, "rare_classes": 3, "shard_tokens": shard_tokens}
    assert_scores_match_reference(
        spark, texts[:200], texts[170:] + oov_texts, **options
    )


def test_trigrams_are_shuffled_in_batches(spark, monkeypatch):
    original_context_gains = language_model._context_gains
    batch_sizes = []

    def record_batch_size(texts, model):
        batch_sizes.append(texts.count())
        return original_context_gains(texts, model)

    monkeypatch.setattr(language_model, "_context_gains", record_batch_size)
    texts = generate_markov_texts(random.Random(5), 230)
    assert_scores_match_reference(spark, texts[:200], texts)
    assert sum(batch_sizes) == len(texts) and max(batch_sizes) < 0.6 * len(texts)


def test_trigram_ranks_preserve_sort_order_for_large_ids():
    first, middle, last = np.random.default_rng(0).choice(
        [0, 1, 2**21, 2**31 - 1], (3, 500)
    )
    order = np.argsort(trigram_ranks(trigram_keys(first, middle, last)), kind="stable")
    assert np.array_equal(order, np.lexsort((last, first, middle)))


def test_handles_empty_input(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    scored_df = score_texts(create_documents_df(spark, [(1, "two words")]), model)
    assert scored_df.select("n_tokens", "n_known", "base_score", "score").collect() == [
        (3, 0, 0.0, 0.0)
    ]
