"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained on a bounded sample and shipped with each task, so inference runs on full texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from creaseline.llm.arrays import (
    group_offsets,
    chunk_slices,
    group_indices,
    concat_ranges,
)
from creaseline.llm.frames import bounded_sample, sanitize_text, with_text_results
from creaseline.llm.words import split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 18
_LONGEST_SUBWORD = 5
_DIMENSIONS = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 2.0
# Every Nth excerpt of each language is held out from training for calibration.
_CALIBRATION_STRIDE = 8
_CALIBRATION_PASSAGES = 4000
# Subword extraction uses over 100 bytes of memory per character, so words are processed in small chunks.
_SUBWORD_CHUNK_BYTES = 2**16
# Maximum number of languages whose per-word sums are held in memory at once.
_SUMS_PER_PASS = 16


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier.

    `evidence` is the product of the embeddings and the softmax layer, with one row per language and one column per
    subword bucket. Averaging its columns is equivalent to classifying the mean embedding. The logits of a text with n
    subwords are scaled by `sharpness * n / (n + half_length)` to reduce confidence on short texts.
    """

    languages: tuple[str, ...]
    evidence: np.ndarray
    known_buckets: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and coverage (the fraction of subwords seen in training)."""
        words = split_words(texts)
        text_indices = group_indices(words.sizes)
        word_sums = _sum_subword_weights(
            words.vocabulary,
            [np.ones_like(self.known_buckets), *self.evidence, self.known_buckets],
        )
        counts, *sums = (
            np.bincount(text_indices, row[words.codes], len(texts)) for row in word_sums
        )
        means = np.column_stack(sums) / np.maximum(counts, 1)[:, None]
        return means[:, :-1], counts, means[:, -1]

    def chances(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.half_length))[:, None]
        )

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the prediction columns added by `identify_languages`."""
        logits, counts, coverage = self.read(texts)
        probs = self.chances(logits, counts)
        has_letters = counts > 0
        language = np.where(
            has_letters,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        score = probs.max(axis=1) * (has_letters & self.known_buckets.any())
        rejected = (
            ~has_letters | (score < self.min_score) | (coverage < self.min_familiarity)
        )
        return {"lang_pred": language, "score": score, "rejected": rejected}


def fit_language_identifier(
    docs: DataFrame,
    *,
    max_examples: int = 8000,
    excerpt_chars: int = 600,
    steps: int = 1200,
    min_score: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train with stochastic gradient descent, then calibrate scores and rejection on held-out excerpts.

    Samples at most `max_examples` documents, stratified evenly by language, and takes an excerpt of `excerpt_chars`
    characters at a random offset in each. The id is used only for sampling. The model rejects a text if its calibrated
    probability is below `min_score` (by default, if the prediction is more likely wrong than right; Chow, 1970) or if
    its subword coverage is less than half that of the median held-out excerpt.

    Rows with no language label or no words are ignored. If no rows remain, the model always predicts `und` with
    score 0 and rejects only texts without letters.
    """
    sample = _sample_excerpts(
        docs, id_column, text_column, language_column, max_examples, excerpt_chars, seed
    )
    if not len(sample):
        zero_weights = np.zeros((1, 2**_BUCKET_BITS), np.float32)
        return LanguageIdentifier((UNDETERMINED,), zero_weights, zero_weights[0] > 0)

    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    texts = sample["excerpt"].combine_chunks()
    rng = np.random.default_rng(seed)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True

    weights, known_buckets = _train_sgd(
        _PassageSampler(texts.filter(~is_holdout), labels[~is_holdout]),
        len(languages),
        steps,
        rng,
    )
    model = LanguageIdentifier(
        tuple(languages), weights, known_buckets, min_score=min_score
    )
    if is_holdout.any():
        model = _calibrate(model, texts.filter(is_holdout), labels[is_holdout], rng)
    pa.default_memory_pool().release_unused()
    return model


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected` to every row.

    A text is rejected if its score is too low or too few of its subwords were seen in training, as with an unknown
    script. Rejected rows still get the most likely language, with ties broken alphabetically. Null texts, empty texts
    and texts without letters are rejected as `und` with score 0. Identical texts get identical results at any length.
    """
    return with_text_results(
        docs,
        text_column,
        model.predict,
        "lang_pred STRING, score DOUBLE, rejected BOOLEAN",
    )


def _sample_excerpts(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    language_column: str,
    limit: int,
    excerpt_chars: int,
    seed: int,
) -> pa.Table:
    labelled_df = docs.select(
        col(language_column).cast("string").alias("language"),
        xxhash64(lit(seed), id_column, text_column).alias("draw"),
        sanitize_text(text_column).alias("text"),
    ).filter(col("language").isNotNull())
    language_counts = labelled_df.groupBy("language").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    if not language_counts:
        return pa.table({})

    fractions = [
        min(1.0, limit / len(language_counts) / count) for _, count in language_counts
    ]
    fraction = map_from_arrays(
        lit([language for language, _ in language_counts]), lit(fractions)
    )[col("language")]
    start = 1 + pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
        "int"
    )
    excerpts_df = labelled_df.select(
        "language", "draw", substring("text", start, excerpt_chars).alias("excerpt")
    )
    sample = bounded_sample(excerpts_df, fraction, limit).toArrow()
    return sample.filter(pc.match_substring_regex(sample["excerpt"], r"\pL"))


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each lowercased character n-gram. Non-letters are word boundaries."""
    lowercased = pc.utf8_lower(words)
    word_indices = group_indices(pc.utf8_length(lowercased).to_numpy() + 1)
    padded_text = (
        " "
        + " ".join(lowercased.to_numpy(zero_copy_only=False))
        + " " * _LONGEST_SUBWORD
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    code_points = code_points * is_letter + np.uint32(1)
    size = len(word_indices)

    hashes = np.zeros(size, np.uint32)
    has_letter = np.zeros(size, bool)
    within_word = np.ones(size, bool)
    ngram_word_indices, buckets = [], []
    for offset in range(_LONGEST_SUBWORD):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : offset + size]
        ) * np.uint32(0x9E3779B1)
        has_letter |= is_letter[offset : offset + size]
        valid_starts = np.flatnonzero(has_letter & within_word)
        ngram_word_indices.append(word_indices[valid_starts])
        buckets.append(hashes[valid_starts] >> (32 - _BUCKET_BITS))
        if offset:
            within_word &= is_letter[offset : offset + size]
    return np.concatenate(ngram_word_indices), np.concatenate(buckets)


def _sum_subword_weights(
    words: pa.Array, weights: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """For each row of bucket weights, yield the sum over each word's subwords. Subwords are not cached."""
    for start in range(0, len(weights), _SUMS_PER_PASS):
        rows = weights[start : start + _SUMS_PER_PASS]
        sums = np.empty((len(rows), len(words)))
        for chunk in chunk_slices(words, _SUBWORD_CHUNK_BYTES):
            word_indices, buckets = _hash_subwords(words[chunk])
            sums[:, chunk] = [
                np.bincount(word_indices, row[buckets], chunk.stop - chunk.start)
                for row in rows
            ]
        yield from sums


class _PassageSampler:
    """Samples labelled spans of consecutive words from the excerpts, with log-uniform lengths."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self.words = split_words(texts)
        self.labels = labels
        vocabulary = self.words.vocabulary
        buckets_by_word = []
        counts = []
        for word_chunk in (
            vocabulary[chunk]
            for chunk in chunk_slices(vocabulary, _SUBWORD_CHUNK_BYTES)
        ):
            word_indices, buckets = _hash_subwords(word_chunk)
            buckets_by_word.append(buckets[np.argsort(word_indices, kind="stable")])
            counts.append(np.bincount(word_indices, minlength=len(word_chunk)))
        self.buckets = np.concatenate(buckets_by_word)
        self.subword_counts = np.concatenate(counts)
        self.subword_starts = group_offsets(self.subword_counts)

    def draw(
        self, num_passages: int, max_words: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Sample passages and return each subword's passage index and bucket, and each passage's label."""
        text_indices = rng.integers(len(self.labels), size=num_passages)
        text_sizes = self.words.sizes[text_indices]
        sizes = np.minimum(max_words ** rng.random(num_passages), text_sizes).astype(
            np.int64
        )
        codes = self.words.codes[
            concat_ranges(
                self.words.bounds[text_indices] + rng.integers(text_sizes - sizes + 1),
                sizes,
            )
        ]
        counts = self.subword_counts[codes]
        buckets = self.buckets[concat_ranges(self.subword_starts[codes], counts)]
        return (
            np.repeat(group_indices(sizes), counts),
            buckets,
            self.labels[text_indices],
        )


def _train_sgd(
    sampler: _PassageSampler, num_languages: int, steps: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Minimise log loss with mini-batch SGD. Embeddings start at zero, so unseen subwords favour no language."""
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, _DIMENSIONS**-0.5, (_DIMENSIONS, num_languages)
    ).astype(np.float32)
    for step in range(steps):
        passage_indices, buckets, labels = sampler.draw(_BATCH_SIZE, 16, rng)
        sizes = np.maximum(
            np.bincount(passage_indices, minlength=_BATCH_SIZE), 1
        ).astype(np.float32)[:, None]
        hidden = np.zeros((_BATCH_SIZE, _DIMENSIONS), np.float32)
        _scatter_add_rows(hidden, passage_indices, embeddings[buckets])
        hidden /= sizes

        error = _softmax(hidden @ output_weights)
        error[np.arange(_BATCH_SIZE), labels] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        _scatter_add_rows(
            embeddings, buckets, (-error @ output_weights.T / sizes)[passage_indices]
        )
        output_weights -= hidden.T @ error / _BATCH_SIZE
    known_buckets = np.zeros(len(embeddings), bool)
    known_buckets[sampler.buckets] = True
    return np.ascontiguousarray((embeddings @ output_weights).T), known_buckets


def _scatter_add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply `target[rows] += values`, accumulating duplicate rows. Flattens because `np.add.at` is only fast in 1-D."""
    flat_indices = rows.astype(np.intp)[:, None] * _DIMENSIONS + np.arange(_DIMENSIONS)
    np.add.at(target.ravel(), flat_indices.ravel(), values.ravel())


def _calibrate(
    model: LanguageIdentifier,
    texts: pa.Array,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> LanguageIdentifier:
    """Grid-search the temperature that minimises log loss on held-out passages, and set the coverage threshold."""
    passage_indices, buckets, y_true = _PassageSampler(texts, labels).draw(
        _CALIBRATION_PASSAGES, 64, rng
    )
    counts = np.maximum(np.bincount(passage_indices, minlength=len(y_true)), 1)
    logits = np.column_stack(
        [
            np.bincount(passage_indices, row[buckets], len(y_true)) / counts
            for row in model.evidence
        ]
    )

    def log_loss(candidate: LanguageIdentifier) -> float:
        return -np.log(
            candidate.chances(logits, counts)[np.arange(len(y_true)), y_true] + 1e-12
        ).mean()

    grid = product(np.geomspace(0.25, 8, 16), np.geomspace(1, 256, 9))
    model = min(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=log_loss,
    )
    coverage = np.concatenate(
        [
            model.read(texts[chunk])[2]
            for chunk in chunk_slices(texts, _SUBWORD_CHUNK_BYTES)
        ]
    )
    return replace(model, min_familiarity=float(np.median(coverage) / 2))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
