"""Score document quality with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its potential depends on its own metrics and those of the previous and next lines,
and adjacent lines are encouraged to share a label. Forward-backward gives each line's probability of being good; the
document score is the mean of these probabilities, weighted by line length. Scoring does not require a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from creaseline.llm.arrays import (
    group_offsets,
    list_array,
    group_indices,
    concat_ranges,
    raw_bytes,
    find_runs,
)
from creaseline.llm.frames import bounded_sample, with_text_results
from creaseline.llm.words import split_words

# Character classes whose ratios are computed for each line.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "".join(sorted(set(string.punctuation) - set(".,"))),
)
_RATIO_THRESHOLDS = (0.01, 0.03, 0.06, 0.12, 0.2, 0.3, 0.45, 0.6, 0.8)
# Each binary feature indicates whether a line metric is at or above one of these thresholds.
_FEATURE_THRESHOLDS = {
    "words": (1, 2, 4, 8, 16, 32, 64, 128, 256),
    "word_length": (3, 4, 5, 6, 7, 8, 10, 14),
    "capitals": _RATIO_THRESHOLDS,
    "digits": _RATIO_THRESHOLDS,
    "stops": _RATIO_THRESHOLDS,
    "symbols": _RATIO_THRESHOLDS,
    "short_words": _RATIO_THRESHOLDS,
    "repeated_words": _RATIO_THRESHOLDS,
    "repeated_pairs": _RATIO_THRESHOLDS,
    "share_of_text": _RATIO_THRESHOLDS,
    "ends_sentence": (1,),
    "exists": (1,),
}
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A fitted linear-chain CRF.

    `weights` has one row per feature, holding its contribution to the log odds of "good" when it is active on the
    previous, current and next line. `coupling` is the pairwise weight for adjacent lines with the same label.
    """

    weights: np.ndarray
    coupling: float

    def predict(self, texts: pa.Array) -> dict[str, object]:
        """Compute the columns added by `score_quality`."""
        line_counts, lengths, metrics = _measure_lines(texts)
        chains = ChainBatch(line_counts)
        line_probs, _ = chains.marginals(
            chains.potentials(_binarize_features(metrics) @ self.weights), self.coupling
        )
        weighted_sum = np.add.reduceat(line_probs * lengths, chains.starts)
        score = weighted_sum / np.maximum(np.add.reduceat(lengths, chains.starts), 1)
        return {
            "score": np.clip(score, 0, 1),
            "line_scores": list_array(
                line_probs.astype(np.float32), group_offsets(line_counts)
            ),
        }


class ChainBatch:
    """A batch of concatenated chains of lines. Message passing is vectorised across chains, one line per step."""

    def __init__(self, sizes: np.ndarray):
        offsets = group_offsets(sizes)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.linked = np.delete(np.arange(offsets[-1]), self.ends)
        longest_first = np.argsort(-sizes, kind="stable")
        self._from_start, self._from_end = (
            self.starts[longest_first],
            self.ends[longest_first],
        )
        self._still_running = np.searchsorted(
            -sizes[longest_first], -np.arange(1, sizes.max(initial=1))
        )

    def potentials(self, contributions: np.ndarray) -> np.ndarray:
        """Compute each line's unary log odds by summing the contributions of the previous, current and next line."""
        unary = contributions[:, 1].astype(np.float64)
        unary[self.linked + 1] += contributions[self.linked, 0]
        unary[self.linked] += contributions[self.linked + 1, 2]
        return unary

    def marginals(
        self, unary: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward in log-odds space. Return P(good) for each line and P(labels agree) for each edge."""

        def compute_message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(
                log_odds, coupling
            )

        forward, backward = unary.copy(), unary.copy()
        for step, num_active in enumerate(self._still_running, 1):
            line_idx = self._from_start[:num_active] + step
            forward[line_idx] += compute_message(forward[line_idx - 1])
            line_idx = self._from_end[:num_active] - step
            backward[line_idx] += compute_message(backward[line_idx + 1])
        left = forward[self.linked]
        right = backward[self.linked + 1]
        agreement_log_odds = (
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        return _sigmoid(forward + backward - unary), _sigmoid(agreement_log_odds)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    max_lines: int = 48,
    iterations: int = 120,
    penalty: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the CRF by maximising the L2-regularised likelihood, with each line inheriting its document's label.

    `labels` contains the id and a label that is 1 for good and 0 for bad. Training uses a random sample of at most
    `max_examples` labelled documents, and the metrics of at most `max_lines` consecutive lines from the middle of
    each. Null ids, null labels and labels with no matching document are ignored; null texts are treated as empty. With
    no training examples, the model assigns every line a probability of 0.5.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), (col(label_column).cast("int") == 1).alias("good")
    ).dropna()
    fraction = min(1.0, max_examples / max(valid_labels.count(), 1))
    sampled_labels = bounded_sample(
        valid_labels.withColumn("draw", xxhash64(lit(seed), "id")),
        fraction,
        max_examples,
    )
    examples = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .join(broadcast(sampled_labels), "id")
    )

    def measure_middle_lines(texts: pa.Array) -> dict[str, object]:
        line_counts, _, metrics = _measure_lines(texts)
        capped_counts = np.minimum(line_counts, max_lines)
        line_idx = concat_ranges(
            group_offsets(line_counts)[:-1] + (line_counts - capped_counts) // 2,
            capped_counts,
        )
        return {
            "measures": list_array(
                metrics[line_idx].ravel(),
                group_offsets(capped_counts) * len(_FEATURE_THRESHOLDS),
            )
        }

    metrics_df = with_text_results(
        examples, "text", measure_middle_lines, "measures ARRAY<FLOAT>"
    )
    sample = bounded_sample(
        metrics_df.select("draw", "good", "measures"), 1.0, max_examples
    ).toArrow()
    line_counts = pc.list_value_length(sample["measures"]).to_numpy() // len(
        _FEATURE_THRESHOLDS
    )
    features = _binarize_features(
        pc.list_flatten(sample["measures"])
        .to_numpy()
        .reshape(-1, len(_FEATURE_THRESHOLDS))
    )
    return _train_adam(
        ChainBatch(line_counts),
        features,
        np.repeat(sample["good"].to_numpy(), line_counts),
        iterations,
        penalty,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `line_scores`, each line's probability of being good, and `score`, their length-weighted mean.

    Texts are split on line feeds, with no limit on the number of lines scored. Null and empty texts have one empty line
    and score 0, as does any text that contains only empty lines. Identical texts get identical scores.
    """
    return with_text_results(
        docs, text_column, model.predict, "score DOUBLE, line_scores ARRAY<FLOAT>"
    )


def _measure_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line count of each text, the character count of each line, and one row of metrics per line."""
    split_texts = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(split_texts).to_numpy()
    lines = split_texts.flatten()
    line_to_text = group_indices(line_counts)
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)

    data, offsets = raw_bytes(lines)
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_CHARACTER_CLASSES) + 1
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    bin_idx = (
        np.repeat(np.arange(len(lines)) * num_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    class_ratios = np.bincount(bin_idx, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    ).T / np.maximum(lengths, 1)

    words = split_words(lines)
    word_to_line = group_indices(words.sizes)
    vocab_size = len(words.vocabulary)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_short = (word_lengths <= 3) & pc.utf8_is_alpha(words.vocabulary).to_numpy(
        zero_copy_only=False
    )
    bigram_hashes = (
        np.roll(words.codes, 1).astype(np.int64) * 2654435761 + words.codes
    ) % 2**32
    has_previous_word = np.diff(word_to_line, prepend=-1) == 0

    def average_per_word(
        line_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(line_idx, values, len(lines)) / np.maximum(words.sizes, 1)

    def compute_duplicate_ratio(
        line_idx: np.ndarray, values: np.ndarray, radix: int
    ) -> np.ndarray:
        keys = np.sort(line_idx * radix + values)
        starts, counts = find_runs(keys)
        return average_per_word(keys[starts] // radix, counts - 1)

    last_character = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    metrics = {
        "words": words.sizes,
        "word_length": average_per_word(word_to_line, word_lengths[words.codes]),
        **dict(
            zip(
                ("capitals", "digits", "stops", "symbols"),
                class_ratios[1:],
                strict=True,
            )
        ),
        "short_words": average_per_word(word_to_line, is_short[words.codes]),
        "repeated_words": compute_duplicate_ratio(
            word_to_line, words.codes, max(vocab_size, 1)
        ),
        "repeated_pairs": compute_duplicate_ratio(
            word_to_line[has_previous_word], bigram_hashes[has_previous_word], 2**32
        ),
        "share_of_text": lengths
        / np.maximum(np.bincount(line_to_text, lengths), 1)[line_to_text],
        "ends_sentence": pc.is_in(last_character, pa.array([".", "?", "!"])).to_numpy(
            zero_copy_only=False
        ),
        "exists": np.ones(len(lines)),
    }
    return (
        line_counts,
        lengths,
        np.column_stack([metrics[name] for name in _FEATURE_THRESHOLDS]).astype(
            np.float32
        ),
    )


def _binarize_features(metrics: np.ndarray) -> np.ndarray:
    metric_idx = group_indices(
        np.array([len(thresholds) for thresholds in _FEATURE_THRESHOLDS.values()])
    )
    return (
        metrics[:, metric_idx]
        >= np.concatenate(list(_FEATURE_THRESHOLDS.values()), dtype=np.float32)
    ).astype(np.float64)


def _train_adam(
    chains: ChainBatch,
    features: np.ndarray,
    labels: np.ndarray,
    iterations: int,
    penalty: float,
) -> QualityModel:
    """Maximise the log likelihood with Adam. Its gradient is the observed minus the expected count of each feature."""
    parameters = np.zeros(3 * features.shape[1] + 1)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, iterations + 1):
        unary = chains.potentials(features @ parameters[:-1].reshape(-1, 3))
        line_probs, agreement_probs = chains.marginals(unary, parameters[-1])
        residuals = np.zeros((len(labels), 3))
        residuals[:, 1] = labels - line_probs
        residuals[chains.linked, 0] = residuals[chains.linked + 1, 1]
        residuals[chains.linked + 1, 2] = residuals[chains.linked, 1]
        gradient = (
            np.append(features.T @ residuals, (1 - agreement_probs).sum())
            - penalty * parameters
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = _LEARNING_RATE * min(1, 3 * (1 - (step - 1) / iterations))
        parameters += (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        )
    return QualityModel(parameters[:-1].reshape(-1, 3), float(parameters[-1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
