"""Shared regression utilities: the train/test split and a fitted model that is applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from creaseline.models.features import EXAMPLE_KEYS
from creaseline.sources.tables import read_table, create_small_dataframe, write_table

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.25
SEED = 42

_SPLIT_BUCKETS = 10_000
_MODEL_SCHEMA = """
    intercept DOUBLE, weights MAP<STRING, DOUBLE>, deviations MAP<STRING, DOUBLE>, metrics MAP<STRING, DOUBLE>
"""


@dataclass(frozen=True)
class LinearModel:
    """An intercept and weights on the original feature scale. Their values are None if the training set was empty.

    `deviations` holds each feature's population standard deviation on the training set, if the fit standardised the
    features. `metrics` holds the evaluation metrics on the test set.
    """

    intercept: float | None
    weights: dict[str, float | None]
    deviations: dict[str, float | None] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = (
            col(name) * lit(weight).cast("double")
            for name, weight in sorted(self.weights.items())
        )
        return sum(terms, lit(self.intercept).cast("double"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> LinearModel:
        """Load the latest published model with the given name."""
        return cls(**read_table(spark, folder, name).first().asDict())


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its training and test examples."""

    model: LinearModel
    examples: DataFrame

    def save(self, version: str, name: str) -> None:
        """Write the model as a single-row table to an in-progress version."""
        write_table(
            create_small_dataframe(
                self.examples.sparkSession, [astuple(self.model)], _MODEL_SCHEMA
            ),
            version,
            name,
        )


def with_train_test_split(
    examples: DataFrame, test_fraction: float, seed: int
) -> DataFrame:
    """Add a `split` column that assigns each innings to train or test by hashing its key.

    The split needs no shuffle, is deterministic across partitionings and retries, and stays stable as data is added.
    Each class has the same expected test fraction.
    """
    bucket = pmod(xxhash64(lit(seed), *EXAMPLE_KEYS), lit(_SPLIT_BUCKETS))
    return examples.withColumn(
        "split", when(bucket < test_fraction * _SPLIT_BUCKETS, TEST).otherwise(TRAIN)
    )


def is_in_split(name: str) -> Column:
    """Return a predicate that selects the examples in the named split."""
    return col("split") == name


def fit_linear(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> LinearModel:
    """Fit a linear Spark ML estimator on the training set."""
    train_df = examples.filter(is_in_split(TRAIN)).select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    if train_df.isEmpty():
        return LinearModel(None, dict.fromkeys(feature_cols))
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            train_df
        )
    )
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
