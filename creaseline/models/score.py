"""Predict the final score of an innings from its runs and wickets after ten overs."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from creaseline.functions.numbers import ratio, variance
from creaseline.functions.ranking import top
from creaseline.models.features import (
    EXAMPLE_KEYS,
    score_model_features,
    compute_venue_features,
)
from creaseline.models.linear import (
    SEED,
    TEST,
    TEST_FRACTION,
    FitResult,
    fit_linear,
    is_in_split,
    with_train_test_split,
)
from creaseline.scorebook import Scorebook
from creaseline.sources.scratch import materialize
from creaseline.sources.tables import write_table

log = logging.getLogger(__name__)

SCORE_MODEL = "score_model"
SCORE_MODEL_VENUES = "score_model_venues"
SCORE_FEATURES = ("runs_at_over10", "wickets_at_over10", "venue_avg")
TOP_VENUE_COUNT = 8


def fit_score_model(
    book: Scorebook, *, test_share: float = TEST_FRACTION, seed: int = SEED
) -> FitResult:
    """Fit a least squares regression in one pass over the training set and evaluate R-squared on the test set."""
    examples = materialize(
        with_train_test_split(score_model_features(book), test_share, seed)
    )
    # The tolerance only matters for collinear features, where Spark solves the normal equations iteratively.
    model = fit_linear(
        LinearRegression(solver="normal", tol=1e-12),
        examples,
        SCORE_FEATURES,
        "final_score",
    )
    relative_mse = ratio(
        avg((col("final_score") - model.score()) ** 2),
        variance("final_score", sample=False),
    )
    (r2,) = examples.filter(is_in_split(TEST)).agg(1 - relative_mse).first()
    log.info("score predictor: test R squared %s", r2)
    return FitResult(replace(model, metrics={"r2": r2}), examples)


def keep_score_model(
    book: Scorebook, version: str, fit: FitResult | None = None
) -> None:
    """Save the model and venue features to an in-progress version. `fit` defaults to the model fitted on `book`."""
    (fit or book.once(fit_score_model)).save(version, SCORE_MODEL)
    write_table(compute_venue_features(book), version, SCORE_MODEL_VENUES)


def score_predictor(
    book: Scorebook, *, named_venues: int = TOP_VENUE_COUNT
) -> DataFrame:
    """Train the score predictor and predict every innings. Venues with few test rows are grouped as 'Other'."""
    return predict_scores(book.once(fit_score_model), named_venues)


def predict_scores(fit: FitResult, named_venues: int = TOP_VENUE_COUNT) -> DataFrame:
    """Predict each example's score, grouping venues outside the top `named_venues` by test row count as 'Other'."""
    venue_counts = fit.examples.filter(is_in_split(TEST)).groupBy("venue").count()
    top_venues = top(venue_counts, named_venues, "count", "venue").select(
        "venue", col("venue").alias("venue_group")
    )
    return fit.examples.join(top_venues, "venue", "left").select(
        *EXAMPLE_KEYS,
        *SCORE_FEATURES,
        "final_score",
        "split",
        fit.model.score().alias("predicted_score"),
        lit(fit.model.metrics["r2"]).cast("double").alias("test_r2"),
        coalesce("venue_group", lit("Other")).alias("venue_group"),
    )
