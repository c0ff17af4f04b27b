"""Win probability model based on powerplay, toss, batting order and venue features."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    isnotnull,
    least,
    lit,
    stddev_pop,
)

from creaseline.models.features import (
    FIXTURE_DETAIL_COLUMNS,
    build_fixture_features,
    compute_team_features,
    compute_venue_features,
    win_model_features,
)
from creaseline.models.linear import (
    SEED,
    TEST,
    TEST_FRACTION,
    TRAIN,
    FitResult,
    LinearModel,
    fit_linear,
    is_in_split,
    with_train_test_split,
)
from creaseline.scorebook import Scorebook
from creaseline.sources.scratch import materialize
from creaseline.sources.tables import read_table, create_small_dataframe, write_table

log = logging.getLogger(__name__)

WIN_MODEL = "win_model"
WIN_MODEL_TEAMS = "win_model_teams"
WIN_MODEL_VENUES = "win_model_venues"
WIN_FEATURES = (
    "powerplay_score",
    "pp_wickets_lost",
    "toss_won",
    "batting_first",
    "venue_avg_score",
)


@dataclass(frozen=True)
class Forecaster:
    """A fitted model with the team powerplay and venue features needed to score upcoming fixtures."""

    model: LinearModel
    teams: DataFrame
    venues: DataFrame

    @classmethod
    def fitted_on(cls, book: Scorebook) -> Forecaster:
        """Build a forecaster from the win model fitted on `book`."""
        return cls(
            book.once(fit_win_model).model,
            compute_team_features(book),
            compute_venue_features(book),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Forecaster:
        """Load the most recently saved forecaster from `model_dir`."""
        feature_tables = (
            read_table(spark, model_dir, name)
            for name in (WIN_MODEL_TEAMS, WIN_MODEL_VENUES)
        )
        return cls(LinearModel.load(spark, model_dir, WIN_MODEL), *feature_tables)

    def score(self, fixtures_df: DataFrame) -> DataFrame:
        """Return each fixture with its features and team_a's `win_probability`."""
        features_df = build_fixture_features(fixtures_df, self.teams, self.venues)
        return features_df.withColumn("win_probability", win_probability(self.model))

    def description(self) -> dict[str, Column]:
        """Constant columns that tell the model's test accuracy and its three strongest factors."""
        columns = {"test_accuracy": lit(self.model.metrics["accuracy"]).cast("double")}
        for rank, (feature, coefficient, direction) in enumerate(
            rank_features(self.model)[:3], start=1
        ):
            columns[f"factor_{rank}"] = lit(
                None if coefficient is None else feature
            ).cast("string")
            columns[f"coefficient_{rank}"] = lit(coefficient).cast("double")
            columns[f"direction_{rank}"] = lit(direction).cast("string")
        return columns


def fit_win_model(
    book: Scorebook, *, test_share: float = TEST_FRACTION, seed: int = SEED
) -> FitResult:
    """Fit a logistic regression on the training split and evaluate it on the test split.

    The objective is the summed log loss plus half the sum of squared coefficients, on features standardised by their
    population standard deviation. Spark averages the loss over the n rows and uses the sample standard deviation, so
    an L2 penalty of (n - 1) / n^2 gives the same optimum.
    """
    examples_df = materialize(
        with_train_test_split(win_model_features(book), test_share, seed)
    )
    train_count, *stddevs = (
        examples_df.filter(is_in_split(TRAIN))
        .agg(count("*"), *map(stddev_pop, WIN_FEATURES))
        .first()
    )
    # A single outlier barely affects the mean loss, so the default tolerance can stop before its probability converges.
    estimator = LogisticRegression(
        family="binomial",
        regParam=(train_count - 1) / train_count**2 if train_count else 0.0,
        tol=1e-9,
    )
    model = fit_linear(estimator, examples_df, WIN_FEATURES, "win")
    model = replace(
        model,
        deviations=dict(zip(WIN_FEATURES, stddevs)),
        metrics=_compute_test_metrics(examples_df, model),
    )
    log.info(
        "win model: test accuracy %(accuracy)s, ROC area %(roc_auc)s", model.metrics
    )
    return FitResult(model, examples_df)


def keep_win_model(book: Scorebook, version: str, fit: FitResult | None = None) -> None:
    """Write `fit` (by default, fitted on `book`) and the `Forecaster` feature tables to an in-progress version."""
    (fit or book.once(fit_win_model)).save(version, WIN_MODEL)
    write_table(compute_team_features(book), version, WIN_MODEL_TEAMS)
    write_table(compute_venue_features(book), version, WIN_MODEL_VENUES)


def win_probability(model: LinearModel) -> Column:
    """Return an expression that computes the win probability from the feature columns."""
    return 1 / (1 + exp(-model.score()))


def predict_wins(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_prob` and `predicted_class`, which is 1 when the probability exceeds 0.5."""
    predictions_df = examples_df.withColumn("predicted_prob", win_probability(model))
    return predictions_df.withColumn(
        "predicted_class", (col("predicted_prob") > 0.5).cast("int")
    )


def _compute_test_metrics(
    examples_df: DataFrame, model: LinearModel
) -> dict[str, float | None]:
    predictions_df = predict_wins(examples_df.filter(is_in_split(TEST)), model)
    accuracy, win_rate = predictions_df.agg(
        avg((col("predicted_class") == col("win")).cast("int")), avg("win")
    ).first()
    if accuracy is None or win_rate in (0, 1):
        return {"accuracy": accuracy, "roc_auc": None}
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="predicted_prob", labelCol="win", numBins=0
    )
    return {"accuracy": accuracy, "roc_auc": evaluator.evaluate(predictions_df)}


def rank_features(model: LinearModel) -> list[tuple[str, float | None, str | None]]:
    """Return (feature, standardised coefficient, 'Helps' or 'Hurts') tuples by descending coefficient magnitude.

    If the model is not fitted, the coefficient and direction are None.
    """
    if model.intercept is None:
        return [(name, None, None) for name in sorted(model.weights)]
    coefficients = {
        name: weight * model.deviations[name] for name, weight in model.weights.items()
    }
    ranked_features = sorted(
        coefficients, key=lambda name: (-abs(coefficients[name]), name)
    )
    return [
        (name, coefficients[name], "Helps" if coefficients[name] >= 0 else "Hurts")
        for name in ranked_features
    ]


def win_probability_model(book: Scorebook) -> DataFrame:
    """Train the win model and predict the win probability for every innings."""
    fit = book.once(fit_win_model)
    return predict_wins(fit.examples, fit.model)


def win_factors(book: Scorebook) -> DataFrame:
    """Return the win model's standardised coefficients, ranked by importance, with its test metrics."""
    fit = book.once(fit_win_model)
    model_stats = (
        fit.examples.count(),
        fit.model.metrics["accuracy"],
        fit.model.metrics["roc_auc"],
    )
    rows = [
        (feature, coefficient, importance, direction, *model_stats)
        for importance, (feature, coefficient, direction) in enumerate(
            rank_features(fit.model), start=1
        )
    ]
    schema = """
        feature STRING, coefficient DOUBLE, importance INT, direction STRING,
        examples BIGINT, accuracy DOUBLE, roc_auc DOUBLE
    """
    return create_small_dataframe(fit.examples.sparkSession, rows, schema)


def win_model_calibration(book: Scorebook, *, bands: int = 10) -> DataFrame:
    """Compute the calibration curve on the test split: mean predicted probability and actual win rate per bin."""
    if bands < 1:
        raise ValueError("bands must be at least 1")
    bin_index = least(floor(col("predicted_prob") * bands), lit(bands - 1))
    return (
        win_probability_model(book)
        .filter(is_in_split(TEST) & isnotnull("predicted_prob"))
        .groupBy((bin_index / bands).alias("band_start"))
        .agg(
            count("*").alias("innings"),
            avg("predicted_prob").alias("predicted"),
            avg("win").alias("actual"),
        )
    )


def score_fixtures(fixtures_df: DataFrame, book: Scorebook) -> DataFrame:
    """Predict team_a's win probability for each upcoming fixture, using a model fitted on `book`."""
    return Forecaster.fitted_on(book).score(fixtures_df).drop(*FIXTURE_DETAIL_COLUMNS)
