"""Jobs that train and save models and use them to score upcoming fixtures."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from creaseline.models import features, score, styles, win
from creaseline.models.linear import SEED, TEST_FRACTION, LinearModel
from creaseline.scorebook import Scorebook
from creaseline.sources.raw import read_fixtures
from creaseline.sources.tables import replace_table
from creaseline.sources.versions import new_version

log = logging.getLogger(__name__)

PREDICTED_SCORES = "predicted_scores"
FIXTURE_FORECASTS = "fixture_forecasts"


def train_win_model(
    spark: SparkSession,
    store: str,
    models: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit the win model, publish it with its test metrics and team and venue statistics, and score every innings."""
    scorebook = Scorebook.open(spark, store)
    fit_result = win.fit_win_model(scorebook, test_share=test_share, seed=seed)
    with new_version(spark, models) as version:
        win.keep_win_model(scorebook, version, fit_result)
    return win.predict_wins(fit_result.examples, fit_result.model)


def train_score_model(
    spark: SparkSession,
    store: str,
    models: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit the score model, publish it with its test R-squared, and return a prediction for every innings."""
    scorebook = Scorebook.open(spark, store)
    fit_result = score.fit_score_model(scorebook, test_share=test_share, seed=seed)
    with new_version(spark, models) as version:
        score.keep_score_model(scorebook, version, fit_result)
    return score.predict_scores(fit_result)


def predict_final_scores(
    spark: SparkSession, store: str, models: str, output: str
) -> DataFrame:
    """Publish `predicted_scores` for every innings in a store using the model saved in `models`, without retraining."""
    model = LinearModel.load(spark, models, score.SCORE_MODEL)
    innings_features = features.score_model_features(Scorebook.open(spark, store))
    return replace_table(
        innings_features.withColumn("predicted_score", model.score()),
        output,
        PREDICTED_SCORES,
    )


def find_batting_styles(spark: SparkSession, store: str, models: str) -> DataFrame:
    """Cluster experienced batsmen into anchors and aggressors, and publish both centroids with the overall medians."""
    scorebook = Scorebook.open(spark, store)
    with new_version(spark, models) as version:
        styles.keep_centres(scorebook, version)
    return styles.batting_style_clusters(scorebook)


def score_fixtures(
    spark: SparkSession, source: str, store: str, output: str
) -> DataFrame:
    """Fit the win model on the store, publish `fixture_forecasts`, and return win probabilities with their features."""
    forecaster = win.Forecaster.fitted_on(Scorebook.open(spark, store))
    forecasts = _publish_forecasts(read_fixtures(spark, source), forecaster, output)
    return forecasts.drop(*features.FIXTURE_DETAIL_COLUMNS, *forecaster.description())


def publish_fixture_forecasts(
    spark: SparkSession, source: str, models: str, output: str
) -> DataFrame:
    """Publish `fixture_forecasts` using the win model saved in `models`, without reading a store or retraining.

    Each fixture gets team_a's win probability (null if a team has no history), along with the model's test accuracy
    and top three features. Previous forecasts are overwritten.
    """
    forecaster = win.Forecaster.load(spark, models)
    return _publish_forecasts(read_fixtures(spark, source), forecaster, output).drop(
        *win.WIN_FEATURES
    )


def _publish_forecasts(
    fixtures: DataFrame, forecaster: win.Forecaster, output: str
) -> DataFrame:
    accuracy = forecaster.model.metrics["accuracy"]
    top_features = win.rank_features(forecaster.model)[:3]
    log.info(
        "scoring with test accuracy %s; strongest factors: %s", accuracy, top_features
    )
    return replace_table(
        forecaster.score(fixtures).withColumns(forecaster.description()),
        output,
        FIXTURE_FORECASTS,
    )
