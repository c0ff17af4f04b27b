"""Cluster batsmen into two batting styles, Anchor and Aggressor, using k-means."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, lit, stddev_pop, struct, when

from creaseline.functions.numbers import zero_if_null
from creaseline.functions.ranking import exact_medians, flag_top_n
from creaseline.models.features import batting_style_features
from creaseline.models.linear import SEED
from creaseline.models.two_means import fit_two_means
from creaseline.scorebook import Scorebook
from creaseline.sources.scratch import materialize
from creaseline.sources.tables import write_table

log = logging.getLogger(__name__)

STYLE_MODEL = "style_model"
STYLE_FEATURES = ("avg_runs", "strike_rate", "dot_ball_pct", "boundary_pct")
CHART_AXES = ("avg_runs", "strike_rate")


def batting_style_clusters(
    book: Scorebook, *, min_innings: int = 50, restarts: int = 10, seed: int = SEED
) -> DataFrame:
    """Assign batsmen with at least `min_innings` to two clusters; the one with the higher strike rate is Aggressor."""
    return book.once(_cluster_batsmen, min_innings, restarts, seed)


def batting_style_centres(book: Scorebook, *, min_innings: int = 50) -> DataFrame:
    """Return each cluster's centroid on the original feature scale, with the medians of all clustered batsmen."""
    clusters_df = batting_style_clusters(book, min_innings=min_innings)
    means = [avg(zero_if_null(name)).alias(name) for name in STYLE_FEATURES]
    return (
        clusters_df.groupBy("cluster")
        .agg(count("*").alias("batsmen"), *means)
        .withColumns(_compute_median_columns(clusters_df))
    )


def batting_style_scatter(
    book: Scorebook, *, min_innings: int = 50, labels: int = 15
) -> DataFrame:
    """Return scatter data of mean score against strike rate, with clusters, medians and the top scorers labelled."""
    clusters_df = batting_style_clusters(book, min_innings=min_innings)
    runs = F.round(F.col("avg_runs") * F.col("innings")).cast("bigint")
    points_df = clusters_df.select(
        "batsman", "cluster", "innings", runs.alias("runs"), *CHART_AXES
    )
    return flag_top_n(
        points_df, "batsman", [desc("runs")], labels, "labelled"
    ).withColumns(_compute_median_columns(clusters_df))


def keep_centres(book: Scorebook, version: str) -> None:
    """Write the cluster centroids and medians to an in-progress version and log them."""
    for centroid in write_table(
        batting_style_centres(book), version, STYLE_MODEL
    ).collect():
        log.info("batting style: %s", centroid.asDict())


def _compute_median_columns(clusters_df: DataFrame) -> dict[str, Column]:
    medians = zip(CHART_AXES, exact_medians(clusters_df, CHART_AXES))
    return {f"median_{name}": lit(value).cast("double") for name, value in medians}


def _cluster_batsmen(
    book: Scorebook, min_innings: int, restarts: int, seed: int
) -> DataFrame:
    features_df = materialize(batting_style_features(book, min_innings=min_innings))
    cluster = when(_is_aggressor(features_df, restarts, seed), "Aggressor").otherwise(
        "Anchor"
    )
    return features_df.select(
        "batsman", cluster.alias("cluster"), "innings", *STYLE_FEATURES
    )


def _standardise_features(features_df: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each non-constant feature. Nulls are treated as 0."""
    feature_cols = {name: zero_if_null(name) for name in STYLE_FEATURES}
    stat_exprs = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
        for col in feature_cols.values()
    ]
    feature_stats = zip(feature_cols, features_df.agg(*stat_exprs).first())
    return {
        name: (feature_cols[name] - mean) / stddev
        for name, (mean, stddev, has_variance) in feature_stats
        if has_variance
    }


def _is_aggressor(features_df: DataFrame, restarts: int, seed: int) -> Column:
    scaled_features = _standardise_features(features_df)
    if not scaled_features:
        return lit(False)
    centroid_matrix = fit_two_means(
        features_df,
        "batsman",
        list(scaled_features.values()),
        restarts=restarts,
        seed=seed,
    )
    centroids = [
        dict(zip(scaled_features, centroid)) for centroid in centroid_matrix.tolist()
    ]
    centroids.sort(
        key=lambda centroid: (centroid.get("strike_rate", 0.0), *centroid.values())
    )
    squared_distances = [
        sum((col - centroid[name]) ** 2 for name, col in scaled_features.items())
        for centroid in centroids
    ]
    return squared_distances[-1] < squared_distances[0]
