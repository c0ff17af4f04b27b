"""K-means with two clusters, in which all restarts advance together: one aggregate over the points per iteration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    min_by,
    rint,
    sequence,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

MAX_ITERATIONS = 100
# A restart has settled when an iteration gains less than this share of the spread that its clusters explain.
TOLERANCE = 1e-4
# Coordinates are summed as whole multiples of this, so that the centres do not depend on the order of the rows.
_QUANTISATION_STEP = 2.0**-20


def fit_two_means(
    rows: DataFrame, key: str, axes: Sequence[Column], *, restarts: int, seed: int
) -> np.ndarray:
    """The centres with the least summed squared distance that the restarts find, each seeded as in k-means++.

    `key` is unique, `axes` are standardised coordinates, and not all points may be equal.
    """
    points = rows.select(
        key, array(*(rint(axis / _QUANTISATION_STEP) for axis in axes)).alias("point")
    )
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "restart", key, "given"), 11) / 2.0**53
    )
    first = _select_seed_points(points, np.zeros((restarts, len(axes))), draw)
    distance = sum(
        (col("point")[axis] - col("given")[axis]) ** 2 for axis in range(len(axes))
    )
    centres = np.stack(
        [
            first,
            _select_seed_points(points, first, try_divide(-log1p(-draw), distance)),
        ],
        axis=1,
    )

    explained = np.zeros(restarts)
    for _ in range(MAX_ITERATIONS):
        counts, sums = _compute_cluster_sums(points, centres)
        centres = np.where(
            counts[..., None] > 0, sums / np.maximum(counts, 1)[..., None], centres
        )
        before = explained
        explained = (counts * (centres**2).sum(axis=2)).sum(axis=1)
        if (explained - before <= TOLERANCE * explained).all():
            break
    return centres[explained.argmax()] * _QUANTISATION_STEP


def _expand_per_restart(points: DataFrame, given: np.ndarray) -> DataFrame:
    """Every point once for each `restart`, with that restart's row of `given`."""
    restarts, width = given.shape
    # As a single array the numbers stay out of the generated code, which is then compiled only once.
    values = expr(
        f"array({', '.join(f'{value!r}D' for value in given.ravel().tolist())})"
    )
    repeated = points.select(
        "*", explode(sequence(lit(0), lit(restarts - 1))).alias("restart")
    )
    return repeated.withColumn(
        "given", F.slice(values, col("restart") * width + 1, width)
    )


def _select_seed_points(
    points: DataFrame, given: np.ndarray, ticket: Column
) -> np.ndarray:
    """For each restart, the point with the least ticket."""
    picked = (
        _expand_per_restart(points, given)
        .groupBy("restart")
        .agg(min_by("point", ticket))
    )
    return np.array([point for _, point in sorted(picked.collect())])


def _compute_cluster_sums(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per restart and centre, the number and the sum of the points on its side of the plane between the centres."""
    axes = range(centres.shape[2])
    planes = np.column_stack(
        [centres[:, 1] - centres[:, 0], np.diff((centres**2).sum(axis=2)) / 2]
    )
    side = expr(
        f"int({' + '.join(f'point[{axis}] * given[{axis}]' for axis in axes)} > given[{len(axes)}])"
    )
    totals = expr(f"array({', '.join(f'sum(bigint(point[{axis}]))' for axis in axes)})")
    counts = np.zeros(centres.shape[:2])
    sums = np.zeros_like(centres)
    clusters = (
        _expand_per_restart(points, planes)
        .groupBy("restart", side)
        .agg(count("*"), totals)
    )
    for restart, cluster, *found in clusters.collect():
        counts[restart, cluster], sums[restart, cluster] = found
    return counts, sums
