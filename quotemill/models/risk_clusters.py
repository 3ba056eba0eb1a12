"""Risk profiles: k-means on each ticker's standardized mean return and volatility.

The result must be deterministic and have no empty clusters, which random initialization does not guarantee.
Centers are therefore initialized from a fixed-size histogram, then refined by Lloyd's algorithm on all points.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotemill.functions.numeric import annual_return, annualize_volatility
from quotemill.storage.scratch import materialize

# Bins are evenly spaced in the arctangent of each coordinate, so the histogram has at most 202 x 202 bins.
_BINS_PER_RADIAN = 64
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 300


def cluster_risk_profiles(
    returns: DataFrame, clusters: int = 5, min_returns: int = 60
) -> DataFrame:
    """Return each ticker's annualized return, volatility and cluster, numbered from 1 by ascending volatility."""
    points = _standardized_points(returns, min_returns)
    initial_centers = _initialize_centers(points, clusters)
    cluster_no = F.lit(1)
    if len(initial_centers):
        centers, means = _run_kmeans(points, initial_centers, clusters)
        volatility_ranks = np.lexsort(means.T).argsort() + 1
        cluster_no = F.lit(volatility_ranks.tolist())[
            _nearest_center(centers)["cluster"]
        ]
    return points.select(
        "ticker", "annual_return", "annual_vol", cluster_no.alias("cluster_no")
    )


def _standardized_points(returns: DataFrame, min_returns: int) -> DataFrame:
    ticker_stats = returns.groupBy("ticker").agg(
        F.count("*").alias("n_obs"),
        F.expr(annual_return("avg(daily_return)")).alias("annual_return"),
        F.expr(annualize_volatility("var_samp(daily_return)")).alias("annual_vol"),
    )
    ticker_stats = materialize(
        ticker_stats.filter(F.col("n_obs") >= min_returns), "risk"
    )
    features = {"x": F.round("annual_return", 12), "y": F.round("annual_vol", 12)}
    scaling_params = ticker_stats.select(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in features.values())
    ).first()
    return ticker_stats.withColumns(
        {
            axis: (
                (value - _round_statistic(mean)) / _round_statistic(stddev)
                if stddev
                else F.lit(0.0)
            )
            for (axis, value), (mean, stddev) in zip(features.items(), scaling_params)
        }
    )


def _round_statistic(statistic: float) -> float:
    """Round to 10 significant digits; later digits depend on summation order and could affect tie-breaking."""
    return float(f"{statistic:.10g}")


def _exact_mean(axis: str) -> Column:
    return F.expr(f"double(avg(CAST({axis} AS decimal(28,18))))")


def _initialize_centers(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Run weighted k-means on the histogram, adding one center at a time at the bin with the largest error."""
    bins = [
        F.floor(F.atan(axis) * _BINS_PER_RADIAN).alias(f"{axis}_bin")
        for axis in ("x", "y")
    ]
    histogram = sorted(
        points.groupBy(*bins)
        .agg(_exact_mean("x"), _exact_mean("y"), F.count("*"))
        .collect()
    )
    if not histogram:
        return np.empty((0, 2))
    bin_means = np.array(histogram)[:, 2:4]
    weights = np.array(histogram)[:, 4]
    centers = np.average(bin_means, axis=0, weights=weights)[None]
    for _ in range(min(num_clusters, len(bin_means)) - 1):
        errors = weights * ((bin_means[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
        centers = np.vstack([centers, bin_means[errors.argmax()]])
        for _ in range(_MAX_ITERATIONS):
            labels = ((bin_means[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            member_weights = (np.unique(labels)[:, None] == labels) * weights
            centers, prev_centers = (
                member_weights @ bin_means / member_weights.sum(axis=1, keepdims=True),
                centers,
            )
            if np.array_equal(centers, prev_centers):
                break
    return centers


def _run_kmeans(
    points: DataFrame, centers: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until almost no points are reassigned. Return the assignment centers and their clusters' means."""
    prev_centers = None
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = _lloyd_step(points, centers, prev_centers)
        if sum(row.moved for row in cluster_stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.members for row in cluster_stats
        ):
            return prev_centers, centers
        means = np.array([row.mean for row in cluster_stats])
        outliers = [row.outlier for row in cluster_stats if row.outlier]
        if len(means) < num_clusters and outliers:
            prev_centers = None
            centers = np.vstack([means, max(outliers)[1:]])
        else:
            prev_centers = centers[[row.cluster for row in cluster_stats]]
            centers = means
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")


def _lloyd_step(
    points: DataFrame, centers: np.ndarray, prev_centers: np.ndarray | None
) -> list[Row]:
    """Return each cluster's mean, size, count of newly assigned points and farthest point (null if all coincide)."""
    is_reassigned = (
        F.lit(True)
        if prev_centers is None
        else _nearest_center(prev_centers)["cluster"] != F.col("nearest.cluster")
    )
    return sorted(
        points.withColumn("nearest", _nearest_center(centers))
        .groupBy("nearest.cluster")
        .agg(
            F.array(_exact_mean("x"), _exact_mean("y")).alias("mean"),
            F.count("*").alias("members"),
            F.count_if(is_reassigned).alias("moved"),
            F.expr(
                "IF(min(x) < max(x) OR min(y) < max(y), max(struct(nearest.distance, x, y)), NULL) AS outlier"
            ),
        )
        .collect()
    )


def _nearest_center(centers: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and that center's index as ``cluster``."""
    distance_exprs = (
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS distance, {index} AS cluster)"
        for index, (x, y) in enumerate(centers.tolist())
    )
    return F.expr(f"array_min(array({', '.join(distance_exprs)}))")
