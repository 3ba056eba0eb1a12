"""Sector inference from return series, using a nearest-centroid classifier.

A ticker's own series is excluded from its sector's centroid before the two are compared, so its own profile
never affects its prediction, and the accuracy over known sectors is a leave-one-out estimate.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.kernels.sectors import find_nearest_sectors, sum_vectors_by_sector
from quotemill.models.vectors import MAX_PARAMETERS, collect_totals
from quotemill.operators.returns import return_series
from quotemill.storage.scratch import materialize


def infer_sectors(
    returns: DataFrame,
    profiles: DataFrame,
    min_returns: int = 60,
    max_parameters: int = MAX_PARAMETERS,
) -> DataFrame:
    """Return each ticker's ``known_sector``, if any, and the ``predicted_sector`` inferred from its returns."""
    known_sectors = profiles.selectExpr("ticker", "sector AS known_sector")
    series = materialize(
        return_series(returns, min_returns).join(known_sectors, "ticker", "left"),
        "series",
    )
    market = (
        series.selectExpr("inline(arrays_zip(days, returns))")
        .groupBy("days")
        .agg(F.avg("returns").alias("mean"))
    )
    market = market.toArrow().sort_by("days")
    axis = market["days"].to_numpy()
    market_returns = market["mean"].to_numpy()
    # Sectors are free text, so there may be too many centroids for one broadcast. If so, split them into hash buckets.
    sector_count = series.agg(F.count_distinct("known_sector")).first()[0]
    num_buckets = max(math.ceil(sector_count * len(axis) / max_parameters), 1)
    matches = (
        _predict_nearest_sector(
            series.filter(F.pmod(F.hash("known_sector"), F.lit(num_buckets)) == bucket),
            series,
            axis,
            market_returns,
        )
        for bucket in range(num_buckets)
    )
    best_sector = F.max(F.struct("score", "sector"))["sector"]
    return (
        reduce(DataFrame.union, matches)
        .groupBy("ticker", "known_sector")
        .agg(best_sector.alias("predicted_sector"))
    )


def _predict_nearest_sector(
    train_df: DataFrame, series: DataFrame, axis: np.ndarray, market_returns: np.ndarray
) -> DataFrame:
    """Find the nearest sector for each row of ``series``, using centroids computed from ``train_df``."""
    partial_sums = train_df.filter("known_sector IS NOT NULL").mapInArrow(
        lambda batches: sum_vectors_by_sector(batches, axis, market_returns),
        "label string, n bigint, total array<double>",
    )
    centroids = collect_totals(partial_sums).sort_by([("label", "descending")])
    broadcast_centroids = series.sparkSession.sparkContext.broadcast(centroids)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_nearest_sectors(
            batches, axis, market_returns, broadcast_centroids.value
        )

    return series.mapInArrow(
        predict_batches,
        "ticker string, known_sector string, sector string, score double",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of tickers that have a known sector and the prediction accuracy on them."""
    return predictions.filter("known_sector IS NOT NULL").selectExpr(
        "count(*) AS tickers", "avg(int(known_sector <=> predicted_sector)) AS accuracy"
    )
