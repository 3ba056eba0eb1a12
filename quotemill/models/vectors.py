"""Helpers for materializing and aggregating return series in multi-pass linear algebra."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.returns import return_series
from quotemill.session import run_concurrently
from quotemill.storage.scratch import materialize

# Maximum number of elements in a parameter matrix that is collected or broadcast: 32 MiB of doubles.
MAX_PARAMETERS = 4 * 1024 * 1024


class SeriesTable(NamedTuple):
    """Materialized ``return_series`` rows, their row count, and the sorted union of the days they cover."""

    rows: DataFrame
    size: int
    axis: np.ndarray


def store_series(series: DataFrame) -> SeriesTable:
    """Materialize the series and collect their distinct days, which are bounded by the calendar's size."""
    series_df = materialize(series, "series")
    days = series_df.select(F.explode("days").alias("day")).distinct()
    row_count, axis = run_concurrently(
        series_df.sparkSession, [series_df.count, days.toArrow]
    )
    return SeriesTable(series_df, row_count, np.sort(axis["day"].to_numpy()))


def store_non_constant_series(returns: DataFrame, min_returns: int) -> SeriesTable:
    """Materialize the non-constant series that have at least ``min_returns`` returns."""
    return store_series(
        return_series(returns, min_returns).filter(
            "array_min(returns) < array_max(returns)"
        )
    )


def array_sum(column: str) -> Column:
    """Return an aggregate expression for the element-wise sum of equal-length arrays."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def collect_totals(partial_sums: DataFrame) -> pa.Table:
    """Merge and collect the partial sums from ``sum_vectors_by_label``. Labels must have low cardinality."""
    return (
        partial_sums.groupBy("label")
        .agg(F.sum("n").alias("n"), array_sum("total").alias("total"))
        .toArrow()
    )
