"""Approximate nearest-neighbor search over all tickers' return series, using an inverted file (IVF) index.

Series are clustered into IVF cells. Each ticker is indexed in its nearest cell and probes its few nearest
cells, where exact cosine similarities are computed block by block. The number of probes needed to reach
the target recall depends on the data, so it is estimated first by running an exact search for a sample
of tickers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.kernels.series import (
    matrix_to_list_array,
    flatten_column,
    split_batches,
    normalize_rows,
    sum_vectors_by_label,
    to_unit_vectors,
)
from quotemill.kernels.similarity import top_k_indices, find_most_similar
from quotemill.models.vectors import (
    SeriesTable,
    collect_totals,
    store_non_constant_series,
)
from quotemill.operators.peers import top_peers
from quotemill.operators.tiles import BLOCK_SIZE, compare_across_blocks
from quotemill.session import create_local_dataframe
from quotemill.storage.scratch import materialize

_KMEANS_ITERATIONS = 4
_SCHEMA = "ticker string, peer_rank int, peer string, similarity double"


def market_peers(
    returns: DataFrame,
    count: int = 10,
    min_returns: int = 60,
    recall: float = 0.92,
    trial_tickers: int = 256,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's approximate top ``count`` peers with exact cosine similarities, targeting ``recall``.

    The index is trained on all series. N series yield about sqrt(N) / 2 cells, whose centroids are broadcast.
    """
    series = store_non_constant_series(returns, min_returns)
    if series.size < 2:
        return create_local_dataframe(returns.sparkSession, [], _SCHEMA)
    indexed_series = _assign_ivf_cells(series, count, recall, trial_tickers)
    candidates = compare_across_blocks(
        indexed_series.selectExpr(
            "ticker", "days", "returns", "explode(cells) AS cell"
        ),
        indexed_series.selectExpr("ticker", "days", "returns", "cells[0] AS cell"),
        "cell",
        lambda _, queries, members: find_most_similar(queries, members, count),
        "ticker string, peer string, score double",
        block_size,
    )
    return top_peers(candidates, count).selectExpr(
        "ticker", "peer_rank", "peer", "score AS similarity"
    )


def _assign_ivf_cells(
    series: SeriesTable, count: int, recall: float, trial_tickers: int
) -> DataFrame:
    """Add a ``cells`` column listing the cells to probe, starting with the ticker's own cell."""
    axis = series.axis
    centroids = _fit_centroids(series, count + 1)
    num_probes = _estimate_num_probes(
        series,
        _sample_series(series, trial_tickers, "trials"),
        centroids,
        count,
        recall,
    )
    broadcast_centroids = series.rows.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            nearest_cells = np.argsort(
                -to_unit_vectors(batch, axis) @ broadcast_centroids.value.T,
                axis=1,
                kind="stable",
            )
            yield batch.append_column(
                "cells",
                matrix_to_list_array(nearest_cells[:, :num_probes].astype(np.int32)),
            )

    schema = "ticker string, n_obs bigint, days array<int>, returns array<double>, cells array<int>"
    return materialize(series.rows.mapInArrow(assign_cells, schema), "cells")


def _sample_series(series: SeriesTable, size: int, seed: str) -> np.ndarray:
    """Deterministically sample up to ``size`` series as unit vectors. Only tickers are sorted and broadcast."""
    sampled_tickers = (
        series.rows.select("ticker")
        .orderBy(F.xxhash64(F.lit(seed), "ticker"), "ticker")
        .limit(size)
    )
    return to_unit_vectors(
        series.rows.join(F.broadcast(sampled_tickers), "ticker")
        .toArrow()
        .sort_by("ticker"),
        series.axis,
    )


def _fit_centroids(series: SeriesTable, min_members: int) -> np.ndarray:
    """Fit centroids with spherical k-means, dropping cells too small to give their members a full peer list."""
    centroids = _sample_series(series, math.isqrt(series.size) // 2 + 1, "centers")
    for _ in range(_KMEANS_ITERATIONS):
        cells = _sum_by_cell(series.rows, series.axis, centroids).sort_by("label")
        sizes = cells["n"].to_numpy()
        cells = (
            cells.filter(sizes >= min_members)
            if sizes.max() >= min_members
            else cells.slice(0, 1)
        )
        retained_centroids = centroids[cells["label"].to_numpy()]
        centroids = normalize_rows(
            flatten_column(cells, "total").reshape(retained_centroids.shape)
        )
    return retained_centroids


def _sum_by_cell(df: DataFrame, axis: np.ndarray, centroids: np.ndarray) -> pa.Table:
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_nearest_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vectors = to_unit_vectors(batch, axis)
            yield sum_vectors_by_label(
                pa.array((vectors @ broadcast_centroids.value.T).argmax(axis=1)),
                vectors,
            )

    totals = collect_totals(
        df.mapInArrow(
            sum_by_nearest_centroid, "label bigint, n bigint, total array<double>"
        )
    )
    broadcast_centroids.destroy()
    return totals


def _estimate_num_probes(
    series: SeriesTable,
    queries: np.ndarray,
    centroids: np.ndarray,
    count: int,
    recall: float,
) -> int:
    """Estimate how many cells the sample queries must probe to find a ``recall`` fraction of their exact top peers."""
    probe_ranks = np.argsort(np.argsort(-queries @ centroids.T, axis=1), axis=1) + 1
    axis = series.axis
    broadcast_arrays = series.rows.sparkSession.sparkContext.broadcast(
        (queries, centroids, probe_ranks)
    )

    def find_exact_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_vectors, centroid_vectors, cell_ranks = broadcast_arrays.value
        for batch in split_batches(batches):
            vectors = to_unit_vectors(batch, axis)
            scores = query_vectors @ vectors.T
            cell_ids = (vectors @ centroid_vectors.T).argmax(axis=1)
            query_idx, peer_idx = top_k_indices(scores, count + 1)
            columns = {
                "ticker": query_idx,
                "peer": batch["ticker"].take(peer_idx),
                "score": scores[query_idx, peer_idx],
            }
            yield pa.record_batch(
                {**columns, "probes": cell_ranks[query_idx, cell_ids[peer_idx]]}
            )

    neighbors = series.rows.mapInArrow(
        find_exact_neighbors, "ticker bigint, peer string, score double, probes bigint"
    )
    # The ticker column holds the query index here. Skip rank 1, since each query's best match is itself.
    required_probes = (
        top_peers(neighbors, count + 1)
        .filter("peer_rank > 1")
        .agg(F.percentile("probes", recall))
        .first()[0]
    )
    broadcast_arrays.destroy()
    return math.ceil(required_probes)
