"""Find industry peers with correlated returns. Both the top-k search and the clustering are exact; see ``tiles``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.kernels.similarity import find_most_correlated, find_spanning_edges
from quotemill.operators.components import connected_components
from quotemill.operators.keys import broadcast_if_small
from quotemill.operators.returns import return_series
from quotemill.operators.tiles import BLOCK_SIZE, compare_within_groups
from quotemill.storage.scratch import materialize


def correlated_peers(
    returns: DataFrame,
    profiles: DataFrame,
    top_k: int = 5,
    min_days: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's ``top_k`` most correlated industry peers with at least ``min_days`` overlapping days."""
    candidates = compare_within_groups(
        _filter_comparable_series(_series_with_industry(returns, profiles), min_days),
        "industry",
        lambda tile, left, right: find_most_correlated(
            tile, left, right, top_k, min_days
        ),
        "ticker string, peer string, score double, shared_days bigint, industry string",
        block_size,
    )
    return top_peers(candidates, top_k).selectExpr(
        "ticker", "peer", "industry", "peer_rank", "shared_days", "score AS correlation"
    )


def top_peers(candidates: DataFrame, top_k: int) -> DataFrame:
    """Rank each ticker's candidates by descending ``score``, breaking ties by ``peer``, and keep the ``top_k``."""
    rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("score"), "peer")
    )
    return candidates.withColumn("peer_rank", rank).filter(F.col("peer_rank") <= top_k)


def comovement_groups(
    returns: DataFrame,
    profiles: DataFrame,
    threshold: float = 0.8,
    min_days: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find connected components of highly correlated tickers within an industry, labeled by their minimum ticker."""
    series_df = _series_with_industry(returns, profiles)
    edges_df = compare_within_groups(
        _filter_comparable_series(series_df, min_days),
        "industry",
        lambda _, left, right: find_spanning_edges(left, right, threshold, min_days),
        "node string, parent string",
        block_size,
    )
    components_df = connected_components(edges_df)
    sizes_df = components_df.groupBy(F.col("parent").alias("group_ticker")).agg(
        F.count("*").alias("others")
    )
    return (
        series_df.join(components_df, F.col("ticker") == F.col("node"), "left")
        .selectExpr("ticker", "coalesce(parent, ticker) AS group_ticker")
        .join(broadcast_if_small(sizes_df), "group_ticker", "left")
        .selectExpr("ticker", "group_ticker", "coalesce(others, 0) + 1 AS group_size")
    )


def _series_with_industry(returns: DataFrame, profiles: DataFrame) -> DataFrame:
    return materialize(
        return_series(returns).join(
            profiles.select("ticker", "industry"), "ticker", "left"
        ),
        "series",
    )


def _filter_comparable_series(series_df: DataFrame, min_days: int) -> DataFrame:
    return series_df.filter(
        F.col("industry").isNotNull() & (F.col("n_obs") >= min_days)
    )
