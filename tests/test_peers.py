"""Tests comparing tiled peer searches with brute force, using small blocks so that a group spans many tiles."""

import random

import numpy as np
import pandas as pd
import pytest

from quotemill import plans
from quotemill.models.market_peers import market_peers
from quotemill.operators.components import connected_components
from quotemill.operators.peers import comovement_groups, correlated_peers
from quotemill.session import create_local_dataframe
from tests.support import (
    data_dir,
    run_reference_sql,
    generate_factor_returns,
    make_returns_df,
    rows,
    to_centered_unit_vectors,
)


@pytest.fixture(scope="module")
def series():
    returns = generate_factor_returns(tickers=40, days=90, groups=4, noise=0.6)
    returns["COPY"] = returns["T000"]
    returns["FLAT"] = np.zeros(90)
    returns["STEADY"] = np.full(90, 0.1)
    returns["NEARLY_STEADY"] = 0.1 + returns["T001"] * 1e-5
    returns["BRIEF"] = np.where(np.arange(90) < 59, returns["T002"], np.nan)
    return returns


@pytest.fixture(scope="module")
def correlations(series):
    matrix = (
        pd.DataFrame(series)
        .drop(columns=["FLAT", "STEADY"])
        .corr(min_periods=60)
        .stack()
        .dropna()
    )
    return {pair: value for pair, value in matrix.items() if pair[0] != pair[1]}


def make_single_industry_df(spark, series):
    return create_local_dataframe(
        spark,
        [(ticker, "Chips") for ticker in series],
        "ticker string, industry string",
    )


def compute_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("block_size", [3, 1000])
def test_correlated_peers_match_brute_force(spark, series, correlations, block_size):
    actual = correlated_peers(
        make_returns_df(spark, series),
        make_single_industry_df(spark, series),
        block_size=block_size,
    )
    actual = rows(actual, "ticker", "peer_rank", "peer", "correlation")
    assert all(
        value == pytest.approx(correlations[ticker, peer], abs=1e-8)
        for ticker, _, peer, value in actual
    )
    for ticker in series:
        top_correlations = sorted(
            (value for pair, value in correlations.items() if pair[0] == ticker),
            reverse=True,
        )[:5]
        assert [row[3] for row in actual if row[0] == ticker] == pytest.approx(
            top_correlations, abs=1e-8
        )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_comovement_groups_match_brute_force(spark, series, correlations, block_size):
    component_ids = compute_connected_components(
        pair for pair, value in correlations.items() if value >= 0.8
    )
    group_ids = [component_ids.get(ticker, ticker) for ticker in series]
    actual = comovement_groups(
        make_returns_df(spark, series),
        make_single_industry_df(spark, series),
        block_size=block_size,
    )
    assert 1 < len(set(component_ids.values())) < len(component_ids)
    assert rows(actual) == sorted(
        (ticker, group_id, group_ids.count(group_id))
        for ticker, group_id in zip(series, group_ids)
    )


def test_connected_components_handle_long_chain_and_high_degree_node(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "node int, parent int")
    )
    assert rows(actual) == sorted(
        (node, root)
        for node, root in compute_connected_components(edges).items()
        if node != root
    )


@pytest.mark.parametrize(
    ("tickers", "groups", "block_size", "recall"),
    [(4, 1, 1000, 1), (60, 3, 40, 1), (700, 9, 50, 0.85), (500, 500, 50, 0.85)],
)
def test_market_peers_have_exact_cosine_similarity_and_high_recall(
    spark, tickers, groups, block_size, recall
):
    series = generate_factor_returns(tickers, days=70, groups=groups, noise=1.5)
    vectors = to_centered_unit_vectors(series)
    similarities = pd.DataFrame(
        vectors @ vectors.T - 9 * np.eye(tickers), list(series), list(series)
    )
    returns = make_returns_df(spark, {**series, "FLAT": np.zeros(70)})
    actual = rows(
        market_peers(returns, recall=max(recall, 0.92), block_size=block_size)
    )
    k = min(10, tickers - 1)
    kth_similarity = {
        ticker: similarities[ticker].nlargest(k).min() for ticker in series
    }
    assert [row[:2] for row in actual] == [
        (ticker, rank + 1) for ticker in series for rank in range(k)
    ]
    assert len({(ticker, peer) for ticker, _, peer, _ in actual}) == len(actual)
    assert [row[3] for row in actual] == pytest.approx(
        [similarities.at[ticker, peer] for ticker, _, peer, _ in actual]
    )
    assert (
        np.mean(
            [value >= kth_similarity[ticker] - 1e-12 for ticker, _, _, value in actual]
        )
        >= recall
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_market_peers_recall_on_sample_data(spark, scale):
    returns = run_reference_sql(data_dir(scale), "clean_returns").to_pandas()
    matrix = returns.pivot(index="date", columns="ticker", values="daily_return")
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.nunique() > 1)]
    vectors = to_centered_unit_vectors(
        {ticker: values.to_numpy() for ticker, values in matrix.items()}
    )
    similarities = np.sort(vectors @ vectors.T - 9 * np.eye(len(vectors)))
    kth_similarity = dict(zip(matrix, similarities[:, -min(10, len(vectors) - 1)]))
    actual = rows(
        plans.risk.approx_market_peers(spark, data_dir(scale)), "ticker", "similarity"
    )
    assert len(actual) == len(vectors) * min(10, len(vectors) - 1)
    assert (
        np.mean([value >= kth_similarity[ticker] - 1e-9 for ticker, value in actual])
        >= 0.88
    )
