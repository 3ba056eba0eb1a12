"""Tests for returns, rolling statistics and data quality rules against hand-calculated results."""

import math

import numpy as np
import pytest

from quotemill import schemas
from quotemill.operators import calendar, market, momentum, prices, quality, risk
from quotemill.operators.keys import with_slice
from quotemill.operators.moments import WindowMoments, with_rolling_moments
from quotemill.operators.returns import daily_returns
from tests.support import (
    make_prices_df,
    column,
    day,
    make_df,
    timestamp_at_hour,
    make_returns_df,
    rows,
)


def test_latest_prices_keeps_entire_latest_record(spark):
    versions = [(9, 1, None, 5), (1, 2, None, 6), (2, 2, None, None)]
    records = [
        {
            "id": n,
            "date": day(0),
            "received_at": timestamp_at_hour(hour),
            "file_id": file_id,
            "close": close,
        }
        for n, hour, file_id, close in versions
    ]
    assert rows(
        prices.latest_prices(make_df(spark, schemas.BRONZE_PRICES, records)),
        "id",
        "close",
    ) == [(2, None)]
    records.append(
        {
            "id": -4,
            "date": day(0),
            "received_at": timestamp_at_hour(2),
            "file_id": -1,
            "close": 7,
        }
    )
    assert rows(
        prices.latest_prices(make_df(spark, schemas.BRONZE_PRICES, records)), "close"
    ) == [(7,)]


def test_zero_and_null_closes_yield_null_returns_without_dropping_rows(spark):
    returns_df = daily_returns(
        make_prices_df(spark, A=[100, 0, 50, None, 60, 150])
    ).orderBy("date")
    assert column(returns_df, "daily_return") == [None, -1, None, None, None, 1.5]
    assert column(returns_df, "next_5d_return") == [0.5, *[None] * 5]


def test_volatility_needs_only_two_returns(spark):
    volatility_df = risk.rolling_volatility(
        daily_returns(make_prices_df(spark, A=[100, 110, 99]))
    )
    assert rows(volatility_df) == [("A", day(2), 99, 2.244994, 2.244994, 0)]


def test_momentum_signals_for_steady_uptrend(spark):
    assert rows(momentum.momentum_signals(make_prices_df(spark, A=range(1, 62)))) == [
        ("A", day(60), 61, 0.089286, 0.487805, 60, 0.184466, 0.936508, "STRONG_UPTREND")
    ]


def test_rolling_ar1_for_alternating_series(spark):
    ar1_df = risk.rolling_ar1(
        daily_returns(make_prices_df(spark, A=([100, 200] * 12)[:23]))
    )
    assert rows(ar1_df, "alpha_ar1", "beta_ar1", "r_squared_ar1", "n_obs") == [
        (0.5, -1, 1, 20)
    ]


def test_constant_prices_do_not_raise(spark):
    returns_df = daily_returns(make_prices_df(spark, A=[33.33] * 61))
    assert set(
        rows(
            risk.rolling_volatility(returns_df),
            "annualized_vol_20d",
            "annualized_vol_60d",
        )
    ) == {(0, 0)}
    assert rows(momentum.momentum_signals(returns_df), "trend_signal") == [("NEUTRAL",)]
    assert (
        rows(risk.rolling_ar1(returns_df), "alpha_ar1", "beta_ar1", "r_squared_ar1")
        == [(None, None, None)] * 39
    )


def test_rolling_ar1_is_null_for_constant_nonzero_returns(spark):
    constant_returns_df = make_returns_df(spark, {"A": [0.1] * 80}).selectExpr(
        "*", "1 AS close"
    )
    assert set(column(risk.rolling_ar1(constant_returns_df), "beta_ar1")) == {None}


@pytest.mark.parametrize("length", [2, 7, 11, 20, 60, 63])
def test_rolling_moments_match_numpy_even_after_outlier_leaves_window(spark, length):
    values = np.random.default_rng(length).normal(0, 0.01, 150)
    values[3] = 1e12
    moments_df = with_rolling_moments(
        make_returns_df(spark, {"A": values}), ["daily_return"], [length]
    ).orderBy("date")
    variances = column(
        moments_df.selectExpr(
            f"{WindowMoments(length).variance('daily_return')} AS variance"
        ),
        "variance",
    )
    expected = [values[max(end - length, 0) : end].var(ddof=1) for end in range(2, 151)]
    assert variances[0] is None
    assert variances[1:] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(("decay", "length"), [(0.94, 16_000), (0.001, 300)])
def test_ewma_volatility_matches_recursive_formula_across_blocks(spark, decay, length):
    values = np.random.default_rng(1).normal(0, 0.02, length)
    variances = [values[0] ** 2]
    for value in values[1:]:
        variances.append(decay * variances[-1] + (1 - decay) * value**2)
    result_df = risk.ewma_volatility(
        make_returns_df(spark, {"A": values}), decay
    ).orderBy("date")
    assert column(result_df, "ewma_vol") == pytest.approx(
        [math.sqrt(252 * variance) for variance in variances], rel=1e-9
    )


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    assert rows(
        risk.max_drawdown(
            make_prices_df(spark, A=[8, 8, 4, -1, 8, 16, 8], B=[1, 2], C=[0], D=[2, 1])
        )
    ) == [
        ("A", -0.5, day(0), day(2), day(4)),
        ("B", 0, None, None, None),
        ("D", -0.5, day(0), day(1), None),
    ]


def test_tied_momentum_values_share_a_quintile(spark):
    closes_by_ticker = {
        "A": [10, 5],
        "B": [3, 3.3],
        "C": [7, 7.7],
        "D": [10, 11],
        "E": [10, 11.000001],
    }
    quintiles_df = momentum.momentum_quintile_returns(
        make_prices_df(spark, **closes_by_ticker), lookback=1
    )
    assert rows(quintiles_df, "quintile", "tickers") == [(1, 1), (2, 3), (5, 1)]


def test_single_row_can_violate_multiple_quality_rules(spark):
    row = {"ticker": "A", "date": day(0), "open": 10, "high": 9, "low": 11, "close": 10}
    issues_df = quality.price_quality_issues(
        make_df(spark, schemas.SILVER_PRICES, [row])
    )
    assert rows(issues_df, "rule_name", "issue_details") == [
        ("high_gte_close", "high=9.000000 close=10.000000"),
        ("high_gte_low", "high=9.000000 low=11.000000"),
        ("high_gte_open", "high=9.000000 open=10.000000"),
        ("low_lte_close", "low=11.000000 close=10.000000"),
        ("low_lte_open", "low=11.000000 open=10.000000"),
    ]
    assert set(column(issues_df, "record_payload")) == {"A|2024-01-01"}


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, None, None)),
        ([4], (1, 4, None)),
        ([4, 9, 5], (3, 5, 25)),
        ([0, 5], (2, 5, None)),
        ([4, None], (2, None, None)),
    ],
)
def test_period_kpis(spark, values, expected):
    assert rows(
        market.period_kpis(market.market_totals(make_prices_df(spark, A=values)))
    ) == [expected]


def test_null_close_does_not_interrupt_stale_run(spark):
    runs_df = quality.stale_runs(
        make_prices_df(spark, A=[5, 5, None, 5, 6, 5, 5]), min_days=3
    )
    assert rows(runs_df) == [("A", day(0), day(3), 3, 5)]


def test_suspected_splits_excludes_bad_prices_and_crashes(spark):
    close_pairs = [
        (100, 50),
        (100, 50),
        (50, 50),
        (50, 50),
        (500, 50),
        (50, 50),
        (50, 50),
        (5, 5),
        (5, 5),
    ]
    quotes = [
        dict(ticker="A", date=day(n), close=close, adj_close=adj_close)
        for n, (close, adj_close) in enumerate(close_pairs)
    ]
    assert rows(
        quality.suspected_splits(make_df(spark, schemas.SILVER_PRICES, quotes))
    ) == [("A", day(2), 2, -0.5)]


def test_weekend_close_does_not_interrupt_price_gap(spark):
    # Day 0 is New Year's Day, a Monday; days 5 and 6 are the weekend.
    prices_df = make_prices_df(
        spark, A=[1, None, 1, 1, None, 1, 1, None, 1, None], B=[1] * 10
    )
    gaps_df = calendar.price_gaps(
        prices_df.filter(f"date != '{day(7)}'"),
        prices_df,
        calendar.dim_date(spark, day(0), day(9)),
    )
    assert rows(gaps_df) == [
        ("A", day(1), day(1), 1, 1),
        ("A", day(4), day(7), 2, 1),
        ("B", day(7), day(7), 1, 0),
    ]


def test_hot_key_is_split_into_small_contiguous_slices(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id % 2 AS time", "id"
    )
    hot_key_df = with_slice(skewed_df, ["key"], ("time", "id")).filter("key IS NULL")
    slices = column(hot_key_df.orderBy("time", "id"), "slice")
    assert len(slices) == 10_000
    assert slices == sorted(slices)
    assert np.bincount(slices).max() < 2_500
