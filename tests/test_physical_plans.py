"""Tests for physical plan properties that determine scalability on large and skewed data."""

import re

import pytest

from quotemill import plans
from quotemill.operators.keys import broadcast_if_small
from tests.support import data_dir

PER_TICKER_PLANS = [
    "daily_returns",
    "rolling_volatility",
    "momentum_signals",
    "rolling_ar1",
    "trend_regimes",
]
PER_TICKER_PLANS += [
    "max_drawdown",
    "ewma_volatility",
    "latest_quote",
    "garch_volatility",
]
JOIN_PLANS = [
    "fundamental_history",
    "trailing_valuation",
    "sector_rotation",
    "sector_return_cube",
    "sector_heatmap",
]
JOIN_PLANS += [
    "earnings_event_study",
    "reconcile_price_archive",
    "momentum_quintile_returns",
    "silver_coverage",
]
JOIN_PLANS += [
    "scd2_history",
    "price_revisions",
    "price_calendar_gaps",
    "sentiment_return_correlation",
    "market_beta",
]


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that gets a named query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        plans.catalog()[name](session, data_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PER_TICKER_PLANS)
def test_partial_deduplication_runs_before_first_of_two_shuffles(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 2
    assert re.search(r"WindowGroupLimit .* Partial", plan.rpartition("Exchange")[2])


@pytest.mark.parametrize("name", JOIN_PLANS)
def test_join_plans_use_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["ticker_profile", "sector_rotation", "earnings_reaction", "fundamentals_as_of"],
)
def test_unbounded_tables_have_no_broadcast_hint(plan_of, name):
    broadcast_scans = re.findall(
        r"BroadcastExchange.*?FileScan ([^\n]*)", plan_of(name), re.S
    )
    assert all("sentiment_lexicon" in scan for scan in broadcast_scans)


def test_sentiment_scoring_does_not_shuffle_by_word(plan_of):
    assert set(re.findall(r"hashpartitioning\((\w+)", plan_of("score_sentiment"))) == {
        "ticker"
    }


@pytest.mark.parametrize(("size", "is_broadcast"), [(3, True), (4, False)])
def test_broadcast_if_small_respects_row_limit(spark, capsys, size, is_broadcast):
    broadcast_if_small(spark.range(size), max_rows=3).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    "name", ["get_ticker_price", "get_risk_history", "get_history"]
)
def test_ticker_filter_is_pushed_down_but_date_filter_does_not_truncate_history(
    plan_of, name
):
    scans = [
        line
        for line in plan_of(name).splitlines()
        if "FileScan" in line and "raw_price_stream" in line
    ]
    assert scans and all(
        "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ZQXA)]" in scan
        for scan in scans
    )


def test_statements_are_filtered_by_ticker_before_shuffle(plan_of):
    scans = [
        line for line in plan_of("get_quarterly").splitlines() if "FileScan" in line
    ]
    assert ["= ZQXA" in scan for scan in scans] == [True, True]


def test_file_contents_are_not_broadcast_despite_small_size_estimate(spark, capsys):
    plans.companies.quarterly_fundamentals(spark, data_dir("sf0.001")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "adj_close" not in plan_of("rolling_ar1")
    assert "content" not in plan_of("list_transcripts")
    assert "GreaterThanOrEqual(date,2023-01-01)" in plan_of("market_period_kpis")
    assert "StringStartsWith(line,2024-01-16,ZQXA,)" in plan_of("price_lookup")


@pytest.mark.parametrize("name", ["earnings_reaction", "earnings_event_study"])
def test_calls_join_prices_on_ticker_and_date(plan_of, name):
    assert re.search(
        r"Join \[ticker#\d+, (event_)?date#\d+\], \[_right_ticker#\d+, (event_)?date#\d+\]",
        plan_of(name),
    )


@pytest.mark.parametrize(
    "name", ["market_beta", "momentum_quintile_returns", "earnings_event_study"]
)
def test_reused_intermediate_results_are_materialized(plan_of, name):
    assert "raw_price_stream" not in plan_of(name)


@pytest.mark.parametrize("name", ["silver_coverage", "reconcile_price_archive"])
def test_price_log_is_deduplicated_once_and_other_scans_read_only_keys(plan_of, name):
    plan = plan_of(name)
    reads_received_at = [
        "received_at" in line
        for line in plan.splitlines()
        if "raw_price_stream" in line
    ]
    assert sorted(reads_received_at)[-2:] == [False, True]
    assert "price_archive" not in plan


@pytest.mark.parametrize("name", ["dim_ticker", "sector_rotation"])
def test_statements_are_validated_at_scan_when_only_tickers_are_needed(plan_of, name):
    assert not re.search(r"hashpartitioning\(file_id", plan_of(name))
