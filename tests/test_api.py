"""Tests for query sort order, optional filters and errors. Result values are compared with reference SQL elsewhere."""

import datetime as dt

import pytest

from quotemill import plans, schemas
from quotemill.api import get_statements
from quotemill.gold import EXPECTED_COLUMNS
from quotemill.jobs.silver import build_fundamentals
from quotemill.plans.inputs import Inputs
from quotemill.session import create_local_dataframe
from quotemill.sources import statements
from tests.support import column, day, run_reference_sql, make_deliveries_df, rows


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.mark.parametrize(
    ("name", "order", "newest_first"),
    [
        ("get_daily_summary", ["trade_date"], False),
        ("get_ticker_price", ["date"], False),
        ("get_rolling_volatility", ["date"], False),
        ("get_ar1_results", ["date"], False),
        ("get_risk_history", ["date"], False),
        ("get_history", ["price_date"], True),
        ("get_quarterly", ["fiscal_date"], True),
        ("get_tickers", ["ticker"], False),
        ("sentiment_price_view", ["transcript_date"], True),
        ("sentiment_binned_returns", ["sentiment_bucket"], False),
        ("sector_rotation", ["year", "quarter", "momentum_rank"], False),
        ("latest_sector_ranking", ["momentum_rank"], False),
        ("observed_trading_dates", ["date"], False),
        ("list_tickers", ["ticker"], False),
        ("clean_ticker_universe", ["ticker"], False),
    ],
)
def test_results_are_sorted(spark, awkward_dir, name, order, newest_first):
    sort_keys = [
        [row[col_name] for col_name in order]
        for row in plans.catalog()[name](spark, awkward_dir).collect()
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys, reverse=newest_first)


def test_gold_tables_and_views_have_expected_columns(inputs):
    assert {
        name: tuple(inputs.gold[name].columns) for name in EXPECTED_COLUMNS
    } == EXPECTED_COLUMNS


def test_optional_filters(inputs):
    queries = inputs.queries
    assert column(queries.get_snapshot("007"), "ticker") == ["007"]
    assert set(column(queries.get_sentiment_view("zqxa"), "ticker")) == {"zqxa"}
    assert queries.get_tickers().count() > queries.get_tickers("Computing").count()
    assert set(rows(queries.get_sector_rotation(2023, 4), "year", "quarter")) == {
        (2023, 4)
    }
    assert set(column(queries.get_sector_rotation(year=2023), "year")) == {2023, 2024}
    assert rows(queries.get_ticker_price("NOBODY", day(0), day(9))) == []


def test_calendar_queries(inputs):
    queries = inputs.queries
    assert column(queries.get_trading_dates(day(0), day(7)), "date") == [
        day(offset) for offset in (1, 2, 3, 4, 7)
    ]
    assert rows(queries.get_date_range()) == [
        (dt.date(2000, 1, 3), dt.date(2100, 12, 31))
    ]
    assert rows(queries.get_trading_calendar("2024-07-04", "2024-07-04")) == [
        (dt.date(2024, 7, 4), 2024, 3, 7, 4, 3, False, True, "Independence Day")
    ]


def test_sql_parameters_prevent_injection(inputs):
    query = "SELECT ticker FROM V_Ticker_Profile WHERE ticker = ?"
    assert rows(inputs.queries.sql(query, ["007"])) == [("007",)]
    assert rows(inputs.queries.sql(query, ["' OR 'a' = 'a"])) == []


def test_get_statements_excludes_periods_after_cutoff(inputs):
    tables = inputs.fundamentals, inputs.statement_verdicts.limit(0), inputs.listed
    wide_df = get_statements(*tables, "ZQXA", cutoff="2023-06-30")
    expected_rows = [
        row
        for row in run_reference_sql(inputs.data_dir, "fundamentals_as_of").to_pylist()
        if row["ticker"] == "ZQXA"
    ]
    assert wide_df.columns[2:] == sorted(
        {str(row["period_date"]) for row in expected_rows}, reverse=True
    )
    line_items = {(item.report_type, item.metric): item for item in wide_df.collect()}
    assert all(
        line_items[row["report_type"], row["metric"]][str(row["period_date"])]
        == row["value"]
        for row in expected_rows
    )
    assert len(get_statements(*tables, "ZQXA").columns) > len(wide_df.columns)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (("NOBODY",), "not found"),
        (("ZQXA", "monthly"), "freq must be"),
        (("ZQXA", "annual", "2023Q1"), "YYYY-MM-DD"),
    ],
)
def test_get_statements_rejects_invalid_arguments(inputs, arguments, message):
    with pytest.raises(ValueError, match=message):
        get_statements(
            inputs.fundamentals,
            inputs.statement_verdicts.limit(0),
            inputs.listed,
            *arguments
        )


def test_get_statements_raises_on_corrupt_file_but_not_on_missing_or_empty_file(
    spark, store
):
    # Synthetic statements; the annual file is intentionally malformed.
    files_df = make_deliveries_df(
        spark,
        schemas.STATEMENT_FILES,
        ("fundamentals/A/income_quarterly.csv", ",2023-12-31\nTotalRevenue,5"),
        ("fundamentals/A/balance_quarterly.csv", ",2023-12-31"),
        ("fundamentals/A/income_annual.csv", ",2023-12-31\nTotalRevenue,5,6"),
    )
    build_fundamentals(
        store, statements.index_rows(statements.inspect(files_df)), files_df
    )
    tickers_df = create_local_dataframe(spark, [("A",)], "ticker string")
    tables = (
        store.read(schemas.SILVER_FUNDAMENTALS),
        store.read(schemas.UNREADABLE_STATEMENTS),
        tickers_df,
    )
    assert rows(get_statements(*tables, "A")) == [("income", "TotalRevenue", "5")]
    with pytest.raises(
        statements.CorruptStatementError, match="fundamentals/A/income_annual.csv"
    ):
        get_statements(*tables, "A", "annual")
