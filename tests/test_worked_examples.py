"""Tests for the analyses, using small synthetic inputs with hand-calculated results."""

import datetime as dt

from pytest import approx

from quotemill import schemas
from quotemill.operators import (
    calendar,
    coverage,
    earnings,
    fundamentals,
    momentum,
    prices,
    risk,
    sectors,
)
from quotemill.session import create_local_dataframe
from quotemill.sources.landing import Landing
from quotemill.streaming.queue import unannounced_files
from tests.support import (
    make_prices_df,
    day,
    make_deliveries_df,
    make_df,
    timestamp_at_hour,
    make_returns_df,
    rows,
)


def make_price_log_df(spark, *versions):
    """Build a price log from (ticker, day offset, hour received, close) tuples, assigning ids in input order."""
    records = [
        {
            "id": record_id,
            "ticker": ticker,
            "date": day(offset),
            "received_at": timestamp_at_hour(hour),
            "close": close,
        }
        for record_id, (ticker, offset, hour, close) in enumerate(versions)
    ]
    return make_df(spark, schemas.PRICE_LOG, records)


def make_dim_ticker_df(spark, **sector_by_ticker):
    records = [
        {"ticker": ticker, "sector": sector, "is_current": True}
        for ticker, sector in sector_by_ticker.items()
    ]
    return make_df(spark, schemas.DIM_TICKER, records)


def make_statement_cells_df(spark, *cells):
    """Build one company's quarterly statement cells from (metric, period, value, hour received) tuples."""
    common_fields = {"ticker": "A", "report_type": "income", "freq": "quarterly"}
    records = (
        common_fields
        | {
            "metric": metric,
            "period_date": period,
            "value": str(value),
            "received_at": timestamp_at_hour(hour),
        }
        for metric, period, value, hour in cells
    )
    return make_df(spark, schemas.SILVER_FUNDAMENTALS, list(records))


def scores(spark, *call_scores):
    records = [
        {"ticker": ticker, "event_date": day(offset), "sentiment_polarity": score}
        for ticker, offset, score in call_scores
    ]
    return make_df(spark, schemas.SILVER_SENTIMENT, records)


def test_market_beta(spark):
    # Market returns are 1, 2 and 3; A = 1 + 1.5 * market and B = -1 + 0.5 * market.
    result_df = risk.market_beta(
        make_returns_df(spark, {"A": [2.5, 4, 5.5], "B": [-0.5, 0, 0.5]}), min_returns=3
    )
    assert rows(result_df) == [
        approx(("A", 2024, 3, 1, 1.5, 1)),
        approx(("B", 2024, 3, -1, 0.5, 1)),
    ]


def test_sector_heatmap_applies_sector_change_on_effective_date(spark):
    assignments = [("A", "Old", 0), ("A", "New", 2), ("B", "Old", 0)]
    records = [
        {"record_id": n, "ticker": t, "sector": s, "report_date": day(offset)}
        for n, (t, s, offset) in enumerate(assignments)
    ]
    history_df = make_df(spark, schemas.PROFILE_HISTORY, records)
    result_df = sectors.sector_heatmap(
        make_prices_df(spark, A=[10, 11, 22], B=[10, 13, 6.5]), history_df
    )
    assert rows(result_df) == [
        ("New", day(0), approx(1), 1, 1),
        ("Old", day(0), approx(1.2 * 0.5 - 1), 2, 2),
    ]


def test_sector_return_cube(spark):
    cube_df = sectors.sector_return_cube(
        make_returns_df(spark, {"A": [1, 3], "B": [-1]}),
        make_dim_ticker_df(spark, A="X", B="Y"),
    )
    assert cube_df.count() == 9
    assert rows(cube_df.filter("year IS NULL").drop("year", "quarter")) == [
        ("market", None, 3, 2, approx(1), approx(2), approx(2 / 3)),
        ("sector", "X", 2, 1, approx(2), approx(2**0.5), 1),
        ("sector", "Y", 1, 1, approx(-1), None, 0),
    ]


def test_trailing_valuation_requires_four_quarters(spark):
    eps_by_quarter = {day(-272): 1, day(-181): 1, day(-90): 1, day(1): 2}
    cells = [
        (metric, quarter_end, value, 0)
        for quarter_end, eps in eps_by_quarter.items()
        for metric, value in (
            ("BasicEPS", eps),
            ("NetIncome", 10),
            ("TotalRevenue", 50),
        )
    ]
    result_df = fundamentals.trailing_valuation(
        make_prices_df(spark, A=[90, 100]), make_statement_cells_df(spark, *cells)
    )
    assert rows(result_df) == [("A", day(1), 100, day(1), 5, 20, approx(0.2))]


def test_restatements_compare_first_and_last_numeric_values(spark):
    values_by_metric = {
        "Moved": [-10, -99, -5],
        "Restored": [1, 2, "1.0"],
        "Unreadable": [1, "n/a"],
    }
    cells = [
        (metric, day(0), value, hour)
        for metric, values in values_by_metric.items()
        for hour, value in enumerate(values)
    ]
    result_df = fundamentals.restatements(make_statement_cells_df(spark, *cells))
    assert [row[3:] for row in rows(result_df)] == [
        ("Moved", day(0), -10, -5, 0.5, timestamp_at_hour(0), timestamp_at_hour(2))
    ]


def test_event_study(spark):
    # Market returns are 1, 2 and 0, so A's abnormal returns are 1, 3 and -1.
    result_df = earnings.event_study(
        scores(spark, ("A", 1, 0.9)),
        make_returns_df(spark, {"A": [2, 5, -1], "B": [0, -1, 1]}),
        1,
    )
    assert rows(result_df) == [
        ("POSITIVE", -1, 1, 1, 1),
        ("POSITIVE", 0, 1, 3, 4),
        ("POSITIVE", 1, 1, -1, 3),
    ]


def test_sentiment_return_correlation(spark):
    column_names = "sentiment_polarity", "next_1d_return", "next_5d_return"
    calls = [(-1.0, 0.0, 3.0), (0.0, 2.0, 2.0), (1.0, 1.0, 1.0), (0.5, 9.0, None)]
    records = [
        {"ticker": "A", "event_date": day(offset), **dict(zip(column_names, call))}
        for offset, call in enumerate(calls)
    ]
    result_df = earnings.sentiment_return_correlation(
        make_df(spark, schemas.FACT_EARNINGS, records), make_dim_ticker_df(spark, A="X")
    )
    assert rows(result_df) == [approx(("X", 2024, 3, 0.5, -1, 0.5))]


PRICE_VERSIONS = [
    ("A", 0, 20, 10),
    ("A", 0, 21, 10),
    ("A", 0, 90, 13),
    ("A", 1, 60, 7),
    ("A", 2, 99, 8),
]


def test_price_revisions(spark):
    assert rows(prices.price_revisions(make_price_log_df(spark, *PRICE_VERSIONS))) == [
        ("A", 5, 3, 1, 1, 2, 3)
    ]


def test_prices_as_known_at(spark):
    result_df = prices.prices_as_known_at(
        make_price_log_df(spark, *PRICE_VERSIONS), timestamp_at_hour(60)
    )
    assert rows(result_df, "close", "received_at", "revised_later") == [
        (7, timestamp_at_hour(60), False),
        (10, timestamp_at_hour(21), True),
    ]


def test_reconciliation_is_limited_to_common_tickers_and_date_range(spark):
    silver_df = make_prices_df(spark, A=[1, 2, 3, 4, 5, 6], B=[1]).filter("close != 3")
    archive_df = (
        make_prices_df(spark, A=[1, 9, 3, 4, 5])
        .filter("close != 4")
        .selectExpr("*", "1 AS line_no")
    )
    assert rows(
        prices.reconcile_with_archive(silver_df, archive_df),
        "date",
        "finding",
        "archive_close",
        "silver_close",
    ) == [
        (day(1), "differs", 9, 2),
        (day(2), "only_archive", 3, None),
        (day(3), "only_silver", None, 4),
    ]


def test_trend_regimes(spark):
    labelled_closes = [(10, "UP"), (15, "UP"), (9, "DOWN"), (12, "UP")]
    records = [
        ("A", day(offset), close, label)
        for offset, (close, label) in enumerate(labelled_closes)
    ]
    signals_df = create_local_dataframe(
        spark, records, "ticker string, date date, close int, trend_signal string"
    )
    assert [row[1:] for row in rows(momentum.trend_regimes(signals_df))] == [
        (day(0), day(1), "UP", 2, 0.5, "DOWN"),
        (day(2), day(2), "DOWN", 1, 0, "UP"),
        (day(3), day(3), "UP", 1, 0, None),
    ]


def test_silver_coverage(spark):
    sentiment_df = scores(spark, ("A", 0, 0.1), ("C", 0, None))
    silver_dfs = (
        make_prices_df(spark, A=[1, 2], B=[3]),
        make_statement_cells_df(spark, ("Any", day(0), 1, 0)),
        sentiment_df,
    )
    assert rows(coverage.silver_coverage(*silver_dfs)) == [
        ("all", None, 3, 2, 2, 1, 2, 1),
        ("ticker", "A", 2, 1, 2, 1, 1, 1),
        ("ticker", "B", 1, 1, 1, 0, 0, 0),
        ("ticker", "C", 0, 0, 0, 0, 1, 0),
    ]


def test_calendar_coverage_includes_prices_before_date_dimension_start(spark):
    records = [
        {"ticker": "A", "date": date, "close": 1}
        for date in (dt.date(1999, 12, 30), dt.date(2000, 1, 1))
    ]
    result_df = calendar.calendar_coverage(
        make_df(spark, schemas.SILVER_PRICES, records)
    )
    assert rows(
        result_df,
        "year",
        "day",
        "holiday_name",
        "trading_day_offset",
        "tickers",
        "finding",
    ) == [
        (1999, 30, None, 0, 1, None),
        (1999, 31, None, 1, 0, "no_prices"),
        (2000, 1, "New Year's Day", None, 1, "prices_on_closed_day"),
    ]
    assert rows(calendar.calendar_coverage(make_prices_df(spark))) == []


def test_unannounced_files(spark):
    filenames = (
        "price_2024-01-01.csv",
        "price_2024-01-02.csv",
        "price_2024-01-02.csv",
        "notes.txt",
    )
    notifications = [("price_file", filenames[0]), ("transcript_file", filenames[1])]
    records = [
        {"msg_type": msg_type, "payload": f'{{"filepath": "{path}"}}'}
        for msg_type, path in notifications
    ]
    messages_df = make_df(spark, schemas.QUEUE_MESSAGES, records)
    landing = Landing(
        make_deliveries_df(
            spark, schemas.PRICE_FILES, *((filename, "") for filename in filenames)
        )
    )
    assert rows(unannounced_files(messages_df, landing)) == [
        ("price", filenames[1], 2, timestamp_at_hour(3))
    ]
