"""Tests for the calendar, company, fundamentals, market, sector and sentiment operators on hand-computed cases."""

import datetime as dt

import pytest

from quotemill import schemas
from quotemill.operators import (
    calendar,
    companies,
    earnings,
    english,
    fundamentals,
    market,
    sectors,
    sentiment,
)
from quotemill.session import create_local_dataframe
from tests.awkward import LEXICON
from tests.support import (
    assert_same_rows,
    make_prices_df,
    column,
    day,
    run_reference_sql,
    make_df,
    rows,
)

OPEN_END_DATE = dt.date(2099, 12, 31)


def test_dim_date_matches_reference_sql(spark, tmp_path):
    dim_date_df = calendar.dim_date(spark)
    assert dim_date_df.count() == 36_890
    assert_same_rows(dim_date_df, run_reference_sql(str(tmp_path), "dim_date"))


def test_dim_date_accepts_custom_holidays(spark):
    dim_date_df = calendar.dim_date(
        spark, "2024-01-01", "2024-01-03", [calendar.Holiday("Closure", month=1, day=2)]
    )
    assert rows(dim_date_df, "date", "holiday_name", "trading_day_offset") == [
        (day(0), None, 0),
        (day(1), "Closure", None),
        (day(2), None, 1),
    ]


def make_profile_history_df(spark, *sectors_by_year):
    records = [
        dict(
            record_id=year,
            ticker="A",
            company_name=str(year),
            sector=sector,
            report_date=dt.date(year, 1, 1),
        )
        for year, sector in enumerate(sectors_by_year, 2019)
    ]
    return make_df(spark, schemas.PROFILE_HISTORY, records)


def test_valid_from_uses_last_record_for_scd2_and_first_for_contiguous_versions(spark):
    profiles_df = make_profile_history_df(spark, "Fuel", "Fuel", "Power")
    current_version = (dt.date(2021, 1, 1), OPEN_END_DATE, True)
    for versions_df, year in (
        (companies.scd2_history(profiles_df), 2020),
        (companies.contiguous_versions(profiles_df), 2019),
    ):
        expired_version = (dt.date(year, 1, 1), dt.date(2020, 12, 31), False)
        assert rows(versions_df, "valid_from", "valid_to", "is_current") == [
            expired_version,
            current_version,
        ]


@pytest.mark.parametrize(
    ("history", "names"),
    [
        ("ABA", ["2019", "2020", "2021"]),
        ("AAA", ["2019"]),
        ([None, None], ["2019"]),
        ("aA", ["2019", "2020"]),
    ],
)
def test_scd2_creates_version_only_when_sector_changes(spark, history, names):
    assert (
        column(
            companies.scd2_history(make_profile_history_df(spark, *history)).orderBy(
                "version"
            ),
            "company_name",
        )
        == names
    )


def make_fundamentals_df(spark, *metric_rows):
    columns = "period_date", "freq", "metric", "value"
    records = [
        {"ticker": "A", "report_type": "income", **dict(zip(columns, row))}
        for row in metric_rows
    ]
    return make_df(spark, schemas.SILVER_FUNDAMENTALS, records)


def test_dim_ticker_falls_back_to_ticker_list_only_when_fundamentals_are_empty(spark):
    tickers_df = create_local_dataframe(spark, [("B",), ("C",)], "ticker string")
    profiles_df = make_df(
        spark, schemas.PROFILE_HISTORY, [{"ticker": "B", "sector": "Fuel"}]
    )
    columns = "ticker", "company_name", "sector"
    assert rows(
        companies.dim_ticker(make_fundamentals_df(spark), profiles_df, tickers_df),
        *columns,
    ) == [
        ("B", None, "Fuel"),
        ("C", "C", "Unknown"),
    ]
    assert rows(
        companies.dim_ticker(make_fundamentals_df(spark, ()), profiles_df, tickers_df),
        *columns,
    ) == [("A", "A", "Unknown")]


def test_annual_and_quarterly_metrics_merge_unless_frequency_is_specified(spark):
    fundamentals_df = make_fundamentals_df(
        spark,
        (day(0), "annual", "TotalRevenue", "400"),
        (day(0), "quarterly", "TotalRevenue", "100"),
        (day(9), "quarterly", "Other", "1"),
    )
    assert rows(
        fundamentals.quarterly_fundamentals(fundamentals_df), "freq", "revenue"
    ) == [
        ("quarterly", None),
        ("quarterly", 400),
    ]
    assert rows(
        fundamentals.quarterly_fundamentals(fundamentals_df, "quarterly"), "revenue"
    ) == [(None,), (100,)]


@pytest.mark.parametrize(
    ("lag", "revenues"), [(0, [None, 5, 5, None, None]), (2, [None, None, None, 5, 5])]
)
def test_as_of_join_uses_whole_statement_without_lookahead(spark, lag, revenues):
    fundamentals_df = make_fundamentals_df(
        spark,
        (day(1), "annual", "TotalRevenue", "5"),
        (day(3), "annual", "NetIncome", "1"),
    )
    history_df = fundamentals.fundamental_history(
        make_prices_df(spark, A=[1] * 5),
        fundamentals.quarterly_fundamentals(fundamentals_df),
        lag,
    )
    assert column(history_df.orderBy("price_date"), "revenue") == revenues


def test_sectors_with_equal_returns_share_rank(spark):
    # The first quarter has 91 days.
    closes_by_ticker = {
        "A": [0.1] * 94,
        "B": [33.7] * 98,
        "C": [2] * 91 + [1],
        "D": [None] * 91 + [1],
    }
    dim_ticker_df = make_df(
        spark,
        schemas.DIM_TICKER,
        [
            {"ticker": ticker, "sector": ticker, "is_current": True}
            for ticker in closes_by_ticker
        ],
    )
    ranking_df = sectors.latest_quarter(
        sectors.sector_rotation(
            make_prices_df(spark, **closes_by_ticker), dim_ticker_df
        )
    )
    assert rows(ranking_df, "sector", "qoq_return", "momentum_rank") == [
        ("A", 0, 1),
        ("B", 0, 1),
        ("C", -0.5, 3),
        ("D", None, 4),
    ]


def test_volume_overflow_yields_null_totals_without_raising(spark):
    volumes = [("A", 0, 2**63 - 1), ("B", 0, 1), ("A", 1, 7), ("A", 100, 5)]
    prices_df = make_df(
        spark,
        schemas.SILVER_PRICES,
        [dict(ticker=ticker, date=day(n), volume=v) for ticker, n, v in volumes],
    )
    quarterly_df = sectors.sector_quarterly(
        prices_df, make_df(spark, schemas.DIM_TICKER, [])
    )
    assert rows(quarterly_df, "quarter", "total_volume") == [(1, None), (2, 5)]
    assert column(
        market.market_totals(prices_df).orderBy("trade_date"), "total_volume"
    ) == [None, 7, 5]


def make_calls_df(spark, *texts):
    records = [
        {"ticker": "A", "event_date": day(n), "call_id": n, "text": text}
        for n, text in enumerate(texts)
    ]
    return make_df(spark, schemas.CALL_LIBRARY, records).drop("file_name")


def scores(scored_df) -> list[tuple]:
    return [
        row[1:]
        for row in rows(
            scored_df, "event_date", "sentiment_polarity", "sentiment_subjectivity"
        )
    ]


def test_negators_and_intensifiers(spark):
    cases = {
        "Good, BAD": (-0.125, 0.5),
        "not...\n(7) good": (-0.25, 0.5),
        "not very good": (-0.5, 1),
        "very not good": (-0.25, 0.5),
        "not so good": (0.5, 0.5),
        "not very very good": (1, 1),
        "very superb, bad": (0.625, 1),
        "goodness 42": (0, 0),
        " \n": (None, None),
        None: (None, None),
        "filler " * 50_000 + "bad": (-0.75, 0.5),
    }
    lexicon_df = create_local_dataframe(spark, LEXICON, schemas.SENTIMENT_LEXICON.ddl)
    assert scores(
        sentiment.score_texts(make_calls_df(spark, *cases), lexicon_df)
    ) == list(cases.values())


def test_neutral_bucket_bounds_are_inclusive(spark):
    earnings_df = make_df(
        spark,
        schemas.FACT_EARNINGS,
        [{"sentiment_polarity": value} for value in (0.2, -0.2, 0.21, None)],
    )
    binned_df = earnings.sentiment_binned_returns(earnings_df)
    assert rows(binned_df, "sentiment_bucket", "transcript_count") == [
        ("NEUTRAL", 2),
        ("POSITIVE", 1),
    ]


def test_score_english_handles_inflections_and_negative_contractions(spark):
    texts = (
        "Margins improved.",
        "A worrying, worried team.",
        "It wasn’t great.",
        "Terribly run.",
        "The call ends.",
        "",
    )
    polarities = [
        polarity
        for polarity, _ in scores(english.score_english(make_calls_df(spark, *texts)))
    ]
    assert polarities == [0.4, -0.55, -0.375, -0.9, 0, None]


def test_analyzer_failure_yields_null_scores(spark):
    scored_df = english.score_with_analyzer(
        make_calls_df(spark, "4", "0", " ", None), lambda text: (1 / int(text), 1)
    )
    assert scores(scored_df) == [(0.25, 1), (None, None), (None, None), (None, None)]
