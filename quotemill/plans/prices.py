"""Plans for prices, returns, market-wide aggregates and price feed audits."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import calendar, coverage, prices, quality
from quotemill.plans.inputs import DEFAULT_END, DEFAULT_START, DEFAULT_TICKER, Inputs


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price fact table with previous close, daily return and forward returns."""
    return Inputs(spark, data_dir).gold["fact_daily_price"]


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker count, mean close, mean return and volume for each date."""
    return Inputs(spark, data_dir).gold["v_market_daily_summary"]


def get_daily_summary(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return the market summary for a date range, in ascending date order."""
    return Inputs(spark, data_dir).queries.get_daily_summary(start, end)


def get_market_overview(
    spark: SparkSession, data_dir: str, day: str = "2024-01-16"
) -> DataFrame:
    """Return the market summary for a single date."""
    return Inputs(spark, data_dir).queries.get_market_overview(day)


def market_period_kpis(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return market-wide KPIs for a date range."""
    return Inputs(spark, data_dir).queries.get_period_kpis(start, end)


def latest_quote(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return each ticker's latest close, volume and return within a date range."""
    return Inputs(spark, data_dir).queries.get_latest_quotes(start, end)


def get_ticker_price(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_TICKER,
    start: str = DEFAULT_START,
    end: str = "2024-06-30",
) -> DataFrame:
    """Return one ticker's prices and returns for a date range."""
    return Inputs(spark, data_dir).queries.get_ticker_price(ticker, start, end)


def prices_as_known_at(
    spark: SparkSession,
    data_dir: str,
    moment: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Return point-in-time prices as of ``moment``, so backtests avoid look-ahead bias from later corrections."""
    return prices.prices_as_known_at(Inputs(spark, data_dir).price_log, moment)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each ticker's prices arrive late, are resent or are corrected."""
    return prices.price_revisions(Inputs(spark, data_dir).price_log)


def price_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading days on which a listed ticker has no close."""
    inputs = Inputs(spark, data_dir)
    return calendar.price_gaps(inputs.prices, inputs.price_log, inputs.gold["dim_date"])


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more days in which a ticker's close is unchanged."""
    return quality.stale_runs(Inputs(spark, data_dir).prices)


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns that suggest a stock split rather than a market move."""
    return quality.suspected_splits(Inputs(spark, data_dir).prices)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension over the price date range, with the number of tickers priced on each date."""
    return calendar.calendar_coverage(Inputs(spark, data_dir).prices)


def reconcile_price_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest prices against the bulk archive and return the mismatches."""
    inputs = Inputs(spark, data_dir)
    return prices.reconcile_with_archive(
        inputs.prices, inputs.archive, price_dates=inputs.price_log
    )


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tickers and ticker-days in the raw log, by month, by year and overall."""
    return coverage.approx_price_coverage(Inputs(spark, data_dir).price_log)
