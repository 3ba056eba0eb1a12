"""Parameterized queries for reports and notebooks.

Date ranges are inclusive and only filter the output: returns and rolling statistics near a boundary still use
prices outside the range. All results are lazily evaluated DataFrames.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import DateLike, in_date_range
from quotemill.gold import EXPECTED_COLUMNS, Gold
from quotemill.operators import fundamentals, market, sectors
from quotemill.operators.companies import with_current_sector
from quotemill.schemas import PRICE_KEY
from quotemill.sources.statements import CorruptStatementError
from quotemill.storage.store import Store

_DAILY_FACT_VALUES = (
    *(
        "close",
        "daily_return",
        "annualized_vol_20d",
        "momentum_20d",
        "trend_signal",
        "beta_ar1",
    ),
    *("fiscal_date", "revenue", "sentiment_polarity"),
)


class MarketQueries:
    """Query interface for a stored or derived Gold layer."""

    def __init__(self, gold: Gold):
        self.gold = gold

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "MarketQueries":
        """Open an existing Gold layer read-only, without accessing any other data."""
        return cls(Gold.stored(Store(spark, path)))

    def sql(self, statement: str, parameters: Sequence = ()) -> DataFrame:
        """Run SQL against the Gold tables and views. Each ``?`` is a bound parameter and is never interpolated."""
        query_tokens = set(re.findall(r"\w+", statement.lower()))
        self.gold.register(name for name in EXPECTED_COLUMNS if name in query_tokens)
        return self.gold.spark.sql(statement, args=list(parameters))

    def get_daily_summary(self, start: DateLike, end: DateLike) -> DataFrame:
        """Return the daily market summary, oldest first."""
        return market.market_daily_summary(
            self.gold.between("fact_daily_price", start, end)
        ).orderBy("trade_date")

    def get_market_overview(self, day: DateLike) -> DataFrame:
        """Return the market summary for a single day."""
        return market.market_daily_summary(
            self.gold.between("fact_daily_price", day, day)
        )

    def get_period_kpis(self, start: DateLike, end: DateLike) -> DataFrame:
        """Return a single row with the trading day count, latest average close and percent change."""
        return market.period_kpis(
            market.market_totals(self.gold.between("fact_daily_price", start, end))
        )

    def get_ticker_price(
        self, ticker: str, start: DateLike, end: DateLike
    ) -> DataFrame:
        """Return a ticker's prices and returns, oldest first."""
        return (
            self._ticker_days("fact_daily_price", ticker, start, end)
            .drop("prev_close")
            .orderBy("date")
        )

    def get_latest_quotes(self, start: DateLike, end: DateLike) -> DataFrame:
        """Return the latest close, volume and daily return for each ticker within the date range."""
        return market.latest_quotes(self.gold.between("fact_daily_price", start, end))

    def get_rolling_volatility(
        self, ticker: str, start: DateLike, end: DateLike
    ) -> DataFrame:
        """Return a ticker's rolling volatility, oldest first."""
        return self._ticker_days("fact_rolling_volatility", ticker, start, end).orderBy(
            "date"
        )

    def get_ar1_results(self, ticker: str, start: DateLike, end: DateLike) -> DataFrame:
        """Return a ticker's rolling AR(1) results, oldest first."""
        return self._ticker_days("fact_ar1_results", ticker, start, end).orderBy("date")

    def get_risk_history(
        self, ticker: str, start: DateLike, end: DateLike
    ) -> DataFrame:
        """Return a ticker's rolling volatility and AR(1) results, full outer joined on ticker and date."""
        volatility_df = self._ticker_days("fact_rolling_volatility", ticker, start, end)
        ar1_df = self._ticker_days(
            "fact_ar1_results", ticker, start, end
        ).withColumnRenamed("close", "fit_close")
        joined_df = volatility_df.join(ar1_df, list(PRICE_KEY), "full")
        return (
            joined_df.withColumn("close", F.coalesce("close", "fit_close"))
            .drop("fit_close")
            .orderBy("date")
        )

    def get_daily_facts(
        self, start: DateLike, end: DateLike, ticker: str | None = None
    ) -> DataFrame:
        """Return daily prices with sector, risk, trend, latest revenue and call sentiment, for one or all tickers.

        Each fact table has at most one row per ticker and date. The tables are unioned and aggregated on that key
        so that they reuse the shuffle by ticker that the fundamentals and sector lookups already require.
        """

        def read_daily_fact(name: str, *columns: str) -> DataFrame:
            return self._ticker_days(name, ticker, start, end).select(
                *PRICE_KEY, *columns
            )

        def read_for_ticker(name: str) -> DataFrame:
            return self.gold[name].filter(_optional_equals_filter("ticker", ticker))

        fact_dfs = (
            read_daily_fact("fact_daily_price", "close", "daily_return").withColumn(
                "has_price", F.lit(True)
            ),
            read_daily_fact("fact_rolling_volatility", "annualized_vol_20d"),
            read_daily_fact("fact_momentum_signals", "momentum_20d", "trend_signal"),
            read_daily_fact("fact_ar1_results", "beta_ar1"),
            read_for_ticker("fact_earnings_transcript").selectExpr(
                "ticker", "event_date AS date", "sentiment_polarity"
            ),
        )
        unioned_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), fact_dfs
        )
        fundamentals_df = read_for_ticker("fact_quarterly_fundamentals")
        value_columns = unioned_df.drop(*PRICE_KEY).columns
        aggregated_df = (
            fundamentals.fundamental_history(
                unioned_df, fundamentals_df, carry=value_columns
            )
            .groupBy("ticker", F.col("price_date").alias("date"))
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("has_price", *_DAILY_FACT_VALUES)
                )
            )
            .filter("has_price")
        )
        return with_current_sector(aggregated_df, read_for_ticker("dim_ticker")).select(
            *PRICE_KEY, "sector", *_DAILY_FACT_VALUES
        )

    def get_snapshot(self, ticker: str | None = None) -> DataFrame:
        """Return the latest fundamentals for one or all tickers."""
        return self.gold["v_fundamental_snapshot"].filter(
            _optional_equals_filter("ticker", ticker)
        )

    def get_history(self, ticker: str, cutoff: DateLike) -> DataFrame:
        """Return a ticker's point-in-time fundamentals for each price date up to the cutoff, newest first."""
        predicate = (F.col("ticker") == ticker) & F.col("fiscal_date").isNotNull()
        history_df = (
            self.gold["v_fundamental_history"]
            .filter(predicate)
            .filter(in_date_range("price_date", None, cutoff))
        )
        return history_df.orderBy(F.desc("price_date"))

    def get_quarterly(self, ticker: str, start_year: int = 2018) -> DataFrame:
        """Return a ticker's fundamentals for all fiscal periods from ``start_year`` onward, newest first."""
        predicate = (F.col("ticker") == ticker) & (F.year("fiscal_date") >= start_year)
        fundamentals_df = self.gold["fact_quarterly_fundamentals"].filter(predicate)
        return fundamentals_df.drop("book_value_per_share", "period_date").orderBy(
            F.desc("fiscal_date")
        )

    def get_sentiment_view(self, ticker: str | None = None) -> DataFrame:
        """Return earnings call sentiment and price reaction for one or all tickers, newest first."""
        sentiment_df = self.gold["v_sentiment_price_view"].filter(
            _optional_equals_filter("ticker", ticker)
        )
        return sentiment_df.orderBy(F.desc("transcript_date"), "ticker")

    def get_binned_returns(self) -> DataFrame:
        """Return post-earnings-call returns by sentiment bucket, ordered by bucket name."""
        return self.gold["v_sentiment_binned_returns"].orderBy("sentiment_bucket")

    def get_sector_rotation(
        self, year: int | None = None, quarter: int | None = None
    ) -> DataFrame:
        """Return sector rankings for all quarters, or for a single quarter if both year and quarter are given."""
        rotation_df = self.gold["v_sector_rotation"]
        if year is not None and quarter is not None:
            rotation_df = rotation_df.filter(
                (F.col("year") == year) & (F.col("quarter") == quarter)
            )
        return rotation_df.orderBy("year", "quarter", "momentum_rank")

    def get_latest_sector_ranking(self) -> DataFrame:
        """Return the sector ranking for the latest quarter with price data, even if the quarter is incomplete."""
        return sectors.latest_quarter(self.gold["v_sector_rotation"]).orderBy(
            "momentum_rank"
        )

    def get_tickers(self, sector: str | None = None) -> DataFrame:
        """Return current company records ordered by ticker, optionally filtered by sector."""
        return (
            self.gold["dim_ticker"]
            .filter(F.col("is_current") & _optional_equals_filter("sector", sector))
            .orderBy("ticker")
        )

    def get_trading_calendar(self, start: DateLike, end: DateLike) -> DataFrame:
        """Return every calendar day in the range, with its date parts and holiday information."""
        return (
            self.gold["dim_date"]
            .filter(in_date_range("date", start, end))
            .drop("trading_day_offset")
            .orderBy("date")
        )

    def get_trading_dates(self, start: DateLike, end: DateLike) -> DataFrame:
        """Return the trading days in the range, whether or not they have price data."""
        return (
            self.get_trading_calendar(start, end)
            .filter("is_trading_day")
            .select("date")
        )

    def get_date_range(self) -> DataFrame:
        """Return a single row with the first and last trading day in the calendar."""
        return (
            self.gold["dim_date"]
            .filter("is_trading_day")
            .selectExpr("min(date) AS min_date", "max(date) AS max_date")
        )

    def _ticker_days(
        self, name: str, ticker: str | None, start: DateLike, end: DateLike
    ) -> DataFrame:
        return self.gold.between(name, start, end).filter(
            _optional_equals_filter("ticker", ticker)
        )


def _optional_equals_filter(column: str, value: str | None) -> Column:
    return F.lit(True) if value is None else F.col(column) == value


def get_statements(
    statements_df: DataFrame,
    unreadable_df: DataFrame,
    listed_df: DataFrame,
    ticker: str,
    freq: str = "quarterly",
    cutoff: DateLike | None = None,
) -> DataFrame:
    """Pivot a ticker's Silver statements from long to wide: one row per metric, one column per period, newest first.

    Raises ``ValueError`` for an unlisted ticker, an unknown frequency or a malformed cutoff. Raises
    ``CorruptStatementError`` if a requested statement is marked corrupt in Silver's ``unreadable_df``.
    """
    ticker_df = listed_df.filter(F.col("ticker") == ticker)
    metrics_df = fundamentals.fundamentals_as_of(
        statements_df.filter(F.col("ticker") == ticker), ticker_df, freq, cutoff
    )
    if ticker_df.isEmpty():
        raise ValueError(f"ticker {ticker!r} not found in the ticker list")
    is_statement = F.col("report_type").isin(*fundamentals.REPORT_TYPES)
    is_requested = (F.col("ticker") == ticker) & (F.col("freq") == freq) & is_statement
    if (
        corrupt_row := unreadable_df.filter(is_requested)
        .filter("problem = 'corrupt'")
        .orderBy("path")
        .first()
    ):
        raise CorruptStatementError(
            f"{corrupt_row.path} is corrupt: {corrupt_row.error_message}"
        )
    wide_df = (
        metrics_df.groupBy("report_type", "metric")
        .pivot("period_date")
        .agg(F.first("value"))
    )
    return wide_df.select(
        "report_type", "metric", *sorted(wide_df.columns[2:], reverse=True)
    )
