"""Trading calendar and price coverage checks.

Tables with one row per calendar day do not grow with the number of tickers: a century is 36,525 rows. They
are safe to broadcast and to number in an unpartitioned window.
"""

import datetime as dt
from calendar import MONDAY, SATURDAY, THURSDAY
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import DateLike, as_date
from quotemill.operators.returns import ticker_window, cumulative_ticker_window
from quotemill.storage.scratch import materialize

FIRST_DAY = dt.date(2000, 1, 1)
LAST_DAY = dt.date(2100, 12, 31)
LAST = -1


@dataclass(frozen=True)
class Holiday:
    """An annual holiday, on either a fixed ``day`` or the ``nth`` (or ``LAST``) ``weekday`` of its month."""

    name: str
    month: int
    day: int | None = None
    weekday: int | None = None
    nth: int | None = None

    def falls_on(self, date_col: str) -> Column:
        if self.day is not None:
            return F.expr(
                f"month({date_col}) = {self.month:d} AND day({date_col}) = {self.day:d}"
            )
        if self.nth == LAST:
            week_condition = f"day({date_col}) + 7 > day(last_day({date_col}))"
        else:
            week_condition = f"ceil(day({date_col}) / 7) = {self.nth:d}"
        return F.expr(
            f"month({date_col}) = {self.month:d} AND weekday({date_col}) = {self.weekday:d} AND {week_condition}"
        )


# Holidays that fall on a weekend are not shifted to an observed weekday.
MARKET_HOLIDAYS = (
    Holiday("New Year's Day", month=1, day=1),
    Holiday("MLK Day", month=1, weekday=MONDAY, nth=3),
    Holiday("Presidents Day", month=2, weekday=MONDAY, nth=3),
    Holiday("Memorial Day", month=5, weekday=MONDAY, nth=LAST),
    Holiday("Independence Day", month=7, day=4),
    Holiday("Labor Day", month=9, weekday=MONDAY, nth=1),
    Holiday("Thanksgiving", month=11, weekday=THURSDAY, nth=LAST),
    Holiday("Christmas Day", month=12, day=25),
)


def dim_date(
    spark: SparkSession,
    start: DateLike = FIRST_DAY,
    end: DateLike = LAST_DAY,
    holidays: Sequence[Holiday] = MARKET_HOLIDAYS,
) -> DataFrame:
    """Build the date dimension. Monday is ``day_of_week`` 0, and ``trading_day_offset`` numbers trading days from 0."""
    start, end = as_date(start), as_date(end)
    date = F.col("date")
    holiday_name = F.col("holiday_name")
    is_trading_day = F.col("is_trading_day")
    holiday_names = [F.when(rule.falls_on("date"), rule.name) for rule in holidays]
    cumulative_trading_days = F.count_if(is_trading_day).over(
        Window.orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spark.range(0, (end - start).days + 1, numPartitions=1)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
        .withColumn(
            "holiday_name", F.coalesce(*holiday_names, F.lit(None).cast("string"))
        )
        .withColumn(
            "is_trading_day", (F.weekday(date) < int(SATURDAY)) & holiday_name.isNull()
        )
        .select(
            date,
            F.year(date).alias("year"),
            F.quarter(date).alias("quarter"),
            F.month(date).alias("month"),
            F.dayofmonth(date).alias("day"),
            F.weekday(date).alias("day_of_week"),
            is_trading_day,
            holiday_name.isNotNull().alias("is_holiday"),
            holiday_name,
            F.when(is_trading_day, cumulative_trading_days - 1)
            .cast("int")
            .alias("trading_day_offset"),
        )
    )


def price_gaps(
    prices: DataFrame, observed_dates: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find runs of market days on which a ticker has no close, between its first and last close.

    Market days are the calendar's trading days that appear as a ``date`` in ``observed_dates``. They are numbered
    once and a gap is detected as a jump in that number between closes, which avoids a ticker-by-day cross join.
    """
    has_close = F.col("close").isNotNull()
    date = F.col("date")
    full_ticker_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_prices = (
        prices.filter("ticker IS NOT NULL")
        .repartition("ticker")
        .join(F.broadcast(_number_market_days(observed_dates, calendar)), "date")
        .withColumns(
            {
                "nulls_so_far": F.count_if(F.col("is_market_day") & ~has_close).over(
                    cumulative_ticker_window()
                ),
                "first_close": F.min(F.when(has_close, date)).over(full_ticker_window),
                "last_close": F.max(F.when(has_close, date)).over(full_ticker_window),
            }
        )
    )
    # A close on a non-market day can start or end a ticker's history, but does not split a gap.
    closes = numbered_prices.filter(
        "close IS NOT NULL AND (is_market_day OR date IN (first_close, last_close))"
    )

    def lag_column(name: str) -> Column:
        return F.lag(name).over(ticker_window())

    return closes.select(
        "ticker",
        lag_column("next_market_day").alias("gap_start"),
        F.col("previous_market_day").alias("gap_end"),
        (
            F.expr("market_days_so_far - int(is_market_day)")
            - lag_column("market_days_so_far")
        ).alias("missing_days"),
        (F.col("nulls_so_far") - lag_column("nulls_so_far")).alias("null_rows"),
    ).filter("missing_days > 0")


def _number_market_days(observed_dates: DataFrame, calendar: DataFrame) -> DataFrame:
    days = (
        observed_dates.select("date")
        .distinct()
        .join(F.broadcast(calendar.filter("is_trading_day")), "date", "left")
    )
    market_day = F.when(F.col("is_trading_day"), F.col("date"))
    asc_window = Window.orderBy("date")
    desc_window = Window.orderBy(F.desc("date"))
    return days.select(
        "date",
        market_day.isNotNull().alias("is_market_day"),
        F.count(market_day)
        .over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("market_days_so_far"),
        F.max(market_day)
        .over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous_market_day"),
        F.min(market_day)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_market_day"),
    )


def calendar_coverage(
    prices: DataFrame, holidays: Sequence[Holiday] = MARKET_HOLIDAYS
) -> DataFrame:
    """Return the calendar for the prices' date range, with the number of ``tickers`` that have a close on each day.

    The ``finding`` column flags trading days without closes and non-trading days with closes.
    """
    daily_counts = prices.groupBy("date").agg(
        F.expr("count_if(ticker IS NOT NULL AND close IS NOT NULL) AS tickers")
    )
    daily_counts = materialize(daily_counts, "days")
    min_date, max_date = daily_counts.agg(F.min("date"), F.max("date")).first()
    calendar = dim_date(
        prices.sparkSession, min_date or LAST_DAY, max_date or FIRST_DAY, holidays
    )
    finding_expr = """CASE WHEN is_trading_day AND tickers = 0 THEN 'no_prices'
        WHEN NOT is_trading_day AND tickers > 0 THEN 'prices_on_closed_day' END AS finding"""
    return (
        calendar.join(F.broadcast(daily_counts), "date", "left")
        .fillna(0, subset="tickers")
        .selectExpr("*", finding_expr)
    )
