"""Market-wide aggregates and per-ticker latest snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import round_half_even


def _daily_aggregates() -> list[Column]:
    """Build the daily aggregates. Tickers are unique per day, so no distinct is needed; volume is null on overflow."""
    return [
        F.count("ticker").alias("number_of_tickers"),
        F.round(F.avg("close"), 4).cast("double").alias("avg_close"),
        F.try_sum("volume").alias("total_volume"),
    ]


def market_totals(prices: DataFrame) -> DataFrame:
    """Compute the ticker count, average close and total volume for each day."""
    return prices.groupBy(F.col("date").alias("trade_date")).agg(*_daily_aggregates())


def market_daily_summary(daily: DataFrame) -> DataFrame:
    """Compute the ``market_totals`` metrics and the average return from the daily price fact table."""
    return (
        daily.groupBy(F.col("date").alias("trade_date"))
        .agg(
            *_daily_aggregates(),
            F.expr(round_half_even("avg(daily_return)", 6)).alias("avg_return")
        )
        .select(
            "trade_date", "number_of_tickers", "avg_close", "avg_return", "total_volume"
        )
    )


def period_kpis(summary: DataFrame) -> DataFrame:
    """Aggregate a period of the market summary to one row: trading days, latest average close and percent change."""
    first_close = F.min_by("avg_close", "trade_date")
    last_close = F.max_by("avg_close", "trade_date")
    return summary.agg(
        F.count("*").alias("trading_days"),
        last_close.alias("latest_avg_close"),
        F.when(
            F.count("*") >= 2, (F.try_divide(last_close, first_close) - 1) * 100
        ).alias("period_change_pct"),
    )


def latest_quotes(daily: DataFrame) -> DataFrame:
    """Return each ticker's latest row from the daily price fact table, without forward-filling nulls."""
    latest_values = (
        F.max_by(name, "date").alias(name)
        for name in ("close", "volume", "daily_return")
    )
    return daily.groupBy("ticker").agg(F.max("date").alias("date"), *latest_values)


def ticker_profile(daily: DataFrame, companies: DataFrame) -> DataFrame:
    """Join each ticker's latest close and volume to its current company name and sector."""
    return (
        latest_quotes(daily)
        .join(companies.filter("is_current"), "ticker", "left")
        .selectExpr(
            "ticker",
            "company_name",
            "sector",
            "close AS latest_close",
            "volume AS latest_volume",
            "date AS latest_trade_date",
        )
    )
