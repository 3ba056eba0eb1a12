"""Return calculations on prices with one row per ticker and date. Offsets are in rows, not calendar days."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numeric import pct_change
from quotemill.schemas import FACT_DAILY_PRICE, PRICE_KEY

# Horizon of the longest forward return, in rows.
FORWARD_ROWS = 5


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date. Windows built on it share one shuffle and sort."""
    return Window.partitionBy("ticker").orderBy("date")


def cumulative_ticker_window() -> WindowSpec:
    """Return a window over a ticker's rows up to and including the current row."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_returns(prices: DataFrame) -> DataFrame:
    """Add the previous close, the daily return, and the one-row and five-row forward returns."""
    window = ticker_window()
    offsets = {"prev_close": -1, "next_close": 1, "fifth_close": FORWARD_ROWS}
    shifted_closes = {
        name: F.lead("close", offset).over(window) for name, offset in offsets.items()
    }
    return prices.withColumns(shifted_closes).selectExpr(
        "* EXCEPT (next_close, fifth_close)",
        f"{pct_change('close', 'prev_close')} AS daily_return",
        f"{pct_change('next_close', 'close')} AS next_1d_return",
        f"{pct_change('fifth_close', 'close')} AS next_5d_return",
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Build the daily price fact table. No rows are dropped, so rows with null prices still count toward offsets."""
    return with_returns(prices).selectExpr(*FACT_DAILY_PRICE.columns)


def clean_returns(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute daily returns for risk statistics, requiring a non-null ticker and positive current and previous closes."""
    return (
        prices.filter("ticker IS NOT NULL")
        .withColumn("prev_close", F.lag("close").over(ticker_window()))
        .filter("close > 0 AND prev_close > 0")
        .selectExpr(
            *PRICE_KEY,
            f"{pct_change('close', 'prev_close')} AS daily_return",
            *extra_cols,
        )
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute the equal-weighted market return, with one row per date regardless of the number of tickers."""
    return returns.groupBy("date").agg(F.avg("daily_return").alias("market_return"))


def return_series(returns: DataFrame, min_returns: int = 1) -> DataFrame:
    """Collect each ticker's epoch ``days`` and ``returns`` into two aligned arrays, in unspecified order."""
    return (
        returns.filter("daily_return IS NOT NULL")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_obs"),
            F.collect_list(F.unix_date("date")).alias("days"),
            F.collect_list("daily_return").alias("returns"),
        )
        .filter(F.col("n_obs") >= min_returns)
    )
