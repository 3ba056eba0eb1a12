"""Risk metrics: volatility, autoregression, market beta and drawdowns."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numeric import (
    annual_return,
    annualize_volatility,
    linear_fit,
    linear_fit_from_moments,
    pct_change,
    round_half_even,
)
from quotemill.operators.moments import WindowMoments, with_rolling_moments
from quotemill.operators.returns import (
    ticker_window,
    market_returns,
    cumulative_ticker_window,
)
from quotemill.schemas import PRICE_KEY
from quotemill.storage.scratch import materialize


def rolling_volatility(daily: DataFrame, short: int = 20, long: int = 60) -> DataFrame:
    """Compute annualized volatility over two rolling windows, and the annualized mean return over the short one.

    ``daily`` is the daily price fact table. A full window is not required: a row is kept once its short
    window contains two returns.
    """
    moments = with_rolling_moments(
        daily.selectExpr(*PRICE_KEY, "close", "daily_return AS r"), ["r"], [short, long]
    )
    return moments.filter(f"{WindowMoments(short).count} >= 2").selectExpr(
        *PRICE_KEY,
        "close",
        *(
            f"{round_half_even(annualize_volatility(WindowMoments(n).variance('r')), 6)} AS annualized_vol_{n}d"
            for n in (short, long)
        ),
        f"{round_half_even(annual_return(WindowMoments(short).mean('r')), 6)} AS annualized_return_{short}d",
    )


def rolling_ar1(daily: DataFrame, length: int = 60, min_pairs: int = 20) -> DataFrame:
    """Fit a rolling AR(1) model on the ``length`` pairs of consecutive returns that precede each day.

    Days with a null return are skipped, so a pair may span a gap. The current day's pair is excluded
    to avoid look-ahead bias, so the fit can be used to forecast that day.
    """
    window = ticker_window()
    # Lag the pairs by one row so that a frame ending at the current row excludes that row's return.
    lagged_pairs = (
        daily.filter("daily_return IS NOT NULL")
        .withColumns(
            {
                "x": F.lag("daily_return", 2).over(window),
                "y": F.lag("daily_return").over(window),
            }
        )
        .selectExpr(
            *PRICE_KEY, "close", "daily_return", "x", "IF(x IS NULL, NULL, y) AS y"
        )
    )
    moments = WindowMoments(length)
    fit = linear_fit_from_moments(
        *map(moments.mean, "xy"),
        *map(moments.variance, "xy"),
        moments.covariance("x", "y"),
    )
    return (
        with_rolling_moments(lagged_pairs, ["x", "y"], [length])
        .filter(F.col(moments.count) >= min_pairs)
        .selectExpr(
            *PRICE_KEY,
            "close",
            "daily_return",
            f"{round_half_even(fit.intercept, 8)} AS alpha_ar1",
            f"{round_half_even(fit.slope, 8)} AS beta_ar1",
            f"{round_half_even(f'pow({fit.correlation}, 2)', 6)} AS r_squared_ar1",
            f"{moments.count} AS n_obs",
        )
    )


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualized EWMA volatility, seeded with each ticker's first squared return.

    Dividing the k-th term by ``decay ** k`` turns the recursion into a cumulative sum. That scaling would
    overflow on a long history, so it is reset in blocks over which the weights decay by 200 orders of
    magnitude, and each block carries over the final value of the previous block.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, got {decay}")
    block_length = max(int(-200 / math.log10(decay)), 1)
    block_window = (
        Window.partitionBy("ticker", "block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    scaled_sum = F.expr(
        "sum(IF(position = 0, 1, 1 - decay) * pow(daily_return, 2) / weight)"
    )
    return (
        returns.withColumns(
            {
                "position": F.row_number().over(ticker_window()) - 1,
                "decay": F.lit(decay),
            }
        )
        .selectExpr(
            "*",
            f"position DIV {block_length} AS block",
            f"position % {block_length} AS step",
        )
        .selectExpr("*", "pow(decay, step) AS weight")
        .withColumn("own", scaled_sum.over(block_window) * F.col("weight"))
        .withColumn(
            "left_over",
            F.expr(f"last(IF(step = {block_length - 1}, own, NULL), true)").over(
                preceding_window
            ),
        )
        .selectExpr("*", "own + coalesce(left_over, 0) * decay * weight AS variance")
        .selectExpr(
            *PRICE_KEY,
            "daily_return",
            f"{annualize_volatility('variance')} AS ewma_vol",
        )
    )


def market_beta(returns: DataFrame, min_returns: int = 20) -> DataFrame:
    """Fit an OLS regression of daily returns on the equal-weighted market return, per ticker and year."""
    fit = linear_fit("market_return", "daily_return")
    returns = materialize(returns.select(*PRICE_KEY, "daily_return"), "returns")
    return (
        returns.join(F.broadcast(market_returns(returns)), "date")
        .groupBy("ticker", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_obs"),
            F.expr(f"{fit.intercept} AS alpha"),
            F.expr(f"{fit.slope} AS beta"),
            F.expr(f"pow({fit.correlation}, 2) AS r_squared"),
        )
        .filter(F.col("n_obs") >= min_returns)
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    date = F.col("date")
    close = F.col("close")
    trough = F.col("worst")
    drawdown = F.expr(f"struct({pct_change('close', 'peak')} AS drawdown, date, peak)")
    has_drawdown = trough["drawdown"] < 0
    return (
        prices.filter("ticker IS NOT NULL AND close > 0")
        .select(
            *PRICE_KEY,
            "close",
            F.max("close").over(cumulative_ticker_window()).alias("peak"),
        )
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            F.min(trough["drawdown"]).alias("max_drawdown"),
            F.min(F.when(has_drawdown & (close == trough["peak"]), date)).alias(
                "peak_date"
            ),
            F.min(F.when(has_drawdown, trough["date"])).alias("trough_date"),
            F.min(
                F.when(
                    has_drawdown & (date > trough["date"]) & (close >= trough["peak"]),
                    date,
                )
            ).alias("recovery_date"),
        )
    )
