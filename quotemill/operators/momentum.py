"""Momentum signals, trend regimes and a momentum quantile backtest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numeric import pct_change, round_half_even
from quotemill.operators.returns import ticker_window, cumulative_ticker_window
from quotemill.schemas import PRICE_KEY
from quotemill.storage.scratch import materialize

# The momentum histogram uses log-scale bins, each about 3% wide. A double spans under 1,500 natural-log
# units for each sign, so a day has under 100,000 bins regardless of the data.
_BINS_PER_LOG_UNIT = 32
_LOG_OF_SMALLEST_DOUBLE = -746


def momentum_signals(
    prices: DataFrame,
    horizons: Sequence[int] = (5, 20, 60),
    short: int = 20,
    long: int = 60,
) -> DataFrame:
    """Compute momentum over each horizon, distance from two moving averages, and a five-level trend signal.

    Days missing a lagged close for any horizon are dropped. The averages use cumulative decimal sums, which
    cost the same for any window length and are exact, so a flat price is neither above nor below its average.
    """
    window = ticker_window()
    ma_lengths = (short, long)
    cumulative_df = prices.select(*PRICE_KEY, "close").withColumns(
        {
            "total": F.sum("close").over(cumulative_ticker_window()),
            "count": F.count("close").over(cumulative_ticker_window()),
        }
        | {f"close_{n}": F.lag("close", n).over(window) for n in horizons}
    )
    rolling_df = cumulative_df.withColumns(
        {
            f"{name}_{n}": F.col(name) - F.lag(name, n, 0).over(window)
            for n in ma_lengths
            for name in ("total", "count")
        }
    )
    # close > mean is equivalent to close * count > total, which avoids a division.
    scaled_close = {n: f"close * int(count_{n})" for n in ma_lengths}
    above_ma, below_ma = (
        {n: f"{scaled_close[n]} {op} total_{n}" for n in ma_lengths} for op in "><"
    )
    trend_expr = f"""CASE
        WHEN {above_ma[short]} THEN IF({above_ma[long]}, 'STRONG_UPTREND', 'WEAK_UPTREND')
        WHEN {below_ma[short]} THEN IF({below_ma[long]}, 'STRONG_DOWNTREND', 'WEAK_DOWNTREND')
        ELSE 'NEUTRAL' END"""
    return rolling_df.dropna(subset=[f"close_{n}" for n in horizons]).selectExpr(
        *PRICE_KEY,
        "close",
        *(
            f"{round_half_even(pct_change('close', f'close_{n}'), 6)} AS momentum_{n}d"
            for n in horizons
        ),
        *(
            f"{round_half_even(pct_change(scaled_close[n], f'total_{n}'), 6)} AS dist_pct_from_ma{n}"
            for n in ma_lengths
        ),
        f"{trend_expr} AS trend_signal",
    )


def trend_regimes(signals: DataFrame) -> DataFrame:
    """Group each ticker's consecutive days with the same trend signal into regimes, and add the next regime's signal."""
    is_regime_start = ~F.col("trend_signal").eqNullSafe(
        F.lag("trend_signal").over(ticker_window())
    )
    regimes_df = (
        signals.filter("ticker IS NOT NULL")
        .withColumn("starts_spell", is_regime_start)
        .withColumn(
            "spell", F.count_if("starts_spell").over(cumulative_ticker_window())
        )
        .groupBy("ticker", "spell", "trend_signal")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.expr(
                f"{pct_change('max_by(close, date)', 'min_by(close, date)')} AS price_change"
            ),
        )
    )
    next_signal = F.lead("trend_signal").over(
        Window.partitionBy("ticker").orderBy("spell")
    )
    return regimes_df.select(
        "ticker",
        "start_date",
        "end_date",
        "trend_signal",
        "days",
        "price_change",
        next_signal.alias("next_signal"),
    )


def momentum_quintile_returns(
    prices: DataFrame, lookback: int = 20, horizon: int = 5, num_quantiles: int = 5
) -> DataFrame:
    """Bucket each day's tickers into momentum quantiles, keeping ties together, and average their forward returns.

    A date partition contains every ticker, so a full sort is avoided. A momentum histogram identifies the
    bins that contain a quantile boundary. Only the distinct values in those bins are ranked; all other
    rows are aggregated without sorting.
    """
    window = ticker_window()
    momentum_df = (
        prices.filter("ticker IS NOT NULL")
        .withColumns(
            {
                "earlier": F.lag("close", lookback).over(window),
                "later": F.lead("close", horizon).over(window),
            }
        )
        .filter("close > 0 AND earlier > 0")
        .selectExpr(
            "date",
            f"{pct_change('close', 'earlier')} AS momentum",
            f"IF(later > 0, {pct_change('later', 'close')}, NULL) AS forward",
        )
        .selectExpr("*", f"{_histogram_bin('momentum')} AS band")
    )
    momentum_df = materialize(momentum_df, "entrants")
    partial_aggs_df = (
        momentum_df.join(
            F.broadcast(_quantile_bin_ranges(momentum_df, num_quantiles)), "date"
        )
        .filter("band BETWEEN first_band AND last_band")
        .groupBy(
            "date",
            "day_total",
            "lower",
            F.expr("IF(holds_border, momentum, NULL) AS level"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("momentum").alias("momentum_sum"),
            F.sum("forward").alias("forward_sum"),
            F.count("forward").alias("forward_n"),
        )
    )
    return (
        partial_aggs_df.withColumn(
            "so_far",
            F.sum("n").over(Window.partitionBy("date", "lower").orderBy("level")),
        )
        .groupBy(
            "date",
            F.expr(
                f"int({num_quantiles} * (lower + so_far - n) DIV day_total + 1) AS quintile"
            ),
        )
        .agg(
            F.expr("sum(n) AS tickers"),
            F.expr("sum(momentum_sum) / sum(n) AS avg_momentum"),
            F.expr(
                f"try_divide(sum(forward_sum), sum(forward_n)) AS avg_next_{horizon}d_return"
            ),
        )
    )


def _histogram_bin(value: str) -> str:
    """Return SQL for a log-scale bin index that is monotonically non-decreasing in ``value``."""
    magnitude = (
        f"ceil((ln(abs({value})) + {-_LOG_OF_SMALLEST_DOUBLE}) * {_BINS_PER_LOG_UNIT})"
    )
    return f"CASE WHEN {value} > 0 THEN {magnitude} WHEN {value} < 0 THEN -{magnitude} ELSE 0 END"


def _quantile_bin_ranges(momentum_df: DataFrame, num_quantiles: int) -> DataFrame:
    """Return each day's bin ranges that fall within one quantile, and the bins that contain a quantile boundary.

    Produces fewer than ``2 * num_quantiles`` rows per day. ``lower`` is the number of tickers below the range.
    """
    date_window = Window.partitionBy("date")
    return (
        momentum_df.groupBy("date", "band")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "so_far": F.sum("n").over(date_window.orderBy("band")),
                "day_total": F.sum("n").over(date_window),
            }
        )
        .selectExpr(
            "*",
            f"{num_quantiles} * (so_far - n) DIV day_total AS first_group",
            f"{num_quantiles} * (so_far - 1) DIV day_total AS last_group",
        )
        .groupBy("date", "day_total", "first_group", "last_group")
        .agg(
            F.expr("first_group < last_group AS holds_border"),
            F.expr("min(so_far - n) AS lower"),
            F.expr("min(band) AS first_band"),
            F.expr("max(band) AS last_band"),
        )
    )
