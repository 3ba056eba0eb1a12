"""Sector-level statistics. Sector keys can be heavily skewed, so each step pre-aggregates before shuffling.

Tickers missing from the company dimension get a null sector, which is distinct from ``Unknown``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.asof import asof_join
from quotemill.operators.companies import latest_daily_records, with_current_sector
from quotemill.operators.returns import clean_returns
from quotemill.schemas import PRICE_KEY

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95}


def sector_quarterly(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute total volume and the unweighted means of daily statistics per sector and quarter.

    ``avg_volatility`` is based on the standard deviation of closes across the sector's tickers, not of returns.
    ``total_volume`` is null on overflow.
    """
    # Daily means are averaged as decimals so that the result, and any tie, is independent of row order.
    mean_close = F.try_divide(F.sum("close").cast("double"), F.count("close")).cast(
        "decimal(32,18)"
    )
    daily_stats = (
        with_current_sector(prices, companies)
        .groupBy("sector", "date")
        .agg(
            mean_close.alias("close"),
            F.try_sum("volume").alias("volume"),
            F.count("volume").alias("volumes"),
            F.stddev_samp("close").alias("spread"),
            F.count("ticker").alias("tickers"),
        )
    )
    return daily_stats.groupBy(
        "sector",
        F.year("date").cast("bigint").alias("year"),
        F.quarter("date").cast("bigint").alias("quarter"),
    ).agg(
        F.avg("close").cast("double").alias("avg_close"),
        F.expr(
            "IF(any(volume IS NULL AND volumes > 0), NULL, try_sum(volume)) AS total_volume"
        ),
        F.avg("spread").alias("avg_volatility"),
        F.avg("tickers").alias("avg_ticker_count"),
    )


def sector_rotation(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Extend ``sector_quarterly`` with each sector's quarter-over-quarter return and its rank within the quarter."""
    prev_avg_close = F.lag("avg_close").over(
        Window.partitionBy("sector").orderBy("year", "quarter")
    )
    rank_window = Window.partitionBy("year", "quarter").orderBy(
        F.desc_nulls_last("qoq_return")
    )
    return (
        sector_quarterly(prices, companies)
        .withColumn(
            "qoq_return",
            F.try_divide(F.col("avg_close") - prev_avg_close, prev_avg_close) + 0.0,
        )
        .withColumn("momentum_rank", F.rank().over(rank_window).cast("bigint"))
    )


def latest_quarter(rotation: DataFrame) -> DataFrame:
    """Filter to the most recent quarter. Only the latest quarter within each partition is shuffled."""
    recency_rank = F.rank().over(Window.orderBy(F.desc("year"), F.desc("quarter")))
    return (
        rotation.withColumn("recency", recency_rank)
        .filter("recency = 1")
        .drop("recency")
    )


def sector_return_cube(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute return statistics per sector and for the whole market, by quarter, by year and overall.

    Returns are pre-aggregated to one row per ticker and quarter before expansion into the six grouping sets.
    """
    quarterly_stats = returns.groupBy(
        "ticker", F.year("date").alias("year"), F.quarter("date").alias("quarter")
    ).agg(
        F.count("*").alias("n"),
        F.avg("daily_return").alias("mean"),
        F.var_pop("daily_return").alias("variance"),
        F.count_if(F.col("daily_return") > 0).alias("ups"),
    )
    periods = (["year", "quarter"], ["year"], [])
    grouping_sets = [
        [*scope, *period] for scope in (["sector"], []) for period in periods
    ]
    level = F.concat(
        F.when(F.grouping("sector") == 0, "sector").otherwise("market"),
        F.when(F.grouping("quarter") == 0, "_quarter")
        .when(F.grouping("year") == 0, "_year")
        .otherwise(""),
    )
    between_group_ss = F.expr(
        "greatest(sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n), 0)"
    )
    total_ss = F.expr("sum(n * variance)") + F.when(
        F.min("mean") < F.max("mean"), between_group_ss
    ).otherwise(0.0)
    return (
        with_current_sector(quarterly_stats, companies)
        .groupingSets(grouping_sets, "sector", "year", "quarter")
        .agg(
            level.alias("level"),
            F.sum("n").alias("n_returns"),
            F.count_distinct("ticker").alias("tickers"),
            F.expr("sum(n * mean) / sum(n) AS avg_return"),
            F.sqrt(F.try_divide(total_ss, F.sum("n") - 1)).alias("std_return"),
            F.expr("sum(ups) / sum(n) AS up_share"),
        )
        .select(
            "level",
            "sector",
            "year",
            "quarter",
            "n_returns",
            "tickers",
            "avg_return",
            "std_return",
            "up_share",
        )
    )


def sector_heatmap(prices: DataFrame, profile_history: DataFrame) -> DataFrame:
    """Compute compounded monthly returns per sector, using each company's point-in-time sector."""
    prices_with_sector = asof_join(
        prices.select(*PRICE_KEY, "close"),
        latest_daily_records(profile_history),
        key="ticker",
        time="date",
        known_from=F.col("report_date"),
        columns=["sector"],
    )
    # Flag each ticker's first return per sector and month to count distinct tickers without another shuffle.
    month_window = Window.partitionBy("ticker", "month_start", "sector").orderBy("date")
    return (
        clean_returns(prices_with_sector, "sector")
        .withColumn("month_start", F.trunc("date", "month"))
        .withColumn("enters", F.row_number().over(month_window) == 1)
        .groupBy("sector", "month_start", "date")
        .agg(
            F.avg("daily_return").alias("mean"), F.count_if("enters").alias("entering")
        )
        .groupBy("sector", "month_start")
        .agg(
            (F.product(F.col("mean") + 1) - 1).alias("monthly_return"),
            F.count("*").alias("days"),
            F.sum("entering").alias("tickers"),
        )
    )


def return_quantiles(
    returns: DataFrame, companies: DataFrame, rank_error: float = 0.0004
) -> DataFrame:
    """Estimate tail and median daily returns per sector and year, using mergeable sketches of bounded size."""
    estimates = F.percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), round(1 / rank_error)
    )
    quantile_cols = (
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(RETURN_QUANTILES)
    )
    return (
        with_current_sector(returns, companies)
        .groupBy("sector", F.year("date").alias("year"))
        .agg(F.count("*").alias("n_returns"), estimates.alias("estimates"))
        .select("sector", "year", "n_returns", *quantile_cols)
    )
