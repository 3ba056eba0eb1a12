"""Data coverage metrics: exact counts for Silver tables and cheap estimates for the raw log."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import days_late

# 2 ** 14 registers give a standard error of 0.8% in sketches of 8 KiB.
SKETCH_PRECISION = 14

_COVERAGE_COUNTS = (
    "price_rows",
    "price_tickers",
    "price_days",
    "statement_rows",
    "calls",
    "scored_calls",
)


def silver_coverage(
    prices: DataFrame,
    fundamentals: DataFrame,
    sentiment: DataFrame,
    price_dates: DataFrame | None = None,
) -> DataFrame:
    """Count prices, statements and calls per ticker (scope ``ticker``) and in total (scope ``all``).

    ``price_dates`` is an optional cheaper source of the price dates, such as the raw log the prices came from.
    """
    price_counts = prices.groupBy("ticker").agg(
        F.expr("count(*) AS price_rows"),
        F.expr("int(ticker IS NOT NULL) AS price_tickers"),
    )
    statement_counts = fundamentals.groupBy("ticker").agg(
        F.expr("count(*) AS statement_rows")
    )
    call_counts = sentiment.selectExpr(
        "ticker", "1 AS calls", "int(sentiment_polarity IS NOT NULL) AS scored_calls"
    )
    counts = _union_by_name(price_counts, statement_counts, call_counts)
    # Each count contributes to its ticker and to the total. Distinct days are not additive, so count them separately.
    scoped_counts = counts.withColumn(
        "scope", F.explode(F.lit(["ticker", "all"]))
    ).withColumns(
        {
            "ticker": F.expr("IF(scope = 'all', NULL, ticker)"),
            "price_days": F.expr("IF(scope = 'all', 0, price_rows)"),
        }
    )
    date_source = prices if price_dates is None else price_dates
    total_days = date_source.selectExpr(
        "'all' AS scope", "count(DISTINCT date) AS price_days"
    )
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COVERAGE_COUNTS
    )
    return (
        _union_by_name(scoped_counts, total_days)
        .groupBy("scope", "ticker")
        .agg(*totals)
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def approx_price_coverage(price_log: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct tickers and ticker-days per month, per year and overall.

    The log is scanned once into monthly HyperLogLog sketches, which are merged for the yearly and overall counts.
    """
    monthly_sketches = (
        price_log.filter("ticker IS NOT NULL")
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), SKETCH_PRECISION).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "date"), SKETCH_PRECISION).alias(
                "ticker_days"
            ),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    empty_log_total = price_log.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS period", "0L AS rows"
    )
    return (
        monthly_sketches.select("*", F.explode(periods).alias("period"))
        .unionByName(empty_log_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("rows").alias("rows_received"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("tickers", "ticker_days")
            ),
        )
    )


def hourly_arrivals(price_log: DataFrame) -> DataFrame:
    """Count received, late and unusable price rows per UTC hour of arrival. Also supports streaming DataFrames."""
    delay_days = F.expr(days_late("received_at", "date"))
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("received_at") / 3600) * 3600
    )
    return price_log.groupBy(hour_start.alias("hour_start")).agg(
        F.count("*").alias("rows_received"),
        F.count_if(delay_days > 0).alias("late_rows"),
        F.expr("count_if(ticker IS NULL OR close IS NULL) AS unusable_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
