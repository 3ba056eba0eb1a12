"""Price reactions to earnings calls and their correlation with call sentiment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numeric import linear_fit, round_half_even
from quotemill.operators.companies import with_current_sector
from quotemill.operators.keys import join_on_call_day
from quotemill.operators.returns import ticker_window, market_returns
from quotemill.operators.sentiment import sentiment_bucket
from quotemill.schemas import CALL_KEY, FACT_EARNINGS, PRICE_KEY
from quotemill.storage.scratch import materialize


def earnings_reaction(sentiment: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Join each call's scores to the same-day close and forward returns, which are null if there is no price row."""
    event_prices = daily_prices.withColumnRenamed("close", "close_on_event")
    return join_on_call_day(sentiment, event_prices, "left").selectExpr(
        *FACT_EARNINGS.columns
    )


def sentiment_price_view(reactions: DataFrame) -> DataFrame:
    """Project the earnings fact table to the column names used in reports."""
    return reactions.drop("sentiment_subjectivity").withColumnsRenamed(
        {"event_date": "transcript_date", "sentiment_polarity": "sentiment_score"}
    )


def sentiment_binned_returns(reactions: DataFrame) -> DataFrame:
    """Aggregate forward returns for positive, neutral and negative calls. Counts include calls without prices."""
    return (
        reactions.filter("sentiment_polarity IS NOT NULL")
        .groupBy(sentiment_bucket())
        .agg(
            F.count("*").alias("transcript_count"),
            F.expr(round_half_even("avg(next_1d_return)", 6)).alias("avg_1d_return"),
            F.expr(round_half_even("avg(next_5d_return)", 6)).alias("avg_5d_return"),
            F.expr(round_half_even("stddev_samp(next_1d_return)", 6)).alias(
                "std_1d_return"
            ),
            F.expr(round_half_even("avg(sentiment_subjectivity)", 4)).alias(
                "avg_subjectivity"
            ),
        )
    )


def sentiment_return_correlation(
    reactions: DataFrame, companies: DataFrame
) -> DataFrame:
    """Correlate sentiment polarity with one- and five-day forward returns, per sector and year."""
    complete_reactions = reactions.dropna(
        subset=["sentiment_polarity", "next_1d_return", "next_5d_return"]
    )
    next_day_fit = linear_fit("sentiment_polarity", "next_1d_return")
    return (
        with_current_sector(complete_reactions, companies)
        .groupBy("sector", F.year("event_date").alias("year"))
        .agg(
            F.count("*").alias("calls"),
            F.expr(next_day_fit.correlation).alias("corr_1d"),
            F.expr(
                linear_fit("sentiment_polarity", "next_5d_return").correlation
            ).alias("corr_5d"),
            F.expr(next_day_fit.slope).alias("slope_1d"),
        )
    )


def event_study(
    sentiment: DataFrame, returns: DataFrame, max_offset: int = 5
) -> DataFrame:
    """Compute mean market-adjusted returns within ``max_offset`` observations of a call, by sentiment bucket.

    Calls are joined to their ticker's returns, and a window finds the calls near each return. The market return
    is subtracted only after aggregating by day, so that join is between two calendar-sized tables.
    """
    calls = sentiment.filter("sentiment_polarity IS NOT NULL").select(
        *CALL_KEY, sentiment_bucket().alias("bucket")
    )
    returns = materialize(returns.select(*PRICE_KEY, "daily_return"), "returns")
    window = ticker_window()
    nearby_buckets = F.array(
        *(
            F.lag("bucket", offset).over(window)
            for offset in range(-max_offset, max_offset + 1)
        )
    )
    daily_totals = (
        join_on_call_day(returns, calls, "left")
        .withColumn("nearby", nearby_buckets)
        .select(
            "date",
            "daily_return",
            F.posexplode("nearby").alias("position", "sentiment_bucket"),
        )
        .filter("sentiment_bucket IS NOT NULL")
        .groupBy(
            "sentiment_bucket",
            (F.col("position") - max_offset).alias("day_offset"),
            "date",
        )
        .agg(F.count("*").alias("n"), F.sum("daily_return").alias("total"))
    )
    cumulative_window = Window.partitionBy("sentiment_bucket").orderBy("day_offset")
    return (
        daily_totals.join(F.broadcast(market_returns(returns)), "date", "left")
        .groupBy("sentiment_bucket", "day_offset")
        .agg(
            F.sum("n").alias("n_events"),
            F.expr("sum(total - n * market_return) / sum(n) AS avg_abnormal_return"),
        )
        .withColumn(
            "cumulative_abnormal_return",
            F.sum("avg_abnormal_return").over(cumulative_window),
        )
    )
