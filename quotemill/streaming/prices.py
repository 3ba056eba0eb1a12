"""Streaming jobs that incrementally maintain tables from incoming price rows.

The latest version of every ticker and day is as large as Silver and never expires, so it is stored in a
partitioned table rather than in Spark's state store. Each micro-batch rewrites only the affected days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill import schemas
from quotemill.operators.coverage import hourly_arrivals
from quotemill.operators.keys import first_per_key, ticker_day_sort_key
from quotemill.operators.market import market_totals
from quotemill.operators.prices import VERSION_ORDER, latest_prices
from quotemill.operators.quality import price_alerts
from quotemill.storage.store import Change, Store, conform_to_schema
from quotemill.streaming import runner

_COUNTED_PRICES = schemas.Table(
    "live_market_summary_prices",
    {
        name: schemas.LIVE_PRICES.columns[name]
        for name in (*schemas.PRICE_KEY, *VERSION_ORDER, "close", "volume")
    },
    schemas.PRICE_KEY,
    partition_date="date",
    period="day",
)


def start_silver_prices(
    silver: Store, received: DataFrame, poll_seconds: float | None = None
) -> StreamingQuery:
    """Upsert the latest row per ticker and day into ``LIVE_PRICES``, with the number of ``versions`` seen."""

    def merge_prices(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            conform_to_schema(
                batch_df.withColumn("versions", F.lit(1)), schemas.LIVE_PRICES
            )
        )
        latest_version = F.max(F.struct(*VERSION_ORDER, *schemas.QUOTE_COLUMNS)).alias(
            "newest"
        )
        latest_df = combined_df.groupBy(ticker_day_sort_key(), *schemas.PRICE_KEY).agg(
            latest_version, F.sum("versions").alias("versions")
        )
        return latest_df.select(*schemas.PRICE_KEY, "newest.*", "versions")

    def apply_batch(change: Change, batch_df: DataFrame) -> None:
        change.merge(schemas.LIVE_PRICES, batch_df, merge_prices)

    return runner.start(received, silver, "silver_prices", apply_batch, poll_seconds)


def start_market_summary(
    gold: Store, received: DataFrame, poll_seconds: float | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_MARKET_SUMMARY``. Affected days are recomputed, so superseded versions no longer count."""

    def merge_prices(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return latest_prices(existing_df.unionByName(batch_df))

    def upsert_totals(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            recomputed_df.withColumn("is_recount", F.lit(True)),
            allowMissingColumns=True,
        )
        return first_per_key(
            combined_df, ["trade_date"], [F.desc_nulls_last("is_recount")]
        )

    def apply_batch(change: Change, batch_df: DataFrame) -> None:
        change.merge(_COUNTED_PRICES, batch_df, merge_prices)
        change.merge(
            schemas.LIVE_MARKET_SUMMARY,
            market_totals(change.staged.read(_COUNTED_PRICES)),
            upsert_totals,
        )

    return runner.start(
        conform_to_schema(received, _COUNTED_PRICES),
        gold,
        "market_summary",
        apply_batch,
        poll_seconds,
    )


def start_quality_alerts(
    silver: Store, received: DataFrame, poll_seconds: float | None = None
) -> StreamingQuery:
    """Append an alert for each row that fails a quality check. Spark's file sink guarantees exactly-once output."""
    writer = runner.create_stream_writer(
        price_alerts(received), silver, "quality_alerts", poll_seconds
    )
    return writer.format("parquet").start(silver.path_of(schemas.LIVE_ALERTS))


def read_alerts(silver: Store) -> DataFrame:
    """Read all alerts written so far."""
    return silver.spark.read.schema(schemas.LIVE_ALERTS.ddl).parquet(
        silver.path_of(schemas.LIVE_ALERTS)
    )


def start_feed_monitor(
    silver: Store, received: DataFrame, poll_seconds: float | None = None
) -> StreamingQuery:
    """Add each micro-batch's counts to ``LIVE_FEED_HOURS``. The table has one row per hour, under 9,000 a year."""

    def merge_counts(existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name)
            for name in ("rows_received", "late_rows", "unusable_rows")
        )
        max_delay = F.max("max_delay_days").alias("max_delay_days")
        return (
            existing_df.unionByName(counts_df)
            .groupBy("hour_start")
            .agg(*totals, max_delay)
        )

    def apply_batch(change: Change, batch_df: DataFrame) -> None:
        change.merge(schemas.LIVE_FEED_HOURS, hourly_arrivals(batch_df), merge_counts)

    return runner.start(received, silver, "feed_monitor", apply_batch, poll_seconds)
