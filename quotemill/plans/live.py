"""Plans that run the streaming jobs over historical data and return their output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.plans.inputs import Inputs
from quotemill.sources.scan import stream_table
from quotemill.storage.store import Store
from quotemill.streaming import calls, prices
from quotemill.streaming.replay import Replay, run_replay

_CLOSE_COLUMNS = ("id", *schemas.PRICE_KEY, "close", "volume", "received_at")


def stream_silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and version count per ticker and date, across micro-batches and restarts."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "silver")
    run_replay(
        partial(prices.start_silver_prices, store),
        Replay(inputs.price_log, "received_at"),
    )
    columns = (
        *schemas.PRICE_KEY,
        "id",
        *schemas.QUOTE_COLUMNS,
        "received_at",
        "versions",
    )
    return store.read(schemas.LIVE_PRICES).select(*columns)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming record that fails a data quality rule."""
    store = Store.scratch(spark, "silver")
    prices.start_quality_alerts(
        store, stream_table(spark, data_dir, schemas.PRICE_LOG)
    ).awaitTermination()
    return prices.read_alerts(store)


def stream_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market aggregates, with corrections superseding records from earlier micro-batches."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "gold")
    replay = Replay(inputs.price_log.select(*_CLOSE_COLUMNS), "received_at")
    run_replay(partial(prices.start_market_summary, store), replay)
    return store.read(schemas.LIVE_MARKET_SUMMARY)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received, late and invalid records."""
    store = Store.scratch(spark, "silver")
    price_stream = stream_table(spark, data_dir, schemas.PRICE_LOG).select(
        *_CLOSE_COLUMNS
    )
    prices.start_feed_monitor(store, price_stream).awaitTermination()
    return store.read(schemas.LIVE_FEED_HOURS)


def stream_call_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each call's sentiment score to the same-day close, regardless of arrival order."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "gold")
    streams = (
        stream_table(spark, data_dir, table)
        for table in (schemas.CALL_TRANSCRIPTS, schemas.PRICE_LOG)
    )
    calls.start_call_reactions(store, *streams, inputs.lexicon).awaitTermination()
    return calls.read_call_reactions(store)
