"""Plans for ingesting data into the Bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.jobs import bronze, silver
from quotemill.plans.inputs import Inputs
from quotemill.sources.landing import Landing
from quotemill.sources.scan import stream_table
from quotemill.storage.store import Store
from quotemill.streaming import queue
from quotemill.streaming.ingest import start_ingestion
from quotemill.streaming.replay import Replay, run_replay


def _ingest_to_bronze(spark: SparkSession, data_dir: str, *sources: str) -> Store:
    store = Store.scratch(spark, "bronze")
    bronze.ingest_available(store, Inputs(spark, data_dir).landing.only(*sources))
    return store


def ingest_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files in the landing zone and return the audit log, with one row per attempted file."""
    audit = _ingest_to_bronze(spark, data_dir, *Landing._fields).read(
        schemas.INGESTION_AUDIT
    )
    return audit.drop("modified_at", "logged_at", "load_no")


def ingest_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each daily price file atomically and return the Bronze rows."""
    bronze_prices = _ingest_to_bronze(spark, data_dir, "price").read(
        schemas.BRONZE_PRICES
    )
    return bronze_prices.select(
        "file_id", F.col("line_no").cast("int"), *schemas.SILVER_PRICES.columns
    )


def index_fundamental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the statement files and return the Bronze index."""
    return (
        _ingest_to_bronze(spark, data_dir, "fundamental")
        .read(schemas.BRONZE_STATEMENTS)
        .drop("load_no")
    )


def index_transcript_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the earnings call PDFs and return the Bronze index."""
    return (
        _ingest_to_bronze(spark, data_dir, "transcript")
        .read(schemas.BRONZE_TRANSCRIPTS)
        .drop("load_no")
    )


def ingest_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries into Bronze across a query restart and return each path's history from the audit log."""
    store = Store.scratch(spark, "bronze")
    replays = [
        Replay(files, "modified_at") for files in Inputs(spark, data_dir).landing
    ]
    run_replay(lambda *streams: start_ingestion(store, Landing(*streams)), *replays)
    return bronze.delivery_history(store.read(schemas.INGESTION_AUDIT))


def ingest_from_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue backlog into Bronze in batches of 100 and return the outcome of each pending message."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "bronze")
    messages = stream_table(spark, data_dir, schemas.QUEUE_MESSAGES)
    queue.start_queue_consumer(
        store, messages, lambda: inputs.landing
    ).awaitTermination()
    return store.read(schemas.QUEUE_OUTCOMES).drop(
        "error_message", "consumed_at", "load_no"
    )


def unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing zone files with no matching queue message, which queue-based ingestion alone would miss."""
    inputs = Inputs(spark, data_dir)
    return queue.unannounced_files(inputs.table(schemas.QUEUE_MESSAGES), inputs.landing)


def incremental_backfill(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-02",
    ends: tuple[str, ...] = ("2024-01-31", "2024-12-30", "2024-12-30"),
) -> DataFrame:
    """Backfill an empty Bronze store in one run per end date and return row counts per source, date and run."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "bronze")
    for end in ends:
        bronze.backfill(store, inputs.archive, inputs.landing, start, end)
    return bronze.load_summary(store)


def backfill_handover(
    spark: SparkSession,
    data_dir: str,
    start: str = "2004-01-02",
    end: str = "2024-12-30",
) -> DataFrame:
    """Backfill from the archive, ingest the landing zone, build Silver prices, and reconcile Bronze with Silver."""
    inputs = Inputs(spark, data_dir)
    bronze_store = Store.scratch(spark, "bronze")
    silver_store = Store.scratch(spark, "silver")
    bronze.backfill(bronze_store, inputs.archive, inputs.landing, start, end)
    bronze.ingest_available(bronze_store, inputs.landing)
    silver.build_prices(
        silver_store, bronze_store.read(schemas.BRONZE_PRICES), check_quality=False
    )
    return bronze.bronze_to_silver_summary(
        bronze_store, silver_store.read(schemas.SILVER_PRICES)
    )
