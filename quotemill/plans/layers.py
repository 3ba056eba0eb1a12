"""Plans that build, update and validate the Silver and Gold layers."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.api import MarketQueries
from quotemill.functions.text import normalize_whitespace
from quotemill.gold import TABLES, Gold
from quotemill.jobs import gold, health, lake, merge, silver
from quotemill.operators import coverage, vintages
from quotemill.operators.keys import left_join_lookup
from quotemill.operators.prices import latest_prices
from quotemill.operators.returns import daily_returns
from quotemill.plans.inputs import DEFAULT_END, DEFAULT_START, Inputs
from quotemill.session import run_concurrently
from quotemill.sources import price_files, statements, transcripts
from quotemill.sources.landing import Landing
from quotemill.sources.scan import table_path
from quotemill.storage.scratch import materialize
from quotemill.storage.store import DEFAULT_PERIOD, Store

# Tables covered by the default health check, mapped to their required columns.
EXPECTED_TABLES = {
    "raw_price_stream": ("ticker", "date", "close", "volume"),
    "profile_history": ("ticker", "company_name", "sector", "is_current"),
    "call_transcripts": ("ticker", "event_date", "content"),
    "queue_messages": ("id", "payload", "status"),
    "fact_daily_price": ("ticker", "date"),
}


def dedup_fundamental_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest index entry for each statement. Silver is built from these files."""
    return statements.latest_index_entries(Inputs(spark, data_dir).statement_index)


def dedup_transcript_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest PDF index entry for each call. Silver is built from these files."""
    return transcripts.newest_entries(Inputs(spark, data_dir).transcript_index)


def silver_prices(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Write the latest price per ticker and date to a partitioned table and read it back."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "silver", period)
    silver.build_prices(store, inputs.price_log, check_quality=False)
    return store.read(schemas.SILVER_PRICES)


def price_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every data quality rule violation in the latest prices and return the log."""
    store = Store.scratch(spark, "silver")
    silver.log_price_issues(store, Inputs(spark, data_dir).prices)
    return store.read(schemas.PRICE_ISSUES).drop("logged_at")


def silver_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest statements to a long-format table with lineage and read it back."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "silver")
    silver.build_fundamentals(
        store, inputs.statement_index, inputs.table(schemas.STATEMENT_FILES)
    )
    return store.read(schemas.SILVER_FUNDAMENTALS)


def _store_transcript_texts(inputs: Inputs) -> Store:
    store = Store.scratch(inputs.spark, "silver")
    silver.build_transcript_text(
        store, inputs.transcript_index, inputs.table(schemas.TRANSCRIPT_FILES)
    )
    return store


def extract_transcript_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store the text of each call's latest PDF, and return it with whitespace normalized."""
    return (
        _store_transcript_texts(Inputs(spark, data_dir))
        .read(schemas.SILVER_TEXT)
        .withColumn("text", F.expr(normalize_whitespace("text")))
    )


def store_transcript_text(
    spark: SparkSession,
    data_dir: str,
    first_run_at: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Load transcripts received before ``first_run_at``, upsert the full set, and return each call's merge action."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "silver")
    index = inputs.transcript_index
    files = inputs.table(schemas.TRANSCRIPT_FILES)
    silver.build_transcript_text(
        store, index.filter(F.col("received_at") < first_run_at), files
    )
    previous_ids = materialize(
        store.read(schemas.SILVER_TEXT).selectExpr(
            *schemas.CALL_KEY, "file_id AS earlier_id"
        ),
        "ids",
    )
    silver.build_transcript_text(store, index, files)
    action_expr = "CASE WHEN earlier_id IS NULL THEN 'inserted' WHEN earlier_id = file_id THEN 'kept' ELSE 'replaced' END"
    return left_join_lookup(
        store.read(schemas.SILVER_TEXT), previous_ids, schemas.CALL_KEY
    ).select(
        *schemas.CALL_KEY,
        "file_id",
        F.expr(normalize_whitespace("text")).alias("text"),
        F.expr(action_expr).alias("action")
    )


def silver_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transcript text and sentiment tables from the PDFs and return the sentiment scores."""
    inputs = Inputs(spark, data_dir)
    store = _store_transcript_texts(inputs)
    silver.build_sentiment(store, inputs.lexicon)
    return store.read(schemas.SILVER_SENTIMENT)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five Silver datasets and return a summary of what was written."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "silver")
    bronze = silver.Bronze(
        inputs.price_log, inputs.statement_index, inputs.transcript_index
    )
    silver.build_silver(store, bronze, inputs.landing, inputs.lexicon)
    return silver.describe_silver(store)


def silver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, statement and call coverage per ticker and in total."""
    inputs = Inputs(spark, data_dir)
    return coverage.silver_coverage(
        inputs.prices, inputs.fundamentals, inputs.sentiment, inputs.price_log
    )


def _build_gold_store(inputs: Inputs) -> tuple[Store, health.HealthReport]:
    spark = inputs.spark
    layers = lake.Lake.scratch(inputs.spark)
    with layers.silver.change() as txn:
        datasets = {
            schemas.SILVER_PRICES: inputs.prices,
            schemas.SILVER_FUNDAMENTALS: inputs.fundamentals,
            schemas.SILVER_SENTIMENT: inputs.sentiment,
        }
        run_concurrently(
            spark,
            (
                partial(txn.replace, table, df, balanced=True)
                for table, df in datasets.items()
            ),
        )
    return layers.gold, gold.build_gold(
        layers.gold, layers.silver, inputs.profiles, inputs.listed
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver (with sentiment from the call table), then Gold, and return a health check per table and view."""
    checks = _build_gold_store(Inputs(spark, data_dir))[1].to_frame(spark)
    object_type = F.when(F.col("table_name").isin(*TABLES), "table").otherwise("view")
    return checks.select(
        F.col("table_name").alias("object_name"),
        object_type.alias("kind"),
        "row_count",
        "status",
    )


def serve_stored_gold(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    ticker: str | None = None,
) -> DataFrame:
    """Write and reopen Gold, then return daily prices in a date range with risk, trend, revenue and sentiment."""
    store, _ = _build_gold_store(Inputs(spark, data_dir))
    return MarketQueries.open(spark, store.folder.path).get_daily_facts(
        start, end, ticker
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest statement files and call PDFs that cannot be loaded into Silver, with the reason."""
    files = map(
        Inputs(spark, data_dir).table,
        (schemas.STATEMENT_FILES, schemas.TRANSCRIPT_FILES),
    )
    return silver.find_unreadable_files(Landing(None, *files))


def statement_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each period's key metrics with its validity interval and read the table back."""
    store = Store.scratch(spark, "gold")
    files = Inputs(spark, data_dir).table(schemas.STATEMENT_FILES)
    with store.change() as txn:
        txn.replace(
            schemas.STATEMENT_VINTAGES,
            vintages.statement_vintages(statements.parse_deliveries(files)),
        )
    return store.read(schemas.STATEMENT_VINTAGES)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the price log and landing zone and return a per-ticker summary of the Gold tables."""
    inputs = Inputs(spark, data_dir)
    layers = lake.Lake.scratch(spark)
    price_log_path = table_path(data_dir, schemas.PRICE_LOG.name)
    lake.run_lake_pipeline(
        layers,
        inputs.landing,
        inputs.lexicon,
        inputs.profiles,
        inputs.listed,
        price_log_path,
    )
    gold_tables = Gold.stored(layers.gold)
    price_counts = (
        gold_tables["fact_daily_price"]
        .groupBy("ticker")
        .agg(F.count("*").alias("price_rows"))
    )
    call_stats = gold_tables["fact_earnings_transcript"].groupBy("ticker")
    call_stats = call_stats.agg(
        F.count("*").alias("calls"), F.avg("sentiment_polarity").alias("avg_polarity")
    )
    return (
        left_join_lookup(
            gold_tables["v_ticker_profile"].drop("company_name", "latest_volume"),
            price_counts,
            ["ticker"],
        )
        .join(
            gold_tables["v_fundamental_snapshot"].select("ticker", "revenue"),
            "ticker",
            "left",
        )
        .join(call_stats, "ticker", "left")
        .fillna(0, subset="calls")
    )


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the expected tables in ``data_dir`` exist, are non-empty and have the required columns."""
    report = health.check_tables(
        spark,
        lambda name: spark.read.parquet(table_path(data_dir, name)),
        EXPECTED_TABLES,
    )
    return report.to_frame(spark)


def merge_silver_prices(
    spark: SparkSession, data_dir: str, period: str = "month"
) -> DataFrame:
    """Load prices from the log, upsert the landed price files, and return the table with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "silver", period)
    silver.build_prices(store, inputs.price_log, check_quality=False)
    inspected_files = materialize(
        price_files.inspect(inputs.table(schemas.PRICE_FILES)), "inspected"
    )
    merge_result = merge.merge_prices(store, price_files.price_rows(inspected_files))
    actions = merge_result.select(*schemas.PRICE_KEY, "action")
    return left_join_lookup(
        store.read(schemas.SILVER_PRICES), actions, schemas.PRICE_KEY
    ).fillna("kept", subset="action")


def refresh_daily_returns(
    spark: SparkSession,
    data_dir: str,
    built_at: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.UTC),
    period: str = "month",
) -> DataFrame:
    """Build the daily price fact as of ``built_at``, apply later records incrementally, and return the changes."""
    inputs = Inputs(spark, data_dir)
    price_log = inputs.price_log
    store = Store.scratch(spark, "gold", period)
    is_before_cutoff = F.col("received_at") < built_at
    with store.change() as txn:
        txn.replace(
            schemas.FACT_DAILY_PRICE,
            daily_returns(latest_prices(price_log.filter(is_before_cutoff))),
        )
    return merge.refresh_daily_returns(
        store, latest_prices(price_log.filter(~is_before_cutoff))
    )


def merge_ticker_versions(
    spark: SparkSession, data_dir: str, built_on: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Build the SCD Type 2 ticker history as of ``built_on``, merge later records, and return it with merge actions."""
    records = Inputs(spark, data_dir).table(schemas.PROFILE_HISTORY)
    store = Store.scratch(spark, "gold")
    is_before_cutoff = F.col("report_date") < built_on
    merge.merge_ticker_versions(store, records.filter(is_before_cutoff))
    return merge.merge_ticker_versions(store, records.filter(~is_before_cutoff))
