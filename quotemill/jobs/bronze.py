"""Ingest data into Bronze from the landing zone or the archive."""

import datetime as dt
import hashlib
import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import (
    DateLike,
    as_date,
    parse_iso_date,
    start_of_day,
    in_date_range,
)
from quotemill.operators.keys import left_join_lookup
from quotemill.schemas import (
    BRONZE_PRICES,
    BRONZE_STATEMENTS,
    BRONZE_TRANSCRIPTS,
    INGESTION_AUDIT,
    PRICE_KEY,
    Table,
)
from quotemill.session import run_concurrently
from quotemill.sources import price_files, statements, transcripts
from quotemill.sources.landing import Landing
from quotemill.storage.folders import Folder
from quotemill.storage.scratch import staged
from quotemill.storage.store import Change, Store

BRONZE_TABLES = (BRONZE_PRICES, BRONZE_STATEMENTS, BRONZE_TRANSCRIPTS, INGESTION_AUDIT)
BACKFILL_WATERMARK_KEY = "backfilled_through"
_LAST_LOAD_KEY = "last_load"
_READERS = {"price": price_files, "fundamental": statements, "transcript": transcripts}

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Counts of attempted files, failed files and added Bronze rows for one load."""

    files: int
    failed_files: int
    rows_loaded: int


def create_bronze_tables(bronze: Store, price_log: str | None = None) -> None:
    """Create any missing Bronze tables and, if given, import the Parquet ``price_log`` into the price table once."""
    for table in BRONZE_TABLES:
        bronze.folder.make(table.name)
    if price_log is None:
        return
    location = Folder(bronze.spark, price_log).path
    import_key = f"imported-{hashlib.sha256(location.encode()).hexdigest()}"
    with bronze.change() as change:
        if change.mark(import_key) is None:
            append_as_next_load(
                change,
                {
                    BRONZE_PRICES: bronze.spark.read.schema(BRONZE_PRICES.ddl).parquet(
                        location
                    )
                },
            )
            change.set_mark(import_key, location)


def get_last_load_id(change: Change) -> int:
    """Return the ID of the last load, or 0 if there is none.

    After this read, the transaction is rejected if a concurrent one commits the same files first.
    """
    return change.mark(_LAST_LOAD_KEY) or 0


def ingest_available(bronze: Store, landing: Landing) -> LoadReport:
    """Load and audit every delivery that is not yet in the audit table."""
    with bronze.change() as change:
        return _load_new_deliveries(change, landing, {})


def _load_new_deliveries(
    change: Change, landing: Landing, extra_dfs: dict[Table, DataFrame]
) -> LoadReport:
    if get_last_load_id(change):
        landing = filter_recognized_deliveries(landing).map(
            partial(_find_unaudited_deliveries, change.store.read(INGESTION_AUDIT))
        )
    if not landing.sources():
        append_as_next_load(change, extra_dfs)
        return LoadReport(0, 0, 0)
    with staged(inspect_deliveries(landing), "inspected") as inspected_df:
        return load(change, inspected_df, build_receipts(inspected_df), extra_dfs)


def _find_unaudited_deliveries(
    audit: DataFrame, source: str, files: DataFrame
) -> DataFrame | None:
    """Return the deliveries missing from the audit table, or None if there are none.

    They are found without reading file content, and the ``modified_at`` filter lets the scan skip older files.
    """
    audited_df = audit.filter(F.col("source") == source).select("file_id")
    new_df = files.join(audited_df, "file_id", "left_anti")
    earliest = new_df.agg(F.min(F.unix_micros("modified_at"))).first()[0]
    return (
        None
        if earliest is None
        else new_df.filter(f"modified_at >= timestamp_micros({earliest})")
    )


def filter_recognized_deliveries(landing: Landing) -> Landing:
    """Keep deliveries whose path matches their source's pattern. Other files are ignored and never audited."""
    return landing.map(
        lambda source, files: _READERS[source].recognized(files).select(*files.columns)
    )


def inspect_deliveries(landing: Landing) -> DataFrame:
    """Parse recognized deliveries for Bronze, returning one row per file and one per line of each price file."""
    return landing.map(lambda source, files: _READERS[source].inspect(files)).union()


def build_receipts(inspected_df: DataFrame) -> DataFrame:
    """Return one receipt (audit record) per inspected delivery, with its ``status`` and ``rows_loaded``."""
    receipts_df = inspected_df.filter("source != 'price'").withColumn("lines", F.lit(1))
    if "line_no" in inspected_df.columns:
        price_results_df = price_files.file_validation_results(
            inspected_df.filter("source = 'price'")
        )
        receipts_df = price_results_df.unionByName(
            receipts_df.select(price_results_df.columns)
        )
    is_valid = F.col("error_message").isNull()
    rows_loaded = F.when(is_valid, F.col("lines")).otherwise(0).cast("bigint")
    return receipts_df.withColumns(
        {
            "rows_loaded": rows_loaded,
            "status": F.when(is_valid, "SUCCESS").otherwise("FAILED"),
        }
    )


def load(
    change: Change,
    inspected_df: DataFrame,
    receipts_df: DataFrame,
    extra_dfs: dict[Table, DataFrame] | None = None,
) -> LoadReport:
    """Append receipts to the audit table and their staged rows to each source's Bronze table.

    Rows in ``extra_dfs`` are appended in the same load. Receipts with a ``message_id`` may reference the same
    file several times, in which case it is loaded once per receipt.
    """
    totals_df = receipts_df.selectExpr(
        "count(*)",
        "count(error_message)",
        "coalesce(sum(rows_loaded), 0)",
        "collect_set(source)",
    )
    *counts, sources = totals_df.collect()[0]
    receipts_by_source = {
        source: receipts_df.filter(F.col("source") == source) for source in sources
    }
    dfs_by_table = dict(extra_dfs or {})
    if "price" in receipts_by_source:
        passthrough_cols = [
            name for name in ("message_id", "batch") if name in receipts_df.columns
        ]
        valid_files_df = (
            receipts_by_source["price"]
            .filter("error_message IS NULL")
            .select("file_id", *passthrough_cols)
        )
        prices_df = price_files.price_rows(inspected_df, valid_files_df)
        dfs_by_table[BRONZE_PRICES] = prices_df.withColumn(
            "id", F.xxhash64("file_id", "line_no", *passthrough_cols[:1])
        )
    if "fundamental" in receipts_by_source:
        dfs_by_table[BRONZE_STATEMENTS] = statements.index_rows(
            receipts_by_source["fundamental"]
        )
    if "transcript" in receipts_by_source:
        dfs_by_table[BRONZE_TRANSCRIPTS] = transcripts.index_rows(
            receipts_by_source["transcript"]
        )
    if receipts_by_source:
        dfs_by_table[INGESTION_AUDIT] = receipts_df.withColumn(
            "logged_at", F.current_timestamp()
        )
        log.info("attempted %d files, of which %d failed, and loaded %d rows", *counts)
    append_as_next_load(change, dfs_by_table)
    return LoadReport(*counts)


def append_as_next_load(change: Change, dfs_by_table: dict[Table, DataFrame]) -> None:
    """Append to several tables under the next load ID. A zero-based ``batch`` column creates one load per batch."""
    last_load_id = get_last_load_id(change)

    def append(table: Table, df: DataFrame) -> list[str]:
        batch = F.col("batch") if "batch" in df.columns else F.lit(0)
        change.append(
            table, df.withColumn("load_no", batch + last_load_id + 1), F.col("load_no")
        )
        return change.staged.folder.names(f"{table.name}/load=*")

    written_partitions = run_concurrently(
        change.store.spark, (partial(append, *item) for item in dfs_by_table.items())
    )
    if dfs_by_table:
        load_ids = (
            int(name.removeprefix("load="))
            for names in written_partitions
            for name in names
        )
        change.set_mark(_LAST_LOAD_KEY, max(load_ids, default=last_load_id + 1))


def backfill(
    bronze: Store,
    archive_df: DataFrame,
    landing: Landing,
    start: DateLike,
    end: DateLike,
) -> bool:
    """Load archived prices and transcripts in a date range, and return whether there were any days left to load.

    A stored watermark overrides ``start``: the run resumes on the following day. The first run also loads all
    statements. Files are audited as in regular ingestion, so whichever runs second skips them. Archived prices
    get midnight UTC of their date as ``received_at``, so Silver does not depend on load order.
    """
    with bronze.change() as change:
        watermark = change.mark(BACKFILL_WATERMARK_KEY)
        start = (
            as_date(start)
            if watermark is None
            else as_date(watermark) + dt.timedelta(days=1)
        )
        end = as_date(end)
        if start > end:
            return False
        prices_df = archive_df.filter(in_date_range("date", start, end)).withColumns(
            {
                "id": F.xxhash64("line_no", *PRICE_KEY),
                "received_at": F.expr(start_of_day("date")),
            }
        )
        transcripts_df = transcripts.recognized(landing.transcript).filter(
            in_date_range(parse_iso_date("date_text"), start, end)
        )
        files = Landing(
            None,
            landing.fundamental if watermark is None else None,
            transcripts_df.select(landing.transcript.columns),
        )
        _load_new_deliveries(change, files, {BRONZE_PRICES: prices_df})
        change.set_mark(BACKFILL_WATERMARK_KEY, end.isoformat())
    return True


def delivery_history(audit: DataFrame) -> DataFrame:
    """Summarize attempts, failures, loaded rows and the latest delivery's outcome per source and path."""
    latest = F.max(F.struct("modified_at", "file_id", "status", "file_hash"))
    return audit.groupBy("source", "path").agg(
        F.count("*").alias("attempts"),
        F.count("error_message").alias("failures"),
        F.sum("rows_loaded").alias("rows_loaded"),
        *(
            latest[name].alias(f"last_{name}")
            for name in ("modified_at", "status", "file_hash")
        ),
    )


def load_summary(bronze: Store) -> DataFrame:
    """Return the Bronze row count and earliest load ID per source and market date."""
    dates_by_source = Landing(
        bronze.read(BRONZE_PRICES).selectExpr("date AS market_date", "load_no"),
        bronze.read(BRONZE_STATEMENTS).selectExpr(
            "fiscal_date AS market_date", "load_no"
        ),
        bronze.read(BRONZE_TRANSCRIPTS).selectExpr(
            "event_date AS market_date", "load_no"
        ),
    )
    agg_exprs = F.count("*").alias("row_count"), F.min("load_no").alias("run_no")
    return dates_by_source.union().groupBy("source", "market_date").agg(*agg_exprs)


def bronze_to_silver_summary(bronze: Store, silver_prices: DataFrame) -> DataFrame:
    """Reconcile Bronze row counts, successfully loaded files and Silver price totals per source and market date."""
    key_cols = ["source", "market_date"]
    loaded_df = load_summary(bronze).select(
        *key_cols, F.col("row_count").alias("bronze_rows")
    )
    audited_df = (
        bronze.read(INGESTION_AUDIT)
        .groupBy(*key_cols)
        .agg(F.expr("count_if(status = 'SUCCESS') AS files_audited"))
    )
    silver_totals_df = silver_prices.groupBy(
        F.lit("price").alias("source"), F.col("date").alias("market_date")
    ).agg(
        F.count("*").alias("silver_rows"),
        F.sum(F.col("close").cast("decimal(38,6)")).alias("close_sum"),
    )
    return left_join_lookup(
        left_join_lookup(loaded_df, audited_df, key_cols).fillna(0, "files_audited"),
        silver_totals_df,
        key_cols,
    )
