"""Streaming ingestion from the landing zone into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.jobs.bronze import (
    ingest_available,
    inspect_deliveries,
    get_last_load_id,
    load,
    build_receipts,
)
from quotemill.schemas import INGESTION_AUDIT
from quotemill.sources.landing import Landing
from quotemill.storage.scratch import staged
from quotemill.storage.store import Change, Store
from quotemill.streaming import runner


def start_ingestion(
    bronze: Store, deliveries: Landing, poll_seconds: float | None = None
) -> StreamingQuery:
    """Ingest streams of deliveries, skipping any that an earlier batch or scan recorded in the audit table."""

    def process_batch(change: Change, inspected: DataFrame) -> None:
        if get_last_load_id(change):
            inspected = inspected.join(
                bronze.read(INGESTION_AUDIT), ["source", "file_id"], "left_anti"
            )
        with staged(inspected, "inspected") as staged_df:
            load(change, staged_df, build_receipts(staged_df))

    return runner.start(
        inspect_deliveries(deliveries), bronze, "ingestion", process_batch, poll_seconds
    )


def start_folder_watch(
    bronze: Store, root: str, poll_seconds: float = 1.0
) -> StreamingQuery:
    """Watch a landing folder: ingest the backlog, then new and modified files as they appear.

    Spark's file source processes each path only once, so it would miss in-place edits. Instead, a rate
    stream triggers a comparison of the folder listing with the audit table.
    """
    trigger_stream = (
        bronze.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def poll_folder(_batch: DataFrame, _batch_id: int) -> None:
        ingest_available(bronze, Landing.from_folder(bronze.spark, root))

    return (
        runner.create_stream_writer(
            trigger_stream, bronze, "folder_watch", poll_seconds
        )
        .foreachBatch(poll_folder)
        .start()
    )
