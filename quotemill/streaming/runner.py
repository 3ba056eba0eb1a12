"""Start streaming queries and apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.storage.store import Change, Store


def create_stream_writer(
    stream_df: DataFrame, store: Store, job_name: str, poll_seconds: float | None
) -> DataStreamWriter:
    """Create a stream writer with the job's trigger and a checkpoint location inside the store."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.folder.path}/_checkpoints/{job_name}"
    )
    if poll_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{round(poll_seconds * 1000)} milliseconds")


def make_idempotent_batch_handler(
    store: Store, job_name: str, apply_batch: Callable[[Change, DataFrame], None]
) -> Callable:
    """Return a ``foreachBatch`` handler that commits the batch ID with its writes and skips replayed batches."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as change:
            last_batch_id = change.mark(job_name)
            if last_batch_id is None or batch_id > last_batch_id:
                apply_batch(change, batch_df)
                change.set_mark(job_name, batch_id)

    return handle_batch


def start(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    apply_batch: Callable[[Change, DataFrame], None],
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to the store."""
    return (
        create_stream_writer(stream_df, store, job_name, poll_seconds)
        .foreachBatch(make_idempotent_batch_handler(store, job_name, apply_batch))
        .start()
    )
