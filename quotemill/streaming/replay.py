"""Replay a stored table through a streaming job to backfill the job's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.storage.scratch import SMALL_ROW_GROUPS, scratch_folder

NUM_BATCHES = 3
_SAMPLES_PER_BATCH = 100


class Replay:
    """Streams a table's rows, unchanged, from files in roughly equal batches ordered by a non-null column."""

    def __init__(self, rows: DataFrame, order_col: str):
        self.spark = rows.sparkSession
        self._rows = rows
        self._folder = scratch_folder(self.spark, "replay")
        # Collect the batch boundaries as strings, since not every timestamp round-trips through Python.
        sample_df = (
            rows.select(order_col)
            .orderBy(F.rand(0))
            .limit(NUM_BATCHES * _SAMPLES_PER_BATCH)
        )
        values = sample_df.selectExpr(
            f"CAST(sort_array(collect_list({order_col})) AS array<string>)"
        ).first()[0] or [None]
        data_type = rows.schema[order_col].dataType
        boundaries = (
            F.lit(values[len(values) * i // NUM_BATCHES]).cast(data_type)
            for i in range(1, NUM_BATCHES)
        )
        batch_index = sum(
            (F.col(order_col) >= boundary).cast("int") for boundary in boundaries
        )
        writer = rows.withColumn("wave", batch_index).write.options(**SMALL_ROW_GROUPS)
        writer.partitionBy("wave").parquet(f"{self._folder.path}/held")
        self._folder.make("released")

    def release(self, batch_index: int) -> None:
        """Move a batch's files into the stream's source directory."""
        if self._folder.exists(f"held/wave={batch_index}"):
            self._folder.move(f"held/wave={batch_index}", f"released/{batch_index}")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the released batches."""
        reader = self.spark.readStream.schema(self._rows.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._folder.path}/released")

    def close(self) -> None:
        """Delete the temporary batch files."""
        self._folder.discard()


def run_replay(start_query: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Run ``start_query(*streams)`` over all batches. The query stops after each and is restarted for the next."""
    for batch_index in range(NUM_BATCHES):
        for replay in replays:
            replay.release(batch_index)
        start_query(*(replay.stream() for replay in replays)).awaitTermination()
    for replay in replays:
        replay.close()
