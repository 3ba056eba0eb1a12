"""Intermediate results materialized to shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.storage.folders import TemporaryFolder

# Writer options for rows that may each hold an entire file or document. Spark reads thousands of rows per batch,
# but a batch never spans row groups, so small row groups limit reader memory usage.
SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return TemporaryFolder(spark, _get_scratch_root(spark), label)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to a scratch table, truncating its lineage and giving the optimizer size statistics."""
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, label).path)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a ``with`` block, so that long-running jobs do not accumulate scratch tables.

    Unlike a cache, the table gives every reader the same snapshot, even if an executor is lost and a source
    file has since changed.
    """
    folder = scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.discard()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**SMALL_ROW_GROUPS).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
