"""Helpers for reading source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.keys import MAX_BROADCAST_ROWS
from quotemill.schemas import Table
from quotemill.session import shuffle_partitions


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a source table in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table.name))


def stream_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a source table as a stream of its existing and newly added Parquet files."""
    # Spark can stream a plain path only if it is a directory; a glob pattern also matches a single-file table.
    return spark.readStream.schema(table.ddl).parquet(
        table_path(folder, f"{{{table.name}}}")
    )


def with_content(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Join each index entry to its delivery's ``content``, which is null if the delivery no longer exists.

    The join key includes the ticker so that a ticker filter is pushed down to both scans. The shuffle hash hint
    avoids sorting the contents, and prevents Spark from broadcasting them based on their small compressed size.
    The partition count is explicit because AQE coalesces by byte size, and files are costly to parse for their size.
    """
    join_keys = ["file_id", "ticker"]
    contents = files.select(*join_keys, "content").repartition(
        shuffle_partitions(files.sparkSession), *join_keys
    )
    return entries.hint("shuffle_hash").join(contents, join_keys, "left")


def prefilter_files(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out unreferenced deliveries at the scan with a semi join, if ``entries`` is small enough to broadcast."""
    if entries.count() > MAX_BROADCAST_ROWS:
        return files
    return files.join(F.broadcast(entries.select("file_id")), "file_id", "left_semi")
