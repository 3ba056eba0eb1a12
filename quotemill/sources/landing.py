"""Landing zone readers for raw price, statement and transcript files."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.schemas import (
    PRICE_FILES,
    PROFILE_FILES,
    STATEMENT_FILES,
    TRANSCRIPT_FILES,
    Table,
)
from quotemill.session import create_local_dataframe
from quotemill.sources.scan import read_table
from quotemill.storage.folders import Folder
from quotemill.storage.store import conform_to_schema, empty_dataframe


class Landing(NamedTuple):
    """One batch or streaming DataFrame per source. Fields are named after the sources; ``None`` omits a source."""

    price: DataFrame | None = None
    fundamental: DataFrame | None = None
    transcript: DataFrame | None = None

    def sources(self) -> dict[str, DataFrame]:
        """Return the DataFrames that are not ``None``, keyed by source name."""
        return {source: df for source, df in self._asdict().items() if df is not None}

    def only(self, *sources: str) -> "Landing":
        return Landing(**{source: getattr(self, source) for source in sources})

    def map(self, transform: Callable[[str, DataFrame], DataFrame]) -> "Landing":
        """Apply ``transform(source, df)`` to each source."""
        return Landing(
            **{source: transform(source, df) for source, df in self.sources().items()}
        )

    def without_content(self) -> "Landing":
        return self.map(lambda _, files: files.drop("content"))

    def union(self) -> DataFrame:
        """Union all sources, adding a ``source`` column with the source name."""
        tagged_dfs = (
            df.withColumn("source", F.lit(source))
            for source, df in self.sources().items()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Landing":
        """Read deliveries stored as rows of Parquet tables, a layout that suits large numbers of small files."""
        return cls(
            *(
                read_table(spark, folder, table)
                for table in (PRICE_FILES, STATEMENT_FILES, TRANSCRIPT_FILES)
            )
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Landing":
        """Read the files currently under ``prices``, ``fundamentals``, ``archive`` and ``transcripts``."""
        return cls(
            read_files(spark, root, PRICE_FILES, "prices"),
            read_files(spark, root, STATEMENT_FILES, "fundamentals", "archive"),
            read_files(spark, root, TRANSCRIPT_FILES, "transcripts"),
        )


def read_profile_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the company profile files under ``profiles``."""
    return read_files(spark, root, PROFILE_FILES, "profiles")


def read_files(
    spark: SparkSession, root: str, table: Table, *subfolders: str
) -> DataFrame:
    """Read the files under the given subfolders as deliveries, with paths relative to ``root``.

    ``file_id`` is a hash of path, modification time and size, so a file edited in place counts as a new
    delivery. File contents are read only if the query uses them.
    """
    folder = Folder(spark, root)
    paths = [f"{folder.path}/{name}" for name in subfolders if folder.exists(name)]
    if not paths:
        return empty_dataframe(spark, table)
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, ignoreMissingFiles=True)
        .load(paths)
    )
    rel_path = F.substr("path", F.lit(len(folder.path) + 2))
    deliveries = files.select(
        rel_path.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )
    if empty_files := _list_empty_files(folder, deliveries):
        empty_files_df = create_local_dataframe(
            spark, empty_files, "path string, length bigint, millis bigint"
        )
        deliveries = deliveries.union(
            empty_files_df.selectExpr(
                "path", "timestamp_millis(millis)", "length", "X''"
            )
        )
    return conform_to_schema(
        deliveries.withColumn("file_id", F.xxhash64("path", "modified_at", "length")),
        table,
    )


def _list_empty_files(folder: Folder, files: DataFrame) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of zero-byte files, which Spark lists but skips in the scan."""
    root = urlparse(quote(folder.path, safe=":/@")).path
    paths = [
        [unquote(urlparse(uri).path)[len(unquote(root)) + 1 :]]
        for uri in files.inputFiles()
    ]
    if len(paths) == files.count():
        return []
    skipped = (
        create_local_dataframe(files.sparkSession, paths, "path string")
        .join(files, "path", "left_anti")
        .collect()
    )
    statuses = [
        (row.path, *folder.status(row.path))
        for row in skipped
        if folder.exists(row.path)
    ]
    return [status for status in statuses if status[1] == 0]
