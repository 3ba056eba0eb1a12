"""A store of plain Parquet tables, compatible with any reader that supports Hive-style partitioning.

Date-partitioned tables have one partition per period, and append-only tables have one per load. A job writes to a
staging folder and commits by renaming its folders into place, so readers never see partially written files. A
manifest file lists the pending renames; if the job fails mid-commit, the next job completes them. Replaced data is
archived under ``_changes`` and never deleted.
"""

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import DateLike, as_date, in_date_range
from quotemill.operators.keys import anti_join
from quotemill.schemas import Table
from quotemill.storage.folders import Folder
from quotemill.storage.scratch import SMALL_ROW_GROUPS, scratch_folder

PERIODS = ("day", "month", "year")
DEFAULT_PERIOD = "year"

_PENDING_FILE = "_pending.json"
# Snappy barely compresses doubles. Zstandard does better, especially when a page can hold a full megabyte of them.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": 128 * 1024,
}
_rename_lock = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when another job updated the same progress marker first. Nothing was committed; retry the job."""


class Store:
    """One layer of the data lake, such as Bronze.

    Date-partitioned tables that do not declare their own period use ``period``, which is fixed on the store's
    first write. An upsert rewrites every partition it touches, so use a short period for large tables.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        if period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, got {period!r}"
            )
        self.spark = spark
        self.folder = Folder(spark, path)
        self.period = self.mark("period") or period

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, period: str = DEFAULT_PERIOD
    ) -> "Store":
        """Create an empty temporary store that is deleted on application exit."""
        return cls(spark, scratch_folder(spark, label).path, period)

    def path_of(self, table: Table) -> str:
        return f"{self.folder.path}/{table.name}"

    def has(self, table: Table) -> bool:
        return self.folder.exists(table.name)

    def mark(self, name: str) -> str | int | None:
        """Return the value of a progress marker, or ``None`` if it is not set."""
        return (
            json.loads(self.folder.read_text(f"_marks/{name}"))
            if self.folder.exists(f"_marks/{name}")
            else None
        )

    def read(
        self, table: Table, periods: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Read a table, or list and read only the partitions for ``periods``. A missing table reads as empty."""
        if periods is None:
            return self._scan(table, [table.name])
        return self._scan(
            table, [f"{table.name}/period={period}" for period in periods]
        )

    def read_between(self, table: Table, start: DateLike, end: DateLike) -> DataFrame:
        """Read an inclusive date range from a date-partitioned table, using partition pruning."""
        partition_filter = F.col("period").between(
            self.period_of(table, F.lit(as_date(start))), as_date(end)
        )
        return self._scan(table, [table.name], partition_filter).filter(
            in_date_range(table.partition_date, start, end)
        )

    def read_as_written(self, table: Table) -> DataFrame:
        """Read a table with the schema inferred from its files, whereas ``read`` fills missing columns with nulls."""
        if table.partition_date and not self.folder.count(f"{table.name}/period=*"):
            return empty_dataframe(self.spark, table)
        return self.spark.read.parquet(self.path_of(table)).drop("period")

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream. Each load is emitted once, when it is committed."""
        self.folder.make(table.name)
        return (
            self.spark.readStream.schema(table.ddl)
            .option("recursiveFileLookup", True)
            .parquet(self.path_of(table))
        )

    def period_of(self, table: Table, date: Column) -> Column:
        """Truncate a date to the first day of its partition in the table."""
        unit = table.period or self.period
        return date if unit == "day" else F.trunc(date, unit)

    def periods_of(self, table: Table, rows: DataFrame) -> list[dt.date] | None:
        """Collect the partition values of ``rows`` (at most one per day), or ``None`` if not partitioned by date."""
        if not table.partition_date:
            return None
        return [
            row[0]
            for row in rows.select(self.period_of(table, F.col(table.partition_date)))
            .distinct()
            .collect()
        ]

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Stage writes and commit them together if the block exits without an exception.

        A DataFrame read from a table or partition must not be used after that table or partition is replaced.
        """
        with _rename_lock:
            self._finish_renames()
        change = Change(self, f"_changes/{uuid.uuid4().hex}")
        yield change
        if change.entries:
            self._publish(change)

    def _scan(
        self,
        table: Table,
        relative_paths: list[str],
        partition_filter: Column | str = "true",
    ) -> DataFrame:
        paths = [
            f"{self.folder.path}/{name}"
            for name in relative_paths
            if self.folder.exists(name)
        ]
        if not paths:
            return empty_dataframe(self.spark, table)
        reader = self.spark.read.schema(
            f"{table.ddl}, period date" if table.partition_date else table.ddl
        )
        return (
            reader.parquet(*paths, basePath=self.path_of(table))
            .filter(partition_filter)
            .selectExpr(*table.columns)
        )

    def _publish(self, change: "Change") -> None:
        with _rename_lock:
            self._finish_renames()
            if conflicts := [
                name
                for name, expected in change.marks_seen.items()
                if self.mark(name) != expected
            ]:
                raise ConcurrentModificationError(
                    f"{conflicts[0]} in {self.folder.path} was changed by another job"
                )
            if self.mark("period") is None:
                change.set_mark("period", self.period)
            self.folder.write_text(
                _PENDING_FILE, json.dumps([change.name, change.entries])
            )
            self._finish_renames()

    def _finish_renames(self) -> None:
        if not self.folder.exists(_PENDING_FILE):
            return
        change_dir, entries = json.loads(self.folder.read_text(_PENDING_FILE))
        for entry in entries:
            if self.folder.exists(f"{change_dir}/new/{entry}"):
                if self.folder.exists(entry):
                    self.folder.move(entry, f"{change_dir}/old/{entry}")
                self.folder.move(f"{change_dir}/new/{entry}", entry)
        self.folder.move(_PENDING_FILE, f"{change_dir}/published.json")


class Change:
    """Uncommitted writes, one per table, readable through ``staged``. Threads may write to different tables."""

    def __init__(self, store: Store, name: str):
        self.store, self.name = store, name
        self.staged = Store(
            store.spark, f"{store.folder.path}/{name}/new", store.period
        )
        self.entries: list[str] = []
        self.marks_seen: dict[str, str | int | None] = {}

    def mark(self, name: str) -> str | int | None:
        """Read a progress marker with optimistic locking: the commit fails if another job updates it first."""
        return self.marks_seen.setdefault(name, self.store.mark(name))

    def set_mark(self, name: str, value: str | int) -> None:
        self.staged.folder.write_text(f"_marks/{name}", json.dumps(value))
        self.entries.append(f"_marks/{name}")

    def append(
        self, table: Table, rows: DataFrame, load_id: Column | None = None
    ) -> None:
        """Append rows to an append-only table, creating a partition for each value of ``load_id``."""
        partition_value = F.lit(uuid.uuid4().hex) if load_id is None else load_id
        self._writer(
            table, conform_to_schema(rows, table).withColumn("load", partition_value)
        ).partitionBy("load").save()
        self.entries += self._staged_folders(table, "load")

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        unless_empty: bool = False,
        balanced: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the contents it will have after the commit.

        With ``unless_empty``, empty input leaves an existing table unchanged.

        Set ``balanced`` if a shuffle has just distributed the rows evenly, so that yearly partitions are written
        without another shuffle. Shorter periods are still rebalanced, as they would produce too many small files.
        """
        self._write(table, rows, balanced)
        staged_df = self.staged.read(table)
        if unless_empty and self.store.has(table) and staged_df.isEmpty():
            return self.store.read(table)
        self.entries.append(table.name)
        return staged_df

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions ``rows`` touches with ``merge_fn(existing, rows)``, which must keep every key."""
        self._write(
            table,
            merge_fn(self.store.read(table, self.store.periods_of(table, rows)), rows),
        )
        self.entries += (
            self._staged_folders(table, "period")
            if table.partition_date
            else [table.name]
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert rows, replacing any existing row with the same key. ``rows`` must be unique by key."""
        rows = conform_to_schema(rows, table)
        self.merge(
            table,
            rows,
            lambda existing, updates: anti_join(
                existing, updates, table.key
            ).unionByName(updates),
        )

    def _write(self, table: Table, rows: DataFrame, balanced: bool = False) -> None:
        rows = conform_to_schema(rows, table)
        if not table.partition_date:
            self._writer(table, rows).save()
            return
        output_df = rows.withColumn(
            "period", self.store.period_of(table, F.col(table.partition_date))
        )
        if not balanced or (table.period or self.store.period) != "year":
            # Rebalance so that tasks do not each write a small file to every partition.
            # Large partitions are still split across multiple tasks.
            output_df = output_df.hint("rebalance", "period")
        self._writer(
            table, output_df.sortWithinPartitions("period", *table.key)
        ).partitionBy("period").save()

    def _writer(self, table: Table, rows: DataFrame):
        options = SMALL_ROW_GROUPS if table.holds_documents else _PARQUET_WRITE_OPTIONS
        return rows.write.format("parquet").options(
            **options, path=self.staged.path_of(table)
        )

    def _staged_folders(self, table: Table, partition_column: str) -> list[str]:
        return [
            f"{table.name}/{name}"
            for name in self.staged.folder.names(f"{table.name}/{partition_column}=*")
        ]


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order, filling missing columns with nulls."""
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
    )


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).select().limit(0), table)
