"""DataFrame utilities shared across operators."""

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from quotemill.llm.kernels.text import BLOCK_BYTES, iter_block_bounds
from quotemill.storage.folders import TemporaryFolder
from quotemill.storage.scratch import SMALL_ROW_GROUPS, scratch_folder

Made = TypeVar("Made")

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_col() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes_col() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def content_hash(value: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, for use as a join key in place of the full text."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def make_block_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on each block of texts, plus any extra columns, as Arrow arrays."""

    def apply_in_blocks(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        blocks = (
            [column[start:end] for column in (texts, *extra_columns)]
            for start, end in iter_block_bounds(texts, size)
        )
        return pa.concat_arrays([func(*block) for block in blocks])

    return F.arrow_udf(apply_in_blocks, return_type)


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Made], *data
) -> Callable[[], Made]:
    """Broadcast size-bounded data and return a task-side getter for ``factory(*data)``, cached per Python process."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Made:
        if "made" not in broadcast_var.value:
            broadcast_var.value["made"] = factory(*broadcast_var.value["data"])
        return broadcast_var.value["made"]

    return get_or_create


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back. Its shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        df.write.options(**SMALL_ROW_GROUPS, compression="zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, where it is kept until the application ends."""
    return materialize(df, f"{scratch_folder(df.sparkSession, label).path}/rows")


class Scratch:
    """Context manager that materializes DataFrames like ``saved`` and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[TemporaryFolder] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        while self._folders:
            self._folders.pop().discard()

    def saved(self, df: DataFrame, label: str) -> DataFrame:
        self._folders.append(scratch_folder(self._spark, label))
        return materialize(df, f"{self._folders[-1].path}/rows")


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if ``df`` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def group_by_partition_id(
    df: DataFrame, id_col: str, num_partitions: int
) -> GroupedData:
    """Group by a zero-based ID column with one task per group, avoiding skew from hash partitioning collisions."""
    return (
        df.withColumn(id_col, F.col(id_col).cast("int"))
        .repartitionById(num_partitions, id_col)
        .groupBy(id_col)
    )


def cogroup_by_key(
    left: DataFrame, right: DataFrame, key: str, num_partitions: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``key``, using a fixed number of partitions."""
    # Both sides may derive from the same DataFrame, so use ``toDF`` to avoid ambiguous column references.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).repartition(num_partitions, key).groupBy(key)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped)


def cogroup_blocks(
    blocks: DataFrame,
    results: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each materialized row of ``blocks`` and its ``results``, in about one task per ``block``."""
    return cogroup_by_key(
        blocks, results, "block", max(blocks.count(), 1)
    ).applyInArrow(func, schema)
