"""Blocked all-pairs comparison within groups, without materializing the pairs.

Each group is hash-partitioned into blocks of bounded size. A *tile* is a pair of blocks, which one task
compares as a matrix product and reduces to a few rows per member. A group of any size can therefore be
parallelized across its tiles, and the result is exact.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.operators.keys import broadcast_if_small
from quotemill.session import shuffle_partitions

BLOCK_SIZE = 1024
_SMALL_BLOCK_SIZE = 128
_SMALL_BLOCKS = 4
_TASKS_PER_CORE = 3

# Called with the tile key (group, left block ID, right block ID) and the rows of both blocks, which are never empty.
CompareFn = Callable[[tuple, pa.Table, pa.Table], pa.Table]


def compare_within_groups(
    df: DataFrame, group_col: str, compare_fn: CompareFn, schema: str, block_size: int
) -> DataFrame:
    """Apply ``compare_fn`` once to every unordered pair of blocks in each group, including each block with itself."""
    counts = broadcast_if_small(_block_counts(df, group_col, block_size, "blocks"))
    blocked = df.join(counts, group_col).withColumn("block", _block_id("blocks"))
    left = blocked.selectExpr(
        *df.columns, "block AS left", "explode(sequence(block, blocks - 1)) AS right"
    )
    right = blocked.selectExpr(
        *df.columns, "explode(sequence(0L, block)) AS left", "block AS right"
    )
    return _compare_tiles(left, right, group_col, compare_fn, schema)


def compare_across_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    group_col: str,
    compare_fn: CompareFn,
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare_fn`` to every pair of a ``queries`` block and a ``candidates`` block in the same group."""
    left_counts = _block_counts(queries, group_col, block_size, "lefts")
    counts = broadcast_if_small(
        left_counts.join(
            _block_counts(candidates, group_col, block_size, "rights"), group_col
        )
    )
    left = queries.join(counts, group_col).select(
        *queries.columns,
        _block_id("lefts").alias("left"),
        F.expr("explode(sequence(0L, rights - 1)) AS right")
    )
    right = candidates.join(counts, group_col).select(
        *candidates.columns,
        F.expr("explode(sequence(0L, lefts - 1)) AS left"),
        _block_id("rights").alias("right")
    )
    return _compare_tiles(left, right, group_col, compare_fn, schema)


def _block_counts(
    df: DataFrame, group_col: str, block_size: int, output_col: str
) -> DataFrame:
    """Compute the blocks needed per group to bound block size. Small groups may get extra blocks for parallelism."""
    group_size = F.count("*")
    min_blocks = F.least(F.ceil(group_size / _SMALL_BLOCK_SIZE), F.lit(_SMALL_BLOCKS))
    return df.groupBy(group_col).agg(
        F.greatest(F.ceil(group_size / block_size), min_blocks).alias(output_col)
    )


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("ticker"), F.col(block_count_col))


def _compare_tiles(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    compare_fn: CompareFn,
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tile(tile_key, left_block, right_block):
        both_non_empty = left_block.num_rows and right_block.num_rows
        return (
            compare_fn(tile_key, left_block, right_block)
            if both_non_empty
            else arrow_schema.empty_table()
        )

    # Set the partition count explicitly: AQE coalesces by byte size, and tiles are compute-heavy for their size.
    spark = left.sparkSession
    tile_cols = (group_col, "left", "right")
    num_partitions = max(
        shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    # Both sides may derive from the same DataFrame, so use ``toDF`` to avoid ambiguous column references.
    grouped = [
        side.toDF(*side.columns)
        .repartition(num_partitions, *tile_cols)
        .groupBy(*tile_cols)
        for side in (left, right)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(compare_tile, schema)
