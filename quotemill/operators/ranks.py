"""Skew-resistant prefix sums and ranks that stay parallel even if all rows share one key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.keys import with_slice


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    slice_id: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per key, ordered by ``slice_id`` and then ``order_by``.

    Each window covers only a single slice or a key's per-slice totals. Keys and slice IDs must not be null.
    ``df`` is scanned twice.
    """
    sliced = df.withColumns({"_slice": slice_id, "_value": value.cast("long")})

    def exclusive_sum(window) -> Column:
        return F.sum("_value").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("_value")

    slice_totals = sliced.groupBy(*keys, "_slice").agg(F.sum("_value").alias("_value"))
    offsets = slice_totals.select(
        *keys,
        "_slice",
        exclusive_sum(Window.partitionBy(*keys).orderBy("_slice")).alias("_base")
    )
    local_sum = exclusive_sum(Window.partitionBy(*keys, "_slice").orderBy(*order_by))
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns, (F.col("_base") + local_sum).alias(output_col)
    )


def with_rank(
    df: DataFrame, output_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number per key, sorted by ``order_by``, which must have no ties. Null keys are allowed.

    ``df`` is scanned several times, so it should be materialized first.
    """
    # Always 0, but the optimizer cannot constant-fold it, so the joins below have a join key even if ``keys`` is empty.
    keyed = df.withColumn("_key", F.struct(F.pmod(F.hash(*order_by), 1), *keys))
    sliced = with_slice(keyed, ["_key"], order_by)
    return with_prefix_sum(
        sliced, output_col, F.lit(1), ["_key"], F.expr("nvl(slice, 0)"), order_by
    ).select(*df.columns, output_col)
