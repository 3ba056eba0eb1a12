"""As-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    time: str,
    known_from: Column,
    columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the latest right row with the same ``key`` and ``known_from`` on or before ``time``.

    All values come from that one row, so its nulls are not filled from older rows. Unmatched left rows get
    nulls, and null keys never match. Both sides are unioned into one timeline per key, which takes one shuffle
    and one sort and avoids a range join. Each key and time should have at most one right row and few left rows.
    """
    timeline = right.filter(F.col(key).isNotNull()).select(
        key,
        known_from.alias(time),
        F.struct(*columns).alias("_fact"),
        F.lit(False).alias("_is_row"),
    )
    timeline = timeline.filter(F.col(time).isNotNull())
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy(time, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left.withColumn("_is_row", F.lit(True))
        .unionByName(timeline, allowMissingColumns=True)
        .withColumn("_fact", F.last("_fact", ignorenulls=True).over(cumulative_window))
        .filter("_is_row")
        .select(*left.columns, "_fact.*")
    )
