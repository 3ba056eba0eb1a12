"""Deduplication, aggregation and join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.session import shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
MIN_CUT_POINTS = 255
MAX_CUT_POINTS = 16_383


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate to the first row per key by ``order_by``, treating null as a regular key value.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def aggregate_per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by one column in preparation for a join in which that column may be skewed.

    Spark's skew-join handling applies only if both sides are shuffled for the join. Grouping by a struct forces that.
    """
    return (
        df.groupBy(F.struct(key).alias("_key"))
        .agg(*aggregates)
        .selectExpr(f"_key.{key}", "* EXCEPT (_key)")
    )


def ticker_day_sort_key(date_col: str = "date") -> Column:
    """Pack the ticker hash and date into one integer, for use as a leading grouping key before those columns.

    Spark compares the first sort key without reading the row, and this key resolves nearly every
    comparison. It also clusters each ticker's rows in date order, which speeds up the next sort.
    """
    return F.expr(
        f"shiftleft(bigint(hash(ticker)), 32) | (unix_date({date_col}) & 4294967295)"
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows; otherwise joins shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``, using null-safe equality."""
    return _null_safe_join(df, other_df, keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``, using null-safe equality."""
    return _null_safe_join(df, other_df, keys, "left_anti")


def prefilter_by_keys(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    num_words: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Prefilter ``df`` with a single-hash Bloom filter of the keys in ``other_df``, ahead of an exact join.

    Keeps every matching row plus some false positives, without shuffling ``df``. At most ``num_words`` 64-bit
    words are broadcast regardless of the key count; more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {num_words})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap_df = other_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0"),
        "left_semi",
    )


def filter_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter ``df`` to the given tickers, after any deduplication in its query plan.

    Uses an inner join because the optimizer would push a semi-join below the deduplication, where data is still skewed.
    """
    return df.join(tickers.select("ticker").distinct(), "ticker")


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join the non-key columns of ``lookup_df``, which must be unique per key, using null-safe equality."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def join_on_call_day(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join calls (unique by ticker and ``event_date``) to daily rows (unique by ticker and ``date``), in either order."""
    join_condition = F.expr("ticker = _right_ticker AND date = event_date")
    return left.join(
        right.withColumnRenamed("ticker", "_right_ticker"), join_condition, how
    ).drop("_right_ticker")


def _null_safe_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other_df.select(
        *(F.col(key).alias(f"_other_{key}") for key in keys)
    )
    return df.join(
        other_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys],
        how,
    )


def with_slice(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition hot keys into slices so that an ordered window can run on each slice independently.

    Adds a ``slice`` column that is non-decreasing along ``order_cols`` within a key and null for keys that
    are not split. ``order_cols`` must uniquely identify a row. Cut points are sampled as the rows with the
    smallest hashes, so they are distributed in proportion to key size and are deterministic across
    recomputations. At most ``MAX_CUT_POINTS`` of them are broadcast.
    """
    num_cut_points = min(
        max(2 * shuffle_partitions(df.sparkSession), MIN_CUT_POINTS), MAX_CUT_POINTS
    )
    sort_key = F.struct(*order_cols)
    cut_points_df = (
        df.select(F.xxhash64(*order_cols).alias("_draw"), *keys, *order_cols)
        .orderBy("_draw", *order_cols)
        .limit(num_cut_points)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    # Unroll the binary search so that it is code-generated with the join and never copies the array.
    sliced_df = left_join_lookup(df, F.broadcast(cut_points_df), keys).withColumns(
        {"_position": sort_key, "slice": F.lit(0)}
    )
    for step in (2**power for power in reversed(range(num_cut_points.bit_length()))):
        slice_expr = (
            f"IF(get(_cuts, slice + {step - 1}) <= _position, slice + {step}, slice)"
        )
        sliced_df = sliced_df.withColumn("slice", F.expr(slice_expr))
    return sliced_df.withColumn("slice", F.expr("IF(_cuts IS NULL, NULL, slice)")).drop(
        "_cuts", "_position"
    )
