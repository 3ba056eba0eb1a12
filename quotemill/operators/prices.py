"""Deduplicate the append-only price log to one version per ticker and day, and audit its revision history."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import days_late
from quotemill.operators.keys import (
    first_per_key,
    filter_tickers,
    ticker_day_sort_key,
    with_slice,
)
from quotemill.schemas import PRICE_KEY, PRICE_TYPE, QUOTE_COLUMNS
from quotemill.storage.scratch import materialize

# Columns that order versions, most significant first. Null sorts as oldest, so when timestamps tie, a row
# loaded from a file takes precedence over one that was already in the log.
VERSION_ORDER = ("received_at", "file_id", "line_no", "id")


def _version_order(versions: DataFrame) -> list[str]:
    available_cols = set(versions.columns)
    return [name for name in VERSION_ORDER if name in available_cols]


def latest_prices(versions: DataFrame) -> DataFrame:
    """Return the entire latest row for each ticker and day, ordered by the available ``VERSION_ORDER`` columns."""
    newest_first = [F.desc(name) for name in _version_order(versions)]
    keyed_df = versions.withColumn("_code", ticker_day_sort_key())
    return first_per_key(keyed_df, ("_code", *PRICE_KEY), newest_first).drop("_code")


def prices_as_known_at(price_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return point-in-time prices at ``as_of``; ``revised_later`` flags those that differ from the latest version."""
    version = F.struct(
        *_version_order(price_log), F.struct(*QUOTE_COLUMNS).alias("quote")
    )
    return (
        price_log.groupBy(ticker_day_sort_key(), *PRICE_KEY)
        .agg(
            F.max(F.when(F.col("received_at") <= as_of, version)).alias("known"),
            F.max(version).alias("final"),
        )
        .filter("known IS NOT NULL")
        .selectExpr(
            *PRICE_KEY,
            "known.quote.*",
            "known.received_at",
            "NOT (known.quote <=> final.quote) AS revised_later",
        )
    )


def price_revisions(price_log: DataFrame) -> DataFrame:
    """Count late arrivals, unchanged resends and corrections of daily prices for each ticker.

    Each row is compared with the previous version for the same ticker and day. To handle skew, a key with
    many versions is split into slices: rows are compared within each slice, and then only the boundary rows
    are compared across slices.
    """
    order_cols = _version_order(price_log)
    slice_window = Window.partitionBy("code", *PRICE_KEY, "slice").orderBy(*order_cols)
    lagged_df = (
        with_slice(price_log, PRICE_KEY, order_cols)
        .withColumns({"code": ticker_day_sort_key(), "quote": F.struct(*QUOTE_COLUMNS)})
        .withColumns(
            {
                "before": F.lag("quote").over(slice_window),
                "next_id": F.lead("id").over(slice_window),
            }
        )
    )
    close_change = "abs(quote.close - before.close)"
    # Aggregate to one row per ticker, keeping the first and last row of each slice separate.
    slice_boundary = """IF(slice IS NOT NULL AND (before IS NULL OR next_id IS NULL),
        struct(date, slice, before IS NULL AS opens_slice, quote), NULL) AS slice_end"""
    partial_counts_df = lagged_df.groupBy("ticker", F.expr(slice_boundary)).agg(
        F.expr("count(*) AS deliveries"),
        F.expr("count_if(before IS NULL) AS days"),
        F.expr("count_if(quote <=> before) AS resends"),
        F.expr(
            f"count_if(before IS NULL AND {days_late('received_at', 'date')} > 0) AS late_days"
        ),
        F.expr(f"max({close_change}) AS max_close_change"),
    )
    boundary_window = Window.partitionBy("ticker", "date").orderBy(
        "slice", F.desc("opens_slice")
    )
    with_boundaries_df = partial_counts_df.select("*", "slice_end.*").withColumn(
        "before", F.when(F.col("opens_slice"), F.lag("quote").over(boundary_window))
    )
    totals_df = with_boundaries_df.groupBy("ticker").agg(
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("sum(IF(before IS NULL, days, 0)) AS days"),
        F.expr(
            "sum(resends) + count_if(before IS NOT NULL AND quote <=> before) AS resends"
        ),
        F.expr("sum(IF(before IS NULL, late_days, 0)) AS late_days"),
        F.expr(f"max(greatest(max_close_change, {close_change})) AS max_close_change"),
    )
    return totals_df.selectExpr(
        "ticker",
        "deliveries",
        "days",
        "resends",
        "deliveries - days - resends AS corrections",
        "late_days",
        f"try_cast(max_close_change AS {PRICE_TYPE}) AS max_close_change",
    )


def reconcile_with_archive(
    prices: DataFrame, archive: DataFrame, price_dates: DataFrame | None = None
) -> DataFrame:
    """Return the rows that exist in only one of the clean prices and the bulk archive, or differ in close or volume.

    Only the archive's tickers are compared, and only over the overlapping date range. ``price_dates``
    can supply a cheaper source of the prices' tickers and dates, such as the log they were deduplicated from.
    """
    deduped_archive_df = first_per_key(
        archive.filter("ticker IS NOT NULL"), PRICE_KEY, [F.desc("line_no")]
    )
    deduped_archive_df = materialize(
        deduped_archive_df.select(*PRICE_KEY, "close", "volume"), "archive"
    )
    archive_df = _prepare_reconciliation_side(
        deduped_archive_df,
        "archive",
        spanned_by=prices if price_dates is None else price_dates,
    )
    silver_df = _prepare_reconciliation_side(
        filter_tickers(prices, deduped_archive_df),
        "silver",
        spanned_by=deduped_archive_df,
    )
    joined_df = archive_df.join(silver_df, list(PRICE_KEY), "full")
    mismatch_type = (
        F.when(F.col("in_silver").isNull(), "only_archive")
        .when(F.col("in_archive").isNull(), "only_silver")
        .when(
            F.expr(
                "NOT (archive_close <=> silver_close AND archive_volume <=> silver_volume)"
            ),
            "differs",
        )
    )
    return joined_df.select(
        *PRICE_KEY,
        mismatch_type.alias("finding"),
        "archive_close",
        "silver_close",
        "archive_volume",
        "silver_volume",
    ).filter("finding IS NOT NULL")


def _prepare_reconciliation_side(
    df: DataFrame, side: str, spanned_by: DataFrame
) -> DataFrame:
    date_range = (
        spanned_by.filter("ticker IS NOT NULL")
        .selectExpr("struct(min(date) AS first, max(date) AS last)")
        .scalar()
    )
    return df.filter(
        F.col("date").between(date_range["first"], date_range["last"])
    ).selectExpr(
        *PRICE_KEY,
        f"close AS {side}_close",
        f"volume AS {side}_volume",
        f"true AS in_{side}",
    )
