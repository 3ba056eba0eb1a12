"""Update stored tables incrementally, rewriting only the partitions that change."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.companies import latest_daily_records, contiguous_versions
from quotemill.operators.keys import left_join_lookup, semi_join, anti_join
from quotemill.operators.prices import latest_prices
from quotemill.operators.returns import FORWARD_ROWS, with_returns
from quotemill.schemas import (
    COMPANY_RECORDS,
    FACT_DAILY_PRICE,
    PRICE_KEY,
    QUOTE_COLUMNS,
    SILVER_PRICES,
    TICKER_VERSIONS,
)
from quotemill.storage.scratch import materialize
from quotemill.storage.store import Store

_FACT_VALUE_COLUMNS = tuple(
    name for name in FACT_DAILY_PRICE.columns if name not in PRICE_KEY
)
_REPORTED_COLUMNS = ("close", "daily_return", "next_1d_return", "next_5d_return")
_DEFAULT_LOOKBACK_DAYS = 31


def merge_prices(silver: Store, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming price rows into Silver and return the applied rows with an ``action`` column.

    An incoming row fully replaces the stored row unless that has a later ``received_at``, so stale files
    cannot overwrite newer data.
    """
    with silver.change() as change:
        latest_df = materialize(
            latest_prices(incoming_df).selectExpr(*SILVER_PRICES.columns), "received"
        )
        stored_df = silver.read(
            SILVER_PRICES, silver.periods_of(SILVER_PRICES, latest_df)
        )
        joined_df = left_join_lookup(
            latest_df,
            stored_df.selectExpr(*PRICE_KEY, "received_at AS stored_at"),
            PRICE_KEY,
        )
        upserts_df = joined_df.filter(
            "stored_at IS NULL OR received_at >= stored_at"
        ).selectExpr(
            *SILVER_PRICES.columns,
            "IF(stored_at IS NULL, 'inserted', 'updated') AS action",
        )
        upserts_df = materialize(upserts_df, "applied")
        change.upsert(SILVER_PRICES, upserts_df)
    return upserts_df


def refresh_daily_returns(gold: Store, new_prices: DataFrame) -> DataFrame:
    """Upsert new and corrected prices, one per ticker and day, into the daily price fact.

    A close price affects the returns of neighbouring rows, so the recent history of the affected tickers is
    recomputed and compared with the stored values. Returns the rows that are new, or whose close or returns
    changed.
    """
    with gold.change() as change:
        new_prices = materialize(
            new_prices.select(*PRICE_KEY, F.struct(*QUOTE_COLUMNS).alias("new")),
            "new-prices",
        )
        start_dates_df = materialize(
            new_prices.groupBy("ticker").agg(F.min("date").alias("earliest")), "starts"
        )
        merged_df = (
            _read_lookback_history(gold, start_dates_df)
            .select(*PRICE_KEY, "earliest", F.struct(*_FACT_VALUE_COLUMNS).alias("old"))
            .unionByName(new_prices, allowMissingColumns=True)
            .repartition("ticker")
            .groupBy(*PRICE_KEY)
            .agg(
                *(
                    F.first(name, ignorenulls=True).alias(name)
                    for name in ("earliest", "old", "new")
                )
            )
            .selectExpr(
                "* EXCEPT (new)",
                *(f"IF(new IS NULL, old.{c}, new.{c}) AS {c}" for c in QUOTE_COLUMNS),
            )
        )
        # Keep stored lag values before the first new price: they cannot change, and their inputs may not have been read.
        lag_exprs = {
            name: F.expr(f"IF(date < earliest, old.{name}, {name})")
            for name in ("prev_close", "daily_return")
        }
        changed_df = materialize(
            with_returns(merged_df)
            .withColumns(lag_exprs)
            .filter(_row_changed_condition(_FACT_VALUE_COLUMNS)),
            "changed",
        )
        change.upsert(FACT_DAILY_PRICE, changed_df)
    return changed_df.filter(_row_changed_condition(_REPORTED_COLUMNS)).selectExpr(
        *PRICE_KEY,
        "IF(old IS NULL, 'inserted', 'updated') AS change_type",
        *_REPORTED_COLUMNS,
    )


def _read_lookback_history(gold: Store, start_dates_df: DataFrame) -> DataFrame:
    """Read each ticker's rows from ``earliest`` onward, plus at least the prior rows whose forward returns reach it.

    A one-month lookback covers nearly all tickers. Older partitions are read only if a ticker has too few rows
    in that window.
    """
    lookback_start = (
        start_dates_df.agg(
            F.min(F.date_sub("earliest", _DEFAULT_LOOKBACK_DAYS))
        ).first()[0]
        or dt.date.max
    )
    is_recent = F.col("date") >= F.date_sub("earliest", _DEFAULT_LOOKBACK_DAYS)
    recent_df = left_join_lookup(
        gold.read_between(FACT_DAILY_PRICE, lookback_start, dt.date.max),
        start_dates_df,
        ["ticker"],
    ).filter(is_recent)
    recent_df = materialize(recent_df, "recent")
    lookback_counts_df = recent_df.filter("date < earliest").groupBy("ticker").count()
    sparse_tickers_df = materialize(
        anti_join(
            start_dates_df,
            lookback_counts_df.filter(F.col("count") >= FORWARD_ROWS),
            ["ticker"],
        ),
        "sparse",
    )
    if sparse_tickers_df.isEmpty():
        return recent_df
    return recent_df.unionByName(
        left_join_lookup(
            gold.read(FACT_DAILY_PRICE), sparse_tickers_df, ["ticker"]
        ).filter(~is_recent)
    )


def _row_changed_condition(columns: tuple[str, ...]) -> str:
    return " OR ".join(
        ["old IS NULL", *(f"{name} IS DISTINCT FROM old.{name}" for name in columns)]
    )


def merge_ticker_versions(gold: Store, records: DataFrame) -> DataFrame:
    """Merge company records into the contiguous SCD Type 2 dimension and return it with an ``action`` per version.

    The deduplicated records are stored alongside the dimension, and the versions of affected tickers are
    rebuilt from them. The history therefore stays correct with late-arriving or duplicate records.
    """
    with gold.change() as change:
        existing_df = gold.read(TICKER_VERSIONS)
        previous_flags_df = materialize(
            existing_df.selectExpr(*TICKER_VERSIONS.key, "is_current AS was_current"),
            "versions",
        )
        change.merge(
            COMPANY_RECORDS,
            records,
            lambda stored_df, new_df: latest_daily_records(
                stored_df.unionByName(new_df)
            ),
        )
        affected_tickers_df = records.select("ticker").distinct()
        rebuilt_df = contiguous_versions(
            semi_join(
                change.staged.read(COMPANY_RECORDS), affected_tickers_df, ["ticker"]
            )
        )
        change.replace(
            TICKER_VERSIONS,
            anti_join(existing_df, affected_tickers_df, ["ticker"]).unionByName(
                rebuilt_df
            ),
        )
    action_sql = "CASE WHEN was_current IS NULL THEN 'inserted' WHEN was_current > is_current THEN 'closed' ELSE 'kept' END"
    merged_df = left_join_lookup(
        gold.read(TICKER_VERSIONS), previous_flags_df, TICKER_VERSIONS.key
    )
    return merged_df.selectExpr(*TICKER_VERSIONS.columns, f"{action_sql} AS action")
