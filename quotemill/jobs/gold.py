"""Build and verify the Gold layer."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.gold import EXPECTED_COLUMNS, TABLES, Gold, GoldTable
from quotemill.jobs.health import HealthReport, check_tables
from quotemill.operators.keys import prefilter_by_keys
from quotemill.operators.returns import daily_returns
from quotemill.schemas import (
    FACT_EARNINGS,
    PRICE_KEY,
    SILVER_FUNDAMENTALS,
    SILVER_PRICES,
    SILVER_SENTIMENT,
)
from quotemill.session import run_concurrently
from quotemill.storage.store import Store

# Close prices compress so well that partitions sized by shuffle bytes hold more rows than a task can sort in memory.
ROWS_PER_TASK = 1_000_000


class GoldBuildError(RuntimeError):
    """Raised when the Gold build fails. The existing layer is left unchanged."""


class _Sources(NamedTuple):
    prices: DataFrame
    fundamentals: DataFrame
    reporting: DataFrame
    sentiment: DataFrame
    profiles: DataFrame
    listed: DataFrame


def build_gold(
    gold: Store,
    silver: Store,
    profiles: DataFrame,
    listed: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> HealthReport:
    """Rebuild all Gold tables from Silver, and register the tables and views in the session.

    The daily price fact is written first, and dependent facts read only the columns they need from it. All
    tables are verified before they are published, so a failed build leaves the existing layer intact. Prices
    are repartitioned by ticker so that each task gets at most about ``rows_per_task`` rows.
    """
    prices, fundamentals, sentiment = map(
        silver.read, (SILVER_PRICES, SILVER_FUNDAMENTALS, SILVER_SENTIMENT)
    )
    if all(df.isEmpty() for df in (prices, fundamentals, sentiment)):
        raise GoldBuildError(f"there is no Silver data in {silver.folder.path}")
    num_partitions = max(
        math.ceil(prices.count() / rows_per_task),
        gold.spark.sparkContext.defaultParallelism,
    )
    prices = prices.repartition(num_partitions, "ticker")
    sources = _Sources(
        prices, fundamentals, fundamentals.select("ticker"), sentiment, profiles, listed
    )
    with gold.change() as change:
        staged_gold = Gold.stored(change.staged)

        def write_table(spec: GoldTable) -> None:
            dependencies = Gold(
                gold.spark,
                lambda daily_spec: _prepare_daily_input(
                    spec, staged_gold[daily_spec.table.name], sentiment, num_partitions
                ),
            )
            change.replace(
                spec.table, spec.derive(sources, dependencies), balanced=True
            )

        for needs_daily in (False, True):
            run_concurrently(
                gold.spark,
                (
                    partial(write_table, spec)
                    for spec in TABLES.values()
                    if spec.needs_daily == needs_daily
                ),
            )
        report = verify_gold(change.staged)
        if report.failures:
            raise GoldBuildError(
                f"verification failed for {', '.join(report.failures)}"
            )
    Gold.stored(gold).register()
    return report


def _prepare_daily_input(
    spec: GoldTable, daily_df: DataFrame, sentiment: DataFrame, num_partitions: int
) -> DataFrame:
    """Prune the stored daily price fact to minimize the shuffle size of a dependent fact.

    The earnings fact needs only the call dates. The rolling facts sort close prices by ticker anyway, so their
    returns are recomputed after the shuffle: returns compress poorly and would double the shuffle size.
    """
    if spec.table is FACT_EARNINGS:
        return prefilter_by_keys(
            daily_df, sentiment.withColumnRenamed("event_date", "date"), PRICE_KEY
        )
    prices = daily_df.drop(
        "prev_close", "daily_return", "next_1d_return", "next_5d_return"
    )
    return daily_returns(prices.repartition(num_partitions, "ticker"))


def verify_gold(gold: Store) -> HealthReport:
    """Check that all fifteen tables and views are readable and have the expected columns, and count their rows."""
    return check_tables(
        gold.spark, Gold.stored(gold, as_written=True).__getitem__, EXPECTED_COLUMNS
    )
