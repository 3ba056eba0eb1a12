"""Gold layer definitions: eight tables derived from Silver, and seven views over those tables."""

from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.functions.dates import DateLike, in_date_range
from quotemill.operators import (
    calendar,
    companies,
    earnings,
    fundamentals,
    market,
    momentum,
    risk,
    sectors,
)
from quotemill.operators.returns import daily_returns
from quotemill.storage.store import Store


class GoldSources(Protocol):
    """Silver datasets and company data used to build Gold. ``reporting`` holds the tickers that have statements."""

    prices: DataFrame
    fundamentals: DataFrame
    reporting: DataFrame
    sentiment: DataFrame
    profiles: DataFrame
    listed: DataFrame


class GoldTable(NamedTuple):
    """A materialized table and the function that derives it from the sources and, if needed, the daily price fact."""

    table: schemas.Table
    derive: Callable[[GoldSources, "Gold"], DataFrame]
    needs_daily: bool = False


class GoldView(NamedTuple):
    """A view computed at read time by applying ``define`` to ``tables``."""

    define: Callable[..., DataFrame]
    tables: tuple[schemas.Table, ...]
    columns: str


_DAILY = schemas.FACT_DAILY_PRICE
_COMPANIES = schemas.DIM_TICKER
_PERIODS = schemas.FACT_FUNDAMENTALS
_CALLS = schemas.FACT_EARNINGS


def _daily_derived_table(
    table: schemas.Table, derive: Callable[[GoldSources, DataFrame], DataFrame]
) -> GoldTable:
    return GoldTable(
        table,
        lambda sources, gold: derive(sources, gold[_DAILY.name]),
        needs_daily=True,
    )


TABLES = {
    entry.table.name: entry
    for entry in (
        GoldTable(
            _COMPANIES,
            lambda s, _: companies.dim_ticker(s.reporting, s.profiles, s.listed),
        ),
        GoldTable(schemas.DIM_DATE, lambda _, gold: calendar.dim_date(gold.spark)),
        GoldTable(_DAILY, lambda s, _: daily_returns(s.prices)),
        GoldTable(
            _PERIODS, lambda s, _: fundamentals.quarterly_fundamentals(s.fundamentals)
        ),
        _daily_derived_table(
            _CALLS,
            lambda s, daily_df: earnings.earnings_reaction(s.sentiment, daily_df),
        ),
        _daily_derived_table(
            schemas.FACT_VOLATILITY,
            lambda _, daily_df: risk.rolling_volatility(daily_df),
        ),
        _daily_derived_table(
            schemas.FACT_MOMENTUM,
            lambda _, daily_df: momentum.momentum_signals(daily_df),
        ),
        _daily_derived_table(
            schemas.FACT_AR1, lambda _, daily_df: risk.rolling_ar1(daily_df)
        ),
    )
}

VIEWS = {
    "v_market_daily_summary": GoldView(
        market.market_daily_summary,
        (_DAILY,),
        "trade_date number_of_tickers avg_close avg_return total_volume",
    ),
    "v_ticker_profile": GoldView(
        market.ticker_profile,
        (_DAILY, _COMPANIES),
        "ticker company_name sector latest_close latest_volume latest_trade_date",
    ),
    "v_fundamental_snapshot": GoldView(
        fundamentals.fundamental_snapshot,
        (_PERIODS,),
        "ticker fiscal_date latest_report_date revenue net_income assets liabilities",
    ),
    "v_fundamental_history": GoldView(
        fundamentals.fundamental_history,
        (_DAILY, _PERIODS),
        "ticker price_date fiscal_date report_type freq revenue net_income total_assets total_liabilities",
    ),
    "v_sentiment_price_view": GoldView(
        earnings.sentiment_price_view,
        (_CALLS,),
        "ticker transcript_date sentiment_score close_on_event next_1d_return next_5d_return",
    ),
    "v_sentiment_binned_returns": GoldView(
        earnings.sentiment_binned_returns,
        (_CALLS,),
        "sentiment_bucket transcript_count avg_1d_return avg_5d_return std_1d_return avg_subjectivity",
    ),
    "v_sector_rotation": GoldView(
        sectors.sector_rotation,
        (_DAILY, _COMPANIES),
        "sector year quarter avg_close total_volume avg_volatility avg_ticker_count qoq_return momentum_rank",
    ),
}

EXPECTED_COLUMNS = {
    name: tuple(entry.table.columns) for name, entry in TABLES.items()
} | {name: tuple(view.columns.split()) for name, view in VIEWS.items()}


class Gold:
    """Catalog of the fifteen Gold tables and views as lazy DataFrames, e.g. ``gold["v_ticker_profile"]``."""

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[GoldTable], DataFrame],
        store: Store | None = None,
    ):
        self.spark = spark
        self._store = store
        self._read_table = cache(read_table)

    @classmethod
    def stored(cls, store: Store, *, as_written: bool = False) -> "Gold":
        """Open a materialized Gold layer. Accessing a table that has not been built raises ``LookupError``."""

        def read_table(entry: GoldTable) -> DataFrame:
            if not store.has(entry.table):
                raise LookupError(
                    f"{entry.table.name} has not been built in {store.folder.path}"
                )
            return (
                store.read_as_written(entry.table)
                if as_written
                else store.read(entry.table)
            )

        return cls(store.spark, read_table, store)

    @classmethod
    def derived(cls, spark: SparkSession, sources: GoldSources) -> "Gold":
        """Define Gold as unmaterialized query plans over the sources. Ticker filters are pushed down to the scan."""
        gold = cls(spark, lambda entry: entry.derive(sources, gold))
        return gold

    def __getitem__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self._read_table(TABLES[name])
        view = VIEWS[name]
        return view.define(*(self[table.name] for table in view.tables))

    def between(self, name: str, start: DateLike, end: DateLike) -> DataFrame:
        """Return a daily fact table's rows in an inclusive date range, with partition pruning if it is stored."""
        table = TABLES[name].table
        if self._store is not None and self._store.has(table):
            return self._store.read_between(table, start, end)
        return self[name].filter(in_date_range(table.partition_date, start, end))

    def register(self, names: Iterable[str] = tuple(EXPECTED_COLUMNS)) -> None:
        """Register the named tables and views as temporary views in the Spark session."""
        for name in names:
            self[name].createOrReplaceTempView(name)
