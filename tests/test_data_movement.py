"""Tests for how much data each layer shuffles and writes. All prices and earnings calls are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quotemill import schemas
from quotemill.api import MarketQueries
from quotemill.gold import TABLES, Gold
from quotemill.jobs import gold, silver
from quotemill.jobs.lake import Lake
from quotemill.operators import earnings, keys, momentum, risk
from quotemill.session import create_local_dataframe
from quotemill.storage.store import Change, Store
from tests.support import assert_same_rows, make_prices_df, column, day, make_df, rows

DAILY_FACT_TABLES = [
    name for name, entry in TABLES.items() if entry.table.partition_date
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a lake partitioned by year and return it with the physical plan used to write each table."""
    lake = Lake.at(spark, str(tmp_path_factory.mktemp("lake")))
    plans = {}
    original_writer = Change._writer

    def recording_writer(change, table, df):
        plans[table.name] = get_physical_plan(df)
        return original_writer(change, table, df)

    prices_df = make_prices_df(
        spark,
        A=[100 + n % 7 for n in range(400)],
        B=[None if n % 11 == 0 else n % 5 for n in range(400)],
    )
    calls = [
        {"ticker": "A", "event_date": day(offset), "sentiment_polarity": 0.5}
        for offset in (370, 500)
    ]
    profiles_df = create_local_dataframe(
        spark, [], "ticker string, company_name string, sector string, industry string"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Change, "_writer", recording_writer)
        silver.build_prices(lake.silver, prices_df.repartition(2), check_quality=False)
        with lake.silver.change() as change:
            change.replace(
                schemas.SILVER_SENTIMENT,
                make_df(spark, schemas.SILVER_SENTIMENT, calls),
            )
        gold.build_gold(
            lake.gold,
            lake.silver,
            profiles_df,
            prices_df.select("ticker").distinct(),
            rows_per_task=120,
        )
    return lake, plans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [schemas.SILVER_PRICES.name, *DAILY_FACT_TABLES])
def test_year_partitioned_table_is_written_without_extra_shuffle(built, name):
    _, plans = built
    assert plans[name].count("Exchange hashpartitioning") == 1


def test_balanced_write_still_produces_one_file_per_monthly_partition(spark, tmp_path):
    with Store(spark, str(tmp_path), "month").change() as change:
        change.replace(
            schemas.SILVER_PRICES,
            make_prices_df(spark, A=range(35)).repartition(3),
            balanced=True,
        )
    assert len(list(tmp_path.glob("price/period=*/*.parquet"))) == 2


def test_append_and_replace_use_zstd_compression(spark, tmp_path):
    with Store(spark, str(tmp_path)).change() as change:
        change.append(schemas.BRONZE_PRICES, make_prices_df(spark, A=[1]))
        change.replace(schemas.SILVER_PRICES, make_prices_df(spark, A=[1]))
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD", "ZSTD"]


def test_get_daily_facts_shuffles_once_for_facts_and_once_for_dim_ticker(spark, built):
    lake, _ = built
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = MarketQueries.open(session, lake.gold.folder.path).get_daily_facts(
        day(360), day(380)
    )
    assert get_physical_plan(facts_df).count("Exchange") == 2


def test_get_daily_facts_returns_only_price_dates_and_keeps_null_ticker_facts(spark):
    records_by_table = {
        "dim_ticker": [
            {"ticker": ticker, "sector": "Retail", "is_current": True}
            for ticker in ("A", None)
        ],
        "fact_daily_price": [
            {"ticker": "A", "date": day(1)},
            {"date": day(1), "close": 2},
        ],
        "fact_ar1_results": [
            {"ticker": "A", "date": day(2), "beta_ar1": 0.5},
            {"date": day(1), "beta_ar1": -0.5},
        ],
        "fact_quarterly_fundamentals": [
            {"ticker": key, "period_date": day(-9), "revenue": 7.0}
            for key in ("A", None)
        ],
        "fact_earnings_transcript": [
            {"ticker": "A", "event_date": day(n), "sentiment_polarity": 0.25}
            for n in (1, 3)
        ],
    }
    queries = MarketQueries(
        Gold(
            spark,
            lambda entry: make_df(
                spark, entry.table, records_by_table.get(entry.table.name, [])
            ),
        )
    )
    facts_df = queries.get_daily_facts(day(0), day(5))
    assert rows(
        facts_df,
        "ticker",
        "date",
        "sector",
        "close",
        "beta_ar1",
        "revenue",
        "sentiment_polarity",
    ) == [
        (None, day(1), None, 2, -0.5, None, None),
        ("A", day(1), "Retail", None, None, 7.0, 0.25),
    ]


@pytest.mark.parametrize(
    ("table", "derive"),
    [
        (schemas.FACT_VOLATILITY, risk.rolling_volatility),
        (schemas.FACT_MOMENTUM, momentum.momentum_signals),
        (schemas.FACT_AR1, risk.rolling_ar1),
    ],
)
def test_rolling_facts_read_only_close_prices_and_match_stored_returns(
    built, table, derive
):
    lake, plans = built
    assert re.findall(r"ReadSchema: struct<(.*)>", plans[table.name]) == [
        "ticker:string,date:date,close:decimal(18,6)"
    ]
    assert (
        rows(lake.gold.read(table))
        == rows(derive(lake.gold.read(schemas.FACT_DAILY_PRICE)))
        != []
    )


def test_earnings_fact_prefilters_prices_before_shuffle_and_keeps_all_calls(built):
    lake, plans = built
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n(?!.*Exchange)",
        plans[schemas.FACT_EARNINGS.name],
    )
    calls_df = lake.silver.read(schemas.SILVER_SENTIMENT)
    daily_prices_df = lake.gold.read(schemas.FACT_DAILY_PRICE)
    earnings_df = lake.gold.read(schemas.FACT_EARNINGS)
    assert_same_rows(earnings_df, earnings.earnings_reaction(calls_df, daily_prices_df))
    assert rows(earnings_df, "event_date", "close_on_event") == [
        (day(370), 106),
        (day(500), None),
    ]


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (100, 250)])
def test_prefilter_has_no_false_negatives_regardless_of_bitmap_size(spark, words, most):
    retained_ids = column(
        keys.prefilter_by_keys(
            spark.range(5000), spark.range(0, 5000, 50), ["id"], words
        ),
        "id",
    )
    assert set(retained_ids) >= set(range(0, 5000, 50))
    assert len(set(retained_ids)) == len(retained_ids) <= most


@pytest.mark.parametrize("name", DAILY_FACT_TABLES)
def test_daily_fact_shuffle_partitions_are_sized_by_row_count_not_compressed_bytes(
    built, name
):
    _, plans = built
    assert re.search(
        r"Exchange hashpartitioning\(ticker#\d+, 7\), REPARTITION_BY_NUM", plans[name]
    )
