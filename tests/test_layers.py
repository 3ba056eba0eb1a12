"""Tests for building and incrementally updating the Silver and Gold layers."""

import pytest
from pyspark.sql import functions as F

from quotemill import plans, schemas
from quotemill.api import MarketQueries
from quotemill.gold import EXPECTED_COLUMNS, Gold
from quotemill.jobs import gold, health, merge, silver
from quotemill.jobs.lake import Lake, StageFailed, run_lake_pipeline
from quotemill.operators.companies import contiguous_versions
from quotemill.operators.prices import latest_prices
from quotemill.operators.returns import daily_returns
from quotemill.plans.inputs import Inputs
from quotemill.sources import companies, price_files
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_prices_df,
    column,
    data_dir,
    day,
    run_reference_sql,
    timestamp_at_hour,
    make_pdf_page,
    make_pdf,
    rows,
)


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_silver_built_per_resource_matches_full_build_and_survives_empty_bronze(
    spark, store, inputs
):
    bronze = silver.Bronze(
        inputs.price_log, inputs.statement_index, inputs.transcript_index
    )
    unreadable_counts = [
        silver.build_silver(store, bronze, inputs.landing, inputs.lexicon, name)
        for name in silver.RESOURCES[1:]
    ]
    stored_counts = [
        store.read(table).count()
        for table in (schemas.UNREADABLE_STATEMENTS, schemas.UNREADABLE_TRANSCRIPTS)
    ]
    assert unreadable_counts == [0, *stored_counts, 0] and min(stored_counts) > 0

    silver.build_silver(
        store,
        silver.Bronze(*(table.limit(0) for table in bronze)),
        inputs.landing,
        inputs.lexicon,
    )
    assert_same_rows(
        silver.describe_silver(store), plans.layers.build_silver(spark, inputs.data_dir)
    )
    issues = store.read(schemas.PRICE_ISSUES).drop("logged_at")
    assert_same_rows(issues, run_reference_sql(inputs.data_dir, "price_quality_issues"))
    prices = run_reference_sql(inputs.data_dir, "silver_prices").to_pandas()
    expected_stats = (
        len(prices),
        prices.ticker.nunique(),
        prices.date.nunique(),
        prices.date.min(),
        prices.date.max(),
    )
    assert ("price", *expected_stats) in rows(silver.describe_silver(store))
    with pytest.raises(ValueError, match="resource"):
        silver.build_silver(store, bronze, inputs.landing, inputs.lexicon, "prices")


def test_describe_silver_returns_zero_counts_when_empty(store):
    assert [row[1:] for row in rows(silver.describe_silver(store))] == [
        (0, 0, 0, None, None)
    ] * 5


@pytest.fixture
def reissued_pdfs(spark, tmp_path):
    """Write synthetic call PDFs: never reissued, valid reissue, corrupt reissue, new, and without text."""
    early = timestamp_at_hour(0)
    late = timestamp_at_hour(24 * 360)
    files = [
        (
            "KEPT",
            early,
            make_pdf(make_pdf_page("it was", "not"), b"", make_pdf_page(" good ")),
        ),
        ("REDONE", early, make_pdf(make_pdf_page("bad"))),
        ("REDONE", late, make_pdf(make_pdf_page("superb"), compress=True)),
        ("SPOILT", early, make_pdf(make_pdf_page("blasé"))),
        ("SPOILT", late, b"%PDF-1.3"),
        ("NEW", late, make_pdf(make_pdf_page("sales"))),
        ("BLANK", late, make_pdf(make_pdf_page(" "))),
    ]
    records = [
        (file_id, f"transcripts/{ticker}_2024-01-01.pdf", received_at, content)
        for file_id, (ticker, received_at, content) in enumerate(files)
    ]
    awkward.write_table(tmp_path, schemas.TRANSCRIPT_FILES, records)
    awkward.write_table(tmp_path, schemas.SENTIMENT_LEXICON, awkward.LEXICON)
    return str(tmp_path)


def test_only_latest_pdf_is_extracted_and_scored(spark, reissued_pdfs):
    assert rows(
        plans.layers.extract_transcript_text(spark, reissued_pdfs),
        "ticker",
        "file_id",
        "page_count",
        "text",
    ) == [
        ("KEPT", 0, 3, "it was not good"),
        ("NEW", 5, 1, "sales"),
        ("REDONE", 2, 1, "superb"),
    ]
    scored = plans.layers.silver_sentiment(spark, reissued_pdfs)
    assert rows(scored, "ticker", "sentiment_polarity") == [
        ("KEPT", -0.25),
        ("NEW", 0),
        ("REDONE", 1),
    ]


def test_unreadable_files_reports_only_latest_versions(spark, tmp_path, reissued_pdfs):
    # Synthetic statements, most of them intentionally malformed.
    files = [
        ("EMPTY", "\n\r\n"),
        ("HEADER", ",2023-12-31\n"),
        ("MENDED", ",2023-12-31\nA,1,2"),
        ("MENDED", ",2023-12-31\nA\nB,text"),
        ("QUOTE", ',2023-12-31,"open'),
        ("WIDE", ",2023-12-31\nA,1"),
        ("WIDE", ",2023-12-31\nA,1,2"),
    ]
    records = [
        (n, f"fundamentals/{ticker}/income_annual.csv", timestamp_at_hour(n), text)
        for n, (ticker, text) in enumerate(files)
    ]
    awkward.write_table(tmp_path, schemas.STATEMENT_FILES, records)
    report = plans.layers.unreadable_files(spark, reissued_pdfs)
    assert rows(
        report, "source", "file_id", "ticker", "market_date", "received_at", "problem"
    ) == [
        ("fundamental", 0, "EMPTY", None, timestamp_at_hour(0), "corrupt"),
        ("fundamental", 1, "HEADER", day(-1), timestamp_at_hour(1), "no_content"),
        ("fundamental", 4, "QUOTE", day(-1), timestamp_at_hour(4), "corrupt"),
        ("fundamental", 6, "WIDE", day(-1), timestamp_at_hour(6), "corrupt"),
        ("transcript", 4, "SPOILT", day(0), timestamp_at_hour(24 * 360), "corrupt"),
        ("transcript", 6, "BLANK", day(0), timestamp_at_hour(24 * 360), "no_content"),
    ]
    assert None not in column(report, "error_message")


def test_corrupt_reissue_does_not_overwrite_stored_text(spark, reissued_pdfs):
    assert rows(
        plans.layers.store_transcript_text(spark, reissued_pdfs),
        "ticker",
        "text",
        "action",
    ) == [
        ("KEPT", "it was not good", "kept"),
        ("NEW", "sales", "inserted"),
        ("REDONE", "superb", "replaced"),
        ("SPOILT", "blasé", "kept"),
    ]


def test_every_sample_pdf_yields_matching_transcript_or_error(spark, store):
    sample = Inputs(spark, data_dir("sf0.01"))
    unreadable_count = silver.build_transcript_text(
        store, sample.transcript_index, sample.landing.transcript
    )
    texts = rows(store.read(schemas.SILVER_TEXT), "ticker", "event_date", "text")
    assert (
        len(texts) + unreadable_count
        == run_reference_sql(sample.data_dir, "dedup_transcript_index").num_rows
    )
    assert unreadable_count < len(texts) / 5
    assert all(
        text.startswith(f"Company: {ticker}\nDate: {date}")
        for ticker, date, text in texts
    )


def test_stored_transcripts_are_reparsed_only_on_request(spark, store, reissued_pdfs):
    pdf_inputs = Inputs(spark, reissued_pdfs)
    args = (
        store,
        pdf_inputs.transcript_index.where("ticker = 'NEW'"),
        pdf_inputs.table(schemas.TRANSCRIPT_FILES),
    )
    silver.build_transcript_text(*args)
    for reread, expected_text in ((False, "sales"), (True, "other")):
        silver.build_transcript_text(*args, lambda _: ["other"], reread=reread)
        assert column(store.read(schemas.SILVER_TEXT), "text") == [expected_text]


def test_scoring_failure_stores_null_scores(spark, store, reissued_pdfs):
    pdf_inputs = Inputs(spark, reissued_pdfs)
    silver.build_transcript_text(
        store, pdf_inputs.transcript_index, pdf_inputs.table(schemas.TRANSCRIPT_FILES)
    )
    silver.build_sentiment(store, {"superb": (1, 1)}.__getitem__)
    stored = rows(store.read(schemas.SILVER_SENTIMENT), "ticker", "sentiment_polarity")
    assert stored == [("KEPT", None), ("NEW", None), ("REDONE", 1)]


def test_call_library_append_skips_existing_calls(store, inputs):
    universe = companies.ticker_universe(inputs.table(schemas.TICKER_LIST))
    for batch_df in (
        inputs.takes.where("ticker = 'ZQXA'"),
        inputs.takes,
        inputs.takes.withColumn("text", F.lit("other")),
    ):
        silver.append_new_call_documents(store, batch_df, universe)
    assert_same_rows(
        store.read(schemas.CALL_LIBRARY),
        run_reference_sql(inputs.data_dir, "transcripts_in_universe"),
    )


def test_price_merge_is_idempotent(store, inputs):
    silver.build_prices(store, inputs.price_log)
    for _ in range(2):
        merge.merge_prices(
            store, price_files.price_rows(price_files.inspect(inputs.landing.price))
        )
    assert_same_rows(
        store.read(schemas.SILVER_PRICES),
        run_reference_sql(inputs.data_dir, "merge_silver_prices").drop(["action"]),
    )


def test_incremental_fact_refresh_matches_full_rebuild(store, inputs):
    is_initial_load = F.col("received_at") < timestamp_at_hour(0)
    for batch_filter in (is_initial_load, ~is_initial_load):
        merge.refresh_daily_returns(
            store, latest_prices(inputs.price_log.where(batch_filter))
        )
    assert_same_rows(
        store.read(schemas.FACT_DAILY_PRICE),
        run_reference_sql(inputs.data_dir, "daily_returns"),
    )


def test_correction_updates_dependent_rows_and_replay_is_noop(spark, store):
    with store.change() as change:
        change.replace(
            schemas.FACT_DAILY_PRICE, daily_returns(make_prices_df(spark, A=[1] * 10))
        )
    correction = make_prices_df(spark, A=[2] * 10).where(F.col("date") == day(6))
    assert rows(merge.refresh_daily_returns(store, correction), "date") == [
        (day(offset),) for offset in (1, 5, 6, 7)
    ]
    assert rows(merge.refresh_daily_returns(store, correction)) == []


def test_refresh_spans_long_trading_gap_and_leaves_older_history_unchanged(
    spark, store
):
    prices = make_prices_df(spark, BUSY=range(1, 201), PAUSED=range(1, 201)).where(
        "ticker = 'BUSY' OR close NOT BETWEEN 9 AND 196"
    )
    with store.change() as change:
        change.replace(
            schemas.FACT_DAILY_PRICE, daily_returns(prices.where("close < 199"))
        )
    assert rows(merge.refresh_daily_returns(store, prices.limit(0))) == []
    changes = merge.refresh_daily_returns(store, prices.where("close >= 199"))
    assert rows(changes.where("close < 190"), "ticker", "close") == [
        ("PAUSED", 6),
        ("PAUSED", 7),
    ]
    assert_same_rows(store.read(schemas.FACT_DAILY_PRICE), daily_returns(prices))


def test_backdated_correction_does_not_recompute_history_of_other_tickers(spark, store):
    prices = make_prices_df(spark, OLD=range(1, 201), NEW=range(1, 201))
    # Inject an incorrect return into old history as a sentinel: recomputing that range would overwrite it.
    return_with_sentinel = F.expr("IF(ticker = 'NEW' AND close = 60, 9D, daily_return)")
    with store.change() as change:
        change.replace(
            schemas.FACT_DAILY_PRICE,
            daily_returns(prices).withColumn("daily_return", return_with_sentinel),
        )
    corrections = prices.where("close = IF(ticker = 'OLD', 50, 200)").withColumn(
        "close", F.col("close") * 2
    )
    changes = merge.refresh_daily_returns(store, corrections)
    assert rows(changes.where("ticker = 'NEW'"), "date") == [
        (day(194),),
        (day(198),),
        (day(199),),
    ]


def test_late_and_duplicate_company_records_produce_same_history(store, inputs):
    records = inputs.table(schemas.PROFILE_HISTORY)
    for batch_filter in (
        "report_date >= '2023-12-01'",
        "report_date < '2023-12-01'",
        "ticker = '007'",
    ):
        merged = merge.merge_ticker_versions(store, records.where(batch_filter))
    assert set(column(merged, "action")) == {"kept"}
    assert_same_rows(store.read(schemas.TICKER_VERSIONS), contiguous_versions(records))


def test_lake_pipeline_is_idempotent(spark, tmp_path, inputs):
    lake = Lake.at(spark, str(tmp_path))
    snapshots = []
    price_log_path = f"{inputs.data_dir}/raw_price_stream.parquet"
    for _ in range(2):
        outcomes = run_lake_pipeline(
            lake,
            inputs.landing,
            inputs.lexicon,
            inputs.profiles,
            inputs.listed,
            price_log_path,
        )
        assert [outcome[:2] for outcome in outcomes] == [
            ("bronze", "OK"),
            ("silver", "OK"),
            ("gold", "OK"),
        ]
        snapshots.append(
            {name: Gold.stored(lake.gold)[name].toArrow() for name in EXPECTED_COLUMNS}
        )
    assert outcomes[0].detail.startswith("0 rows from 0 files")
    expected_prices = run_reference_sql(inputs.data_dir, "merge_silver_prices").drop(
        ["action"]
    )
    assert_same_rows(lake.silver.read(schemas.SILVER_PRICES), expected_prices)
    assert_same_rows(
        spark.table("v_fundamental_snapshot"),
        run_reference_sql(inputs.data_dir, "fundamental_snapshot"),
    )
    for name in EXPECTED_COLUMNS:
        assert_same_rows(*(snapshot[name] for snapshot in snapshots))


def test_end_to_end_summary_matches_upstream_tables(spark, inputs):
    prices = (
        run_reference_sql(inputs.data_dir, "merge_silver_prices")
        .sort_by("date")
        .to_pylist()
    )
    sectors, revenues = (
        {
            row["ticker"]: row[column_name]
            for row in run_reference_sql(inputs.data_dir, query_name).to_pylist()
        }
        for query_name, column_name in (
            ("dim_ticker", "sector"),
            ("fundamental_snapshot", "revenue"),
        )
    )
    scores = rows(
        plans.layers.silver_sentiment(spark, inputs.data_dir),
        "ticker",
        "sentiment_polarity",
    )
    summary = rows(plans.layers.landing_to_gold(spark, inputs.data_dir))
    assert len(summary) == len({row["ticker"] for row in prices})
    for ticker, *actual, avg_polarity in summary:
        ticker_prices = [row for row in prices if row["ticker"] == ticker]
        polarities = [
            polarity for call_ticker, polarity in scores if call_ticker == ticker
        ]
        assert actual == [
            sectors.get(ticker),
            ticker_prices[-1]["close"],
            ticker_prices[-1]["date"],
            len(ticker_prices),
            revenues.get(ticker),
            len(polarities),
        ]
        assert avg_polarity == (
            pytest.approx(sum(polarities) / len(polarities)) if polarities else None
        )


def test_pipeline_stops_at_first_failed_stage(spark, tmp_path, inputs):
    lake = Lake.at(spark, str(tmp_path))
    with pytest.raises(StageFailed) as exc_info:
        run_lake_pipeline(
            lake,
            inputs.landing,
            inputs.lexicon.drop("polarity"),
            inputs.profiles,
            inputs.listed,
        )
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "OK",
        "FAILED",
        "SKIPPED",
    ]
    assert gold.verify_gold(lake.gold).failures == list(EXPECTED_COLUMNS)


def test_gold_build_rejects_empty_silver_but_accepts_partial_silver(
    spark, tmp_path, inputs
):
    lake = Lake.at(spark, str(tmp_path))
    with pytest.raises(gold.GoldBuildError, match="no Silver data"):
        gold.build_gold(lake.gold, lake.silver, inputs.profiles, inputs.listed)
    silver.build_prices(lake.silver, make_prices_df(spark, A=[1, 2]))
    report = gold.build_gold(lake.gold, lake.silver, inputs.profiles, inputs.listed)
    status_by_table = {check.table_name: check.status for check in report.checks}
    assert (
        status_by_table["dim_ticker"],
        status_by_table["fact_ar1_results"],
        report.failures,
    ) == ("OK", "EMPTY", [])


def test_queries_read_only_stored_gold_and_prune_partitions(spark, tmp_path, inputs):
    lake = Lake.at(spark, str(tmp_path), "month")
    silver.build_prices(
        lake.silver,
        make_prices_df(spark, A=[100 + n % 7 for n in range(100)], B=[5] * 100),
    )
    with pytest.raises(LookupError, match="has not been built"):
        MarketQueries.open(spark, str(tmp_path / "gold")).get_daily_facts(
            day(95), day(99)
        )
    gold.build_gold(lake.gold, lake.silver, inputs.profiles, inputs.listed)
    for file in (
        *tmp_path.glob("silver/**/*.parquet"),
        *tmp_path.glob("gold/*/period=2024-0[123]-01/*.parquet"),
    ):
        file.write_text("damaged for the test, to show that it is not read")
    files_before = sorted(tmp_path.rglob("*"))

    queries = MarketQueries.open(spark, str(tmp_path / "gold"))
    facts = queries.get_daily_facts(day(98), day(99), "A")
    assert rows(facts, "date", "close", "momentum_20d") == [
        (day(98), 100, -0.009901),
        (day(99), 101, -0.009804),
    ]
    assert None not in column(facts, "beta_ar1") + column(facts, "annualized_vol_20d")
    assert queries.get_daily_facts(day(95), day(99)).count() == 10
    assert queries.get_risk_history("B", day(95), day(99)).count() == 5
    assert queries.get_daily_summary(day(95), day(99)).count() == 5
    assert sorted(tmp_path.rglob("*")) == files_before


def test_verify_gold_detects_columns_missing_from_files(spark, store):
    legacy_table = schemas.Table(
        "dim_ticker", {"ticker": "string", "company_name": "string", "sector": "string"}
    )
    with store.change() as change:
        change.replace(legacy_table, make_prices_df(spark, A=[1]))
    check = gold.verify_gold(store).checks[0]
    assert check == (
        "dim_ticker",
        1,
        "OK",
        "industry,valid_from,valid_to,is_current",
        False,
    )


def test_health_checks_continue_after_unreadable_table(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "full"))
    spark.range(0).write.parquet(str(tmp_path / "empty"))
    (tmp_path / "damaged").write_text("made up for the test, and not Parquet")
    expected_columns = {
        "absent": ["id"],
        "damaged": ["id"],
        "empty": ["id"],
        "full": ["z", "id", "a"],
    }
    report = health.check_tables(
        spark, lambda name: spark.read.parquet(str(tmp_path / name)), expected_columns
    )
    assert rows(report.to_frame(spark)) == [
        ("absent", None, "ERROR", None, False),
        ("damaged", None, "ERROR", None, False),
        ("empty", 0, "EMPTY", "", True),
        ("full", 2, "OK", "z,a", False),
    ]
    assert report.failures == ["absent", "damaged", "full"]


def test_table_health_on_sample_data(spark):
    assert rows(
        plans.layers.table_health(spark, data_dir("sf0.001")),
        "table_name",
        "missing_columns",
        "passed",
    ) == [
        ("call_transcripts", "ticker,event_date", False),
        ("fact_daily_price", None, False),
        ("profile_history", "is_current", False),
        ("queue_messages", "", True),
        ("raw_price_stream", "", True),
    ]
