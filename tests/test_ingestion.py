"""Tests for exactly-once Bronze ingestion via scan, folder watch, queue and backfill."""

import os
import time

import pytest

from quotemill import schemas
from quotemill.jobs import bronze
from quotemill.operators.prices import latest_prices
from quotemill.plans.inputs import Inputs
from quotemill.sources.landing import Landing
from quotemill.sources.scan import stream_table
from quotemill.storage.store import Change, Store
from quotemill.streaming import prices
from quotemill.streaming.ingest import start_folder_watch, start_ingestion
from quotemill.streaming.queue import consume, start_queue_consumer
from tests.support import (
    assert_same_rows,
    column,
    run_reference_sql,
    make_deliveries_df,
    make_df,
    timestamp_at_hour,
    rows,
)


def write_file_atomically(root, path: str, content: str, at: int) -> None:
    """Write a file atomically, with its modification time set to `at` (epoch seconds)."""
    temp_file = root / "draft"
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    temp_file.write_text(content)
    os.utime(temp_file, (at, at))
    temp_file.replace(root / path)


def test_scan_loads_new_and_modified_files_once(spark, store, tmp_path):
    def scan():
        return bronze.ingest_available(store, Landing.from_folder(spark, str(tmp_path)))

    write_file_atomically(
        tmp_path, "prices/price_2024-01-02.csv", "Ticker,Close\nA,1\nB,2", at=100
    )
    write_file_atomically(
        tmp_path, "prices/price_2024-01-03.csv", "Ticker,Close\nA,halted", at=100
    )
    write_file_atomically(tmp_path, "prices/notes.txt", "not a price file", at=100)
    write_file_atomically(
        tmp_path, "fundamentals/A/income_annual.csv", ",2023-12-31", at=100
    )
    assert scan() == (3, 1, 3)
    assert scan() == (0, 0, 0)

    write_file_atomically(
        tmp_path, "prices/price_2024-01-02.csv", "Ticker,Close\nA,5\nB,2", at=200
    )
    write_file_atomically(
        tmp_path, "transcripts/A_2020-01-01.pdf", "copied in with its old time", at=50
    )
    assert scan() == (2, 0, 3)
    assert rows(
        latest_prices(store.read(schemas.BRONZE_PRICES)), "ticker", "close"
    ) == [("A", 5), ("B", 2)]
    assert (
        rows(store.read(schemas.INGESTION_AUDIT), "load_no") == [(1,)] * 3 + [(2,)] * 2
    )


def test_empty_files_are_audited_and_indexed(spark, store, tmp_path):
    root = tmp_path / "odd name 100%"
    for path in (
        "prices/price_2024-01-02.csv",
        "fundamentals/A B/income_annual.csv",
        "transcripts/É%_2024-01-02.pdf",
    ):
        write_file_atomically(root, path, "", at=100)
    write_file_atomically(root, "transcripts/A B_2024-01-02.pdf", "some bytes", at=100)
    scan_results = [
        bronze.ingest_available(store, Landing.from_folder(spark, str(root)))
        for _ in range(2)
    ]
    assert scan_results == [(4, 1, 3), (0, 0, 0)]
    assert rows(store.read(schemas.BRONZE_TRANSCRIPTS), "ticker") == [("A B",), ("É%",)]


def test_partially_failed_load_is_retried_and_streamed_without_duplicates(
    spark, store, tmp_path, monkeypatch
):
    landing = Landing(
        make_deliveries_df(
            spark, schemas.PRICE_FILES, ("price_2024-01-02.csv", "Ticker,Close\nA,-1")
        )
    )
    live_store = Store(spark, str(tmp_path / "live"))

    def run_streaming_jobs() -> None:
        for start_query in (
            prices.start_quality_alerts,
            prices.start_feed_monitor,
            prices.start_silver_prices,
        ):
            start_query(
                live_store, store.stream(schemas.BRONZE_PRICES)
            ).awaitTermination()

    original_append = Change.append

    def fail_on_audit_append(change, table, *args):
        if table is schemas.INGESTION_AUDIT:
            raise OSError("storage is away")
        original_append(change, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Change, "append", fail_on_audit_append)
        bronze.ingest_available(store, landing)
    run_streaming_jobs()
    assert live_store.read(schemas.LIVE_PRICES).isEmpty()
    assert bronze.ingest_available(store, landing).rows_loaded == 1
    run_streaming_jobs()
    assert (
        store.read(schemas.BRONZE_PRICES).count()
        == prices.read_alerts(live_store).count()
        == 1
    )
    assert column(live_store.read(schemas.LIVE_FEED_HOURS), "rows_received") == [1]
    assert column(live_store.read(schemas.LIVE_PRICES), "versions") == [1]


def test_bronze_seed_data_is_streamed_exactly_once(spark, store, tmp_path, awkward_dir):
    live_store = Store(spark, str(tmp_path / "live"))
    for _ in range(2):
        bronze.create_bronze_tables(store, f"{awkward_dir}/raw_price_stream.parquet")
        prices.start_feed_monitor(
            live_store, store.stream(schemas.BRONZE_PRICES)
        ).awaitTermination()
    assert_same_rows(
        live_store.read(schemas.LIVE_FEED_HOURS),
        run_reference_sql(awkward_dir, "stream_feed_monitor"),
    )


def test_folder_watch_loads_existing_and_modified_files_and_resumes_after_restart(
    spark, store, tmp_path
):
    def wait_for_audit_rows(expected_count: int) -> None:
        deadline = time.monotonic() + 90
        while store.read(schemas.INGESTION_AUDIT).count() < expected_count:
            assert watcher.isActive and time.monotonic() < deadline, watcher.exception()
            time.sleep(0.3)

    write_file_atomically(
        tmp_path, "prices/price_2024-01-02.csv", "Ticker,Close\nA,1", at=100
    )
    watcher = start_folder_watch(store, str(tmp_path), poll_seconds=0.2)
    try:
        wait_for_audit_rows(1)
        write_file_atomically(
            tmp_path, "prices/price_2024-01-02.csv", "Ticker,Close\nA,2", at=200
        )
        wait_for_audit_rows(2)
        watcher.stop()
        write_file_atomically(
            tmp_path, "prices/price_2024-01-03.csv", "Ticker,Close\nA,3", at=300
        )
        watcher = start_folder_watch(store, str(tmp_path), poll_seconds=0.2)
        wait_for_audit_rows(3)
    finally:
        watcher.stop()
    assert rows(store.read(schemas.BRONZE_PRICES), "close") == [(1,), (2,), (3,)]


def test_stream_skips_files_already_loaded_by_scan(spark, store, awkward_dir):
    bronze.ingest_available(store, Inputs(spark, awkward_dir).landing.only("price"))
    tables = schemas.PRICE_FILES, schemas.STATEMENT_FILES, schemas.TRANSCRIPT_FILES
    start_ingestion(
        store, Landing(*(stream_table(spark, awkward_dir, table) for table in tables))
    ).awaitTermination()
    history_df = bronze.delivery_history(store.read(schemas.INGESTION_AUDIT))
    assert_same_rows(history_df, run_reference_sql(awkward_dir, "ingest_continuous"))


def test_messages_are_consumed_oldest_first_and_each_loads_its_file(spark, store):
    landing = Landing(
        make_deliveries_df(
            spark, schemas.PRICE_FILES, ("price_2024-01-02.csv", "Ticker\nA\nB")
        )
    )
    message = {
        "msg_type": "price_file",
        "payload": '{"filepath": "price_2024-01-02.csv"}',
        "status": "PENDING",
    }
    messages_df = make_df(
        spark,
        schemas.QUEUE_MESSAGES,
        [{**message, "id": n, "created_at": timestamp_at_hour(-n)} for n in (1, 2, 3)],
    )
    assert [consume(store, messages_df, landing, batch_size=2) for _ in range(2)] == [
        3,
        0,
    ]
    outcomes_df = store.read(schemas.QUEUE_OUTCOMES)
    assert rows(outcomes_df, "id", "status", "load_no") == [
        (1, "DONE", 2),
        (2, "DONE", 1),
        (3, "DONE", 1),
    ]
    assert None not in column(outcomes_df, "consumed_at")
    assert len(set(column(store.read(schemas.BRONZE_PRICES), "id"))) == 6
    assert store.read(schemas.INGESTION_AUDIT).count() == 3


def test_payload_must_be_single_json_object_with_string_filepath(spark, store):
    # Synthetic payloads; most are intentionally malformed.
    valid_payloads = [
        '{"filepath":"a"}',
        ' {"more":[{"filepath":1}],"filepath":"\\u0061"}\n',
        '{"filepath":"b","filepath":"a"}',
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        '"a"',
        "{'filepath':'a'}",
        '{"FilePath":"a"}',
        '{"filepath":1}',
        '{"filepath":"a"',
    ]
    invalid_payloads += [
        valid_payloads[0] + suffix for suffix in ("}", "]}", ',"x":1', ",{}", " x")
    ] + [f"[{valid_payloads[0]}]"]
    messages = [
        dict(
            id=message_id,
            payload=payload,
            status="PENDING",
            created_at=timestamp_at_hour(0),
        )
        for message_id, payload in enumerate(valid_payloads + invalid_payloads)
    ]
    consume(
        store,
        make_df(spark, schemas.QUEUE_MESSAGES, messages),
        Landing(make_deliveries_df(spark, schemas.PRICE_FILES)),
    )
    outcomes = [
        row[1:]
        for row in rows(store.read(schemas.QUEUE_OUTCOMES), "id", "filepath", "reason")
    ]
    assert outcomes == [("a", "unknown_type")] * len(valid_payloads) + [
        (None, "bad_payload")
    ] * len(invalid_payloads)


def test_queue_outcomes_are_unaffected_by_batch_size_and_restart(
    spark, store, awkward_dir
):
    landing = Inputs(spark, awkward_dir).landing
    for _ in range(2):
        start_queue_consumer(
            store,
            stream_table(spark, awkward_dir, schemas.QUEUE_MESSAGES),
            lambda: landing,
        ).awaitTermination()
    outcomes_df = store.read(schemas.QUEUE_OUTCOMES)
    assert set(column(outcomes_df, "load_no")) == {1, 2}
    assert_same_rows(
        outcomes_df.drop("error_message", "consumed_at", "load_no"),
        run_reference_sql(awkward_dir, "ingest_from_queue"),
    )
    assert sum(column(outcomes_df, "rows_loaded")) == sum(
        column(bronze.load_summary(store), "row_count")
    )


def test_backfill_resumes_from_watermark_and_skips_loaded_data(
    spark, store, tmp_path, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    single_run_store = Store(spark, str(tmp_path / "at_once"))
    bronze.backfill(
        single_run_store, inputs.archive, inputs.landing, "2023-01-01", "2024-12-31"
    )

    bronze.ingest_available(store, inputs.landing.only("fundamental", "transcript"))
    date_ranges = (
        ("2023-01-01", "2024-01-10"),
        ("2024-02-01", "2024-12-31"),
        ("2023-01-01", "2024-06-30"),
    )
    assert [
        bronze.backfill(store, inputs.archive, inputs.landing, *date_range)
        for date_range in date_ranges
    ] == [True, True, False]
    assert store.mark(bronze.BACKFILL_WATERMARK_KEY) == "2024-12-31"
    assert_same_rows(
        *(
            bronze.load_summary(bronze_store).drop("run_no")
            for bronze_store in (store, single_run_store)
        )
    )


@pytest.mark.parametrize(
    "order", [("backfill", "scan", "backfill"), ("scan", "backfill", "scan")]
)
def test_backfill_and_scan_produce_same_tables_in_either_order(
    spark, store, awkward_dir, order
):
    inputs = Inputs(spark, awkward_dir)
    for step in order:
        if step == "scan":
            bronze.ingest_available(store, inputs.landing)
        else:
            bronze.backfill(
                store, inputs.archive, inputs.landing, "2004-01-02", "2024-12-30"
            )
    summary_df = bronze.bronze_to_silver_summary(
        store, latest_prices(store.read(schemas.BRONZE_PRICES))
    )
    assert_same_rows(summary_df, run_reference_sql(awkward_dir, "backfill_handover"))
    audit_df = store.read(schemas.INGESTION_AUDIT).drop(
        "error_message", "logged_at", "load_no"
    )
    assert_same_rows(audit_df, run_reference_sql(awkward_dir, "delivery_verdicts"))
    for table, name in (
        (schemas.BRONZE_STATEMENTS, "fundamental"),
        (schemas.BRONZE_TRANSCRIPTS, "transcript"),
    ):
        assert_same_rows(
            store.read(table).drop("load_no"),
            run_reference_sql(awkward_dir, f"index_{name}_files"),
        )
