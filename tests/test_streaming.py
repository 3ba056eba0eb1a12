"""Micro-batch tests for the price streams. Full-table results are compared with the reference SQL elsewhere."""

import datetime as dt
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from quotemill import schemas
from quotemill.session import create_local_dataframe
from quotemill.sources.scan import read_table
from quotemill.storage.store import Store
from quotemill.streaming import calls, prices
from quotemill.streaming.replay import Replay, run_replay
from tests.awkward import LEXICON
from tests.support import (
    assert_same_rows,
    day,
    run_reference_sql,
    make_df,
    timestamp_at_hour,
    rows,
)


@pytest.fixture
def feed(spark, tmp_path):
    return Store(spark, str(tmp_path / "feed"))


def append_to_feed(feed: Store, table: schemas.Table, *records: dict) -> None:
    with feed.change() as change:
        change.append(table, make_df(feed.spark, table, list(records)))


def make_quote(quote_id: int, received_hour: int, close, ticker="A") -> dict:
    return {
        "id": quote_id,
        "ticker": ticker,
        "date": day(0),
        "close": close,
        "volume": 10,
        "received_at": timestamp_at_hour(received_hour),
    }


def send_and_process_quotes(
    start_query, store: Store, feed: Store, *quotes: dict
) -> None:
    """Append quotes to the feed, restart the streaming query and wait for it to process them."""
    append_to_feed(feed, schemas.BRONZE_PRICES, *quotes)
    start_query(store, feed.stream(schemas.BRONZE_PRICES)).awaitTermination()


def test_late_correction_is_applied_and_not_overwritten_by_older_version(store, feed):
    for quote in (
        make_quote(1, 20, 5),
        make_quote(2, 9000, None),
        make_quote(3, 21, 6),
    ):
        send_and_process_quotes(prices.start_silver_prices, store, feed, quote)
    assert rows(store.read(schemas.LIVE_PRICES), "id", "close", "versions") == [
        (2, None, 3)
    ]


def test_single_row_correction_rewrites_one_daily_partition(store, feed):
    send_and_process_quotes(
        prices.start_silver_prices,
        store,
        feed,
        *(make_quote(n, 99, 5) | {"date": day(n)} for n in range(3))
    )
    files_before = set(store.read(schemas.LIVE_PRICES).inputFiles())
    send_and_process_quotes(
        prices.start_silver_prices, store, feed, make_quote(9, 100, 6)
    )
    new_files = set(store.read(schemas.LIVE_PRICES).inputFiles()) - files_before
    assert ["period=2024-01-01" in file for file in new_files] == [True]


def test_batch_replay_after_crash_is_idempotent(store, feed, monkeypatch):
    original_publish = store._publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("lost just before Spark could record the batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "_publish", publish_then_fail)
        send_and_process_quotes(
            prices.start_silver_prices, store, feed, make_quote(1, 20, 5)
        )
    send_and_process_quotes(
        prices.start_silver_prices, store, feed, make_quote(2, 21, 6)
    )
    assert rows(store.read(schemas.LIVE_PRICES), "close", "versions") == [(6, 2)]


def test_market_summary_retracts_superseded_version(store, feed):
    send_and_process_quotes(
        prices.start_market_summary,
        store,
        feed,
        make_quote(1, 20, 10),
        make_quote(2, 20, 20, "B"),
    )
    assert rows(store.read(schemas.LIVE_MARKET_SUMMARY)) == [(day(0), 2, 15, 20)]
    send_and_process_quotes(
        prices.start_market_summary,
        store,
        feed,
        make_quote(3, 99, None),
        make_quote(4, 99, 20, "B"),
    )
    assert rows(store.read(schemas.LIVE_MARKET_SUMMARY)) == [(day(0), 2, 20, 20)]


def test_quality_alerts_are_not_duplicated(store, feed):
    for quote in (
        make_quote(1, 20, -1),
        make_quote(2, 21, 5),
        make_quote(3, 22, 0, None),
    ):
        send_and_process_quotes(prices.start_quality_alerts, store, feed, quote)
    assert rows(prices.read_alerts(store), "id", "rule_names") == [
        (1, "price_positive"),
        (3, "price_positive"),
    ]


def test_feed_monitor_counts_late_arriving_rows(store, feed):
    send_and_process_quotes(
        prices.start_feed_monitor,
        store,
        feed,
        make_quote(1, 20, 1),
        make_quote(2, 2400, 1),
    )
    send_and_process_quotes(
        prices.start_feed_monitor, store, feed, make_quote(3, 20.5, None)
    )
    assert rows(store.read(schemas.LIVE_FEED_HOURS)) == [
        (timestamp_at_hour(20), 2, 0, 1, 0),
        (timestamp_at_hour(2400), 1, 1, 0, 100),
    ]


def test_call_reaction_is_written_immediately_and_updated_by_later_batches(
    spark, store, feed
):
    lexicon_df = create_local_dataframe(spark, LEXICON, schemas.SENTIMENT_LEXICON.ddl)

    def process_record(table: schemas.Table, record: dict) -> list[tuple]:
        append_to_feed(feed, table, record)
        streams = feed.stream(schemas.CALL_TRANSCRIPTS), feed.stream(
            schemas.BRONZE_PRICES
        )
        calls.start_call_reactions(store, *streams, lexicon_df).awaitTermination()
        return rows(
            calls.read_call_reactions(store),
            "call_id",
            "sentiment_bucket",
            "close_on_event",
        )

    call = {"symbol": "A", "date": "2024-01-01"}
    assert process_record(
        schemas.CALL_TRANSCRIPTS, {**call, "call_id": 7, "content": "good"}
    ) == [(7, "POSITIVE", None)]
    assert process_record(schemas.BRONZE_PRICES, make_quote(1, 20, 5)) == [
        (7, "POSITIVE", 5)
    ]
    assert process_record(schemas.BRONZE_PRICES, make_quote(2, 30, 6)) == [
        (7, "POSITIVE", 6)
    ]
    assert process_record(
        schemas.CALL_TRANSCRIPTS, {**call, "call_id": 3, "content": None}
    ) == [(3, None, 6)]


@pytest.mark.parametrize(
    ("start", "table", "definition"),
    [
        (prices.start_silver_prices, schemas.LIVE_PRICES, "stream_silver_prices"),
        (
            prices.start_market_summary,
            schemas.LIVE_MARKET_SUMMARY,
            "stream_market_summary",
        ),
        (prices.start_feed_monitor, schemas.LIVE_FEED_HOURS, "stream_feed_monitor"),
    ],
)
def test_results_are_independent_of_arrival_order(
    spark, store, awkward_dir, start, table, definition
):
    # The ids are random, so replaying by id delivers the rows out of order.
    run_replay(
        partial(start, store),
        Replay(read_table(spark, awkward_dir, schemas.PRICE_LOG), "id"),
    )
    expected = run_reference_sql(awkward_dir, definition)
    assert_same_rows(store.read(table).select(*expected.column_names), expected)


def test_replay_handles_min_and_max_timestamps(spark, store):
    timestamps = [
        bound.replace(tzinfo=dt.UTC) for bound in (dt.datetime.min, dt.datetime.max)
    ]
    price_log_df = make_df(
        spark,
        schemas.PRICE_LOG,
        [make_quote(n, 0, n) | {"received_at": ts} for n, ts in enumerate(timestamps)],
    )
    run_replay(
        partial(prices.start_silver_prices, store), Replay(price_log_df, "received_at")
    )
    assert rows(store.read(schemas.LIVE_PRICES), "close", "versions") == [(1, 2)]


def test_replay_delivers_each_row_exactly_once_across_batches_and_restarts(
    spark, tmp_path
):
    batches_per_run = []

    def start_query(stream_df):
        batches_per_run.append([])
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches_per_run[-1].append(rows(batch_df))
        )
        return writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))

    run_replay(start_query, Replay(spark.range(100), "id"))
    assert [len(batches) for batches in batches_per_run] == [1, 1, 1]
    assert sorted(
        row for batches in batches_per_run for batch in batches for row in batch
    ) == rows(spark.range(100))
