"""Tests for table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from quotemill.schemas import BRONZE_PRICES, CALL_LIBRARY, SILVER_PRICES
from quotemill.storage.folders import Folder
from quotemill.storage.scratch import materialize, scratch_folder, staged
from quotemill.storage.store import ConcurrentModificationError, Store
from tests.support import assert_same_rows, make_prices_df, day, make_df, rows


def replace(store, prices_df, **options):
    with store.change() as change:
        change.replace(SILVER_PRICES, prices_df, **options)


@pytest.mark.parametrize(
    ("period", "partitions"), [("day", 35), ("month", 2), ("year", 1)]
)
def test_tables_are_plain_parquet_with_one_file_per_partition(
    spark, tmp_path, period, partitions
):
    prices_df = make_prices_df(spark, **{"007": range(35)}).repartition(3)
    replace(Store(spark, str(tmp_path), period), prices_df)
    reopened_store = Store(spark, str(tmp_path))
    assert len(list(tmp_path.glob("price/period=*/*.parquet"))) == partitions
    assert_same_rows(reopened_store.read(SILVER_PRICES), prices_df)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "price")).drop("period"), prices_df
    )

    for file in sorted(tmp_path.glob("price/period=*/*.parquet"))[:-1]:
        file.write_text("damaged for the test, to show that it is not read")
    assert rows(
        reopened_store.read_between(SILVER_PRICES, day(34), day(99)), "date"
    ) == [(day(34),)]


def test_upsert_rewrites_only_affected_partitions_and_deletes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path), "month")
    replace(
        store,
        make_df(
            spark,
            SILVER_PRICES,
            [{"date": day(offset), "close": 1} for offset in (0, 40, 41)],
        ),
    )
    files_before = set(store.read(SILVER_PRICES).inputFiles())
    with store.change() as change:
        change.upsert(
            SILVER_PRICES,
            make_df(
                spark,
                SILVER_PRICES,
                [{"date": day(offset), "close": 2} for offset in (40, 70)],
            ),
        )
    upserted_df = store.read(SILVER_PRICES)
    assert rows(upserted_df, "date", "close") == [
        (day(0), 1),
        (day(40), 2),
        (day(41), 1),
        (day(70), 2),
    ]
    assert [
        "2024-01-01" in file for file in files_before & set(upserted_df.inputFiles())
    ] == [True]
    (backup_partition,) = tmp_path.glob("_changes/*/old/price/period=*")
    assert rows(spark.read.parquet(str(backup_partition)), "date", "close") == [
        (day(40), 1),
        (day(41), 1),
    ]


def test_failed_change_publishes_nothing(spark, store):
    replace(store, make_prices_df(spark, A=[1]))
    with pytest.raises(ZeroDivisionError), store.change() as change:
        change.replace(SILVER_PRICES, make_prices_df(spark, B=[2]))
        change.set_mark("progress", 1)
        raise ZeroDivisionError
    assert rows(store.read(SILVER_PRICES), "ticker") == [("A",)]
    assert store.mark("progress") is None


@pytest.mark.parametrize("last_step", ["old/price", "price", "_marks/progress"])
def test_interrupted_commit_is_completed_by_next_change(
    spark, store, monkeypatch, last_step
):
    replace(store, make_prices_df(spark, A=[1]))
    original_move = Folder.move

    def move_then_fail(folder, source, target):
        original_move(folder, source, target)
        if (
            folder is store.folder
            and target.split("/", 2 * target.startswith("_changes"))[-1] == last_step
        ):
            raise OSError("lost between two renames")

    with monkeypatch.context() as patch, pytest.raises(
        OSError
    ), store.change() as change:
        change.replace(SILVER_PRICES, make_prices_df(spark, B=[2]))
        change.set_mark("progress", 1)
        patch.setattr(Folder, "move", move_then_fail)
    with store.change() as change:
        assert (rows(store.read(SILVER_PRICES), "ticker"), change.mark("progress")) == (
            [("B",)],
            1,
        )


def test_concurrent_changes_to_same_mark_reject_second_commit(spark, store):
    def increment_mark_and_append(change, ticker):
        change.set_mark("progress", (change.mark("progress") or 0) + 1)
        change.append(BRONZE_PRICES, make_prices_df(spark, **{ticker: [1]}))

    with pytest.raises(ConcurrentModificationError), store.change() as slow_change:
        increment_mark_and_append(slow_change, "A")
        with store.change() as fast_change:
            increment_mark_and_append(fast_change, "B")
            replace(store, make_prices_df(spark, C=[2]))
    assert rows(store.read(BRONZE_PRICES), "ticker") + rows(
        store.read(SILVER_PRICES), "ticker"
    ) == [("B",), ("C",)]


def test_append_renames_one_directory_regardless_of_prior_appends(spark, store):
    for close in (1, 1, 2):
        with store.change() as change:
            change.append(BRONZE_PRICES, make_prices_df(spark, A=[close]))
    assert (rows(store.read(BRONZE_PRICES), "close"), len(change.entries)) == (
        [(1,), (1,), (2,)],
        1,
    )


def test_replace_with_empty_df_truncates_table_by_default(spark, store):
    replace(store, make_prices_df(spark, A=[1]))
    replace(store, make_prices_df(spark), unless_empty=True)
    assert store.read(SILVER_PRICES).count() == 1
    replace(store, make_prices_df(spark))
    assert store.read(SILVER_PRICES).count() == 0


def test_documents_are_written_with_bounded_row_group_size(spark, store):
    documents_df = spark.range(600, numPartitions=1).selectExpr(
        "array_join(transform(sequence(1, 1500), word -> md5(string(word))), ' ') AS text"
    )
    with store.change() as change:
        change.append(CALL_LIBRARY, documents_df)
    for df in (store.read(CALL_LIBRARY), materialize(documents_df, "documents")):
        assert (
            pq.read_metadata(urlparse(df.inputFiles()[0]).path).row_group(0).num_rows
            < 300
        )


def test_unknown_partition_period_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="period"):
        Store(spark, str(tmp_path), "week")


def test_scratch_tables_use_checkpoint_dir_and_only_staged_data_is_removed(spark):
    checkpoint_dir = urlparse(spark.conf.get("spark.checkpoint.dir", "/")).path
    materialized_df = materialize(spark.range(3), "kept")
    with staged(spark.range(3), "brief") as staged_df:
        paths = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (materialized_df, staged_df)
        ]
        assert all(
            path.is_relative_to(checkpoint_dir) and path.exists() for path in paths
        )
    assert [path.exists() for path in paths] == [True, False]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "any")
