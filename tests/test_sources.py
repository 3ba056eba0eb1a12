"""Tests for the source readers, using synthetic files."""

import datetime as dt
from decimal import Decimal

import pytest

from quotemill import schemas
from quotemill.sources import (
    companies,
    price_archive,
    price_files,
    statements,
    transcripts,
)
from quotemill.sources.landing import Landing
from quotemill.sources.scan import stream_table
from tests.support import (
    day,
    make_deliveries_df,
    make_df,
    timestamp_at_hour,
    make_pdf_page,
    make_pdf,
    rows,
)

HEADER = price_archive.HEADER_LINE


def test_price_columns_resolve_by_name_and_date_comes_from_filename(spark):
    content = 'Volume,Close,Ticker,Close,Date\r\n100.9,185.5,007,1,1999-01-01\r\n\r\nNaN,"2"\r\n'
    files_df = make_deliveries_df(
        spark, schemas.PRICE_FILES, ("prices/a/price_2024-01-02.csv", content)
    )
    assert rows(price_files.price_rows(price_files.inspect(files_df))) == [
        (
            1,
            1,
            "007",
            day(1),
            None,
            None,
            None,
            Decimal("185.5"),
            None,
            100,
            timestamp_at_hour(1),
        ),
        (
            1,
            2,
            None,
            day(1),
            None,
            None,
            None,
            Decimal(2),
            None,
            None,
            timestamp_at_hour(1),
        ),
    ]


def test_malformed_line_fails_only_its_own_file(spark):
    contents = [
        "Ticker,Close\nA,1\nB,halted",
        "Ticker\nA\nB,1",
        'Ticker\nA\n"B',
        "Close\n1",
        "",
        "Ticker",
        "Ticker\nC",
    ]
    files_df = make_deliveries_df(
        spark,
        schemas.PRICE_FILES,
        *(("price_2024-01-02.csv", content) for content in contents),
    )
    inspected_df = price_files.inspect(files_df)
    assert rows(
        price_files.file_validation_results(inspected_df),
        "file_id",
        "ticker",
        "error_message",
    ) == [
        (1, "A", "data line 2 has a value that is not a number or is too large"),
        (2, "A", "data line 2 has more cells than the header"),
        (3, "A", "a quote is never closed"),
        (4, None, "the header has no Ticker column"),
        (5, None, "the header has no Ticker column"),
        (6, None, None),
        (7, "C", None),
    ]
    assert rows(price_files.price_rows(inspected_df), "ticker") == [("C",)]


def test_each_statement_is_parsed_with_its_own_header(spark):
    files_df = make_deliveries_df(
        spark,
        schemas.STATEMENT_FILES,
        (
            "fundamentals/A/income_quarterly.csv",
            ",2024-06-30,2024-03-31\nNetIncome,,90.0\n",
        ),
        ("archive/B_W_income_annual.csv", ",2023-12-31\nNetIncome,5\n"),
    )
    parsed_df = statements.parse_latest_statements(
        statements.index_rows(statements.inspect(files_df)), files_df
    )
    assert rows(
        statements.unpivot(parsed_df), "ticker", "freq", "period_date", "value"
    ) == [
        ("A", "quarterly", dt.date(2024, 3, 31), "90.0"),
        ("A", "quarterly", dt.date(2024, 6, 30), None),
        ("B_W", "annual", dt.date(2023, 12, 31), "5"),
    ]


def test_missing_statement_file_is_reported(spark):
    files_df = make_deliveries_df(
        spark,
        schemas.STATEMENT_FILES,
        ("fundamentals/A/income_annual.csv", ",2023-12-31\nNetIncome,5"),
    )
    parsed_df = statements.parse_latest_statements(
        statements.index_rows(statements.inspect(files_df)), files_df.limit(0)
    )
    assert rows(parsed_df, "error_message") == [("the file is missing",)]


def test_stacked_prices_round_trip_through_archive(spark, tmp_path):
    wide_record = {
        "tickers": ["007", "B", "007"],
        "field_names": ["Close", "Close", "Volume"],
        "cells": [1.25, float("nan"), 2e9],
    }
    matrix_df = make_df(
        spark, schemas.PRICE_MATRIX, [{"download_id": 1, "date": day(0), **wide_record}]
    )
    price_archive.write_archive(
        price_archive.stack_prices(matrix_df), str(tmp_path / "bulk")
    )
    lines_df = price_archive.read_archive_lines(spark, str(tmp_path / "bulk"))
    assert (HEADER,) in rows(lines_df, "line")
    assert rows(
        price_archive.price_history(lines_df), "date", "ticker", "close", "volume"
    ) == [
        (day(0), "007", Decimal("1.25"), 2_000_000_000),
        (day(0), "B", None, None),
    ]


@pytest.fixture
def archive(spark):
    lines = [
        HEADER,
        "",
        "2024-01-02,7,1,1,1,8,1,1",
        "2024-01-02,7,1,1,1,9,1,1",
        "2024-01-02,CUT",
        "x,B,,,,,,",
        "2024-01-02,B,?,,,,,",
    ]
    return make_df(
        spark,
        schemas.PRICE_ARCHIVE,
        [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)],
    )


def test_malformed_archive_lines_are_reported_with_reason(archive):
    assert rows(price_archive.malformed_lines(archive), "line_no", "problem") == [
        (4, "the line does not have 8 cells"),
        (5, "the date is not valid"),
        (6, "a value is not a number or is too large"),
    ]


def test_price_lookup_distinguishes_unknown_ticker_from_missing_date(archive):
    assert rows(
        price_archive.price_lookup(archive, "7", "2024-01-02"), "line_no", "close"
    ) == [(2, 8), (3, 9)]
    assert rows(price_archive.price_lookup(archive, "7", "2024-01-13")) == []
    for ticker in ("8", "CUT", "B"):
        with pytest.raises(ValueError, match="not found"):
            price_archive.price_lookup(archive, ticker, "2024-01-02")


def test_ticker_file_preserves_leading_zeros(spark, tmp_path):
    (tmp_path / "tickers.csv").write_text("note,tickers\nx,007\ny, abc\nz,\nw,#N/A\n")
    tickers_df = companies.read_ticker_file(spark, str(tmp_path / "tickers.csv"))
    assert rows(companies.listed_tickers(tickers_df)) == [
        (" abc",),
        ("#N/A",),
        ("007",),
    ]
    assert rows(companies.ticker_universe(tickers_df)) == [("ABC",)]


@pytest.fixture
def pdfs(spark):
    names = "A_W_2024-01-01", "A_W_2024-01-01", "B_2023-05-05"
    contents = (
        b"old",
        b"\x00\xff new",
        make_pdf(make_pdf_page("one", "two"), b"", make_pdf_page("three")),
    )
    return make_deliveries_df(
        spark,
        schemas.TRANSCRIPT_FILES,
        *zip((f"transcripts/{name}.pdf" for name in names), contents),
    )


def test_catalog_filters_are_optional(pdfs):
    assert rows(transcripts.catalog(pdfs), "ticker") == [("A_W",), ("B",)]
    assert rows(transcripts.catalog(pdfs, year=2023), "ticker") == [("B",)]
    assert rows(transcripts.catalog(pdfs, "A_W"), "date_text") == [("2024-01-01",)]


def test_fetch_returns_latest_content_unchanged(spark, pdfs):
    requests_df = make_df(
        spark,
        schemas.SILVER_TEXT,
        [{"ticker": ticker, "event_date": day(0)} for ticker in ("A_W", "A_W", "B")],
    )
    assert rows(transcripts.fetch(requests_df, pdfs), "found", "content") == [
        (False, None),
        (True, b"\x00\xff new"),
    ]
    assert transcripts.fetch_one(pdfs, "A_W", "2024-01-01") == b"\x00\xff new"
    with pytest.raises(FileNotFoundError):
        transcripts.fetch_one(pdfs, "B", "2024-01-01")


def test_extract_text_preserves_line_breaks_and_accepts_custom_reader(pdfs):
    entries_df = transcripts.newest_entries(
        transcripts.index_rows(transcripts.inspect(pdfs))
    )
    assert rows(
        transcripts.extract_text(entries_df, pdfs),
        "file_id",
        "page_count",
        "text",
        "error_message",
    ) == [
        (2, None, None, "ValueError: not a PDF file"),
        (3, 3, "one\ntwo\nthree", None),
    ]
    assert rows(
        transcripts.extract_text(
            entries_df, pdfs, lambda document: [document[:1].hex()]
        ),
        "text",
    ) == [("00",), ("25",)]


def test_read_text_tree_loads_partitioned_content_files(spark, tmp_path):
    for partition_dir, filename in (
        ("ticker=007/date=2024-01-01", "content.txt"),
        ("ticker=B/date=2024-01-02", "notes.txt"),
    ):
        (tmp_path / partition_dir).mkdir(parents=True)
        (tmp_path / partition_dir / filename).write_text("très\nbien", encoding="utf-8")
    assert rows(transcripts.read_text_tree(spark, str(tmp_path))) == [
        ("007", day(0), "très\nbien")
    ]


def test_stream_table_reads_parquet_directory(spark, tmp_path):
    make_df(
        spark, schemas.TICKER_LIST, [{"tickers": "A"}, {"tickers": "B"}]
    ).write.parquet(f"{tmp_path}/ticker_list.parquet")
    collected_rows = []
    writer = stream_table(
        spark, str(tmp_path), schemas.TICKER_LIST
    ).writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: collected_rows.extend(rows(batch_df))
    ).start().awaitTermination()
    assert collected_rows == [("A",), ("B",)]


def test_landing_paths_are_relative_to_root(spark, tmp_path):
    root = tmp_path / "landing zone"
    (root / "fundamentals" / "É B").mkdir(parents=True)
    (root / "fundamentals" / "É B" / "income_annual.csv").write_text(
        "é", encoding="utf-8"
    )
    landing = Landing.from_folder(spark, str(root))
    assert rows(landing.fundamental, "path", "content") == [
        ("fundamentals/É B/income_annual.csv", "é")
    ]
    assert rows(landing.price) == rows(landing.transcript) == []
