"""Helpers for building test inputs and comparing results. All companies, prices and texts in the tests are synthetic."""

import datetime as dt
import math
import os
import zlib
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.plans import sql
from quotemill.session import create_local_dataframe

FIRST_DAY = dt.date(2024, 1, 1)

# Decimal places of each rounded column. Ties may round in either direction.
ROUNDED_COLUMNS = {
    **dict.fromkeys(["avg_subjectivity"], 4),
    **dict.fromkeys(
        ["avg_1d_return", "avg_5d_return", "std_1d_return", "r_squared_ar1"], 6
    ),
    **dict.fromkeys(
        ["annualized_vol_20d", "annualized_vol_60d", "annualized_return_20d"], 6
    ),
    **dict.fromkeys(
        [
            "momentum_5d",
            "momentum_20d",
            "momentum_60d",
            "dist_pct_from_ma20",
            "dist_pct_from_ma60",
        ],
        6,
    ),
    **dict.fromkeys(["alpha_ar1", "beta_ar1"], 8),
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=int(offset))


def timestamp_at_hour(hours: float) -> dt.datetime:
    return dt.datetime.combine(FIRST_DAY, dt.time(), dt.UTC) + dt.timedelta(hours=hours)


def make_df(
    spark: SparkSession, table: schemas.Table, records: list[dict]
) -> DataFrame:
    """Build a DataFrame with the table's schema from dicts. Missing columns are null; prices may be any numeric type."""

    def get_column_value(record: dict, name: str):
        value = record.get(name)
        is_price = table.columns[name] == schemas.PRICE_TYPE and value is not None
        return round(Decimal(str(value)), 6) if is_price else value

    return create_local_dataframe(
        spark,
        [
            [get_column_value(record, name) for name in table.columns]
            for record in records
        ],
        table.ddl,
    )


def make_prices_df(spark: SparkSession, **closes_by_ticker: list) -> DataFrame:
    """Build a silver prices DataFrame from each ticker's closing prices on consecutive days."""
    records = [
        {
            "ticker": ticker,
            "date": day(offset),
            "close": close,
            "received_at": timestamp_at_hour(0),
        }
        for ticker, closes in closes_by_ticker.items()
        for offset, close in enumerate(closes)
    ]
    return make_df(spark, schemas.SILVER_PRICES, records)


def make_returns_df(spark: SparkSession, returns_by_ticker: dict) -> DataFrame:
    """Build a DataFrame of each ticker's returns on consecutive days, omitting days whose return is NaN."""
    records = [
        (ticker, day(offset), float(value))
        for ticker, values in returns_by_ticker.items()
        for offset, value in enumerate(values)
        if not math.isnan(value)
    ]
    return create_local_dataframe(
        spark, records, "ticker string, date date, daily_return double"
    )


def generate_factor_returns(
    tickers: int, days: int, groups: int, noise: float
) -> dict[str, np.ndarray]:
    """Generate returns from a market factor, a group factor assigned round-robin, and noise. About 2% of values are NaN."""
    rng = np.random.default_rng(tickers)
    market_factor = rng.normal(size=days)
    group_factors = rng.normal(size=(groups, days))
    returns = (
        0.5 * market_factor
        + group_factors[np.arange(tickers) % groups]
        + noise * rng.normal(size=(tickers, days))
    ) / 100
    returns[rng.random(returns.shape) < 0.02] = np.nan
    return {f"T{index:03d}": values for index, values in enumerate(returns)}


def to_centered_unit_vectors(series: dict[str, np.ndarray]) -> np.ndarray:
    """Mean-center each series, replace NaN with 0 and normalize to unit length."""
    centered = np.nan_to_num(
        [values - np.nanmean(values) for values in series.values()]
    )
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def make_deliveries_df(
    spark: SparkSession, table: schemas.Table, *files: tuple
) -> DataFrame:
    """Build a file deliveries DataFrame from ``(path, content)`` pairs, with IDs from 1 and timestamps an hour apart."""
    records = [
        {
            "file_id": file_id,
            "path": path,
            "modified_at": timestamp_at_hour(file_id),
            "content": content,
        }
        for file_id, (path, content) in enumerate(files, 1)
    ]
    return make_df(spark, table, records)


def make_pdf(*pages: bytes, compress: bool = False) -> bytes:
    """Build a PDF from page content streams. Pages are stored in reverse, so parsers must read the order from the page tree."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * index) for index in range(len(pages)))
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%b] >>" % page_refs,
    }
    for index, page in reversed(list(enumerate(pages))):
        stream, stream_filter = (
            (zlib.compress(page), b"/Filter /FlateDecode") if compress else (page, b"")
        )
        objects[3 + 2 * index] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            4 + 2 * index
        )
        objects[4 + 2 * index] = b"<< %b /Length %d >>\nstream\n%b\nendstream" % (
            stream_filter,
            len(stream),
            stream,
        )
    body = b"".join(b"%d 0 obj\n%b\nendobj\n" % item for item in objects.items())
    return b"%PDF-1.3\n" + body + b"trailer\n<< /Root 1 0 R >>\nstartxref\n0\n%%EOF\n"


def make_pdf_page(*lines: str) -> bytes:
    """Build a PDF page content stream that displays the given lines of text."""
    escaped = (
        line.replace("\\", "\\\\").replace("(", r"\(").replace(")", r"\)")
        for line in lines
    )
    return "\n".join(
        f"BT /F1 11 Tf 30 700 Td ({line}) Tj ET" for line in escaped
    ).encode("latin-1")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def column(df: DataFrame, name: str) -> list:
    """Collect one column as a list, preserving row order."""
    return df.toArrow()[name].to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_key_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    row_tuples = zip(*(values.to_pylist() for values in table.columns))
    return sorted(
        row_tuples,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_key_indices
        ],
    )


def run_reference_sql(input_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql.statement(query_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing rounding error in doubles."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    column_types = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert column_types[0] == column_types[1], column_types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    tolerances = [
        1.001 * 10.0 ** -ROUNDED_COLUMNS.get(name, 12) for name in actual.column_names
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def _is_close(got, wanted, slack: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=slack)
    return got == wanted
