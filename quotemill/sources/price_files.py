"""Daily price files, named ``price_YYYY-MM-DD.csv``. Each file is loaded in full or rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions import csv
from quotemill.functions.dates import parse_iso_date
from quotemill.functions.text import regex_extract, file_name, regex_matches
from quotemill.schemas import PRICE_HEADER, QUOTE_COLUMNS
from quotemill.session import shuffle_partitions
from quotemill.sources import price_values

_FILE_NAME_PATTERN = r"(?s)\Aprice_(.*)\.csv\z"
_LINES_PER_CHUNK = 4096


def recognized(files: DataFrame) -> DataFrame:
    """Return the deliveries whose file name matches the price file pattern."""
    return files.filter(regex_matches(file_name("path"), _FILE_NAME_PATTERN))


def inspect(files: DataFrame) -> DataFrame:
    """Parse each price file using its own header, returning one file-level row and one row per data line.

    The file-level row has a null ``line_no``, the first data line's ticker and the line count in ``lines``. Any
    row may have an ``error_message``. The trading day comes from the file name, never from the ``Date`` column.
    A single task splits each file into lines, which are then repartitioned for parallel validation and casting.
    """

    def column_index_expr(name: str) -> str:
        return f"int(array_position(headings, '{PRICE_HEADER[name]}')) - 1 AS {name}"

    header_expr = f"struct(size(headings) AS width, {', '.join(map(column_index_expr, ('ticker', *QUOTE_COLUMNS)))})"
    file_error_expr = f"""CASE
        WHEN market_date IS NULL THEN 'the file name has no valid date'
        WHEN {csv.has_unclosed_quote("content")} THEN 'a quote is never closed'
        WHEN coalesce(header.ticker, -1) < 0 THEN 'the header has no Ticker column' END"""
    file_info_expr = f"""struct(market_date, md5(content) AS hash, {file_error_expr} AS error, size(records) - 1 AS lines,
        {csv.field_at(csv.parse_fields("get(records, 1)"), "header.ticker")} AS ticker)"""
    quote_expr = (
        f"array({', '.join(f'get(cells, header.{name})' for name in QUOTE_COLUMNS)})"
    )
    error_expr = f"""CASE
        WHEN line_no IS NULL THEN whole.error
        WHEN size(cells) > header.width THEN printf('data line %d has more cells than the header', line_no)
        WHEN NOT {price_values.cells_are_parsable("quote")}
            THEN printf('data line %d has a value that is not a number or is too large', line_no) END"""
    delivery_columns = "file_id", "path", "modified_at"
    return (
        recognized(files)
        .selectExpr(
            "*",
            f"{parse_iso_date(regex_extract(file_name('path'), _FILE_NAME_PATTERN))} AS market_date",
        )
        .selectExpr(
            "*", f"{csv.evaluate_once(csv.split_records('content'))} AS records"
        )
        .selectExpr("*", f"{csv.parse_fields('get(records, 0)')} AS headings")
        .selectExpr("*", f"{csv.evaluate_once(header_expr)} AS header")
        .selectExpr("*", f"{csv.evaluate_once(file_info_expr)} AS whole")
        .selectExpr(
            *delivery_columns,
            "header",
            "whole",
            "posexplode_outer(records) AS (position, record)",
        )
        .repartition(
            shuffle_partitions(files.sparkSession),
            "file_id",
            F.expr(f"position div {_LINES_PER_CHUNK}"),
        )
        .selectExpr(
            "*",
            "nullif(position, 0) AS line_no",
            f"{csv.evaluate_once(csv.parse_fields('record'))} AS cells",
        )
        .selectExpr("*", f"{quote_expr} AS quote")
        .selectExpr(
            *delivery_columns,
            "line_no",
            f"IF(line_no IS NULL, whole.ticker, {csv.field_at('cells', 'header.ticker')}) AS ticker",
            "whole.market_date",
            "whole.hash AS file_hash",
            "whole.lines",
            f"{error_expr} AS error_message",
            *price_values.cast_cells("quote"),
        )
    )


def file_validation_results(inspected: DataFrame) -> DataFrame:
    """Return one row per file with its file-level error, falling back to the error of its first invalid line."""
    invalid_lines = inspected.filter(
        "line_no IS NOT NULL AND error_message IS NOT NULL"
    )
    first_errors = invalid_lines.groupBy("file_id").agg(
        F.min_by("error_message", "line_no").alias("fault")
    )
    results = inspected.filter("line_no IS NULL").join(first_errors, "file_id", "left")
    return results.withColumn(
        "error_message", F.coalesce("error_message", "fault")
    ).drop("fault", *QUOTE_COLUMNS)


def price_rows(inspected: DataFrame, valid_files: DataFrame | None = None) -> DataFrame:
    """Build Bronze rows by joining data lines to ``valid_files`` (default: the ``file_id`` of each error-free file)."""
    if valid_files is None:
        valid_files = (
            file_validation_results(inspected)
            .filter("error_message IS NULL")
            .select("file_id")
        )
    lines = inspected.filter("line_no IS NOT NULL").selectExpr(
        "file_id",
        "line_no",
        "ticker",
        "market_date AS date",
        *QUOTE_COLUMNS,
        "modified_at AS received_at",
    )
    return lines.join(valid_files, "file_id")
