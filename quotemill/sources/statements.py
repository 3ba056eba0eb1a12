"""Financial statements: wide CSV files with one line per metric and one column per period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions import csv
from quotemill.functions.dates import parse_iso_date
from quotemill.functions.text import regex_extract, regex_matches
from quotemill.operators.keys import first_per_key
from quotemill.sources.scan import with_content

# The two path layouts for statement files. The capture groups are ticker, report type and frequency.
_LANDING_PATH_PATTERN = r"\Afundamentals/([^/]+)/([^/]*)_([^/_]*)\.csv\z"
_ARCHIVE_PATH_PATTERN = (
    r"\Aarchive/(?![^/]*profile_metadata)([^/]*)_([^/_]*)_([^/_]*)\.csv\z"
)
_SECOND_HEADER_CELL_PATTERN = r"\A[^,\n]*+,([0-9-]{10})(?:,|\r?\n|\r?\z)"

# Deduplication key: deliveries that share it are versions of the same statement.
STATEMENT_KEY = ("ticker", "report_type", "freq", "fiscal_date")


class CorruptStatementError(ValueError):
    """Raised when a requested statement cannot be read."""


def recognized(files: DataFrame) -> DataFrame:
    """Return the deliveries with a statement path, extracting ``ticker``, ``report_type`` and ``freq`` from it."""
    path_exprs = (
        f"{regex_extract('path', _LANDING_PATH_PATTERN, group)} || {regex_extract('path', _ARCHIVE_PATH_PATTERN, group)} AS {name}"
        for group, name in enumerate(("ticker", "report_type", "freq"), 1)
    )
    return files.filter(
        regex_matches("path", f"{_LANDING_PATH_PATTERN}|{_ARCHIVE_PATH_PATTERN}")
    ).selectExpr("*", *path_exprs)


def inspect(files: DataFrame) -> DataFrame:
    """Identify each statement file from its path, with its first period as ``market_date``. No file is rejected."""
    return recognized(files).selectExpr(
        "file_id",
        "path",
        "modified_at",
        "ticker",
        f"{parse_iso_date(regex_extract('content', _SECOND_HEADER_CELL_PATTERN))} AS market_date",
        "md5(content) AS file_hash",
        "string(NULL) AS error_message",
        "report_type",
        "freq",
    )


def index_rows(inspected: DataFrame) -> DataFrame:
    """Build the Bronze index rows, which record each statement's path and metadata without copying its content."""
    return inspected.selectExpr(
        "file_id",
        "ticker",
        "report_type",
        "freq",
        "market_date AS fiscal_date",
        "path AS file_path",
        "modified_at AS received_at",
    )


def latest_index_entries(index: DataFrame) -> DataFrame:
    """Return the latest delivery of each statement. Annual and quarterly ones with the same end date are both kept."""
    return first_per_key(
        index, STATEMENT_KEY, [F.desc("received_at"), F.desc("file_id")]
    )


def parse_latest_statements(index: DataFrame, files: DataFrame) -> DataFrame:
    """Fetch and parse the latest statements in an index, setting ``problem`` and ``error_message`` on invalid ones."""
    return _parse_entries(with_content(latest_index_entries(index), recognized(files)))


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse every statement delivery, including superseded ones, without a shuffle."""
    fiscal_date_expr = f"{parse_iso_date(regex_extract('content', _SECOND_HEADER_CELL_PATTERN))} AS fiscal_date"
    return _parse_entries(
        recognized(files).selectExpr(
            "*", fiscal_date_expr, "path AS file_path", "modified_at AS received_at"
        )
    )


def latest_validation_results(files: DataFrame) -> DataFrame:
    """Return each statement's latest delivery with ``problem`` and ``has_cells``, without shuffling file contents."""
    parsed = parse_deliveries(files).withColumn(
        "has_cells", F.expr("problem IS NULL AND size(periods) > 0")
    )
    return latest_index_entries(parsed.drop("periods", "lines"))


def _parse_entries(entries: DataFrame) -> DataFrame:
    parse_error_expr = f"""CASE
        WHEN content IS NULL THEN 'the file is missing'
        WHEN size(records) = 0 THEN 'the file is empty'
        WHEN {csv.has_unclosed_quote("content")} THEN 'a quote is never closed'
        WHEN exists(records, cells -> size(cells) > size(records[0]))
            THEN 'a line has more cells than the header' END"""
    return (
        entries.selectExpr("*", f"{csv.parse_records('content')} AS records")
        .selectExpr("*", f"{parse_error_expr} AS damage")
        .selectExpr(
            "file_id",
            "file_path AS path",
            *STATEMENT_KEY,
            "received_at",
            "CASE WHEN damage IS NOT NULL THEN 'corrupt' WHEN size(records) = 1 THEN 'no_content' END AS problem",
            "coalesce(damage, IF(size(records) = 1, 'the file has no data lines', NULL)) AS error_message",
            f"transform({csv.drop_first('get(records, 0)')}, heading -> {parse_iso_date('heading')}) AS periods",
            f"{csv.drop_first('records')} AS lines",
        )
    )


def unpivot(statements: DataFrame, *carry: str) -> DataFrame:
    """Unpivot valid statements to one row per cell. Values stay strings; a non-date header gives a null period."""
    return (
        statements.selectExpr(
            "*",
            "explode(IF(error_message IS NULL AND size(periods) > 0, lines, NULL)) AS cells",
        )
        .selectExpr("*", "posexplode_outer(periods) AS (position, period_date)")
        .selectExpr(
            "ticker",
            "report_type",
            f"{csv.field_at('cells', 0)} AS metric",
            "period_date",
            f"{csv.field_at('cells', 'position + 1')} AS value",
            "freq",
            "path AS source_file_path",
            "received_at",
            *carry,
        )
    )
