"""Bulk price history: one large unquoted CSV in long format, and the wide-format downloads it is built from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions import csv
from quotemill.functions.dates import DateLike, as_date, parse_iso_date, in_date_range
from quotemill.schemas import PRICE_HEADER, QUOTE_COLUMNS
from quotemill.sources import price_values

HEADER_LINE = ",".join(PRICE_HEADER.values())


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a bulk CSV file in parallel splits. ``line_no`` is increasing but not consecutive."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Split data lines into cells and set ``problem`` on the malformed ones."""
    problem_expr = f"""CASE
        WHEN size(cells) != {len(PRICE_HEADER)} THEN 'the line does not have {len(PRICE_HEADER)} cells'
        WHEN date IS NULL THEN 'the date is not valid'
        WHEN NOT {price_values.cells_are_parsable("quote")} THEN 'a value is not a number or is too large' END"""
    return (
        lines.filter(f"line NOT IN ('', '{HEADER_LINE}')")
        .selectExpr("*", f"""{csv.evaluate_once("split(line, ',')")} AS cells""")
        .selectExpr(
            "*",
            f"{parse_iso_date('cells[0]')} AS date",
            f"slice(cells, 3, {len(QUOTE_COLUMNS)}) AS quote",
        )
        .selectExpr("*", f"{problem_expr} AS problem")
    )


def price_history(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines into typed rows, keeping duplicates and revisions."""
    valid_df = _validate_lines(lines).filter("problem IS NULL")
    return valid_df.selectExpr(
        "line_no",
        "date",
        f"{csv.field_at('cells', 1)} AS ticker",
        *price_values.cast_cells("quote"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``price_history`` rejects, each with the reason."""
    return (
        _validate_lines(lines)
        .filter("problem IS NOT NULL")
        .select("line_no", "line", "problem")
    )


def price_lookup(lines: DataFrame, ticker: str, day: DateLike) -> DataFrame:
    """Return a ticker's rows for one day, if any. Raise ``ValueError`` if the ticker is not in the archive.

    Lines are filtered on their raw text first, so filtering happens at the scan and only matches are parsed.
    """
    line = F.col("line")
    is_ticker = F.col("ticker") == ticker
    if (
        price_history(lines.filter(line.contains(f",{ticker},")))
        .filter(is_ticker)
        .isEmpty()
    ):
        raise ValueError(f"ticker {ticker!r} not found in the price archive")
    return price_history(lines.filter(line.startswith(f"{as_date(day)},{ticker},")))


def observed_dates(
    history: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Return the distinct dates with data in a range, in ascending order, regardless of the trading calendar."""
    return (
        history.filter(in_date_range("date", start, end))
        .select("date")
        .distinct()
        .orderBy("date")
    )


def stack_prices(wide_df: DataFrame) -> DataFrame:
    """Reshape wide downloads (one column per ticker and field) into one row per download, date and ticker."""
    exploded_cells = F.inline(F.arrays_zip("tickers", "field_names", "cells")).alias(
        "ticker", "field", "cell"
    )
    agg_exprs = (
        F.expr(
            f"max(IF(field = '{PRICE_HEADER[name]}' AND NOT isnan(cell), cell, NULL)) AS {name}"
        )
        for name in QUOTE_COLUMNS
    )
    return (
        wide_df.select("download_id", "date", exploded_cells)
        .groupBy("download_id", "date", "ticker")
        .agg(*agg_exprs)
    )


def write_archive(prices: DataFrame, path: str) -> None:
    """Write long-format prices to a new folder as CSV files with the bulk file's header."""
    columns = (F.col(name).alias(header) for name, header in PRICE_HEADER.items())
    prices.select(*columns).write.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
