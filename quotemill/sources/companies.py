"""Readers for company profiles and the manually maintained list of covered tickers."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions import csv
from quotemill.functions.text import regex_extract, regex_matches, strip

_PROFILE_PATH_PATTERN = r"\Aprofiles/([^/]+)_profile_metadata\.csv\z"

# Maps each output column to its key in the profile file.
PROFILE_KEYS = {"company_name": "shortName", "sector": "sector", "industry": "industry"}


def company_profiles(files: DataFrame) -> DataFrame:
    """Parse name, sector and industry from key-value files with all three keys. Duplicate keys use the last value."""
    last_entry_exprs = ", ".join(
        f"try_element_at(filter(entries, entry -> entry.key = '{key}'), -1) AS {name}"
        for name, key in PROFILE_KEYS.items()
    )
    entry_expr = (
        f"struct({strip('cells[0]')} AS key, {csv.field_at('cells', 1)} AS value)"
    )
    return (
        files.filter(
            f"{regex_matches('path', _PROFILE_PATH_PATTERN)} AND NOT {csv.has_unclosed_quote('content')}"
        )
        .selectExpr("path", f"{csv.parse_records('content')} AS records")
        .selectExpr(
            f"{regex_extract('path', _PROFILE_PATH_PATTERN)} AS ticker",
            f"transform(records, cells -> {entry_expr}) AS entries",
        )
        .selectExpr(
            "ticker", f"{csv.evaluate_once(f'struct({last_entry_exprs})')} AS found"
        )
        .filter(" AND ".join(f"found.{name} IS NOT NULL" for name in PROFILE_KEYS))
        .selectExpr(
            "ticker",
            *(f"{strip(f'found.{name}.value')} AS {name}" for name in PROFILE_KEYS),
        )
    )


def read_ticker_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``tickers`` column of a CSV file as strings."""
    return spark.read.csv(path, header=True).select("tickers")


def listed_tickers(ticker_list: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers without normalizing them."""
    return (
        ticker_list.selectExpr("tickers AS ticker")
        .filter("ticker IS NOT NULL")
        .distinct()
    )


def ticker_universe(ticker_list: DataFrame) -> DataFrame:
    """Trim and uppercase the tickers, and return the distinct symbols that contain only letters."""
    symbols = ticker_list.selectExpr(f"upper({strip('tickers')}) AS ticker")
    return symbols.filter(regex_matches("ticker", r"\A\p{L}+\z")).distinct()
