"""Readers for the earnings call source table, which may hold multiple transcripts per call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import parse_iso_date
from quotemill.operators.keys import first_per_key, filter_tickers
from quotemill.schemas import CALL_KEY


def parse_call_transcripts(transcripts: DataFrame) -> DataFrame:
    """The rows that name a ticker and a valid day, as ``(ticker, event_date, call_id, text)``."""
    return transcripts.selectExpr(
        "symbol AS ticker",
        f"{parse_iso_date('left(date, 10)')} AS event_date",
        "call_id",
        "content AS text",
    ).filter("ticker IS NOT NULL AND event_date IS NOT NULL")


def first_transcript_per_call(transcripts: DataFrame) -> DataFrame:
    """Deduplicate to one transcript per call, keeping the lowest ``call_id`` even if its text is blank."""
    return first_per_key(transcripts, CALL_KEY, [F.asc("call_id")])


def library_documents(transcripts: DataFrame, universe: DataFrame) -> DataFrame:
    """Return one document per call for tickers in ``universe``, with non-Latin-1 characters removed."""
    return filter_tickers(first_transcript_per_call(transcripts), universe).select(
        *CALL_KEY,
        "call_id",
        F.expr("ticker || '_' || string(event_date) || '.pdf' AS file_name"),
        F.regexp_replace("text", r"[^\x00-\xFF]+", "").alias("text"),
    )
