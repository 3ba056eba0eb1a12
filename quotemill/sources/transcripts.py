"""Earnings call transcript PDFs, named ``TICKER_YYYY-MM-DD.pdf``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import DateLike, as_date, parse_iso_date
from quotemill.functions.text import regex_extract, file_name, regex_matches
from quotemill.kernels import pdf
from quotemill.operators.keys import first_per_key
from quotemill.schemas import CALL_KEY
from quotemill.sources.scan import with_content

_FILE_NAME_PATTERN = r"(?s)\A(.*)_([^_]*)\.pdf\z"
_TEXT_TREE_PATH_PATTERN = r"/ticker=([^/]+)/date=([^/]+)/content\.txt\z"


def recognized(files: DataFrame) -> DataFrame:
    """Return the deliveries with a transcript file name, extracting ``ticker`` and ``date_text`` from it."""
    name = file_name("path")
    return files.filter(regex_matches(name, _FILE_NAME_PATTERN)).selectExpr(
        "*",
        f"{regex_extract(name, _FILE_NAME_PATTERN, 1)} AS ticker",
        f"{regex_extract(name, _FILE_NAME_PATTERN, 2)} AS date_text",
    )


def inspect(files: DataFrame) -> DataFrame:
    """Identify each PDF from its file name. The content is only hashed, so a corrupt file passes validation."""
    date_expr = parse_iso_date("date_text")
    return recognized(files).selectExpr(
        "file_id",
        "path",
        "modified_at",
        "ticker",
        f"{date_expr} AS market_date",
        "md5(content) AS file_hash",
        f"IF({date_expr} IS NULL, 'the file name has no valid date', NULL) AS error_message",
    )


def index_rows(inspected: DataFrame) -> DataFrame:
    """Build the Bronze index rows for the PDFs that passed validation."""
    return inspected.filter("error_message IS NULL").selectExpr(
        "file_id",
        "ticker",
        "market_date AS event_date",
        "path AS pdf_path",
        "file_hash AS text_hash",
        "modified_at AS received_at",
    )


def newest_entries(index: DataFrame) -> DataFrame:
    """Return the latest delivery of each call."""
    return first_per_key(index, CALL_KEY, [F.desc("received_at"), F.desc("file_id")])


def catalog(
    files: DataFrame, ticker: str | None = None, year: int | None = None
) -> DataFrame:
    """List the distinct available PDFs from their file names, without reading any content."""
    listing = recognized(files.select("path"))
    if ticker is not None:
        listing = listing.filter(F.col("ticker") == ticker)
    if year is not None:
        listing = listing.filter(F.col("date_text").startswith(str(year)))
    return listing.distinct()


def fetch(requests: DataFrame, files: DataFrame) -> DataFrame:
    """For each requested ``(ticker, event_date)``, the newest PDF's bytes, size and hash, or ``found`` false.

    Size and hash are taken at the scan, so the bytes are shuffled only for a caller who keeps ``content``.
    """
    files_with_metadata = files.withColumns(
        {
            "byte_count": F.octet_length("content").cast("bigint"),
            "content_md5": F.md5("content"),
        }
    )
    latest_files = first_per_key(
        files_with_metadata, ["path"], [F.desc("modified_at"), F.desc("file_id")]
    )
    return (
        requests.select(*CALL_KEY)
        .distinct()
        .withColumn(
            "path",
            F.expr("'transcripts/' || ticker || '_' || string(event_date) || '.pdf'"),
        )
        .join(latest_files, "path", "left")
        .selectExpr(
            *CALL_KEY,
            "file_id IS NOT NULL AS found",
            "file_id",
            "byte_count",
            "content_md5",
            "content",
        )
    )


def fetch_one(files: DataFrame, ticker: str, day: DateLike) -> bytes:
    """Return the bytes of the latest PDF for one call. Raise ``FileNotFoundError`` if there is none."""
    path = f"transcripts/{ticker}_{as_date(day)}.pdf"
    latest_file = (
        files.filter(F.col("path") == path)
        .orderBy(F.desc("modified_at"), F.desc("file_id"))
        .first()
    )
    if latest_file is None:
        raise FileNotFoundError(path)
    return bytes(latest_file.content)


def extract_text(
    entries: DataFrame,
    files: DataFrame,
    read_pages: Callable[[bytes], list[str]] = pdf.read_pages,
) -> DataFrame:
    """Extract the text and page count of each index entry's PDF, setting ``error_message`` if it is unreadable.

    ``read_pages`` converts the bytes of one file to the text of each page; pass a custom reader for PDFs that
    contain more than plain text.
    """
    documents = with_content(entries, recognized(files))
    return documents.selectExpr(
        *CALL_KEY, "file_id", "pdf_path AS path", "received_at", "content"
    ).mapInArrow(
        partial(pdf.extract_batches, read_pages=read_pages),
        "ticker string, event_date date, file_id bigint, path string, received_at timestamp, "
        "page_count int, text string, error_message string",
    )


def with_problem(extracted: DataFrame) -> DataFrame:
    """Add ``market_date`` and ``problem``: ``no_content`` for a valid PDF without text, ``corrupt`` for other errors."""
    error = F.col("error_message")
    problem = F.when(error == pdf.NO_TEXT, "no_content").when(
        error.isNotNull(), "corrupt"
    )
    return extracted.withColumns(
        {"market_date": F.col("event_date"), "problem": problem}
    )


def read_text_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read externally extracted transcript text stored as ``ticker=T/date=D/content.txt``."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="content.txt")
        .load(root)
    )
    return files.selectExpr(
        f"{regex_extract('path', _TEXT_TREE_PATH_PATTERN, 1)} AS ticker",
        f"{parse_iso_date(regex_extract('path', _TEXT_TREE_PATH_PATTERN, 2))} AS event_date",
        "string(content) AS text",
    ).filter("event_date IS NOT NULL")
