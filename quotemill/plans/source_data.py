"""Direct access to the source data: the price archive, the ticker list, profiles and call documents."""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.jobs.silver import append_new_call_documents
from quotemill.plans.inputs import DEFAULT_TICKER, Inputs
from quotemill.sources import calls, companies, price_archive, transcripts
from quotemill.storage.scratch import scratch_folder
from quotemill.storage.store import Store


def read_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bulk price CSV into typed rows, dropping malformed lines."""
    return Inputs(spark, data_dir).archive


def malformed_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of the bulk price CSV, each with its rejection reason."""
    return price_archive.malformed_lines(
        Inputs(spark, data_dir).table(schemas.PRICE_ARCHIVE)
    )


def price_lookup(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_TICKER,
    day: str = "2024-01-16",
) -> DataFrame:
    """Return the archived rows for one ticker and date. Raise an error if the ticker is unknown."""
    return price_archive.price_lookup(
        Inputs(spark, data_dir).table(schemas.PRICE_ARCHIVE), ticker, day
    )


def observed_trading_dates(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-02",
    end: str = "2024-12-30",
) -> DataFrame:
    """Return the dates in a range for which the archive has data."""
    return price_archive.observed_dates(Inputs(spark, data_dir).archive, start, end)


def stack_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide price downloads to long format, write them as a bulk CSV, and return the rows."""
    stacked = price_archive.stack_prices(
        Inputs(spark, data_dir).table(schemas.PRICE_MATRIX)
    )
    price_archive.write_archive(
        stacked, f"{scratch_folder(spark, 'archive').path}/prices"
    )
    return stacked


def list_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ticker list entries, sorted but not normalized."""
    return Inputs(spark, data_dir).listed.orderBy("ticker")


def clean_ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, letters-only symbols from the ticker list, sorted."""
    return companies.ticker_universe(
        Inputs(spark, data_dir).table(schemas.TICKER_LIST)
    ).orderBy("ticker")


def read_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read company name, sector and industry from the profile files."""
    return Inputs(spark, data_dir).profiles


def transcripts_in_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the call library (one Latin-1 document per covered ticker and date) and read it back."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "silver")
    universe = companies.ticker_universe(inputs.table(schemas.TICKER_LIST))
    append_new_call_documents(
        store,
        calls.parse_call_transcripts(inputs.table(schemas.CALL_TRANSCRIPTS)),
        universe,
    )
    return store.read(schemas.CALL_LIBRARY)


def list_transcripts(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    year: int | None = 2024,
) -> DataFrame:
    """List the available transcript PDFs by ticker and date."""
    return transcripts.catalog(
        Inputs(spark, data_dir).table(schemas.TRANSCRIPT_FILES), ticker, year
    )


def read_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each call in the call table has a PDF, along with the file's size and hash."""
    inputs = Inputs(spark, data_dir)
    requested_calls = calls.parse_call_transcripts(
        inputs.table(schemas.CALL_TRANSCRIPTS)
    )
    return transcripts.fetch(
        requested_calls, inputs.table(schemas.TRANSCRIPT_FILES)
    ).drop("content")
