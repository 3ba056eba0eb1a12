"""Source tables in a data directory and the lazily built DataFrames shared by most plans."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.api import MarketQueries
from quotemill.gold import Gold
from quotemill.operators.prices import latest_prices
from quotemill.operators.returns import clean_returns
from quotemill.operators.sentiment import score_calls
from quotemill.sources import calls, companies, price_archive, statements, transcripts
from quotemill.sources.landing import Landing
from quotemill.sources.scan import read_table

# Default arguments for the single-ticker and date-range plans.
DEFAULT_TICKER = "ZQXA"
DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-31"
# Train/test split date: models train on earlier data and are tested from this date onward.
DEFAULT_TEST_FROM = "2024-01-01"


class Inputs:
    """Lazy accessors for plan inputs. Nothing is read or planned until first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, table: schemas.Table) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    @cached_property
    def landing(self) -> Landing:
        return Landing.from_tables(self.spark, self.data_dir)

    @cached_property
    def price_log(self) -> DataFrame:
        return self.table(schemas.PRICE_LOG)

    @cached_property
    def prices(self) -> DataFrame:
        return latest_prices(self.price_log)

    @cached_property
    def returns(self) -> DataFrame:
        return clean_returns(self.prices)

    @cached_property
    def archive(self) -> DataFrame:
        return price_archive.price_history(self.table(schemas.PRICE_ARCHIVE))

    @cached_property
    def statement_index(self) -> DataFrame:
        return statements.index_rows(
            statements.inspect(self.table(schemas.STATEMENT_FILES))
        )

    @cached_property
    def transcript_index(self) -> DataFrame:
        return transcripts.index_rows(
            transcripts.inspect(self.table(schemas.TRANSCRIPT_FILES))
        )

    @cached_property
    def fundamentals(self) -> DataFrame:
        return statements.unpivot(
            statements.parse_latest_statements(
                self.statement_index, self.table(schemas.STATEMENT_FILES)
            )
        )

    @cached_property
    def statement_verdicts(self) -> DataFrame:
        return statements.latest_validation_results(self.table(schemas.STATEMENT_FILES))

    @cached_property
    def reporting(self) -> DataFrame:
        return self.statement_verdicts.filter("has_cells").select("ticker")

    @cached_property
    def takes(self) -> DataFrame:
        return calls.parse_call_transcripts(self.table(schemas.CALL_TRANSCRIPTS))

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table(schemas.SENTIMENT_LEXICON)

    @cached_property
    def sentiment(self) -> DataFrame:
        return score_calls(self.takes, self.lexicon).drop("call_id")

    @cached_property
    def profiles(self) -> DataFrame:
        return companies.company_profiles(self.table(schemas.PROFILE_FILES))

    @cached_property
    def listed(self) -> DataFrame:
        return companies.listed_tickers(self.table(schemas.TICKER_LIST))

    @cached_property
    def gold(self) -> Gold:
        return Gold.derived(self.spark, self)

    @cached_property
    def queries(self) -> MarketQueries:
        return MarketQueries(self.gold)
