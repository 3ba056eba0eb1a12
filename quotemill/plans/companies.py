"""Plans for companies, financial statements and sectors."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import sector_inference
from quotemill.models.reporting import log_quality
from quotemill.operators import companies, fundamentals, sectors
from quotemill.plans.inputs import DEFAULT_END, DEFAULT_START, DEFAULT_TICKER, Inputs
from quotemill.schemas import DIM_TICKER, PROFILE_HISTORY
from quotemill.storage.scratch import materialize
from quotemill.storage.store import Store

TREND_SIGNALS_BY_SECTOR = """
    SELECT company.sector, signal.trend_signal, count(*) AS signal_days,
           count(DISTINCT signal.ticker) AS tickers, max(signal.date) AS last_date
    FROM fact_momentum_signals AS signal
    LEFT JOIN dim_ticker AS company ON company.ticker = signal.ticker AND company.is_current
    WHERE signal.date BETWEEN CAST(? AS DATE) AND CAST(? AS DATE)
    GROUP BY company.sector, signal.trend_signal
"""


def dim_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company dimension to a scratch store and read it back."""
    store = Store.scratch(spark, "gold")
    with store.change() as txn:
        txn.replace(DIM_TICKER, Inputs(spark, data_dir).gold[DIM_TICKER.name])
    return store.read(DIM_TICKER)


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each company, with a new version whenever its sector or industry changes."""
    return companies.scd2_history(Inputs(spark, data_dir).table(PROFILE_HISTORY))


def get_tickers(
    spark: SparkSession, data_dir: str, sector: str | None = "Computing"
) -> DataFrame:
    """Return the current companies in a sector, or in all sectors if ``sector`` is ``None``."""
    return Inputs(spark, data_dir).queries.get_tickers(sector)


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and volume with its name and sector."""
    return Inputs(spark, data_dir).gold["v_ticker_profile"]


def quarterly_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key figures per ticker and fiscal period."""
    return Inputs(spark, data_dir).gold["fact_quarterly_fundamentals"]


def fundamental_snapshot(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return the latest key figures per ticker, optionally filtered to one ticker."""
    return Inputs(spark, data_dir).queries.get_snapshot(ticker)


def fundamental_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices joined to the latest statement as of each date."""
    return Inputs(spark, data_dir).gold["v_fundamental_history"]


def get_history(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_TICKER,
    cutoff: str = "2024-06-30",
) -> DataFrame:
    """Return one ticker's point-in-time financials for each trading day up to ``cutoff``."""
    return Inputs(spark, data_dir).queries.get_history(ticker, cutoff)


def get_quarterly(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_TICKER,
    start_year: int = 2018,
) -> DataFrame:
    """Return one ticker's key figures from ``start_year`` onward."""
    return Inputs(spark, data_dir).queries.get_quarterly(ticker, start_year)


def fundamentals_as_of(
    spark: SparkSession,
    data_dir: str,
    freq: str = "quarterly",
    cutoff: str | None = "2023-06-30",
) -> DataFrame:
    """Return the listed tickers' statements at the given frequency, excluding periods after ``cutoff``."""
    inputs = Inputs(spark, data_dir)
    return fundamentals.fundamentals_as_of(
        inputs.fundamentals, inputs.listed, freq, cutoff
    )


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported figures that were restated in a later statement."""
    return fundamentals.restatements(Inputs(spark, data_dir).fundamentals)


def trailing_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily EPS, P/E ratio and net margin over the trailing four quarters."""
    inputs = Inputs(spark, data_dir)
    return fundamentals.trailing_valuation(inputs.prices, inputs.fundamentals)


def sector_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by sector and quarter."""
    inputs = Inputs(spark, data_dir)
    return sectors.sector_quarterly(inputs.prices, inputs.gold["dim_ticker"])


def sector_rotation(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Rank sectors by quarter-over-quarter return, optionally filtered to one quarter."""
    return Inputs(spark, data_dir).queries.get_sector_rotation(year, quarter)


def latest_sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector ranking for the most recent quarter."""
    return Inputs(spark, data_dir).queries.get_latest_sector_ranking()


def sector_return_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return statistics by sector, year and quarter, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return sectors.sector_return_cube(inputs.returns, inputs.gold["dim_ticker"])


def sector_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compounded monthly returns per sector, using each company's point-in-time sector."""
    inputs = Inputs(spark, data_dir)
    return sectors.sector_heatmap(inputs.prices, inputs.table(PROFILE_HISTORY))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail and median returns per sector and year, for use as historical value at risk (VaR)."""
    inputs = Inputs(spark, data_dir)
    return sectors.return_quantiles(inputs.returns, inputs.gold["dim_ticker"])


def _infer_sectors(inputs: Inputs) -> DataFrame:
    return sector_inference.infer_sectors(inputs.returns, inputs.profiles)


def infer_missing_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each company's sector from its returns and log the held-out accuracy."""
    predictions = materialize(_infer_sectors(Inputs(spark, data_dir)), "predictions")
    log_quality("sector inference", sector_inference.held_out_accuracy(predictions))
    return predictions


def sector_inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of sector inference on companies whose sector label is held out."""
    return sector_inference.held_out_accuracy(_infer_sectors(Inputs(spark, data_dir)))


def gold_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = TREND_SIGNALS_BY_SECTOR,
    parameters: tuple = (DEFAULT_START, DEFAULT_END),
) -> DataFrame:
    """Run ad hoc SQL with positional parameters on Gold tables and views. Defaults to trend signals per sector."""
    return Inputs(spark, data_dir).queries.sql(statement, parameters)
