"""Plans for per-ticker risk and momentum metrics and cross-ticker correlation."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    factor,
    garch,
    market_peers,
    risk_clusters,
    volatility_forecast,
)
from quotemill.models.reporting import log_quality
from quotemill.operators import momentum, peers, risk
from quotemill.plans.inputs import (
    DEFAULT_END,
    DEFAULT_START,
    DEFAULT_TEST_FROM,
    DEFAULT_TICKER,
    Inputs,
)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annualized 20- and 60-day volatility and 20-day mean return per ticker and date."""
    return Inputs(spark, data_dir).gold["fact_rolling_volatility"]


def momentum_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return momentum, distance from moving averages and a trend label per ticker and date."""
    return Inputs(spark, data_dir).gold["fact_momentum_signals"]


def rolling_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rolling AR(1) regression of each ticker's returns."""
    return Inputs(spark, data_dir).gold["fact_ar1_results"]


def get_rolling_volatility(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_TICKER,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return one ticker's rolling volatility for a date range."""
    return Inputs(spark, data_dir).queries.get_rolling_volatility(ticker, start, end)


def get_ar1_results(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_TICKER,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return one ticker's rolling AR(1) results for a date range."""
    return Inputs(spark, data_dir).queries.get_ar1_results(ticker, start, end)


def get_risk_history(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_TICKER,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return one ticker's rolling volatility joined with its AR(1) results."""
    return Inputs(spark, data_dir).queries.get_risk_history(ticker, start, end)


def trend_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive days with the same trend label into regimes."""
    return momentum.trend_regimes(momentum_signals(spark, data_dir))


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-day forward return of each daily momentum quintile."""
    return momentum.momentum_quintile_returns(Inputs(spark, data_dir).prices)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute beta against the equal-weighted market per ticker and year."""
    return risk.market_beta(Inputs(spark, data_dir).returns)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return risk.max_drawdown(Inputs(spark, data_dir).prices)


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility over each ticker's full history."""
    return risk.ewma_volatility(Inputs(spark, data_dir).returns)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility."""
    return garch.garch_volatility(Inputs(spark, data_dir).returns)


def forecast_volatility(
    spark: SparkSession, data_dir: str, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Forecast 20-day forward volatility with a model trained on data before ``test_from``, and log the error."""
    forecasts = volatility_forecast.forecast_volatility(
        Inputs(spark, data_dir).returns, test_from
    )
    log_quality("volatility forecast", volatility_forecast.forecast_errors(forecasts))
    return forecasts


def volatility_forecast_errors(
    spark: SparkSession, data_dir: str, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Return the median error of the volatility forecasts and of the trailing-volatility baseline."""
    forecasts = volatility_forecast.forecast_volatility(
        Inputs(spark, data_dir).returns, test_from
    )
    return volatility_forecast.forecast_errors(forecasts)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers in the same industry."""
    inputs = Inputs(spark, data_dir)
    return peers.correlated_peers(inputs.returns, inputs.profiles)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components linked by highly correlated returns."""
    inputs = Inputs(spark, data_dir)
    return peers.comovement_groups(inputs.returns, inputs.profiles)


def approx_market_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's ten approximate nearest neighbors by return series across the whole market."""
    return market_peers.market_peers(Inputs(spark, data_dir).returns)


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the leading common factor of returns."""
    return factor.leading_factor(Inputs(spark, data_dir).returns)


def cluster_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into five clusters by mean return and volatility."""
    return risk_clusters.cluster_risk_profiles(Inputs(spark, data_dir).returns)
