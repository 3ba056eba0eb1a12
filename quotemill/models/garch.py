"""GARCH(1,1) volatility (Bollerslev, 1986) with variance targeting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import annualize_volatility
from quotemill.kernels.garch import fit_batches
from quotemill.operators.returns import return_series


def garch_volatility(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit each ticker by maximum likelihood on a grid with step 0.01, and forecast next-day annualized volatility."""
    return (
        return_series(returns, min_returns)
        .filter("array_min(returns) < 0 OR array_max(returns) > 0")
        .mapInArrow(
            fit_batches,
            "ticker string, n_obs bigint, alpha double, beta double, log_likelihood double, next_variance double",
        )
        .withColumn("next_vol", F.expr(annualize_volatility("next_variance")))
        .drop("next_variance")
    )
