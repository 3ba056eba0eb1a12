"""Next-month volatility forecasts from trailing weekly, monthly, quarterly and full-history volatility.

This is the heterogeneous autoregressive (HAR) model of Corsi (2009) in log space, pooled across all tickers.
Its features are mean absolute returns, which are far more robust to a stock split or bad tick than variance.
"""

import logging
import sys

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import DateLike, as_date
from quotemill.functions.numeric import annualize_volatility
from quotemill.operators.moments import WindowMoments, with_rolling_moments
from quotemill.operators.returns import ticker_window, cumulative_ticker_window
from quotemill.schemas import PRICE_KEY
from quotemill.storage.scratch import materialize

HORIZON = 20
LOOKBACKS = (5, 20, 60)
_FEATURES = (*(f"level_{length}" for length in LOOKBACKS), "level_ever")
# Added to volatility before the log transform, so that low-volatility periods do not dominate the fit.
_VOLATILITY_FLOOR = 0.01

log = logging.getLogger(__name__)


def forecast_volatility(
    returns: DataFrame, test_from: DateLike, max_forecast: float = sys.float_info.max
) -> DataFrame:
    """Train on data known before ``test_from``; return daily trailing, realized and forecast volatility from then on.

    Zero trailing volatility yields a zero forecast. If there is too little history to fit a model, log a
    warning and fall back to the trailing volatility. Forecasts are capped at ``max_forecast``.
    """
    examples = materialize(_build_examples(returns), "examples")
    has_volatility = F.col("trailing_vol") > 0
    model = _fit_least_squares(
        examples.filter(
            (F.col("realized_on") < as_date(test_from))
            & has_volatility
            & (F.col("realized_vol") > 0)
        )
    )
    forecast = (
        F.col("trailing_vol")
        if model is None
        else F.greatest(F.exp(model) - _VOLATILITY_FLOOR, F.lit(0.0))
    )
    forecast = F.least(forecast, F.lit(max_forecast))
    return examples.filter(F.col("date") >= as_date(test_from)).select(
        *PRICE_KEY,
        "trailing_vol",
        "realized_vol",
        F.when(has_volatility, forecast).otherwise(0.0).alias("forecast_vol"),
    )


def _build_examples(returns: DataFrame) -> DataFrame:
    window = ticker_window()
    cumulative_df = returns.withColumns(
        {
            "moved": F.sum(F.abs("daily_return")).over(cumulative_ticker_window()),
            "seen": F.row_number().over(window),
        }
    )
    mean_abs_returns = [
        *(f"(moved - moved_{length}_ago) / {length}" for length in LOOKBACKS),
        "moved / seen",
    ]
    feature_exprs = (
        f"ln({annualize_volatility(f'pow({mean_abs}, 2)')} + {_VOLATILITY_FLOOR})"
        for mean_abs in mean_abs_returns
    )
    return (
        with_rolling_moments(cumulative_df, ["daily_return"], [HORIZON])
        .withColumn(
            "trailing_vol",
            F.expr(
                annualize_volatility(WindowMoments(HORIZON).variance("daily_return"))
            ),
        )
        .withColumns(
            {
                f"moved_{length}_ago": F.lag("moved", length, 0.0).over(window)
                for length in LOOKBACKS
            }
            | {"realized_vol": F.lead("trailing_vol", HORIZON).over(window)}
            | {"realized_on": F.lead("date", HORIZON).over(window)}
        )
        .filter(f"seen >= {max(LOOKBACKS)} AND realized_on IS NOT NULL")
        .selectExpr(
            *PRICE_KEY,
            "trailing_vol",
            "realized_vol",
            "realized_on",
            *(f"{expr} AS {name}" for expr, name in zip(feature_exprs, _FEATURES)),
        )
    )


def _fit_least_squares(train_df: DataFrame) -> Column | None:
    """Fit OLS via the normal equations in one pass. Return the prediction column, or None if there are too few rows."""
    terms = ("1D", *_FEATURES)
    cross_products = ", ".join(
        f"avg({row} * {column})" for row in terms for column in (*terms, "target")
    )
    row_count, means = (
        train_df.withColumn("target", F.log(F.col("realized_vol") + _VOLATILITY_FLOOR))
        .selectExpr("count(*)", f"array({cross_products})")
        .first()
    )
    if row_count <= len(terms):
        log.warning(
            "only %d training rows, so the trailing volatility is the forecast",
            row_count,
        )
        return None
    normal_equations = np.reshape(means, (len(terms), -1))
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0].round(8)
    return sum(F.expr(term) * weight for term, weight in zip(terms, weights.tolist()))


def forecast_errors(forecasts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return one row with the forecast count and the median absolute error of the model and the trailing baseline.

    The medians are approximate, with a relative rank error of up to ``1 / accuracy``.
    """
    estimate_columns = {"model_error": "forecast_vol", "trailing_error": "trailing_vol"}
    return forecasts.select(
        F.count("*").alias("forecasts"),
        *(
            F.expr(
                f"percentile_approx(abs({estimate} - realized_vol), 0.5, {accuracy:d}) AS {name}"
            )
            for name, estimate in estimate_columns.items()
        ),
    )
