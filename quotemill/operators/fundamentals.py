"""Pivot long-format financial statements into key figures and join them to prices point-in-time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import DateLike, in_date_range
from quotemill.functions.numeric import round_half_even
from quotemill.functions.text import parse_finite_double
from quotemill.operators.asof import asof_join
from quotemill.operators.keys import first_per_key, filter_tickers
from quotemill.schemas import PRICE_KEY

FREQUENCIES = ("annual", "quarterly")
REPORT_TYPES = ("income", "balance", "cashflow")

# Maps each key figure to its source metrics in the statements.
KEY_FIGURES = {
    "revenue": ("TotalRevenue",),
    "net_income": ("NetIncome",),
    "total_assets": ("TotalAssets",),
    "total_liabilities": ("TotalLiabilitiesNetMinorityInterest",),
    "eps": ("BasicEPS", "DilutedEPS"),
    "book_value_per_share": ("BookValuePerShare",),
}


def quarterly_fundamentals(
    fundamentals: DataFrame,
    freq: str | None = None,
    figures: Mapping[str, Sequence[str]] = KEY_FIGURES,
) -> DataFrame:
    """Pivot statements to one row per ticker and period, taking the maximum reported value of each key figure.

    Without ``freq``, annual and quarterly statements are merged, so a fourth quarter can show full-year
    figures. A period with none of the figures still produces a row.
    """
    filtered_df = fundamentals.filter("period_date IS NOT NULL")
    if freq is not None:
        filtered_df = filtered_df.filter(F.col("freq") == _validate_frequency(freq))
    return (
        filtered_df.groupBy(
            "ticker", F.col("period_date").alias("fiscal_date"), "report_type", "freq"
        )
        .agg(*max_figure_aggregates(figures))
        # max() on a string column forces a sort aggregate, so run it after the hash aggregate has reduced the rows.
        .groupBy("ticker", "fiscal_date")
        .agg(*(F.max(name).alias(name) for name in ("report_type", "freq", *figures)))
        .withColumn("period_date", F.col("fiscal_date"))
    )


def max_figure_aggregates(
    figures: Mapping[str, Sequence[str]] = KEY_FIGURES,
) -> list[Column]:
    """Build one aggregate expression per key figure: the maximum numeric value across its source metrics."""
    numeric_value = F.expr(parse_finite_double("value"))
    return [
        F.max(F.when(F.col("metric").isin(*metrics), numeric_value)).alias(name)
        for name, metrics in figures.items()
    ]


def fundamental_snapshot(periods: DataFrame) -> DataFrame:
    """Return the latest key figures for each ticker, without forward-filling nulls from older periods."""
    return first_per_key(periods, ["ticker"], [F.desc("period_date")]).selectExpr(
        "ticker",
        "fiscal_date",
        "period_date AS latest_report_date",
        "revenue",
        "net_income",
        "total_assets AS assets",
        "total_liabilities AS liabilities",
    )


def fundamental_history(
    prices: DataFrame,
    periods: DataFrame,
    publication_lag_days: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """As-of join each price date to the latest known fiscal period, passing through the ``carry`` columns.

    By default a period is treated as known on its end date, before its results are actually published. Pass
    ``publication_lag_days`` to avoid look-ahead bias in a backtest.
    """
    return asof_join(
        prices.selectExpr("ticker", "date AS price_date", *carry),
        periods,
        key="ticker",
        time="price_date",
        known_from=F.date_add("period_date", publication_lag_days),
        columns=[
            "fiscal_date",
            "report_type",
            "freq",
            "revenue",
            "net_income",
            "total_assets",
            "total_liabilities",
        ],
    )


def trailing_valuation(
    prices: DataFrame, fundamentals: DataFrame, max_span_days: int = 300
) -> DataFrame:
    """Compute daily trailing-twelve-month (TTM) earnings per share, P/E ratio and net margin.

    A day is included only if the end dates of its four latest quarters span at most ``max_span_days``,
    meaning the quarters are consecutive.
    """
    ttm_window = Window.partitionBy("ticker").orderBy("fiscal_date").rowsBetween(-3, 0)
    eps, net_income, revenue = (
        F.when(F.count(name).over(ttm_window) == 4, F.sum(name).over(ttm_window))
        for name in ("eps", "net_income", "revenue")
    )
    span_days = F.datediff("fiscal_date", F.min("fiscal_date").over(ttm_window))
    ttm_df = quarterly_fundamentals(fundamentals, "quarterly").select(
        "ticker",
        "fiscal_date",
        ((F.count("*").over(ttm_window) == 4) & (span_days <= max_span_days)).alias(
            "is_full_year"
        ),
        eps.alias("eps"),
        F.when(revenue > 0, F.try_divide(net_income, revenue)).alias("net_margin"),
    )
    ttm_df = ttm_df.withColumn("ttm_eps", F.expr(round_half_even("eps", 6)))
    joined_df = asof_join(
        prices.filter("ticker IS NOT NULL AND close > 0").select(*PRICE_KEY, "close"),
        ttm_df,
        key="ticker",
        time="date",
        known_from=F.col("fiscal_date"),
        columns=["fiscal_date", "is_full_year", "ttm_eps", "net_margin"],
    )
    pe_ratio = "IF(ttm_eps > 0, double(close) / ttm_eps, NULL) AS pe_ratio"
    return joined_df.filter("is_full_year").selectExpr(
        *PRICE_KEY, "close", "fiscal_date", "ttm_eps", pe_ratio, "net_margin"
    )


def fundamentals_as_of(
    fundamentals: DataFrame,
    tickers: DataFrame,
    freq: str = "quarterly",
    cutoff: DateLike | None = None,
) -> DataFrame:
    """Return the latest value of each metric and period for ``tickers``, excluding periods after ``cutoff``."""
    filtered_df = fundamentals.filter(
        (F.col("freq") == _validate_frequency(freq))
        & F.col("report_type").isin(*REPORT_TYPES)
        & F.col("period_date").isNotNull()
        & F.expr(in_date_range("period_date", None, cutoff))
    )
    key_cols = ("ticker", "report_type", "metric", "period_date")
    latest_df = first_per_key(
        filtered_df, key_cols, [F.desc("received_at"), F.desc_nulls_last("value")]
    )
    return filter_tickers(latest_df, tickers).select(*key_cols, "value")


def restatements(fundamentals: DataFrame) -> DataFrame:
    """Return the metrics whose value differs between the earliest and latest statements received."""
    key_cols = ("ticker", "report_type", "freq", "metric", "period_date")
    return (
        fundamentals.selectExpr(
            *key_cols, "received_at", f"{parse_finite_double('value')} AS number"
        )
        .dropna(subset=["metric", "period_date", "number"])
        .groupBy(*key_cols)
        .agg(
            F.min(
                F.struct(
                    "received_at", (-F.col("number")).alias("greatest_first"), "number"
                )
            ).alias("original"),
            F.max(F.struct("received_at", "number")).alias("restated"),
        )
        .filter("original.number != restated.number")
        .selectExpr(
            *key_cols,
            "original.number AS original_value",
            "restated.number AS restated_value",
            "try_divide(restated.number - original.number, abs(original.number)) AS relative_change",
            "original.received_at AS first_received_at",
            "restated.received_at AS last_received_at",
        )
    )


def _validate_frequency(freq: str) -> str:
    if freq not in FREQUENCIES:
        raise ValueError(f"freq must be {' or '.join(FREQUENCIES)}, got {freq!r}")
    return freq
