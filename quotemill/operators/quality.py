"""Data quality checks for prices. They report rows without dropping them; nulls never violate a rule."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import pct_change
from quotemill.operators.returns import ticker_window, cumulative_ticker_window
from quotemill.schemas import PRICE_COLUMNS, PRICE_KEY


class Rule(NamedTuple):
    """A data quality rule: its name, the SQL predicate that matches violations, and the columns to report."""

    name: str
    broken_when: str
    columns: tuple[str, ...]


# The eleven row-level validation rules for prices.
PRICE_RULES = (
    *(Rule("price_positive", f"{column} <= 0", (column,)) for column in PRICE_COLUMNS),
    Rule("volume_non_negative", "volume < 0", ("volume",)),
    Rule("high_gte_low", "high < low", ("high", "low")),
    Rule("high_gte_open", "high < open", ("high", "open")),
    Rule("high_gte_close", "high < close", ("high", "close")),
    Rule("low_lte_open", "low > open", ("low", "open")),
    Rule("low_lte_close", "low > close", ("low", "close")),
)


def price_quality_issues(
    prices: DataFrame, rules: tuple[Rule, ...] = PRICE_RULES
) -> DataFrame:
    """Return one row per price row and violated rule, using a single scan."""
    rule_results = [
        F.struct(
            F.expr(rule.broken_when).alias("broken"),
            F.lit(rule.name).alias("rule_name"),
            F.expr(
                " || ' ' || ".join(
                    f"'{name}=' || string({name})" for name in rule.columns
                )
            ).alias("issue_details"),
        )
        for rule in rules
    ]
    return (
        _filter_violations(prices, rules)
        .select("ticker", "date", F.inline(F.array(*rule_results)))
        .filter("broken")
        .selectExpr(
            "'silver' AS layer",
            "'price' AS dataset",
            "ticker",
            "date AS business_date",
            "rule_name",
            "issue_details",
            "ticker || '|' || string(date) AS record_payload",
        )
    )


def price_alerts(
    price_log: DataFrame, rules: tuple[Rule, ...] = PRICE_RULES
) -> DataFrame:
    """Return one alert per invalid input row, listing the violated rules. Supports streaming DataFrames."""
    violated_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule.broken_when), rule.name) for rule in rules))
    )
    rule_names = F.array_join(F.sort_array(F.array_distinct(violated_rules)), ",")
    return _filter_violations(price_log, rules).select(
        "id", "ticker", "date", "received_at", rule_names.alias("rule_names")
    )


def _filter_violations(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    return df.filter(" OR ".join(f"({rule.broken_when})" for rule in rules))


def stale_runs(prices: DataFrame, min_days: int = 10) -> DataFrame:
    """Find runs of at least ``min_days`` identical closes, which suggest a stale feed and yield zero volatility.

    Days with a null close are ignored: they neither extend nor break a run.
    """
    return (
        prices.filter("ticker IS NOT NULL AND close IS NOT NULL")
        .withColumn("moved", F.col("close") != F.lag("close").over(ticker_window()))
        .withColumn("run", F.count_if("moved").over(cumulative_ticker_window()))
        .groupBy("ticker", "run", "close")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .select("ticker", "start_date", "end_date", "days", "close")
    )


def suspected_splits(prices: DataFrame, min_ratio: float = 1.2) -> DataFrame:
    """Detect likely stock splits from persistent jumps in the ratio of close to adjusted close.

    Returns are computed from the unadjusted close, so each of these days shows a spurious return. ``split_ratio``
    is the number of new shares per old share. The price ratio must be stable for two rows on either side of the
    jump, which distinguishes a split from a single bad price.
    """
    window = ticker_window()

    def is_jump(from_col: str, to_col: str) -> str:
        return f"(greatest({from_col} / {to_col}, {to_col} / {from_col}) >= {float(min_ratio)}D)"

    return (
        prices.filter("ticker IS NOT NULL AND close > 0 AND adj_close > 0")
        .selectExpr(*PRICE_KEY, "close", "double(close) / double(adj_close) AS level")
        .withColumns(
            {
                name: F.lead("level", offset).over(window)
                for name, offset in (("older", -2), ("old", -1), ("later", 1))
            }
            | {"prev_close": F.lag("close").over(window)}
        )
        .filter(
            f"NOT {is_jump('older', 'old')} AND {is_jump('old', 'level')} AND NOT {is_jump('level', 'later')}"
        )
        .selectExpr(
            *PRICE_KEY,
            "old / level AS split_ratio",
            f"{pct_change('close', 'prev_close')} AS close_change",
        )
    )
