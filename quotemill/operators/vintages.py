"""Point-in-time versions (vintages) of each fiscal period's key figures, with their validity intervals."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.fundamentals import KEY_FIGURES, max_figure_aggregates
from quotemill.operators.keys import first_per_key, left_join_lookup
from quotemill.operators.ranks import with_rank
from quotemill.sources.statements import STATEMENT_KEY, unpivot
from quotemill.storage.scratch import materialize

_PERIOD_KEY = ["ticker", "fiscal_date"]


def statement_vintages(deliveries: DataFrame) -> DataFrame:
    """Build one row per ticker, fiscal period and interval of unchanged figures from all parsed ``deliveries``.

    A delivery is valid from its arrival until the next delivery of the same statement, even an unreadable one.
    ``known_to`` is null for the current version. Consecutive timestamps are matched by rank, so this scales to
    any number of redeliveries of a statement.
    """
    intervals = materialize(_figures_by_delivery(deliveries), "spans")
    boundaries = intervals.select(
        *_PERIOD_KEY,
        F.explode(F.array_compact(F.array("since", "until"))).alias("moment"),
    ).distinct()
    boundaries = materialize(
        with_rank(materialize(boundaries, "moments"), "step", _PERIOD_KEY, ["moment"]),
        "steps",
    )
    last_steps = boundaries.groupBy(*_PERIOD_KEY).agg(F.max("step").alias("last_step"))
    active_figures = (
        intervals.join(
            boundaries.toDF(*_PERIOD_KEY, "since", "first_step"),
            [*_PERIOD_KEY, "since"],
        )
        .join(
            boundaries.toDF(*_PERIOD_KEY, "until", "end_step"),
            [*_PERIOD_KEY, "until"],
            "left",
        )
        .join(last_steps, _PERIOD_KEY)
        .withColumn(
            "step",
            F.expr("explode(sequence(first_step, coalesce(end_step - 1, last_step)))"),
        )
        .groupBy(*_PERIOD_KEY, "step")
        .agg(
            F.struct(*(F.max(name).alias(name) for name in KEY_FIGURES)).alias(
                "figures"
            )
        )
    )
    prev_figures = active_figures.selectExpr(
        *_PERIOD_KEY, "step + 1 AS step", "figures AS before"
    )
    states = boundaries.join(active_figures, [*_PERIOD_KEY, "step"], "left").join(
        prev_figures, [*_PERIOD_KEY, "step"], "left"
    )
    changes = states.filter("figures IS DISTINCT FROM before").selectExpr(
        *_PERIOD_KEY, "moment AS known_from", "figures"
    )
    versions = _with_next_time(changes, _PERIOD_KEY, "known_from", "known_to")
    return versions.filter("figures IS NOT NULL").select(
        *_PERIOD_KEY, "known_from", "known_to", "figures.*"
    )


def vintages_as_of(vintages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return the key figures for each ticker and fiscal period as known at ``as_of``."""
    is_expired = F.col("known_to").isNotNull() & (F.col("known_to") <= as_of)
    return vintages.filter((F.col("known_from") <= as_of) & ~is_expired).drop(
        "known_from", "known_to"
    )


def _figures_by_delivery(deliveries: DataFrame) -> DataFrame:
    """Return the key figures per delivery and fiscal period, with the validity interval ``[since, until)``."""
    arrivals = deliveries.select("file_id", *STATEMENT_KEY, "received_at")
    arrivals = first_per_key(
        arrivals, [*STATEMENT_KEY, "received_at"], [F.desc("file_id")]
    )
    intervals = _with_next_time(arrivals, STATEMENT_KEY, "received_at", "until")
    unpivoted = unpivot(deliveries, "file_id").filter("period_date IS NOT NULL")
    figures = unpivoted.groupBy(
        "file_id", "ticker", F.col("period_date").alias("fiscal_date")
    ).agg(*max_figure_aggregates())
    return figures.join(
        intervals.selectExpr("file_id", "received_at AS since", "until"), "file_id"
    ).drop("file_id")


def _with_next_time(df: DataFrame, keys, time_col: str, output_col: str) -> DataFrame:
    """Add the next ``time_col`` value for the same keys as ``output_col``, or null for the last row."""
    ranked = with_rank(materialize(df, "timeline"), "place", keys, [time_col])
    next_times = ranked.selectExpr(
        *keys, "place - 1 AS place", f"{time_col} AS {output_col}"
    )
    return left_join_lookup(ranked, next_times, [*keys, "place"]).drop("place")
