"""The company dimension and its SCD Type 2 history, where a new version starts when sector or industry changes."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.keys import first_per_key, left_join_lookup, with_slice

# Default validity range for companies without history, and default sector and industry for those without a profile.
HISTORY_START = dt.date(2004, 1, 1)
OPEN_END = dt.date(2099, 12, 31)
UNKNOWN = "Unknown"


def dim_ticker(
    fundamentals: DataFrame, profiles: DataFrame, listed_tickers: DataFrame
) -> DataFrame:
    """Build one current row per ticker with statements, falling back to ``listed_tickers`` if no ticker has any.

    A company without a profile uses its ticker as its name; nulls in an existing profile are preserved.
    """
    reporting_tickers = (
        fundamentals.select("ticker").filter("ticker IS NOT NULL").distinct()
    )
    has_no_statements = reporting_tickers.agg(F.count("ticker")).scalar() == 0
    tickers = reporting_tickers.unionByName(
        listed_tickers.select("ticker").filter(has_no_statements)
    )
    defaults = {
        "company_name": F.col("ticker"),
        "sector": F.lit(UNKNOWN),
        "industry": F.lit(UNKNOWN),
    }
    return tickers.join(
        profiles.withColumn("has_profile", F.lit(True)), "ticker", "left"
    ).select(
        "ticker",
        *(
            F.when(F.col("has_profile"), F.col(name)).otherwise(value).alias(name)
            for name, value in defaults.items()
        ),
        F.lit(HISTORY_START).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def with_current_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the current sector regardless of row date. The dimension grows with the data, so it has no broadcast hint."""
    return df.join(
        companies.filter("is_current").select("ticker", "sector"), "ticker", "left"
    )


def latest_daily_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ticker and report date, keeping the last record in input order."""
    return first_per_key(records, ("ticker", "report_date"), [F.desc("record_id")])


def contiguous_versions(records: DataFrame) -> DataFrame:
    """Build versions valid from their first record, so a ticker's history has no gaps or overlaps."""
    window = Window.partitionBy("ticker").orderBy("report_date")
    tracked_attributes = F.struct("sector", "industry")
    return (
        latest_daily_records(records)
        .withColumn(
            "moved",
            ~tracked_attributes.eqNullSafe(F.lag(tracked_attributes).over(window)),
        )
        .filter("moved")
        .select(
            "ticker",
            "company_name",
            "sector",
            "industry",
            F.col("report_date").alias("valid_from"),
            *_version_end_columns(F.lead("report_date").over(window)),
        )
    )


def scd2_history(records: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions, each valid from the report date of its last record.

    Records are not deduplicated by date, so a ticker's history is unbounded. Runs with the same sector and
    industry are therefore detected within slices of the history, then merged across slice boundaries.
    """
    runs = _runs_within_slices(records)
    runs_with_offsets = left_join_lookup(
        runs, _slice_version_offsets(runs), ("ticker", "slice")
    )
    # Emit each run twice: once for its own version, and once to set the previous version's end date.
    exploded_runs = runs_with_offsets.select(
        "*", F.explode(F.lit([0, 1])).alias("back")
    )
    is_own_version = F.col("back") == 0
    versions = exploded_runs.groupBy(
        "ticker", F.expr("int(versions_before + run - back) AS version")
    ).agg(
        F.min(F.when(is_own_version, F.col("first"))).alias("first"),
        F.max(F.when(is_own_version, F.col("last_date"))).alias("valid_from"),
        F.min(F.when(~is_own_version, F.col("first.report_date"))).alias("next_start"),
    )
    return versions.filter("version > 0").select(
        "ticker",
        "version",
        "first.company_name",
        "first.placement.*",
        "valid_from",
        *_version_end_columns(F.col("next_start")),
    )


def _runs_within_slices(records: DataFrame) -> DataFrame:
    window = Window.partitionBy("ticker", "slice").orderBy("report_date", "record_id")
    return (
        with_slice(records, ["ticker"], ("report_date", "record_id"))
        .withColumn("placement", F.struct("sector", "industry"))
        .withColumn(
            "moved", ~F.col("placement").eqNullSafe(F.lag("placement").over(window))
        )
        .withColumn(
            "run",
            F.count_if("moved").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("ticker", "slice", "run")
        .agg(
            F.min(
                F.struct("report_date", "record_id", "company_name", "placement")
            ).alias("first"),
            F.max("report_date").alias("last_date"),
        )
    )


def _slice_version_offsets(runs: DataFrame) -> DataFrame:
    """Compute the offset that converts each slice's run numbers to version numbers."""
    window = Window.partitionBy("ticker").orderBy("slice")
    return (
        runs.groupBy("ticker", "slice")
        .agg(
            F.max("run").alias("runs"),
            F.min_by("first.placement", "run").alias("opening"),
            F.max_by("first.placement", "run").alias("closing"),
        )
        .withColumn(
            "continues",
            F.col("opening").eqNullSafe(F.lag("closing").over(window)).cast("int"),
        )
        .select(
            "ticker",
            "slice",
            (F.sum(F.expr("runs - continues")).over(window) - F.col("runs")).alias(
                "versions_before"
            ),
        )
    )


def _version_end_columns(next_start: Column) -> tuple[Column, Column]:
    valid_to = F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END))
    return valid_to.alias("valid_to"), next_start.isNull().alias("is_current")
