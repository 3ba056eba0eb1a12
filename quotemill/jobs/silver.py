"""Rebuild the Silver layer from Bronze."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.kernels import pdf
from quotemill.operators.english import Analyzer, score_with_analyzer
from quotemill.operators.prices import latest_prices
from quotemill.operators.quality import price_quality_issues
from quotemill.operators.sentiment import score_texts
from quotemill.session import run_concurrently
from quotemill.sources import calls, statements, transcripts
from quotemill.sources.landing import Landing
from quotemill.sources.scan import prefilter_files
from quotemill.storage.scratch import materialize, staged
from quotemill.storage.store import Change, Store

RESOURCES = ("all", "price", "fundamentals", "transcripts", "sentiment")

# Maps each Silver dataset to its table and date column.
DATASETS = {
    "price": (schemas.SILVER_PRICES, "date"),
    "quality_issues": (schemas.PRICE_ISSUES, "business_date"),
    "fundamentals": (schemas.SILVER_FUNDAMENTALS, "period_date"),
    "transcript_text": (schemas.SILVER_TEXT, "event_date"),
    "transcript_sentiment": (schemas.SILVER_SENTIMENT, "event_date"),
}

log = logging.getLogger(__name__)


class Bronze(NamedTuple):
    """Bronze inputs to the Silver build. The indexes reference files in the landing zone."""

    prices: DataFrame
    statement_index: DataFrame
    transcript_index: DataFrame

    @classmethod
    def from_store(cls, bronze: Store) -> "Bronze":
        tables = (
            schemas.BRONZE_PRICES,
            schemas.BRONZE_STATEMENTS,
            schemas.BRONZE_TRANSCRIPTS,
        )
        return cls(*map(bronze.read, tables))


def build_silver(
    silver: Store,
    bronze: Bronze,
    landing: Landing,
    scorer: DataFrame | Analyzer,
    resource: str = "all",
    read_pages: Callable[[bytes], list[str]] = pdf.read_pages,
) -> int:
    """Rebuild one resource, or all of them concurrently, and return the number of unreadable files."""
    if resource not in RESOURCES:
        raise ValueError(
            f"resource must be one of {', '.join(RESOURCES)}, got {resource!r}"
        )
    steps = {
        "price": partial(build_prices, silver, bronze.prices),
        "fundamentals": partial(
            build_fundamentals, silver, bronze.statement_index, landing.fundamental
        ),
        "transcripts": partial(
            build_transcript_text,
            silver,
            bronze.transcript_index,
            landing.transcript,
            read_pages,
        ),
        "sentiment": partial(build_sentiment, silver, scorer),
    }

    def chain_steps(*names: str) -> Callable[[], int]:
        return lambda: sum(
            steps[name]() or 0 for name in names if resource in ("all", name)
        )

    chains = (
        chain_steps("price"),
        chain_steps("fundamentals"),
        chain_steps("transcripts", "sentiment"),
    )
    return sum(run_concurrently(silver.spark, chains))


def build_prices(
    silver: Store, price_log: DataFrame, *, check_quality: bool = True
) -> None:
    """Overwrite Silver prices with the log's latest records and, optionally, refresh their quality issues.

    An empty log leaves the prices unchanged.
    """
    with silver.change() as change:
        prices = change.replace(
            schemas.SILVER_PRICES,
            latest_prices(price_log),
            unless_empty=True,
            balanced=True,
        )
        if check_quality:
            change.replace(schemas.PRICE_ISSUES, _build_issue_log(prices))


def log_price_issues(silver: Store, prices: DataFrame) -> None:
    """Overwrite the price dataset's quality issues. Other datasets store theirs in separate directories."""
    with silver.change() as change:
        change.replace(schemas.PRICE_ISSUES, _build_issue_log(prices))


def _build_issue_log(prices: DataFrame) -> DataFrame:
    return price_quality_issues(prices).withColumn("logged_at", F.current_timestamp())


def build_fundamentals(silver: Store, index: DataFrame, files: DataFrame) -> int:
    """Overwrite the long-format statement table unless the result is empty; record and count unreadable files."""
    with silver.change() as change, staged(
        statements.parse_latest_statements(index, files), "statements"
    ) as parsed_df:
        change.replace(
            schemas.SILVER_FUNDAMENTALS,
            statements.unpivot(parsed_df),
            unless_empty=True,
        )
        file_results_df = parsed_df.withColumnRenamed("fiscal_date", "market_date")
        return _record_unreadable_files(
            change, schemas.UNREADABLE_STATEMENTS, file_results_df
        )


def build_transcript_text(
    silver: Store,
    index: DataFrame,
    files: DataFrame,
    read_pages: Callable[[bytes], list[str]] = pdf.read_pages,
    *,
    reread: bool = False,
) -> int:
    """Upsert the text of each call's latest PDF; record and count unreadable files.

    A call whose latest PDF is unreadable keeps its existing text. PDFs whose text is already stored are
    skipped unless ``reread`` is set.
    """
    with silver.change() as change:
        entries_df = transcripts.newest_entries(index)
        if silver.has(schemas.SILVER_TEXT) and not reread:
            entries_df = materialize(
                entries_df.join(
                    silver.read(schemas.SILVER_TEXT), "file_id", "left_anti"
                ),
                "entries",
            )
            files = prefilter_files(files, entries_df)
        with staged(
            transcripts.extract_text(entries_df, files, read_pages), "texts"
        ) as extracted_df:
            change.upsert(
                schemas.SILVER_TEXT, extracted_df.filter("error_message IS NULL")
            )
            return _record_unreadable_files(
                change,
                schemas.UNREADABLE_TRANSCRIPTS,
                transcripts.with_problem(extracted_df),
            )


def _record_unreadable_files(
    change: Change, table: schemas.Table, files: DataFrame
) -> int:
    unreadable_df = files.filter("error_message IS NOT NULL")
    count, _ = run_concurrently(
        files.sparkSession,
        [unreadable_df.count, partial(change.replace, table, unreadable_df)],
    )
    if count:
        log.warning("%d files could not be read; see %s", count, table.name)
    return count


def find_unreadable_files(
    landing: Landing, read_pages: Callable[[bytes], list[str]] = pdf.read_pages
) -> DataFrame:
    """Return the latest statements and PDFs that Silver cannot use. ``problem`` is ``corrupt`` or ``no_content``."""
    entries_df = transcripts.newest_entries(
        transcripts.index_rows(transcripts.inspect(landing.transcript))
    )
    validation_results = Landing(
        fundamental=statements.latest_validation_results(
            landing.fundamental
        ).withColumnRenamed("fiscal_date", "market_date"),
        transcript=transcripts.with_problem(
            transcripts.extract_text(entries_df, landing.transcript, read_pages)
        ),
    )
    return (
        validation_results.union()
        .filter("problem IS NOT NULL")
        .select("source", *schemas.UNREADABLE_TRANSCRIPTS.columns)
    )


def build_sentiment(silver: Store, scorer: DataFrame | Analyzer) -> None:
    """Score the stored transcripts with a lexicon or a Python analyzer, and overwrite the sentiment dataset."""
    with silver.change() as change:
        score_fn = score_texts if isinstance(scorer, DataFrame) else score_with_analyzer
        scores_df = score_fn(silver.read(schemas.SILVER_TEXT), scorer)
        change.replace(schemas.SILVER_SENTIMENT, scores_df, unless_empty=True)


def append_new_call_documents(
    silver: Store, call_versions_df: DataFrame, universe: DataFrame
) -> None:
    """Append a document for each call that is not yet in the library, limited to tickers in ``universe``."""
    with silver.change() as change:
        existing_keys_df = silver.read(schemas.CALL_LIBRARY).select(*schemas.CALL_KEY)
        documents_df = calls.library_documents(call_versions_df, universe)
        change.append(
            schemas.CALL_LIBRARY,
            documents_df.join(existing_keys_df, list(schemas.CALL_KEY), "left_anti"),
        )


def describe_silver(silver: Store) -> DataFrame:
    """Return the row count, distinct ticker and day counts, and date range of each Silver dataset."""
    summary_dfs = (
        silver.read(table).selectExpr(
            f"'{dataset}' AS dataset",
            "count(*) AS row_count",
            "count(DISTINCT ticker) AS tickers",
            f"count(DISTINCT {date_col}) AS days",
            f"min({date_col}) AS first_date",
            f"max({date_col}) AS last_date",
        )
        for dataset, (table, date_col) in DATASETS.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)
