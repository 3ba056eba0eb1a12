"""Run the end-to-end pipeline from landing files through Bronze and Silver to a verified Gold layer."""

import logging
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.bronze import create_bronze_tables, ingest_available
from quotemill.jobs.gold import build_gold
from quotemill.jobs.silver import Bronze, build_silver
from quotemill.kernels import pdf
from quotemill.sources.landing import Landing
from quotemill.storage.store import DEFAULT_PERIOD, Store

log = logging.getLogger(__name__)


class Lake(NamedTuple):
    """Stores for the Bronze, Silver and Gold layers."""

    bronze: Store
    silver: Store
    gold: Store

    @classmethod
    def at(cls, spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> "Lake":
        """Return a lake with each layer stored at ``<root>/<layer>``."""
        return cls(*(Store(spark, f"{root}/{layer}", period) for layer in cls._fields))

    @classmethod
    def scratch(cls, spark: SparkSession, period: str = DEFAULT_PERIOD) -> "Lake":
        """Create an empty temporary lake for the lifetime of the Spark application."""
        return cls(*(Store.scratch(spark, layer, period) for layer in cls._fields))


class StageResult(NamedTuple):
    """Result of a pipeline stage. ``status`` is OK, FAILED, or SKIPPED after an earlier failure."""

    stage: str
    status: str
    seconds: float
    detail: str


class StageFailed(RuntimeError):
    """Raised when a stage fails and later stages are skipped. ``outcomes`` has one entry per stage."""

    def __init__(self, outcomes: list[StageResult]):
        super().__init__(
            "; ".join(
                f"{outcome.stage} {outcome.status} {outcome.detail}".strip()
                for outcome in outcomes
            )
        )
        self.outcomes = outcomes


def run_lake_pipeline(
    lake: Lake,
    landing: Landing,
    lexicon: DataFrame,
    profiles: DataFrame,
    listed: DataFrame,
    price_log: str | None = None,
    read_pages: Callable[[bytes], list[str]] = pdf.read_pages,
) -> list[StageResult]:
    """Run all stages in order and return their results. ``price_log`` is an optional Parquet path to seed Bronze."""

    def run_bronze() -> str:
        create_bronze_tables(lake.bronze, price_log)
        report = ingest_available(lake.bronze, landing)
        return f"{report.rows_loaded} rows from {report.files} files, of which {report.failed_files} failed"

    def run_silver() -> str:
        unreadable_count = build_silver(
            lake.silver,
            Bronze.from_store(lake.bronze),
            landing,
            lexicon,
            read_pages=read_pages,
        )
        return f"{unreadable_count} unreadable files"

    def run_gold() -> str:
        return f"{len(build_gold(lake.gold, lake.silver, profiles, listed).checks)} objects verified"

    return _run_stages({"bronze": run_bronze, "silver": run_silver, "gold": run_gold})


def _run_stages(stages: dict[str, Callable[[], str]]) -> list[StageResult]:
    outcomes = {name: StageResult(name, "SKIPPED", 0.0, "") for name in stages}
    for name, stage in stages.items():
        start_time = time.monotonic()
        try:
            detail = stage()
        except Exception as error:
            outcomes[name] = StageResult(
                name, "FAILED", time.monotonic() - start_time, str(error)
            )
            raise StageFailed(list(outcomes.values())) from error
        outcomes[name] = StageResult(name, "OK", time.monotonic() - start_time, detail)
        log.info("%s: %s in %.1f s, %s", *outcomes[name])
    return list(outcomes.values())
