"""Run health checks on stored tables without rebuilding them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from quotemill.session import run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)


class TableCheck(NamedTuple):
    """Health check result for one table. ``status`` is OK, EMPTY, or ERROR if unreadable; EMPTY is not a failure."""

    table_name: str
    row_count: int | None
    status: str
    missing_columns: str | None
    passed: bool


class HealthReport(NamedTuple):
    """Health check results for a set of tables."""

    checks: list[TableCheck]

    @property
    def failures(self) -> list[str]:
        """Names of the tables that failed their check; empty if all passed."""
        return [check.table_name for check in self.checks if not check.passed]

    @property
    def verdict(self) -> str:
        return (
            f"failed: {', '.join(self.failures)}"
            if self.failures
            else f"all {len(self.checks)} checks passed"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "table_name string, row_count bigint, status string, missing_columns string, passed boolean"
        return create_local_dataframe(spark, self.checks, schema)


def check_tables(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    expected_columns: Mapping[str, Sequence[str]],
) -> HealthReport:
    """Count each table's rows and check for missing columns. An unreadable table does not stop the other checks."""
    report = HealthReport(
        run_concurrently(
            spark,
            (partial(_check_table, read, *item) for item in expected_columns.items()),
        )
    )
    log.info(report.verdict)
    return report


def _check_table(
    read: Callable[[str], DataFrame], name: str, expected: Sequence[str]
) -> TableCheck:
    try:
        df = read(name)
        actual_columns = set(df.columns)
        row_count = df.count()
    except (PySparkException, Py4JJavaError, LookupError, OSError) as error:
        log.warning("cannot read %s: %s", name, str(error).partition("\n")[0])
        return TableCheck(name, None, "ERROR", None, False)
    missing_columns = ",".join(
        column for column in expected if column not in actual_columns
    )
    return TableCheck(
        name,
        row_count,
        "OK" if row_count else "EMPTY",
        missing_columns,
        not missing_columns,
    )
