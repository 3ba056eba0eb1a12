"""Load, build, verify and query a lake of equity-market data."""

import argparse
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill import plans, schemas
from quotemill.api import MarketQueries
from quotemill.gold import Gold
from quotemill.jobs import bronze, gold, silver
from quotemill.jobs.health import HealthReport
from quotemill.jobs.lake import Lake, StageFailed, run_lake_pipeline
from quotemill.operators.english import english_lexicon
from quotemill.session import build_session
from quotemill.sources import companies, price_archive
from quotemill.sources.landing import Landing, read_profile_files
from quotemill.storage.folders import Folder
from quotemill.storage.store import DEFAULT_PERIOD, PERIODS, empty_dataframe
from quotemill.streaming import prices
from quotemill.streaming.ingest import start_folder_watch
from quotemill.streaming.queue import start_queue_consumer

# Maps each streaming price job to its start function and target layer.
_LIVE_JOBS = {
    "silver_prices": (prices.start_silver_prices, "silver"),
    "quality_alerts": (prices.start_quality_alerts, "silver"),
    "feed_monitor": (prices.start_feed_monitor, "silver"),
    "market_summary": (prices.start_market_summary, "gold"),
}


class Commands:
    """CLI command handlers, one method per subcommand. Each returns an exit code, or ``None`` on success."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def ingest(self) -> None:
        """Load new files from the landing folder into Bronze, once or continuously."""
        if self.options.poll_seconds is None:
            print(bronze.ingest_available(self._lake().bronze, self._landing()))
        else:
            _await_termination(
                start_folder_watch(
                    self._lake().bronze, self.options.landing, self.options.poll_seconds
                )
            )

    def queue(self) -> None:
        """Load the files referenced by pending queue messages, until the queue is drained or continuously."""
        messages_df = self.spark.readStream.schema(schemas.QUEUE_MESSAGES.ddl).parquet(
            self.options.messages
        )
        consumer_args = self.options.batch_size, self.options.poll_seconds
        _await_termination(
            start_queue_consumer(
                self._lake().bronze, messages_df, self._landing, *consumer_args
            )
        )

    def backfill(self) -> None:
        """Backfill a date range from the bulk price CSV and the landing folder, resuming from the last run."""
        archive_df = price_archive.price_history(
            price_archive.read_archive_lines(self.spark, self.options.archive)
        )
        loaded = bronze.backfill(
            self._lake().bronze,
            archive_df,
            self._landing(),
            self.options.start,
            self.options.end,
        )
        print(
            f"loaded through {self.options.end}"
            if loaded
            else "the range was loaded before"
        )

    def stream(self) -> None:
        """Incrementally update a live table from Bronze prices, until caught up or continuously."""
        lake, (start_job, layer) = self._lake(), _LIVE_JOBS[self.options.job]
        _await_termination(
            start_job(
                getattr(lake, layer),
                lake.bronze.stream(schemas.BRONZE_PRICES),
                self.options.poll_seconds,
            )
        )

    def silver(self) -> None:
        """Rebuild Silver from Bronze."""
        lake = self._lake()
        inputs = silver.Bronze.from_store(lake.bronze), self._landing(), self._lexicon()
        print(
            f"{silver.build_silver(lake.silver, *inputs, self.options.resource)} unreadable files"
        )
        silver.describe_silver(lake.silver).show(truncate=False)

    def gold(self) -> int:
        """Rebuild Gold from Silver."""
        lake = self._lake()
        return self._show_health(
            gold.build_gold(lake.gold, lake.silver, *self._companies())
        )

    def verify(self) -> int:
        """Validate the Gold tables and views without rebuilding them."""
        return self._show_health(gold.verify_gold(self._lake().gold))

    def run(self) -> int:
        """Run the full pipeline, from landing folder ingestion to Gold verification."""
        try:
            outcomes = run_lake_pipeline(
                self._lake(), self._landing(), self._lexicon(), *self._companies()
            )
        except StageFailed as exc:
            outcomes = exc.outcomes
        for outcome in outcomes:
            print(
                f"{outcome.stage:<8}{outcome.status:<8}{outcome.seconds:7.1f} s  {outcome.detail}"
            )
        return int(any(outcome.status != "OK" for outcome in outcomes))

    def sql(self) -> None:
        """Run SQL with positional parameters over the Gold tables and views."""
        queries = MarketQueries(Gold.stored(self._lake().gold))
        self._deliver(queries.sql(self.options.statement, self.options.parameters))

    def facts(self) -> None:
        """Query stored Gold for daily prices in a date range, with risk, trend, revenue and call sentiment."""
        queries = MarketQueries(Gold.stored(self._lake().gold))
        self._deliver(
            queries.get_daily_facts(
                self.options.start, self.options.end, self.options.ticker
            )
        )

    def query(self) -> None:
        """Run a predefined query on a folder of source tables."""
        self._deliver(
            plans.catalog()[self.options.name](self.spark, self.options.data_dir)
        )

    def _lake(self) -> Lake:
        return Lake.at(self.spark, self.options.lake, self.options.period)

    def _landing(self) -> Landing:
        return Landing.from_folder(self.spark, self.options.landing)

    def _lexicon(self) -> DataFrame:
        if self.options.lexicon is None:
            return english_lexicon(self.spark)
        return self.spark.read.schema(schemas.SENTIMENT_LEXICON.ddl).parquet(
            self.options.lexicon
        )

    def _companies(self) -> tuple[DataFrame, DataFrame]:
        root = self.options.landing
        tickers_df = empty_dataframe(self.spark, schemas.TICKER_LIST)
        if Folder(self.spark, root).exists("tickers.csv"):
            tickers_df = companies.read_ticker_file(self.spark, f"{root}/tickers.csv")
        return companies.company_profiles(
            read_profile_files(self.spark, root)
        ), companies.listed_tickers(tickers_df)

    def _show_health(self, report: HealthReport) -> int:
        report.to_frame(self.spark).show(truncate=False)
        print(report.verdict)
        return int(bool(report.failures))

    def _deliver(self, result_df: DataFrame) -> None:
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(truncate=60)


def _await_termination(query: StreamingQuery) -> None:
    """Block until the streaming query terminates, stopping it on Ctrl-C."""
    try:
        while query.isActive:
            time.sleep(0.2)
    except KeyboardInterrupt:
        query.stop()
    query.awaitTermination()


_ARGUMENTS = {
    "lake": {"help": "folder that holds bronze, silver and gold"},
    "landing": {
        "help": "folder with prices, fundamentals, archive, transcripts, profiles and tickers.csv"
    },
    "messages": {"help": "folder of Parquet files with queue messages"},
    "archive": {"help": "the bulk price CSV"},
    "start": {"help": "first day, YYYY-MM-DD"},
    "end": {"help": "last day, YYYY-MM-DD"},
    "job": {"choices": _LIVE_JOBS},
    "statement": {"help": "SQL text, with ? for each parameter"},
    "parameters": {"nargs": "*"},
    "name": {
        "choices": sorted(plans.catalog()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of source tables in Parquet"},
    "--poll-seconds": {
        "type": float,
        "help": "keep running, and look for new input this often",
    },
    "--batch-size": {
        "type": int,
        "default": 100,
        "help": "messages per Bronze load (default 100)",
    },
    "--ticker": {"help": "only this ticker"},
    "--resource": {"choices": silver.RESOURCES, "default": "all"},
    "--lexicon": {
        "help": "Parquet word list for sentiment (default: built-in general English)"
    },
    "--output": {
        "help": "write the whole result to this new folder as Parquet, instead of showing its first rows"
    },
}

_COMMANDS = {
    Commands.ingest: "lake landing --poll-seconds",
    Commands.queue: "lake landing messages --batch-size --poll-seconds",
    Commands.backfill: "lake landing archive start end",
    Commands.stream: "lake job --poll-seconds",
    Commands.silver: "lake landing --resource --lexicon",
    Commands.gold: "lake landing",
    Commands.verify: "lake",
    Commands.run: "lake landing --lexicon",
    Commands.sql: "lake statement parameters --output",
    Commands.facts: "lake start end --ticker --output",
    Commands.query: "name data_dir --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    parser.add_argument(
        "--period",
        choices=PERIODS,
        default=DEFAULT_PERIOD,
        help="how a new lake is partitioned",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    return options.command(Commands(build_session(), options)) or 0
