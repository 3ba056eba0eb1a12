"""Match streaming earnings calls to streaming prices by ticker and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.keys import ticker_day_sort_key
from quotemill.operators.prices import VERSION_ORDER
from quotemill.operators.sentiment import score_texts, sentiment_bucket
from quotemill.schemas import CALL_KEY, LIVE_CALL_PAIRS
from quotemill.sources.calls import parse_call_transcripts
from quotemill.storage.store import Change, Store, conform_to_schema
from quotemill.streaming import runner


def start_call_reactions(
    gold: Store,
    transcripts: DataFrame,
    prices: DataFrame,
    lexicon: DataFrame,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain one row per ticker and date with the sentiment of the call's first version and the latest price.

    A stream-stream join would delay a call until the watermark passed and could not update it afterwards. Instead,
    each stream upserts its own columns as data arrives, and a higher-precedence version overwrites them.
    """
    quotes = prices.filter("ticker IS NOT NULL").withColumnRenamed("date", "event_date")
    events = conform_to_schema(quotes, LIVE_CALL_PAIRS).unionByName(
        parse_call_transcripts(transcripts), allowMissingColumns=True
    )
    is_call = F.col("call_id").isNotNull()

    def merge_calls_and_prices(existing: DataFrame, batch: DataFrame) -> DataFrame:
        scored_calls = score_texts(
            batch.filter(is_call), lexicon, (*CALL_KEY, "call_id")
        )
        return (
            existing.unionByName(conform_to_schema(scored_calls, LIVE_CALL_PAIRS))
            .unionByName(conform_to_schema(batch.filter(~is_call), LIVE_CALL_PAIRS))
            .groupBy(ticker_day_sort_key("event_date"), *CALL_KEY)
            .agg(
                F.min(F.when(is_call, F.struct("call_id", "sentiment_polarity"))).alias(
                    "call"
                ),
                F.max(F.struct(*VERSION_ORDER, "close", "volume")).alias("quote"),
            )
            .select(*CALL_KEY, "call.*", "quote.*")
        )

    def process_batch(change: Change, batch: DataFrame) -> None:
        change.merge(LIVE_CALL_PAIRS, batch, merge_calls_and_prices)

    return runner.start(events, gold, "call_reactions", process_batch, poll_seconds)


def read_call_reactions(gold: Store) -> DataFrame:
    """Read the calls processed so far. Close and volume are null until a matching price arrives."""
    return (
        gold.read(LIVE_CALL_PAIRS)
        .filter("call_id IS NOT NULL")
        .select(
            *CALL_KEY,
            "call_id",
            "sentiment_polarity",
            sentiment_bucket(),
            F.col("close").alias("close_on_event"),
            F.col("volume").alias("volume_on_event"),
        )
    )
