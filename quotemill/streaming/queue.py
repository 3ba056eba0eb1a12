"""Load the files referenced by queue messages. Outcomes go to a separate table; the queue is never modified."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.jobs.bronze import (
    inspect_deliveries,
    get_last_load_id,
    load,
    build_receipts,
    filter_recognized_deliveries,
)
from quotemill.operators.keys import first_per_key, semi_join
from quotemill.operators.ranks import with_rank
from quotemill.schemas import QUEUE_OUTCOMES
from quotemill.session import shuffle_partitions
from quotemill.sources.landing import Landing
from quotemill.storage.scratch import staged
from quotemill.storage.store import Change, Store
from quotemill.streaming import runner

# Maps each message type to the source of the files it references.
MESSAGE_SOURCES = {
    "price_file": "price",
    "fundamental_file": "fundamental",
    "transcript_file": "transcript",
}

_FILE_KEY = ["source", "path"]
_MAX_BROADCAST_MESSAGES = 100_000


def start_queue_consumer(
    bronze: Store,
    messages_df: DataFrame,
    landing_factory: Callable[[], Landing],
    batch_size: int = 100,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start a streaming query that runs ``consume`` on each micro-batch of messages.

    ``landing_factory`` is called for every micro-batch, so that newly landed files are picked up.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, got {batch_size}")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        consume(bronze, batch_df, landing_factory(), batch_size)

    pending_df = messages_df.filter("status = 'PENDING'")
    return (
        runner.create_stream_writer(pending_df, bronze, "queue", poll_seconds)
        .foreachBatch(process_batch)
        .start()
    )


def consume(
    bronze: Store, messages_df: DataFrame, landing: Landing, batch_size: int = 100
) -> int:
    """Process the pending messages that have no outcome yet, and return their count.

    Messages are sorted once, oldest first, and each batch of ``batch_size`` becomes one Bronze load. The file
    tables are searched once for all batches. Outcomes are committed atomically with the loaded rows, so no
    message is ever processed twice.
    """
    with bronze.change() as change:
        pending_df = messages_df.filter("status = 'PENDING'")
        if get_last_load_id(change):
            pending_df = pending_df.join(
                bronze.read(QUEUE_OUTCOMES).select("id"), "id", "left_anti"
            )
        with staged(_parse_messages(pending_df), "notices") as parsed_df:
            count = parsed_df.count()
            if count:
                _process_messages(
                    change,
                    parsed_df,
                    landing,
                    batch_size,
                    few=count <= _MAX_BROADCAST_MESSAGES,
                )
    return count


def unannounced_files(messages_df: DataFrame, landing: Landing) -> DataFrame:
    """Return the recognized files that no well-formed message references, which the queue will never load."""
    grouped_files = (
        filter_recognized_deliveries(landing.without_content())
        .union()
        .groupBy(*_FILE_KEY)
    )
    delivered_df = grouped_files.agg(
        F.count("*").alias("deliveries"), F.max("modified_at").alias("last_modified_at")
    )
    referenced_df = (
        _parse_messages(messages_df)
        .groupBy(*_FILE_KEY)
        .agg(F.count("*").alias("notices"))
    )
    return (
        delivered_df.join(referenced_df, _FILE_KEY, "left")
        .filter("notices IS NULL")
        .drop("notices")
    )


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Extract each message's source and path.

    The path is null unless the payload is a JSON object with a string ``filepath``.
    """
    # from_json stops after the first value and returns partial results for truncated input. Wrapping the
    # payload lets us check that it is exactly one complete JSON value.
    parsed = F.from_json(
        F.concat(F.lit('{"bodies":['), "payload", F.lit('],"is_whole":true}')),
        "bodies array<struct<filepath variant>>, is_whole boolean",
        {"allowSingleQuotes": "false"},
    )
    source_map = F.create_map(
        *(F.lit(name) for pair in MESSAGE_SOURCES.items() for name in pair)
    )
    filepath_sql = "IF(parsed.is_whole AND size(parsed.bodies) = 1, parsed.bodies[0].filepath, NULL)"
    return messages_df.withColumn("parsed", parsed).select(
        F.col("id").alias("message_id"),
        "created_at",
        "msg_type",
        F.try_element_at(source_map, F.col("msg_type")).alias("source"),
        F.expr(
            f"IF(schema_of_variant({filepath_sql}) = 'STRING', string({filepath_sql}), NULL) AS path"
        ),
    )


def _process_messages(
    change: Change, parsed_df: DataFrame, landing: Landing, batch_size: int, few: bool
) -> None:
    """Load the latest delivery of each message's file, and record the outcomes.

    Each file is parsed once, however many messages reference it. Messages are salted to avoid join skew, and
    the file's receipt is replicated only to the salt values that occur. If ``few`` is true, the messages are
    broadcast to prefilter the file listing.
    """
    salted_df = parsed_df.withColumn(
        "salt",
        F.pmod(F.hash("message_id"), F.lit(shuffle_partitions(change.store.spark))),
    )
    salted_keys_df = salted_df.select(*_FILE_KEY, "salt").distinct()
    listing_df = landing.without_content().union()
    if few:
        listing_df = listing_df.join(F.broadcast(parsed_df), _FILE_KEY, "left_semi")
    latest_df = first_per_key(
        listing_df, _FILE_KEY, [F.desc("modified_at"), F.desc("file_id")]
    )
    with staged(salted_keys_df.join(latest_df, _FILE_KEY), "found") as matched_df:
        referenced_files = landing.map(
            lambda source, files_df: semi_join(
                files_df, matched_df.filter(F.col("source") == source), ["file_id"]
            )
        )
        with staged(inspect_deliveries(referenced_files), "inspected") as inspected_df:
            salted_receipts_df = matched_df.join(
                build_receipts(inspected_df).drop("path", "modified_at"),
                ["source", "file_id"],
                "left",
            )
            ranked_df = with_rank(salted_df, "place", [], ["created_at", "message_id"])
            batched_df = ranked_df.withColumn(
                "batch", F.expr(f"place div {batch_size:d}")
            )
            receipts_df = batched_df.join(
                salted_receipts_df, [*_FILE_KEY, "salt"], "left"
            ).hint("rebalance", "batch")
            with staged(receipts_df, "receipts") as processed_df:
                load(
                    change,
                    inspected_df,
                    processed_df.filter("status IS NOT NULL"),
                    {QUEUE_OUTCOMES: _build_outcomes(processed_df)},
                )


def _build_outcomes(processed_df: DataFrame) -> DataFrame:
    failure_reason = (
        F.when(F.col("path").isNull(), "bad_payload")
        .when(F.col("source").isNull(), "unknown_type")
        .when(F.col("file_id").isNull(), "missing_file")
        .when(~F.col("status").eqNullSafe("SUCCESS"), "bad_file")
    )
    return processed_df.withColumn("reason", failure_reason).selectExpr(
        "message_id AS id",
        "batch",
        "msg_type",
        "path AS filepath",
        "IF(reason IS NULL, 'DONE', 'FAILED') AS status",
        "reason",
        "coalesce(rows_loaded, 0) AS rows_loaded",
        "coalesce(error_message, replace(reason, '_', ' ')) AS error_message",
        "current_timestamp() AS consumed_at",
    )
