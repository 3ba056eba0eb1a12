"""Detect verbatim overlap between benchmark items and training documents.

Each task builds a word-level suffix array over a shard of its documents and binary-searches it for every suffix
of every item. The items are broadcast in size-bounded chunks, so the documents are not shuffled.

Text is split on any non-alphanumeric ASCII character, and A-Z are lowercased. A window is ``window``
consecutive words of an item, or the entire item if it is shorter. Items with no words never match.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    content_hash,
    doc_id,
    broadcast_with_worker_cache,
    make_block_udf,
    text_bytes_col,
)
from quotemill.llm.kernels.arrays import to_list_array, to_struct_array
from quotemill.llm.kernels.matching import ShardSearch
from quotemill.llm.kernels.text import PUNCTUATION_SPLIT_TABLE, Words, iter_blocks
from quotemill.operators.ranks import with_prefix_sum
from quotemill.session import shuffle_partitions

DEFAULT_WINDOW = 10
BENCHMARK_CHUNK_BYTES = 8 * 1024 * 1024

_ChunkLoader = Callable[[], tuple[pa.Array, Words]]

_COVERED_WORDS_EXPR = """aggregate(matches, named_struct('covered', 0L, 'reach', 0L), (seen, match) -> named_struct(
    'covered', seen.covered + greatest(match.start + match.length - greatest(seen.reach, match.start), 0L),
    'reach', greatest(seen.reach, match.start + match.length))).covered"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW,
    lot_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Find each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids`` (as sorted
    strings) and ``matches``: every maximal verbatim match at least one window long, as ``start``, ``length``,
    ``item_id`` and ``item_start``, measured in words.

    The output has one row per row of ``docs``; null text is treated as empty. Duplicate items count once. An item
    with a null ID is matched like any other, but is omitted from ``item_ids``.
    """
    first_chunk, *other_chunks = _split_benchmark(benchmark, lot_bytes)
    result = docs.select(
        doc_id(),
        content_hash(text_bytes_col()).alias("digest"),
        _match_chunk(first_chunk, window).alias("found"),
    )
    result = result.select("doc_id", "digest", "found.*")
    if other_chunks:
        extra_matches = (
            _find_matches_by_digest(docs, other_chunks, window)
            .groupBy("digest")
            .agg(F.collect_set("match").alias("more"))
        )
        all_matches = F.concat("matches", F.coalesce("more", F.array()))
        result = result.join(extra_matches, "digest", "left").withColumn(
            "matches", all_matches
        )
    return result.withColumn("matches", F.sort_array("matches")).selectExpr(
        "doc_id",
        "n_words",
        f"{_COVERED_WORDS_EXPR} AS n_hit",
        "sort_array(array_distinct(array_compact(matches.item_id))) AS item_ids",
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW,
    lot_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, keeping all columns. Filters on the text only."""
    first_chunk, *other_chunks = _split_benchmark(benchmark, lot_bytes)
    clean_docs = docs.filter(F.size(_match_chunk(first_chunk, window)["matches"]) == 0)
    if not other_chunks:
        return clean_docs
    matched_digests = (
        _find_matches_by_digest(docs, other_chunks, window).select("digest").distinct()
    )
    return clean_docs.join(
        matched_digests,
        content_hash(text_bytes_col()) == matched_digests["digest"],
        "left_anti",
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, lot_bytes: int = BENCHMARK_CHUNK_BYTES
) -> DataFrame:
    """Find the longest verbatim match in the corpus for each ``item_id``, with no minimum length.

    Returns ``item_id``, ``length``, ``doc_id``, ``start`` and ``item_start``, measured in words. Ties are broken
    arbitrarily. An item with no matching words has length 0 and a null location.
    """

    def search_partition(
        load_chunk: _ChunkLoader, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        item_ids, items = load_chunk()
        for shard in iter_blocks(batches):
            longest = ShardSearch(
                Words.of(shard["text"], PUNCTUATION_SPLIT_TABLE), items, DEFAULT_WINDOW
            ).longest_matches()
            id_columns = {
                "item_id": item_ids.take(longest.pop("item")),
                "doc_id": shard["doc_id"].take(longest.pop("document")),
            }
            yield pa.record_batch({**id_columns, **longest})

    texts = docs.select(doc_id(), text_bytes_col())
    schema = "item_id string, doc_id long, start long, length long, item_start long"
    shard_matches = [
        texts.mapInArrow(partial(search_partition, chunk), schema)
        for chunk in _split_benchmark(benchmark, lot_bytes)
    ]
    unmatched_defaults = benchmark.selectExpr(
        "string(item_id) AS item_id", "0L AS length"
    )
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            shard_matches,
            unmatched_defaults,
        )
        .groupBy("item_id")
        .agg(
            F.max(F.struct("length", "doc_id", "start", "item_start")).alias("longest")
        )
        .select("item_id", "longest.*")
    )


def _split_benchmark(benchmark: DataFrame, lot_bytes: int) -> list[_ChunkLoader]:
    """Broadcast the items in chunks and return a loader for each chunk's item IDs and words.

    A chunk exceeds ``lot_bytes`` by at most one item. Each task holds only one chunk.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes_col()
    ).distinct()
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    bucket = F.pmod(F.xxhash64("item_id", "text"), shuffle_partitions(spark))
    items = with_prefix_sum(
        items, "before", item_bytes, [], bucket, ["item_id", "text"]
    )
    items = items.withColumn("lot", F.expr(f"before div {lot_bytes}"))
    chunks = []
    for chunk_id in [row.lot for row in items.select("lot").distinct().collect()] or [
        0
    ]:
        chunks.append(
            broadcast_with_worker_cache(
                spark, _tokenize_items, items.filter(F.col("lot") == chunk_id).toArrow()
            )
        )
    return chunks


def _tokenize_items(items: pa.Table) -> tuple[pa.Array, Words]:
    return items["item_id"].combine_chunks(), Words.of(
        items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE
    )


def _match_chunk(load_chunk: _ChunkLoader, window: int) -> Column:
    """Return a struct column with each row's ``n_words`` and its ``matches`` against one benchmark chunk."""
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")

    def search_shard(texts: pa.Array) -> pa.StructArray:
        item_ids, items = load_chunk()
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        match_columns = ShardSearch(words, items, window).maximal_matches()
        matches = to_struct_array(
            start=match_columns["start"],
            length=match_columns["length"],
            item_id=item_ids.take(match_columns["item"]),
            item_start=match_columns["item_start"],
        )
        offsets = np.searchsorted(match_columns["document"], np.arange(len(texts) + 1))
        return to_struct_array(
            n_words=words.lengths, matches=to_list_array(matches, offsets)
        )

    schema = "n_words long, matches array<struct<start long, length long, item_id string, item_start long>>"
    return make_block_udf(search_shard, schema)(text_bytes_col())


def _find_matches_by_digest(
    docs: DataFrame, chunks: list[_ChunkLoader], window: int
) -> DataFrame:
    """Return one row per ``match``, keyed by the text's ``digest``. Scans the documents once per chunk."""
    join_key = content_hash(text_bytes_col()).alias("digest")
    chunk_matches = [
        docs.select(
            join_key, F.explode(_match_chunk(chunk, window)["matches"]).alias("match")
        )
        for chunk in chunks
    ]
    return reduce(DataFrame.union, chunk_matches)
