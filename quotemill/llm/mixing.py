"""Mix sources to target weights, interleaved so that any contiguous range has roughly the target proportions.

Each source's documents are randomly ordered into one stream of words, reshuffled on each pass over the source, and
the stream is split into fixed-size blocks. A van der Corput sequence assigns the output slots to the sources,
and a source's n-th slot gets its n-th block. Only ids and sizes are shuffled, and no rows are collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    content_hash,
    doc_id,
    saved,
    text_bytes_col,
    sum_column,
    text_col,
)
from quotemill.operators.keys import left_join_lookup
from quotemill.operators.ranks import with_rank, with_prefix_sum
from quotemill.session import shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POINTS_PER_CELL = 256


def _source_col() -> Column:
    return F.col("source").cast("string").alias("source")


def _row_key() -> Column:
    """Return a hash of ``doc_id``, ``source`` and ``text``. Rows with equal keys are interchangeable in the mix."""
    return content_hash(
        F.to_json(
            F.struct(
                doc_id(), _source_col(), content_hash(text_bytes_col()).alias("text")
            )
        )
    )


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` (word count) and join keys for each row of ``docs``.

    A null or blank text has size 0, and a null source is treated as a source of its own.
    """
    size = F.regexp_count(text_col(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    keys = F.monotonically_increasing_id().alias("row"), _row_key().alias("identity")
    return saved(docs.select(doc_id(), _source_col(), size, *keys), "sizes")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = saved(
        sizes.select("source").distinct().withColumn("is_null", F.isnull("source")),
        "sources",
    )
    ranked = with_rank(sources, "rank", [], ["is_null", "source"])
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(cycle)).cast("int")).alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int | None = None, max_passes: int = 3
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``, its weighted share of ``budget`` words (default: all words).

    Targets are capped at ``max_passes`` times the source's size, and the excess is redistributed until none exceeds
    its cap. A source without a positive weight gets a target of 0; duplicate weights for a source are summed.
    """
    weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(_source_col())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = left_join_lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
    )
    sources = saved(
        sources.withColumn("weight", F.expr("coalesce(double(weight), 0D)")),
        "source-sizes",
    )
    budget = sum_column(sources, "source_size") if budget is None else budget
    cap = F.col("source_size") * max_passes
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight


def build_mix_schedule(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the mix as document chunks: ``n_words`` words from ``first_word``, placed at ``offset`` in block ``slot``.

    Also returns ``source``, ``doc_id``, ``row`` and ``pass``. Read it in slot and offset order; slot numbers have gaps.
    Each source contributes exactly its target, rounded to whole words, so only its last block may be partial. The
    result depends only on the rows and the seed, not on partitioning.
    """
    if block_words < 1:
        raise ValueError(f"block_words must be positive, not {block_words}")
    sources = _assign_block_ranges(targets, block_words)
    slots = _assign_slots(sources)
    stream_end = "least(start + size, words)"
    first_block, last_block = (
        F.expr(f"{position} div {block_words}")
        for position in ("start", f"({stream_end} - 1)")
    )
    chunks = (
        _build_source_streams(sizes, sources, seed)
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("piece_start", F.expr(f"greatest(start, block * {block_words})"))
    )
    return chunks.join(slots, ["first_point", "block"]).selectExpr(
        "slot",
        f"piece_start % {block_words} AS offset",
        "source",
        "doc_id",
        "row",
        "pass",
        "piece_start - start AS first_word",
        f"least({stream_end}, (block + 1) * {block_words}) - piece_start AS n_words",
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words sampled from the row across all passes) to ``sizes``."""
    sampled_counts = schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return left_join_lookup(
        sizes.join(sampled_counts, "row", "left").fillna(0, "taken"),
        targets,
        ["source"],
    )


def resample_documents(docs: DataFrame, sampled_counts: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as many times as the mix samples it, keeping all columns.

    A document truncated by its source's target counts if at least half of it is sampled. Rows without words are
    dropped. Rows with the same id, source and text are each repeated by their rounded mean sample count.
    """
    repeat_counts = (
        sampled_counts.filter("size > 0")
        .groupBy("identity")
        .agg(F.expr("int(round(avg(taken / size))) AS times"))
    )
    repeats = repeat_counts.filter("times > 0").select(
        "identity", F.explode(F.sequence(F.lit(1), "times"))
    )
    return docs.join(repeats, _row_key() == repeats["identity"]).select(docs["*"])


def _hash_range_bucket(df: DataFrame, column: str) -> Column:
    """Bucket a 64-bit hash column into equal-width ranges, several per shuffle partition."""
    return F.shiftright(
        column, 64 - (4 * shuffle_partitions(df.sparkSession)).bit_length()
    )


def _assign_block_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each source a contiguous range of ``blocks`` points from ``first_point``, its cumulative block offset."""
    sources = targets.selectExpr(
        "source",
        "source_size",
        "bigint(round(target)) AS words",
        "xxhash64(source) AS draw",
    )
    sources = sources.filter("words > 0").withColumn(
        "blocks", F.expr(f"(words - 1) div {block_words} + 1")
    )
    bucket = _hash_range_bucket(sources, "draw")
    return saved(
        with_prefix_sum(
            sources, "first_point", F.col("blocks"), [], bucket, ["draw", "source"]
        ),
        "shares",
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Return each ``slot`` with its source's ``first_point`` and its rank within that source as ``block``.

    The first 2^n van der Corput points are all multiples of 2^-n, so each source gets exactly its number of slots.
    """
    spark = sources.sparkSession
    num_blocks = sum_column(sources, "blocks")
    num_bits = max(num_blocks - 1, 1).bit_length()
    bit_reversal_expr = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )
    points = spark.range(0, 1 << num_bits, 1, shuffle_partitions(spark)).selectExpr(
        "id AS slot", f"{bit_reversal_expr} AS point"
    )
    points = points.filter(F.col("point") < num_blocks).withColumn(
        "cell", F.expr(f"point div {_POINTS_PER_CELL}")
    )
    cells_expr = f"sequence(first_point div {_POINTS_PER_CELL}, (first_point + blocks - 1) div {_POINTS_PER_CELL})"
    assigned = points.join(
        sources.selectExpr("first_point", "blocks", f"explode({cells_expr}) AS cell"),
        "cell",
    )
    assigned = assigned.filter(
        "point >= first_point AND point < first_point + blocks"
    ).select("slot", "first_point")
    bucket = F.shiftright(
        "slot", max(num_bits - (4 * shuffle_partitions(spark)).bit_length(), 0)
    )
    return with_prefix_sum(
        assigned, "block", F.lit(1), ["first_point"], bucket, ["slot"]
    )


def _build_source_streams(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled document and pass, with its ``start`` offset in its source's word stream."""
    passes = (
        left_join_lookup(sizes.filter("size > 0"), sources.drop("draw"), ["source"])
        .withColumn(
            "pass", F.expr("explode(sequence(0L, (words - 1) div source_size))")
        )
        .withColumn("draw", F.xxhash64("identity", "pass", F.lit(seed)))
    )
    bucket = _hash_range_bucket(passes, "draw")
    order_by = ["draw", "identity", "row"]
    with_offsets = with_prefix_sum(
        passes, "before", F.col("size"), ["first_point", "pass"], bucket, order_by
    )
    return with_offsets.withColumn(
        "start", F.expr("pass * source_size + before")
    ).filter("start < words")
