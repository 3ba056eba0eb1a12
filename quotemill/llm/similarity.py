"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Under any global ordering of shingles, similar sets share a shingle in their prefixes. Candidate pairs are
generated from the rarest-first ordering and must pass the prefix filter under every other ordering before
their overlap is computed. Shingles are compared by their 64-bit hashes.

Clusters of duplicates are not expanded into all pairs. Identical sets are deduplicated before the join. Sets
that share a prefix shingle are then compared with a pivot, the most typical set among them, and with each
other only if the pivot comparisons have not already connected them.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quotemill.llm.frames import Scratch, doc_id, saved, text_bytes_col
from quotemill.llm.kernels.arrays import row_sums
from quotemill.llm.kernels.shingles import (
    build_prefix_filter_entry,
    min_required_overlap,
    compute_shingle_sets,
)
from quotemill.llm.shared_keys import SharedKeys, map_with_shared_keys
from quotemill.operators.components import connected_components
from quotemill.operators.keys import first_per_key, aggregate_per_key

SETS_PER_SLICE = 1024
_BYTES_PER_WORD = 6
_SHINGLE_SET_SCHEMA = "digest binary, commonness double, shared array<long>, prefix array<long>, prefix_starts array<int>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match when the Jaccard index of their shingle sets is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words. Words are split on ASCII whitespace, and A-Z are
    lowercased. A shorter text is a single shingle, and a text with no words matches nothing. ``orders``, the
    number of global orderings, affects only performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    orders: int = 4

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.orders < 1:
            raise ValueError(f"out of range: {self}")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(
        self,
        overlap: Column,
        size: str = "a.n_shingles",
        other_size: str = "b.n_shingles",
    ) -> Column:
        """Return whether two sets of the given sizes meet the threshold with ``overlap`` shingles in common."""
        union = F.col(size) + F.col(other_size) - overlap
        return (
            overlap.cast("long") * self.ratio.denominator
            >= union * self.ratio.numerator
        )


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    There is one output row per input row. A null text has no shingles. Rows with the same id form a single node,
    which matches through any of their texts. A row with a null id matches nothing and has a null ``component_id``.
    """
    with Scratch(docs.sparkSession) as scratch:
        members, sets = _build_distinct_shingle_sets(docs, config, scratch)
        components = _find_connected_components(sets, config, scratch)
        joined = members.join(components, "id", "left")
        return saved(
            joined.select(
                "doc_id", "n_shingles", F.coalesce("parent", "id").alias("component_id")
            ),
            "groups",
        )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs, for callers that need more than groups. The output can be quadratic in group size.

    Returns the membership (``doc_id`` and ``representative``, the smallest id with the same shingle set) and the
    pairs of representatives (``first``, ``second``, ``jaccard``, with ``first < second``). Nulls and duplicate ids
    are handled as in ``find_similar_groups``.
    """
    with Scratch(docs.sparkSession) as scratch:
        members, sets = _build_distinct_shingle_sets(docs, config, scratch)
        candidates = _find_cross_label_candidates(
            _build_postings(sets.withColumn("label", F.col("id"))), config, scratch
        )
        pairs = _verify_candidates(candidates, sets, config).toDF(
            "first", "second", "jaccard", "commonness"
        )
        return (
            saved(members.selectExpr("doc_id", "id AS representative"), "members"),
            saved(
                pairs.groupBy("first", "second").agg(F.max("jaccard").alias("jaccard")),
                "links",
            ),
        )


def deduplicate_by_similarity(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similar_groups``, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are all kept.
    """
    canonical_ids = (
        find_similar_groups(docs, config)
        .where("doc_id = component_id")
        .select("doc_id")
        .distinct()
    )
    rows = docs.select(doc_id(), F.struct("*").alias("row"))
    deduplicated = first_per_key(
        rows.where("doc_id IS NOT NULL"), ["doc_id"], [F.col("row.text")]
    ).join(canonical_ids, "doc_id")
    return deduplicated.union(rows.where("doc_id IS NULL")).select("row.*")


def _build_distinct_shingle_sets(
    docs: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each row's representative ``id`` and the distinct shingle sets keyed by that ``id``.

    The representative is the smallest id with the same set. Sets with too few shared shingles to match are omitted.
    """
    shingle_size = config.shingle_words
    ratio = config.ratio
    n_orderings = config.orders
    set_type = to_arrow_type(StructType.fromDDL(_SHINGLE_SET_SCHEMA))

    def hash_shingles(block: pa.RecordBatch) -> np.ndarray:
        return compute_shingle_sets(block["text"], shingle_size)[0]

    def build_block_sets(block: pa.RecordBatch, shared_keys: SharedKeys) -> pa.Table:
        hashes, offsets = compute_shingle_sets(block["text"], shingle_size)
        frequencies = shared_keys.count_of(hashes)
        sizes = np.diff(offsets)
        min_overlap = np.maximum(min_required_overlap(sizes, ratio), 1)
        sets = [None] * len(block)
        for row in np.flatnonzero(row_sums(frequencies > 1, offsets) >= min_overlap):
            row_slice = slice(offsets[row], offsets[row + 1])
            sets[row] = build_prefix_filter_entry(
                hashes[row_slice], frequencies[row_slice], min_overlap[row], n_orderings
            )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "set": pa.array(sets, set_type),
            }
        )

    schema = f"doc_id long, n_shingles long, set struct<{_SHINGLE_SET_SCHEMA}>"
    with Scratch(docs.sparkSession) as stage_scratch:
        texts = docs.select(doc_id(), text_bytes_col())
        shingled = map_with_shared_keys(
            texts,
            hash_shingles,
            _BYTES_PER_WORD,
            build_block_sets,
            schema,
            stage_scratch,
        )
        doc_sets = scratch.saved(shingled, "sets")
    is_eligible = F.expr("doc_id IS NOT NULL AND set.digest IS NOT NULL")
    eligible = doc_sets.where(is_eligible).select("doc_id", "n_shingles", "set.*")
    representatives = first_per_key(eligible, ["digest"], [F.col("doc_id")])
    sets = scratch.saved(representatives.withColumnRenamed("doc_id", "id"), "sets")
    members = eligible.join(sets.select("digest", "id"), "digest").select(
        "doc_id", "n_shingles", "id"
    )
    return (
        members.union(
            doc_sets.where(~is_eligible).select("doc_id", "n_shingles", "doc_id")
        ),
        sets,
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode each set's first prefix into a row per ``shingle``. ``left`` counts its shingles from that position on."""
    exploded = (
        sets.select("*", F.size("shared").alias("left"))
        .drop("shared")
        .select("*", F.posexplode("prefix"))
    )
    return exploded.withColumns(
        {"shingle": F.col("col"), "left": F.col("left") - F.col("pos")}
    )


def _find_connected_components(
    sets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``id`` and ``parent``, the smallest id in its component, for every set that has a match."""
    postings = scratch.saved(
        _build_postings(sets).select(
            "shingle", "id", "n_shingles", "left", "commonness"
        ),
        "postings",
    )
    pivot_agg = F.max(F.struct("commonness", "id", "n_shingles", "left")).alias("b")
    pivots = aggregate_per_key(
        postings,
        "shingle",
        pivot_agg,
        F.expr("count(*) AS size"),
        F.expr("min(n_shingles) AS fewest"),
    )
    # Prune sets with too few remaining shingles to match even the smallest in their group, e.g. a quote with a long comment.
    can_reach_threshold = config.is_reached(F.col("left"), "n_shingles", "fewest")
    non_pivots = (
        postings.join(pivots.where("size > 1"), "shingle")
        .where("id != b.id")
        .where(can_reach_threshold)
    )
    non_pivots = scratch.saved(non_pivots, "postings")

    pivot_candidates = (
        non_pivots.alias("a")
        .where(config.is_reached(F.least("a.left", "b.left")))
        .select("a.id", "b.id")
    )
    pivot_edges = _verify_candidates(
        pivot_candidates.toDF("id", "pivot").distinct(), sets, config
    )
    pivot_edges = scratch.saved(
        pivot_edges.toDF("id", "pivot", "jaccard", "commonness"), "links"
    )
    labels = pivot_edges.groupBy("id").agg(
        F.max_by("pivot", F.struct("commonness", "pivot")).alias("label")
    )
    labelled = (
        non_pivots.where("size > 2")
        .join(labels, "id", "left")
        .withColumn("label", F.coalesce("label", "id"))
    )
    cross_label_edges = _verify_candidates(
        _find_cross_label_candidates(labelled, config, scratch), sets, config
    )

    edges = (
        pivot_edges.union(cross_label_edges)
        .select("id", "pivot")
        .toDF("node", "parent")
    )
    return connected_components(edges).toDF("id", "parent")


def _find_cross_label_candidates(
    postings: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return candidate pairs of sets with different labels. A shingle's most frequent label is never self-joined.

    Each shingle's postings are salted into slices to spread its comparisons across many tasks.
    """
    label_stats = aggregate_per_key(
        postings.groupBy("shingle", "label").count(),
        "shingle",
        F.count("*").alias("labels"),
        F.max_by("label", F.struct("count", "label")).alias("commonest"),
        F.ceil(F.sum("count") / SETS_PER_SLICE).alias("slices"),
    )
    postings = postings.select("shingle", "id", "n_shingles", "left", "label")
    postings = scratch.saved(
        postings.join(label_stats.where("labels > 1"), "shingle"), "postings"
    )
    probes = postings.where("label != commonest").withColumn(
        "slice", F.expr("explode(sequence(0L, slices - 1))")
    )
    salted = postings.withColumn("slice", F.pmod(F.xxhash64("id"), "slices"))
    return (
        probes.alias("a")
        .join(salted.alias("b"), ["shingle", "slice"])
        .where("b.label = b.commonest OR a.label < b.label")
        .where(config.is_reached(F.least("a.left", "b.left")))
        .select(F.least("a.id", "b.id"), F.greatest("a.id", "b.id"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the id pairs that meet the threshold, with their Jaccard index and the second set's ``commonness``."""
    sets = sets.select(
        "id",
        "n_shingles",
        "commonness",
        "shared",
        "prefix_starts",
        F.size("prefix").alias("length"),
    )

    def get_prefix(side: str, start: Column) -> Column:
        shared = F.col(f"{side}.shared")
        length = F.col(f"{side}.length")
        wrapped_length = F.greatest(start + length - F.size(shared), F.lit(0))
        return F.concat(
            F.slice(shared, start + 1, length), F.slice(shared, 1, wrapped_length)
        )

    def prefixes_overlap(start_a: Column, start_b: Column) -> Column:
        return (
            F.size(
                F.array_intersect(get_prefix("a", start_a), get_prefix("b", start_b))
            )
            > 0
        )

    passes_prefix_filters = ~F.array_contains(
        F.zip_with("a.prefix_starts", "b.prefix_starts", prefixes_overlap), False
    )
    overlap = F.when(
        passes_prefix_filters,
        F.array(F.size(F.array_intersect("a.shared", "b.shared"))),
    )
    return (
        candidates.toDF("first", "second")
        .join(sets.alias("a"), F.col("first") == F.col("a.id"))
        .join(sets.alias("b"), F.col("second") == F.col("b.id"))
        .withColumn("overlap", F.explode(overlap))
        .where(config.is_reached(F.col("overlap")))
        .selectExpr(
            "first",
            "second",
            "overlap / (a.n_shingles + b.n_shingles - overlap)",
            "b.commonness",
        )
    )
