"""I-Match fingerprints with lexicon randomization (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the mid-frequency terms. A signature is the hash of a document's sorted, distinct lexicon
terms, so it ignores word order, case, repetition, stop words and rare words. Additional signatures use random
subsets of the lexicon, and each is unaffected by an edit if its subset excludes the changed terms.

Text is split on any non-alphanumeric ASCII character, A-Z are lowercased, and each term is represented by a
64-bit hash.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    doc_id,
    broadcast_with_worker_cache,
    make_block_udf,
    saved,
    text_bytes_col,
)
from quotemill.llm.kernels.arrays import (
    find_sorted,
    lengths_to_offsets,
    row_indices,
    run_start_mask,
    splitmix64,
    to_list_array,
)
from quotemill.llm.kernels.text import PUNCTUATION_SPLIT_TABLE, Words, iter_blocks

# Fraction of the lexicon in each subset. Small subsets tolerate heavy edits, so similarity degrades gradually.
SUBSET_FRACTIONS = tuple(2.0**-power for power in range(1, 13) for _ in range(4))
MAX_BROADCAST_TERMS = 4_000_000
_ROUNDING_TOLERANCE = 1e-14


def build_idf_lexicon(
    docs: DataFrame, min_idf: float = math.log(20), max_idf: float = math.log(20_000)
) -> DataFrame:
    """Materialize ``term`` and ``idf`` for the terms with an IDF between ``min_idf`` and ``max_idf``, inclusive.

    IDF is ln(total rows / rows containing the term), counting empty and duplicate rows. The defaults keep terms
    that occur in between 1 in 20,000 and 1 in 20 rows.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            vocabulary, codes, _ = _distinct_terms(block["text"])
            yield pa.record_batch({"term": vocabulary, "rows": np.bincount(codes)})

    partial_counts = docs.select(text_bytes_col()).mapInArrow(
        count_doc_frequencies, "term long, rows long"
    )
    idf = F.log(docs.count() / F.sum("rows")).alias("idf")
    in_range = F.col("idf").between(
        min_idf - _ROUNDING_TOLERANCE, max_idf + _ROUNDING_TOLERANCE
    )
    return saved(partial_counts.groupBy("term").agg(idf).filter(in_range), "lexicon")


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return ``doc_id`` and ``signatures``: one for the full lexicon, then one per subset in ``fractions``.

    A subset's signature is null if it contains none of the document's terms. For a document with no lexicon terms,
    the first signature uses all of its terms, so that such documents do not all collide. The output has one row
    per input row; null texts, empty texts and texts with no words share a fingerprint. If the lexicon is too large
    to broadcast, this falls back to a join, which gives the same result.
    """
    terms = lexicon.select("term")
    if terms.count() > max_broadcast_terms:
        return _fingerprint_via_join(docs, terms, fractions, seed)
    get_sorted_terms = broadcast_with_worker_cache(
        docs.sparkSession, np.sort, terms.toArrow()["term"].to_numpy()
    )

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        vocabulary, codes, offsets = _distinct_terms(texts)
        return _compute_signatures(
            vocabulary[codes],
            (find_sorted(get_sorted_terms(), vocabulary) >= 0)[codes],
            offsets,
            fractions,
            seed,
        )

    return docs.select(
        doc_id(),
        make_block_udf(fingerprint_block, "array<long>")(text_bytes_col()).alias(
            "signatures"
        ),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring pairs where both are null. Equal fingerprints score 1."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a fingerprint as hyphen-separated hex signatures, rendering nulls as empty strings."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda signature: F.hex(signature)), "-", ""
        )
    )


def _fingerprint_via_join(
    docs: DataFrame, lexicon: DataFrame, fractions: Sequence[float], seed: int
) -> DataFrame:
    def extract_terms(texts: pa.Array) -> pa.Array:
        vocabulary, codes, offsets = _distinct_terms(texts)
        return to_list_array(vocabulary[codes], offsets)

    @F.arrow_udf("array<long>")
    def fingerprint_udf(flagged_terms: pa.Array) -> pa.Array:
        terms, in_lexicon = (
            field.to_numpy(zero_copy_only=False)
            for field in flagged_terms.flatten().flatten()
        )
        return _compute_signatures(
            terms,
            in_lexicon,
            lengths_to_offsets(flagged_terms.value_lengths()),
            fractions,
            seed,
        )

    terms = make_block_udf(extract_terms, "array<long>")(text_bytes_col()).alias(
        "terms"
    )
    doc_terms = saved(
        docs.select(F.monotonically_increasing_id().alias("row"), doc_id(), terms),
        "terms",
    )
    exploded = doc_terms.select("row", "doc_id", F.explode_outer("terms").alias("term"))
    joined = exploded.join(
        lexicon.distinct().withColumn("listed", F.lit(True)), "term", "left"
    )
    entries = F.collect_list(
        F.when(
            F.isnotnull("term"), F.struct("term", F.isnotnull("listed").alias("listed"))
        )
    )
    grouped = joined.groupBy("row", "doc_id").agg(F.sort_array(entries).alias("marked"))
    return grouped.select("doc_id", fingerprint_udf("marked").alias("signatures"))


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted vocabulary and each text's distinct terms, as a ragged array of ascending indices."""
    words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
    vocabulary, term_indices = np.unique(
        words.vocabulary_hashes().view(np.int64), return_inverse=True
    )
    pairs = np.sort(row_indices(words.lengths) << 32 | term_indices[words.codes])
    pairs = pairs[run_start_mask(pairs)]
    return (
        vocabulary,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
    )


def _compute_signatures(
    terms: np.ndarray,
    in_lexicon: np.ndarray,
    offsets: np.ndarray,
    fractions: Sequence[float],
    seed: int,
):
    """Compute signatures for a ragged array of sorted terms, given a lexicon membership mask."""
    has_no_lexicon_terms = (
        np.diff(np.searchsorted(np.flatnonzero(in_lexicon), offsets)) == 0
    )
    subsets = [
        np.flatnonzero(in_lexicon | np.repeat(has_no_lexicon_terms, np.diff(offsets)))
    ]
    positions = np.flatnonzero(in_lexicon)
    for fraction, salt in zip(
        fractions, np.random.default_rng(seed).integers(2**63, size=len(fractions))
    ):
        subsets.append(
            positions[splitmix64(terms[positions] ^ salt) >> 11 < fraction * 2**53]
        )
    signatures = np.empty((len(offsets) - 1, len(subsets)), np.uint64)
    null_mask = np.zeros(signatures.shape, bool)
    for i, subset in enumerate(subsets):
        term_bytes, byte_offsets = terms[subset].astype(
            "<i8"
        ).tobytes(), 8 * np.searchsorted(subset, offsets)
        signatures[:, i] = [
            xxhash.xxh3_64_intdigest(term_bytes[a:b], i)
            for a, b in pairwise(byte_offsets.tolist())
        ]
        null_mask[:, i] = i and np.diff(byte_offsets) == 0
    values = pa.array(signatures.view(np.int64).ravel(), mask=null_mask.ravel())
    return to_list_array(values, np.arange(len(offsets)) * len(subsets))
