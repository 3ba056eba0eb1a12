"""Count tokens per field or section without tokenizing each part separately.

Tokenizing parts separately overcounts, because no token can span a boundary. Instead, each document is
tokenized once and its tokens' character spans are interval-joined with its sections. Both are in the same row,
so the join is a merge of two sorted lists and needs no shuffle.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    doc_id,
    broadcast_with_worker_cache,
    make_block_udf,
    text_bytes_col,
)
from quotemill.llm.kernels.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
    to_struct_array,
)
from quotemill.llm.kernels.tokenizing import read_vocabulary, get_tokenizer_class

# Each rule maps a token's span to the characters used for attribution. A section gets the fraction of them it contains.
ATTRIBUTION_RULES = {
    "first": lambda start, end: (start, start + 1),
    "last": lambda start, end: (end - 1, end),
    "middle": lambda start, end: ((start + end) // 2, (start + end) // 2 + 1),
    "proportional": lambda start, end: (start, end),
}
_SECTIONS_SCHEMA = "array<struct<name string, start long, end long>>"
_COUNTS_SCHEMA = """n_tokens long, n_outside long,
    sections array<struct<name string, start long, end long, tokens double, n_crossing long>>"""


def attribute_tokens(
    docs: DataFrame,
    sections: Column | re.Pattern,
    tokenizer_path: str,
    rule: str = "middle",
) -> DataFrame:
    """Count the tokens in each full text and attribute them to its ``sections`` using one of ``ATTRIBUTION_RULES``.

    ``sections`` is either an array of (name, start, end) in zero-based, end-exclusive code point offsets, or a
    regex that splits the text into unnamed sections, each ending after a match or at the end of the text. Returns
    ``doc_id``, ``n_tokens``, ``n_outside`` (tokens that overlap no section) and ``sections`` with their ``tokens``
    and ``n_crossing`` (tokens only partly inside). If the sections partition the text, they sum to ``n_tokens``.

    Sections may be in any order, and overlapping sections are counted independently. A section that is null, has
    a null bound, or is empty after clipping to the text gets no tokens. There is one output row per input row,
    and a null text has no tokens.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    get_attribution_span = ATTRIBUTION_RULES[rule]
    separator, section_args = (
        (sections, [])
        if isinstance(sections, re.Pattern)
        else (None, [sections.cast(_SECTIONS_SCHEMA)])
    )
    get_tokenizer = broadcast_with_worker_cache(
        docs.sparkSession,
        get_tokenizer_class(tokenizer_path),
        read_vocabulary(tokenizer_path),
    )

    def count_section_tokens(
        texts: pa.Array, sections: pa.Array | None = None
    ) -> pa.Array:
        texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        sections = _split_into_sections(texts, separator) if separator else sections
        lengths = np.array([len(text) for text in texts])
        spans = [get_tokenizer().spans(text) for text in texts]
        # Shift spans to block-wide offsets, with a one-character gap between texts, so one join covers the whole block.
        text_offsets = lengths_to_offsets(lengths + 1)
        n_tokens = np.array([len(starts) for starts, _ in spans])
        starts, ends = (
            np.concatenate(positions) + np.repeat(text_offsets[:-1], n_tokens)
            for positions in zip(*spans)
        )
        ends = np.maximum(ends, starts + 1)

        n_sections = sections.value_lengths().fill_null(0).to_numpy()
        (names, *bounds), text_idx = sections.flatten().flatten(), row_indices(
            n_sections
        )
        lower, upper = (
            bound.fill_null(default).to_numpy()
            for bound, default in zip(bounds, (text_offsets[-1], 0))
        )
        lower, upper = (
            text_offsets[text_idx] + np.clip(bound, 0, lengths[text_idx])
            for bound in (lower, upper)
        )

        section_idx, token_idx = _interval_join(lower, upper, starts, ends)
        start, end = get_attribution_span(starts[token_idx], ends[token_idx])
        fractions = np.maximum(
            np.minimum(end, upper[section_idx]) - np.maximum(start, lower[section_idx]),
            0,
        ) / (end - start)
        crosses_boundary = (starts[token_idx] < lower[section_idx]) | (
            ends[token_idx] > upper[section_idx]
        )
        pair_offsets = np.searchsorted(section_idx, np.arange(len(text_idx) + 1))
        section_counts = to_struct_array(
            name=names,
            start=bounds[0],
            end=bounds[1],
            tokens=row_sums(fractions, pair_offsets),
            n_crossing=row_sums(crosses_boundary, pair_offsets),
        )
        n_outside = row_sums(
            np.bincount(token_idx, minlength=len(starts)) == 0,
            lengths_to_offsets(n_tokens),
        )
        return to_struct_array(
            n_tokens=n_tokens,
            n_outside=n_outside,
            sections=to_list_array(section_counts, lengths_to_offsets(n_sections)),
        )

    counts = make_block_udf(count_section_tokens, _COUNTS_SCHEMA, size=1 << 19)(
        text_bytes_col(), *section_args
    )
    return docs.select(doc_id(), counts.alias("counts")).select("doc_id", "counts.*")


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Return ``doc_id``, ``fields`` concatenated as ``text``, and their offsets as ``sections``. Nulls count as empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.select(
        doc_id(),
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("sections"),
    )


def _split_into_sections(texts: list[str], separator: re.Pattern) -> pa.Array:
    boundaries = [
        sorted({0, len(text), *(match.end() for match in separator.finditer(text))})
        for text in texts
    ]
    starts, ends = (
        np.array(
            [pair for offsets in boundaries for pair in pairwise(offsets)], np.int64
        )
        .reshape(-1, 2)
        .T
    )
    sections = to_struct_array(
        name=pa.nulls(len(starts), pa.string()), start=starts, end=ends
    )
    return to_list_array(
        sections, lengths_to_offsets([len(offsets) - 1 for offsets in boundaries])
    )


def _interval_join(
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    token_starts: np.ndarray,
    token_ends: np.ndarray,
):
    """Return the indices of overlapping sections and tokens, ordered by section. Both token arrays must be sorted."""
    first_token_idx = np.searchsorted(token_ends, section_starts, "right")
    counts = np.maximum(
        np.searchsorted(token_starts, section_ends) - first_token_idx, 0
    ) * (section_starts < section_ends)
    return row_indices(counts), concat_ranges(first_token_idx, counts)
