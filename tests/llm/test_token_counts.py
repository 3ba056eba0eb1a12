"""Tests for token attribution against a brute-force check of every token-section pair."""

from statistics import fmean

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.kernels.tokenizing import RankTokenizer, read_vocabulary
from quotemill.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields,
)
from quotemill.session import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    listed,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support import data_dir

BOUNDS = [
    (7, 12),
    (0, 7),
    (3, 9),
    (12, 10**9),
    (-5, 1),
    (4, 4),
    (9, 2),
    (None, 5),
    (5, None),
]
RECORDS = with_edge_case_rows(
    ["Internationalization matters", "日本語のテキスト 😀😀 und Größe"]
)


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that computes reference token offsets for a text.

    The JSON file contains the same vocabulary as the tiktoken rank file, in the ``tokenizers`` library's format.
    """
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_token_counts(spans: list, rule: str) -> dict:
    def get_attribution_positions(start: int, end: int):
        return {
            "first": [start],
            "last": [end - 1],
            "middle": [(start + end) // 2],
        }.get(rule, range(start, end))

    sections = [range(0) if None in bounds else range(*bounds) for bounds in BOUNDS]
    in_section_flags = [
        [{pos in section for pos in range(*span)} for span in spans]
        for section in sections
    ]
    attribution_positions = [get_attribution_positions(*span) for span in spans]
    return {
        "n_tokens": len(spans),
        "n_outside": sum(
            all(True not in flags for flags in token_flags)
            for token_flags in zip(*in_section_flags)
        ),
        "tokens": pytest.approx(
            [
                sum(
                    fmean(pos in section for pos in positions)
                    for positions in attribution_positions
                )
                for section in sections
            ]
        ),
        "n_crossing": [flags.count({True, False}) for flags in in_section_flags],
    }


@pytest.mark.parametrize(
    "rule, name",
    [
        *((rule, "byte_bpe_50k.tiktoken") for rule in ATTRIBUTION_RULES),
        ("last", "word_bpe_49k.json"),
    ],
)
def test_attribution_rules_on_overlapping_and_edge_case_sections(
    spark, spans_of, rule, name
):
    sections_col = F.array(
        *(
            F.struct(F.lit("part"), *(F.lit(pos).cast("long") for pos in bounds))
            for bounds in BOUNDS
        )
    )
    result = listed(
        attribute_tokens(make_documents_df(spark, RECORDS), sections_col, name, rule)
    )
    texts = dict(RECORDS)
    word_tokenizer = Tokenizer.from_str(read_vocabulary("word_bpe_49k.json"))
    assert len(result) == len(RECORDS)
    for row in result:
        text, section_counts = texts[row.pop("doc_id")], row.pop("sections")
        spans = (
            word_tokenizer.encode(text or "").offsets
            if name.endswith(".json")
            else spans_of(text)
        )
        by_section = {
            key: [section[key] for section in section_counts]
            for key in ("tokens", "n_crossing")
        }
        assert row | by_section == brute_force_token_counts(spans, rule)


def test_token_spanning_two_fields_is_counted_once(spark):
    fields_df = create_local_dataframe(
        spark,
        [(1, "some", None, "thing new")],
        "doc_id long, title string, note string, text string",
    )
    concatenated_df = concat_fields(fields_df, ["title", "note", "text"], separator="")
    (row,) = listed(
        attribute_tokens(
            concatenated_df, F.col("sections"), "byte_bpe_50k.tiktoken", "first"
        )
    )
    section_counts = [
        (section["name"], section["tokens"], section["n_crossing"])
        for section in row["sections"]
    ]
    assert row["n_tokens"] == 2 and section_counts == [
        ("title", 1, 1),
        ("note", 0, 0),
        ("text", 1, 1),
    ]


def test_tokenizes_very_long_whitespace_runs(spans_of):
    tokenizer = RankTokenizer(read_vocabulary("byte_bpe_50k.tiktoken"))
    mixed_text = "a" + "\n" * 513 + " b" + "\n" * 258
    assert list(zip(*tokenizer.spans(mixed_text))) == spans_of(mixed_text)
    assert len(tokenizer.spans(" " * 1_200_000 + "x")[0]) == 1_200_000


def test_handles_null_sections_and_empty_input_and_rejects_unknown_rule(spark):
    tokenizer_name = "byte_bpe_50k.tiktoken"
    docs_df = make_documents_df(spark, [(1, "two words")])
    (row,) = listed(attribute_tokens(docs_df, F.lit(None), tokenizer_name))
    assert row == {"doc_id": 1, "n_tokens": 2, "n_outside": 2, "sections": []}
    assert (
        listed(
            attribute_tokens(
                make_documents_df(spark, []),
                queries.PARAGRAPH_END_PATTERN,
                tokenizer_name,
            )
        )
        == []
    )
    (row,) = listed(
        attribute_tokens(
            make_documents_df(spark, [(1, None)]),
            queries.PARAGRAPH_END_PATTERN,
            tokenizer_name,
        )
    )
    assert row == {"doc_id": 1, "n_tokens": 0, "n_outside": 0, "sections": []}
    with pytest.raises(ValueError, match="rule must be"):
        attribute_tokens(docs_df, F.lit(None), tokenizer_name, "nearest")


def test_paragraph_counts_sum_to_document_total_on_sample_data(spark, spans_of):
    expected = {doc_id: len(spans_of(text)) for doc_id, text in load_sample_documents()}
    result = listed(queries.paragraph_token_counts(spark, data_dir("sf0.001")))
    assert {row["doc_id"]: row["n_tokens"] for row in result} == expected
    assert {
        row["doc_id"]: sum(section["tokens"] for section in row["sections"])
        for row in result
    } == expected
