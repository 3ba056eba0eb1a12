"""Round-trip tests for token files against a reference tokenizer that encodes each text in full."""

import json
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.kernels.token_file import TokenFile
from quotemill.llm.kernels.tokenizing import JsonTokenizer, read_vocabulary
from quotemill.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    make_documents_df,
    listed,
    generate_text,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support import data_dir, rows

RECORDS = with_edge_case_rows(
    [
        *(generate_text(seed, 50) for seed in range(30)),
        "It's ΟΔΟΣ İstanbul e\u0301 \u0301e 1234 can 't a\x1cb\x85c <|endoftext|> x<|startoftext|>y",
    ]
)


def encode_with_reference_tokenizer(
    tokenizer_name: str, records, end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_vocabulary(tokenizer_name))
    encoded_rows = []
    start = 0
    for doc_id, text in sorted(
        records, key=lambda record: (record[0] is not None, record[0])
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        encoded_rows.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return encoded_rows


@pytest.mark.parametrize(
    "name, end_id, width",
    [("word_bpe_49k.json", 1, 16), ("byte_bpe_50k.json", 70_000, 17)],
)
def test_round_trip_preserves_order_across_files_and_blocks(
    spark, tmp_path, name, end_id, width
):
    manifest = listed(
        write_token_files(
            make_documents_df(spark, RECORDS),
            str(tmp_path),
            name,
            end_id,
            500,
            block_bytes=600,
        )
    )
    (tmp_path / "left-by-a-lost-task.tokens").write_bytes(b"half a file")
    assert rows(
        read_token_files(spark, str(tmp_path))
    ) == encode_with_reference_tokenizer(name, RECORDS, end_id)
    assert len(manifest) > 3
    assert {
        TokenFile((tmp_path / entry["file"]).read_bytes()).width for entry in manifest
    } == {width}
    total_bytes = sum((tmp_path / entry["file"]).stat().st_size for entry in manifest)
    assert total_bytes < 1.02 * sum(entry["n_tokens"] for entry in manifest) * width / 8


@pytest.fixture(scope="module")
def word_tokenizers():
    vocabulary = read_vocabulary("word_bpe_49k.json")
    return JsonTokenizer(vocabulary), Tokenizer.from_str(vocabulary)


TEXT_FRAGMENTS = [
    *string.punctuation,
    *string.whitespace,
    *"aJst1Σ\u0301\u030c\u0338\u00a0",
    "re",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    )
)
def test_cached_word_encoding_matches_full_text_encoding(word_tokenizers, text):
    caching_tokenizer, reference_tokenizer = word_tokenizers
    assert (
        caching_tokenizer.ids(pa.array([text.encode()]))[0].tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_small_vocabulary_uses_minimal_bit_width(spark, tmp_path):
    model = {
        "type": "WordLevel",
        "vocab": {"?": 0, "end": 1, "a": 2, "b": 3, "c": 4},
        "unk_token": "?",
    }
    path = tmp_path / "letters.json"
    path.write_text(
        json.dumps({"model": model, "pre_tokenizer": {"type": "WhitespaceSplit"}})
    )
    (entry,) = listed(
        write_token_files(
            make_documents_df(spark, [(1, "c a x b")]),
            str(tmp_path / "out"),
            str(path),
            1,
        )
    )
    token_file = TokenFile((tmp_path / "out" / entry["file"]).read_bytes())
    assert (token_file.width, token_file.document(0).tolist()) == (3, [4, 2, 0, 3, 1])


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        queries.write_and_read_token_ids(
            make_documents_df(spark, []), str(tmp_path)
        ).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        queries.write_and_read_token_ids(
            make_documents_df(spark, RECORDS), str(tmp_path)
        )


def test_empty_texts_encode_to_single_token(spark):
    tokens_df = queries.write_and_read_token_ids(
        make_documents_df(spark, [(2, None), (1, "")])
    )
    assert rows(tokens_df, "start", "n_tokens") == [(0, 1), (1, 1)]


def test_packed_token_ids_query_on_sample_data(spark):
    encoded_rows = encode_with_reference_tokenizer(
        "word_bpe_49k.json", load_sample_documents("sf0.01"), 1
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in encoded_rows]
    assert rows(queries.packed_token_ids(spark, data_dir("sf0.01"))) == expected
