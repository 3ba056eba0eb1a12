"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm.frames import saved
from quotemill.session import create_local_dataframe
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    apply_random_edits,
    listed,
    generate_text,
)

CLEAN_RECORDS = [
    (doc_id, generate_text(doc_id, 100), "large" if doc_id < 36 else None)
    for doc_id in range(40)
]
# Synthetic low-quality text: uppercase, with exclamation marks between words.
LOW_QUALITY_RECORDS = [
    (doc_id, generate_text(doc_id, 100).upper().replace(" ", "!! "), "large")
    for doc_id in range(40, 50)
]
DUPLICATE_RECORDS = [
    CLEAN_RECORDS[0],
    (50, *CLEAN_RECORDS[1][1:]),
    (51, apply_random_edits(CLEAN_RECORDS[2][1], 1, 1), "large"),
]
LEAKED_TEXT = " ".join(CLEAN_RECORDS[3][1].split()[40:52])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (record[0], int(record in CLEAN_RECORDS))
        for record in CLEAN_RECORDS + LOW_QUALITY_RECORDS[:8]
    ]
    make_documents_df(
        spark, CLEAN_RECORDS + LOW_QUALITY_RECORDS + DUPLICATE_RECORDS
    ).write.parquet(f"{path}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, LEAKED_TEXT), (2, None)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_outputs_expected_documents(spark, folder):
    docs_df, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, saved(
            stage(spark, docs_df, folder), name
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row["doc_id"] for row in listed(docs_df)))
    assert ids_by_stage[0] == [0, *range(40), 50, 51]
    assert ids_by_stage[1] == list(range(40))
    assert ids_by_stage[2] == [0, 1, 2, *range(4, 40)]
    assert len(ids_by_stage[3]) == 39 and ids_by_stage[3][-12:] == sorted(
        [36, 37, 38, 39] * 3
    )

    output_rows = sorted(
        listed(corpus_pipeline.run(spark, folder)), key=lambda row: row["start"]
    )
    assert [row["doc_id"] for row in output_rows] == ids_by_stage[3]
    assert [row["start"] for row in output_rows] == [
        0,
        *(row["start"] + row["n_tokens"] for row in output_rows[:-1]),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_null_rows(spark, folder, name, stage):
    assert listed(stage(spark, make_documents_df(spark, []), folder)) == []
    edge_case_records = [
        (None, None, None),
        (None, None, None),
        (100, "", "web"),
        (101, generate_text(-1, 60_000), None),
    ]
    expected = edge_case_records[-1:] if name == "mixing" else edge_case_records
    assert to_row_multiset(
        stage(spark, make_documents_df(spark, edge_case_records), folder), "doc_id"
    ) == Counter(record[:1] for record in expected)
