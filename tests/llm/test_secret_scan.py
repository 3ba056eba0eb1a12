"""Tests for secret scanning against a Python regex reference. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

from quotemill.llm import queries
from quotemill.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    listed,
    generate_text,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support import data_dir

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_secrets_with_regex(text: str | None) -> tuple:
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in matches)


def test_spans_match_regex_reference_on_random_and_edge_case_texts(spark):
    fragments = [
        "token",
        "PassWord",
        "API_key",
        "ſecret",
        *"=:\"' \n😀é",
        ": ",
        "abc",
        "AKIA",
        "Q7W8E9R0",
        "0f1e2d3c4b5a",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(200)]
    texts += ["token: token: abcdefg", "AKIA" + "7" * 15, "a" * 23, "a" * 24]
    texts.append(f"{generate_text(1, 9)} secret=k3y{'f' * 30} " * 3000)
    records = with_edge_case_rows(texts)
    result_df = find_secrets(make_documents_df(spark, records))
    actual = Counter(
        (
            row["doc_id"],
            tuple(
                (s["kind"], s["start"], s["end"])
                for s in row["spans"]
                if s["kind"] != "live"
            ),
        )
        for row in listed(result_df)
    )
    assert actual == Counter(
        (doc_id, find_secrets_with_regex(text)) for doc_id, text in records
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_owner_counts_distinguish_copied_examples_from_live_credentials(spark):
    records = [
        *((doc_id, "token=q8Zr2LmX0pV4", f"owner{doc_id % 3}") for doc_id in range(5)),
        *[(10, "é password = 'h7Kd93nQw1xB'", "solo")] * 2,
        (11, "secret:h7Kd93nQw1xB", "solo"),
        (12, "token=y5Tn8Wq2Ac6J", "solo"),
        (13, "token=y5Tn8Wq2Ac6J", None),
        (14, "password=changeme2024", "solo"),
        (15, "use zz_4kQ9xT2mB7vL1pW8sD3n today, not internationalisation2024", None),
    ]
    fields = "kind", "start", "end", "n_repositories", "n_owners", "verdict"
    result = listed(find_secrets(make_documents_df(spark, records)))
    spans = {
        row["doc_id"]: [tuple(map(span.get, fields)) for span in row["spans"]]
        for row in result
    }
    assert spans[0] == [("assign", 0, 18, 5, 3, "example")]
    assert spans[10] == [
        ("assign", 2, 26, 2, 1, "live"),
        ("live", 14, 26, 2, 1, "live"),
    ]
    assert spans[13] == [("assign", 0, 18, 2, 2, "unclear")]
    assert spans[14] == [("assign", 0, 21, 1, 1, "unclear")]
    assert spans[15] == [("live", 4, 27, 1, 1, "live")]


def test_handles_empty_input(spark):
    assert listed(find_secrets(make_documents_df(spark, []))) == []


def test_secret_spans_query_on_sample_data(spark):
    expected = Counter()
    for doc_id, text in load_sample_documents("sf0.01"):
        spans = find_secrets_with_regex(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected[
            doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()
        ] += 1
    report_df = queries.secret_spans(spark, data_dir("sf0.01"))
    assert (
        to_row_multiset(
            report_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
