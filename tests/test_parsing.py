"""Tests for the text parsers, using Python's standard library as a reference. Malformed inputs are synthetic."""

import csv as python_csv
import datetime as dt
import io
import itertools
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.functions import csv, text
from quotemill.functions.dates import as_date, days_late, parse_iso_date, in_date_range
from quotemill.functions.numeric import pct_change
from quotemill.session import create_local_dataframe
from tests.support import column


def evaluate_expression(spark, expression: str, values: list) -> list:
    df = create_local_dataframe(
        spark, list(enumerate(values)), "place int, cell string"
    ).repartition(1)
    return column(
        df.sortWithinPartitions("place").selectExpr(f"{expression} AS result"), "result"
    )


def parse_with_python_csv(content: str) -> list[list[str]]:
    return [
        record
        for record in python_csv.reader(io.StringIO(content, newline=""))
        if record
    ]


def test_csv_parser_matches_python_on_all_short_inputs(spark):
    tokens = ["a", ",", '"', "\n", "\r\n"]
    texts = [
        "".join(sequence)
        for length in range(7)
        for sequence in itertools.product(tokens, repeat=length)
    ]
    assert evaluate_expression(spark, csv.parse_records("cell"), texts) == [
        parse_with_python_csv(content) for content in texts
    ]
    expected_unclosed = [
        parse_with_python_csv(f"{content}\nend")[-1] != ["end"] for content in texts
    ]
    assert (
        evaluate_expression(spark, csv.has_unclosed_quote("cell"), texts)
        == expected_unclosed
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text(), min_size=2, max_size=4), min_size=1, max_size=20))
def test_csv_round_trip(spark, table):
    buffer = io.StringIO()
    python_csv.writer(buffer).writerows(table)
    assert evaluate_expression(
        spark, csv.parse_records("cell"), [buffer.getvalue()]
    ) == [table]


def test_long_quoted_files_do_not_overflow_the_stack(spark):
    content = '"' + 'a""' * 100_000 + '"' + ',"b"' * 20_000 + "\nc,d" * 20_000
    assert evaluate_expression(
        spark, csv.has_unclosed_quote("cell"), [content, content + ',"']
    ) == [False, True]
    (records,) = evaluate_expression(spark, csv.parse_records("cell"), [content])
    assert (len(records), len(records[0]), records[0][0]) == (
        20_001,
        20_001,
        'a"' * 100_000,
    )


def test_price_parsing_rounds_valid_values_and_rejects_invalid(spark):
    valid = {
        "100.5": "100.5",
        "+.5": "0.5",
        "5.": "5",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999999999999999999999": "0",
        "1.25E+0002": "125",
        "999999999999.9999994": "999999999999.999999",
        "1e-999999999999": "0",
        "0e999999": "0",
    }
    invalid = [
        "",
        "NaN",
        "inf",
        " 1",
        "1\n",
        "1d",
        "1,5",
        ".",
        "e5",
        "١",
        "999999999999.9999995",
        "1e12",
        "1e99999999",
    ]
    assert evaluate_expression(spark, text.price("cell"), [*valid, *invalid]) == [
        *map(Decimal, valid.values()),
        *[None] * len(invalid),
    ]


def test_volumes_are_truncated_without_precision_loss(spark):
    cases = {
        "1200.0": 1200,
        "-7.9": -7,
        ".9": 0,
        "0.99999999999999999999999": 0,
        "1.2999e3": 1299,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "9.3e18": None,
        "NaN": None,
        None: None,
    }
    assert evaluate_expression(spark, text.volume("cell"), list(cases)) == list(
        cases.values()
    )


def test_parse_finite_double_rejects_non_finite_and_malformed_values(spark):
    cases = {
        "1.2e3": 1200.0,
        "-5": -5.0,
        "1e999": None,
        "NaN": None,
        "Infinity": None,
        "1f": None,
        "1,200": None,
    }
    assert evaluate_expression(
        spark, text.parse_finite_double("cell"), list(cases)
    ) == list(cases.values())


def test_iso_date_parsing_is_strict(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, parse_iso_date("cell"), ["2024-02-29", *invalid]
    ) == [dt.date(2024, 2, 29), *[None] * len(invalid)]


@pytest.mark.parametrize(
    "argument", ["2024Q1", "2024", "20240105", "2024-02-30", "2024-01-05' OR true"]
)
def test_invalid_date_arguments_are_rejected(argument):
    with pytest.raises(ValueError):
        as_date(argument)
    with pytest.raises(ValueError):
        in_date_range("date", argument, None)


def test_whitespace_handling_is_unicode_aware(spark):
    padded = "\u00a0\t a \u2003\n b\r\n"
    assert evaluate_expression(spark, text.strip("cell"), [padded, "  "]) == [
        "a \u2003\n b",
        "",
    ]
    assert evaluate_expression(spark, text.normalize_whitespace("cell"), [padded]) == [
        "a b"
    ]
    assert evaluate_expression(
        spark, text.is_blank("cell"), [None, "", "\u00a0\n", " ."]
    ) == [True, True, True, False]


def test_days_late_uses_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    days_late_expr = days_late("timestamp(cell)", "DATE '2024-01-02'")
    assert evaluate_expression(
        session,
        days_late_expr,
        ["2024-01-02T23:59:59Z", "2024-01-03T00:00:00Z", "2024-01-01T23:00:00Z"],
    ) == [0, 1, -1]


def test_pct_change_is_identical_for_equal_ratios(spark):
    base_price = text.price("cell")
    changes = evaluate_expression(
        spark,
        pct_change(f"{base_price} * 1.1", base_price),
        ["100", "121", "133.1", "0.07", "-4.3", "0"],
    )
    assert changes == [0.1] * 5 + [None]
