"""Tests for point-in-time statement vintages and the ranking used to build them, using synthetic statements."""

from quotemill import plans, schemas
from quotemill.operators.ranks import with_rank
from quotemill.operators.vintages import vintages_as_of, statement_vintages
from quotemill.sources.statements import parse_deliveries
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    timestamp_at_hour,
    rows,
)


def test_ranks_are_consecutive_across_slices_of_a_key(spark):
    df = spark.range(3000).selectExpr(
        "nullif(least(id % 3, 1), 1) AS key", "-id AS time"
    )
    ranked_rows = rows(with_rank(df, "place", ["key"], ["time"]))
    assert [rank for _, _, rank in ranked_rows] == [*range(2000), *range(1000)]


def test_vintages_handle_redeliveries_restatements_and_malformed_files(spark):
    deliveries = [
        (1, "annual", "TotalRevenue,5"),
        (2, "annual", "TotalRevenue,5.0"),
        (3, "annual", "TotalRevenue,9"),
        (3, "annual", "TotalRevenue,6"),
        (4, "annual", "TotalRevenue,5"),
        (5, "annual", "TotalRevenue,5,too wide"),
        (6, "annual", "Other,1"),
        (7, "quarterly", "TotalRevenue,2"),
        (8, "annual", "TotalRevenue,1"),
    ]
    records = [
        dict(
            file_id=n,
            path=f"archive/A_income_{freq}.csv",
            modified_at=timestamp_at_hour(hour),
            content=f",2023-12-31\n{line}",
        )
        for n, (hour, freq, line) in enumerate(deliveries)
    ]
    vintages_df = statement_vintages(
        parse_deliveries(make_df(spark, schemas.STATEMENT_FILES, records))
    )
    assert rows(vintages_df, "known_from", "known_to", "revenue") == [
        (timestamp_at_hour(1), timestamp_at_hour(3), 5),
        (timestamp_at_hour(3), timestamp_at_hour(4), 6),
        (timestamp_at_hour(4), timestamp_at_hour(5), 5),
        (timestamp_at_hour(6), timestamp_at_hour(7), None),
        (timestamp_at_hour(7), None, 2),
    ]
    assert [
        rows(vintages_as_of(vintages_df, timestamp_at_hour(hour)), "revenue")
        for hour in (0, 3, 5, 99)
    ] == [[], [(6,)], [], [(2,)]]


def test_open_ended_vintages_match_current_fundamentals(spark, awkward_dir):
    current_df = vintages_as_of(
        plans.layers.statement_vintages(spark, awkward_dir), timestamp_at_hour(10**6)
    )
    assert_same_rows(
        current_df,
        run_reference_sql(awkward_dir, "quarterly_fundamentals").select(
            current_df.columns
        ),
    )
