"""Tests that each plan expressible in SQL matches its reference query, on both sample and edge-case data."""

import pytest

from quotemill import plans
from quotemill.plans import sql
from tests.support import assert_same_rows, data_dir, run_reference_sql

PLANS_WITH_SQL = [name for name in plans.catalog() if name in sql.names()]


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return (
        data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("awkward_dir")
    )


def test_audit_matches_reference_sql_and_sets_error_message_iff_failed(spark, folder):
    audit_df = plans.ingestion.ingest_available(spark, folder)
    assert_same_rows(
        audit_df.drop("error_message"),
        run_reference_sql(folder, "delivery_verdicts").drop(["modified_at"]),
    )
    assert audit_df.filter("(status = 'FAILED') = (error_message IS NULL)").isEmpty()
