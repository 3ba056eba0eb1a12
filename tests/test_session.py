"""Tests for running Spark jobs concurrently and shipping helpers to executors."""

import subprocess
import sys
import threading

import pytest
from quotemill.session import run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def action(name: str):
        start_barrier.wait()
        return name, spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "this test")
    assert run_concurrently(spark, [lambda: action("a"), lambda: action("b")]) == [
        ("a", "this test"),
        ("b", "this test"),
    ]


def test_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
