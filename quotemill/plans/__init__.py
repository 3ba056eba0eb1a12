"""Predefined queries over a directory of source tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans that write data use a new scratch store and return the result read back from it. To write to your
own store, call the underlying jobs directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill.plans import (
    companies,
    earnings,
    ingestion,
    layers,
    live,
    prices,
    risk,
    source_data,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            layers,
            source_data,
            prices,
            risk,
            companies,
            earnings,
            live,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
