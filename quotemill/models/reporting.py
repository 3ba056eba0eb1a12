"""Logging of model evaluation metrics."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def log_quality(model_name: str, metrics: DataFrame) -> None:
    """Log a model's held-out metrics from a single-row DataFrame."""
    (row,) = metrics.collect()
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
    )
