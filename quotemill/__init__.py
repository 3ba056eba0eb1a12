"""Equity-market data on Spark: a pipeline from landing files to Bronze, Silver and Gold layers, plus analytics."""

__version__ = "0.1.0"
