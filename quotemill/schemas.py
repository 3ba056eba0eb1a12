"""Schemas for every table the library reads or writes. Reads always use an explicit schema, never inference."""

from collections.abc import Mapping
from dataclasses import dataclass

PRICE_TYPE = "decimal(18,6)"
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
QUOTE_COLUMNS = (*PRICE_COLUMNS, "volume")
PRICE_KEY = ("ticker", "date")
CALL_KEY = ("ticker", "event_date")

# Maps each target column to its price file header, in the bulk file's column order.
PRICE_HEADER = {
    "date": "Date",
    "ticker": "Ticker",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types, optional unique key and optional partition date column.

    ``period`` sets the partition granularity, overriding the store's default.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_date: str | None = None
    period: str | None = None
    holds_documents: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_TICKER_DAY_FIELDS = {"ticker": "string", "date": "date"}
_QUOTE_FIELDS = {
    **_TICKER_DAY_FIELDS,
    **_columns_of_type(PRICE_TYPE, *PRICE_COLUMNS),
    "volume": "bigint",
}
_CLOSE_FIELDS = {**_TICKER_DAY_FIELDS, "close": PRICE_TYPE}
_CALL_FIELDS = {"ticker": "string", "event_date": "date"}
_SCORE_FIELDS = _columns_of_type(
    "double", "sentiment_polarity", "sentiment_subjectivity"
)
_FORWARD_RETURN_FIELDS = _columns_of_type("double", "next_1d_return", "next_5d_return")
_FIGURE_FIELDS = _columns_of_type(
    "double",
    "revenue",
    "net_income",
    "total_assets",
    "total_liabilities",
    "eps",
    "book_value_per_share",
)
_COMPANY_FIELDS = _columns_of_type(
    "string", "ticker", "company_name", "sector", "industry"
)
_VERSION_FIELDS = {
    **_COMPANY_FIELDS,
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}
_DELIVERY_FIELDS = {"file_id": "bigint", "path": "string", "modified_at": "timestamp"}

# Source tables. The *_files tables have one row per file delivery.

PRICE_LOG = Table(
    "raw_price_stream", {"id": "bigint", **_QUOTE_FIELDS, "received_at": "timestamp"}
)
PRICE_FILES = Table("price_files", {**_DELIVERY_FIELDS, "content": "string"})
STATEMENT_FILES = Table("statement_files", {**_DELIVERY_FIELDS, "content": "string"})
TRANSCRIPT_FILES = Table("transcript_files", {**_DELIVERY_FIELDS, "content": "binary"})
PROFILE_FILES = Table("profile_files", _columns_of_type("string", "path", "content"))
PRICE_ARCHIVE = Table("price_archive", {"line_no": "bigint", "line": "string"})
PRICE_MATRIX = Table(
    "price_matrix",
    {"download_id": "bigint", "date": "date"}
    | {
        "tickers": "array<string>",
        "field_names": "array<string>",
        "cells": "array<double>",
    },
)
PROFILE_HISTORY = Table(
    "profile_history", {"record_id": "bigint", **_COMPANY_FIELDS, "report_date": "date"}
)
TICKER_LIST = Table("ticker_list", {"tickers": "string"})
CALL_TRANSCRIPTS = Table(
    "call_transcripts",
    {"call_id": "bigint", **_columns_of_type("string", "symbol", "date", "content")},
)
QUEUE_MESSAGES = Table(
    "queue_messages",
    {
        "id": "bigint",
        **_columns_of_type("string", "source", "msg_type", "payload", "status"),
    }
    | {
        "created_at": "timestamp",
        "consumed_at": "timestamp",
        "error_message": "string",
    },
)
SENTIMENT_LEXICON = Table(
    "sentiment_lexicon",
    _columns_of_type("string", "word", "kind")
    | _columns_of_type("double", "polarity", "subjectivity", "intensity"),
)

# Bronze: raw, append-only data. load_no is the load sequence number within a store.

BRONZE_PRICES = Table(
    "raw_price_stream",
    {**PRICE_LOG.columns, "file_id": "bigint", "line_no": "bigint", "load_no": "int"},
)
BRONZE_STATEMENTS = Table(
    "raw_fundamental_index",
    {
        "file_id": "bigint",
        **_columns_of_type("string", "ticker", "report_type", "freq"),
        "fiscal_date": "date",
    }
    | {"file_path": "string", "received_at": "timestamp", "load_no": "int"},
)
BRONZE_TRANSCRIPTS = Table(
    "raw_transcript_index",
    {"file_id": "bigint", **_CALL_FIELDS, "pdf_path": "string", "text_hash": "string"}
    | {"received_at": "timestamp", "load_no": "int"},
)
INGESTION_AUDIT = Table(
    "ingestion_audit",
    {
        "source": "string",
        **_DELIVERY_FIELDS,
        "ticker": "string",
        "market_date": "date",
        "file_hash": "string",
    }
    | {"status": "string", "rows_loaded": "bigint", "error_message": "string"}
    | {"logged_at": "timestamp", "load_no": "int"},
)
QUEUE_OUTCOMES = Table(
    "queue_outcomes",
    {
        "id": "bigint",
        **_columns_of_type("string", "msg_type", "filepath", "status", "reason"),
        "rows_loaded": "bigint",
    }
    | {"error_message": "string", "consumed_at": "timestamp", "load_no": "int"},
)

# Silver: cleaned and deduplicated data.

SILVER_PRICES = Table(
    "price",
    {**_QUOTE_FIELDS, "received_at": "timestamp"},
    PRICE_KEY,
    partition_date="date",
)
PRICE_ISSUES = Table(
    "quality_issues/price",
    {
        **_columns_of_type("string", "layer", "dataset", "ticker"),
        "business_date": "date",
    }
    | {
        **_columns_of_type("string", "rule_name", "issue_details", "record_payload"),
        "logged_at": "timestamp",
    },
)
SILVER_FUNDAMENTALS = Table(
    "fundamentals",
    {
        **_columns_of_type("string", "ticker", "report_type", "metric"),
        "period_date": "date",
    }
    | {
        **_columns_of_type("string", "value", "freq", "source_file_path"),
        "received_at": "timestamp",
    },
)
SILVER_TEXT = Table(
    "transcript_text",
    {**_CALL_FIELDS, "file_id": "bigint", "page_count": "int", "text": "string"},
    CALL_KEY,
    partition_date="event_date",
    holds_documents=True,
)
SILVER_SENTIMENT = Table("transcript_sentiment", _CALL_FIELDS | _SCORE_FIELDS, CALL_KEY)
_UNREADABLE_FILE_FIELDS = {
    **{
        "file_id": "bigint",
        "path": "string",
        "ticker": "string",
        "market_date": "date",
        "received_at": "timestamp",
    },
    **_columns_of_type("string", "problem", "error_message"),
}
UNREADABLE_STATEMENTS = Table(
    "unreadable_files/fundamentals",
    _UNREADABLE_FILE_FIELDS | _columns_of_type("string", "report_type", "freq"),
)
UNREADABLE_TRANSCRIPTS = Table("unreadable_files/transcripts", _UNREADABLE_FILE_FIELDS)
CALL_LIBRARY = Table(
    "call_library",
    {**_CALL_FIELDS, "call_id": "bigint", "file_name": "string", "text": "string"},
    CALL_KEY,
    holds_documents=True,
)

# Gold: the star schema and the rolling statistics.

DIM_TICKER = Table("dim_ticker", _VERSION_FIELDS, ("ticker",))
DIM_DATE = Table(
    "dim_date",
    {
        "date": "date",
        **_columns_of_type("int", "year", "quarter", "month", "day", "day_of_week"),
    }
    | {
        "is_trading_day": "boolean",
        "is_holiday": "boolean",
        "holiday_name": "string",
        "trading_day_offset": "int",
    },
    ("date",),
)
FACT_DAILY_PRICE = Table(
    "fact_daily_price",
    {
        **_QUOTE_FIELDS,
        "prev_close": PRICE_TYPE,
        "daily_return": "double",
        **_FORWARD_RETURN_FIELDS,
    },
    PRICE_KEY,
    partition_date="date",
)
FACT_FUNDAMENTALS = Table(
    "fact_quarterly_fundamentals",
    {
        "ticker": "string",
        "fiscal_date": "date",
        "report_type": "string",
        "freq": "string",
    }
    | _FIGURE_FIELDS
    | {"period_date": "date"},
    ("ticker", "fiscal_date"),
)
FACT_EARNINGS = Table(
    "fact_earnings_transcript",
    {
        **_CALL_FIELDS,
        **_SCORE_FIELDS,
        "close_on_event": PRICE_TYPE,
        **_FORWARD_RETURN_FIELDS,
    },
    CALL_KEY,
)
FACT_VOLATILITY = Table(
    "fact_rolling_volatility",
    _CLOSE_FIELDS
    | _columns_of_type(
        "double", "annualized_vol_20d", "annualized_vol_60d", "annualized_return_20d"
    ),
    PRICE_KEY,
    partition_date="date",
)
FACT_MOMENTUM = Table(
    "fact_momentum_signals",
    _CLOSE_FIELDS
    | _columns_of_type(
        "double",
        "momentum_5d",
        "momentum_20d",
        "momentum_60d",
        "dist_pct_from_ma20",
        "dist_pct_from_ma60",
    )
    | {"trend_signal": "string"},
    PRICE_KEY,
    partition_date="date",
)
FACT_AR1 = Table(
    "fact_ar1_results",
    {
        **_CLOSE_FIELDS,
        **_columns_of_type(
            "double", "daily_return", "alpha_ar1", "beta_ar1", "r_squared_ar1"
        ),
        "n_obs": "bigint",
    },
    PRICE_KEY,
    partition_date="date",
)
STATEMENT_VINTAGES = Table(
    "statement_vintages",
    {
        "ticker": "string",
        "fiscal_date": "date",
        **_columns_of_type("timestamp", "known_from", "known_to"),
        **_FIGURE_FIELDS,
    },
    ("ticker", "fiscal_date", "known_from"),
)
COMPANY_RECORDS = Table("company_records", PROFILE_HISTORY.columns)
TICKER_VERSIONS = Table("dim_ticker_history", _VERSION_FIELDS, ("ticker", "valid_from"))

# Tables maintained by the streaming jobs.

LIVE_PRICES = Table(
    "live_price",
    {
        **PRICE_LOG.columns,
        **_columns_of_type("bigint", "file_id", "line_no", "versions"),
    },
    PRICE_KEY,
    partition_date="date",
    period="day",
)
LIVE_MARKET_SUMMARY = Table(
    "live_market_summary",
    {
        "trade_date": "date",
        "number_of_tickers": "bigint",
        "avg_close": "double",
        "total_volume": "bigint",
    },
    ("trade_date",),
)
LIVE_ALERTS = Table(
    "live_quality_alerts",
    {
        "id": "bigint",
        **_TICKER_DAY_FIELDS,
        "received_at": "timestamp",
        "rule_names": "string",
    },
)
LIVE_FEED_HOURS = Table(
    "live_feed_hours",
    {
        "hour_start": "timestamp",
        **_columns_of_type("bigint", "rows_received", "late_rows", "unusable_rows"),
    }
    | {"max_delay_days": "int"},
    ("hour_start",),
)
LIVE_CALL_PAIRS = Table(
    "live_call_pairs",
    {
        **_CALL_FIELDS,
        "call_id": "bigint",
        "sentiment_polarity": "double",
        "close": PRICE_TYPE,
        "volume": "bigint",
    }
    | {
        "received_at": "timestamp",
        **_columns_of_type("bigint", "file_id", "line_no", "id"),
    },
    CALL_KEY,
    partition_date="event_date",
    period="day",
)
