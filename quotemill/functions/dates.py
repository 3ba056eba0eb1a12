"""Date helpers for SQL expressions and Python arguments. All are independent of the session time zone."""

import datetime as dt
import re

DateLike = dt.date | str

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: str) -> str:
    """Parse a strict ``YYYY-MM-DD`` string as a date, returning null if it is invalid."""
    return (
        rf"IF({text} RLIKE r'\A{_ISO_DATE_PATTERN}\z', try_cast({text} AS date), NULL)"
    )


def days_late(received_at: str, date: str) -> str:
    """Return the number of days from a trading date to the UTC date on which its row was received."""
    return f"int(floor(unix_seconds({received_at}) / {_SECONDS_PER_DAY}) - unix_date({date}))"


def start_of_day(date: str) -> str:
    """Return the timestamp of midnight UTC at the start of a date."""
    return f"timestamp_seconds(bigint(unix_date({date})) * {_SECONDS_PER_DAY})"


def as_date(day: DateLike) -> dt.date:
    """Validate a date argument and convert it to a ``date``. Strings must be ``YYYY-MM-DD``."""
    if isinstance(day, dt.date):
        return dt.date(day.year, day.month, day.day)
    if not re.fullmatch(_ISO_DATE_PATTERN, day):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {day!r}")
    return dt.date.fromisoformat(day)


def in_date_range(column: str, start: DateLike | None, end: DateLike | None) -> str:
    """Build an inclusive range predicate on a date column. A ``None`` bound leaves that side unbounded."""
    predicates = [
        f"{column} {op} DATE '{as_date(bound)}'"
        for op, bound in ((">=", start), ("<=", end))
        if bound is not None
    ]
    return " AND ".join(predicates) or "true"
