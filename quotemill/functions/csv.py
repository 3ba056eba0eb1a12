"""SQL expressions for parsing CSV files with per-file headers.

Spark's CSV reader applies one header to every file in a scan, which would assign values to the wrong
columns. Instead, each file is read as a single row and split into records and fields without a shuffle.
A field that starts with a double quote may contain commas, line breaks and escaped (doubled) quotes.
"""

from quotemill.functions.text import regex_extract, regex_matches

# Possessive quantifiers keep matching linear in time and avoid stack overflows on large files.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_TERMINATED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*+'
_TERMINATED_FILE_PATTERN = (
    rf"\A{_TERMINATED_FIELD_PATTERN}(?:[,\n]{_TERMINATED_FIELD_PATTERN})*+\z"
)


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    This prevents the optimizer from inlining the expression into every filter and higher-order function that
    references it, which could re-parse a file for each of its lines.
    """
    return f"explode(array({expr}))"


def split_records(text: str) -> str:
    """Split file contents into an array of non-empty, unparsed records."""
    quote_aware_split = f"regexp_extract_all({text}, r'{_RECORD_PATTERN}')"
    simple_split = rf"split({text}, r'\r?\n')"
    return f"""array_remove(IF(contains({text}, '"'), {quote_aware_split}, {simple_split}), '')"""


def parse_fields(record: str) -> str:
    """Parse a record into an array of unquoted fields."""
    quoted_content, suffix = (
        regex_extract("cell", _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = f"""IF(startswith(cell, '"'), replace({quoted_content}, '""', '"') || {suffix}, cell)"""
    quote_aware_split = f"transform(regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})'), cell -> {unquoted})"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def parse_records(text: str) -> str:
    """Parse a file's non-empty records into ``array<array<string>>``, wrapped in ``evaluate_once``."""
    return evaluate_once(
        f"transform({split_records(text)}, record -> {parse_fields('record')})"
    )


def has_unclosed_quote(text: str) -> str:
    """Check whether the file ends inside a quoted field."""
    return f"""(contains({text}, '"') AND NOT {regex_matches(text, _TERMINATED_FILE_PATTERN)})"""


def drop_first(items: str) -> str:
    """Drop the first element of an array, for example to skip a header record."""
    return f"slice({items}, 2, greatest(size({items}), 0))"


def field_at(fields: str, index: str | int) -> str:
    """Return the field at a zero-based index, or null if it is empty or the index is out of bounds."""
    return f"nullif(get({fields}, {index}), '')"
