"""String expressions and strict parsers. Malformed input yields null and never raises an error."""

from quotemill.schemas import PRICE_TYPE

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)?\z"
# Casting to decimal expands the exponent digit by digit, so only exponents of up to three digits are cast.
_CASTABLE_PATTERN = rf"\A{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,3}})?\z"
_ROUNDS_TO_ZERO_PATTERN = rf"\A(?:{_MANTISSA_PATTERN}[eE]-0*+\d{{4,}}+|[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++)\z"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d*+)?\z"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def regex_matches(text: str, pattern: str) -> str:
    """Check whether the text contains a match for a regular expression."""
    return f"({text} RLIKE r'{pattern}')"


def regex_extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or an empty string if there is no match."""
    return f"regexp_extract({text}, r'{pattern}', {group})"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return rf"regexp_replace({text}, r'\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z', '')"


def normalize_whitespace(text: str) -> str:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return f"trim(regexp_replace({text}, r'{_WHITESPACE_PATTERN}+', ' '))"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or whitespace-only."""
    return regex_matches(f"coalesce({text}, '')", rf"\A{_WHITESPACE_PATTERN}*+\z")


def extract_words(text: str) -> str:
    """Tokenize text into runs of Unicode letters, preserving order and case. Null yields an empty array."""
    return rf"regexp_extract_all(coalesce({text}, ''), r'\p{{L}}+', 0)"


def file_name(path: str) -> str:
    """Return the last component of a path."""
    return f"substring_index({path}, '/', -1)"


def is_missing(field: str) -> str:
    """Check whether a numeric field is missing: null, empty or ``NaN``."""
    return f"(coalesce({field}, '') IN ('', 'NaN'))"


def parse_finite_double(text: str) -> str:
    """Parse an unformatted decimal string, with optional sign and exponent, as a finite double."""
    number = f"try_cast({text} AS double)"
    return f"IF({regex_matches(text, _NUMBER_PATTERN)} AND abs({number}) < double('inf'), {number}, NULL)"


def price(text: str) -> str:
    """Parse an unformatted decimal string as ``PRICE_TYPE``, rounding half away from zero. Null on overflow."""
    return _cast_decimal(text, PRICE_TYPE)


def volume(text: str) -> str:
    """Parse an unformatted decimal string as a 64-bit integer, truncating the fraction. Null on overflow."""
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS bigint)"
    fallback_cast = f"try_cast({_cast_decimal(text, 'decimal(38,19)')} AS bigint)"
    return f"IF({regex_matches(text, _PLAIN_DECIMAL_PATTERN)}, {integer_part}, {fallback_cast})"


def _cast_decimal(text: str, decimal_type: str) -> str:
    cast = f"IF({regex_matches(text, _CASTABLE_PATTERN)}, try_cast({text} AS {decimal_type}), NULL)"
    return f"coalesce({cast}, IF({regex_matches(text, _ROUNDS_TO_ZERO_PATTERN)}, CAST(0 AS {decimal_type}), NULL))"
