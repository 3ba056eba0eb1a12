"""SQL expressions for a price line's value cells: an array of five prices and a volume in ``QUOTE_COLUMNS`` order."""

from quotemill.functions import text
from quotemill.schemas import PRICE_COLUMNS, QUOTE_COLUMNS

# Matches six cells that are each empty or a number too short to overflow, which covers nearly every line.
_PLAIN_NUMBERS_PATTERN = (
    rf"\A(?:(?:-?\d{{1,11}}+(?:\.\d*+)?+)?+;){{{len(QUOTE_COLUMNS)}}}\z"
)


def cells_are_parsable(cells: str) -> str:
    """Build a predicate that checks that every cell is missing or a number that fits its type.

    A single regex match serves as the fast path for typical lines.
    """
    is_number = f"IF(place < {len(PRICE_COLUMNS)}, {text.price('cell')} IS NOT NULL, {text.volume('cell')} IS NOT NULL)"
    invalid_cells = f"filter({cells}, (cell, place) -> NOT ({text.is_missing('cell')} OR {is_number}))"
    joined_cells = f"(array_join({cells}, ';', '') || ';')"
    return f"({text.regex_matches(joined_cells, _PLAIN_NUMBERS_PATTERN)} OR size({invalid_cells}) = 0)"


def cast_cells(cells: str) -> list[str]:
    """Build the expressions that cast the cells to named, typed columns."""
    converters = (
        text.price if name in PRICE_COLUMNS else text.volume for name in QUOTE_COLUMNS
    )
    return [
        f"{convert(f'get({cells}, {index})')} AS {QUOTE_COLUMNS[index]}"
        for index, convert in enumerate(converters)
    ]
