"""SQL string literals and expressions for validating and parsing numbers and prices."""

import re
from collections.abc import Iterable

PRICE_TYPE = "DECIMAL(10,2)"

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"INT": 9, "BIGINT": 18}
# The common price format (a fast path that needs no cast), then the full accepted syntax.
_PLAIN_PRICE = r"[0-9]{1,8}+\.[0-9]{2}"
_DECIMAL_NUMBER = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"


def text_literal(value: str) -> str:
    """Build a SQL string literal, hex-encoding text with special characters to avoid escaping."""
    if re.fullmatch(r"[A-Za-z0-9_ .:/-]*", value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array literal from strings."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"


def is_one_of(column: str, values: Iterable[str]) -> str:
    """Check whether the column exactly equals one of ``values``."""
    literals = ", ".join(map(text_literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def matches(column: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return rf"{column} RLIKE r'\A(?:{pattern})\z'"


def is_present(column: str) -> str:
    """Check that a string is neither null nor empty. Whitespace is not trimmed."""
    return f"({column} IS NOT NULL AND {column} <> '')"


def null_if_empty(column: str) -> str:
    """Replace empty strings with null."""
    return f"IF({column} = '', NULL, {column})"


def is_whole_number(column: str, integer_type: str) -> str:
    """Check for a string of ASCII digits that fits ``integer_type`` (``INT`` or ``BIGINT``)."""
    within_safe_digits = matches(column, f"[0-9]{{1,{_SAFE_DIGITS[integer_type]}}}+")
    is_castable = f"try_cast({column} AS {integer_type}) IS NOT NULL"
    return f"({within_safe_digits} OR ({matches(column, '[0-9]++')} AND {is_castable}))"


def parse_whole_number(column: str, integer_type: str) -> str:
    """Parse a string as an integer, returning null if it fails ``is_whole_number``."""
    parsed = f"try_cast({column} AS {integer_type})"
    return f"IF({is_whole_number(column, integer_type)}, {parsed}, NULL)"


def to_cents(column: str) -> str:
    """Round to two decimal places, half away from zero; return null on ``PRICE_TYPE`` overflow.

    Scientific notation is first cast to double to check its magnitude. Casting ``1e-999999999``
    directly to decimal would stall the task, and ``0e99`` would be mistaken for an overflow.
    """
    as_decimal = f"try_cast({column} AS {PRICE_TYPE})"
    magnitude = f"abs(try_cast({column} AS DOUBLE))"
    return f"""CASE
        WHEN NOT (contains({column}, 'e') OR contains({column}, 'E')) THEN {as_decimal}
        WHEN {magnitude} = 0 THEN CAST(0 AS {PRICE_TYPE})
        WHEN {magnitude} < 1e9 THEN {as_decimal}
    END"""


def is_price(column: str) -> str:
    """Check for an ASCII decimal in [0, 99999999.99] after rounding, so -0.004 is valid."""
    is_valid_decimal = (
        f"IF({matches(column, _DECIMAL_NUMBER)}, {to_cents(column)} >= 0, false)"
    )
    return f"({matches(column, _PLAIN_PRICE)} OR {is_valid_decimal})"


def price(column: str) -> str:
    """Parse a string as a price, returning null if it fails ``is_price``."""
    return f"IF({is_price(column)}, {to_cents(column)}, NULL)"
