"""Column expressions for the feed's text fields.

Everything here is a built-in Spark expression, so it runs inside
whole-stage codegen on the executors and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, CR, VT and FF.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# The same set as a regular-expression class (Java and RE2 syntax).
WS_CLASS = r"[ \t\n\r\x0B\f]"

# An integer field: optional whitespace, an optional sign directly followed
# by digits, an optional L or l suffix, optional whitespace.
INTEGER_FIELD_PATTERN = rf"^{WS_CLASS}*([+-]?[0-9]+)[lL]?{WS_CLASS}*\z"

# A bare signed decimal with nothing around it, as used by message attributes.
BARE_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_ascii(col: Column) -> Column:
    """Remove ASCII whitespace at both ends; other characters such as U+00A0 stay."""
    return F.btrim(col, F.lit(ASCII_WHITESPACE))


def integer_digits(col: Column) -> Column:
    """The signed digits of a feed integer field, or ``''`` when it is not one."""
    return F.regexp_extract(col, INTEGER_FIELD_PATTERN, 1)


def digits_to_long(digits: Column) -> Column:
    """BIGINT of signed digits from ``integer_digits``; NULL if empty or beyond 64 bits."""
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_bare_integer(col: Column) -> Column:
    """Read a bare signed decimal as BIGINT, or NULL for anything else."""
    return F.when(col.rlike(BARE_INTEGER_PATTERN), col.try_cast("bigint"))
