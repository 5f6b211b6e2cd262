"""Typing of raw dump text as built-in Spark expressions (no Python UDFs).

Every function takes and returns a Column, so the work stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"
"""The dump feeds write a missing field as backslash-N."""

INT_TEXT = r"^[+-]?[0-9]+\z"
"""Optional sign and ASCII digits only: no padding, decimals or exponents."""

DIGITS_TEXT = r"^[0-9]+\z"
FOUR_DIGITS = r"^[0-9]{4}\z"
TITLE_ID = r"^tt[0-9]{7,}\z"
"""A title id: 'tt' then seven or more ASCII digits."""

_SPACE = r"[\t\n\x0B\f\r ]"
DOUBLE_TEXT = (r"^" + _SPACE + r"*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)"
               + _SPACE + r"*\z")
"""Decimal or exponent notation, or NaN, with optional sign and surrounding white space."""


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_null(c: Column | str, marker: str = NULL_MARKER) -> Column:
    """A field wholly equal to the marker becomes null; anything else is kept verbatim."""
    c = col(c)
    return F.when(c != F.lit(marker), c)


def parse_int32(c: Column | str) -> Column:
    """Text to long, accepting only a sign and ASCII digits within signed 32 bits."""
    c = col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int")).cast("long")


def parse_double(c: Column | str) -> Column:
    """Text to double: decimal or exponent notation or NaN, white space around allowed."""
    c = col(c)
    return F.when(c.rlike(DOUBLE_TEXT), c.try_cast("double"))


def parse_flag(c: Column | str) -> Column:
    """'0' is false, any other text true, null stays null."""
    c = col(c)
    return F.when(c.isNotNull(), c != F.lit("0"))


def split_genres(c: Column | str) -> Column:
    """Comma-separated genres to a list.

    Null gives []; trailing commas are removed; inner empty items and order are
    kept; [] if nothing remains.
    """
    c = col(c)
    trimmed = F.regexp_replace(c, ",+\\z", "")
    return (F.when(c.isNull() | (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ",", -1)))


def is_int_text(c: Column | str) -> Column:
    return col(c).rlike(INT_TEXT)


def year_or_null(c: Column | str) -> Column:
    """startYear as a long when it is a sign and ASCII digits, else null."""
    c = col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("long"))


def year_strict(c: Column | str, what: str = "startYear") -> Column:
    """startYear as a long; any other non-null text fails the job."""
    c = col(c)
    parsed = c.try_cast("long")
    return (F.when(c.isNull(), F.lit(None).cast("long"))
            .when(c.rlike(INT_TEXT) & parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), c,
                                              F.lit("'"))).cast("long")))


def is_movie(title_type: Column | str = "titleType", value: str = "movie") -> Column:
    """titleType equal to the value in any letter case, without trimming; null is not."""
    return F.lower(col(title_type)) == F.lit(value.lower())


def first_element(c: Column | str) -> Column:
    """Element 0 of a list, null for a null or empty list."""
    return F.get(col(c), 0)


def distinct_non_empty(c: Column | str) -> Column:
    """Distinct non-empty elements of a string list, in first-seen order."""
    return F.array_distinct(F.filter(col(c), lambda g: g != F.lit("")))
