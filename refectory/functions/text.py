"""Text expressions: Unicode trimming, integer cells, names and clock strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (the set a Unicode-aware TrimSpace removes):
# TAB, LF, VT, FF, CR, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD .. HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_PATTERN = rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"
# An optionally signed decimal integer and nothing else.
INT_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"
# One clock part of a tariff window: H:MM or H.MM, hour 0-23, minute 00-59.
CLOCK_PATTERN = r"\A([01]?[0-9]|2[0-3])[:.]([0-5][0-9])\z"


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


def is_int_text(c: Column) -> Column:
    """True when the text is an optionally signed decimal integer that fits an int."""
    return c.rlike(INT_TEXT_PATTERN) & c.try_cast("int").isNotNull()


def int_or_zero(c: Column) -> Column:
    """Integer value of a price cell; anything that is not an integer is 0."""
    return F.coalesce(F.when(is_int_text(c), c.try_cast("int")), F.lit(0))


def identity(first: Column, last: Column) -> Column:
    """Billing identity 'first last'; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def is_blank_name(first: Column, last: Column) -> Column:
    """True when both name parts are NULL or empty (the padded name is one space)."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))) == " "


def clock_text(minute_of_day: Column) -> Column:
    """Zero-padded 'HH:MM' of a minute of the day."""
    h = F.lpad(F.floor(minute_of_day / 60).cast("string"), 2, "0")
    m = F.lpad((minute_of_day % 60).cast("string"), 2, "0")
    return F.concat(h, F.lit(":"), m)


def true_only(cond: Column) -> Column:
    """A condition that is FALSE when it would be NULL, so a NULL drops nothing."""
    return F.coalesce(cond, F.lit(False))
