"""Column expressions on texts shared by the operators that use SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    return F.when(trimmed(text) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed(text), _GAP))


def count_of(text: Column, other_than: str) -> Column:
    """Code points of ``text`` that the negated class ``other_than`` does not match."""
    return F.length(F.regexp_replace(text, f"{other_than}+", "")).cast("long")
