"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer, optionally signed, with white space around it.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    trimmed = trim_spaces(c)
    return F.when(trimmed != F.lit(""), trimmed)


def parse_int_id(c: Column | str) -> Column:
    """Text holding a base-10 integer id as a bigint; anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("bigint"))
