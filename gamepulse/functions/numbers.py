"""Percentages in exact decimal arithmetic, rounded half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(27,2)"


def _hundred() -> Column:
    # A decimal literal keeps the arithmetic exact, as SQL's 100.0 does.
    return F.lit(Decimal("100.0"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, total: Column | str) -> Column:
    """``part * 100 / total`` to 2 places; NULL unless ``total > 0``."""
    p, t = _col(part), _col(total)
    return F.when(t > 0, F.round(p * _hundred() / t, 2)).cast(PERCENT_TYPE)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Percent change from ``previous``; NULL when it is NULL or zero."""
    cur, prev = _col(current), _col(previous)
    return F.when(prev != 0, F.round((cur - prev) * _hundred() / prev, 2)).cast(PERCENT_TYPE)
