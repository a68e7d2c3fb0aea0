"""Row selection: required keys and the newest row per key.

``latest_per_key`` is written as an aggregation, not a ranking window: the
largest ``struct(order..., row)`` per key is kept. An aggregation combines on
the map side, so a key that holds a third of all rows (a hot app, a run of
exact repeats) is reduced inside each input task before anything is shuffled,
where a window would ship every one of its rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEST = "_best"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the whole row that is largest by ``order_by`` for every key.

    Order columns compare left to right, NULL lowest, so later columns break
    ties of earlier ones. Rows still tied after all order columns are told apart
    by their remaining content, which keeps the choice deterministic; exact
    repeats are one row. NULLs of the chosen row are never filled from others.
    Returns the key columns followed by the other columns in their input order.
    """
    named = [o for o in order_by if isinstance(o, str) and o in df.columns]
    fields = []
    for i, o in enumerate(order_by):
        fields.append(F.col(o).alias(o) if isinstance(o, str) and o in named else _col(o).alias(f"_o{i}"))
    rest = [c for c in df.columns if c not in keys and c not in named]
    ranked = F.struct(*fields, *[F.col(c) for c in rest])
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
              .agg(F.max(ranked).alias(_BEST))
              .select(*keys, *[F.col(f"{_BEST}.{c}").alias(c) for c in others]))


def conform(df: DataFrame, columns: Sequence[tuple[str, Column | str, str | None]]) -> DataFrame:
    """Select, cast and rename: ``(name, expression, type or None)`` per column."""
    out = []
    for name, expr, dtype in columns:
        c = _col(expr)
        out.append((c.cast(dtype) if dtype else c).alias(name))
    return df.select(*out)
