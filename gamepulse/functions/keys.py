"""Stable hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for a NULL part of a composite key, so that NULL and '' differ.
_NULL_PART = "_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the key's text.

    One column hashes its decimal text (10 -> d3d9446802a44259755d38e6d163e820);
    several are joined with '-' first.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws("-", *[F.coalesce(p, F.lit(_NULL_PART)) for p in parts]))
