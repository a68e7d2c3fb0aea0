"""Shards of near-equal byte size that never split a group of equal texts.

Texts are ordered by a hash, which cuts them into at most 65,536 atomic groups;
equal texts always share a group. The smallest capacity that lets the ordered
groups fill the shards is found by binary search, each candidate checked by
filling shards greedily, and the groups are cut there. Only the group sizes
reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.storage import stored

GROUP_BITS = 16
# Rows of a shard are numbered in this many independent parts.
SLOT_PARTS = 1024


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of each shard after the first, for the smallest possible largest shard.

    ``sizes`` are the ordered group sizes. Trailing shards may stay empty: their
    cut is the number of groups.
    """
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    if not len(ends):
        return [0] * (shards - 1)

    def fill(capacity: int) -> list[int]:
        cuts, used = [], 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, used + capacity, "right"))
            cuts.append(at)
            used = int(ends[at - 1]) if at else 0
        return cuts

    low, high = max(int(max(sizes)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if fill(middle)[-1] == len(ends):
            high = middle
        else:
            low = middle + 1
    return fill(low)[:-1]


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps. Repeated rows take
    slots of their own. A single text group larger than an equal share sets the
    capacity, since groups are never split.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("text_group"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SLOT_PARTS)).cast("int").alias("part")), "sized-texts")
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("size")).orderBy("text_group").collect()
    cuts = minimax_cuts([g["size"] for g in groups], shards)
    starts = [groups[cut]["text_group"] if cut < len(groups) else 1 << GROUP_BITS for cut in cuts]
    shard = sum(((F.col("text_group") >= start).cast("int") for start in starts), F.lit(0))
    rows = rows.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "part").count()
               .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("row", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row")).alias("slot")))
