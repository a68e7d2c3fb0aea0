"""Exact Jaccard join of word-shingle sets, returned as one class per document.

Two documents link when their sets of word shingles are similar enough. The
join works on sets, not documents: equal sets are one entry however many copies
exist. Each set lists its shingles in one global order, rare ones first, and is
indexed under the first few only (a linked pair must share one of those). In
each index list:

* **Positions skip blocks.** The position of a shared shingle bounds the overlap
  that is still possible; entries beyond the bound are skipped unseen.
* **Similar sets share answers.** Every set is first compared with one leader,
  the most central set it shares lists with. A confirmed set takes over its
  leader's class, so the lists are searched again only where they hold sets of
  different classes. No pair within a class is ever formed.

Sets and shingles are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.components import components
from gamepulse.llm.storage import stored
from gamepulse.llm.words import mix, shingles, text_slices, words_of

# Shingles gathered before their repeated ones are reported, and how often one must occur among them.
COUNT_WINDOW = 4_000_000
REPEATED = 3
# The most frequent shingles, up to this many (16 bytes each), are ordered by their counts, after all others.
# Their number changes how much is compared, never what is found.
FREQUENT_SHINGLES = 1_000_000
# Bits of the parity sketch that rules out pairs before their sets are compared whole.
SKETCH_BITS = 2048
SLICE_ROWS = 2048
# A broadcast table of document ids stays under this many rows (8 bytes each).
BROADCAST_ROWS = 2_000_000


def _sets(column, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text slice: first row, set size and set id per text, and all shingles as (text, hash)."""
    for piece in text_slices(column, rows=SLICE_ROWS):
        text, value = shingles(words_of(piece), piece.size, width)
        size = np.bincount(text, minlength=piece.size)
        sums = np.zeros(len(value) + 1, dtype=np.uint64)
        np.cumsum(mix(value + np.uint64(1)), out=sums[1:])
        ends = np.cumsum(size)
        set_id = mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64)
        yield piece.first, size, set_id, text, value


def _sketches(texts: int, text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One bit per hash class and text: whether it holds an odd number of the text's shingles.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    cell = text * SKETCH_BITS + (value >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
    odd = np.bincount(cell, minlength=texts * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(texts, SKETCH_BITS // 64)


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size and id per document, and now and then a row of shingles frequent in the task."""
    held, rows = [], 0

    def frequent() -> pa.RecordBatch:
        value, count = np.unique(np.concatenate(held), return_counts=True)
        keep = count >= REPEATED
        return pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), pa.array([rows], pa.int64()), pa.array([None], pa.int64()),
             pa.array([value[keep].view(np.int64)], pa.list_(pa.int64())),
             pa.array([count[keep]], pa.list_(pa.int64())), pa.array([None], pa.list_(pa.int64()))], names=_DESCRIBED)

    for batch in batches:
        sizes, ids, sketches = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, SKETCH_BITS // 64), np.int64)]
        for _, size, set_id, text, value in _sets(batch.column(1), width):
            sizes.append(size)
            ids.append(set_id)
            sketches.append(_sketches(len(size), text, value))
            held.append(value)
            rows += len(size)
            if sum(map(len, held)) >= COUNT_WINDOW:
                yield frequent()
                held, rows = [], 0
        size = np.concatenate(sizes)
        nothing = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
        sketch = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(sketches).ravel()), SKETCH_BITS // 64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size), pa.array(np.concatenate(ids), mask=size == 0), nothing, nothing,
             sketch.cast(pa.list_(pa.int64()))],
            names=_DESCRIBED)
    if held:
        yield frequent()


_DESCRIBED = ["doc_id", "n_shingles", "set_id", "shingles", "counts", "sketch"]


def _ordered(text: np.ndarray, value: np.ndarray, size: np.ndarray, frequent: np.ndarray,
             ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text in the global order (rare first), with their positions."""
    rank = np.zeros(len(value), dtype=np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, value), len(frequent) - 1)
        rank = np.where(frequent[at] == value, ranks[at], 0)
        order = np.lexsort((value, rank, text))
        text, value = text[order], value[order]
    ends = np.cumsum(size)
    return text, value, np.arange(len(text)) - (ends - size)[text]


def _postings(batches: Iterator[pa.RecordBatch], width: int, percent: int, buckets: int,
              frequent) -> Iterator[pa.RecordBatch]:
    """Index entries of each distinct set's leading shingles, packed by list bucket."""
    tokens, ranks = frequent.value
    for batch in batches:
        seen: set[int] = set()
        parts = []
        for _, size, set_id, text, value in _sets(batch.column(0), width):
            fresh = np.array([s not in seen and not seen.add(s) for s in set_id.tolist()], dtype=bool)
            keep = fresh[text]
            text, value, position = _ordered(text[keep], value[keep], np.where(fresh, size, 0), tokens, ranks)
            own = size[text]
            lead = position <= own - -(-percent * own // 100)
            parts.append((value[lead], set_id[text[lead]], own[lead].astype(np.int32),
                          position[lead].astype(np.int32)))
        if not parts:
            continue
        columns = [np.concatenate(column) for column in zip(*parts)]
        bucket = (columns[0] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        columns = [column[order] for column in columns]
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(edges))
        packed = [b"".join(column[edges[b]:edges[b + 1]].tobytes() for column in columns) for b in filled]
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(packed, pa.binary())],
                                         names=["bucket", "entries"])


def _unpack(blobs: list[bytes]) -> list[np.ndarray]:
    """The packed index entries as columns: shingle, set, size, position."""
    columns: list[list[np.ndarray]] = [[], [], [], []]
    for blob in blobs:
        count, at = len(blob) // 24, 0
        for column, kind in zip(columns, (np.uint64, np.int64, np.int32, np.int32)):
            column.append(np.frombuffer(blob, kind, count, at))
            at += count * np.dtype(kind).itemsize
    return [np.concatenate(column) for column in columns]


def possible(size_a, size_b, position_a, position_b, percent: int):
    """True where two sets whose first shared shingle has these positions can still be similar."""
    needed = -(-percent * (size_a + size_b) // (100 + percent))
    left = np.minimum(size_a - position_a, size_b - position_b)
    return (left >= needed) & (np.minimum(size_a, size_b) >= needed)


def _shared_lists(table: pa.Table, percent: int) -> pa.Table:
    """The shared index lists of one bucket, each entry with the list's most central set as leader."""
    value, set_id, size, position = _unpack(table.column("entries").to_pylist())
    order = np.lexsort((set_id, size, position, value))
    value, set_id, size, position = (column[order] for column in (value, set_id, size, position))
    fresh = np.ones(len(value), dtype=bool)
    fresh[1:] = (value[1:] != value[:-1]) | (set_id[1:] != set_id[:-1])
    value, set_id, size, position = (column[fresh] for column in (value, set_id, size, position))
    starts = np.ones(len(value), dtype=bool)
    starts[1:] = value[1:] != value[:-1]
    group = np.cumsum(starts) - 1
    head = np.flatnonzero(starts)[group] if len(value) else np.zeros(0, np.int64)
    shared = np.bincount(group, minlength=1)[group] > 1 if len(value) else np.zeros(0, bool)
    linked = shared & (set_id != set_id[head]) & possible(size.astype(np.int64), size[head], position, position[head], percent)
    return pa.table({"shingle": value[shared].view(np.int64), "set_id": set_id[shared], "size": size[shared],
                     "position": position[shared], "leader": pa.array(set_id[head][shared], mask=~linked[shared])})


def _shingle_lists(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(set id, its shingles), once per set and task."""
    seen: set[int] = set()
    for batch in batches:
        for _, size, set_id, text, value in _sets(batch.column(0), width):
            fresh = np.array([s not in seen and not seen.add(s) for s in set_id.tolist()], dtype=bool)
            size, set_id, value = size[fresh], set_id[fresh], value[fresh[text]]
            offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_id), pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64)))],
                names=["set_id", "shingles"])


def _confirmed(pairs: DataFrame, docs: DataFrame, holders: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough.

    Sketches rule out most pairs that are not; the others are compared whole.
    """
    one, two = (holders.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                               F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    unlike = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)
    both = F.col("n_a") + F.col("n_b")
    pairs = stored(pairs.join(one, "a").join(two, "b")
                   .where(unlike <= both - 2 * F.ceil(both * percent / (100 + percent) - 1e-9)).select("a", "b"), "likely-pairs")
    wanted = stored(pairs.select("a").union(pairs.select("b")).distinct()
                    .join(holders, F.col("a") == F.col("set_id")).select("doc_id"), "compared-documents")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sets = stored(docs.join(wanted, "doc_id").select("text")
                  .mapInArrow(partial(_shingle_lists, width=width), "set_id long, shingles array<long>"), "compared-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(shared * (100 + percent) >= (F.size("of_a") + F.size("of_b")) * percent).select("a", "b").distinct())


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, set_id and component_id.

    Documents link when ``100 * shared shingles >= percent * all shingles of
    both``; ``component_id`` is the smallest doc_id that links reach. Texts
    shorter than ``width`` words count as one shingle. Texts that are null or
    hold no word have no set (``set_id`` null) and keep their own doc_id. Rows
    without a doc_id join a class through an equal set only.
    Repeated rows stay repeated. ``docs`` needs doc_id (long) and text; other
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(docs.mapInArrow(partial(_describe, width=width),
                                       "doc_id long, n_shingles long, set_id long, shingles array<long>, counts array<long>, sketch array<long>"),
                       "shingle-sets")
    members = described.where("shingles is null").select("doc_id", "n_shingles", "set_id")
    sketches = described.where("set_id is not null")
    frequent = (described.where("shingles is not null")
                .select(F.explode(F.arrays_zip("shingles", "counts")).alias("s"))
                .groupBy(F.col("s.shingles").alias("shingle")).agg(F.sum("s.counts").alias("n"))
                .orderBy(F.desc("n")).limit(FREQUENT_SHINGLES).toArrow())
    tokens = frequent.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    shared_tokens = spark.sparkContext.broadcast((tokens[order], frequent.column("n").to_numpy()[order]))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = stored(docs.select("text").where("text is not null")
                   .mapInArrow(partial(_postings, width=width, percent=percent, buckets=buckets, frequent=shared_tokens),
                               "bucket int, entries binary")
                   .groupBy("bucket")
                   .applyInArrow(lambda table: _shared_lists(table, percent),
                                 "shingle long, set_id long, size int, position int, leader long"),
                   "shared-lists")
    holders = stored(sketches.groupBy("set_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "n_shingles", "sketch")).alias("s"))
                     .select("set_id", "s.doc_id", "s.n_shingles", "s.sketch"), "sets")

    led = (lists.where("leader is not null").groupBy("set_id", "leader").count()
           .groupBy(F.col("set_id").alias("a")).agg(F.max(F.struct("count", "leader")).leader.alias("b")))
    links = stored(_confirmed(stored(led, "led-sets"), docs, holders, width, percent), "leader-links")
    classes = stored(components(links), "leader-classes")

    entries = (lists.join(classes, F.col("set_id") == F.col("node"), "left")
               .select("shingle", "set_id", "size", "position", F.coalesce("component", "set_id").alias("class")))
    mixed = entries.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    entries = stored(entries.join(mixed.select("shingle"), "shingle"), "open-lists")
    other = entries.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "size", "position", "class")))
    needed = F.ceil((F.col("size") + F.col("size_b")) * percent / (100 + percent) - 1e-9)
    across = (entries.join(other, "shingle")
              .where((F.col("class") < F.col("class_b"))
                     & (F.least(F.col("size") - F.col("position"), F.col("size_b") - F.col("position_b")) >= needed))
              .select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b")).distinct())
    found = _confirmed(stored(across, "open-pairs"), docs, holders, width, percent)
    classes = stored(components(links.union(found)), "classes")

    named = (holders.join(classes, F.col("set_id") == F.col("node"), "left")
             .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("class")))
    lowest = named.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "class").select("set_id", "component_id")
    return (members.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id"))
