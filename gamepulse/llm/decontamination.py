"""Benchmark passages in documents, verbatim or reworded.

Benchmark items are cut into passages whose TF-IDF rows give a latent semantic
space of fixed size (randomised SVD; document frequencies come from all documents). Every
document is read in overlapping windows; a window whose cosine with a passage is
high enough makes the item a candidate. So does a stretch of an item's own length
with enough of its words, which also finds short items and those made of common
words, whatever surrounds them. The longest common subsequence of item
and surrounding text then decides, with a separate look at the item's last
sentence, the answer, when the wording differs more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.latent import latent_basis, unit_rows
from gamepulse.llm.storage import stored
from gamepulse.llm.words import SpanHasher, TextSlice, Words, text_slices, word_spans

TERMS = 1 << 15
# The latent space has this many dimensions, however many passages span it.
DIMENSIONS = 256
# Items are compared in passes over the documents, each of about this many passages. An item with more has a pass to itself.
PASS_PASSAGES = 8192
# Windows are two blocks long and start at every block.
BLOCK_WORDS = 16
CANDIDATE_COSINE = 0.5
# Windows with less than this part of their length inside the space have little to do with any passage.
LEAST_INSIDE = 0.4
# Terms in nearly all documents (four fifths) don't move a window.
LEAST_RARITY = 0.8
# Words of an item found in order: enough by itself, or enough if the answer is there too.
COPIED, REWORDED, ANSWERED = 0.8, 0.6, 0.8
# This share of an item's words, the commonest, is not looked up in documents.
UNSEARCHED = 0.3
SLICE_BYTES = 1 << 19

IS_MARK = np.zeros(256, dtype=bool)
IS_MARK[[i for i in range(33, 127) if not chr(i).isalnum()]] = True


def plain_words(piece: TextSlice) -> Words:
    """Words without punctuation at their ends (up to three marks each side); bare punctuation is dropped."""
    text, start, end = word_spans(piece)
    for _ in range(3):
        start = start + (IS_MARK[piece.data[np.minimum(start, len(piece.data) - 1)]] & (start < end))
        end = end - (IS_MARK[piece.data[end - 1]] & (start < end))
    kept = start < end
    text, start, end = text[kept], start[kept], end[kept]
    return Words(text, start, end, SpanHasher(piece.data)(start, end) if len(start) else np.zeros(0, np.uint64))


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one bit per item word."""
    places: dict[int, int] = {}
    for place, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << place
    everything = row = (1 << len(item)) - 1
    for word in words:
        match = places.get(word)
        if match:
            kept = row & match
            row = ((row + kept) | (row - kept)) & everything
    return len(item) - row.bit_count()


def document_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each hashed term occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(TERMS, dtype=np.int64), 0
        for batch in batches:
            for piece in text_slices(batch.column(0), rows=1024):
                words = plain_words(piece)
                seen = np.zeros(piece.size * TERMS, dtype=bool)
                seen[words.text * TERMS + (words.hash % np.uint64(TERMS)).astype(np.int64)] = True
                total += seen.reshape(piece.size, TERMS).sum(axis=0)
                texts += piece.size
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1, dtype=np.int32)), pa.array(np.append(total, texts))], names=["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(TERMS + 1, dtype=np.int64)
    out[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    return out[:-1], int(out[-1])


class Item:
    """One benchmark item: its words, its answer's words, and whether an answer stands apart."""

    def __init__(self, item_id: int, text: str):
        piece = next(text_slices(pa.array([text])), None)
        words = plain_words(piece) if piece and len(piece.data) else None
        self.item_id = item_id
        self.words = words.hash.tolist() if words else []
        body = text.rstrip().rstrip(".?!")
        cut = len(body[:max(body.rfind(mark) for mark in ".?!:\n") + 1].encode())
        self.answer = words.hash[words.start >= cut].tolist() if words else []


def passes(items: Iterable[Item]) -> Iterator[list[Item]]:
    """The items in turn, cut where their passages would outgrow a pass."""
    some, held = [], 0
    for item in items:
        own = len(_passages([item])[0])
        if some and held + own > PASS_PASSAGES:
            yield some
            some, held = [], 0
        some.append(item)
        held += own
    if some:
        yield some


class WordSearch:
    """Finds stretches of documents that hold enough of an item's words to be a copy of it.

    A copy has at least ``REWORDED`` of the words, so it has enough of the rarer
    ones even if all the unsearched common ones are among them.
    """

    def __init__(self, items: list[Item], rarity: np.ndarray):
        word, owner, self.needed = [], [], np.zeros(len(items), dtype=np.int64)
        self.length = np.array([len(item.words) for item in items])
        for place, item in enumerate(items):
            own = np.array(item.words, dtype=np.uint64)
            kinds, times = np.unique(own, return_counts=True)
            order = np.argsort(rarity[(kinds % np.uint64(TERMS)).astype(np.int64)], kind="stable")
            left_out = int(np.searchsorted(np.cumsum(times[order]), UNSEARCHED * len(own), "right"))
            word.append(kinds[order[left_out:]])
            owner.append(np.full(len(kinds) - left_out, place))
            self.needed[place] = max(1, int(np.ceil(REWORDED * len(own) - 1e-9)) - int(times[order[:left_out]].sum()))
        word, owner = np.concatenate(word), np.concatenate(owner)
        order = np.argsort(word, kind="stable")
        self.owner = owner[order]
        self.word, self.first, self.count = np.unique(word[order], return_index=True, return_counts=True)

    def stretches(self, words: Words, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, end) of each stretch, two item lengths long."""
        at = np.minimum(np.searchsorted(self.word, words.hash), len(self.word) - 1)
        hit = np.flatnonzero(self.word[at] == words.hash)
        at = at[hit]
        times = self.count[at]
        turn = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        item, hit = self.owner[np.repeat(self.first[at], times) + turn], np.repeat(hit, times)
        text = words.text[hit]
        part = (hit - first[text]) // self.length[item]
        # Parts of different texts are never neighbours.
        span = len(words.text) + 2
        key, n = np.unique((item * (int(words.text[-1]) + 1) + text) * span + part, return_counts=True)
        follows = np.append(np.diff(key) == 1, False)
        leads = np.append(False, follows[:-1])
        both = n + np.append(n[1:], 0) * follows
        item, text = np.divmod(key // span, int(words.text[-1]) + 1)
        # The last part of a run is covered by the stretch before it.
        kept = np.flatnonzero((both >= self.needed[item]) & (follows | ~leads))
        start = first[text] + key % span * self.length[item]
        yield from zip(text[kept].tolist(), item[kept].tolist(), start[kept].tolist(), (start + 2 * self.length[item])[kept].tolist())


def _cosine(item: list[int], words: np.ndarray, rarity: np.ndarray) -> float:
    """Cosine of the TF-IDF vectors of an item and a stretch of words."""
    one, two = (np.bincount((np.array(w, dtype=np.uint64) % np.uint64(TERMS)).astype(np.int64), minlength=TERMS) * rarity for w in (item, words))
    return float(one @ two / max(np.linalg.norm(one) * np.linalg.norm(two), 1e-12))


def _passages(items: list[Item]) -> tuple[list[np.ndarray], np.ndarray]:
    """Terms of each window-sized passage, and the item it belongs to."""
    terms, owner = [], []
    for place, item in enumerate(items):
        for start in range(0, max(1, len(item.words) - BLOCK_WORDS), BLOCK_WORDS):
            part = np.array(item.words[start:start + 2 * BLOCK_WORDS], dtype=np.uint64)
            if len(part):
                terms.append((part % np.uint64(TERMS)).astype(np.int32))
                owner.append(place)
    return terms, np.array(owner, dtype=np.int64)


def _leaks(piece: TextSlice, rarity: np.ndarray, basis: np.ndarray, known: np.ndarray, passages: np.ndarray,
           owner: np.ndarray, items: list[Item], search: WordSearch) -> Iterator[tuple[int, int, float, float]]:
    """(text, item, cosine, share of the item found in order) of each confirmed leak."""
    words = plain_words(piece)
    if not len(words.text):
        return
    term = (words.hash % np.uint64(TERMS)).astype(np.int64)
    counts = np.bincount(words.text, minlength=piece.size)
    first = np.cumsum(counts) - counts
    blocks = -(-counts // BLOCK_WORDS)
    first_block = np.cumsum(blocks) - blocks
    block = first_block[words.text] + (np.arange(len(term)) - first[words.text]) // BLOCK_WORDS
    total = int(blocks.sum())
    weight = np.bincount(block, rarity[term] ** 2, minlength=total)
    hit = np.flatnonzero(known[term])
    vectors = np.zeros((total, basis.shape[1]), dtype=np.float32)
    if len(hit):
        opens = np.flatnonzero(np.diff(block[hit], prepend=-1))
        turn = np.arange(len(hit)) - np.repeat(opens, np.diff(np.append(opens, len(hit))))
        for step in range(int(turn.max()) + 1):
            own = hit[turn == step]
            vectors[block[own]] += basis[term[own]]
    text_of = np.repeat(np.arange(piece.size), blocks)
    follows = np.append(text_of[1:] == text_of[:-1], False)
    after = np.minimum(np.arange(total) + 1, total - 1)
    vectors = vectors + vectors[after] * follows[:, None]
    length = np.sqrt(weight + weight[after] * follows)
    inside = np.linalg.norm(vectors, axis=1)
    rows = np.flatnonzero((inside >= LEAST_INSIDE * length) & (inside > 0))
    best: dict[tuple[int, int], tuple[float, list[int]]] = {}
    for start in range(0, len(rows), 4096):
        some = rows[start:start + 4096]
        cosines = (vectors[some] / inside[some, None]) @ passages.T
        for r, p in zip(*np.nonzero(cosines >= CANDIDATE_COSINE)):
            window, cosine = int(some[r]), float(cosines[r, p])
            key = int(text_of[window]), int(owner[p])
            old = best.get(key, (0.0, []))
            best[key] = max(old[0], cosine), [*old[1], window]
    leaks: dict[tuple[int, int], tuple[float, float]] = {}
    for (text, place), (cosine, windows) in best.items():
        size = len(items[place].words)
        for window in windows:
            middle = first[text] + (window - first_block[text]) * BLOCK_WORDS
            low = max(first[text], middle - size)
            high = min(first[text] + counts[text], middle + 2 * BLOCK_WORDS + size)
            found = _share(items[place], words.hash[low:high].tolist())
            if found > leaks.get((text, place), (0.0, 0.0))[1]:
                leaks[text, place] = cosine, found
            if found >= COPIED:
                break
    for text, place, low, high in search.stretches(words, first):
        old = leaks.get((text, place), (0.0, 0.0))
        if old[1] < COPIED:
            nearby = words.hash[low:min(high, first[text] + counts[text])]
            found = _share(items[place], nearby.tolist())
            if found > old[1]:
                leaks[text, place] = max(old[0], _cosine(items[place].words, nearby, rarity)), found
    for (text, place), (cosine, found) in leaks.items():
        yield text, items[place].item_id, cosine, found


def _share(item: Item, nearby: list[int]) -> float:
    """Share of an item's words found in order, 0 if too few for a copy."""
    share = common_subsequence(item.words, nearby) / len(item.words)
    if share < COPIED and (share < REWORDED or not item.answer or common_subsequence(
            item.answer, nearby) < ANSWERED * len(item.answer)):
        return 0.0
    return share


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine and found (share of the item's words in order), one row per leak.

    Items and documents without words match nothing; repeated items and
    documents give repeated rows. ``docs`` needs doc_id and text, ``benchmark``
    item_id and text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    benchmark = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    seen, texts = document_counts(docs)
    rarity = np.log(1 + (1 + texts) / (1 + seen)).astype(np.float32)
    found = []
    for items in passes(item for r in benchmark.toLocalIterator() if (item := Item(r["item_id"], r["text"])).words):
        terms, owner = _passages(items)
        used = np.unique(np.concatenate(terms))
        rows = spark.createDataFrame(pa.table({
            "term": pa.array([np.searchsorted(used, t).astype(np.int32) for t in terms], pa.list_(pa.int32())),
            "weight": pa.array([rarity[t] for t in terms], pa.list_(pa.float32()))})).coalesce(4)
        dimensions = min(len(terms), len(used), DIMENSIONS)
        basis = np.zeros((TERMS, dimensions), dtype=np.float32)
        basis[used] = latent_basis(rows, len(used), dimensions) * rarity[used, None]
        passages = unit_rows(np.stack([basis[t].sum(axis=0) for t in terms]))
        known = np.zeros(TERMS, dtype=bool)
        known[used[rarity[used] >= LEAST_RARITY]] = True
        shared = spark.sparkContext.broadcast((rarity, basis, known, passages, owner, items, WordSearch(items, rarity)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                leaks = [(ids[piece.first + text], *rest) for piece in text_slices(batch.column(1), SLICE_BYTES)
                         for text, *rest in _leaks(piece, *shared.value)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([leak[k] for leak in leaks], kind) for k, kind in enumerate(
                        (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=["doc_id", "item_id", "cosine", "found"])

        found.append(docs.mapInArrow(search, "doc_id long, item_id long, cosine double, found double"))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, cosine double, found double")
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return stored(leaks, "benchmark-leaks")


def leaked_documents(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
