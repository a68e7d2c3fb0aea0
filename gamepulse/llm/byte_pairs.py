"""Byte-level BPE encoding and decoding with a lazily determinised transducer.

Ranked merges compile into a machine over bytes whose arcs spell tokens. Two
tokens may stand side by side only if merging their joint bytes leaves them
apart; every byte string then has exactly one path, the encoding that the merges
define. Following all open paths at once makes the machine deterministic: its
states are built when a text first needs them. A token is emitted as soon as all
open paths share it, which is never later than the longest token that could
still cover it.

Decoding joins the tokens' bytes. A state machine over UTF-8 follows them token
by token, so a stream of tokens gives text as soon as characters are complete.
"""

from __future__ import annotations

import base64
import gc
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.words import text_slices

# Kept per Python worker; beyond that the memory starts afresh.
KEPT_PIECES = 200_000
KEPT_STATES = 120_000
KEPT_PAIRS = 200_000

# Later than any merge, and no token.
NEVER = 1 << 60
NONE = -1

SPACE, LETTER, NUMBER, OTHER = range(4)
# Letters after an apostrophe that make one piece with it.
ENDINGS = ["s", "t", "m", "d", "re", "ve", "ll"]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(first, last)))
        for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for run in regex.finditer(pattern, characters):
                kinds[first + run.start():first + run.end()] = kind
    return kinds


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that begin at ``at``."""
    points = data[at].astype(np.int32)
    long = np.flatnonzero(points >= 0xC0)
    lead = points[long]
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0x100)):
        chosen = long[(lead >= low) & (lead < high)]
        value = points[chosen] & (0x7F >> size)
        for step in range(1, size):
            value = value << 6 | data[np.minimum(at[chosen] + step, len(data) - 1)] & 0x3F
        points[chosen] = np.minimum(value, 0x10FFFF)
    return points


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces begin in texts that lie one after another.

    A piece is a run of letters, of numbers or of other signs, each with one
    space in front if there is one; an apostrophe with one of ENDINGS; or white
    space. Merges never cross pieces.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    count = len(at)
    if not count:
        return at
    points = _code_points(data, at)
    kind = character_kinds()[points]
    text_start = np.zeros(count + 3, dtype=bool)
    text_start[np.searchsorted(at, offsets)] = True
    run_start = text_start[:count + 1].copy()
    run_start[1:count] |= kind[1:] != kind[:-1]
    start = run_start[:count].copy()
    # The last white space before a word is cut off, and goes with the word if it is a space.
    before_word = (kind == SPACE) & run_start[1:] & ~text_start[1:count + 1]
    start |= before_word
    start[1:] &= ~(before_word & (points == ord(" ")))[:-1]
    quotes = np.flatnonzero(start & (points == ord("'")) & run_start[1:] & ~text_start[1:count + 1])
    following = np.concatenate([points, [0, 0, 0]])
    for ending in ENDINGS:
        fits = np.ones(len(quotes), dtype=bool)
        for step, letter in enumerate(ending, 1):
            fits &= (following[quotes + step] == ord(letter)) & ~text_start[quotes + step]
        start[quotes[fits] + 1] = False
        after = quotes[fits] + 1 + len(ending)
        start[after[after < count]] = True
    return at[start]


class TokenTexts:
    """The bytes behind token ids.

    ``ranks`` holds a token and its rank, which is also its id, in each line:
    the token in base64, then the rank.
    """

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.texts = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.texts[rank] = token
        self.tokens = pa.array(self.texts, pa.large_binary())
        self.moves = token_moves(self.texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null for null. Bytes that spell no character become U+FFFD."""
        flat = ids.flatten()
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        ends, data = joined_bytes(self.tokens.take(flat))
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[bounds]), pa.py_buffer(data)])
        if self._all_complete(flat.to_numpy(), bounds):
            texts = texts.cast(pa.string())
        else:
            texts = pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))

    def _all_complete(self, ids: np.ndarray, bounds: np.ndarray) -> bool:
        """Whether each text's tokens end with a complete character and break none."""
        done = 0
        for at in np.flatnonzero(self.moves[0][ids]).tolist():
            if at < done:
                continue
            done, state = at, 0
            stop = bounds[np.searchsorted(bounds, at, "right")]
            while done < stop:
                state = self.moves[state, ids[done]]
                done += 1
                if state in (0, BROKEN):
                    break
            if state:
                return False
        return True

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as the ids come in: each part as soon as its characters are complete."""
        state, held = 0, b""
        for token in ids:
            held += self.texts[token]
            state = int(self.moves[state, token])
            if state == BROKEN:
                state, open_bytes = unfinished(held)
                ready, held = held[:len(held) - open_bytes], held[len(held) - open_bytes:]
                yield ready.decode("utf-8", "replace")
            elif state == 0 and held:
                yield held.decode()
                held = b""
        if held:
            yield held.decode("utf-8", "replace")


class BytePairTransducer(TokenTexts):
    """Merges compiled for encoding; all single bytes must be tokens.

    A state holds all open paths through one position: of each, the ids of its
    tokens from the last emitted one on, and the node that the bytes of its next
    token have reached.
    """

    def __init__(self, ranks: bytes):
        super().__init__(ranks)
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("some single bytes are no tokens")
        # Nodes spell the front parts of tokens: arcs[node << 8 | byte] is the next node.
        self.arcs: dict[int, int] = {}
        ends = {}
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                node = self.arcs.setdefault(node << 8 | byte, len(self.arcs) + 1)
            ends[node] = rank
        self.token_at = [ends.get(node, NONE) for node in range(len(self.arcs) + 1)]
        self.packed = [np.int32(rank).tobytes() for rank in range(len(self.texts))]
        self.edges: tuple[dict, dict] = {}, {}
        self.apart: dict[int, bool] = {}
        self.pieces: dict[bytes, bytes] = {}
        self._restart()

    def _restart(self) -> None:
        """Forget all states but the first."""
        self.states: list[tuple[tuple[tuple[int, ...], int], ...]] = [(((NONE,), 0),)]
        self.numbers: dict[tuple, int] = {}
        self.steps: dict[int, tuple[int, bytes]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge completes ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The tokens that form one end of ``token`` while it is merged: (bytes, first and last moment)."""
        known = self.edges[side].get(token)
        if known is None:
            known, end, part = [], NEVER, self.texts[token]
            while len(part) > 1:
                known.append((part, self.ranks[part], end))
                end, part = self.ranks[part], self._halves(part)[side]
            known.append((part, -1, end))
            self.edges[side][token] = known
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are.

        Merges happen in the order of their ranks. The border between the tokens
        falls if the parts that touch it at some moment merge before either
        grows away from it; of equal merges the one further left comes first.
        """
        if left == NONE:
            return True
        ranks = self.ranks
        for a, a_born, a_end in self._edge(left, 1):
            for b, b_born, b_end in self._edge(right, 0):
                if a_born < b_end and b_born < a_end:
                    joint = ranks.get(a + b)
                    if joint is not None and joint < a_end and joint <= b_end:
                        return False
        return True

    def _complete(self, paths: tuple) -> tuple[int, ...]:
        """Of a state's paths, the one that ends with a whole token here."""
        token_at, apart = self.token_at, self.apart
        for path, node in paths:
            token = token_at[node]
            if token != NONE:
                pair = path[-1] << 32 | token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= KEPT_PAIRS:
                        apart.clear()
                    fits = apart[pair] = self._stay_apart(path[-1], token)
                if fits:
                    return *path, token
        raise ValueError("the ranks do not come from merges")

    def _step(self, state: int, byte: int) -> tuple[int, bytes]:
        """The state after one more byte, and the ids that are certain by then."""
        arcs, before = self.arcs, self.states[state]
        paths = []
        for path, node in before:
            node = arcs.get(node << 8 | byte)
            if node:
                paths.append((path, node))
        if state:
            paths.append((self._complete(before), arcs[byte]))
        first, certain, shared = paths[0][0], b"", 1
        while shared < len(first) and all([len(path) > shared and path[shared] == first[shared] for path, _ in paths]):
            certain += self.packed[first[shared]]
            shared += 1
        if shared > 1:
            paths = [(path[shared - 1:], node) for path, node in paths]
        following = tuple(paths)
        number = self.numbers.get(following)
        if number is None:
            number = self.numbers[following] = len(self.states)
            self.states.append(following)
        found = self.steps[state << 8 | byte] = number, certain
        return found

    def piece_ids(self, piece: bytes) -> bytes:
        """One piece's ids as packed 32-bit integers."""
        packed = self.pieces.get(piece)
        if packed is None:
            if len(self.states) >= KEPT_STATES:
                self._restart()
            state, packed, steps = 0, b"", self.steps
            for byte in piece:
                state, certain = steps.get(state << 8 | byte) or self._step(state, byte)
                if certain:
                    packed += certain
            for token in self._complete(self.states[state])[1:]:
                packed += self.packed[token]
            if len(self.pieces) >= KEPT_PIECES:
                self.pieces.clear()
            if len(piece) < 64:
                self.pieces[piece] = packed
        return packed

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, in slices of a few megabytes; null and empty texts have none."""
        for part in text_slices(texts):
            start = piece_starts(part.data, part.offsets)
            edges = np.append(start, len(part.data))
            pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(part.data)])
            pieces = pieces.dictionary_encode()
            packed = pa.array(map(self.piece_ids, pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
            ends, ids = joined_bytes(packed)
            bounds = ends[np.searchsorted(start, part.offsets)] // 4
            yield pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))


# States of the UTF-8 machine: 0 between characters, 1 to 3 with so many bytes to come, 4 to 7
# after the first bytes E0, ED, F0 and F4, which restrict the second, and BROKEN.
BROKEN = 8
_RULES = [(0, 0x00, 0x7F, 0), (0, 0xC2, 0xDF, 1), (0, 0xE1, 0xEF, 2), (0, 0xE0, 0xE0, 4), (0, 0xED, 0xED, 5),
          (0, 0xF1, 0xF3, 3), (0, 0xF0, 0xF0, 6), (0, 0xF4, 0xF4, 7), (1, 0x80, 0xBF, 0), (2, 0x80, 0xBF, 1),
          (3, 0x80, 0xBF, 2), (4, 0xA0, 0xBF, 1), (5, 0x80, 0x9F, 1), (6, 0x90, 0xBF, 2), (7, 0x80, 0x8F, 2)]
BYTE_MOVES = np.full((BROKEN + 1, 256), BROKEN, dtype=np.uint8)
for _state, _low, _high, _next in _RULES:
    BYTE_MOVES[_state, _low:_high + 1] = _next


def token_moves(tokens: list[bytes]) -> np.ndarray:
    """The UTF-8 machine's state after each token, by the state before it."""
    sizes = np.array([len(token) for token in tokens])
    moves = np.repeat(np.arange(BROKEN + 1, dtype=np.uint8)[:, None], len(tokens), axis=1)
    for at in range(sizes.max(initial=0)):
        longer = np.flatnonzero(sizes > at)
        moves[:, longer] = BYTE_MOVES[moves[:, longer], [tokens[i][at] for i in longer]]
    return moves


def unfinished(data: bytes) -> tuple[int, int]:
    """State after ``data`` and how many of its last bytes may still become a character."""
    state = length = 0
    for byte in data:
        after = int(BYTE_MOVES[state, byte])
        if after == BROKEN and state:
            after, length = int(BYTE_MOVES[0, byte]), 0
        state = 0 if after == BROKEN else after
        length = length + 1 if state else 0
    return state, length


def joined_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a large_binary array that starts at its buffers' front."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64, len(values) + 1) if len(values) else np.zeros(1, np.int64)
    return ends, np.frombuffer(data, np.uint8, ends[-1]) if ends[-1] else np.zeros(0, np.uint8)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's bytes; ``path`` defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def compiled(kind: type[TokenTexts], ranks: bytes) -> TokenTexts:
    """A worker's machine, which keeps the states built so far from task to task."""
    return kind(ranks)


def _with_column(df: DataFrame, source: str, ranks: bytes, name: str, kind: str, machine_kind, convert) -> DataFrame:
    """``df`` with a column more, replaced if present: what ``convert(machine, column)`` yields, part by part."""
    rest = df.drop(name)
    at = rest.columns.index(source)
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(machine_kind, shared.value)
        # A machine's tables are large and free of cycles: searching them for cycles took a quarter of the time.
        gc.disable()
        try:
            for whole in batches:
                first = 0
                for found in convert(machine, whole.column(at)):
                    batch = whole.slice(first, len(found))
                    first += len(found)
                    yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])
        finally:
            gc.enable()

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
    return rest.mapInArrow(run, ", ".join([*fields, f"{name} {kind}"]))


def _encoded(machine: BytePairTransducer, texts: pa.Array) -> Iterator[pa.ListArray]:
    first = 0
    for ids in machine.encode(texts):
        absent = texts.slice(first, len(ids)).is_null()
        first += len(ids)
        yield pa.ListArray.from_arrays(ids.offsets, ids.values, mask=absent)


def _decoded(machine: TokenTexts, ids: pa.ListArray) -> Iterator[pa.Array]:
    for first in range(0, len(ids), 500):
        yield machine.decode(ids.slice(first, 500))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with the column ids, replaced if present: the token ids of ``text``.

    Null texts give null, empty texts an empty array. Characters that Unicode
    added after version 16 count as letters or numbers if the regex library
    knows them.
    """
    return _with_column(docs, "text", ranks, "ids", "array<int>", BytePairTransducer, _encoded)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the column decoded, replaced if present: the text that ``ids`` spell; null for null."""
    return _with_column(encoded, "ids", ranks, "decoded", "string", TokenTexts, _decoded)


def token_digests(spark, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranks = read_ranks()
    decoded = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
