"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model compiles into three machines: the normaliser (spaces become the mark
U+2581, one is put in front), the pieces as arcs from characters to ids, and byte
arcs for characters that no piece covers. A fourth accepts only neighbours that
the model's merge order leaves apart: any other neighbours weigh infinity. The
tropical shortest path through the composition with a text is then the model's
own segmentation. Pieces never cross the front of a word, so each distinct word
is composed once per task and kept; texts are cut into words and put together
from their words' ids by Arrow.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.words import text_slices

SPACE = "▁"
# Words and neighbour weights kept per task; beyond that the memory starts afresh.
KEPT_WORDS = 600_000
KEPT_PAIRS = 500_000
INFINITE = float("inf")


class PieceTransducer:
    """A compiled model: text to ids and back, as the model's merges define it."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = source.get_piece_size()
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        texts = [b""] * count
        for i in range(count):
            piece = source.id_to_piece(i).replace(SPACE, " ")
            if source.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                texts[i] = bytes([int(piece[3:5], 16)])
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.ids[piece] = i
                texts[i] = piece.encode()
        self.order = {piece: -source.get_score(i) for piece, i in self.ids.items()}
        # Every front part of a piece, and whether it is a piece itself.
        self.fronts = {piece[:size]: False for piece in self.ids for size in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        # The next shorter piece, or else character, that a piece starts with.
        self.shorter = {piece: next((piece[:size] for size in range(len(piece) - 1, 1, -1) if piece[:size] in self.ids), piece[0])
                        for piece in self.ids if len(piece) > 1}
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("pieces that span several words are not supported")
        self.packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.texts = pa.array(texts, pa.large_binary())
        self.breaks = not any("\n" in piece for piece in self.ids)
        self.kept: dict[bytes, bytes] = {}
        self.apart: dict[tuple[str, str], float] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best neighbours first."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.order.get(a + b, INFINITE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == INFINITE:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _weight(self, left: str, right: str) -> float:
        """0 if the merge order keeps two neighbouring pieces apart or no piece goes before, else infinity."""
        if len(self.apart) >= KEPT_PAIRS:
            self.apart.clear()
        weight = 0.0 if not left or self._merged(left + right) == [left, right] else INFINITE
        self.apart[left, right] = weight
        return weight

    def _longest(self, word: str, start: int) -> str:
        """The longest piece from a position on; a character that no piece covers stands for itself."""
        fronts, piece = self.fronts, word[start:start + 1]
        for end in range(start + 2, len(word) + 1):
            front = word[start:end]
            whole = fronts.get(front)
            if whole:
                piece = front
            elif whole is None:
                break
        return piece

    def shortest_path(self, word: str) -> list[str]:
        """The pieces on the lightest path through one word.

        All finite weights are 0, so the first path that gets through is the
        lightest. Arcs are tried longest first. Each position is reached by one
        piece at most, so a position that led nowhere is not tried again.
        """
        path, at, failed, apart, shorter = [""], 0, set(), self.apart, self.shorter
        piece = self._longest(word, 0)
        while at < len(word):
            if not piece:
                failed.add(at)
                last = path.pop()
                at -= len(last)
                piece = shorter.get(last)
                continue
            weight = apart.get((path[-1], piece))
            if weight is None:
                weight = self._weight(path[-1], piece)
            if weight == 0.0 and at + len(piece) not in failed:
                path.append(piece)
                at += len(piece)
                piece = self._longest(word, at)
            else:
                piece = shorter.get(piece)
        return path[1:]

    def _byte_arcs(self, character: str) -> bytes:
        return np.array([self.byte_ids[byte] for byte in character.encode()], dtype=np.int32).tobytes()

    def _word_ids(self, word: bytes) -> bytes:
        """A word's ids as packed 32-bit integers."""
        packed = self.kept.get(word)
        if packed is None:
            packed = b"".join([self.packed.get(piece) or self._byte_arcs(piece) for piece in self.shortest_path(word.decode())])
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
            if len(word) < 64:
                self.kept[word] = packed
        return packed

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words start: at texts, at the first of several spaces, and around line breaks."""
        space, start = data == 32, np.zeros(len(data), dtype=bool)
        start[1:] = space[1:] & ~space[:-1]
        if self.breaks:
            line = data == 10
            start |= line
            start[1:] |= line[:-1]
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(start)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, in slices of a few megabytes; null and empty texts have none."""
        texts = pc.replace_substring(texts.cast(pa.large_string()), SPACE, " ")
        marked = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        for piece in text_slices(pc.if_else(pc.equal(texts, ""), texts, marked)):
            start = self._word_starts(piece.data, piece.offsets)
            edges = np.append(start, len(piece.data))
            words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(piece.data)])
            words = words.dictionary_encode()
            packed = pa.array(map(self._word_ids, words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
            ends, ids = _parts(packed)
            bounds = ends[np.searchsorted(start, piece.offsets)] // 4
            yield pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the space put in front; null for null."""
        ends, data = _parts(self.texts.take(ids.flatten()))
        bounds = ends[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])]
        filled = np.flatnonzero(np.diff(bounds))
        spaced = filled[data[bounds[filled]] == 32]
        data = np.delete(data, bounds[spaced])
        bounds = bounds - np.searchsorted(spaced, np.arange(len(bounds)))
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def _parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a large_binary array that starts at its buffers' front."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64, len(values) + 1) if len(values) else np.zeros(1, np.int64)
    return ends, np.frombuffer(data, np.uint8, ends[-1]) if ends[-1] else np.zeros(0, np.uint8)


def read_model(path: str | None = None) -> bytes:
    """A .model file's bytes; ``path`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with two columns more, replaced if present: ids and n_pieces.

    Null texts give null ids and no pieces, empty texts an empty array.
    """
    rest = docs.drop("ids", "n_pieces")
    at = rest.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = PieceTransducer(shared.value)
        for whole in batches:
            column, first = whole.column(at), 0
            for ids in (part for row in range(0, len(column), 500) for part in machine.encode(column.slice(row, 500))):
                batch = whole.slice(first, len(ids))
                first += len(ids)
                sizes = pc.list_value_length(ids)
                ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=batch.column(at).is_null())
                yield pa.RecordBatch.from_arrays([*batch.columns, ids, sizes], names=[*batch.schema.names, "ids", "n_pieces"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
    return rest.mapInArrow(encode, ", ".join([*fields, "ids array<int>", "n_pieces int"]))


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with one column more, replaced if present: decoded, the text that ``ids`` spell.

    Null ids give null. The mark U+2581 in a text comes back as a space.
    """
    rest = encoded.drop("decoded")
    at = rest.columns.index("ids")
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = PieceTransducer(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                yield pa.RecordBatch.from_arrays([*batch.columns, machine.decode(batch.column(at))],
                                                 names=[*batch.schema.names, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
    return rest.mapInArrow(decode, ", ".join([*fields, "decoded string"]))


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = read_model()
    decoded = decode_ids(encode_texts(docs, model), model)
    return decoded.select("doc_id", "n_pieces", "ids",
                          (F.translate("text", SPACE, " ").eqNullSafe(F.col("decoded"))).alias("restored"))
