"""Byte-level BPE against the rank file's own library; texts are made up."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from gamepulse.llm import byte_pairs

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def machine():
    return byte_pairs.BytePairTransducer(byte_pairs.read_ranks())


@pytest.fixture(scope="module")
def library(machine):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=machine.ranks, special_tokens={})


def odd_texts(machine, count):
    dice = random.Random(3)
    signs = [*" \n\t\r'.,-aeiostmdrvl01", "é", "ß", "漢", "😀", "　", "\x85", "́", "'s", "'re", "'ll", "'S", "  ", " '", "<|endoftext|>"]
    parts = [token.decode("utf-8", "ignore") for token in machine.ranks]
    texts = ["".join(dice.choice(signs if dice.random() < 0.6 else parts) for _ in range(dice.randint(0, 14))) for _ in range(count)]
    return texts + ["", "word " * 300_000, "x" * 5000, " " * 700, "=-" * 900, "\n \n", "'", "it's", " 's", "\n's", "'sunny", "''s"]


def test_ids_equal_the_librarys(machine, library):
    texts = odd_texts(machine, 8000)
    ids = pa.concat_arrays(machine.encode(pa.array(texts)))
    assert ids.to_pylist() == library.encode_ordinary_batch(texts)
    assert machine.decode(ids).to_pylist() == texts


def test_a_restarted_machine_gives_the_same_ids(machine, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_STATES", 50)
    monkeypatch.setattr(byte_pairs, "KEPT_PIECES", 20)
    monkeypatch.setattr(byte_pairs, "KEPT_PAIRS", 20)
    small, texts = byte_pairs.BytePairTransducer(byte_pairs.read_ranks()), odd_texts(machine, 300)
    assert pa.concat_arrays(small.encode(pa.array(texts))).to_pylist() == library.encode_ordinary_batch(texts)


def test_any_ids_decode_like_the_library(machine, library):
    dice = random.Random(4)
    split = [i for i, token in enumerate(machine.texts) if byte_pairs.token_moves([token])[0, 0]]
    lists = [[dice.choice(split) if dice.random() < 0.5 else dice.randrange(50256) for _ in range(dice.randint(0, 6))] for _ in range(3000)]
    expected = [library.decode(ids) for ids in lists]
    assert machine.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == expected
    assert ["".join(machine.stream(ids)) for ids in lists] == expected


def test_a_stream_gives_characters_once_complete(machine):
    smile = [machine.ranks[bytes([byte])] for byte in "😀".encode()]
    assert list(machine.stream([*smile, machine.ranks[b"a"], *smile[:2]])) == ["😀", "a", "�"]


def test_small_vocabularies_merge_in_rank_order():
    tokens = [bytes([byte]) for byte in range(256)] + [b"aa", b"ab", b"aaab", b"ba"]
    ranks = b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(tokens))
    machine = byte_pairs.BytePairTransducer(ranks)
    dice = random.Random(5)
    for _ in range(2000):
        text = bytes(dice.choice(b"aab") for _ in range(dice.randint(1, 9)))
        parts = [text[i:i + 1] for i in range(len(text))]
        while True:
            found = [(machine.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in machine.ranks]
            if not found:
                break
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        assert [tokens[i] for i in np.frombuffer(machine.piece_ids(text), np.int32)] == parts
    with pytest.raises(ValueError):
        byte_pairs.BytePairTransducer(b"YQ== 0")


def test_tables_keep_their_rows_and_clashing_names(spark):
    rows = [(1, "two words", 5), (1, "two words", 5), (2, "", 5), (3, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    ranks = byte_pairs.read_ranks()
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [(r.doc_id, r.decoded) for r in found] == [(1, "two words"), (1, "two words"), (2, ""), (3, None)]
    assert [r.ids is None for r in found] == [False, False, False, True]
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_digests_of_the_documents(spark, sf001, library):
    found = {r.doc_id: r for r in byte_pairs.token_digests(spark, sf001).collect()}
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    assert len(found) == len(texts)
    for row in texts:
        ids = library.encode_ordinary(row.text)
        assert found[row.doc_id].n_tokens == len(ids)
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
