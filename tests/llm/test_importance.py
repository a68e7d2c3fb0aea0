"""Importance scores and draws against plain Python sums; texts are made up."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from gamepulse.llm import importance


def plain_draw(docs, target, percent, least, buckets=10000, seed=2024):
    def words(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [zlib.crc32(w.encode()) % buckets for w in re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]

    s, t = (Counter(b for text in texts for b in words(text)) for texts in ([text for _, text in docs], target))
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        found = words(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(r): k for k, r in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted((*r, ranks.get(id(r))) for r in rows if r[0] is not None), [r for r in rows if r[0] is None]


def test_draw_equals_plain_sums(spark):
    dice = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Élan", "straße", "漢字", "don't", "a_b", "X-1"]
    docs = [(i, " ".join(dice.choice(vocabulary, dice.integers(1, 60)))) for i in range(500)]
    docs += [(600, None), (601, ""), (602, "!? \n"), (603, "same " * 70000), (604, docs[0][1]), (None, "no id " * 5)]
    docs += [docs[1], docs[1]]
    target = ["w1 w2 w3 w4 straße", None, "w1 W1 w1"]
    table = spark.createDataFrame([(i, text, 7) for i, text in docs], "doc_id long, text string, rank int").repartition(4)
    goal = spark.createDataFrame([(text,) for text in target], "text string")
    found = [tuple(r) for r in importance.resample(table, goal, percent=30, least_words=20).collect()]
    expected, without_id = plain_draw(docs, target, 30, 20)
    assert sorted((r for r in found if r[0] is not None), key=lambda r: (r[0], r[4] or 0)) == sorted(expected, key=lambda r: (r[0], r[4] or 0))
    assert [r[:4] for r in found if r[0] is None] == without_id


def test_planes_give_exact_sums():
    dice = np.random.default_rng(4)
    gains = dice.integers(-9000, 9000, 777)
    text, bucket = np.sort(dice.integers(0, 300, 20000)), dice.integers(0, 777, 20000)
    planes = importance.bit_planes(np.maximum(gains, 0)), importance.bit_planes(np.maximum(-gains, 0))
    expected = np.zeros(300, dtype=np.int64)
    np.add.at(expected, text, gains[bucket])
    assert (importance.weights(text, bucket, 300, planes, 777) == expected).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(empty, empty).count() == 0
    few = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert [r["rank"] for r in importance.resample(few, empty).collect()] == [None]
