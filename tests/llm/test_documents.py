"""Text operators against plain Python on small, odd tables. All texts, people and keys are made up."""

import base64
import collections
import hashlib
import itertools
import math
import re
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from gamepulse.llm import (decontamination, jaccard_join, personal_data, quality, secret_scan, sharding,
                           toxicity)

SPACE = "[\x20\x09-\x0D]+"
STORY = " ".join(f"word{i % 97}x{i}" for i in range(120))
NEAR = STORY.replace("word5x5 ", "other ")
KEY = base64.b64encode(hashlib.sha256(b"made up").digest()).decode().rstrip("=")
TEXTS = [
    (1, STORY), (2, NEAR), (3, STORY), (4, "only three words"), (5, "Only THREE\twords"), (6, ""), (7, None), (8, " \n "),
    (9, "mail ann.b@example.org, host 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (202) 555-0143"),
    (9, "a@b@c.de x@y 1.2.3.4.5.6.7.8 account no. 12345678 see https://example.org/a?b=1"),
    (10, f"secret=token:abcdefgh password='hunter22' AKIA{'Q7' * 8} {'0f' * 12} {KEY}"),
    (11, "é" * 40 + " ÄÖ über straße " * 30), (12, "same same " * 4000), (None, "a row without an id"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "count", 1) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, size int").repartition(3)


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split(SPACE, lowered) if w]


def classes(rows, width, percent):
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append(frozenset(tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))) if w else frozenset())
    group = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    low = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), low[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def test_similar_documents_equal_brute_force(docs):
    found = jaccard_join.similar_documents(docs, 4, 85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == classes(TEXTS, 4, 85)


def test_chains_and_shared_passages(spark):
    base = [f"w{i}" for i in range(60)]
    chain = [(i, " ".join(base[:30] + [f"new{j}" for j in range(i)] + base[30 + i:])) for i in range(12)]
    shared = [(100 + i, " ".join(base[:40] + [f"own{i}x{j}" for j in range(60)])) for i in range(25)]
    rows = chain + shared
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == classes(rows, 4, 85)


def test_shards_keep_groups_whole_and_slots_gapless(docs):
    found = sharding.balanced_shards(docs, 3).collect()
    assert sum(r["size"] for r in found) == sum(len((t or "").encode()) + 1 for _, t in TEXTS)
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.doc_id in (1, 3)}) == 1


def test_minimax_cuts_are_best_possible():
    dice = np.random.default_rng(3)
    for _ in range(50):
        sizes = dice.integers(1, 30, dice.integers(3, 9)).tolist()
        cuts = [0, *sharding.minimax_cuts(sizes, 3), len(sizes)]
        largest = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
        assert largest == min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:]))
                              for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))


def test_personal_data_by_hand(docs):
    found = {tuple(sorted((personal_data.KINDS[k], text[a:b]) for k, a, b in zip(r.kind, r.start, r.end)))
             for r in personal_data.scan_personal(docs).collect() for i, text in TEXTS if i == r.doc_id and r.kind and max(r.end) <= len(text)}
    assert (("card", "4111 1111 1111 1111"), ("email", "ann.b@example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (202) 555-0143")) in found
    assert (("account", "12345678"), ("email", "b@c.de"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("url", "https://example.org/a?b=1")) in found
    masked = [r.text for r in personal_data.mask_personal(docs).collect() if r.text and "mail" in r.text]
    assert masked == ["mail <EMAIL>, host <IP> or 10.0.0.256, card <CARD>, call <PHONE>"]


@pytest.mark.parametrize("number", ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "mt84malt011000012345mtlcast001s"])
def test_account_number_inside_a_sentence(number):
    # Published sample numbers; no such accounts exist.
    for after in (" for the rent of May and June", " 12 times", ", please", "\nThanks", ""):
        text = f"Pay to IBAN {number}{after}"
        found = personal_data.find_personal(text, personal_data._automaton())
        assert [text[a:b] for kind, a, b in found if personal_data.KINDS[kind] == "account"] == [number]


def test_long_encoded_strings_take_linear_time(spark):
    """A page with an embedded image: a million characters of base64 made from digests."""
    blob = base64.b64encode(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(24_000))).decode().rstrip("=")
    table = spark.createDataFrame([(1, f"image {blob} end")], "doc_id long, text string")
    started = time.monotonic()
    row = secret_scan.scan_secrets(table).first()
    assert [(s.kind, s.start, s.end) for s in row.found] == [("random", 6, 6 + len(blob))]
    assert time.monotonic() - started < 60


def test_secrets_by_hand(docs):
    row = next(r for r in secret_scan.scan_secrets(docs).collect() if r.doc_id == 10)
    assert [(s.kind, s.value) for s in row.found] == [
        ("assign", "password='hunter22"), ("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 12), ("random", KEY)]


def test_random_keys_of_every_alphabet(spark):
    # Made-up keys, drawn at random for this test.
    dice = np.random.default_rng(17)
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digits = "0123456789"
    alphabets = [digits + "ABCDEF", digits + lower, digits + upper, upper + "234567", digits + lower + "-_", digits + upper + "-_",
                 digits + lower + upper]
    keys = ["".join(dice.choice(list(letters), 40)) for letters in alphabets]
    rows = [(i, f"the key {key} is here") for i, key in enumerate(keys)] + [(99, "the zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1 is not")]
    found = {r.doc_id: [s.value for s in r.found] for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: [key] for i, key in enumerate(keys)} | {99: []}


def best_first(scores, start, stop):
    """Maximal segments by definition: the best one, then the same to its left and right."""
    found = [(sum(scores[i:j]), i - j, i, j) for i in range(start, stop) for j in range(i + 1, stop + 1)]
    if not found or max(found)[0] <= 0:
        return []
    _, _, i, j = max(found)
    return [*best_first(scores, start, i), (i, j), *best_first(scores, j, stop)]


def test_segments_equal_their_definition_in_linear_time():
    dice = np.random.default_rng(6)
    for _ in range(150):
        scores = np.where(dice.random(24) < 0.5, dice.uniform(0.1, 4, 24), -1.0)
        hits = np.flatnonzero(scores > 0)
        found = toxicity.maximal_segments(hits, scores[hits], 1.0)
        assert [(s.first, s.last) for s in found] == best_first(scores.tolist(), 0, 24)
    # Falling totals: every segment starts lower than all before it, and none joins.
    started = time.monotonic()
    assert len(toxicity.maximal_segments(np.arange(0, 900_000, 3), np.full(300_000, 1.0), 1.0)) == 300_000
    assert time.monotonic() - started < 20


def test_toxic_passages_and_scores(spark):
    plain = "the quiet river runs past old stone houses while children carry bread home before dark".split()
    dice = np.random.default_rng(5)
    rows = []
    for i in range(300):
        text = dice.choice(plain, 60).tolist()
        if i % 3 == 0:
            text[20:23] = ["vilegrunt", "mudface", "vilesnort"]
        rows.append((" ".join(text), int(i % 3 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(1, rows[0][0]), (2, rows[1][0]), (3, ""), (4, None), (1, rows[0][0])], "doc_id long, text string")
    found = sorted(toxicity.score_toxicity(docs, model).collect(), key=lambda r: r.doc_id)
    assert [r.score >= 0.5 for r in found] == [True, True, False, False, False]
    assert (found[0].passages[0].first, found[0].passages[0].last) == (20, 23)


def test_maximal_segments_match_all_pairs():
    found = toxicity.maximal_segments(np.array([2, 4, 30]), np.array([3.0, 3.0, 5.0]), 0.5)
    assert [(s.first, s.last, round(s.score, 6)) for s in found] == [(2, 5, 5.5), (30, 31, 5.0)]


def test_quality_neighbours(spark):
    dice = np.random.default_rng(7)
    good = [" ".join(dice.choice(STORY.split(), 40)) for _ in range(60)]
    bad = [" ".join(w + "$$$" for w in text.split()) for text in good]
    model = quality.QualityModel.fit(spark.createDataFrame([(t, 1) for t in good[:40]] + [(t, 0) for t in bad[:40]], "text string, label int"))
    docs = spark.createDataFrame([(t, 1.0) for t in good[40:]] + [(t, 0.0) for t in bad[40:]] + [(None, None), ("", None)], "text string, quality_score double")
    found = quality.score_quality(docs, model).collect()
    assert all((r.quality_score > 0.5) == (not (r.text or "").count("$$$")) for r in found if r.text)
    assert all(0 <= r.quality_score <= 1 for r in found)


def test_leaks_verbatim_and_reworded(spark):
    item = "which river divides the old town of marlow from its northern fields and mills today. the river is the slow green thame."
    other = item.replace("northern", "upper").replace("today", "now")
    filler = " ".join(f"filler{i}" for i in range(200))
    rows = [(1, f"{filler} {item.upper()} {filler}"), (2, f"{filler} {other}"), (3, filler), (4, None), (5, ""), (6, "which river is it")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                            spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]


def test_reworded_leaks_match_all_pairs(spark):
    dice = np.random.default_rng(31)
    items = [[f"term{k}" for k in dice.integers(0, 900, 40)] for _ in range(30)]
    texts = [[word if dice.random() > share else f"other{dice.integers(900)}" for word in items[i % 30]]
             for i, share in enumerate(np.linspace(0, 0.5, 120))]
    benchmark = [(i, " ".join(words)) for i, words in enumerate(items)]
    docs = [(i, " ".join(words)) for i, words in enumerate(texts)]
    expected = sorted((doc_id, item_id) for doc_id, text in docs for item_id, item in benchmark if decontamination._share(
        decontamination.Item(item_id, item), decontamination.Item(doc_id, text).words))
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(benchmark, "item_id long, text string"))
    assert 30 < len(expected) < 120
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == expected


def test_more_passages_than_dimensions(spark):
    dice = np.random.default_rng(23)
    items = [(i, " ".join(f"term{k}" for k in dice.integers(0, 3000, 100))) for i in range(250)]
    cut = list(decontamination.passes(decontamination.Item(*item) for item in items * 8))
    assert len(cut) > 1 and sum(map(len, cut)) == 2000
    assert all(len(decontamination._passages(some)[0]) <= decontamination.PASS_PASSAGES for some in cut)
    filler = " ".join(f"filler{i}" for i in range(50))
    docs = spark.createDataFrame([(i, f"{filler} {text} {filler}") for i, text in items], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(250)]


def test_short_and_common_items_are_found(spark):
    items = [(1, "who built the old mill?"), (2, "it was the day that they came to the house and we had all of it for them")]
    filler = [" ".join(f"rare{i}x{k}" for k in range(60)) for i in range(40)]
    rows = [(i, f"{filler[i]} {items[i % 2][1]} {filler[i][::-1]}") for i in range(20)] + [(i, filler[i]) for i in range(20, 40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i % 2 + 1) for i in range(20)]
    single = decontamination.benchmark_leaks(spark.createDataFrame([(5, items[1][1])], "doc_id long, text string"), benchmark)
    assert [(r.doc_id, r.item_id) for r in single.collect()] == [(5, 2)]


def test_common_subsequence():
    assert decontamination.common_subsequence([1, 2, 3, 4, 2], [2, 9, 4, 1, 2]) == 3


def test_digest_of_known_shapes(spark, sf001):
    row = secret_scan.secret_spans(spark, sf001).where("n_assign + n_access + n_hex = 0").first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_stages_decide_by_row(spark, tmp_path):
    item = "which river divides the old town of marlow from its northern fields and mills today?"
    other, third = (" ".join(f"{name}{i}" for i in range(50)) for name in ("other", "third"))
    rows = [(1, STORY), (2, NEAR), (2, other), (None, third), (None, third), (None, STORY), (3, ""), (3, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, STORY), (2, other), (None, third), (3, ""), (None, None)], key=str)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{other} {item}"), (1, third), (None, f"{third} {item}"), (None, other)]
    kept = corpus_pipeline.drop_leaked(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, third), (None, other)], key=str)
