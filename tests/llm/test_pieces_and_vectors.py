"""Piece encoding against the model's own library, and exact search against brute force."""

import random

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from gamepulse.llm import piece_transducer as pieces
from gamepulse.llm.exact_topk import nearest_by_product


def test_ids_equal_the_models_own():
    model = pieces.read_model()
    machine, library = pieces.PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    dice = random.Random(1)
    parts = [*" \n\t▁aeiothns.,éüß漢😀01", *(p.replace("▁", " ") for p in machine.ids)]
    texts = ["".join(dice.choice(parts) for _ in range(dice.randint(0, 12))) for _ in range(30000)]
    texts += ["", "word " * 600_000, "\n \n", "x" * 3000, ""]
    ids = pa.concat_arrays(machine.encode(pa.array(texts)))
    assert ids.to_pylist() == library.encode(texts)
    assert machine.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]
    assert machine.decode(ids[7:30]).to_pylist() == [text.replace("▁", " ") for text in texts[7:30]]
    assert machine.decode(pa.concat_arrays(machine.encode(pa.array(["", None, ""])))).to_pylist() == ["", "", ""]


def test_ids_that_spell_no_text_are_replaced():
    machine = pieces.PieceTransducer(pieces.read_model())
    assert machine.decode(pa.array([[machine.byte_ids[0xFF]], None, []], pa.list_(pa.int32()))).to_pylist() == ["\ufffd", None, ""]


def test_empty_tables_are_encoded(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_texts(docs, pieces.read_model()).count() == 0


def test_encoding_keeps_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "two words", 5), (1, "two words", 5), (2, "", 5), (3, None, 5)], "doc_id long, text string, ids int")
    model = pieces.read_model()
    found = pieces.decode_ids(pieces.encode_texts(docs, model), model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.decoded) for r in found] == [(1, "two words"), (1, "two words"), (2, ""), (3, None)]


def test_search_equals_brute_force_with_ties(spark):
    dice = np.random.default_rng(2)
    vectors = [(i, dice.normal(0, 0.3, 8).tolist()) for i in range(600)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(30)]
    odd = [(2000, None), (2001, [1.0, None] + [0.0] * 6), (2002, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(5)
    found = nearest_by_product(table, F.col("vec_id") % 50 == 0, k=10).collect()
    scaled = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors}
    for query in (i for i in scaled if i % 50 == 0):
        expected = sorted((-int(v @ scaled[query]), i) for i, v in scaled.items() if i != query)[:10]
        own = sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == query)
        assert own == [(k + 1, *pair) for k, pair in enumerate(expected)]
