"""The pairwise identity against its definition, and held-out accuracy on invented texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from made_documents import made_texts
from shoptrail.llm import quality


def test_score_equals_the_sum_over_all_pairs(made_texts):
    rng = np.random.default_rng(9)
    words, before, dense = quality.features(pa.array(made_texts))
    machine = quality.Machine(0.3, rng.normal(size=(quality.HASHED, 5)), rng.normal(size=(dense.shape[1], 5)))
    got, *_ = machine.parts(words, before, dense)
    for i in range(len(made_texts)):
        own = words[before[i]:before[i + 1]]
        inputs = np.concatenate([machine.hashed[own] / np.sqrt(max(len(own), 1)), machine.dense * dense[i][:, None]])
        pairs = np.triu(inputs[:, 1:] @ inputs[:, 1:].T, 1).sum()
        assert got[i] == pytest.approx(0.3 + inputs[:, 0].sum() + pairs)


def test_held_out_accuracy(spark):
    rng = random.Random(15)
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 8))) for _ in range(3000)]

    def made(good):
        own = rng.choices(words, k=rng.randint(10, 200))
        return " ".join(own) + "." if good else rng.choice([" ".join(w + "$$$" for w in own), " ".join(own).upper(), (own[0] + " ") * len(own)])

    rows = [(i, made(i % 4 > 0), int(i % 4 > 0)) for i in range(900)]
    schema = "doc_id long, text string, quality int"
    known = spark.createDataFrame(rows[:600] + [(1000, "x", None), (1001, None, 1)], schema)
    machine = quality.train_quality(known, known.union(spark.createDataFrame([(3000, "no document", 1)], schema)))
    scores = {r["doc_id"]: r["score"] for r in
              quality.score_quality(spark.createDataFrame(rows[600:] + [(2000, None, None), (2001, "", 0)], schema), machine).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values()) and scores[2000] == scores[2001]
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows[600:]]) > 0.95


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (2, None, 1)], "doc_id long, text string, quality int")
    for rows, low, high in ((docs, 0.9, 1), (docs.where("false"), 0.4, 0.6)):
        assert all(low < r["score"] < high for r in quality.score_quality(docs, quality.train_quality(docs, rows)).collect())
