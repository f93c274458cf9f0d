"""Forward-backward against all label sequences, and held-out accuracy on invented languages."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "en", "ung", "ber", "tz"], "cc": ["é", "eau", "que", "oi", "ment"]}


def made_text(rng, name, n):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 4))) for _ in range(n))


def test_forward_backward_equals_summing_over_all_sequences():
    rng = np.random.default_rng(7)
    before, switch = np.array([0, 0, 5, 6, 10]), rng.normal(size=(3, 3))
    evidence = rng.normal(size=(10, 3))
    want, pairs = np.zeros((10, 3)), np.zeros((3, 3))
    for a, b in zip(before[:-1], before[1:]):
        ways = list(product(range(3), repeat=b - a))
        weight = np.array([np.exp(sum(evidence[a + i, y] for i, y in enumerate(w)) + sum(switch[x, y] for x, y in zip(w, w[1:])))
                           for w in ways])
        for w, p in zip(ways, weight / weight.sum()):
            for i, y in enumerate(w):
                want[a + i, y] += p
            for x, y in zip(w, w[1:]):
                pairs[x, y] += p
    got, got_pairs = language.forward_backward(evidence, switch, before)
    assert got == pytest.approx(want) and got_pairs == pytest.approx(pairs)


def test_documents_and_switches_are_recognised(spark):
    rng = random.Random(14)
    rows = [(i, made_text(rng, name, rng.randint(3, 80)), name) for i, name in enumerate(rng.choices(list(SYLLABLES), k=300))]
    schema = "doc_id long, text string, lang string"
    field = language.train_languages(spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "ka lo", None)], schema))
    odd = [(400, None, None), (401, "", None), (402, "12 34 ... — €", None), (403, "1 ka lo mi re", None)]
    found = {r["doc_id"]: r for r in language.detect_languages(spark.createDataFrame(rows[200:] + odd, schema), field).collect()}
    assert sum(found[i]["lang_pred"] == name for i, _, name in rows[200:]) >= 98
    assert all(0 <= r["score"] <= 1 for r in found.values()) and len(found) == 104
    assert [found[i]["lang_pred"] for i in (400, 401, 402, 403)] == ["und", "und", "und", "aa"]
    mixed = made_text(rng, "aa", 30) + " " + made_text(rng, "cc", 30)
    labels = field.word_languages(pa.array([mixed]))[0].argmax(1)
    assert (labels[:30] == 0).mean() > 0.9 and (labels[30:] == 2).mean() > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.detect_languages(docs, language.train_languages(docs)).collect()] == [(1, "und", 0.0)]
