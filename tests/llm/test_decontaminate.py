"""Leaked test items: the alignment against a plain one, and planted copies."""

import random

import numpy as np
import pytest

from shoptrail.llm import decontaminate as dc


def plain_alignment(item, weights, passage):
    best, above = 0.0, [0.0] * (len(passage) + 1)
    for a, w in zip(item, weights):
        row = [0.0]
        for j, b in enumerate(passage):
            row.append(max(0.0, above[j] + (w if a == b else dc.MISMATCH), above[j + 1] + dc.GAP, row[j] + dc.GAP))
        best, above = max(best, *row), row
    return best / sum(weights)


def test_alignment_equals_the_plain_one():
    rng = np.random.default_rng(6)
    items, lengths = np.zeros((200, 12), np.uint64), rng.integers(1, 13, 200)
    weights = np.zeros(items.shape)
    for i, n in enumerate(lengths):
        items[i, :n], weights[i, :n] = rng.integers(10, 16, n), rng.uniform(0.1, 1, n)
    passages = rng.integers(10, 16, (200, 30)).astype(np.uint64)
    scores, _ = dc.align(items, weights, lengths, passages)
    assert scores.tolist() == pytest.approx(
        [plain_alignment(i[:n].tolist(), w[:n].tolist(), p.tolist()) for i, w, n, p in zip(items, weights, lengths, passages)])


def test_copies_and_edited_copies_are_found_and_others_left(spark):
    rng = random.Random(10)
    words = [f"w{i}" for i in range(2000)] + ["the"] * 2000
    text = lambda n: rng.choices(words, k=n)
    items = [text(40) for _ in range(20)] + [["two", "words"], text(40)]
    docs, want = [], set()
    for i in range(200):
        body = text(rng.randint(0, 900))
        if i % 4 == 0:
            k = i // 4 % 20
            copy = items[k].copy()
            for _ in range(0 if i % 8 else 6):  # six edits: replaced, lost or added words
                at = rng.randrange(len(copy))
                copy[at:at + rng.choice([0, 1])] = rng.choice([["new"], []])
            at = rng.randint(0, len(body))
            body[at:at] = [w.upper() + "," for w in copy]
            want.add((i, k))
        docs.append((i, " ".join(body)))
    docs += [(900, None), (901, ""), (902, "Two words."), (902, "Two words."), (903, " ".join(items[5] + ["x"] * 300 + items[5]))]
    want |= {(902, 20), (903, 5)}
    benchmark = [(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, ""), (100, "...")]
    found = dc.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                          spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)
    assert all(r["similarity"] == pytest.approx(1) for r in found if r["doc_id"] % 8)


def test_an_evenly_edited_copy_is_found_beside_an_exact_one(spark):
    item = [f"w{i}" for i in range(60)]
    edited = ["new" if i % 9 == 5 else w for i, w in enumerate(item[:54])] + item[54:]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited)), (3, " ".join(item[::-1]))], "doc_id long, text string")
    found = dc.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["similarity"] for r in found} == {1: pytest.approx(1), 2: pytest.approx((54 - 6 / 2) / 60)}


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"alpha{i} beta{i} gamma{i} delta{i}") for i in range(7)], "item_id long, text string")
    docs = items.selectExpr("item_id * 10 as doc_id", "concat('so ', text, ' it goes') as text")
    monkeypatch.setattr(dc, "BLOCK_WORDS", 8)
    found = sorted(dc.find_leaks(docs, items).collect())
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(10 * i, i) for i in range(7)]


def test_similarity_does_not_depend_on_the_blocks(spark, monkeypatch):
    texts = [f"the cat{i} of the house{i} is in the tree{i} and the bird{i} is not" for i in range(9)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = items.selectExpr("item_id as doc_id", "replace(text, 'house', 'garden') as text")
    whole = sorted(dc.find_leaks(docs, items).collect())
    monkeypatch.setattr(dc, "BLOCK_WORDS", 60)
    assert sorted(dc.find_leaks(docs, items).collect()) == whole and len(whole) == 9


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b c d")], none.schema)
    assert dc.find_leaks(one, none).count() == dc.find_leaks(none, one).count() == 0
