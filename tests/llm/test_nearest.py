"""Graph search against the inner products of all pairs."""

import numpy as np
import pytest

from shoptrail.llm import nearest


def table(spark, rows, kind="float"):
    return spark.createDataFrame(rows, f"id long, vector array<{kind}>").repartition(3)


def plain(rows, queries, k):
    wanted = {}
    for q, v in queries:
        scores = sorted((-float(np.dot(np.array(v, float), np.array(w, float))), i) for i, w in rows if i != q)
        wanted[q] = [(i, -s) for s, i in scores[:k]]
    return wanted


def found(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


@pytest.mark.parametrize("shard", [300, 1 << 14])
def test_recall_and_scores(spark, monkeypatch, shard):
    monkeypatch.setattr(nearest, "SHARD", shard)
    monkeypatch.setattr(nearest, "BLOCK", 30)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(0, 1, (1500, 24)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)  # of unequal lengths
    vectors[1400:] = vectors[7]  # a large group of copies
    rows = list(enumerate(vectors.tolist()))
    got = found(nearest.nearest_vectors(table(spark, rows), table(spark, rows[::20]), 10))
    want = plain(rows, rows[::20], 10)
    assert set(got) == set(want) and all(len(g) == 10 for g in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]) >= 9.5
    for q, hits in got.items():
        for i, score in hits:
            assert abs(score - np.dot(vectors[q].astype(float), vectors[i].astype(float))) < 1e-9
    assert [i for i, _ in got[1400]][:3] == [i for i, _ in want[1400]][:3]


def test_few_and_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 1.0]), (4, None), (5, [0.0, -0.0]), (6, [1.0]), (None, [3.0, 3.0]),
            (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [-1.0, 0.0])]
    df = table(spark, rows, "double")
    fine = [(1, [1, 0]), (2, [1, 0]), (3, [0.5, 1]), (9, [-1, 0])]
    assert found(nearest.nearest_vectors(df, df)) == plain(fine, fine, 20)
    assert nearest.nearest_vectors(df.limit(0), df).count() == 0
    assert nearest.nearest_vectors(df, df.limit(0)).count() == 0
