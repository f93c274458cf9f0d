"""Apportionment against the rule applied one block at a time, and the mix's promises."""

import random
from collections import defaultdict

import pytest

from shoptrail.llm import mixing


def test_apportion_gives_each_next_block_to_the_highest_quotient():
    rng = random.Random(8)
    for _ in range(50):
        shares = [rng.choice([0.0, rng.random() * 100]) for _ in range(rng.randint(1, 8))]
        limits = [rng.randint(0, 60) for _ in shares]
        blocks, got = rng.randint(0, 150), [0] * len(shares)
        for _ in range(blocks):
            open_ = [i for i, s in enumerate(shares) if s > 0 and got[i] < limits[i]]
            if not open_:
                break
            got[max(open_, key=lambda i: shares[i] / (2 * got[i] + 1))] += 1
        assert mixing.apportion(blocks, shares, limits) == got


def test_capped_targets():
    assert mixing.capped_targets([10, 90], [5, 2], 3) == [30, 70]
    assert mixing.capped_targets([0, 100], [5, 2], 3) == [0, 100]
    assert mixing.capped_targets([], [], 3) == []


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(0, 400)), "hot" if i % 3 else f"s{i % 5}") for i in range(900)]
    rows += [(1000, None, None), (1001, "a b c " * 300, None), (1001, "a b c " * 300, None), (1002, " x y z", "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows) and sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(2)).collect())
    source = {i: s for i, _, s in rows}
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in mixed:
        s = source[r["doc_id"]]
        taken[s] += r["taken"]
        size[s] += r["size"]
        target[s] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert all(r["source_size"] == size[source[r["doc_id"]]] for r in mixed)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for s in target:
        assert abs(taken[s] - target[s]) <= 32 * 4 and target[s] <= 3 * size[s]


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
