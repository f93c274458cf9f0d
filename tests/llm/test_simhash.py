"""SimHash classes against all pairs compared one by one."""

import re

import numpy as np
import xxhash

from made_documents import made_texts
from shoptrail.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_classes(prints, radius):
    label = dict(prints)
    component = {i: i for i in label}
    changed = True
    while changed:
        changed = False
        for i in label:
            for j in label:
                if (label[i] ^ label[j]).bit_count() <= radius and component[j] < component[i]:
                    component[i], changed = component[j], True
    return component


def test_classes_equal_all_pairs(spark, made_texts):
    docs = spark.createDataFrame(list(enumerate(made_texts)), "doc_id long, text string").repartition(3)
    rows = simhash.near_duplicate_classes(docs, 3, 3).collect()
    want = {i: plain_fingerprint(t) for i, t in enumerate(made_texts)}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == want
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_classes(want.items(), 3)
    assert len(rows) == len(made_texts)


def test_tiles_lose_no_link():
    rng = np.random.default_rng(1)
    values = rng.integers(-2**63, 2**63, 300)
    for _ in range(3):  # chains of values a few bits apart
        flipped = values[-300:] ^ (np.int64(1) << rng.integers(0, 63, 300)) ^ (np.int64(1) << rng.integers(0, 63, 300))
        values = np.concatenate([values, flipped])
    a, b = simhash.close_pairs(values, values, 3)
    near = {(int(x), int(y)) for x in values for y in values if ((int(x) ^ int(y)) % (1 << 64)).bit_count() <= 3}
    assert {(int(x), int(y)) for x, y in zip(a, b)} <= {(x, y) for x, _ in near for y, _ in near}
    group = {int(v): int(v) for v in values}
    plain = dict(group)
    for links, label in ((list(zip(a.tolist(), b.tolist())), group), (list(near), plain)):
        changed = True
        while changed:
            changed = False
            for x, y in links:
                low = min(label[x], label[y])
                if label[x] != low or label[y] != low:
                    label[x] = label[y] = low
                    changed = True
    assert group == plain


def test_spark_tiles_meet_all_close_fingerprints(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-2**63, 2**63, 200)
    close = [v ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for v in values.tolist() for k in (1, 2, 3)]
    prints = spark.createDataFrame([(v,) for v in {*values.tolist(), *close}], "fingerprint long")
    linked = {frozenset(r) for r in simhash.close_fingerprints(prints, 3).collect()}
    nodes = set().union(*linked)
    assert nodes == {*values.tolist(), *close}


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string, component_id string"
    assert simhash.near_duplicate_classes(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d", "x"), (7, "a b c d", "y"), (7, "a b c d", "y"), (None, None, None)], schema)
    rows = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_classes(docs).collect()}
    assert rows == {(None, 7), (7, 7), (None, None)}
