"""The distributed Merkle tree against one built in plain Python."""

from hashlib import sha256

import pytest

from shoptrail.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The top, and for every leaf its siblings on the way up."""
    nodes, members, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def plain_root(trees):
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    tops = {t: plain_tree(trees[t]) for t in names}
    root, last = plain_tree([tops[t][0] for t in names])
    return root, {t: (tops[t][0], tops[t][1], last[i]) for i, t in enumerate(names)}


@pytest.mark.parametrize("block_height", [2, 12])
def test_equals_plain_tree(spark, monkeypatch, block_height):
    monkeypatch.setattr(merkle, "HEIGHT", block_height)
    monkeypatch.setattr(merkle, "BLOCK", 2 ** block_height)
    sizes = {None: 1, "": 2, "de": 3, "en": 75, "fr": 5, "é": 16, "z": 17}
    rows = [(t, i, digest(f"{t}{i}"), digest(f"{t}{i}" + "!" * (i % 7 == 0))) for t, n in sizes.items() for i in range(n)]
    rows += [("de", 3, digest("same"), digest("same"))] * 2 + [("de", None, digest("none"), digest("none"))]
    trees = {}
    for t, i, leaf, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        trees.setdefault(t, []).append(leaf)
    root, ways = plain_root(trees)

    got = merkle.prove_rows(spark.createDataFrame(rows, "tree string, id long, leaf string, changed string").repartition(5)).collect()
    assert len(got) == len(rows)
    altered = {(t, i): changed for t, i, _, changed in rows}
    for r in got:
        top, siblings, last = ways[r["tree"]]
        at = trees[r["tree"]].index(r["leaf"])
        assert (r["subroot"], r["root"]) == (top, root)
        if r["leaf"] != digest("same"):
            assert r["proof"] == digest("".join(siblings[at] + last))
            leaf = altered[r["tree"], r["id"]]
            changed = {**trees, r["tree"]: [leaf if i == at else x for i, x in enumerate(trees[r["tree"]])]}
            assert r["changed_root"] == plain_root(changed)[0]


def test_row_digest_and_empty_table(spark):
    row = spark.createDataFrame([(1, None, "é a")], "a long, b string, c string")
    assert row.select(merkle.row_digest(*[row[c] for c in row.columns]).alias("d")).first()["d"] == digest("1:1-4:é a")
    empty = spark.createDataFrame([], "tree string, id long, leaf string, changed string")
    assert merkle.prove_rows(empty).count() == 0
