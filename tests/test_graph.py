"""Connected components against a plain union-find."""

import random

from shoptrail.operators.graph import connected_components


def find_components(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def run(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_long_shuffled_chain_is_one_component(spark):
    names = list(range(3000))
    random.Random(5).shuffle(names)
    edges = list(zip(names, names[1:]))
    random.Random(6).shuffle(edges)
    assert set(run(spark, edges).values()) == {0}


def test_random_graphs_hubs_and_loops(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    edges += [(1000, 1001 + i) for i in range(200)] + [(5000, 5000), (3, 3)]
    assert run(spark, edges) == find_components(edges)


def test_no_edges(spark):
    df = spark.createDataFrame([], "src long, dst long")
    nodes = spark.createDataFrame([(4,), (None,), (4,)], "node long")
    assert [tuple(r) for r in connected_components(df, nodes).collect()] == [(4, 4)]
