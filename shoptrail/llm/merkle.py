"""A Merkle tree over the rows of a table, with a proof and a changed version for every row.

Rows belong to trees (one per language, say) and lie in them in order.  While a tree
has several nodes, each run of two consecutive nodes becomes their digest.  The tops of
all trees, in order, are the leaves of one last tree; its top is the root.

Trees are cut into aligned blocks of ``BLOCK`` leaves, each handled in one task, and the
tops of the blocks are the leaves of the next round, so no tree has to fit into a task.
Nodes are never altered.  A changed leaf makes a new version of its tree, which copies
only the leaf's ancestors and shares all other nodes: first inside the leaf's block,
then from the block's top to the root along the steps that all rows of the block have.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches
from shoptrail.session import new_work_dir

FANOUT, HEIGHT = 2, 12
BLOCK = FANOUT ** HEIGHT
#: Stands for the node itself in a step: the run of digests that its parent is made of.
SELF = "*"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of all values in a row: ``-`` for a null, else byte length, ``:`` and value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_levels(leaves: list[str], height: int = 0) -> list[list[str]]:
    """The nodes of each level from the leaves up, until one node remains and at least ``height`` levels follow."""
    levels = [leaves]
    while len(levels[-1]) > 1 or len(levels) <= height:
        nodes = levels[-1]
        levels.append([_digest("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)])
    return levels


def level_steps(nodes: list[str]) -> list[str]:
    """For each node of a level, the run it belongs to with ``SELF`` in its own place."""
    steps = []
    for start in range(0, len(nodes), FANOUT):
        run = nodes[start:start + FANOUT]
        steps += ["".join([*run[:i], SELF, *run[i + 1:]]) for i in range(len(run))]
    return steps


def changed_top(digest: str, steps: list[str]) -> str:
    """The top of the version in which a leaf has this digest; only the ancestors on its way are made anew."""
    for step in steps:
        digest = _digest(step.replace(SELF, digest))
    return digest


def _blocks(batches):
    """Tables of one block each; a block begins where ``place`` is a multiple of its size."""
    held = []
    for batch in batches:
        begins = np.flatnonzero(batch.column("place").to_numpy() % BLOCK == 0).tolist()
        if begins and begins[0]:
            held.append(batch.slice(0, begins[0]))
        for a, b in zip(begins, [*begins[1:], batch.num_rows]):
            if held:
                yield pa.Table.from_batches(held)
            held = [batch.slice(a, b - a)]
        if not begins and batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _climb(batches):
    for block in _blocks(batches):
        height = HEIGHT if block["leaves"][0].as_py() > BLOCK else 0
        levels = tree_levels(block["digest"].to_pylist(), height)
        steps = [level_steps(nodes) for nodes in levels[:-1]]
        ways = [[level[i // FANOUT ** k] for k, level in enumerate(steps)] for i in range(block.num_rows)]
        tops = [changed_top(d, way) for d, way in zip(block["changed"].to_pylist(), ways)]
        offsets = np.arange(block.num_rows + 1, dtype=np.int32) * len(steps)
        ways = pa.ListArray.from_arrays(offsets, pa.array([s for way in ways for s in way], pa.string()))
        block = (block.append_column("steps", ways).append_column("changed_top", pa.array(tops, pa.string()))
                 .append_column("top", pa.array([levels[-1][0]] * block.num_rows, pa.string())))
        yield from block.to_batches()


def _saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _placed(rows: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and its number of ``leaves``.

    The rows are sorted over the cluster; a row's place is its number in its partition
    plus what its tree has in earlier ones.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = _saved(ordered.withColumn("row", F.monotonically_increasing_id()), folder, name)
    part = F.shiftright("row", 33)  # the upper bits number the partitions
    tree = Window.partitionBy("owner")
    counts = (ordered.groupBy(F.col("tree").alias("owner"), part.alias("part"))
              .agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
              .select("owner", "part", F.sum("rows").over(tree).alias("leaves"),
                      (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift")))
    return (ordered.join(counts, F.col("tree").eqNullSafe(F.col("owner")) & (part == F.col("part")))
            .withColumn("place", F.col("row") + F.col("shift")).drop("owner", "part", "row", "shift"))


def _ways(nodes: DataFrame, folder: str, name: str) -> DataFrame:
    """``nodes`` (tree, place, leaves, digest, changed) with the steps from each to its block's top."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    dealt = (nodes.repartition("tree", F.floor(F.col("place") / BLOCK)).sortWithinPartitions("tree", "place"))
    return _saved(map_batches(dealt, _climb, f"{schema}, steps array<string>, changed_top string, top string"),
                  folder, name)


def _to_top(nodes: DataFrame, folder: str, name: str) -> DataFrame:
    """Each node's steps to the top of its whole tree: tree, place, steps, top."""
    ways = _ways(nodes, folder, name)
    if not ways.where(F.col("leaves") > BLOCK).take(1):
        return ways.select("tree", "place", "steps", "top")
    above = _to_top(_tops(ways), folder, name + "-above")
    return _with_steps_above(ways, above).select("tree", "place", F.concat("steps", "steps_above").alias("steps"),
                                                 F.col("top_above").alias("top"))


def _tops(ways: DataFrame) -> DataFrame:
    """The tops of blocks as the nodes of the next round."""
    return (ways.where(F.col("place") % BLOCK == 0)
            .select("tree", F.floor(F.col("place") / BLOCK).alias("place"), F.ceil(F.col("leaves") / BLOCK).alias("leaves"),
                    F.col("top").alias("digest"), F.col("top").alias("changed")))


def _with_steps_above(ways: DataFrame, above: DataFrame) -> DataFrame:
    above = above.select(F.col("tree").alias("owner"), F.col("place").alias("block"), F.col("steps").alias("steps_above"),
                         F.col("top").alias("top_above"), *[c for c in above.columns if c not in ("tree", "place", "steps", "top")])
    return ways.join(above, F.col("tree").eqNullSafe(F.col("owner")) & (F.floor(F.col("place") / BLOCK) == F.col("block")))


def prove_rows(rows: DataFrame) -> DataFrame:
    """The place of every row in one Merkle tree over all ``rows`` (tree, id, leaf, changed).

    ``leaf`` is a row's digest and ``changed`` the digest of its altered form, the same
    where nothing was altered.  Leaves are ordered by id (null first), then digest; trees by
    name, null first.  Repeated rows are leaves of their own.  Returns tree, id, leaf, subroot
    (top of the row's tree), root (of all trees), proof (digest of all siblings on the way
    from leaf to root) and changed_root (root of the version with the altered row alone).
    An empty table gives no rows.
    """
    folder = new_work_dir(rows.sparkSession, "merkle")
    leaves = _saved(rows.select("tree", "id", F.col("leaf").alias("digest"), "changed"), folder, "leaves")
    ways = _ways(_placed(leaves, ["id", "digest"], folder, "placed"), folder, "ways")
    blocks = _to_top(_tops(ways), folder, "blocks")

    trees = blocks.where(F.col("place") == 0).select(F.lit(0).alias("tree"), F.col("tree").alias("name"),
                                                     F.col("top").alias("digest"), F.col("top").alias("changed"))
    trees = _placed(trees, ["name"], folder, "trees")
    last = _to_top(trees.drop("name"), folder, "root").select(F.col("place").alias("number"), F.col("steps").alias("last_steps"),
                                                              F.col("top").alias("root"))
    named = trees.join(last, F.col("place") == F.col("number")).select("name", "last_steps", "root")
    blocks = (blocks.join(named, F.col("tree").eqNullSafe(F.col("name")))
              .select("tree", "place", F.concat("steps", "last_steps").alias("steps"), "top", "root"))

    siblings = F.replace(F.array_join(F.concat("steps", "steps_above"), ""), F.lit(SELF), F.lit(""))
    version = F.aggregate("steps_above", F.col("changed_top"), lambda node, step: F.sha2(F.replace(step, F.lit(SELF), node), 256))
    return _with_steps_above(ways, blocks).select(
        "tree", "id", F.col("digest").alias("leaf"), F.col("top_above").alias("subroot"), "root",
        F.sha2(siblings, 256).alias("proof"), version.alias("changed_root"))
