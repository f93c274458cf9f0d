"""Nearest vectors by graph search, one graph per shard.

Equal vectors are one node with their smallest ids, so copies neither fill a graph nor
push others out of a result.  Each shard's graph is built in one task and saved as plain
arrays, which the searching tasks memory-map.  Every block of queries visits all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm import graph_index
from shoptrail.llm.batches import map_batches, map_groups
from shoptrail.llm.files import map_array, save_array
from shoptrail.llm.vectors import entries, usable_vectors
from shoptrail.session import new_work_dir

#: Different vectors in a graph, queries searched together, graphs that one task searches for them.
SHARD, BLOCK, GRAPHS = 1 << 14, 512, 16


def _save_graph(folder: str, length: int, kind, copies: int):
    def run(table: pa.Table) -> pa.Table:
        shard = table["part"][0].as_py()
        table = table.combine_chunks()
        vectors = entries(table["vector"].chunk(0), length)
        edges, entry = graph_index.build_graph(vectors.astype(np.float32))
        ids = np.full((len(vectors), copies), -1, np.int64)
        lists = table["ids"].chunk(0)
        sizes = np.diff(lists.offsets.to_numpy())
        rows = np.repeat(np.arange(len(vectors)), sizes)
        ids[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
        for name, values in (("vectors", vectors.astype(kind)), ("edges", edges), ("entry", entry), ("ids", ids)):
            save_array(f"{folder}/{shard}.{name}", values)
        return pa.table({"part": pa.array([shard], pa.int32()), "rows": pa.array([len(vectors)], pa.int64())})
    return run


def _save_queries(folder: str, length: int, kind):
    def run(table: pa.Table) -> pa.Table:
        block = table["part"][0].as_py()
        table = table.combine_chunks()
        save_array(f"{folder}/{block}.queries", entries(table["vector"].chunk(0), length).astype(kind))
        save_array(f"{folder}/{block}.query_ids", table["id"].to_numpy().astype(np.int64))
        return pa.table({"part": pa.array([block], pa.int32()), "rows": pa.array([len(table)], pa.int64())})
    return run


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Columns of the largest scores of each row, of equal ones those with the smaller id."""
    return np.lexsort((ids, -scores), axis=1)[:, :most]


def _search_shard(folder: str, shard: int, queries: np.ndarray, copies: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores in double precision and ids of the nearest rows of one shard, up to ``copies`` per query (then -inf)."""
    vectors = map_array(f"{folder}/{shard}.vectors", queries.dtype).reshape(-1, queries.shape[1])
    edges = map_array(f"{folder}/{shard}.edges", np.int32).reshape(len(vectors), graph_index.DEGREE)
    ids = map_array(f"{folder}/{shard}.ids", np.int64).reshape(len(vectors), copies)
    entry = np.array(map_array(f"{folder}/{shard}.entry", np.int32))
    found, _ = graph_index.beam_search(np.asarray(vectors, np.float32), edges, entry, queries.astype(np.float32), max(beam, copies))
    scores = np.einsum("ijk,ik->ij", vectors[found].astype(float), queries.astype(float))
    scores[found < 0] = -np.inf
    best = _best(scores, ids[found, 0], copies)
    owned = ids[np.take_along_axis(found, best, 1)]
    scores = np.where(owned < 0, -np.inf, np.take_along_axis(scores, best, 1)[:, :, None]).reshape(len(queries), -1)
    owned = owned.reshape(len(queries), -1)
    best = _best(scores, owned, copies)
    return np.take_along_axis(scores, best, 1), np.take_along_axis(owned, best, 1)


def _search(folder: str, length: int, kind, shards: int, neighbours: int, beam: int):
    groups = -(-shards // GRAPHS)

    def run(batches):
        for batch in batches:
            for task in batch.column("id").to_pylist():
                block, group = divmod(task, groups)
                queries = map_array(f"{folder}/{block}.queries", kind).reshape(-1, length)
                own = np.array(map_array(f"{folder}/{block}.query_ids", np.int64))
                scores, ids = np.full((len(own), 0), 0.0), np.full((len(own), 0), 0)
                for shard in range(group * GRAPHS, min(shards, (group + 1) * GRAPHS)):
                    if not len(map_array(f"{folder}/{shard}.entry", np.int32)) or not len(own):
                        continue
                    more_scores, more_ids = _search_shard(folder, shard, queries, neighbours + 1, beam)
                    scores, ids = np.hstack([scores, more_scores]), np.hstack([ids, more_ids])
                    best = _best(scores, ids, neighbours + 1)
                    scores, ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
                row, column = np.nonzero((scores > -np.inf) & (ids != own[:, None]))
                yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[row, column]), pa.array(scores[row, column])],
                                                 ["query_id", "id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, beam: int = graph_index.SEARCH_BEAM) -> DataFrame:
    """For each of ``queries`` its ``neighbours`` nearest ``vectors`` by inner product, found by graph search.

    Both have the columns id and vector.  Returns query_id, rank (from 1; ties to the smaller
    id), id and score (the inner product in double precision).  A query never finds rows with
    its own id; where fewer others exist it finds them all.  Rows take no part if their id or
    vector is null, the vector is all zero or holds null or non-finite entries, or its length is
    not the most frequent one.  Repeated rows count once.  If an id has several vectors, each of
    them can be found, and the smallest is the query.
    """
    spark, copies = vectors.sparkSession, neighbours + 1
    folder = new_work_dir(spark, "nearest")
    there = F.col("id").isNotNull() & F.exists("vector", lambda c: c != 0)
    usable = usable_vectors(vectors).where(there)
    near = usable.withColumn("copy", F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= copies)
    near.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    first, count = distinct.first(), distinct.count()
    length = len(first["vector"]) if first else 0
    kind = np.float32 if "float" in vectors.schema["vector"].dataType.simpleString() else np.float64
    shards = -(-count // SHARD)
    asked = (usable_vectors(queries).where(there & (F.size("vector") == length))
             .groupBy("id").agg(F.min("vector").alias("vector")))
    blocks = -(-asked.count() // BLOCK)

    def save(rows: DataFrame, parts: int, function) -> None:
        rows = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(max(parts, 1))).cast("int"))
        map_groups(rows, "part", function, "part int, rows long").write.format("noop").mode("overwrite").save()

    save(distinct, shards, _save_graph(folder, length, kind, copies))
    save(asked, blocks, _save_queries(folder, length, kind))
    tasks = blocks * -(-shards // GRAPHS)
    found = map_batches(spark.range(0, tasks, 1, min(max(tasks, 1), 10_000)), _search(folder, length, kind, shards, neighbours, beam),
                        "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "score")
