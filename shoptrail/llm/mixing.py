"""Mixing sources to target weights by apportioning equal blocks of words.

Sources get whole blocks by the Sainte-Lague rule: each next block goes to the
source with the highest quotient target / (2 * blocks so far + 1).  A source's
blocks are apportioned to its shards the same way.  Inside a shard the documents
lie end to end in a seeded order; a quota takes as many full rounds of the shard
as it holds and the first blocks of that order for the rest.  A large source has
many shards, so no source has to fit into one task.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS, MOST_SHARDS = 1 << 20, 4096


def apportion(blocks: int, shares: list[float], limits: list[int]) -> list[int]:
    """Whole blocks per share by highest quotients share / (2 * got + 1), none above its limit."""
    def at(level):
        return [min(most, int((s / level + 1) / 2)) for s, most in zip(shares, limits)]

    blocks = min(blocks, sum(m for s, m in zip(shares, limits) if s > 0))
    if blocks <= 0:
        return [0] * len(shares)
    low, high = 0.0, 2.0 * max(shares)
    for _ in range(100):  # quotients above ``high`` are fewer than the blocks; halving is exact after 100 steps
        middle = (low + high) / 2
        if middle == 0 or sum(at(middle)) > blocks:
            low = middle
        else:
            high = middle
    got = at(high)
    queue = [(-s / (2 * g + 1), i) for i, (s, g, most) in enumerate(zip(shares, got, limits)) if s > 0 and g < most]
    heapq.heapify(queue)
    for _ in range(blocks - sum(got)):
        _, i = heapq.heappop(queue)
        got[i] += 1
        if got[i] < limits[i]:
            heapq.heappush(queue, (-shares[i] / (2 * got[i] + 1), i))
    return got


def capped_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """The total of all sizes shared by weight, no share above ``most`` times its size.

    What a capped source leaves goes to the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    open_, rest = {i for i, w in enumerate(weights) if w > 0}, float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if rest * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = rest * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def mix_sources(docs: DataFrame, weights=(5, 2, 1), most_repeats: int = 3, block_words: int = 32,
                seed: int = 42) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) the mix takes.

    Sources in code point order, null last, have the weights in turn.  Returns doc_id,
    size (words), source_size, target (words wanted from the source) and taken (words
    taken, repeats counted; at most ``most_repeats`` times the size).  A null or empty
    text has size 0 and is never taken.  The same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = cut_lineage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                    .cast("long").alias("size")))
    # One row per source: the list of sources to weigh is the mix's configuration.
    sources = [(r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    sources.sort(key=lambda s: (s[0] is None, s[0] or ""))
    targets = capped_targets([n for _, n in sources], [weights[i % len(weights)] for i in range(len(sources))],
                             most_repeats)
    plan = [(name, n, t, min(MOST_SHARDS, -(-n // SHARD_WORDS) or 1)) for (name, n), t in zip(sources, targets)]
    per_source = spark.createDataFrame(plan, "name string, source_size long, target double, shards int")
    dealt = (sized.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("name")))
             .withColumn("shard", F.pmod(order, F.col("shards")).cast("int")))

    shards = defaultdict(list)  # at most MOST_SHARDS rows per source
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("size")).orderBy("shard").collect():
        shards[r["source"]].append((r["shard"], r["size"]))
    room = {s: [most_repeats * -(-n // block_words) for _, n in shards[s]] for s, *_ in plan}
    blocks = apportion(round(sum(targets) / block_words), [t for _, _, t, _ in plan], [sum(room[s]) for s, *_ in plan])
    quotas = [(s, shard, quota, -(-n // block_words))
              for (s, *_), wanted in zip(plan, blocks)
              for (shard, n), quota in zip(shards[s], apportion(wanted, [float(n) for _, n in shards[s]], room[s]))]
    quota = spark.createDataFrame(quotas, "name string, part int, quota long, blocks long")

    laid = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("size").over(laid)
    rounds = F.when(F.col("blocks") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0)
    first = (F.col("quota") - rounds * F.col("blocks")) * block_words
    partial = F.greatest(F.lit(0), F.least(F.col("end"), first) - (F.col("end") - F.col("size")))
    return (dealt.withColumn("end", end)
            .join(F.broadcast(quota.withColumnRenamed("name", "owner")),
                  F.col("source").eqNullSafe(F.col("owner")) & (F.col("shard") == F.col("part")))
            .select("doc_id", "size", "source_size", "target",
                    (rounds * F.col("size") + partial).cast("long").alias("taken")))
