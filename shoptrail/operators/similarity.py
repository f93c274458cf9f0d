"""Page content fingerprints: exact change detection and near-duplicate groups.

Only what a shopper sees in the product block is compared (headline, price
text, swatch colours and description lines), so per-fetch noise such as
tracking ids in scripts and the recommendation strip never counts.

Near duplicates use MinHash over word 3-shingles with banded locality
sensitive hashing.  Pages with equal signatures count as one.  Two pages of a
bucket are linked when enough of their MinHash values agree, and the groups are
the connected components of those links.  A bucket hands on only as many links
as join its similar pages, never all pairs.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.operators import pages as P
from shoptrail.operators.graph import connected_components
from shoptrail.session import cut_lineage

#: The page elements that ``visible_content`` reads.
VISIBLE = ("headline", "price_box", "swatches_active", "swatches", "items")
NUM_HASHES = 64
BANDS = 16


def visible_content(parsed: DataFrame) -> DataFrame:
    """Product pages with the parts of their content a shopper sees."""
    prods = parsed.where(P.is_product_page())
    items = P.item_array()
    return prods.select(
        "run_ts", "url", "page_id", T.url_article("url").alias("article"),
        P._first("headline")["text"].alias("name"),
        P._first("price_box")["text"].alias("price_text"),
        F.transform(P.swatch_array(), lambda s: F.concat_ws("|", s["product_id"], s["color_name"]))
        .alias("swatches"),
        F.transform(items, lambda it: F.concat_ws("\n", it["label"], F.array_join(it["vals"], "\n")))
        .alias("items"))


def content_text(name="name", price="price_text", swatches="swatches", items="items") -> Column:
    return F.concat_ws("\n", F.col(name), F.col(price), F.array_join(F.col(swatches), "\n"),
                       F.array_join(F.col(items), "\n"))


def page_content_changes(parsed: DataFrame) -> DataFrame:
    """Runs in which a product page's visible content differs from its previous run."""
    c = visible_content(parsed)

    def squash(col):
        return F.btrim(F.regexp_replace(col, r"\s+", " "))

    # Indentation and the order of blocks vary between fetches of the same page.
    fields = {"name": squash(F.col("name")), "price_text": squash(F.col("price_text")),
              "swatches": F.array_sort("swatches"),
              "items": F.array_sort(F.transform("items", squash))}
    fp = c.select("url", "run_ts", *[F.xxhash64(v).alias(f"_h_{k}") for k, v in fields.items()])
    w = Window.partitionBy("url").orderBy("run_ts")
    lagged = fp.select("url", "run_ts", F.lag("run_ts").over(w).alias("prev_run_ts"),
                       *[F.col(f"_h_{k}") for k in fields],
                       *[F.lag(f"_h_{k}").over(w).alias(f"_p_{k}") for k in fields])
    changed = F.array_compact(F.array(*[F.when(F.col(f"_h_{k}") != F.col(f"_p_{k}"), F.lit(k))
                                        for k in fields]))
    return (lagged.where(F.col("prev_run_ts").isNotNull())
            .select("url", "run_ts", "prev_run_ts", changed.alias("changed_fields"))
            .where(F.size("changed_fields") > 0))


def _shingles(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    n = F.size(words)
    grams = F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
                        lambda i: F.concat_ws(" ", F.slice(words, i + 1, 3)))
    return F.array_distinct(grams)


def minhash_signatures(content: DataFrame, key: str = "key") -> DataFrame:
    """MinHash signature (``NUM_HASHES`` values) of each page's visible text."""
    sh = content.withColumn("_sh", _shingles(content_text()))
    def seeded(i):
        return lambda s: F.xxhash64(F.lit(i), s)

    sig = F.array(*[F.array_min(F.transform("_sh", seeded(i))) for i in range(NUM_HASHES)])
    return sh.withColumn("signature", sig).drop("_sh")


def joining_links(signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links between rows that agree in ``least`` values or more, as few as join all such rows."""
    group, links = np.arange(len(signatures)), []
    for i in range(len(signatures) - 1):
        other = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        near = other[(signatures[other] == signatures[i]).sum(1) >= least]
        joined, first = np.unique(group[near], return_index=True)
        links += [(i, j) for j in near[first].tolist()]
        group[np.isin(group, joined)] = group[i]
    return links


def similar_links(sig: DataFrame, min_similarity: float) -> DataFrame:
    """(src, dst) links that join all pages (key, signature) of a band bucket that are similar enough."""
    rows_per_band = NUM_HASHES // BANDS
    bands = sig.select("key", "signature", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.slice("signature", b * rows_per_band + 1, rows_per_band))
        for b in range(BANDS)])).alias("bucket"))

    def links(held):
        table = pa.Table.from_batches(held)
        signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_HASHES)
        found = joining_links(signatures, min_similarity * NUM_HASHES)
        if found:
            src, dst = map(pa.array, zip(*found))
            keys = table["key"].combine_chunks()
            yield pa.RecordBatch.from_arrays([keys.take(src), keys.take(dst)], names=["src", "dst"])

    def run(batches):
        held, now = [], None  # the batches of one bucket; buckets follow each other
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            cuts = (np.flatnonzero(np.diff(buckets)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(buckets)]):
                if a == b:
                    continue
                if held and buckets[a] != now:
                    if len(held) > 1 or held[0].num_rows > 1:
                        yield from links(held)
                    held = []
                now = buckets[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield from links(held)

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    kind = sig.schema["key"].dataType.simpleString()
    return (bands.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, f"src {kind}, dst {kind}").distinct())


def near_duplicate_pages(parsed: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Groups of product pages with nearly the same visible content.

    Every page of a group is ``min_similarity`` similar to another one of it.  One row per
    page in a group of at least two pages that spans more than one article number or run:
    its group, the group's size, articles and runs, and the estimated similarity to the
    group's smallest page, which is lower where others lie between the two.
    """
    content = visible_content(parsed).withColumn(
        "key", F.concat_ws("#", F.date_format("run_ts", "yyyyMMddHHmmss"), F.col("url")))
    sig = cut_lineage(minhash_signatures(content).select("key", "run_ts", "url", "page_id", "article", "signature"))
    equal = cut_lineage(sig.groupBy("signature").agg(F.min("key").alias("first")))
    comp = connected_components(similar_links(equal.select(F.col("first").alias("key"), "signature"), min_similarity),
                                equal.select(F.col("first").alias("node")))
    groups = (sig.join(equal, "signature")
              .join(comp.select(F.col("node").alias("first"), F.col("component").alias("group_key")), "first"))
    rep_sig = equal.select(F.col("first").alias("group_key"), F.col("signature").alias("_rsig"))
    agree = F.aggregate(F.arrays_zip("signature", "_rsig"), F.lit(0),
                        lambda acc, z: acc + F.when(z["signature"] == z["_rsig"], 1).otherwise(0))
    scored = groups.join(rep_sig, "group_key").withColumn(
        "similarity", agree / F.lit(float(NUM_HASHES)))
    stats = scored.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("group_pages"),
        F.count_distinct("article").alias("group_articles"),
        F.count_distinct("run_ts").alias("group_runs"))
    out = scored.select("group_key", "run_ts", "url", "page_id", "article", "similarity") \
        .join(stats, "group_key")
    return out.where((F.col("group_pages") > 1)
                     & ((F.col("group_articles") > 1) | (F.col("group_runs") > 1)))
