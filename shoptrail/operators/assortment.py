"""What to stock: a starting assortment, and attributes the competitor had to mark down."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.trials import usable_offer
from shoptrail.schemas import MATERIALS
from shoptrail.session import cut_lineage

#: Profiles weighed in memory: some tens of megabytes with their best articles.
FEW_PROFILES = 20_000
PROFILE = ["product_name", "fit", "color_name"]


def starting_assortment(sales: DataFrame, latest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` articles that together capture the most revenue, in buying order.

    An article captures its own mean revenue per offer and, of every other article's, a
    quarter for each of type, fit and colour they share; an article captured by several
    counts once, by the most similar.  Each step takes the article that adds most.

    Articles of equal type, fit and colour differ by revenue only, so one row per such
    profile, with its total and its ``n`` best articles, is all that a step has to read.
    What a candidate adds then follows from sums over profiles that share one or two values
    with it, never from pairs of articles.  Up to ``FEW_PROFILES`` profiles are weighed
    in memory; beyond that each step is a Spark job, and only its choice reaches the driver.
    """
    attributes = latest.groupBy("product_id").agg(*[F.min(c).alias(c) for c in PROFILE])
    articles = (sales.where(usable_offer()).groupBy("product_id").agg(F.avg(F.col("offer_price") * F.col("units_sold")).alias("revenue"))
                .join(attributes, "product_id"))
    articles = cut_lineage(articles)
    order = Window.partitionBy(*PROFILE).orderBy(F.desc("revenue"), "product_id")
    best = (articles.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
            .groupBy(*PROFILE).agg(F.array_sort(F.collect_list(F.struct("place", "revenue", "product_id"))).alias("best")))
    totals = articles.groupBy(*PROFILE).agg(F.sum("revenue").alias("revenue"))
    renamed = totals.select("revenue", *[F.col(c).alias(f"own_{c}") for c in PROFILE])
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in PROFILE]
    profiles = cut_lineage(best.join(renamed, same[0] & same[1] & same[2]).select(*PROFILE, "best", "revenue"))

    total, count = profiles.agg(F.sum("revenue"), F.count(F.lit(1))).first()
    few = _Profiles(profiles.collect()) if count <= FEW_PROFILES else None
    chosen, captured = [], 0.0
    while len(chosen) < n and (found := few.take_best() if few else _best_addition(profiles, chosen).first()):
        captured += found["gain"]
        chosen.append((len(chosen) + 1, found["product_id"], *[found[c] for c in PROFILE], found["revenue"], found["gain"],
                       captured / total if total else None))
    return latest.sparkSession.createDataFrame(chosen, "rank int, product_id string, product_name string, fit string, color_name string, "
                                                       "revenue double, gain double, captured double")


class _Profiles:
    """Few profiles in memory; the next article is found as ``_best_addition`` finds it."""

    def __init__(self, rows: list):
        self.rows = rows
        self.codes = np.array([self._codes([r[c] for r in rows]) for c in PROFILE]).reshape(len(PROFILE), -1)
        self.values = (self.codes >= 0).sum(axis=0)
        self.open = np.array([r["revenue"] for r in rows], float)
        self.covered, self.taken = np.zeros(len(rows), int), np.zeros(len(rows), int)

    @staticmethod
    def _codes(values: list) -> list[int]:
        """The same number for equal values, -1 for none."""
        numbers = {v: i for i, v in enumerate(dict.fromkeys(v for v in values if v is not None))}
        return [numbers.get(v, -1) for v in values]

    def take_best(self) -> dict | None:
        left = [i for i, r in enumerate(self.rows) if self.taken[i] < len(r["best"])]
        if not left:
            return None
        others = np.where(self.values == 3, np.select([self.covered == 1, self.covered == 2], [-self.open, self.open], 0.0), 0.0)
        for size in (1, 2):
            weight = np.where(self.covered == size - 1, self.open, 0.0)
            for group in combinations(self.codes, size):
                there = np.all([c >= 0 for c in group], axis=0)
                _, key = np.unique(np.array(group)[:, there], axis=1, return_inverse=True)
                key = key.ravel()
                others[there] += np.bincount(key, weight[there])[key] if len(key) else 0
        found = []
        for i in left:
            best = self.rows[i]["best"][self.taken[i]]
            rest = others[i] - best["revenue"] * max(self.values[i] - self.covered[i], 0)
            found.append((-float(best["revenue"] * (1 - self.covered[i] / 4) + rest / 4), best["product_id"], i, best["revenue"]))
        gain, product, i, revenue = min(found)
        shared = ((self.codes == self.codes[:, [i]]) & (self.codes >= 0)).sum(axis=0)
        self.covered = np.maximum(self.covered, shared)
        self.open[i] -= revenue
        self.taken[i] += 1
        return {"product_id": product, "revenue": revenue, "gain": -gain} | {c: self.rows[i][c] for c in PROFILE}


def _best_addition(profiles: DataFrame, chosen: list[tuple]) -> DataFrame:
    """The article that adds most to those already chosen, with its gain.

    With ``shared`` values in common and ``covered`` of them already captured, a profile
    gains (shared - covered) quarters of its revenue.  Summed over profiles that is: where
    nothing is covered, the sum for each shared value; where one is, the sum for each shared
    pair less that for all three; where two are, the sum for all three, which is the profile itself.
    """
    def shared(row) -> Column:
        return sum((F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for c, v in zip(PROFILE, row[2:5])), F.lit(0))

    def own(row) -> Column:
        same = [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(PROFILE, row[2:5])]
        return same[0] & same[1] & same[2]

    taken = sum((own(row).cast("int") for row in chosen), F.lit(0))
    sold = sum((F.when(own(row), F.lit(row[5])).otherwise(0.0) for row in chosen), F.lit(0.0))
    values = sum((F.col(c).isNotNull().cast("int") for c in PROFILE), F.lit(0))
    state = profiles.select(*PROFILE, F.greatest(F.lit(0), F.lit(0), *map(shared, chosen)).alias("covered"), (F.col("revenue") - sold).alias("open"),
                            F.get("best", taken).alias("next"), values.alias("values"))

    def group(columns) -> Column:
        there = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0)) == len(columns)
        key = F.to_json(F.struct(*columns))
        return F.when(there, F.struct(key.alias("key"), F.when(F.col("covered") == len(columns) - 1, F.col("open")).otherwise(0.0).alias("open")))

    groups = [[a] for a in PROFILE] + [[a, b] for i, a in enumerate(PROFILE) for b in PROFILE[i + 1:]]
    keyed = state.select(F.to_json(F.struct(*PROFILE)).alias("profile"), F.explode(F.array_compact(F.array(*map(group, groups)))).alias("group")) \
        .select("profile", "group.*")
    sums = keyed.groupBy("key").agg(F.sum("open").alias("shared"))
    around = keyed.join(sums, "key").groupBy("profile").agg(F.sum("shared").alias("shared"))

    revenue = F.col("next.revenue")
    whole = F.when(F.col("values") == 3, F.when(F.col("covered") == 1, -F.col("open")).when(F.col("covered") == 2, F.col("open"))).otherwise(0.0)
    others = F.coalesce("shared", F.lit(0.0)) + F.coalesce(whole, F.lit(0.0)) - revenue * F.greatest(F.col("values") - F.col("covered"), F.lit(0))
    return (state.withColumn("profile", F.to_json(F.struct(*PROFILE))).join(around, "profile", "left").where(F.col("next").isNotNull())
            .select("next.product_id", *PROFILE, revenue.alias("revenue"), (revenue * (1 - F.col("covered") / 4) + others / 4).alias("gain"))
            .orderBy(F.desc("gain"), "product_id").limit(1))


def markdown_attributes(latest: DataFrame, markdowns: DataFrame, one_in: int = 50) -> DataFrame:
    """Sets of type, fit, colour and materials with how often products having them all were marked down.

    Every set that at least one in ``one_in`` products has is found by frequent pattern
    growth.  Its styles and markdowns are then counted over the products' own item lists,
    of which there are few different ones once rare items are gone.
    """
    pairs = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{name}="), F.col(c)))
             for name, c in (("type", "product_name"), ("fit", "fit"), ("color", "color_name"))]
    pairs += [F.when(F.col(m) > 0, F.lit(f"material={m}")) for m in MATERIALS]
    marked = markdowns.select("product_id").distinct().withColumn("marked", F.lit(1))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_compact(F.array(*pairs))))))
    products = cut_lineage(latest.groupBy("product_id").agg(items.alias("items"), F.collect_set("style_id").alias("styles"))
                           .join(marked, "product_id", "left").withColumn("marked", F.coalesce("marked", F.lit(0))))
    count, cut = products.agg(F.count(F.lit(1)), F.sum("marked")).first()
    if not count:
        return products.select(F.lit("").alias("items"), F.lit(0).cast("long").alias("products"), F.lit(0).cast("long").alias("styles"),
                               F.lit(0).cast("long").alias("marked_down"), F.lit(0.0).alias("rate"), F.lit(0.0).alias("lift"))
    # A little below the share, so that rounding loses no set; the exact count decides below.
    frequent = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(products).freqItemsets
    frequent = cut_lineage(frequent.where(F.col("freq") * one_in >= count).select(F.array_sort("items").alias("set")))
    common = frequent.where(F.size("set") == 1).select(F.get("set", 0).alias("item"))
    kept = (products.select("product_id", "marked", "styles", F.explode("items").alias("item")).join(common, "item")
            .groupBy("product_id", "marked", "styles").agg(F.array_sort(F.collect_set("item")).alias("items")))
    kept = cut_lineage(kept)
    lists = kept.select("items").distinct()
    held = (lists.withColumn("item", F.explode("items")).join(frequent.withColumn("item", F.get("set", 0)), "item")
            .where(F.size(F.array_except("set", "items")) == 0).select("items", "set"))
    sums = kept.groupBy("items").agg(F.count(F.lit(1)).alias("products"), F.sum("marked").alias("marked_down")).join(held, "items") \
        .groupBy("set").agg(F.sum("products").alias("products"), F.sum("marked_down").alias("marked_down"))
    styles = kept.select("items", F.explode("styles").alias("style")).distinct().join(held, "items") \
        .groupBy("set").agg(F.count_distinct("style").alias("styles"))
    rate = F.col("marked_down") / F.col("products")
    return (sums.join(styles, "set", "left")
            .select(F.array_join("set", " & ").alias("items"), "products", F.coalesce("styles", F.lit(0)).cast("long").alias("styles"), "marked_down",
                    rate.alias("rate"), (rate / F.lit(cut / count) if cut else F.lit(None).cast("double")).alias("lift")))
