"""When the competitor cuts prices: survival at full price, price levels, and our offers meanwhile."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.operators.history import LATEST_SNAPSHOT_SQL, MARKDOWN_EVENTS_SQL, PRICE_OBSERVATIONS_SQL


def time_to_markdown(observations: DataFrame, markdowns: DataFrame, latest: DataFrame) -> DataFrame:
    """Share of each product type still at full price after so many half days (Kaplan-Meier estimate).

    A product counts from its first priced run until its first markdown, or until it was
    last seen, so products not yet marked down are neither left out nor taken for markdowns.
    """
    def half_days(slot: str):
        return ((F.unix_seconds(F.col(slot).cast("timestamp")) - F.unix_seconds(F.col("first_slot").cast("timestamp"))) / 43_200).cast("int")

    seen = (observations.where(F.col("price").isNotNull() & F.col("run_slot").isNotNull()).groupBy("product_id")
            .agg(F.min("run_slot").alias("first_slot"), F.max("run_slot").alias("last_slot")))
    first_cut = markdowns.groupBy("product_id").agg(T.run_slot(F.min("started_at")).alias("cut_slot"))
    names = latest.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    spans = (seen.join(names, "product_id").join(first_cut, "product_id", "left")
             .select("product_name", F.coalesce(half_days("cut_slot"), half_days("last_slot")).alias("half_days"),
                     F.col("cut_slot").isNotNull().cast("int").alias("cut")))
    # One row per name and length from here on: bounded by the run calendar.
    ends = spans.groupBy("product_name", "half_days").agg(F.count(F.lit(1)).alias("ended"), F.sum("cut").alias("markdowns"))
    start = spans.select("product_name").distinct().select("product_name", F.lit(0).alias("half_days"), F.lit(0).cast("long").alias("ended"),
                                                           F.lit(0).cast("long").alias("markdowns"))
    ends = ends.unionByName(start).groupBy("product_name", "half_days").agg(F.sum("ended").alias("ended"), F.sum("markdowns").alias("markdowns"))
    later = Window.partitionBy("product_name").orderBy(F.desc("half_days"))
    so_far = Window.partitionBy("product_name").orderBy("half_days")
    stay = 1 - F.col("markdowns") / F.col("at_risk")
    share = F.when(F.min(stay).over(so_far) <= 0, 0.0).otherwise(F.exp(F.sum(F.log(F.when(stay > 0, stay))).over(so_far)))
    return (ends.withColumn("at_risk", F.sum("ended").over(later)).where((F.col("markdowns") > 0) | (F.col("half_days") == 0))
            .select("product_name", "half_days", "at_risk", "markdowns", F.coalesce(share, F.lit(1.0)).alias("full_price_share")))


TIME_TO_MARKDOWN_SQL = f"""
WITH seen AS (SELECT product_id, min(run_slot) AS a, max(run_slot) AS z FROM ({PRICE_OBSERVATIONS_SQL})
              WHERE price IS NOT NULL AND run_slot IS NOT NULL GROUP BY ALL),
cut AS (SELECT product_id, min(started_at) AS cut_at FROM ({MARKDOWN_EVENTS_SQL}) GROUP BY ALL),
name AS (SELECT product_id, min(product_name) AS product_name FROM ({LATEST_SNAPSHOT_SQL}) GROUP BY ALL),
p AS (SELECT product_name, cut_at IS NOT NULL AS cut,
             CAST(epoch(coalesce(date_trunc('day', cut_at) + CASE WHEN hour(cut_at) >= 12 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END, z) - a)
                  / 43200 AS INTEGER) AS half_days
      FROM seen JOIN name USING (product_id) LEFT JOIN cut USING (product_id)),
t AS (SELECT DISTINCT product_name, half_days FROM p WHERE cut UNION SELECT DISTINCT product_name, 0 FROM p),
r AS (SELECT t.product_name, t.half_days, count(*) FILTER (WHERE p.half_days >= t.half_days) AS at_risk,
             count(*) FILTER (WHERE p.half_days = t.half_days AND cut) AS markdowns
      FROM t JOIN p USING (product_name) GROUP BY ALL)
SELECT *, product(1 - markdowns / at_risk) OVER (PARTITION BY product_name ORDER BY half_days) AS full_price_share FROM r
"""


def offers_during_markdowns(sales: DataFrame, markdowns: DataFrame) -> DataFrame:
    """Each trial offer beside every markdown of its article that was running at that moment.

    An article has at most one markdown start per run slot, so its markdowns travel as one
    array.  The join is then on single rows per article, and Spark can split a busy article's offers.
    """
    columns = ["started_at", "ended_at", "full_price", "sale_price"]
    cuts = markdowns.groupBy("product_id").agg(F.collect_list(F.struct(*columns)).alias("cuts"))
    running = F.filter("cuts", lambda m: (m["started_at"] <= F.col("offered_at"))
                       & (m["ended_at"].isNull() | (F.col("offered_at") < m["ended_at"])))
    return (sales.join(cuts, "product_id").select(*sales.columns, F.explode(running).alias("cut")).select(*sales.columns, "cut.*")
            .withColumn("undercuts", F.col("offer_price") < F.col("sale_price")))


OFFERS_DURING_MARKDOWNS_SQL = f"""
SELECT offer_id, offered_at, shop, s.product_id, offer_price, units_sold, started_at, ended_at, full_price, sale_price,
       offer_price < sale_price AS undercuts
FROM trial_sales s JOIN ({MARKDOWN_EVENTS_SQL}) m
  ON s.product_id = m.product_id AND started_at <= offered_at AND (ended_at IS NULL OR offered_at < ended_at)
"""


def best_stretches(values: np.ndarray, penalty: float, equal: float = 1e-9) -> list[int]:
    """Starts of the stretches with the smallest squared distance from their means plus ``penalty`` each.

    Solved from the end: the best way to cut the rest from a start is one stretch and the
    best way from its end.  An end that is worse than cutting at the start itself can be best
    for no earlier start and is dropped.  Of equally good ways the one with fewer stretches
    wins, then the one that cuts first.
    """
    n = len(values)
    values = values - (values.mean() if n else 0)
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    cost, count, follow = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        size = ends - start
        apart = np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / size, 0)
        total = apart + penalty + cost[ends]
        good = np.flatnonzero(total <= total.min() + equal)
        best = good[np.lexsort((ends[good], count[ends[good]]))[0]]
        cost[start], count[start], follow[start] = total[best], count[ends[best]] + 1, ends[best]
        ends = np.append(ends[total - penalty <= cost[start] + n * equal], start)
    starts = [0] if n else []
    while starts and follow[starts[-1]] < n:
        starts.append(int(follow[starts[-1]]))
    return starts


def price_regimes(trend: DataFrame, penalty: float = 0.05) -> DataFrame:
    """Stretches of run slots over which a fit's median price kept its level.

    Cuts the logarithms of the medians so that squared distances from each stretch's mean
    plus ``penalty`` per stretch are as small as possible.  A fit has one value per run slot.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("run_slot")
        logs, slots = np.log(rows["median_price"].to_numpy(float)), rows["run_slot"].to_numpy()
        starts = best_stretches(logs, penalty)
        spans = list(zip(starts, [*starts[1:], len(rows)]))
        return pd.DataFrame({"fit": rows["fit"].iloc[0], "regime": range(1, len(spans) + 1), "from_slot": [slots[a] for a, _ in spans],
                             "to_slot": [slots[b - 1] for _, b in spans], "slots": [b - a for a, b in spans],
                             "level": [float(np.exp(logs[a:b].mean())) for a, b in spans]})

    price = F.col("median_price")
    usable = trend.where((price > 0) & (price < float("inf")) & F.col("run_slot").isNotNull()).select("fit", "run_slot", "median_price")
    return usable.groupBy("fit").applyInPandas(
        cut, "fit string, regime int, from_slot timestamp_ntz, to_slot timestamp_ntz, slots long, level double")
