"""The competitor's price level over time, and stored counts of distinct products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions import text as T

#: Base-2 logarithm of a sketch's registers: distinct counts are within 1% in two cases of three at worst.
SKETCH_SIZE = 15


def competitor_price_index(repaired: DataFrame, most: float = 3.0) -> DataFrame:
    """Price level per run slot, 100 at first, from products' own price changes.

    Each slot moves the index by the geometric mean of its products' price relative to
    their latest earlier price, so products that come or go do not move it.  Ratios above
    ``most`` or below its inverse come from misread prices and do not count.
    """
    price = F.col("product_price")
    prices = (repaired.select("product_id", price, T.run_slot(T.stamp_to_ts("scrapy_datetime")).alias("run_slot"))
              .where((price > 0) & (price < float("inf")) & F.col("run_slot").isNotNull())
              .groupBy("product_id", "run_slot").agg(F.min(price).alias("price")))
    ratio = F.col("price") / F.lag("price").over(Window.partitionBy("product_id").orderBy("run_slot"))
    counted = F.when((F.col("ratio") <= most) & (F.col("ratio") >= 1 / most), F.col("ratio"))
    slots = prices.withColumn("ratio", ratio).groupBy("run_slot").agg(
        F.count(F.lit(1)).alias("products"), F.count(counted).alias("matched"), F.avg(F.log(counted)).alias("step"))
    so_far = Window.orderBy("run_slot")  # one row per run slot
    return slots.select("run_slot", "products", "matched", (100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(so_far))).alias("price_index"))


def add_run_sketches(repaired: DataFrame, path: str) -> None:
    """Store one sketch of the product ids of each run slot in ``repaired``, replacing those slots only."""
    slots = repaired.select("product_id", T.run_slot(T.stamp_to_ts("scrapy_datetime")).alias("run_slot")).where(F.col("run_slot").isNotNull())
    (slots.groupBy("run_slot").agg(F.hll_sketch_agg("product_id", SKETCH_SIZE).alias("sketch"))
     .withColumn("slot_id", T.run_id("run_slot")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slot_id").parquet(path))


def products_between(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of distinct products over every range of run slots, from stored sketches alone.

    Every slot's sketch is offered to all ranges that began earlier, so the work grows with
    the square of the number of run slots and not with the history.
    """
    numbered = spark.read.parquet(path).select("run_slot", "sketch").withColumn("number", F.row_number().over(Window.orderBy("run_slot")))
    begun = numbered.withColumn("start", F.explode(F.sequence(F.lit(1), "number")))
    range_ = Window.partitionBy("start").orderBy("number")
    return begun.select(F.first("run_slot").over(range_).alias("from_slot"), F.col("run_slot").alias("to_slot"),
                        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(range_)).alias("products"))
