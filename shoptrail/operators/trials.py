"""Trial sales: offers of our own shops beside the competitor's prices.

Offers are matched and summed per article.  What an article carries besides its
offers (competitor observations, attributes, trial prices) is bounded by the crawl
calendar and the price list, so the offers themselves never have to be sorted.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.history import LATEST_SNAPSHOT_SQL, PRICE_OBSERVATIONS_SQL
from shoptrail.schemas import MATERIALS
from shoptrail.session import cut_lineage

#: Offers at one price that weigh as much as the fitted demand curve.
CURVE_WEIGHT = 10.0

_ATTRIBUTES = {"type": "product_name", "fit": "fit", "color": "color_name"}


def competitor_price_gap(sales: DataFrame, observations: DataFrame) -> DataFrame:
    """Every offer with the competitor's latest price known at that moment.

    Offers without an earlier observation keep their row, with nulls.
    """
    seen = (observations.where(F.col("price").isNotNull() & F.col("observed_at").isNotNull())
            .groupBy("product_id", "observed_at").agg(F.min("price").alias("price"))
            .groupBy("product_id").agg(F.collect_list(F.struct("observed_at", "price")).alias("_seen")))
    known = F.array_max(F.filter("_seen", lambda o: o["observed_at"] <= F.col("offered_at")))
    gap = F.try_divide(F.col("offer_price") - F.col("competitor_price"), F.col("competitor_price"))
    return (sales.join(seen, "product_id", "left").withColumn("_known", known)
            .select(*sales.columns, F.col("_known.price").alias("competitor_price"), F.col("_known.observed_at"))
            .withColumn("relative_gap", gap))


COMPETITOR_PRICE_GAP_SQL = f"""
WITH o AS (SELECT product_id, observed_at, min(price) AS price FROM ({PRICE_OBSERVATIONS_SQL})
           WHERE price IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL)
SELECT s.offer_id, s.offered_at, s.shop, s.product_id, s.offer_price, s.units_sold,
       o.price AS competitor_price, o.observed_at,
       CASE WHEN o.price <> 0 THEN (s.offer_price - o.price) / o.price END AS relative_gap
FROM trial_sales s ASOF LEFT JOIN o ON s.product_id = o.product_id AND s.offered_at >= o.observed_at
"""


def usable_offer() -> Column:
    """Offers with a price above 0 and a known number of pieces sold."""
    price = F.col("offer_price")
    return (price > 0) & (price < float("inf")) & (F.col("units_sold") >= 0)


def attribute_sales(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Offers, units and revenue per product type, fit, colour and material, ranked by revenue per offer.

    An offer counts once under every value its article has in ``latest``.
    """
    per_product = sales.where(usable_offer()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("units_sold").alias("units"),
        F.sum(F.col("offer_price") * F.col("units_sold")).alias("revenue"))
    pairs = [F.struct(F.lit(name).alias("attribute"), F.col(column).alias("value")) for name, column in _ATTRIBUTES.items()]
    pairs += [F.struct(F.lit("material").alias("attribute"), F.when(F.col(m) > 0, F.lit(m)).alias("value")) for m in MATERIALS]
    values = (latest.select("product_id", F.explode(F.array(*pairs)).alias("pair")).select("product_id", "pair.*")
              .where(F.col("value").isNotNull()).distinct())
    sums = values.join(per_product, "product_id").groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("products"), F.sum("offers").alias("offers"), F.sum("units").alias("units"),
        F.round(F.sum("revenue"), 2).alias("revenue"))
    best_first = Window.partitionBy("attribute").orderBy(F.desc("revenue_per_offer"))
    return (sums.withColumn("revenue_per_offer", F.col("revenue") / F.col("offers"))
            .withColumn("rank", F.rank().over(best_first)))


ATTRIBUTE_SALES_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL}),
v AS (SELECT product_id, 'type' AS attribute, product_name AS value FROM latest
      UNION SELECT product_id, 'fit', fit FROM latest
      UNION SELECT product_id, 'color', color_name FROM latest
      {" ".join(f"UNION SELECT product_id, 'material', '{m}' FROM latest WHERE {m} > 0" for m in MATERIALS)}),
s AS (SELECT * FROM trial_sales WHERE offer_price > 0 AND isfinite(offer_price) AND units_sold >= 0),
g AS (SELECT attribute, value, count(DISTINCT product_id) AS products, count(*) AS offers,
             CAST(sum(units_sold) AS BIGINT) AS units, round(sum(offer_price * units_sold), 2) AS revenue
      FROM v JOIN s USING (product_id) WHERE value IS NOT NULL GROUP BY ALL)
SELECT *, revenue / offers AS revenue_per_offer,
       rank() OVER (PARTITION BY attribute ORDER BY revenue / offers DESC) AS rank
FROM g
"""


def best_price(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces an article is expected to sell at each of its trial prices, and the price that earns most.

    One demand curve for all articles (Poisson regression on the price relative to the
    article's mean price, scaled by the article's mean sales) is blended with the mean
    sales seen at the very price, which count more the more offers there were.  The latest
    fifth of the offer times is held out.  The second result is one row with the held-out
    mean squared error and that of predicting each article's mean sales.
    """
    usable = sales.where(usable_offer())
    times = usable.select("offered_at").where(F.col("offered_at").isNotNull()).distinct()
    n = times.count()
    test = F.lit(False)
    if n:
        first_test = times.orderBy(F.desc("offered_at")).offset(-(-n // 5) - 1).first()[0]
        test = F.coalesce(F.col("offered_at") >= F.lit(first_test).cast("timestamp_ntz"), F.lit(False))
    units = F.col("units_sold").cast("double")
    cells = usable.groupBy("product_id", "offer_price").agg(
        F.count_if(~test).alias("offers"), F.coalesce(F.sum(F.when(~test, units)), F.lit(0.0)).alias("units"),
        F.count_if(test).alias("test_offers"), F.coalesce(F.sum(F.when(test, units)), F.lit(0.0)).alias("test_units"),
        F.coalesce(F.sum(F.when(test, units * units)), F.lit(0.0)).alias("test_squares"))
    total = cells.agg(F.sum("units"), F.sum("offers")).first()
    overall = total[0] / total[1] if total[1] else 0.0

    product = Window.partitionBy("product_id")
    offers, sold = F.sum("offers").over(product), F.sum("units").over(product)
    mean_price = F.sum(F.col("offer_price") * F.col("offers")).over(product) / F.nullif(offers, F.lit(0))
    cells = cut_lineage(cells.select(
        "*", F.coalesce(sold / F.nullif(offers, F.lit(0)), F.lit(overall)).alias("product_mean"),
        ((sold + overall) / (offers + 1)).alias("level"),
        F.coalesce(F.log(F.col("offer_price") / mean_price), F.lit(0.0)).alias("relative_price")))
    curve = _demand_curve(cells) if overall else F.lit(0.0)
    expected = (F.col("units") + CURVE_WEIGHT * curve) / (F.col("offers") + CURVE_WEIGHT)
    priced = cells.withColumn("expected_units", expected) \
        .withColumn("expected_revenue", F.col("offer_price") * F.col("expected_units"))

    def error(guess: str) -> Column:
        e = F.col(guess)
        return F.sum(F.col("test_squares") - 2 * e * F.col("test_units") + e * e * F.col("test_offers")) / F.sum("test_offers")

    errors = priced.agg(error("expected_units").alias("test_error"), error("product_mean").alias("baseline_error"))
    best = F.row_number().over(product.orderBy(F.desc("expected_revenue"), "offer_price")) == 1
    return priced.select("product_id", "offer_price", "expected_units", "expected_revenue", best.alias("is_best")), errors


def _demand_curve(cells: DataFrame) -> Column:
    """Expected units as a function of ``level`` and ``relative_price``, fitted on all articles."""
    known = cells.where(F.col("offers") > 0).select(
        (F.col("units") / F.col("offers")).alias("label"), F.col("offers").cast("double").alias("weight"),
        F.log("level").alias("offset"), "relative_price")
    low, high = known.agg(F.min("relative_price"), F.max("relative_price")).first()
    if low == high:  # no article was tried at two prices
        return F.col("level")
    rows = VectorAssembler(inputCols=["relative_price"], outputCol="features").transform(known)
    fitted = GeneralizedLinearRegression(family="poisson", link="log", weightCol="weight", offsetCol="offset").fit(rows)
    slope = float(fitted.coefficients[0])
    return F.col("level") * F.exp(F.lit(float(fitted.intercept)) + F.lit(slope) * F.col("relative_price"))


def raw_material_needs(sales: DataFrame, fabrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces sold by raw material, each piece divided among the materials of its article.

    An article's fabric is that of the latest run that has any.  The second result lists
    the articles sold whose fabric is unknown, with their pieces.
    """
    per_run = fabrics.groupBy("product_id", "run_ts").agg(F.collect_list(F.struct("material", "share")).alias("parts"), F.sum("share").alias("whole"))
    latest = per_run.groupBy("product_id").agg(F.max_by(F.struct("parts", "whole"), "run_ts").alias("fabric")) \
        .select("product_id", "fabric.*").where(F.col("whole") > 0)
    sold = sales.where(F.col("units_sold") >= 0).groupBy("product_id").agg(F.sum("units_sold").alias("pieces"))
    parts = sold.join(latest, "product_id").select("pieces", "whole", F.explode("parts").alias("part"))
    needs = parts.groupBy("part.material").agg(F.count_if(F.col("part.share") > 0).alias("products"),
                                               F.sum(F.col("pieces") * F.col("part.share") / F.col("whole")).alias("pieces"))
    total = F.sum("pieces").over(Window.partitionBy())  # one row per material
    return needs.withColumn("need_share", F.try_divide("pieces", total)), sold.join(latest, "product_id", "left_anti")
