"""Operators over the snapshot history: repair, current assortment, price series.

Input of most functions is the history with the 14 snapshot columns.  The
price time series is keyed by product and observation stamp, so windows are
partitioned by ``product_id`` (bounded by the number of observations of one
product), never by a time slot alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.schemas import MATERIALS, SNAPSHOT_COLUMNS


# ---------------------------------------------------------------- repair

def repair_rows(history: DataFrame) -> DataFrame:
    """Fix known defects of legacy history rows, one by one.

    Digit-only ids shorter than ten characters get their leading zeros back
    (and a recomputed style/colour split); trailing carriage returns and line
    feeds leave product names.
    """
    pid = F.col("product_id")
    lost_zero = pid.rlike(r"^[0-9]+\z") & (F.length(pid) < 10)
    fixed = F.lpad(pid, 10, "0")
    return history.select(
        F.when(lost_zero, fixed).otherwise(pid).alias("product_id"),
        F.when(lost_zero, T.style_id(fixed)).otherwise(F.col("style_id")).alias("style_id"),
        F.when(lost_zero, T.color_id(fixed)).otherwise(F.col("color_id")).alias("color_id"),
        F.regexp_replace("product_name", "[\r\n]+$", "").alias("product_name"),
        *SNAPSHOT_COLUMNS[4:],
    )


def repair_history(history: DataFrame) -> DataFrame:
    """Repaired rows without exact repeats (nulls equal)."""
    return repair_rows(history).distinct()


REPAIRED_HISTORY_SQL = """
SELECT DISTINCT
  CASE WHEN regexp_full_match(product_id, '[0-9]+') AND length(product_id) < 10
       THEN lpad(product_id, 10, '0') ELSE product_id END AS product_id,
  CASE WHEN regexp_full_match(product_id, '[0-9]+') AND length(product_id) < 10
       THEN left(lpad(product_id, 10, '0'), 7) ELSE style_id END AS style_id,
  CASE WHEN regexp_full_match(product_id, '[0-9]+') AND length(product_id) < 10
       THEN right(lpad(product_id, 10, '0'), 3) ELSE color_id END AS color_id,
  regexp_replace(product_name, '[\\r\\n]+$', '') AS product_name,
  color_name, fit, product_price, size_number, size_model,
  cotton, polyester, spandex, elasterell, scrapy_datetime
FROM product_history
"""


def latest_snapshot(repaired: DataFrame) -> DataFrame:
    """Each product's rows at its greatest observation stamp, distinct."""
    w = Window.partitionBy("product_id")
    out = (repaired.withColumn("_last", F.max("scrapy_datetime").over(w))
           .where(F.col("scrapy_datetime") == F.col("_last"))
           .drop("_last"))
    return out.distinct()


LATEST_SNAPSHOT_SQL = f"""
WITH repaired AS ({REPAIRED_HISTORY_SQL})
SELECT DISTINCT r.* FROM repaired r
JOIN (SELECT product_id, max(scrapy_datetime) AS last FROM repaired GROUP BY product_id) m
  ON r.product_id = m.product_id AND r.scrapy_datetime = m.last
"""


# ---------------------------------------------------------------- current assortment

def assortment_summary(latest: DataFrame) -> DataFrame:
    """Distinct products and styles per product type, fit and colour."""
    return latest.groupBy("product_name", "fit", "color_name").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("style_id").alias("styles"),
    )


ASSORTMENT_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL})
SELECT product_name, fit, color_name, count(DISTINCT product_id) AS products,
       count(DISTINCT style_id) AS styles
FROM latest GROUP BY ALL
"""


def product_material_shares(latest: DataFrame) -> DataFrame:
    """One row per product: the maximum share of each material over its rows."""
    return latest.groupBy("product_id").agg(*[F.max(m).alias(m) for m in MATERIALS])


def material_summary(latest: DataFrame) -> DataFrame:
    """Per material: products using it and its min, mean and max share among them."""
    shares = product_material_shares(latest)
    long = shares.unpivot("product_id", MATERIALS, "material", "share")
    used = F.col("share") > 0
    return long.groupBy("material").agg(
        F.count_if(used).alias("products"),
        F.min(F.when(used, F.col("share"))).alias("min_share"),
        F.avg(F.when(used, F.col("share"))).alias("mean_share"),
        F.max(F.when(used, F.col("share"))).alias("max_share"),
    )


MATERIAL_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL}),
shares AS (SELECT product_id, max(cotton) AS cotton, max(polyester) AS polyester,
                  max(spandex) AS spandex, max(elasterell) AS elasterell
           FROM latest GROUP BY product_id),
long AS (UNPIVOT shares ON cotton, polyester, spandex, elasterell INTO NAME material VALUE share)
SELECT material, count(*) FILTER (WHERE share > 0) AS products,
       min(share) FILTER (WHERE share > 0) AS min_share,
       avg(share) FILTER (WHERE share > 0) AS mean_share,
       max(share) FILTER (WHERE share > 0) AS max_share
FROM long GROUP BY material
"""


def _product_prices(latest: DataFrame, group_cols) -> DataFrame:
    """Each product once per group, with its minimum non-null price there."""
    return (latest.where(F.col("product_price").isNotNull())
            .groupBy(*group_cols, "product_id")
            .agg(F.min("product_price").alias("price")))


def price_summary(latest: DataFrame) -> DataFrame:
    """Count, min, quartiles and max of current prices per fit and colour.

    Quantiles interpolate linearly between the closest ranks.  Spark's exact
    ``percentile`` keeps a count per distinct value, so its memory follows the
    number of distinct prices in a group, not its rows.
    """
    prices = _product_prices(latest, ["fit", "color_name"])
    q = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (prices.groupBy("fit", "color_name")
            .agg(F.count(F.lit(1)).alias("products"), F.min("price").alias("min_price"),
                 q.alias("_q"), F.max("price").alias("max_price"))
            .select("fit", "color_name", "products", "min_price",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max_price"))


PRICE_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL}),
p AS (SELECT fit, color_name, product_id, min(product_price) AS price FROM latest
      WHERE product_price IS NOT NULL GROUP BY ALL)
SELECT fit, color_name, count(*) AS products, min(price) AS min_price,
       quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, max(price) AS max_price
FROM p GROUP BY ALL
"""


def approx_price_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of per-product prices per fit.

    ``percentile_approx`` keeps a bounded summary per group (Greenwald-Khanna),
    so very large groups never gather their values; with the default accuracy
    the rank error is at most 1/accuracy of the group size, well inside 1%.
    """
    prices = _product_prices(latest, ["fit"])
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (prices.groupBy("fit")
            .agg(F.count(F.lit(1)).alias("products"), q.alias("_q"))
            .select("fit", "products", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def size_profile(latest: DataFrame) -> DataFrame:
    """Products and styles per (model height, waist/inseam), with their share."""
    total = latest.select(F.count_distinct("product_id")).scalar()
    return (latest.groupBy("size_number", "size_model")
            .agg(F.count_distinct("product_id").alias("products"),
                 F.count_distinct("style_id").alias("styles"))
            .withColumn("share", F.col("products") / total))


SIZE_PROFILE_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL})
SELECT size_number, size_model, count(DISTINCT product_id) AS products,
       count(DISTINCT style_id) AS styles,
       count(DISTINCT product_id) / (SELECT count(DISTINCT product_id) FROM latest) AS share
FROM latest GROUP BY ALL
"""


def color_vocabulary(repaired: DataFrame) -> DataFrame:
    """Every colour name with its products, styles and first/last sighting."""
    ts = T.stamp_to_ts("scrapy_datetime")
    return (repaired.where(F.col("color_name").isNotNull())
            .groupBy("color_name")
            .agg(F.count_distinct("product_id").alias("products"),
                 F.count_distinct("style_id").alias("styles"),
                 F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen")))


COLOR_VOCABULARY_SQL = f"""
WITH repaired AS ({REPAIRED_HISTORY_SQL})
SELECT color_name, count(DISTINCT product_id) AS products, count(DISTINCT style_id) AS styles,
       min(try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S')) AS first_seen,
       max(try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S')) AS last_seen
FROM repaired WHERE color_name IS NOT NULL GROUP BY color_name
"""


# ---------------------------------------------------------------- price series

def price_observations(repaired: DataFrame) -> DataFrame:
    """One price per product and observation stamp."""
    ts = T.stamp_to_ts("scrapy_datetime")
    return (repaired.groupBy("product_id", "scrapy_datetime")
            .agg(F.min("product_price").alias("price"),
                 F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("fit")).alias("fits"))
            .select("product_id", "scrapy_datetime", ts.alias("observed_at"),
                    T.run_slot(ts).alias("run_slot"), "price", "rows", "fits"))


PRICE_OBSERVATIONS_SQL = f"""
WITH repaired AS ({REPAIRED_HISTORY_SQL}),
g AS (SELECT product_id, scrapy_datetime, min(product_price) AS price, count(*) AS rows,
             coalesce(list_sort(list(DISTINCT fit) FILTER (WHERE fit IS NOT NULL)), []) AS fits
      FROM repaired GROUP BY ALL)
SELECT product_id, scrapy_datetime,
       try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') AS observed_at,
       date_trunc('day', try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S'))
         + CASE WHEN hour(try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S')) >= 12
                THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END AS run_slot,
       price, rows, fits
FROM g
"""


def price_changes(observations: DataFrame) -> DataFrame:
    """Every change of a product's price between consecutive priced observations."""
    w = Window.partitionBy("product_id").orderBy("observed_at", "scrapy_datetime")
    obs = observations.where(F.col("price").isNotNull())
    lagged = obs.select("product_id", "observed_at", "price",
                        F.lag("observed_at").over(w).alias("prev_at"),
                        F.lag("price").over(w).alias("old_price"))
    return (lagged.where(F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price")))
            .select("product_id", "observed_at", "prev_at", "old_price",
                    F.col("price").alias("new_price"),
                    F.try_divide(F.col("price") - F.col("old_price"), F.col("old_price"))
                    .alias("rel_change")))


PRICE_CHANGES_SQL = f"""
WITH obs AS ({PRICE_OBSERVATIONS_SQL}),
l AS (SELECT product_id, observed_at, price,
             lag(observed_at) OVER w AS prev_at, lag(price) OVER w AS old_price
      FROM obs WHERE price IS NOT NULL
      WINDOW w AS (PARTITION BY product_id ORDER BY observed_at, scrapy_datetime))
SELECT product_id, observed_at, prev_at, old_price, price AS new_price,
       (price - old_price) / old_price AS rel_change
FROM l WHERE old_price IS NOT NULL AND price <> old_price
"""


def _recoveries(min_cut: float):
    """Per product: each markdown start with the time of its recovery, in one pass.

    Changes are walked from the latest back, keeping a stack of the later
    changes that could still end a markdown: nearest on top, and each entry's
    new price above every entry nearer than it (a farther change with a lower
    or equal price can never be the first recovery).  A start's recovery is
    the nearest stack entry whose price reaches the start's full price, found
    by binary search.  Starts at one time are answered before changes at that
    time are pushed, so a recovery is always strictly later.
    """
    import bisect

    import numpy as np
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("observed_at", kind="stable").reset_index(drop=True)
        at = pdf["observed_at"].to_numpy()
        new = pdf["new_price"].to_numpy(dtype="float64", na_value=np.nan)
        full = pdf["old_price"].to_numpy(dtype="float64", na_value=np.nan)
        rel = pdf["rel_change"].to_numpy(dtype="float64", na_value=np.nan)
        is_start = rel <= -min_cut
        ended = np.full(len(pdf), np.datetime64("NaT"), dtype=at.dtype)
        neg_prices, times = [], []
        i = len(pdf) - 1
        while i >= 0:
            lo = i
            while lo > 0 and at[lo - 1] == at[i]:
                lo -= 1
            for k in range(lo, i + 1):
                if is_start[k] and not np.isnan(full[k]):
                    m = bisect.bisect_right(neg_prices, -full[k])
                    if m:
                        ended[k] = times[m - 1]
            for k in range(lo, i + 1):
                if not np.isnan(new[k]):
                    while neg_prices and -neg_prices[-1] <= new[k]:
                        neg_prices.pop()
                        times.pop()
                    neg_prices.append(-new[k])
                    times.append(at[k])
            i = lo - 1
        out = pdf.loc[is_start, ["product_id", "observed_at", "old_price", "new_price"]]
        out.columns = ["product_id", "started_at", "full_price", "sale_price"]
        out["ended_at"] = ended[is_start]
        return out

    return run


def markdown_events(changes: DataFrame, min_cut: float = 0.2) -> DataFrame:
    """Price cuts of at least ``min_cut``, each with the time its price recovered.

    A markdown ends at the product's first later change whose new price is at
    least the price before the cut.  Finding that change is a "next change at
    or above a level" search, which a join of starts with later changes would
    answer by testing every pair in a product.  Instead the changes of each
    product are grouped once (one shuffle on ``product_id``; a product has at
    most one change per run slot, so the group is bounded by the crawl
    calendar, not by the data) and scanned backwards with a stack, which is
    exact and linear apart from a binary search per start.
    """
    ts = changes.schema["observed_at"].dataType.simpleString()
    schema = (f"product_id string, started_at {ts}, full_price double, sale_price double, "
              f"ended_at {ts}")
    cols = changes.select("product_id", "observed_at", "old_price", "new_price", "rel_change")
    ended = cols.groupBy("product_id").applyInPandas(_recoveries(min_cut), schema)
    return ended.select("product_id", "started_at", "full_price", "sale_price",
                        (F.lit(1.0) - F.col("sale_price") / F.col("full_price")).alias("cut"),
                        "ended_at")


MARKDOWN_EVENTS_SQL = f"""
WITH ch AS ({PRICE_CHANGES_SQL}),
s AS (SELECT product_id, observed_at AS started_at, old_price AS full_price,
             new_price AS sale_price FROM ch WHERE rel_change <= -0.2)
SELECT s.product_id, s.started_at, s.full_price, s.sale_price,
       1 - s.sale_price / s.full_price AS cut,
       (SELECT min(c.observed_at) FROM ch c WHERE c.product_id = s.product_id
          AND c.observed_at > s.started_at AND c.new_price >= s.full_price) AS ended_at
FROM s
"""


def top_markdowns(changes: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` deepest price cuts per run slot, rank 1 the deepest.

    Two-phase top-k: every (slot, product-hash bucket) keeps its own top k
    first, so a slot holding most cuts is ranked by many tasks; the final rank
    per slot then sees at most ``k * salt_buckets`` candidates.
    """
    cuts = (changes.where(F.col("rel_change") < 0)
            .withColumn("run_slot", T.run_slot("observed_at"))
            .withColumn("_b", F.pmod(F.xxhash64("product_id"), F.lit(salt_buckets))))
    order = [F.col("rel_change").asc(), F.col("product_id").asc(), F.col("observed_at").asc()]
    local = (cuts.withColumn("_r", F.row_number().over(
        Window.partitionBy("run_slot", "_b").orderBy(*order))).where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("run_slot").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("run_slot", F.col("rank").cast("int"), "product_id", "observed_at",
                         "old_price", "new_price", "rel_change")


TOP_MARKDOWNS_SQL = f"""
WITH ch AS ({PRICE_CHANGES_SQL}),
c AS (SELECT *, date_trunc('day', observed_at)
                + CASE WHEN hour(observed_at) >= 12 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END
                AS run_slot FROM ch WHERE rel_change < 0),
r AS (SELECT *, row_number() OVER (PARTITION BY run_slot
             ORDER BY rel_change, product_id, observed_at) AS rank FROM c)
SELECT run_slot, CAST(rank AS INTEGER) AS rank, product_id, observed_at, old_price,
       new_price, rel_change FROM r WHERE rank <= 10
"""


def _priced_slot_prices(observations: DataFrame, extra=()) -> DataFrame:
    return (observations.where(F.col("price").isNotNull())
            .groupBy("run_slot", *extra, "product_id")
            .agg(F.min("price").alias("price")))


def price_trend_by_fit(observations: DataFrame) -> DataFrame:
    """Per run slot and fit: products seen, mean and median price, share on sale."""
    priced = observations.where(F.col("price").isNotNull())
    peak = priced.groupBy("product_id").agg(F.max("price").alias("_peak"))
    per = (priced.select("run_slot", "product_id", "price", F.explode("fits").alias("fit"))
           .groupBy("run_slot", "fit", "product_id").agg(F.min("price").alias("price")))
    return (per.join(peak, "product_id")
            .groupBy("run_slot", "fit")
            .agg(F.count(F.lit(1)).alias("products"), F.avg("price").alias("mean_price"),
                 F.percentile("price", 0.5).alias("median_price"),
                 F.avg((F.col("price") < F.col("_peak")).cast("double")).alias("sale_share")))


PRICE_TREND_BY_FIT_SQL = f"""
WITH obs AS ({PRICE_OBSERVATIONS_SQL}),
priced AS (SELECT * FROM obs WHERE price IS NOT NULL),
peak AS (SELECT product_id, max(price) AS peak FROM priced GROUP BY product_id),
per AS (SELECT run_slot, fit, product_id, min(price) AS price
        FROM (SELECT run_slot, product_id, price, unnest(fits) AS fit FROM priced) GROUP BY ALL)
SELECT run_slot, fit, count(*) AS products, avg(price) AS mean_price,
       quantile_cont(price, 0.5) AS median_price,
       avg(CASE WHEN price < peak THEN 1.0 ELSE 0.0 END) AS sale_share
FROM per JOIN peak USING (product_id) GROUP BY ALL
"""


def style_price_spread(observations: DataFrame) -> DataFrame:
    """Within each style and run slot, how far the colour variants' prices differ."""
    per = (_priced_slot_prices(observations)
           .withColumn("style_id", F.substring("product_id", 1, 7)))
    return (per.groupBy("run_slot", "style_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.count_distinct("price").alias("distinct_prices"))
            .select("run_slot", "style_id", "variants", "min_price", "max_price",
                    F.try_divide(F.col("max_price") - F.col("min_price"), F.col("max_price"))
                    .alias("spread"), "distinct_prices"))


STYLE_PRICE_SPREAD_SQL = f"""
WITH obs AS ({PRICE_OBSERVATIONS_SQL}),
per AS (SELECT run_slot, product_id, left(product_id, 7) AS style_id, min(price) AS price
        FROM obs WHERE price IS NOT NULL GROUP BY run_slot, product_id)
SELECT run_slot, style_id, count(*) AS variants, min(price) AS min_price, max(price) AS max_price,
       (max(price) - min(price)) / max(price) AS spread, count(DISTINCT price) AS distinct_prices
FROM per GROUP BY ALL
"""


def _slot_presence(observations: DataFrame) -> DataFrame:
    """Distinct (product, slot) pairs with the slot's dense rank in time."""
    slots = observations.select("run_slot").distinct()
    ranked = slots.withColumn("slot_idx", F.dense_rank().over(Window.orderBy("run_slot")))
    seen = observations.select("product_id", "run_slot").distinct()
    return seen.join(ranked, "run_slot"), ranked


def run_arrivals(observations: DataFrame) -> DataFrame:
    """Per slot: products seen, new, gone since the previous slot, and returned."""
    seen, slots = _slot_presence(observations)
    w = Window.partitionBy("product_id").orderBy("slot_idx")
    marked = seen.select("product_id", "run_slot", "slot_idx",
                         F.lag("slot_idx").over(w).alias("_prev"),
                         F.lead("slot_idx").over(w).alias("_next"))
    here = marked.groupBy("slot_idx").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_prev").isNull()).alias("new_products"),
        F.count_if(F.col("_prev") < F.col("slot_idx") - 1).alias("returned_products"))
    gone = (marked.where(F.col("_next").isNull() | (F.col("_next") > F.col("slot_idx") + 1))
            .groupBy((F.col("slot_idx") + 1).alias("slot_idx"))
            .agg(F.count(F.lit(1)).alias("gone_products")))
    return (slots.join(here, "slot_idx", "left").join(gone, "slot_idx", "left")
            .select("run_slot", F.coalesce("products", F.lit(0)).alias("products"),
                    F.coalesce("new_products", F.lit(0)).alias("new_products"),
                    F.coalesce("gone_products", F.lit(0)).alias("gone_products"),
                    F.coalesce("returned_products", F.lit(0)).alias("returned_products")))


RUN_ARRIVALS_SQL = f"""
WITH obs AS ({PRICE_OBSERVATIONS_SQL}),
slots AS (SELECT run_slot, dense_rank() OVER (ORDER BY run_slot) AS i
          FROM (SELECT DISTINCT run_slot FROM obs)),
seen AS (SELECT DISTINCT o.product_id, s.i FROM obs o JOIN slots s USING (run_slot))
SELECT s.run_slot,
  (SELECT count(*) FROM seen a WHERE a.i = s.i) AS products,
  (SELECT count(*) FROM seen a WHERE a.i = s.i AND NOT EXISTS
     (SELECT 1 FROM seen b WHERE b.product_id = a.product_id AND b.i < s.i)) AS new_products,
  (SELECT count(*) FROM seen a WHERE a.i = s.i - 1 AND NOT EXISTS
     (SELECT 1 FROM seen b WHERE b.product_id = a.product_id AND b.i = s.i)) AS gone_products,
  (SELECT count(*) FROM seen a WHERE a.i = s.i
     AND NOT EXISTS (SELECT 1 FROM seen b WHERE b.product_id = a.product_id AND b.i = s.i - 1)
     AND EXISTS (SELECT 1 FROM seen b WHERE b.product_id = a.product_id AND b.i < s.i - 1))
     AS returned_products
FROM slots s
"""


def discontinued_products(observations: DataFrame, k: int = 2) -> DataFrame:
    """Products seen before but absent from the ``k`` most recent run slots."""
    seen, slots = _slot_presence(observations)
    n_slots = slots.select(F.max("slot_idx")).scalar()
    last = (observations.join(slots, "run_slot")
            .groupBy("product_id")
            .agg(F.max("slot_idx").alias("_last_idx"),
                 F.max_by("price", F.when(F.col("price").isNotNull(), F.col("observed_at")))
                 .alias("last_price")))
    return (last.where(F.col("_last_idx") <= n_slots - k)
            .join(slots.withColumnRenamed("slot_idx", "_last_idx"), "_last_idx")
            .select("product_id", F.col("run_slot").alias("last_slot"), "last_price",
                    (n_slots - F.col("_last_idx")).cast("long").alias("missed")))


DISCONTINUED_PRODUCTS_SQL = f"""
WITH obs AS ({PRICE_OBSERVATIONS_SQL}),
slots AS (SELECT run_slot, dense_rank() OVER (ORDER BY run_slot) AS i
          FROM (SELECT DISTINCT run_slot FROM obs)),
n AS (SELECT max(i) AS n FROM slots),
p AS (SELECT o.product_id, max(s.i) AS last_i,
             arg_max(o.price, o.observed_at) FILTER (WHERE o.price IS NOT NULL) AS last_price
      FROM obs o JOIN slots s USING (run_slot) GROUP BY o.product_id)
SELECT p.product_id, s.run_slot AS last_slot, p.last_price, (n.n - p.last_i) AS missed
FROM p JOIN slots s ON s.i = p.last_i, n WHERE p.last_i <= n.n - 2
"""


# ---------------------------------------------------------------- audits of the history

def duplicate_append_report(history: DataFrame) -> DataFrame:
    """Per append stamp: rows, distinct rows, and the repeat factor when uniform."""
    counted = history.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (counted.groupBy("scrapy_datetime")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("_n").alias("_lo"), F.max("_n").alias("_hi"))
            .select("scrapy_datetime", "rows", "distinct_rows",
                    F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("copies"),
                    (F.col("rows") > F.col("distinct_rows")).alias("repeated")))


DUPLICATE_APPEND_REPORT_SQL = """
SELECT scrapy_datetime, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN min(n) = max(n) THEN min(n) END AS copies,
       sum(n) > count(*) AS repeated
FROM (SELECT scrapy_datetime, count(*) AS n FROM product_history
      GROUP BY product_id, style_id, color_id, product_name, color_name, fit, product_price,
               size_number, size_model, cotton, polyester, spandex, elasterell, scrapy_datetime)
GROUP BY scrapy_datetime
"""


def id_consistency_audit(history: DataFrame) -> DataFrame:
    """Distinct (id, style, colour) triples whose article number or split is malformed."""
    triples = history.groupBy("product_id", "style_id", "color_id").agg(
        F.count(F.lit(1)).alias("rows"))
    known = (history.select(F.col("product_id").alias("_known")).distinct())
    pid = F.col("product_id")
    nine = pid.rlike(r"^[0-9]{9}\z")
    with_zero = (triples.join(known, nine & (F.concat(F.lit("0"), pid) == F.col("_known")), "left")
                 .withColumn("_lost", F.col("_known").isNotNull()).drop("_known"))
    problems = F.array_compact(F.array(
        F.when(F.col("_lost"), F.lit("lost_zero")),
        F.when(~T.is_article_number(pid), F.lit("not_10_digits")),
        F.when(~F.concat("style_id", "color_id").eqNullSafe(pid), F.lit("split_mismatch")),
    ))
    return (with_zero.withColumn("problems", problems)
            .where(F.size("problems") > 0)
            .select("product_id", "style_id", "color_id", "problems", "rows"))


ID_CONSISTENCY_AUDIT_SQL = """
WITH t AS (SELECT product_id, style_id, color_id, count(*) AS rows FROM product_history
           GROUP BY ALL),
k AS (SELECT DISTINCT product_id AS known FROM product_history),
f AS (SELECT t.*, list_filter([
        CASE WHEN regexp_full_match(product_id, '[0-9]{9}')
              AND ('0' || product_id) IN (SELECT known FROM k) THEN 'lost_zero' END,
        CASE WHEN NOT coalesce(regexp_full_match(product_id, '[0-9]{10}'), false)
             THEN 'not_10_digits' END,
        CASE WHEN (style_id || color_id) IS DISTINCT FROM product_id THEN 'split_mismatch' END
      ], lambda x: x IS NOT NULL) AS problems FROM t)
SELECT product_id, style_id, color_id, problems, rows FROM f WHERE len(problems) > 0
"""


def multi_fit_products(repaired: DataFrame) -> DataFrame:
    """Observations of one product holding more than one distinct row."""
    attrs = [c for c in SNAPSHOT_COLUMNS if c not in ("product_id", "scrapy_datetime")]
    aggs = [F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("fit")).alias("fits")]
    for c in attrs:
        # Values differ (nulls equal) when two non-null values differ, or nulls
        # and values mix.
        differs = ((F.min(c) != F.max(c))
                   | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"_d_{c}"))
    grouped = repaired.groupBy("product_id", "scrapy_datetime").agg(*aggs)
    differing = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in sorted(attrs)]))
    return (grouped.where(F.col("variants") > 1)
            .select("product_id", "scrapy_datetime", "fits", "variants",
                    differing.alias("differing")))


_MULTI_FIT_ATTRS = sorted(c for c in SNAPSHOT_COLUMNS if c not in ("product_id", "scrapy_datetime"))
MULTI_FIT_PRODUCTS_SQL = f"""
WITH r AS ({REPAIRED_HISTORY_SQL}),
g AS (SELECT product_id, scrapy_datetime,
             list_sort(list_distinct(list(fit))) AS fits, count(*) AS variants,
             [{", ".join(f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END" for c in _MULTI_FIT_ATTRS)}] AS d
      FROM r GROUP BY product_id, scrapy_datetime HAVING count(*) > 1)
SELECT product_id, scrapy_datetime, fits, variants,
       list_filter(d, lambda c: c IS NOT NULL) AS differing
FROM g
"""


def share_sum_audit(repaired: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Distinct material profiles of a product whose shares add up to more than one."""
    total = sum((F.col(m) for m in MATERIALS[1:]), F.col(MATERIALS[0]))
    return (repaired.withColumn("total", total)
            .where(F.col("total") > 1 + tolerance)
            .groupBy("product_id", *MATERIALS)
            .agg(F.first("total").alias("total"),
                 F.count_distinct("scrapy_datetime").alias("stamps")))


SHARE_SUM_AUDIT_SQL = f"""
WITH repaired AS ({REPAIRED_HISTORY_SQL})
SELECT product_id, cotton, polyester, spandex, elasterell,
       any_value(cotton + polyester + spandex + elasterell) AS total,
       count(DISTINCT scrapy_datetime) AS stamps
FROM repaired WHERE cotton + polyester + spandex + elasterell > 1 + 1e-9
GROUP BY ALL
"""


def approx_distinct_products(repaired: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct products and styles per run slot.

    Each slot keeps a fixed-size sketch (about 2**15 registers at this
    precision) that merges map-side, so the cost does not grow with the
    number of distinct ids.
    """
    slot = T.run_slot(T.stamp_to_ts("scrapy_datetime"))
    return (repaired.groupBy(slot.alias("run_slot"))
            .agg(F.approx_count_distinct("product_id", rsd).alias("products"),
                 F.approx_count_distinct("style_id", rsd).alias("styles")))


def material_price_premium(latest: DataFrame) -> DataFrame:
    """Per material: current prices of products using it against those that do not.

    Each product counts once, with its maximum share per material and its
    minimum price; products without a price are left out.  premium is the
    difference of the two mean prices.
    """
    shares = product_material_shares(latest)
    prices = _product_prices(latest, [])
    long = (shares.join(prices, "product_id")
            .unpivot(["product_id", "price"], MATERIALS, "material", "share"))
    used = F.col("share") > 0
    with_price = F.when(used, F.col("price"))
    without_price = F.when(~used, F.col("price"))
    out = long.groupBy("material").agg(
        F.count_if(used).alias("products_using"),
        F.avg(with_price).alias("mean_price_using"),
        F.percentile(with_price, 0.5).alias("median_price_using"),
        F.count_if(~used).alias("products_other"),
        F.avg(without_price).alias("mean_price_other"),
        F.percentile(without_price, 0.5).alias("median_price_other"))
    return out.withColumn("premium", F.col("mean_price_using") - F.col("mean_price_other"))


MATERIAL_PRICE_PREMIUM_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL}),
shares AS (SELECT product_id, max(cotton) AS cotton, max(polyester) AS polyester,
                  max(spandex) AS spandex, max(elasterell) AS elasterell
           FROM latest GROUP BY product_id),
prices AS (SELECT product_id, min(product_price) AS price FROM latest
           WHERE product_price IS NOT NULL GROUP BY product_id),
long AS (UNPIVOT (SELECT * FROM shares JOIN prices USING (product_id))
         ON cotton, polyester, spandex, elasterell INTO NAME material VALUE share)
SELECT material,
       count(*) FILTER (WHERE share > 0) AS products_using,
       avg(price) FILTER (WHERE share > 0) AS mean_price_using,
       quantile_cont(price, 0.5) FILTER (WHERE share > 0) AS median_price_using,
       count(*) FILTER (WHERE NOT share > 0) AS products_other,
       avg(price) FILTER (WHERE NOT share > 0) AS mean_price_other,
       quantile_cont(price, 0.5) FILTER (WHERE NOT share > 0) AS median_price_other,
       avg(price) FILTER (WHERE share > 0) - avg(price) FILTER (WHERE NOT share > 0) AS premium
FROM long GROUP BY material
"""
