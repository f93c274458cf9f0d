"""Cleaning raw attribute rows into snapshot rows, and validating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.schemas import MATERIALS, SNAPSHOT_COLUMNS


def _cleaned_columns(keys):
    return list(keys) + SNAPSHOT_COLUMNS


def clean_products(details: DataFrame, keys=("run_ts",)) -> DataFrame:
    """Snapshot rows of raw attribute rows, per run.

    Rows without ``product_id`` are dropped.  Names, colours and fits are put
    in lower snake case, the price text becomes a double (null if it is not a
    number), the size text gives the model height and waist/inseam, and each
    material's share is read from its fixed composition slots.  Per
    ``keys + product_id`` every material takes the maximum of its row values
    (0 when there is none) and the result holds distinct rows.

    Plan: a first ``distinct`` over the cleaned per-row values collapses the
    seed fan-out (the same variant line reached from every colour of its
    style) with a map-side partial aggregation, so the per-product window that
    follows only sees a handful of rows per product even for a bestseller.
    The final ``distinct`` reuses the window's partitioning and adds no shuffle.
    """
    keys = list(keys)
    rows = details.where(F.col("product_id").isNotNull())
    per_row = rows.select(
        *keys,
        "product_id", "style_id", "color_id",
        T.normalize_name("product_name").alias("product_name"),
        T.normalize_color("color_name").alias("color_name"),
        T.normalize_fit("fit").alias("fit"),
        T.price_cast("product_price").alias("product_price"),
        T.size_number("size").alias("size_number"),
        T.size_model("size").alias("size_model"),
        *[T.material_share("composition", m).alias(m) for m in MATERIALS],
        "scrapy_datetime",
    ).distinct()
    per_product = Window.partitionBy(*keys, "product_id")
    out = per_row.select(
        *keys,
        *[F.coalesce(F.max(m).over(per_product), F.lit(0.0)).alias(m) if m in MATERIALS else F.col(m)
          for m in SNAPSHOT_COLUMNS],
    )
    return out.distinct().select(_cleaned_columns(keys))


def _slot_sql(word, positions):
    parts = ", ".join(f"CASE WHEN contains(s[{p + 1}], '{word}') THEN s[{p + 1}] END"
                      for p in positions)
    return f"TRY_CAST(regexp_extract(coalesce({parts}), '[0-9]+') AS DOUBLE) / 100.0"


CLEAN_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT run_ts, product_id, style_id, color_id,
         lower(translate(trim(product_name, chr(10) || chr(9) || ' '), ' ', '_')) AS product_name,
         lower(translate(color_name, ' /', '__')) AS color_name,
         lower(translate(fit, ' ', '_')) AS fit,
         TRY_CAST(product_price AS DOUBLE) AS product_price,
         nullif(regexp_extract(size, '([0-9]{{3}})cm', 1), '') AS size_number,
         nullif(regexp_extract(size, '[0-9]+/[0-9]+'), '') AS size_model,
         string_split(composition, ',') AS s, scrapy_datetime
  FROM scrape_details WHERE product_id IS NOT NULL),
m AS (
  SELECT *, {_slot_sql('Cotton', [0, 1])} AS c, {_slot_sql('Polyester', [0, 1])} AS p,
         {_slot_sql('Spandex', [1, 2, 3])} AS sp, {_slot_sql('Elasterell-P', [1])} AS e FROM r)
SELECT DISTINCT run_ts, product_id, style_id, color_id, product_name, color_name, fit,
       product_price, size_number, size_model,
       coalesce(max(c) OVER w, 0.0) AS cotton, coalesce(max(p) OVER w, 0.0) AS polyester,
       coalesce(max(sp) OVER w, 0.0) AS spandex, coalesce(max(e) OVER w, 0.0) AS elasterell,
       scrapy_datetime
FROM m WINDOW w AS (PARTITION BY run_ts, product_id)
"""


def clean_rejects(details: DataFrame, keys=("run_ts",)) -> DataFrame:
    """Raw rows set aside by cleaning: no product id, or a price that is no number."""
    reason = (F.when(F.col("product_id").isNull(), F.lit("null_product_id"))
              .when(F.col("product_price").isNotNull() & T.price_cast("product_price").isNull(),
                    F.lit("bad_price")))
    return details.withColumn("reason", reason).where(F.col("reason").isNotNull())


# Validation codes, listed in their sorted order.
VALIDATION_CODES = ["bad_article", "bad_price", "bad_stamp", "late", "no_color",
                    "null_product_id", "split_mismatch"]
# Codes that flag a row without making it invalid.
SOFT_CODES = ["late", "no_color"]
LATE_HOURS = 12


def validate_details(details: DataFrame) -> DataFrame:
    """Every raw attribute row with its sorted reason codes and a validity flag."""
    pid = F.col("product_id")
    stamp = T.stamp_to_ts("scrapy_datetime")
    checks = {
        "bad_article": pid.isNotNull() & ~T.is_article_number(pid),
        "bad_price": T.price_cast("product_price").isNull(),
        "bad_stamp": stamp.isNull(),
        "late": F.coalesce(F.col("loaded_at") > stamp + F.expr(f"INTERVAL {LATE_HOURS} HOURS"),
                           F.lit(False)),
        "no_color": F.col("color_name").isNull(),
        "null_product_id": pid.isNull(),
        "split_mismatch": pid.isNotNull()
        & ~F.coalesce(F.concat(F.col("style_id"), F.col("color_id")) == pid, F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[c], F.lit(c)) for c in VALIDATION_CODES]))
    out = details.withColumn("reasons", reasons)
    hard = F.array_except(F.col("reasons"), F.array(*[F.lit(c) for c in SOFT_CODES]))
    return out.withColumn("valid", F.size(hard) == 0)


_STAMP_OK_SQL = ("(regexp_full_match(scrapy_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                 "AND try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
DETAILS_VALIDATION_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN product_id IS NOT NULL AND NOT regexp_full_match(product_id, '[0-9]{{10}}')
         THEN 'bad_article' END,
    CASE WHEN TRY_CAST(product_price AS DOUBLE) IS NULL THEN 'bad_price' END,
    CASE WHEN NOT coalesce({_STAMP_OK_SQL}, false) THEN 'bad_stamp' END,
    CASE WHEN coalesce({_STAMP_OK_SQL}
                       AND loaded_at > try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S')
                                       + INTERVAL {LATE_HOURS} HOUR, false) THEN 'late' END,
    CASE WHEN color_name IS NULL THEN 'no_color' END,
    CASE WHEN product_id IS NULL THEN 'null_product_id' END,
    CASE WHEN product_id IS NOT NULL AND NOT coalesce(style_id || color_id = product_id, false)
         THEN 'split_mismatch' END], lambda c: c IS NOT NULL) AS reasons
  FROM scrape_details)
SELECT *, len(list_filter(reasons, lambda c: c NOT IN ('late', 'no_color'))) = 0 AS valid FROM r
"""


def dedup_details(details: DataFrame) -> DataFrame:
    """One row per variant line of the raw feed, with the seeds that reached it.

    Groups on every column but ``seed_id`` and ``loaded_at`` (nulls equal).  The
    seed set per group is bounded by the colours of one style in one run.
    """
    group_cols = ["run_ts"] + [c for c in details.columns
                               if c not in ("run_ts", "seed_id", "loaded_at")]
    return details.groupBy(*group_cols).agg(
        F.array_sort(F.collect_set("seed_id")).alias("seeds"),
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


DETAIL_DEDUP_SQL = """
SELECT run_ts, product_id, composition, fit, product_safety, size, more_sustainable_materials,
       product_name, product_price, color_name, style_id, color_id, scrapy_datetime,
       list_sort(list_distinct(list(seed_id))) AS seeds, count(*) AS copies,
       min(loaded_at) AS first_loaded_at
FROM scrape_details
GROUP BY run_ts, product_id, composition, fit, product_safety, size, more_sustainable_materials,
         product_name, product_price, color_name, style_id, color_id, scrapy_datetime
"""

def late_corrections(details: DataFrame, hours: int = 12) -> DataFrame:
    """Snapshot rows that change once rows landing over ``hours`` after their run are in.

    ``removed`` rows were published from the rows in time but are no longer true, ``added``
    ones are new or take their place.  Both snapshots are sets of rows, so one grouping of
    their union tells which rows only one of them has.
    """
    in_time = F.col("loaded_at") <= F.col("run_ts") + F.expr(f"INTERVAL {hours} HOURS")
    published = clean_products(details.where(in_time)).withColumn("final", F.lit(0))
    both = published.unionByName(clean_products(details).withColumn("final", F.lit(1)))
    rows = [c for c in both.columns if c != "final"]
    return (both.groupBy(*rows).agg(F.min("final").alias("first"), F.max("final").alias("last")).where(F.col("first") == F.col("last"))
            .select(F.when(F.col("last") == 1, "added").otherwise("removed").alias("change"), *rows))


LATE_CORRECTIONS_SQL = f"""
WITH final AS ({CLEAN_PRODUCTS_SQL}),
published AS ({CLEAN_PRODUCTS_SQL.replace("FROM scrape_details", "FROM (SELECT * FROM scrape_details WHERE loaded_at <= run_ts + INTERVAL 12 HOUR)")})
SELECT 'removed' AS change, * FROM (FROM published EXCEPT FROM final)
UNION ALL SELECT 'added', * FROM (FROM final EXCEPT FROM published)
"""
