"""Profiles and audits of the scraped attribute feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import text as T

LATE_HOURS = 12


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share of every column, in one pass over the table."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot("_rows", cols, "column_name", "nulls")
    return long.select("column_name", "nulls", F.col("_rows").alias("rows"),
                       F.try_divide(F.col("nulls"), F.col("_rows")).alias("share"))


NULL_PROFILE_SQL = """
WITH u AS (UNPIVOT (SELECT count(*) AS rows,
    count(*) FILTER (WHERE run_ts IS NULL) AS run_ts,
    count(*) FILTER (WHERE seed_id IS NULL) AS seed_id,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE composition IS NULL) AS composition,
    count(*) FILTER (WHERE fit IS NULL) AS fit,
    count(*) FILTER (WHERE product_safety IS NULL) AS product_safety,
    count(*) FILTER (WHERE size IS NULL) AS size,
    count(*) FILTER (WHERE more_sustainable_materials IS NULL) AS more_sustainable_materials,
    count(*) FILTER (WHERE product_name IS NULL) AS product_name,
    count(*) FILTER (WHERE product_price IS NULL) AS product_price,
    count(*) FILTER (WHERE color_name IS NULL) AS color_name,
    count(*) FILTER (WHERE style_id IS NULL) AS style_id,
    count(*) FILTER (WHERE color_id IS NULL) AS color_id,
    count(*) FILTER (WHERE scrapy_datetime IS NULL) AS scrapy_datetime,
    count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
  FROM scrape_details)
  ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE nulls)
SELECT column_name, nulls, rows, nulls / rows AS share FROM u
"""


def delay_hours(later, earlier):
    """Fractional hours from ``earlier`` to ``later``."""
    return F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})") / F.lit(3.6e9)


def late_rows_report(details: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Per run: rows with a delay, late rows, their share and the largest delay."""
    d = details.select("run_ts", "loaded_at",
                       T.stamp_to_ts("scrapy_datetime").alias("_stamp"))
    d = d.where(F.col("_stamp").isNotNull() & F.col("loaded_at").isNotNull())
    d = d.withColumn("_delay", delay_hours("loaded_at", "_stamp"))
    return (d.groupBy("run_ts")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_delay") > late_hours).alias("late_rows"),
                 F.max("_delay").alias("max_delay_hours"))
            .select("run_ts", "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_hours"))


LATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT run_ts, epoch_us(loaded_at - try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S'))
                  / 3.6e9 AS delay
           FROM scrape_details
           WHERE try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
             AND loaded_at IS NOT NULL)
SELECT run_ts, count(*) AS rows, count(*) FILTER (WHERE delay > 12) AS late_rows,
       (count(*) FILTER (WHERE delay > 12)) / count(*) AS late_share, max(delay) AS max_delay_hours
FROM d GROUP BY run_ts
"""

# Material words the fixed-slot rule looks for, in sorted order.
SLOT_WORDS = {"Cotton": "cotton", "Elasterell-P": "elasterell",
              "Polyester": "polyester", "Spandex": "spandex"}


def composition_slot_audit(details: DataFrame) -> DataFrame:
    """Composition texts whose materials the fixed-slot rule misses or misreads."""
    texts = (details.where(F.col("composition").isNotNull())
             .groupBy("composition").agg(F.count(F.lit(1)).alias("rows")))
    slots = T.composition_slots("composition")
    named, picked, fraction = [], [], []
    for word, material in SLOT_WORDS.items():
        _, positions = T.MATERIAL_SLOTS[material]
        slot = T.pick_slot(slots, word, positions)
        named.append(F.when(F.col("composition").contains(word), F.lit(word)))
        picked.append(F.when(slot.isNotNull(), F.lit(word)))
        fraction.append(F.coalesce(slot.rlike(r"[0-9]+\.[0-9]+%"), F.lit(False)))
    out = texts.select(
        "composition",
        F.array_compact(F.array(*named)).alias("named"),
        F.array_compact(F.array(*picked)).alias("picked"),
        F.greatest(*fraction).alias("fraction_loss"),
        "rows",
    ).withColumn("missed", F.array_sort(F.array_except("named", "picked")))
    return (out.where((F.size("missed") > 0) | F.col("fraction_loss"))
            .select("composition", "named", "picked", "missed", "fraction_loss", "rows"))


def _slot_text_sql(word: str, positions) -> str:
    parts = ", ".join(f"CASE WHEN contains(sl[{p + 1}], '{word}') THEN sl[{p + 1}] END"
                      for p in positions)
    return f"coalesce({parts})"


_AUDIT_WORDS = list(SLOT_WORDS)
COMPOSITION_SLOT_AUDIT_SQL = f"""
WITH t AS (SELECT composition, count(*) AS rows, string_split(composition, ',') AS sl
           FROM scrape_details WHERE composition IS NOT NULL GROUP BY composition),
p AS (SELECT composition, rows,
             list_filter({_AUDIT_WORDS!r}, lambda w: contains(composition, w)) AS named,
             [{", ".join(_slot_text_sql(w, T.MATERIAL_SLOTS[m][1]) for w, m in SLOT_WORDS.items())}]
               AS slots
      FROM t),
q AS (SELECT composition, rows, named,
             list_filter(list_transform(list_zip({_AUDIT_WORDS!r}, slots),
                                        lambda z: CASE WHEN z[2] IS NOT NULL THEN z[1] END),
                         lambda w: w IS NOT NULL) AS picked,
             list_bool_or(list_transform(slots, lambda v: coalesce(regexp_matches(v, '[0-9]+[.][0-9]+%'),
                                                                    false))) AS fraction_loss
      FROM p)
SELECT composition, named, picked,
       list_sort(list_filter(named, lambda w: NOT list_contains(picked, w))) AS missed,
       fraction_loss, rows
FROM q
WHERE len(list_filter(named, lambda w: NOT list_contains(picked, w))) > 0 OR fraction_loss
"""


def heavy_styles(details: DataFrame, phi: float = 0.05) -> DataFrame:
    """Styles holding at least ``phi`` of the feed's rows, with their share.

    Counting per style is a map-side combined aggregation (one partial count
    per style and task), so even a style with a third of all rows costs one
    small shuffle; the shares are exact.
    """
    total = details.select(F.count(F.lit(1))).scalar()
    return (details.where(F.col("style_id").isNotNull())
            .groupBy("style_id").agg(F.count(F.lit(1)).alias("_n"))
            .select("style_id", (F.col("_n") / total).alias("share"))
            .where(F.col("share") >= phi))


HEAVY_STYLES_SQL = """
SELECT style_id, count(*) / (SELECT count(*) FROM scrape_details) AS share
FROM scrape_details WHERE style_id IS NOT NULL GROUP BY style_id
HAVING count(*) / (SELECT count(*) FROM scrape_details) >= 0.05
"""
