"""Product dimension tables kept by merging history batches.

Both tables are derived from a compact state keyed by product and stamp, so
that a merge is an associative, idempotent union followed by ``min``: batches
may come in any order and may be re-applied without changing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from shoptrail.functions import text as T
from shoptrail.operators.history import REPAIRED_HISTORY_SQL

# ---------------------------------------------------------------- current product table

# Latest attributes are the smallest tuple of these, nulls first, at the last stamp.
DIM_TUPLE = ["fit", "product_name", "color_name", "product_price", "style_id", "color_id"]

DIM_STATE_SCHEMA = StructType([
    StructField("product_id", StringType()),
    StructField("scrapy_datetime", StringType()),
    StructField("fit", StringType()),
    StructField("product_name", StringType()),
    StructField("color_name", StringType()),
    StructField("product_price", DoubleType()),
    StructField("style_id", StringType()),
    StructField("color_id", StringType()),
])

DIM_COLUMNS = ["product_id", "style_id", "color_id", "fit", "product_name", "color_name",
               "product_price", "first_seen", "last_seen", "stamps"]


def _tuple_min(df: DataFrame, keys) -> DataFrame:
    return (df.groupBy(*keys).agg(F.min(F.struct(*DIM_TUPLE)).alias("_t"))
            .select(*keys, *[F.col(f"_t.{c}").alias(c) for c in DIM_TUPLE]))


def dim_state(rows: DataFrame) -> DataFrame:
    """Smallest attribute tuple per (product, stamp) of repaired history rows."""
    return _tuple_min(rows, ["product_id", "scrapy_datetime"])


def merge_dim_state(state: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """State after applying a batch of history rows (idempotent, order-free)."""
    return _tuple_min(state.unionByName(dim_state(batch_rows)), ["product_id", "scrapy_datetime"])


def dim_from_state(state: DataFrame) -> DataFrame:
    """One row per product: latest attributes, first/last sighting and stamp count."""
    ts = T.stamp_to_ts("scrapy_datetime")
    g = state.groupBy("product_id").agg(
        F.max_by(F.struct(*DIM_TUPLE), "scrapy_datetime").alias("_t"),
        F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
        F.count(F.lit(1)).alias("stamps"))
    return g.select("product_id", *[F.col(f"_t.{c}").alias(c) for c in DIM_TUPLE],
                    "first_seen", "last_seen", "stamps").select(*DIM_COLUMNS)


DIM_SCHEMA = StructType([
    StructField("product_id", StringType()), StructField("style_id", StringType()),
    StructField("color_id", StringType()), StructField("fit", StringType()),
    StructField("product_name", StringType()), StructField("color_name", StringType()),
    StructField("product_price", DoubleType()), StructField("first_seen", TimestampNTZType()),
    StructField("last_seen", TimestampNTZType()), StructField("stamps", LongType()),
])


PRODUCT_DIM_SQL = f"""
WITH r AS ({REPAIRED_HISTORY_SQL}),
s AS (SELECT *, try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') AS ts FROM r),
ranked AS (SELECT *, row_number() OVER (
             PARTITION BY product_id
             ORDER BY scrapy_datetime DESC, fit NULLS FIRST, product_name NULLS FIRST,
                      color_name NULLS FIRST, product_price NULLS FIRST, style_id NULLS FIRST,
                      color_id NULLS FIRST) AS rk FROM s),
agg AS (SELECT product_id, min(ts) AS first_seen, max(ts) AS last_seen,
               count(DISTINCT scrapy_datetime) AS stamps FROM s GROUP BY product_id)
SELECT product_id, style_id, color_id, fit, product_name, color_name, product_price,
       first_seen, last_seen, stamps
FROM ranked JOIN agg USING (product_id) WHERE rk = 1
"""


def upsert_dim(dim: DataFrame, state: DataFrame, touched: DataFrame) -> DataFrame:
    """The product table with the products in ``touched`` recomputed from ``state``."""
    keys = touched.select("product_id").distinct()
    fresh = dim_from_state(state.join(keys, "product_id", "left_semi"))
    kept = dim.join(keys, "product_id", "left_anti")
    return kept.unionByName(fresh)


# ---------------------------------------------------------------- slowly changing dimension

SCD_ATTRS = ["product_name", "color_name", "size_number", "size_model",
             "cotton", "polyester", "spandex", "elasterell"]

SCD_STATE_SCHEMA = StructType([
    StructField("product_id", StringType()), StructField("fit", StringType()),
    StructField("scrapy_datetime", StringType()),
    StructField("product_name", StringType()), StructField("color_name", StringType()),
    StructField("size_number", StringType()), StructField("size_model", StringType()),
    StructField("cotton", DoubleType()), StructField("polyester", DoubleType()),
    StructField("spandex", DoubleType()), StructField("elasterell", DoubleType()),
])

SCD_SCHEMA = StructType([
    StructField("product_id", StringType()), StructField("fit", StringType()),
    StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType()),
    StructField("is_current", BooleanType()),
] + SCD_STATE_SCHEMA.fields[3:])


def scd_state(rows: DataFrame) -> DataFrame:
    """Smallest attribute tuple per (product, fit, stamp)."""
    keys = ["product_id", "fit", "scrapy_datetime"]
    return (rows.groupBy(*keys).agg(F.min(F.struct(*SCD_ATTRS)).alias("_t"))
            .select(*keys, *[F.col(f"_t.{c}").alias(c) for c in SCD_ATTRS]))


def merge_scd_state(state: DataFrame, batch_rows: DataFrame) -> DataFrame:
    keys = ["product_id", "fit", "scrapy_datetime"]
    both = state.unionByName(scd_state(batch_rows))
    return (both.groupBy(*keys).agg(F.min(F.struct(*SCD_ATTRS)).alias("_t"))
            .select(*keys, *[F.col(f"_t.{c}").alias(c) for c in SCD_ATTRS]))


def scd_versions(state: DataFrame) -> DataFrame:
    """Versions: one per unbroken stretch of identical attributes per (product, fit)."""
    w = Window.partitionBy("product_id", "fit").orderBy("scrapy_datetime")
    t = F.struct(*SCD_ATTRS)
    marked = state.select("product_id", "fit", "scrapy_datetime", *SCD_ATTRS,
                          F.lag(t).over(w).alias("_prev"))
    starts = marked.where(F.col("_prev").isNull() | ~F.struct(*SCD_ATTRS).eqNullSafe(F.col("_prev")))
    starts = starts.withColumn("valid_from", T.stamp_to_ts("scrapy_datetime"))
    w2 = Window.partitionBy("product_id", "fit").orderBy("scrapy_datetime")
    out = starts.withColumn("valid_to", F.lead("valid_from").over(w2))
    return out.select("product_id", "fit", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), *SCD_ATTRS)


_SCD_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in SCD_ATTRS)
_SCD_STRUCT_SQL = "struct_pack(" + ", ".join(f"{c} := {c}" for c in SCD_ATTRS) + ")"
PRODUCT_SCD2_SQL = f"""
WITH r AS ({REPAIRED_HISTORY_SQL}),
st AS (SELECT * FROM (
         SELECT product_id, fit, scrapy_datetime, {", ".join(SCD_ATTRS)},
                row_number() OVER (PARTITION BY product_id, fit, scrapy_datetime
                                   ORDER BY {_SCD_ORDER_SQL}) AS rk
         FROM r) WHERE rk = 1),
m AS (SELECT *, {_SCD_STRUCT_SQL} AS t,
             lag({_SCD_STRUCT_SQL}) OVER (PARTITION BY product_id, fit ORDER BY scrapy_datetime) AS prev,
             row_number() OVER (PARTITION BY product_id, fit ORDER BY scrapy_datetime) AS n
      FROM st),
v AS (SELECT *, try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') AS valid_from
      FROM m WHERE n = 1 OR t IS DISTINCT FROM prev),
w AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id, fit ORDER BY scrapy_datetime)
                AS valid_to FROM v)
SELECT product_id, fit, valid_from, valid_to, valid_to IS NULL AS is_current,
       {", ".join(SCD_ATTRS)}
FROM w
"""


def merge_scd(dim: DataFrame, state: DataFrame, touched: DataFrame) -> DataFrame:
    """Dimension with the touched (product, fit) keys re-versioned from the merged state.

    Versions of untouched keys stay as they are; for touched keys the open
    version is closed where the attributes changed and new versions follow.
    """
    keys = touched.select(F.col("product_id").alias("_id"), F.col("fit").alias("_fit")).distinct()
    same = F.col("product_id").eqNullSafe(F.col("_id")) & F.col("fit").eqNullSafe(F.col("_fit"))
    fresh = scd_versions(state.join(keys, same, "left_semi"))
    kept = dim.join(keys, same, "left_anti")
    return kept.unionByName(fresh)
