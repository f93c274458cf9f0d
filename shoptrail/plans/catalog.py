"""Jobs that write the product history: crawl runs, legacy loads, re-processing.

Tables are written below a fresh folder in the shared work root, so a job
never touches data it did not create in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.operators import audit as A
from shoptrail.operators import clean as C
from shoptrail.operators import collect as CL
from shoptrail.operators import history as H
from shoptrail.operators import levels as L
from shoptrail.operators import pages as P
from shoptrail.schemas import SNAPSHOT_COLUMNS
from shoptrail.session import cut_lineage, new_work_dir
from shoptrail.sources import history_table as HT
from shoptrail.sources import tables

def restrict_runs(df: DataFrame, run_keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose run_ts is among ``run_keys``.

    The first and last run time reach the Parquet scan as a filter; a semi-join
    then picks the runs between them.
    """
    keys = run_keys.select("run_ts").distinct()
    first, last = keys.agg(F.min("run_ts"), F.max("run_ts")).first()
    return df.where(F.col("run_ts").between(first, last)).join(keys, "run_ts", "left_semi")


def snapshot_with_run_id(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(T.run_id("run_ts").alias("run_id"), *SNAPSHOT_COLUMNS)


def crawl_snapshot(runs: DataFrame, archive: DataFrame):
    """Snapshot rows, rejects and parsed pages of the given runs' archived pages."""
    pages = P.page_dedup(restrict_runs(archive, runs))
    parsed = cut_lineage(P.parse_pages(pages))
    listing, swatches = CL.followed_listing(runs, parsed)
    details = CL.collect_details(listing, parsed, swatches)
    snapshot = snapshot_with_run_id(C.clean_products(details))
    rejects = CL.reject_report(runs, parsed, listing, swatches)
    return snapshot, rejects, parsed, listing


def run_catalog(spark: SparkSession, runs: DataFrame, archive: DataFrame, history_path: str,
                rejects_path: str, run_ts=None) -> DataFrame:
    """Process crawl runs from archived pages and append them to the history.

    ``run_ts``: an optional list of run times; by default every run of ``runs``.
    Returns exactly the rows appended (materialised once, then written).
    """
    if run_ts is not None:
        runs = runs.where(F.col("run_ts").isin(list(run_ts)))
    snapshot, rejects, _, _ = crawl_snapshot(runs, archive)
    snapshot = cut_lineage(snapshot)
    HT.append_history(snapshot, history_path)
    rejects.write.mode("append").parquet(rejects_path)
    return snapshot


def catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "catalog_run")
    return run_catalog(spark, tables.crawl_runs(spark, data_dir),
                       tables.page_archive(spark, data_dir),
                       f"{work}/history", f"{work}/rejects")


def snapshot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of every archived run with the listing categories that led to each product."""
    runs = tables.crawl_runs(spark, data_dir)
    snapshot, _, parsed, listing = crawl_snapshot(runs, tables.page_archive(spark, data_dir))
    found = CL.product_categories(listing, CL.collect_details(listing, parsed))
    found = found.select(T.run_id("run_ts").alias("run_id"), "product_id", "categories", "category_urls")
    none = F.array().cast("array<string>")
    return snapshot.join(found, ["run_id", "product_id"], "left").select(
        *snapshot.columns, *[F.coalesce(c, none).alias(c) for c in ("categories", "category_urls")])


def legacy_rows(history: DataFrame) -> DataFrame:
    """Legacy export rows with run_id from their stamp, nothing else changed."""
    return history.select(T.stamp_to_run_id("scrapy_datetime").alias("run_id"), *SNAPSHOT_COLUMNS)


HISTORY_LOAD_SQL = """
SELECT CASE WHEN regexp_full_match(scrapy_datetime,
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(regexp_replace(scrapy_datetime, '[^0-9]', '', 'g') AS BIGINT) END AS run_id,
       product_id, style_id, color_id, product_name, color_name, fit, product_price, size_number,
       size_model, cotton, polyester, spandex, elasterell, scrapy_datetime
FROM product_history
"""


def load_history(spark: SparkSession, history: DataFrame, history_path: str) -> DataFrame:
    HT.append_history(legacy_rows(history), history_path)
    return HT.read_history(spark, history_path)


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "history_load")
    return load_history(spark, tables.product_history(spark, data_dir), f"{work}/history")


def details_snapshot(details: DataFrame) -> DataFrame:
    """Snapshot rows of the attribute feed, keyed by run_id."""
    return snapshot_with_run_id(C.clean_products(details))


def replace_feed_runs(spark: SparkSession, details: DataFrame, history_path: str) -> DataFrame:
    """Re-clean every run of ``details`` and replace exactly its history partitions."""
    HT.replace_runs(details_snapshot(details), history_path, details.select(T.run_id("run_ts").alias("run_id")))
    return HT.read_history(spark, history_path)


RUN_PARTITION_REPLACE_SQL = f"""
WITH legacy AS ({HISTORY_LOAD_SQL}),
fresh AS (SELECT CAST(strftime(run_ts, '%Y%m%d%H%M%S') AS BIGINT) AS run_id, {", ".join(SNAPSHOT_COLUMNS)}
          FROM ({C.CLEAN_PRODUCTS_SQL})),
touched AS (SELECT DISTINCT CAST(strftime(run_ts, '%Y%m%d%H%M%S') AS BIGINT) AS run_id
            FROM scrape_details WHERE run_ts IS NOT NULL)
SELECT * FROM legacy WHERE run_id IS NULL OR run_id NOT IN (SELECT run_id FROM touched)
UNION ALL
SELECT * FROM fresh
"""


def run_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "run_partition_replace")
    path = f"{work}/history"
    HT.append_history(legacy_rows(tables.product_history(spark, data_dir)), path)
    return replace_feed_runs(spark, tables.scrape_details(spark, data_dir), path)


def finished_runs(runs: DataFrame) -> DataFrame:
    """Run times having at least one complete manifest."""
    return runs.where(F.col("status") == "complete").select("run_ts").distinct()


def unified_rows(spark: SparkSession, data_dir: str, rejects_path: str) -> DataFrame:
    legacy = legacy_rows(tables.product_history(spark, data_dir)).withColumn("source", F.lit("legacy"))
    feed = details_snapshot(tables.scrape_details(spark, data_dir)).withColumn("source", F.lit("details"))
    runs = tables.crawl_runs(spark, data_dir)
    done = runs.join(finished_runs(runs), "run_ts", "left_semi")
    archive, rejects, _, _ = crawl_snapshot(done, tables.page_archive(spark, data_dir))
    rejects.write.mode("append").parquet(rejects_path)
    archive = archive.withColumn("source", F.lit("archive"))
    return (legacy.unionByName(feed, allowMissingColumns=True)
            .unionByName(archive, allowMissingColumns=True))


def unified_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three sources in one history table partitioned by run_id, tagged by source."""
    work = new_work_dir(spark, "unified_history")
    rows = unified_rows(spark, data_dir, f"{work}/rejects")
    cols = ["source"] + [c for c in ["run_id"] + SNAPSHOT_COLUMNS]
    rows.select(*cols).hint("rebalance", "run_id").write.mode("append").partitionBy("run_id").parquet(f"{work}/history")
    out = spark.read.parquet(f"{work}/history")
    return out.select(*[F.col(c) for c in cols])


def competitor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level over the whole unified history."""
    return L.competitor_price_index(H.repair_rows(unified_history(spark, data_dir)))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: fetches, usable pages, seeds, snapshot rows, rejects, status."""
    runs = tables.crawl_runs(spark, data_dir)
    archive = tables.page_archive(spark, data_dir)
    snapshot, rejects, parsed, listing = crawl_snapshot(runs, archive)
    keys = cut_lineage(archive.select("run_ts").union(runs.select("run_ts")).distinct())
    # Runs without any manifest are few; only their pages have not been read yet.
    unlisted = [r["run_ts"] for r in keys.join(runs, "run_ts", "left_anti").collect()]
    pages = parsed.select("run_ts").union(P.page_winners(archive.where(F.col("run_ts").isin(unlisted))).select("run_ts"))
    fetches = archive.groupBy("run_ts").agg(F.count(F.lit(1)).alias("fetches"))
    usable = pages.groupBy("run_ts").agg(F.count(F.lit(1)).alias("usable_pages"))
    seeds = (listing.where(F.col("product_id").isNotNull()).groupBy("run_ts")
             .agg(F.count_distinct("product_id").alias("seeds")))
    snap = (snapshot.withColumn("run_ts", F.to_timestamp_ntz(F.col("run_id").cast("string"),
                                                            F.lit("yyyyMMddHHmmss")))
            .groupBy("run_ts").agg(F.count(F.lit(1)).alias("snapshot_rows"),
                                   F.count_distinct("product_id").alias("products")))
    rej = rejects.groupBy("run_ts").agg(F.count(F.lit(1)).alias("rejects"))
    status = A.run_completion(runs).select("run_ts", "status")
    out = keys
    for part in (fetches, usable, seeds, snap, rej, status):
        out = out.join(part, "run_ts", "left")
    zero = F.lit(0).cast("long")
    return out.select("run_ts", *[F.coalesce(c, zero).alias(c) for c in
                                  ("fetches", "usable_pages", "seeds", "snapshot_rows",
                                   "products", "rejects")], "status")


def validate_feed(spark: SparkSession, details: DataFrame, clean_path: str,
                  quarantine_path: str) -> DataFrame:
    """Validate the feed, writing valid rows to the clean feed and the rest to quarantine."""
    checked = cut_lineage(C.validate_details(details))
    checked.where("valid").drop("reasons", "valid").write.mode("append").parquet(clean_path)
    checked.where("NOT valid").write.mode("append").parquet(quarantine_path)
    return checked


def details_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "details_validation")
    return validate_feed(spark, tables.scrape_details(spark, data_dir),
                         f"{work}/clean_feed", f"{work}/quarantine")
