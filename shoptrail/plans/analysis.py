"""Jobs for dimensions, models, the swatch graph and page similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.operators import dims as D
from shoptrail.operators import history as H
from shoptrail.operators import ml as M
from shoptrail.operators import pages as P
from shoptrail.operators import similarity as S
from shoptrail.operators.graph import connected_components
from shoptrail.plans.crawl import parsed_archive
from shoptrail.plans.history import _latest, _observations, _repaired
from shoptrail.session import cut_lineage, new_work_dir
from shoptrail.sources.keyed_table import KeyedTable, by_hash


# ---------------------------------------------------------------- product table upserts

def merge_product_batch(spark: SparkSession, root: str, batch_rows: DataFrame) -> None:
    """Upsert one batch of repaired history rows into the product table at ``root``.

    The state (smallest attribute tuple per product and stamp) and the product
    table are both partitioned by product; applying batches again or in any order
    ends in the same table.
    """
    state = KeyedTable(spark, f"{root}/state", D.DIM_STATE_SCHEMA, by_hash("product_id"))
    state.merge(batch_rows, D.merge_dim_state)
    product_table(spark, root).merge(batch_rows, lambda dim, rows: D.upsert_dim(dim, state.touched_by(rows), rows))


def product_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/products", D.DIM_SCHEMA, by_hash("product_id"))


def _stamp_batches(rows: DataFrame, parts: int):
    """Split rows into ``parts`` batches by a hash of their stamp (batch order is free)."""
    b = F.pmod(F.xxhash64("scrapy_datetime"), F.lit(parts))
    return [rows.where(b == i) for i in range(parts)]


def product_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current product table built by upserting the repaired history batch by batch.

    The history is applied as three batches in an arbitrary order, and the
    first batch is applied a second time, which leaves the table unchanged.
    """
    root = new_work_dir(spark, "product_dim")
    rows = cut_lineage(_repaired(spark, data_dir))
    batches = _stamp_batches(rows, 3)
    for i in [2, 0, 1, 2]:
        merge_product_batch(spark, root, batches[i])
    return product_table(spark, root).read()


def merge_scd_batch(spark: SparkSession, root: str, batch_rows: DataFrame) -> None:
    """Merge a batch of repaired rows into the slowly changing dimension at ``root``."""
    state = KeyedTable(spark, f"{root}/state", D.SCD_STATE_SCHEMA, by_hash("product_id"))
    state.merge(batch_rows, D.merge_scd_state)
    scd_table(spark, root).merge(batch_rows, lambda dim, rows: D.merge_scd(dim, state.touched_by(rows), rows))


def scd_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/versions", D.SCD_SCHEMA, by_hash("product_id"))


def product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute versions per product and fit, merged in two time-ordered batches."""
    root = new_work_dir(spark, "product_scd2")
    rows = cut_lineage(_repaired(spark, data_dir))
    # The middle stamp splits the history into an earlier and a later batch; the
    # stamp list follows the crawl calendar, not the data volume.
    stamps = rows.select("scrapy_datetime").where(F.col("scrapy_datetime").isNotNull()).distinct()
    n = stamps.count()
    middle = stamps.orderBy("scrapy_datetime").offset(n // 2).first()[0] if n else ""
    first = rows.where(F.col("scrapy_datetime") < middle)
    second = rows.where(~(F.col("scrapy_datetime") < middle) | F.col("scrapy_datetime").isNull())
    merge_scd_batch(spark, root, first)
    merge_scd_batch(spark, root, second)
    return scd_table(spark, root).read()


# ---------------------------------------------------------------- models

def material_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.material_clusters(_latest(spark, data_dir))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "price_model")
    predictions, metrics = M.price_model(_latest(spark, data_dir), f"{work}/model")
    metrics.write.mode("overwrite").json(f"{work}/metrics")
    return predictions


def markdown_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "markdown_propensity")
    obs = _observations(spark, data_dir)
    marks = H.markdown_events(H.price_changes(obs))
    scores, auc = M.markdown_propensity(obs, marks, f"{work}/model")
    spark.createDataFrame([(auc,)], "test_auc double").write.mode("overwrite").json(f"{work}/metrics")
    return scores


# ---------------------------------------------------------------- pages

def swatch_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article families linked through colour swatches, checked against styles."""
    parsed = parsed_archive(spark, data_dir, P.is_product_page(), cut=True, only=("swatches_active", "swatches"))
    sw = P.color_swatches(parsed)
    edges = sw.select(T.url_article("url").alias("src"), F.col("product_id").alias("dst"))
    nodes = parsed.select(T.url_article("url").alias("node"))
    comp = connected_components(edges, nodes)
    stats = comp.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        (F.count_distinct(F.substring("node", 1, 7)) > 1).alias("style_mismatch"))
    return (comp.join(stats, "component")
            .select(F.col("node").alias("product_id"), "component", "size", "style_mismatch"))


def near_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.near_duplicate_pages(parsed_archive(spark, data_dir, P.is_product_page(), cut=True, only=S.VISIBLE))


def page_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.page_content_changes(parsed_archive(spark, data_dir, P.is_product_page(), only=S.VISIBLE))
