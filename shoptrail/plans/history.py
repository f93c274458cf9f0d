"""Jobs over the legacy snapshot history and the scraped attribute feed.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import assortment as AS
from shoptrail.operators import clean as C
from shoptrail.operators import feed as FD
from shoptrail.operators import history as H
from shoptrail.operators import levels as L
from shoptrail.operators import markdowns as M
from shoptrail.session import new_work_dir
from shoptrail.sources import tables


def _repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.repair_history(tables.product_history(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_snapshot(_repaired(spark, data_dir))


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_observations(_repaired(spark, data_dir))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_changes(_observations(spark, data_dir))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return _repaired(spark, data_dir)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir)


def assortment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.assortment_summary(_latest(spark, data_dir))


def material_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.material_summary(_latest(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_summary(_latest(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.approx_price_quantiles(_latest(spark, data_dir))


def material_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.material_price_premium(_latest(spark, data_dir))


def size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.size_profile(_latest(spark, data_dir))


def color_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.color_vocabulary(_repaired(spark, data_dir))


def price_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _observations(spark, data_dir)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _changes(spark, data_dir)


def markdown_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.markdown_events(_changes(spark, data_dir))


def time_to_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = _observations(spark, data_dir)
    return M.time_to_markdown(observations, H.markdown_events(H.price_changes(observations)), _latest(spark, data_dir))


def markdown_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.markdown_attributes(_latest(spark, data_dir), markdown_events(spark, data_dir))


def price_regimes(spark: SparkSession, data_dir: str, penalty: float = 0.05) -> DataFrame:
    return M.price_regimes(price_trend_by_fit(spark, data_dir), penalty)


def run_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products between any two run slots, from one stored sketch per slot."""
    path = new_work_dir(spark, "run_sketches") + "/sketches"
    L.add_run_sketches(H.repair_rows(tables.product_history(spark, data_dir)), path)  # repeated rows count once anyway
    return L.products_between(spark, path)


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.late_corrections(tables.scrape_details(spark, data_dir))


def top_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.top_markdowns(_changes(spark, data_dir))


def price_trend_by_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_trend_by_fit(_observations(spark, data_dir))


def style_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.style_price_spread(_observations(spark, data_dir))


def run_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.run_arrivals(_observations(spark, data_dir))


def discontinued_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.discontinued_products(_observations(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    # Sketches count a repeated row once anyway.
    return H.approx_distinct_products(H.repair_rows(tables.product_history(spark, data_dir)))


def duplicate_append_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.duplicate_append_report(tables.product_history(spark, data_dir))


def id_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.id_consistency_audit(tables.product_history(spark, data_dir))


def multi_fit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.multi_fit_products(_repaired(spark, data_dir))


def share_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.share_sum_audit(_repaired(spark, data_dir))


# ---------------------------------------------------------------- attribute feed

def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned snapshot rows; rows without an id or with an unreadable price go to a quarantine table."""
    details = tables.scrape_details(spark, data_dir)
    C.clean_rejects(details).write.parquet(new_work_dir(spark, "clean_products") + "/quarantine")
    return C.clean_products(details)


def detail_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedup_details(tables.scrape_details(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.null_profile(tables.scrape_details(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.late_rows_report(tables.scrape_details(spark, data_dir))


def composition_slot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.composition_slot_audit(tables.scrape_details(spark, data_dir))


def heavy_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.heavy_styles(tables.scrape_details(spark, data_dir))
