"""Jobs over the archived fetch log and the crawl manifests.

The HTML of a page is read in exactly one place: ``parsed_archive`` picks one
usable fetch per (run_ts, url) and tokenizes it once.  Jobs that read the
parsed pages from several branches (listing, seeds, variants) materialise
them once in the shared checkpoint folder, so each page is parsed once per
job and a lost executor only recomputes its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import audit as A
from shoptrail.operators import collect as CL
from shoptrail.operators import pages as P
from shoptrail.session import cut_lineage, new_work_dir
from shoptrail.sources import tables


def parsed_archive(spark: SparkSession, data_dir: str, where=None, cut: bool = False, only=None) -> DataFrame:
    """Parsed form of one usable page per (run_ts, url), optionally filtered first.

    ``only`` names the selectors a job uses; by default all are evaluated.
    """
    pages = P.page_dedup(tables.page_archive(spark, data_dir))
    if where is not None:
        pages = pages.where(where)
    parsed = P.parse_pages(pages, [s for s in P.PAGE_SELECTORS if only is None or s.name in only])
    return cut_lineage(parsed) if cut else parsed


def page_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_dedup(tables.page_archive(spark, data_dir))


def listing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.listing_total(parsed_archive(spark, data_dir, P.is_category_page(), only=("total",)))


def product_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_header(parsed_archive(spark, data_dir, P.is_product_page(), only=("headline", "price_box")))


def color_swatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.color_swatches(parsed_archive(spark, data_dir, P.is_product_page(), only=("swatches_active", "swatches")))


def description_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.description_items(parsed_archive(spark, data_dir, P.is_product_page(), only=("items",)))


def html_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.html_select(parsed_archive(spark, data_dir))


def variant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.variant_attributes(parsed_archive(spark, data_dir, P.is_product_page(), only=("headline", "price_box", "item_lines")))


def label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    items = P.description_items(parsed_archive(spark, data_dir, P.is_product_page(), only=("items",)))
    return A.label_census(items)


def unknown_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What pages say under unknown labels, written as a table sorted by label so that one label is found quickly."""
    path = new_work_dir(spark, "unknown_attributes") + "/attributes"
    found = A.unknown_attributes(description_items(spark, data_dir))
    found.repartitionByRange("label", "product_id").sortWithinPartitions("label", "product_id").write.parquet(path)
    return spark.read.parquet(path)


def composition_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = P.description_items(parsed_archive(spark, data_dir, P.is_product_page(), only=("items",)))
    return A.composition_parts(items)


def fabric_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fabric_shares(parsed_archive(spark, data_dir, P.is_product_page(), only=("items",)))


def price_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_token_audit(product_header(spark, data_dir))


def crawler_price_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.crawler_price_disagreement(tables.page_archive(spark, data_dir))


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fetch_status_summary(tables.page_archive(spark, data_dir))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.manifest_audit(tables.crawl_runs(spark, data_dir), tables.page_archive(spark, data_dir))


def run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.run_completion(tables.crawl_runs(spark, data_dir))


def sample_pages_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sample_pages(P.page_winners(tables.page_archive(spark, data_dir)),
                          fraction=0.01, seed=42)


# ---------------------------------------------------------------- following the crawl

def _listing_inputs(spark: SparkSession, data_dir: str, cut: bool = False):
    runs = tables.crawl_runs(spark, data_dir)
    parsed = parsed_archive(spark, data_dir, cut=cut)
    return runs, parsed


def collect_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = tables.crawl_runs(spark, data_dir)
    parsed = parsed_archive(spark, data_dir, ~P.is_product_page(), cut=True)
    CL.listing_shift_report(runs, parsed).write.parquet(new_work_dir(spark, "collect_listing") + "/uneven_pages")
    return CL.collect_listing(runs, parsed)


def listing_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = tables.crawl_runs(spark, data_dir)
    parsed = parsed_archive(spark, data_dir, ~P.is_product_page(), cut=True)
    return CL.listing_shift_report(runs, parsed)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = P.page_dedup(tables.page_archive(spark, data_dir)).where(~P.is_product_page())
    parsed = cut_lineage(P.parse_pages(pages, P.PAGE_SELECTORS + P.TILE_PRICE_SELECTORS))
    return CL.listing_price_history(tables.crawl_runs(spark, data_dir), parsed, product_header(spark, data_dir))


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = tables.crawl_runs(spark, data_dir)
    parsed = parsed_archive(spark, data_dir, ~P.is_product_page(), cut=True)
    return CL.listing_completeness(runs, parsed)


def listing_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.listing_rank_changes(collect_listing(spark, data_dir))


def variant_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, parsed = _listing_inputs(spark, data_dir, cut=True)
    return CL.variant_fanout(CL.collect_listing(runs, parsed), parsed)


def collect_details(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, parsed = _listing_inputs(spark, data_dir, cut=True)
    listing, swatches = CL.followed_listing(runs, parsed)
    CL.reject_report(runs, parsed, listing, swatches).write.parquet(new_work_dir(spark, "collect_details") + "/rejects")
    return CL.collect_details(listing, parsed, swatches)


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = tables.crawl_runs(spark, data_dir)
    pages = P.page_dedup(tables.page_archive(spark, data_dir))
    parsed = cut_lineage(P.parse_pages(pages))
    return CL.page_lookup(runs, pages, parsed, *CL.followed_listing(runs, parsed))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, parsed = _listing_inputs(spark, data_dir, cut=True)
    return CL.reject_report(runs, parsed, *CL.followed_listing(runs, parsed))
