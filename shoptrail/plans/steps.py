"""Jobs that run one step of the catalog pipeline over the tables.

Each job applies its step to the data the composed pipeline would feed it:
the cleaning rules and feed steps to ``scrape_details``, the page steps to
the deduplicated, parsed ``page_archive`` of every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import clean as C
from shoptrail.operators import collect as CL
from shoptrail.operators import pages as P
from shoptrail.operators import steps as S
from shoptrail.plans import catalog, crawl
from shoptrail.session import cut_lineage, new_work_dir
from shoptrail.sources import history_table as HT
from shoptrail.sources import tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scrape_details(spark, data_dir)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.parsed_archive(spark, data_dir, P.is_product_page())


# ---------------------------------------------------------------- cleaning rules

def price_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.price_cast(_feed(spark, data_dir))


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.normalize_name(_feed(spark, data_dir))


def normalize_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.normalize_color(_feed(spark, data_dir))


def normalize_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.normalize_fit(_feed(spark, data_dir))


def size_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.size_number(_feed(spark, data_dir))


def size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.size_model(_feed(spark, data_dir))


def composition_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.composition_split(_feed(spark, data_dir))


def pick_cotton(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pick_material(_feed(spark, data_dir), "cotton")


def pick_polyester(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pick_material(_feed(spark, data_dir), "polyester")


def pick_spandex(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pick_material(_feed(spark, data_dir), "spandex")


def pick_elasterell(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pick_material(_feed(spark, data_dir), "elasterell")


def percent_to_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.percent_to_fraction(_feed(spark, data_dir))


def sku_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sku_split(_feed(spark, data_dir))


# ---------------------------------------------------------------- feed steps

def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.drop_null_keys(_feed(spark, data_dir))


def drop_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.drop_raw_columns(_feed(spark, data_dir))


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stamp_run(tables.crawl_runs(spark, data_dir))


def material_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.material_columns(_feed(spark, data_dir))


def material_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.material_max(_feed(spark, data_dir))


def fill_missing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fill_missing_shares(_feed(spark, data_dir))


def material_join_back(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.material_join_back(_feed(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distinct_rows(_feed(spark, data_dir))


def snapshot_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_projection(C.clean_products(_feed(spark, data_dir)))


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned feed, run by run, to a new history table and read it back."""
    path = new_work_dir(spark, "snapshot_append") + "/history"
    HT.append_history(catalog.snapshot_with_run_id(C.clean_products(_feed(spark, data_dir))), path)
    return HT.read_history(spark, path)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.union_by_name(_feed(spark, data_dir), crawl.collect_details(spark, data_dir))


# ---------------------------------------------------------------- page steps

def listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.listing_fields(crawl.parsed_archive(spark, data_dir, ~P.is_product_page()))


def positional_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.positional_zip(S.listing_fields(crawl.parsed_archive(spark, data_dir, ~P.is_product_page())))


def product_url(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = S.positional_zip(S.listing_fields(crawl.parsed_archive(spark, data_dir, ~P.is_product_page())))
    return S.product_url(listed, P.page_winners(tables.page_archive(spark, data_dir)))


def listing_url(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = P.is_category_page() | F.col("url").contains("?page-size=")
    parsed = cut_lineage(crawl.parsed_archive(spark, data_dir, pages))
    return S.listing_url(tables.crawl_runs(spark, data_dir), parsed)


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.first_match(crawl.parsed_archive(spark, data_dir))


def price_token(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.price_token(_products(spark, data_dir))


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_lines(_products(spark, data_dir))


def strip_part_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.strip_part_labels(_products(spark, data_dir))


def attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.attribute_rows(_products(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.forward_fill(S.attribute_rows(_products(spark, data_dir)))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.conform_schema(S.forward_fill(S.attribute_rows(_products(spark, data_dir))))


def attach_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.attach_page_fields(_products(spark, data_dir))


def color_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = tables.crawl_runs(spark, data_dir)
    parsed = cut_lineage(crawl.parsed_archive(spark, data_dir))
    return S.color_left_join(CL.collect_listing(runs, parsed), parsed)
