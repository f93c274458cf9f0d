"""Declared schemas of the input tables and of the snapshot history."""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

CRAWL_RUNS = StructType([
    StructField("manifest_id", LongType()),
    StructField("run_ts", TimestampNTZType()),
    StructField("crawler", StringType()),
    StructField("category_urls", ArrayType(StringType())),
    StructField("started_at", TimestampNTZType()),
    StructField("finished_at", TimestampNTZType()),
    StructField("status", StringType()),
    StructField("pages_fetched", IntegerType()),
])

PAGE_ARCHIVE = StructType([
    StructField("page_id", LongType()),
    StructField("run_ts", TimestampNTZType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("http_status", IntegerType()),
    StructField("html", StringType()),
    StructField("crawler", StringType()),
])

TRIAL_SALES = StructType([
    StructField("offer_id", LongType()),
    StructField("offered_at", TimestampNTZType()),
    StructField("shop", StringType()),
    StructField("product_id", StringType()),
    StructField("offer_price", DoubleType()),
    StructField("units_sold", IntegerType()),
])

# Raw attribute rows, one per seed, variant and attribute line, all text as scraped.
DETAIL_COLUMNS = [
    "product_id", "composition", "fit", "product_safety", "size",
    "more_sustainable_materials", "product_name", "product_price", "color_name",
    "style_id", "color_id", "scrapy_datetime",
]

SCRAPE_DETAILS = StructType(
    [StructField("run_ts", TimestampNTZType()), StructField("seed_id", StringType())]
    + [StructField(c, StringType()) for c in DETAIL_COLUMNS]
    + [StructField("loaded_at", TimestampNTZType())]
)

# The 14 columns of a stored snapshot row, in their fixed order.
SNAPSHOT_COLUMNS = [
    "product_id", "style_id", "color_id", "product_name", "color_name", "fit",
    "product_price", "size_number", "size_model", "cotton", "polyester", "spandex",
    "elasterell", "scrapy_datetime",
]

MATERIALS = ["cotton", "polyester", "spandex", "elasterell"]

_SNAPSHOT_TYPES = {
    "product_price": DoubleType(), "cotton": DoubleType(), "polyester": DoubleType(),
    "spandex": DoubleType(), "elasterell": DoubleType(),
}

PRODUCT_HISTORY = StructType(
    [StructField(c, _SNAPSHOT_TYPES.get(c, StringType())) for c in SNAPSHOT_COLUMNS]
)

# History table: the partition column run_id (yyyyMMddHHmmss as a number) first.
HISTORY_COLUMNS = ["run_id"] + SNAPSHOT_COLUMNS

TABLE_SCHEMAS = {
    "crawl_runs": CRAWL_RUNS,
    "page_archive": PAGE_ARCHIVE,
    "scrape_details": SCRAPE_DETAILS,
    "product_history": PRODUCT_HISTORY,
    "trial_sales": TRIAL_SALES,
}
