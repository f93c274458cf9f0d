"""Single steps of the catalog pipeline, each as a job of its own.

The composed jobs (``collect_listing``, ``collect_details``, ``clean_products``)
fuse these steps into one plan.  Here every step can be run and inspected on
its own: a cleaning rule over the raw values of its column, a reshaping of
the parsed pages, a join or an aggregation of the attribute feed.

Cleaning rules run over the *distinct* raw values of their column with the
number of rows that carry each value: the rule is evaluated once per value
after a map-side partial aggregation, and the result is the audit table a
reviewer reads to see what each rule does to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.operators import clean as C
from shoptrail.operators import collect as CL
from shoptrail.operators import pages as P
from shoptrail.schemas import MATERIALS, SNAPSHOT_COLUMNS

RAW_ONLY_COLUMNS = ["composition", "product_safety", "size", "more_sustainable_materials"]


# ---------------------------------------------------------------- cleaning rules over the feed

def value_rule(details: DataFrame, source: str, **outputs: Column) -> DataFrame:
    """Distinct values of ``source`` with the rule outputs and their row count."""
    counted = details.groupBy(source).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(source, *[c.alias(n) for n, c in outputs.items()], "rows")


def price_cast(details: DataFrame) -> DataFrame:
    return value_rule(details, "product_price", price=T.price_cast("product_price"))


def normalize_name(details: DataFrame) -> DataFrame:
    return value_rule(details, "product_name", name=T.normalize_name("product_name"))


def normalize_color(details: DataFrame) -> DataFrame:
    return value_rule(details, "color_name", color=T.normalize_color("color_name"))


def normalize_fit(details: DataFrame) -> DataFrame:
    return value_rule(details, "fit", fit_key=T.normalize_fit("fit"))


def size_number(details: DataFrame) -> DataFrame:
    return value_rule(details, "size", size_number=T.size_number("size"))


def size_model(details: DataFrame) -> DataFrame:
    return value_rule(details, "size", size_model=T.size_model("size"))


def composition_split(details: DataFrame) -> DataFrame:
    return value_rule(details, "composition", slots=T.composition_slots("composition"))


def pick_material(details: DataFrame, material: str) -> DataFrame:
    """The composition slot the fixed-slot rule picks for one material."""
    word, positions = T.MATERIAL_SLOTS[material]
    slot = T.pick_slot(T.composition_slots("composition"), word, positions)
    return value_rule(details, "composition", slot=slot)


def percent_to_fraction(details: DataFrame) -> DataFrame:
    """Per composition and material: the picked slot and its share (picked slots only)."""
    counted = details.groupBy("composition").agg(F.count(F.lit(1)).alias("rows"))
    slots = T.composition_slots("composition")
    picks = F.array(*[
        F.struct(F.lit(m).alias("material"),
                 T.pick_slot(slots, T.MATERIAL_SLOTS[m][0], T.MATERIAL_SLOTS[m][1]).alias("slot"))
        for m in MATERIALS])
    rows = counted.select("composition", "rows", F.explode(picks).alias("_p"))
    return (rows.where(F.col("_p.slot").isNotNull())
            .select("composition", "_p.material", "_p.slot",
                    T.percent_to_fraction("_p.slot").alias("share"), "rows"))


def sku_split(details: DataFrame) -> DataFrame:
    return value_rule(details, "product_id", style_id=T.style_id("product_id"),
                      color_id=T.color_id("product_id"))


# ---------------------------------------------------------------- row steps over the feed

def drop_null_keys(details: DataFrame) -> DataFrame:
    return details.where(F.col("product_id").isNotNull())


def drop_raw_columns(details: DataFrame) -> DataFrame:
    return details.drop(*RAW_ONLY_COLUMNS)


def stamp_run(runs: DataFrame) -> DataFrame:
    """Each run time with the stamp written on its rows and its history partition."""
    return (runs.select("run_ts").distinct()
            .select("run_ts", T.run_stamp("run_ts").alias("scrapy_datetime"),
                    T.run_id("run_ts").alias("run_id")))


def material_columns(details: DataFrame) -> DataFrame:
    """Per feed row with a product id: the four shares read from its own composition."""
    rows = drop_null_keys(details)
    return rows.select("run_ts", "product_id",
                       *[T.material_share("composition", m).alias(m) for m in MATERIALS])


def material_max(details: DataFrame) -> DataFrame:
    """Per run and product, each material's maximum over its rows, nulls ignored."""
    return (material_columns(details).groupBy("run_ts", "product_id")
            .agg(*[F.max(m).alias(m) for m in MATERIALS]))


def fill_missing_shares(details: DataFrame) -> DataFrame:
    """``material_max`` with a material never seen for the product set to 0."""
    return material_max(details).fillna(0.0, subset=MATERIALS)


def material_join_back(details: DataFrame) -> DataFrame:
    """Every feed row with a product id, with its product's four shares beside it.

    The maxima come from the same rows, so the join is written as a window
    over ``(run_ts, product_id)``: one shuffle on that key instead of an
    aggregate, a second exchange and a join.
    """
    rows = drop_null_keys(details)
    per_product = Window.partitionBy("run_ts", "product_id")
    shares = [F.coalesce(F.max(T.material_share("composition", m)).over(per_product),
                         F.lit(0.0)).alias(m) for m in MATERIALS]
    return rows.select(*[F.col(c) for c in rows.columns], *shares)


def distinct_rows(details: DataFrame) -> DataFrame:
    """Whole-row distinct of the feed, nulls equal, with how many copies each row has."""
    return details.groupBy(*details.columns).agg(F.count(F.lit(1)).alias("copies"))


def snapshot_projection(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows in the stored column order, without the run key."""
    return snapshot.select(*SNAPSHOT_COLUMNS)


def union_by_name(feed: DataFrame, collected: DataFrame) -> DataFrame:
    """Feed rows and rows collected from archived pages, aligned by column name.

    Columns one side lacks (``loaded_at`` for collected rows) become null; the
    ``origin`` column says where a row came from.
    """
    return (feed.withColumn("origin", F.lit("feed"))
            .unionByName(collected.withColumn("origin", F.lit("archive")),
                         allowMissingColumns=True))


# ---------------------------------------------------------------- steps over parsed pages

def listing_fields(parsed: DataFrame) -> DataFrame:
    """The four tile lists of each listing page, as parallel arrays."""
    pages = parsed.where(F.col("url").contains("?page-size=") & (F.size("listing") > 0))
    lists = CL._tile_lists()
    return pages.select("run_ts", "url", lists["ids"].alias("product_ids"),
                        lists["cats"].alias("categories"), lists["names"].alias("names"),
                        lists["prices"].alias("prices"))


def positional_zip(fields: DataFrame) -> DataFrame:
    """Listing tile lists zipped by position; shorter lists are padded with nulls."""
    zipped = F.arrays_zip(F.col("product_ids").alias("product_id"),
                          F.col("categories").alias("product_category"),
                          F.col("names").alias("product_name"),
                          F.col("prices").alias("product_price"))
    return (fields.select("run_ts", "url", F.posexplode(zipped).alias("pos", "z"))
            .select("run_ts", "url", F.col("pos").cast("int"), "z.product_id",
                    "z.product_category", "z.product_name", "z.product_price"))


def product_url(listed: DataFrame, winners: DataFrame) -> DataFrame:
    """Product page URL of every listed id, and whether the run archived that page."""
    ids = listed.where(F.col("product_id").isNotNull()).select("run_ts", "product_id").distinct()
    urls = ids.select("run_ts", "product_id", T.product_url("product_id").alias("url"))
    fetched = winners.select("run_ts", "url", F.lit(True).alias("archived"))
    return (urls.join(fetched, ["run_ts", "url"], "left")
            .select("run_ts", "product_id", "url",
                    F.coalesce("archived", F.lit(False)).alias("archived")))


def listing_url(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per category of a run: the announced total and the one-request listing URL."""
    return (CL.listing_pages(runs, parsed)
            .select("run_ts", "category_url", "total", "listing_url"))


def first_match(parsed: DataFrame, selectors=P.PAGE_SELECTORS) -> DataFrame:
    """First element in document order of each selector on each page.

    Each selector's matches are already in document order, so this is the
    array's first element; no shuffle is needed.
    """
    firsts = F.array(*[F.struct(F.lit(s.name).alias("selector"), F.get(F.col(s.name), 0).alias("e"))
                       for s in selectors])
    return (parsed.select("run_ts", "url", F.explode(firsts).alias("_f"))
            .where(F.col("_f.e").isNotNull())
            .select("run_ts", "url", "_f.selector", F.col("_f.e.text").alias("text"),
                    F.col("_f.e.attrs").alias("attrs")))


def price_token(parsed: DataFrame) -> DataFrame:
    """Distinct price texts of product pages with the price token each gives."""
    header = P.product_header(parsed)
    return value_rule(header, "price_text", price=T.price_token("price_text"))


def split_lines(parsed: DataFrame) -> DataFrame:
    """Text of each description block of a product page and its non-empty lines."""
    prods = parsed.where(P.is_product_page())
    return (prods.select("run_ts", "url", F.posexplode("items").alias("item_pos", "e"))
            .select("run_ts", "url", F.col("item_pos").cast("int"), F.col("e.text").alias("text"),
                    T.split_lines("e.text").alias("lines")))


def strip_part_labels(parsed: DataFrame) -> DataFrame:
    """Distinct composition lines of product pages with the section labels removed."""
    items = P.description_items(parsed)
    lines = (items.where(F.col("label") == "Composition")
             .select(F.explode("vals").alias("composition")))
    return value_rule(lines, "composition", stripped=T.strip_part_labels("composition"))


def attribute_rows(parsed: DataFrame, carry=()) -> DataFrame:
    """The ragged description block of each product page, transposed.

    One row per (page, pos, label) for pos up to the page's longest value
    list; ``value`` is the label's pos-th value, null past the end of its own
    list.  ``carry`` names page columns repeated on every row.
    """
    prods = parsed.where(P.is_product_page())
    carried = [c.alias(n) for n, c in dict(carry).items()]
    blocks = prods.select("run_ts", "url", *carried, P.item_array("item_lines").alias("_items"))
    longest = F.aggregate("_items", F.lit(0), lambda acc, it: F.greatest(acc, F.size(it["vals"])))
    with_pos = (blocks.withColumn("_n", longest).where(F.col("_n") > 0)
                .withColumn("pos", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))))
    per_label = with_pos.select("run_ts", "url", *dict(carry).keys(), "pos",
                                F.posexplode("_items").alias("item_pos", "it"))
    return per_label.select("run_ts", "url", *dict(carry).keys(), F.col("pos").cast("int"),
                            F.col("item_pos").cast("int"), F.col("it.label").alias("label"),
                            F.get(F.col("it.vals"), F.col("pos")).alias("value"))


def forward_fill(rows: DataFrame) -> DataFrame:
    """Fill each null value from the row above within its page and block.

    Rows are hashed by page once: the window (page, block) and the pivot
    that follows in ``conform_schema`` (page, pos) both group within a page,
    so neither adds another exchange.
    """
    above = (Window.partitionBy("run_ts", "url", "item_pos").orderBy("pos")
             .rowsBetween(Window.unboundedPreceding, 0))
    by_page = rows.repartition("run_ts", "url")
    return by_page.withColumn("value", F.last("value", ignorenulls=True).over(above))


def conform_schema(rows: DataFrame, carry=()) -> DataFrame:
    """Filled attribute rows pivoted into the six detail columns.

    Known labels are renamed to their columns, a label a page lacks gives
    null, unknown labels are left out, and when a label appears twice the
    first block wins.  The pivot values are fixed, so no extra pass is run to
    find them.
    """
    known = rows.where(F.col("label").isin(list(CL.KNOWN_LABELS)))
    keys = ["run_ts", "url", *carry, "pos"]
    wide = (known.groupBy(*keys).pivot("label", list(CL.KNOWN_LABELS))
            .agg(F.min_by("value", "item_pos")))
    return wide.select(*keys, *[F.col(f"`{label}`").alias(col)
                                for label, col in CL.KNOWN_LABELS.items()])


def attach_page_fields(parsed: DataFrame) -> DataFrame:
    """Detail rows of each product page with the page's name and price text repeated."""
    carry = {"product_name": P._first("headline")["text"],
             "price_text": P._first("price_box")["text"]}
    rows = forward_fill(attribute_rows(parsed, carry))
    return conform_schema(rows, list(carry))


def color_left_join(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Colour of each visited variant page, looked up in its seed's swatches.

    The key is the article number printed on the variant page; a seed whose
    swatches lack it gives a null colour (left join).
    """
    seeds = CL.seed_occurrences(listing)
    swatches = CL.seed_swatches(seeds, parsed)
    visits = (seeds.join(swatches.select("run_ts", "seed_id", "product_id"), ["run_ts", "seed_id"])
              .select("run_ts", "seed_id", T.product_url("product_id").alias("url")).distinct())
    printed = (P.description_items(parsed).where(F.col("label") == "Art. No.")
               .groupBy("run_ts", "url").agg(F.min_by(F.get("vals", 0), "item_pos")
                                             .alias("product_id")))
    rows = visits.join(printed, ["run_ts", "url"])
    colors = (swatches.groupBy("run_ts", "seed_id", "product_id")
              .agg(F.min_by("color_name", "swatch_pos").alias("color_name")))
    return rows.join(colors, ["run_ts", "seed_id", "product_id"], "left") \
        .select("run_ts", "seed_id", "url", "product_id", "color_name")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NAME_SQL = "lower(translate(trim(product_name, chr(10) || chr(9) || ' '), ' ', '_'))"


def _value_sql(source: str, *outputs: str) -> str:
    cols = ", ".join(outputs)
    return (f"SELECT {source}, {cols}, rows FROM "
            f"(SELECT {source}, count(*) AS rows FROM scrape_details GROUP BY {source})")


def _slot_sql(word: str, positions) -> str:
    parts = ", ".join(f"CASE WHEN contains(string_split(composition, ',')[{p + 1}], '{word}') "
                      f"THEN string_split(composition, ',')[{p + 1}] END" for p in positions)
    return f"coalesce({parts})"


PRICE_CAST_SQL = _value_sql("product_price", "TRY_CAST(product_price AS DOUBLE) AS price")
NORMALIZE_NAME_SQL = _value_sql("product_name", f"{_NAME_SQL} AS name")
NORMALIZE_COLOR_SQL = _value_sql("color_name", "lower(translate(color_name, ' /', '__')) AS color")
NORMALIZE_FIT_SQL = _value_sql("fit", "lower(translate(fit, ' ', '_')) AS fit_key")
SIZE_NUMBER_SQL = _value_sql("size", "nullif(regexp_extract(size, '([0-9]{3})cm', 1), '') "
                             "AS size_number")
SIZE_MODEL_SQL = _value_sql("size", "nullif(regexp_extract(size, '[0-9]+/[0-9]+'), '') "
                            "AS size_model")
COMPOSITION_SPLIT_SQL = _value_sql("composition", "string_split(composition, ',') AS slots")
PICK_COTTON_SQL = _value_sql("composition", f"{_slot_sql('Cotton', [0, 1])} AS slot")
PICK_POLYESTER_SQL = _value_sql("composition", f"{_slot_sql('Polyester', [0, 1])} AS slot")
PICK_SPANDEX_SQL = _value_sql("composition", f"{_slot_sql('Spandex', [1, 2, 3])} AS slot")
PICK_ELASTERELL_SQL = _value_sql("composition", f"{_slot_sql('Elasterell-P', [1])} AS slot")
PERCENT_TO_FRACTION_SQL = " UNION ALL ".join(
    f"SELECT composition, '{m}' AS material, slot, "
    f"TRY_CAST(nullif(regexp_extract(slot, '[0-9]+'), '') AS DOUBLE) / 100.0 AS share, rows "
    f"FROM (SELECT composition, {_slot_sql(w, pos)} AS slot, count(*) AS rows "
    f"FROM scrape_details GROUP BY composition) WHERE slot IS NOT NULL"
    for m, (w, pos) in T.MATERIAL_SLOTS.items())
SKU_SPLIT_SQL = _value_sql("product_id", "left(product_id, greatest(length(product_id) - 3, 0)) "
                           "AS style_id", "right(product_id, 3) AS color_id")
DROP_NULL_KEYS_SQL = "SELECT * FROM scrape_details WHERE product_id IS NOT NULL"
DROP_RAW_COLUMNS_SQL = ("SELECT * EXCLUDE (composition, product_safety, size, "
                        "more_sustainable_materials) FROM scrape_details")
STAMP_RUN_SQL = """
SELECT run_ts, strftime(run_ts, '%Y-%m-%d %H:%M:%S') AS scrapy_datetime,
       CAST(strftime(run_ts, '%Y%m%d%H%M%S') AS BIGINT) AS run_id
FROM (SELECT DISTINCT run_ts FROM crawl_runs)
"""


def _shares_sql(prefix: str = "") -> str:
    return ", ".join(
        f"TRY_CAST(nullif(regexp_extract({_slot_sql(w, pos)}, '[0-9]+'), '') AS DOUBLE) / 100.0 "
        f"AS {prefix}{m}" for m, (w, pos) in T.MATERIAL_SLOTS.items())


_SHARES_SQL = _shares_sql()
MATERIAL_COLUMNS_SQL = (f"SELECT run_ts, product_id, {_SHARES_SQL} "
                        f"FROM scrape_details WHERE product_id IS NOT NULL")
MATERIAL_MAX_SQL = (f"SELECT run_ts, product_id, max(cotton) AS cotton, max(polyester) AS polyester, "
                    f"max(spandex) AS spandex, max(elasterell) AS elasterell "
                    f"FROM ({MATERIAL_COLUMNS_SQL}) GROUP BY run_ts, product_id")
FILL_MISSING_SHARES_SQL = (f"SELECT run_ts, product_id, coalesce(cotton, 0.0) AS cotton, "
                           f"coalesce(polyester, 0.0) AS polyester, coalesce(spandex, 0.0) AS spandex, "
                           f"coalesce(elasterell, 0.0) AS elasterell FROM ({MATERIAL_MAX_SQL})")
MATERIAL_JOIN_BACK_SQL = f"""
WITH s AS (SELECT *, {_shares_sql('_')} FROM scrape_details
           WHERE product_id IS NOT NULL)
SELECT * EXCLUDE (_cotton, _polyester, _spandex, _elasterell),
       coalesce(max(_cotton) OVER w, 0.0) AS cotton, coalesce(max(_polyester) OVER w, 0.0) AS polyester,
       coalesce(max(_spandex) OVER w, 0.0) AS spandex,
       coalesce(max(_elasterell) OVER w, 0.0) AS elasterell
FROM s WINDOW w AS (PARTITION BY run_ts, product_id)
"""
DISTINCT_ROWS_SQL = "SELECT *, count(*) AS copies FROM scrape_details GROUP BY ALL"
SNAPSHOT_PROJECTION_SQL = (f"SELECT {', '.join(SNAPSHOT_COLUMNS)} "
                           f"FROM ({C.CLEAN_PRODUCTS_SQL})")
