"""Following a crawl run through its archived pages.

The crawler's nested loop (category -> listing -> listed tile -> colour
swatches -> variant page) becomes equi-joins on ``(run_ts, url)`` against the
parsed pages, which are computed once per run and URL.  All joins carry
``run_ts``, so runs never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.operators import pages as P
from shoptrail.session import cut_lineage

# Description labels and the raw detail columns they fill.
KNOWN_LABELS = {
    "Art. No.": "product_id",
    "Composition": "composition",
    "Fit": "fit",
    "Product safety": "product_safety",
    "Size": "size",
    "More sustainable materials": "more_sustainable_materials",
}
ATTRIBUTE_COLUMNS = list(KNOWN_LABELS.values())


def categories(runs: DataFrame) -> DataFrame:
    """Distinct (run_ts, category_url) of the run manifests."""
    return (runs.select("run_ts", F.explode("category_urls").alias("category_url"))
            .distinct())


def _page(parsed: DataFrame, cols, url_alias="url") -> DataFrame:
    return parsed.select("run_ts", F.col("url").alias(url_alias), *cols)


def listing_pages(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per category of a run: its total, the listing URL and the parsed listing page."""
    cats = categories(runs)
    totals = P.listing_total(parsed).select("run_ts", F.col("url").alias("category_url"),
                                            "total", F.col("page_size_url").alias("listing_url"))
    with_total = cats.join(totals, ["run_ts", "category_url"], "left")
    listing = _page(parsed, ["listing", "tiles", "tile_names", "tile_prices"], "listing_url")
    return with_total.join(listing, ["run_ts", "listing_url"], "left") \
        .withColumn("found", F.col("listing").isNotNull())


def _tile_lists():
    return {
        "ids": F.transform("tiles", lambda e: P._attr(e, "data-articlecode")),
        "cats": F.transform("tiles", lambda e: P._attr(e, "data-category")),
        "names": F.transform("tile_names", lambda e: e["text"]),
        "prices": F.transform("tile_prices", lambda e: e["text"]),
    }


def collect_listing(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Listing rows zipped by position: tile id, category, name and price text."""
    pages = listing_pages(runs, parsed).where(F.size(F.col("listing")) > 0)
    lists = _tile_lists()
    zipped = F.arrays_zip(lists["ids"].alias("product_id"), lists["cats"].alias("product_category"),
                          lists["names"].alias("product_name"),
                          lists["prices"].alias("product_price"))
    return (pages.select("run_ts", "category_url", F.posexplode(zipped).alias("pos", "z"))
            .select("run_ts", "category_url", F.col("pos").cast("int"), "z.product_id",
                    "z.product_category", "z.product_name", "z.product_price"))


def listing_shift_report(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Listing pages whose four tile lists differ in length, with the first shifted tile."""
    pages = listing_pages(runs, parsed).where(F.size(F.col("listing")) > 0)
    lists = _tile_lists()
    no_price = F.transform("tiles", lambda a, i: F.when(
        ~F.exists("tile_prices", lambda p: (p["idx"] > a["idx"]) & (p["idx"] <= a["last"])), i))
    counts = pages.select(
        "run_ts", F.col("listing_url").alias("url"),
        F.size(lists["ids"]).alias("ids"), F.size(lists["cats"]).alias("categories"),
        F.size(lists["names"]).alias("names"), F.size(lists["prices"]).alias("prices"),
        F.array_min(F.array_compact(no_price)).cast("int").alias("first_shift_pos"))
    same = ((F.col("ids") == F.col("categories")) & (F.col("ids") == F.col("names"))
            & (F.col("ids") == F.col("prices")))
    return counts.where(~same)


def listing_price_history(runs: DataFrame, parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Prices on each listed tile beside the price on its product page in the same run.

    ``parsed`` has the listing pages with ``TILE_PRICE_SELECTORS`` too, ``headers`` the
    product pages' prices.  A price belongs to the tile whose element holds it.
    """
    pages = listing_pages(runs, parsed).where(F.size("listing") > 0).select("run_ts", "category_url", "listing_url")
    prices = parsed.select("run_ts", F.col("url").alias("listing_url"), "regular_prices", "sale_prices",
                           F.posexplode("tiles").alias("pos", "tile"))

    def own(column):
        tile = F.col("tile")
        return F.get(F.filter(column, lambda e: (e["idx"] > tile["idx"]) & (e["idx"] <= tile["last"])), 0)["text"]

    tiles = pages.join(prices, ["run_ts", "listing_url"]).select(
        "run_ts", "category_url", F.col("pos").cast("int"), P._attr(F.col("tile"), "data-articlecode").alias("product_id"),
        own("regular_prices").alias("regular_text"), own("sale_prices").alias("sale_text"))
    listed = F.coalesce(T.price_token("sale_text"), T.price_token("regular_text")).try_cast("double")
    on_page = headers.select("run_ts", "url", F.col("price").try_cast("double").alias("page_price"))
    return (tiles.withColumns({"listing_price": listed, "url": T.product_url("product_id")})
            .join(on_page, ["run_ts", "url"], "left").drop("url")
            .withColumn("difference", F.col("page_price") - F.col("listing_price")))


def product_categories(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Listing categories and category URLs whose tiles led to each product of a run."""
    seeds = details.select("run_ts", "seed_id", "product_id").distinct()
    tiles = listing.select("run_ts", F.col("product_id").alias("seed_id"), "product_category", "category_url").distinct()
    return seeds.join(tiles, ["run_ts", "seed_id"]).groupBy("run_ts", "product_id").agg(
        F.array_sort(F.collect_set("product_category")).alias("categories"),
        F.array_sort(F.collect_set("category_url")).alias("category_urls"))


def listing_completeness(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Announced item total of each category against the tiles actually listed."""
    pages = listing_pages(runs, parsed)
    lists = _tile_lists()
    ids = F.filter(lists["ids"], lambda x: x.isNotNull())
    tiles = F.when(F.col("found") & (F.size("listing") > 0), F.size(ids)).otherwise(F.lit(0))
    distinct_ids = F.when(F.col("found") & (F.size("listing") > 0),
                          F.size(F.array_distinct(ids))).otherwise(F.lit(0))
    return pages.select(
        "run_ts", "category_url", F.col("total").alias("announced"),
        tiles.cast("long").alias("tiles"), distinct_ids.cast("long").alias("distinct_ids"),
        (F.col("total") - tiles).alias("gap"), F.col("found"))


def seed_occurrences(listing: DataFrame) -> DataFrame:
    """Listed tiles with an id, one row per listing position."""
    return (listing.where(F.col("product_id").isNotNull())
            .select("run_ts", "category_url", "pos", F.col("product_id").alias("seed_id"),
                    T.product_url("product_id").alias("seed_url")))


def seed_swatches(seeds: DataFrame, parsed: DataFrame) -> DataFrame:
    """Swatches of each distinct seed page: (run_ts, seed_id, pos, product_id, color_name)."""
    pages = _page(parsed, [P.swatch_array().alias("_sw")], "seed_url")
    distinct_seeds = seeds.select("run_ts", "seed_id", "seed_url").distinct()
    return (distinct_seeds.join(pages, ["run_ts", "seed_url"])
            .select("run_ts", "seed_id", F.posexplode("_sw").alias("swatch_pos", "s"))
            .select("run_ts", "seed_id", "swatch_pos", "s.product_id", "s.color_name",
                    "s.is_active"))


def followed_listing(runs: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listing rows and the swatches of their product pages, computed once for jobs that use them repeatedly."""
    listing = cut_lineage(collect_listing(runs, parsed))
    return listing, cut_lineage(seed_swatches(seed_occurrences(listing), parsed))


def variant_fanout(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Seed-to-variant visits: each listed tile with each swatch on its page."""
    seeds = seed_occurrences(listing)
    swatches = seed_swatches(seeds, parsed)
    visits = seeds.join(swatches, ["run_ts", "seed_id"])
    return visits.select("run_ts", "seed_id", F.col("product_id").alias("variant_id"),
                         T.product_url("product_id").alias("url"))


def _label_values(items: Column, label: str) -> Column:
    """Values of the first description block with this label, or null."""
    return F.get(F.filter(items, lambda it: it["label"] == F.lit(label)), 0)["vals"]


def variant_attributes(parsed: DataFrame) -> DataFrame:
    """Attribute rows of every product page, independent of which seeds reached it.

    Row ``pos`` runs up to the longest known label's value count; each label
    gives its pos-th value, else its last one, and null when absent.
    """
    prods = parsed.where(P.is_product_page())
    items = P.item_array("item_lines")
    base = prods.select("run_ts", "url", items.alias("_items"),
                        P._first("headline")["text"].alias("product_name"),
                        P._first("price_box")["text"].alias("price_text"))
    vals = {col: _label_values(F.col("_items"), label) for label, col in KNOWN_LABELS.items()}
    n = F.greatest(*[F.coalesce(F.size(v), F.lit(0)) for v in vals.values()])
    with_vals = base.select("run_ts", "url", "product_name", "price_text",
                            *[v.alias(f"_v_{c}") for c, v in vals.items()], n.alias("_n"))
    rows = with_vals.where(F.col("_n") > 0).withColumn(
        "pos", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))

    def value(c):
        v = F.col(f"_v_{c}")
        return F.get(v, F.least(F.col("pos"), F.size(v) - 1))

    cols = {c: value(c) for c in ATTRIBUTE_COLUMNS}
    cols["composition"] = T.strip_part_labels(cols["composition"])
    return rows.select("run_ts", "url", F.col("pos").cast("int"),
                       T.url_article("url").alias("page_article"),
                       *[cols[c].alias(c) for c in ATTRIBUTE_COLUMNS],
                       "product_name", "price_text")


DETAIL_OUTPUT = ["run_ts", "seed_id", "product_id", "composition", "fit", "product_safety",
                 "size", "more_sustainable_materials", "product_name", "product_price",
                 "color_name", "style_id", "color_id", "scrapy_datetime"]


def collect_details(listing: DataFrame, parsed: DataFrame, swatches: DataFrame | None = None) -> DataFrame:
    """Raw attribute rows: one per seed occurrence, visited variant and attribute line.

    The colour is the seed page's swatch colour of the article number printed
    on the variant page (left join; null when the seed offers no such swatch).
    """
    seeds = seed_occurrences(listing)
    if swatches is None:
        swatches = seed_swatches(seeds, parsed)
    visits = (seeds.join(swatches, ["run_ts", "seed_id"])
              .select("run_ts", "seed_id", T.product_url("product_id").alias("url")))
    attrs = variant_attributes(parsed)
    rows = visits.join(attrs, ["run_ts", "url"])
    colors = swatches.select("run_ts", "seed_id", "product_id", "color_name")
    rows = rows.join(colors, ["run_ts", "seed_id", "product_id"], "left")
    return rows.select(
        "run_ts", "seed_id", "product_id", "composition", "fit", "product_safety", "size",
        "more_sustainable_materials", "product_name",
        T.price_token("price_text").alias("product_price"), "color_name",
        T.style_id("product_id").alias("style_id"), T.color_id("product_id").alias("color_id"),
        T.run_stamp("run_ts").alias("scrapy_datetime"))


# ---------------------------------------------------------------- needed pages and rejects

def needed_pages(runs: DataFrame, parsed: DataFrame, listing: DataFrame, swatches: DataFrame) -> DataFrame:
    """Every (run_ts, url) a run needs, with its kind and whether it was reached as a seed."""
    pages = listing_pages(runs, parsed)
    cats = pages.select("run_ts", F.col("category_url").alias("url"), F.lit("category").alias("kind"))
    lists = (pages.where(F.col("listing_url").isNotNull())
             .select("run_ts", F.col("listing_url").alias("url"), F.lit("listing").alias("kind")))
    seed_urls = seed_occurrences(listing).select("run_ts", F.col("seed_url").alias("url"), F.lit("seed").alias("kind"))
    variants = swatches.where(F.col("product_id").isNotNull()).select("run_ts", T.product_url("product_id").alias("url"),
                               F.lit("variant").alias("kind"))
    return (cats.unionByName(lists).unionByName(seed_urls).unionByName(variants)
            .groupBy("run_ts", "url")
            .agg(F.array_sort(F.collect_set("kind")).alias("kinds")))


def page_lookup(runs: DataFrame, pages: DataFrame, parsed: DataFrame, listing: DataFrame, swatches: DataFrame) -> DataFrame:
    """Needed pages with their chosen archived fetch, or found = false."""
    need = needed_pages(runs, parsed, listing, swatches)
    got = pages.select("run_ts", "url", "page_id", "html")
    return (need.join(got, ["run_ts", "url"], "left")
            .select("run_ts", "url", F.col("page_id").isNotNull().alias("found"),
                    "page_id", "html"))


def reject_report(runs: DataFrame, parsed: DataFrame, listing: DataFrame, swatches: DataFrame) -> DataFrame:
    """Pages a run needed but could not use, one row per reason.

    A category's own page only gives the item total, its one-request listing only the tiles.
    """
    need = needed_pages(runs, parsed, listing, swatches)
    items = P.item_array("item_lines")
    labels = F.transform(items, lambda it: it["label"])
    known = F.array(*[F.lit(x) for x in KNOWN_LABELS])
    art = F.get(F.filter(items, lambda it: it["label"] == F.lit("Art. No.")), 0)["vals"]
    page = parsed.select(
        "run_ts", "url",
        F.lit(True).alias("_found"),
        P.integer_text(P._attr(P._first("total"), "data-total")).isNull().alias("no_total"),
        (F.size("listing") == 0).alias("no_list"),
        (P._first("headline").isNull()).alias("no_headline"),
        T.price_token(P._first("price_box")["text"]).isNull().alias("no_price"),
        (F.size(P.swatch_array()) == 0).alias("no_swatches"),
        (~F.array_contains(labels, F.lit("Composition"))).alias("no_composition"),
        F.coalesce(F.size(art) == 0, F.lit(True)).alias("no_article_number"),
        F.exists(labels, lambda x: ~F.array_contains(known, x)).alias("unknown_label"),
    )
    j = need.join(page, ["run_ts", "url"], "left")
    is_prod = F.array_contains("kinds", "seed") | F.array_contains("kinds", "variant")
    found = F.col("_found").isNotNull()
    checks = [
        ("missing", ~found),
        ("no_total", found & F.array_contains("kinds", "category") & F.col("no_total")),
        ("no_list", found & F.array_contains("kinds", "listing") & F.col("no_list")),
        ("no_headline", found & is_prod & F.col("no_headline")),
        ("no_price", found & is_prod & F.col("no_price")),
        ("no_swatches", found & F.array_contains("kinds", "seed") & F.col("no_swatches")),
        ("no_composition", found & is_prod & F.col("no_composition")),
        ("no_article_number", found & is_prod & F.col("no_article_number")),
        ("unknown_label", found & is_prod & F.col("unknown_label")),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
    return (j.select("run_ts", "url", F.explode(reasons).alias("reason")))
