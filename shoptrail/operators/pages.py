"""The fetch log: one usable page per run and URL, parsed once.

``page_dedup`` keeps, per ``(run_ts, url)``, the usable fetch (status 200 and
a body) with the latest ``fetched_at``, ties to the larger ``page_id``.  It is a
single aggregation whose partial (map-side) step already drops the losing
repeats of a page, so repeated fetches are mostly discarded before the shuffle.

``parse_pages`` then runs the HTML tokenizer once per kept page with every
selector this project needs; everything after it works on the small parsed
rows, never on HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.functions.html import Scope, Selector, select_elements

# The product list of a category page: its first <ul class="products-listing small">.
LISTING_SCOPE = Scope("ul", "products-listing small", "exact")

# Every element the project reads from shop pages.
PAGE_SELECTORS = [
    # Category listing pages.
    Selector("total", "h2", "load-more-heading", "token", first=True, text=False,
             keep=("data-total",)),
    Selector("listing", "ul", "products-listing small", "exact", first=True, text=False, keep=()),
    Selector("tiles", "article", "hm-product-item", "token", within=LISTING_SCOPE, text=False,
             keep=("data-articlecode", "data-category")),
    Selector("tile_names", "a", "link", "token", within=LISTING_SCOPE, keep=()),
    Selector("tile_prices", "span", "price regular", "exact", within=LISTING_SCOPE, keep=()),
    # Product pages.
    Selector("swatches_active", "a", "filter-option miniature active", "exact", text=False,
             keep=("data-articlecode", "data-color")),
    Selector("swatches", "a", "filter-option miniature", "exact", text=False,
             keep=("data-articlecode", "data-color")),
    Selector("headline", "h1", "primary product-item-headline", "exact", first=True, keep=()),
    Selector("price_box", "div", "primary-row product-item-price", "exact", first=True, keep=()),
    Selector("items", "div", "pdp-description-list-item", "token", keep=()),
    # The same blocks as the attribute rows read them: every gap between elements ends a line.
    Selector("item_lines", "div", "pdp-description-list-item", "token", keep=(), blank="\n"),
]

# Both prices that a listed tile may show.
TILE_PRICE_SELECTORS = [
    Selector("regular_prices", "span", "price regular", "exact", within=LISTING_SCOPE, keep=()),
    Selector("sale_prices", "span", "price sale", "exact", within=LISTING_SCOPE, keep=()),
]

PAGE_KEYS = ["run_ts", "url"]


def is_usable(status="http_status", html="html") -> Column:
    return (F.col(status) == 200) & F.col(html).isNotNull()


def is_product_page(url="url") -> Column:
    return F.col(url).contains("productpage.")


def is_category_page(url="url") -> Column:
    return ~F.col(url).contains("?") & ~F.col(url).contains("productpage.")


def page_dedup(archive: DataFrame) -> DataFrame:
    """One usable page per (run_ts, url) with the count of all its fetches."""
    usable = is_usable()
    order = F.when(usable, F.struct("fetched_at", "page_id"))
    best = F.max_by(F.struct("page_id", "fetched_at", "html"), order)
    out = (archive.select("run_ts", "url", "page_id", "fetched_at", "http_status", "html")
           .groupBy("run_ts", "url")
           .agg(best.alias("_best"), F.count(F.lit(1)).alias("fetches"))
           .where(F.col("_best").isNotNull()))
    return out.select("run_ts", "url", "_best.page_id", "_best.fetched_at", "_best.html",
                      "fetches")


PAGE_DEDUP_SQL = """
WITH f AS (SELECT run_ts, url, count(*) AS fetches FROM page_archive GROUP BY ALL),
u AS (SELECT run_ts, url, page_id, fetched_at, html,
             row_number() OVER (PARTITION BY run_ts, url ORDER BY fetched_at DESC, page_id DESC) AS r
      FROM page_archive WHERE http_status = 200 AND html IS NOT NULL)
SELECT u.run_ts, u.url, u.page_id, u.fetched_at, u.html, f.fetches
FROM u JOIN f USING (run_ts, url) WHERE u.r = 1
"""


def page_winners(archive: DataFrame) -> DataFrame:
    """Chosen fetch per (run_ts, url) without its body: ids and fetch counts only."""
    order = F.when(F.col("_usable"), F.struct("fetched_at", "page_id"))
    return (archive.select("run_ts", "url", "page_id", "fetched_at",
                           is_usable().alias("_usable"))
            .groupBy("run_ts", "url")
            .agg(F.max_by(F.struct("page_id", "fetched_at"), order).alias("_best"),
                 F.count(F.lit(1)).alias("fetches"))
            .where(F.col("_best").isNotNull())
            .select("run_ts", "url", "_best.page_id", "_best.fetched_at", "fetches"))


def parse_pages(pages: DataFrame, selectors=PAGE_SELECTORS) -> DataFrame:
    """Parsed form of deduplicated pages: keys, ids and one array per selector."""
    cols = [c for c in ("run_ts", "url", "page_id", "fetched_at", "fetches", "html")
            if c in pages.columns]
    return select_elements(pages.select(*cols), selectors)


# ---------------------------------------------------------------- views of parsed pages

def _first(arr: str) -> Column:
    return F.get(F.col(arr), 0)


def _attr(element: Column, name: str) -> Column:
    return F.try_element_at(element["attrs"], F.lit(name))


def integer_text(text: Column) -> Column:
    """Text holding one integer (spaces around allowed) as a long, else null."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("long"))


def listing_total(parsed: DataFrame) -> DataFrame:
    """Announced total of each category page and the one-request listing URL."""
    cats = parsed.where(is_category_page())
    total = integer_text(_attr(_first("total"), "data-total"))
    return (cats.select("run_ts", "url", total.alias("total"))
            .withColumn("page_size_url", T.listing_url("url", "total")))


def product_header(parsed: DataFrame) -> DataFrame:
    """Headline name and price text of every product page."""
    prods = parsed.where(is_product_page())
    price_text = _first("price_box")["text"]
    return prods.select("run_ts", "url", _first("headline")["text"].alias("name"),
                        price_text.alias("price_text"), T.price_token(price_text).alias("price"))


def swatch_array(active="swatches_active", others="swatches") -> Column:
    """Active swatches first, then the others, as (product_id, color_name, is_active)."""
    def as_rows(arr, flag):
        return F.transform(F.col(arr), lambda e: F.struct(
            _attr(e, "data-articlecode").alias("product_id"),
            _attr(e, "data-color").alias("color_name"),
            F.lit(flag).alias("is_active")))
    return F.concat(as_rows(active, True), as_rows(others, False))


def color_swatches(parsed: DataFrame) -> DataFrame:
    """Colour swatches of every product page, active group first."""
    prods = parsed.where(is_product_page())
    return (prods.select("run_ts", "url", F.posexplode(swatch_array()).alias("pos", "s"))
            .select("run_ts", "url", F.col("pos").cast("int"), "s.product_id", "s.color_name",
                    "s.is_active"))


def item_array(items="items") -> Column:
    """Description blocks as (label, vals): the first text line, then the others."""
    def one(e):
        lines = T.split_lines(e["text"])
        return F.struct(F.get(lines, 0).alias("label"),
                        F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("vals"))
    return F.transform(F.col(items), one)


def description_items(parsed: DataFrame) -> DataFrame:
    """Label and value lines of each product page's description blocks."""
    prods = parsed.where(is_product_page())
    return (prods.select("run_ts", "url", F.posexplode(item_array()).alias("item_pos", "it"))
            .select("run_ts", "url", F.col("item_pos").cast("int"), "it.label", "it.vals"))


def html_select(parsed: DataFrame, selectors=PAGE_SELECTORS) -> DataFrame:
    """Generic element rows: one per (page, selector, match) with text and attributes."""
    names = [s.name for s in selectors]
    tagged = F.array(*[F.struct(F.lit(n).alias("selector"), F.col(n).alias("found"))
                       for n in names])
    per_selector = parsed.select("run_ts", "url", F.explode(tagged).alias("_s"))
    return (per_selector.select("run_ts", "url", "_s.selector",
                                F.posexplode("_s.found").alias("pos", "e"))
            .select("run_ts", "url", "selector", F.col("pos").cast("int"), "e.text", "e.attrs",
                    F.col("e.idx").alias("element_idx"), F.col("e.last").alias("last_descendant")))
