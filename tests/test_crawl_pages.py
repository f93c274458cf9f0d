"""Crawl runs over hand-built and given archives: dedup, listing, snapshot rows and page audits."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import bag
from shoptrail.operators import collect as CL
from shoptrail.operators import pages as P
from shoptrail.plans import crawl
from shoptrail.plans.catalog import crawl_snapshot
from shoptrail.schemas import CRAWL_RUNS, PAGE_ARCHIVE
from shoptrail.sources import tables
from test_html import LISTING, PRODUCT

RUN = dt.datetime(2024, 1, 1, 8, 0)
BASE = "https://www2.shop.example/en_us/"
CATEGORY = BASE + "men/jeans.html"


def archive(spark):
    # Made-up fetch log: the category page, its full listing, one product page
    # fetched twice (the later fetch wins) and a failed fetch.
    rows = [
        (1, RUN, CATEGORY, RUN, 200, LISTING, "c0"),
        (2, RUN, CATEGORY + "?page-size=72", RUN, 200, LISTING, "c0"),
        (3, RUN, BASE + "productpage.0000042001.html", RUN, 200, "<h1>old</h1>", "c0"),
        (4, RUN, BASE + "productpage.0000042001.html", RUN + dt.timedelta(minutes=1), 200,
         PRODUCT, "c0"),
        (5, RUN, BASE + "productpage.0000042002.html", RUN, 503, None, "c0"),
    ]
    return spark.createDataFrame(rows, PAGE_ARCHIVE)


def runs(spark):
    return spark.createDataFrame([(1, RUN, "c0", [CATEGORY], RUN, RUN, "complete", 5)], CRAWL_RUNS)


def test_page_dedup_keeps_latest_usable_fetch(spark):
    pages = P.page_dedup(archive(spark)).collect()
    by_url = {r.url: r for r in pages}
    assert by_url[BASE + "productpage.0000042001.html"].page_id == 4
    assert by_url[BASE + "productpage.0000042001.html"].fetches == 2
    assert BASE + "productpage.0000042002.html" not in by_url


def test_listing_rows_are_zipped_by_position(spark):
    parsed = P.parse_pages(P.page_dedup(archive(spark)))
    rows = CL.collect_listing(runs(spark), parsed).orderBy("pos").collect()
    assert [(r.product_id, r.product_category, r.product_name, r.product_price) for r in rows] == [
        ("0000042001", "slim", "Slim Jeans", "$ 29.99"),
        ("0000043001", "loose", "Loose Jeans", None)]
    shift = CL.listing_shift_report(runs(spark), parsed).first()
    assert (shift.ids, shift.prices, shift.first_shift_pos) == (2, 1, 0)


def test_snapshot_row_from_pages(spark):
    snap, rejects, parsed, listing = crawl_snapshot(runs(spark), archive(spark))
    rows = [tuple(r) for r in snap.collect()]
    assert rows == [(20240101080000, "0000042001", "0000042", "001", "slim_jeans",
                     "light_blue_washed", "slim_fit", 24.99, "187", "31/32", 0.7, 0.65, 0.02, 0.0,
                     "2024-01-01 08:00:00")]
    details = CL.collect_details(listing, parsed)
    assert details.count() == 2
    reasons = {(r.url.rsplit("/", 1)[-1], r.reason) for r in rejects.collect()}
    assert ("productpage.0000043001.html", "missing") in reasons
    assert ("productpage.0000042002.html", "missing") in reasons


def test_variant_fanout_keeps_every_visit(spark):
    parsed = P.parse_pages(P.page_dedup(archive(spark)))
    listing = CL.collect_listing(runs(spark), parsed)
    visits = CL.variant_fanout(listing, parsed).orderBy("variant_id").collect()
    assert [(v.seed_id, v.variant_id) for v in visits] == [
        ("0000042001", "0000042001"), ("0000042001", "0000042002")]


def test_description_items_and_variant_rows(spark):
    parsed = P.parse_pages(P.page_dedup(archive(spark)))
    items = P.description_items(parsed).orderBy("item_pos").collect()
    assert [i.label for i in items] == ["Fit", "Composition", "Size", "Art. No."]
    rows = CL.variant_attributes(parsed).orderBy("pos").collect()
    assert [r.composition for r in rows] == ["Cotton 70%, Polyester 20%, Modal 8%, Spandex 2%",
                                            "Polyester 65%, Cotton 35%"]
    assert [r.fit for r in rows] == ["Slim fit", "Slim fit"]
    assert rows[0].page_article == "0000042001"


def test_html_select_over_real_pages(spark, sf0001):
    """The tokenizer reads the archive of the smallest scale without errors."""
    from shoptrail.plans.crawl import parsed_archive
    parsed = parsed_archive(spark, sf0001)
    assert parsed.where(F.col("parse_error").isNotNull()).count() == 0
    heads = P.product_header(parsed)
    assert heads.where(F.col("name").isNull()).count() < heads.count()


def test_runs_processed_together_equal_runs_processed_apart(spark, sf0001):
    all_runs = tables.crawl_runs(spark, sf0001)
    archive_rows = tables.page_archive(spark, sf0001)
    stamps = sorted({r.run_ts for r in all_runs.select("run_ts").distinct().collect()})
    assert len(stamps) >= 2
    pair = stamps[:2]
    together, rejects, _, _ = crawl_snapshot(all_runs.where(F.col("run_ts").isin(pair)),
                                             archive_rows)
    apart = []
    for ts in pair:
        snap, _, _, _ = crawl_snapshot(all_runs.where(F.col("run_ts") == ts), archive_rows)
        apart.extend(snap.collect())
    got = together.collect()
    assert got and bag(got) == bag(apart)


# Made-up product page whose parts can be left out one by one.
PARTS = {
    "no_headline": '<h1 class="primary product-item-headline">Slim Jeans</h1>',
    "no_price": '<div class="primary-row product-item-price">$ 24.99</div>',
    "no_swatches": '<a class="filter-option miniature" data-articlecode="0000042001" data-color="Black"></a>',
    "no_composition": '<div class="pdp-description-list-item">\n<dt>Composition</dt>\n<dd>Cotton 100%</dd></div>',
    "no_article_number": '<div class="pdp-description-list-item">\n<dt>Art. No.</dt>\n<dd>0000042001</dd></div>',
}
EXTRA_LABEL = '<div class="pdp-description-list-item">\n<dt>fit</dt>\n<dd>Slim</dd></div>'


def listing_page(ids, total="36", name="products-listing small"):
    tiles = "".join(f'<article class="hm-product-item" data-articlecode="{i}"></article>' for i in ids)
    return f'<h2 class="load-more-heading" data-total="{total}"></h2><ul class="{name}">{tiles}</ul>'


def test_each_reason_to_reject_a_page(spark):
    other, third = BASE + "men/chinos.html", BASE + "men/shorts.html"
    products = {f"000000{n}001": "".join(p for name, p in PARTS.items() if name != missing)
                for n, missing in enumerate(PARTS, 1)} | {"0000009001": "".join(PARTS.values()) + EXTRA_LABEL}
    bodies = {
        CATEGORY: listing_page([], name="no-list"),  # its list is not needed
        CATEGORY + "?page-size=36": listing_page([*products, "0000077001"], total="none"),  # nor this page's total
        other: listing_page([], total="many"),
        third: listing_page([]),
        third + "?page-size=36": listing_page([], name="no-list"),
    } | {BASE + f"productpage.{i}.html": body for i, body in products.items()} | {BASE + "productpage.0000042001.html": "".join(PARTS.values())}
    rows = [(n, RUN, url, RUN, 200, body, "c0") for n, (url, body) in enumerate(bodies.items())]
    fetched = spark.createDataFrame(rows, PAGE_ARCHIVE)
    manifest = spark.createDataFrame([(1, RUN, "c0", [CATEGORY, other, third], RUN, RUN, "complete", 5)], CRAWL_RUNS)
    wanted = {(other, "no_total"), (third + "?page-size=36", "no_list"), (BASE + "productpage.0000077001.html", "missing"),
              (BASE + "productpage.0000009001.html", "unknown_label")}
    wanted |= {(BASE + f"productpage.{i}.html", reason) for i, reason in zip(products, PARTS)}
    _, rejects, parsed, _ = crawl_snapshot(manifest, fetched)
    assert {(r.url, r.reason) for r in rejects.collect()} == wanted and rejects.count() == len(wanted)

    found = CL.page_lookup(manifest, P.page_dedup(fetched), parsed, *CL.followed_listing(manifest, parsed)).collect()
    lost = BASE + "productpage.0000077001.html"
    assert {r.url: (r.found, r.html) for r in found} == {url: (True, body) for url, body in bodies.items()} | {lost: (False, None)}


def test_run_report_counts_the_rejects(spark, sf0001):
    from shoptrail.plans import catalog
    report = {r.run_ts: r for r in catalog.run_report(spark, sf0001).collect()}
    rejects, pages = {}, {}
    for r in crawl.reject_report(spark, sf0001).collect():
        rejects[r.run_ts] = rejects.get(r.run_ts, 0) + 1
    for r in crawl.page_dedup(spark, sf0001).groupBy("run_ts").count().collect():
        pages[r["run_ts"]] = r["count"]
    assert {ts: (r.rejects, r.usable_pages) for ts, r in report.items()} == {
        ts: (rejects.get(ts, 0), pages.get(ts, 0)) for ts in report}


@pytest.mark.parametrize("job, elements", [
    ("swatch_components", {"swatches_active", "swatches"}),
    ("near_duplicate_pages", {"headline", "price_box", "swatches_active", "swatches", "items"})])
def test_page_jobs_read_only_the_elements_they_use(spark, monkeypatch, sf0001, job, elements):
    from shoptrail.plans import analysis
    read, select = [], P.select_elements
    monkeypatch.setattr(P, "select_elements", lambda pages, selectors: read.append({s.name for s in selectors}) or select(pages, selectors))
    assert getattr(analysis, job)(spark, sf0001).count() > 0
    assert read == [elements]
