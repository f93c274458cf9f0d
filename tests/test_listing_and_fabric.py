"""Tile prices, categories and fabric shares on built pages and against plain readings."""

import os
from datetime import datetime

import pytest

from compare import bag
from conftest import data_root
from shoptrail.operators import collect as CL
from shoptrail.operators import pages as P
from shoptrail.plans import catalog, crawl
from shoptrail.sources import tables

RUN = datetime(2025, 3, 3, 8)
SHOP = "https://www2.shop.example/en_us"


def built(spark, pages):
    rows = spark.createDataFrame([(RUN, url, html) for url, html in pages], "run_ts timestamp_ntz, url string, html string")
    return P.parse_pages(rows, P.PAGE_SELECTORS + P.TILE_PRICE_SELECTORS)


def test_tile_prices_stay_with_their_tile(spark):
    # A made-up category whose second tile shows no price at all.
    head = '<h2 class="load-more-heading" data-total="3"></h2>'
    tiles = ('<article class="hm-product-item" data-articlecode="0000001001"><span class="price sale">$ 9.99</span>'
             '<span class="price regular">$ 19.99</span></article><article class="hm-product-item" data-articlecode="0000001002">'
             '</article><article class="hm-product-item"><span class="price regular">$ 30.00</span></article>')
    category = f"{SHOP}/men.html"
    first = built(spark, [(category, head)])
    listing_url = P.listing_total(first).first()["page_size_url"]
    parsed = built(spark, [(category, head), (listing_url, f'<ul class="products-listing small">{tiles}</ul>')])
    runs = spark.createDataFrame([(RUN, [category])], "run_ts timestamp_ntz, category_urls array<string>")
    headers = spark.createDataFrame([(RUN, f"{SHOP}/productpage.0000001001.html", "12.99")],
                                    "run_ts timestamp_ntz, url string, price string")
    got = CL.listing_price_history(runs, parsed, headers).orderBy("pos").collect()
    assert [(r["product_id"], r["regular_text"], r["sale_text"], r["listing_price"], r["page_price"]) for r in got] == [
        ("0000001001", "$ 19.99", "$ 9.99", 9.99, 12.99), ("0000001002", None, None, None, None), (None, "$ 30.00", None, 30.0, None)]
    assert got[0]["difference"] == pytest.approx(3.0)


def test_listed_tiles_with_prices_are_those_collected(spark):
    small = os.path.join(data_root(), "sf0.001")
    keys = ["run_ts", "category_url", "pos", "product_id"]
    got = crawl.listing_price_history(spark, small)
    want = crawl.collect_listing(spark, small).where("product_id IS NOT NULL")
    assert bag(got.where("product_id IS NOT NULL").select(*keys).collect()) == bag(want.select(*keys).collect())
    assert got.where("difference IS NOT NULL").count() > 0


def test_snapshot_categories_are_those_of_the_seeds(spark):
    small = os.path.join(data_root(), "sf0.001")
    runs, archive = tables.crawl_runs(spark, small), tables.page_archive(spark, small)
    snapshot, _, parsed, listing = catalog.crawl_snapshot(runs, archive)
    got = catalog.snapshot_categories(spark, small).collect()
    assert bag([r[:-2] for r in got]) == bag(snapshot.collect())
    tiles, seeds = {}, {}
    for r in listing.collect():
        tiles.setdefault((r["run_ts"], r["product_id"]), []).append((r["product_category"], r["category_url"]))
    for r in CL.collect_details(listing, parsed).select("run_ts", "seed_id", "product_id").collect():
        seeds.setdefault((int(r["run_ts"].strftime("%Y%m%d%H%M%S")), r["product_id"]), set()).update(
            tiles[r["run_ts"], r["seed_id"]])
    for r in got:
        found = seeds[r["run_id"], r["product_id"]]
        assert r["categories"] == sorted({c for c, _ in found if c is not None})
        assert r["category_urls"] == sorted({u for _, u in found})
