"""Single pipeline steps: feed rules against DuckDB SQL, page steps against the fused jobs."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, bag, duck
from conftest import data_root
from shoptrail.functions import text as T
from shoptrail.operators import collect as CL
from shoptrail.operators import pages as P
from shoptrail.operators import steps as S
from shoptrail.plans import crawl, steps
from shoptrail.sources import tables

CASES = [
    (steps.price_cast, S.PRICE_CAST_SQL),
    (steps.normalize_name, S.NORMALIZE_NAME_SQL),
    (steps.normalize_color, S.NORMALIZE_COLOR_SQL),
    (steps.normalize_fit, S.NORMALIZE_FIT_SQL),
    (steps.size_number, S.SIZE_NUMBER_SQL),
    (steps.size_model, S.SIZE_MODEL_SQL),
    (steps.composition_split, S.COMPOSITION_SPLIT_SQL),
    (steps.pick_cotton, S.PICK_COTTON_SQL),
    (steps.pick_polyester, S.PICK_POLYESTER_SQL),
    (steps.pick_spandex, S.PICK_SPANDEX_SQL),
    (steps.pick_elasterell, S.PICK_ELASTERELL_SQL),
    (steps.percent_to_fraction, S.PERCENT_TO_FRACTION_SQL),
    (steps.sku_split, S.SKU_SPLIT_SQL),
    (steps.drop_null_keys, S.DROP_NULL_KEYS_SQL),
    (steps.drop_raw_columns, S.DROP_RAW_COLUMNS_SQL),
    (steps.stamp_run, S.STAMP_RUN_SQL),
    (steps.material_columns, S.MATERIAL_COLUMNS_SQL),
    (steps.material_max, S.MATERIAL_MAX_SQL),
    (steps.fill_missing_shares, S.FILL_MISSING_SHARES_SQL),
    (steps.material_join_back, S.MATERIAL_JOIN_BACK_SQL),
    (steps.distinct_rows, S.DISTINCT_ROWS_SQL),
    (steps.snapshot_projection, S.SNAPSHOT_PROJECTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_reference(spark, scale, job, sql):
    data_dir = os.path.join(data_root(), scale)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed(spark, request):
    data_dir = os.path.join(data_root(), request.param)
    return data_dir, crawl.parsed_archive(spark, data_dir, cut=True)


def test_filled_attribute_rows_equal_fused_variant_rows(parsed):
    _, pages = parsed
    fused = CL.variant_attributes(pages).select(
        "run_ts", "url", "product_name", "price_text", "pos", "product_id", "composition", "fit",
        "product_safety", "size", "more_sustainable_materials")
    stepwise = S.attach_page_fields(pages).withColumn(
        "composition", T.strip_part_labels("composition"))
    assert bag(stepwise.collect()) == bag(fused.collect())


def test_unfilled_rows_pad_short_lists_with_null(parsed):
    _, pages = parsed
    rows = S.attribute_rows(pages)
    sizes = (P.description_items(pages)
             .select("run_ts", "url", "item_pos", F.size("vals").alias("n")))
    joined = rows.join(sizes, ["run_ts", "url", "item_pos"])
    bad = joined.where((F.col("pos") < F.col("n")) != F.col("value").isNotNull())
    assert bad.count() == 0
    filled = S.forward_fill(rows).join(sizes, ["run_ts", "url", "item_pos"])
    assert filled.where((F.col("n") > 0) & F.col("value").isNull()).count() == 0


def test_zipped_listing_equals_collected_listing(spark, parsed):
    data_dir, pages = parsed
    listing = CL.collect_listing(tables.crawl_runs(spark, data_dir), pages)
    urls = CL.listing_pages(tables.crawl_runs(spark, data_dir), pages).select(
        "run_ts", "category_url", F.col("listing_url").alias("url"))
    via_runs = listing.join(urls, ["run_ts", "category_url"]).select(
        "run_ts", "url", "pos", "product_id", "product_category", "product_name", "product_price")
    zipped = S.positional_zip(S.listing_fields(pages))
    got = bag(zipped.join(via_runs.select("run_ts", "url").distinct(), ["run_ts", "url"])
              .select(*via_runs.columns).collect())
    assert got == bag(via_runs.collect())


def test_first_match_is_position_zero_of_selected_elements(parsed):
    _, pages = parsed
    firsts = S.first_match(pages).select("run_ts", "url", "selector", "text")
    zero = P.html_select(pages).where(F.col("pos") == 0).select("run_ts", "url", "selector", "text")
    assert bag(firsts.collect()) == bag(zero.collect())


def test_color_left_join_keeps_every_visit(spark, parsed):
    data_dir, pages = parsed
    listing = CL.collect_listing(tables.crawl_runs(spark, data_dir), pages)
    joined = S.color_left_join(listing, pages)
    visits = CL.variant_fanout(listing, pages).select("run_ts", "seed_id", "url").distinct()
    printed = (P.description_items(pages).where(F.col("label") == "Art. No.")
               .select("run_ts", "url").distinct())
    want = visits.join(printed, ["run_ts", "url"]).count()
    assert joined.count() == want
    assert joined.select("run_ts", "seed_id", "url").distinct().count() == want


def test_union_by_name_holds_both_sides(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = steps.union_by_name(spark, data_dir)
    counts = {r.origin: r["count"] for r in out.groupBy("origin").count().collect()}
    assert counts["feed"] == tables.scrape_details(spark, data_dir).count()
    assert counts["archive"] == crawl.collect_details(spark, data_dir).count()
    assert out.where((F.col("origin") == "archive") & F.col("loaded_at").isNotNull()).count() == 0


def test_product_urls_flag_archived_pages(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = steps.product_url(spark, data_dir).collect()
    archived = {(r.run_ts, r.url) for r in P.page_winners(tables.page_archive(spark, data_dir))
                .select("run_ts", "url").collect()}
    assert out and all(r.archived == ((r.run_ts, r.url) in archived) for r in out)
    assert all(r.url == f"{T.SHOP_BASE_URL}productpage.{r.product_id}.html" for r in out)


def test_price_token_and_part_labels_on_pages(spark):
    data_dir = os.path.join(data_root(), "odd")
    for r in steps.price_token(spark, data_dir).collect():
        if r.price is not None:
            assert r.price in r.price_text and len(r.price.replace(".", "")) >= 2
    for r in steps.strip_part_labels(spark, data_dir).collect():
        assert all(lab not in (r.stripped or "") for lab in T.PART_LABELS)


def test_snapshot_append_reads_back_the_cleaned_feed(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = steps.snapshot_append(spark, data_dir)
    want = steps.snapshot_projection(spark, data_dir)
    assert bag(out.drop("run_id").collect()) == bag(want.collect())
