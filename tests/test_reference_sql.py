"""Queries against their DuckDB reference SQL, on the sf0.01 and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, bag, duck
from conftest import data_root
from shoptrail.operators import clean as C
from shoptrail.operators import history as H
from shoptrail.plans import catalog, history
from shoptrail.sources import tables


def test_approx_quantiles_within_rank_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    approx = {r.fit: r for r in history.approx_price_quantiles(spark, data_dir).collect()}
    latest = H.latest_snapshot(H.repair_history(tables.product_history(spark, data_dir)))
    prices = {}
    for r in H._product_prices(latest, ["fit"]).collect():
        prices.setdefault(r.fit, []).append(r.price)
    for fit, values in prices.items():
        values.sort()
        n = len(values)
        row = approx[fit]
        assert row.products == n
        for q, got in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert got in values
            want_rank = q * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == got]
            assert min(abs(i - want_rank) for i in ranks) <= max(1, 0.01 * n) + 1


def test_approx_distinct_within_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    approx = history.approx_distinct_products(spark, data_dir).collect()
    con = duck(data_dir)
    exact = dict(
        (r[0], (r[1], r[2])) for r in con.sql(
            "WITH r AS (" + H.REPAIRED_HISTORY_SQL + ") SELECT date_trunc('day', "
            "try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S')) + CASE WHEN hour(try_strptime("
            "scrapy_datetime, '%Y-%m-%d %H:%M:%S')) >= 12 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR "
            "END AS s, count(DISTINCT product_id), count(DISTINCT style_id) FROM r GROUP BY s"
        ).fetchall())
    for r in approx:
        p, s = exact[r.run_slot]
        assert abs(r.products - p) <= max(1, 0.02 * p)
        assert abs(r.styles - s) <= max(1, 0.02 * s)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unified_history_is_the_three_sources(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    out = catalog.unified_history(spark, data_dir).cache()
    con = duck(data_dir)
    cols = [c for c in out.columns if c != "source"]
    legacy = out.where(F.col("source") == "legacy").select(*cols)
    assert_same(legacy, con, catalog.HISTORY_LOAD_SQL)
    fresh = ("SELECT CAST(strftime(run_ts, '%Y%m%d%H%M%S') AS BIGINT) AS run_id, "
             + ", ".join(cols[1:]) + f" FROM ({C.CLEAN_PRODUCTS_SQL})")
    assert_same(out.where(F.col("source") == "details").select(*cols), con, fresh)
    runs = tables.crawl_runs(spark, data_dir)
    done = runs.join(catalog.finished_runs(runs), "run_ts", "left_semi")
    archive, _, _, _ = catalog.crawl_snapshot(done, tables.page_archive(spark, data_dir))
    got = out.where(F.col("source") == "archive").select(*cols).collect()
    assert bag(got) == bag(archive.select(*cols).collect())
    assert set(r.source for r in out.select("source").distinct().collect()) <= {
        "legacy", "details", "archive"}
