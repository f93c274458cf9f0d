"""Queries without reference SQL: laws, held-out accuracy and brute-force versions."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from shoptrail.operators import history as H
from shoptrail.operators import ml as M
from shoptrail.operators import pages as P
from shoptrail.plans import analysis
from shoptrail.schemas import MATERIALS
from shoptrail.sources import tables


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def latest(spark, sf):
    return H.latest_snapshot(H.repair_history(tables.product_history(spark, sf)))


def test_material_clusters_laws(spark, sf):
    lat = latest(spark, sf)
    got = M.material_clusters(lat).collect()
    points = {r.product_id: [r[m] for m in MATERIALS]
              for r in H.product_material_shares(lat).collect()}
    centres = {}
    for r in got:
        centres[r.cluster] = [r[f"c_{m}"] for m in MATERIALS]
    members = {}
    for r in got:
        members.setdefault(r.cluster, []).append(points[r.product_id])
    assert len(got) == len(points)
    assert set(members) == set(range(len(centres)))
    for c, pts in members.items():
        mean = [sum(p[j] for p in pts) / len(pts) for j in range(len(MATERIALS))]
        assert mean == pytest.approx(centres[c], abs=1e-6)
    for r in got:
        p = points[r.product_id]
        d = {c: math.dist(p, v) for c, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_price_model_beats_median_on_held_out_styles(spark, sf):
    path = tempfile.mkdtemp(prefix="shoptrail-model-") + "/m"
    preds, metrics = M.price_model(latest(spark, sf), path)
    m = metrics.first()
    assert m.test_rows > 0
    assert m.mae <= m.baseline_mae
    rows = preds.collect()
    assert {r.split for r in rows} == {"train", "test"}
    again = M.predict_prices(M.price_training_rows(latest(spark, sf)), path).collect()
    assert {r.product_id: r.predicted_price for r in again} == {r.product_id: r.predicted_price for r in rows}


def test_markdown_propensity_scores_and_auc(spark, sf):
    obs = H.price_observations(H.repair_history(tables.product_history(spark, sf)))
    marks = H.markdown_events(H.price_changes(obs))
    scores, auc = M.markdown_propensity(obs, marks, tempfile.mkdtemp(prefix="shoptrail-prop-") + "/m")
    rows = scores.collect()
    assert len({r.product_id for r in rows}) == len(rows)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert auc is None or auc >= 0.5


def test_swatch_components_equal_union_find(spark, sf):
    got = {r.product_id: r for r in analysis.swatch_components(spark, sf).collect()}
    parsed = P.parse_pages(P.page_dedup(tables.page_archive(spark, sf)).where(P.is_product_page()))
    sw = P.color_swatches(parsed).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in parsed.select("url").collect():
        find(r.url.split("productpage.")[1][:-5])
    for r in sw:
        if r.product_id is not None:
            a, b = find(r.url.split("productpage.")[1][:-5]), find(r.product_id)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {n: min(g) for g in groups.values() for n in g}
    assert {k: v.component for k, v in got.items()} == want
    for g in groups.values():
        for n in g:
            assert got[n].size == len(g)
            assert got[n].style_mismatch == (len({x[:7] for x in g}) > 1)


def test_products_of_one_profile_form_one_cluster(spark, sf):
    same = latest(spark, sf).withColumns({m: F.lit(0.25) for m in MATERIALS})
    got = M.material_clusters(same).collect()
    assert {(r["cluster"], *(r[f"c_{m}"] for m in MATERIALS)) for r in got} == {(0, *[0.25] * len(MATERIALS))}


def test_run_report_counts_the_usable_pages_of_every_run(spark):
    from shoptrail.plans.catalog import run_report
    small = os.path.join(data_root(), "sf0.001")
    want = {r["run_ts"]: r["count"] for r in P.page_winners(tables.page_archive(spark, small)).groupBy("run_ts").count().collect()}
    assert {r["run_ts"]: r["usable_pages"] for r in run_report(spark, small).collect()} == want
