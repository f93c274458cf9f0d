"""Trial sales against reference SQL, and held-out accuracy of the expected sales."""

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from shoptrail.operators import trials as TR
from shoptrail.plans import trials
from shoptrail.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(trials.competitor_price_gap, TR.COMPETITOR_PRICE_GAP_SQL),
                                     (trials.attribute_sales, TR.ATTRIBUTE_SALES_SQL)])
def test_trial_job_matches_reference(spark, scale, job, sql):
    data_dir = os.path.join(data_root(), scale)
    assert_same(job(spark, data_dir), duck(data_dir), sql, 6)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_expected_sales_beat_the_mean_and_one_price_is_best(spark, scale):
    sales = tables.trial_sales(spark, os.path.join(data_root(), scale))
    prices, errors = TR.best_price(sales)
    found = errors.first()
    print(found)
    assert found["test_error"] <= found["baseline_error"]
    rows = {}
    for r in prices.collect():
        assert r["expected_units"] >= 0
        rows.setdefault(r["product_id"], []).append((-r["expected_revenue"], r["offer_price"], r["is_best"]))
    assert all([best for _, _, best in sorted(x)] == [True] + [False] * (len(x) - 1) for x in rows.values())


def test_best_price_of_no_and_of_single_offers(spark):
    sales = tables.trial_sales(spark, os.path.join(data_root(), "odd"))
    assert TR.best_price(sales.where("false"))[0].count() == 0
    assert TR.best_price(sales.where("offer_price > 0 AND units_sold > 0").limit(1))[0].count() == 1
