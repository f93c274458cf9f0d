"""Price index, range counts, unknown attributes and material needs against plain computations."""

import datetime as dt
import math
import os

import pytest

from conftest import data_root
from shoptrail.operators import levels as L
from shoptrail.operators import trials as TR
from shoptrail.plans import history
from shoptrail.schemas import PRODUCT_HISTORY, TRIAL_SALES

RUN = dt.datetime(2024, 1, 1, 8)


def observed(spark, rows):
    """Made-up history rows: (half day, product_id, price)."""
    stamps = [(RUN + dt.timedelta(hours=12 * t)).strftime("%Y-%m-%d %H:%M:%S") for t, _, _ in rows]
    return spark.createDataFrame([(p, p[:7], p[7:], "jeans", None, "fit", price, None, None, 1.0, 0.0, 0.0, 0.0, s)
                                  for (_, p, price), s in zip(rows, stamps)], PRODUCT_HISTORY)


def test_price_index_follows_each_products_own_changes(spark):
    rows = [(0, "0000001001", 10.0), (0, "0000002001", 20.0), (1, "0000001001", 12.0), (1, "0000003001", 500.0),  # newcomers move nothing
            (3, "0000002001", 10.0), (3, "0000001001", 12.0), (3, "0000001001", 15.0), (3, "0000003001", 1.0),  # misread
            (4, "0000003001", 2.0), (4, "0000001001", float("nan")), (4, "0000002001", None)]
    found = L.competitor_price_index(observed(spark, rows + rows[:3])).orderBy("run_slot").collect()
    assert [(r["products"], r["matched"]) for r in found] == [(2, 0), (2, 1), (3, 2), (1, 1)]
    steps = [1, 1.2, math.sqrt(0.5), 2]
    assert [r["price_index"] for r in found] == pytest.approx([100 * math.prod(steps[:k + 1]) for k in range(4)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_range_counts_are_close(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    slots = {}
    for r in history.price_observations(spark, data_dir).where("run_slot IS NOT NULL").collect():
        slots.setdefault(r["run_slot"], set()).add(r["product_id"])
    found = {(r["from_slot"], r["to_slot"]): r["products"] for r in history.run_sketches(spark, data_dir).collect()}
    exact = {(a, b): len(set().union(*(s for t, s in slots.items() if a <= t <= b))) for a in slots for b in slots if a <= b}
    assert set(found) == set(exact)
    assert sum(abs(found[k] - n) <= (1 if n < 50 else 0.02 * n) for k, n in exact.items()) >= 0.95 * len(exact)


def test_a_new_slot_leaves_other_sketches_alone(spark, tmp_path):
    path = str(tmp_path / "sketches")
    L.add_run_sketches(observed(spark, [(0, "0000001001", 1.0), (1, "0000002001", 1.0)]), path)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "sketches").rglob("*.parquet")}
    L.add_run_sketches(observed(spark, [(2, "0000001001", 1.0), (2, "0000003001", 1.0)]), path)
    after = {f: f.stat().st_mtime_ns for f in (tmp_path / "sketches").rglob("*.parquet")}
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert [r["products"] for r in L.products_between(spark, path).orderBy("from_slot", "to_slot").collect()] == [1, 2, 3, 1, 3, 2]


def test_material_needs_add_up_to_pieces_sold(spark):
    sales = spark.createDataFrame([(i, RUN, "s", p, price, n) for i, (p, price, n) in enumerate(
        [("a", 1.0, 3), ("a", None, 2), ("b", 1.0, 4), ("c", 1.0, 7), ("d", 1.0, None), ("e", 1.0, 1)])], TRIAL_SALES)
    old = RUN - dt.timedelta(days=1)
    fabrics = [(RUN, "a", "cotton", 0.9), (RUN, "a", "wool", 0.6), (old, "a", "silk", 1.0), (RUN, "b", "cotton", 1.0), (RUN, "b", "wool", 0.0),
               (RUN, "d", "cotton", 1.0), (RUN, "e", "cotton", 0.0)]
    needs, unknown = TR.raw_material_needs(sales, spark.createDataFrame(fabrics, "run_ts timestamp_ntz, product_id string, material string, share double"))
    assert {r["material"]: tuple(r)[1:] for r in needs.collect()} == {
        "cotton": (2, pytest.approx(7), pytest.approx(7 / 9)), "wool": (1, pytest.approx(2), pytest.approx(2 / 9))}
    assert {(r["product_id"], r["pieces"]) for r in unknown.collect()} == {("c", 7), ("e", 1)}
