"""Choosing articles, price response and markdown patterns, each against a plain computation."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest

from compare import assert_same, duck
from conftest import data_root
from shoptrail.operators import assortment as AS
from shoptrail.operators import clean as C
from shoptrail.operators import elasticity as E
from shoptrail.operators import markdowns as M
from shoptrail.plans import history, trials
from shoptrail.schemas import MATERIALS, PRODUCT_HISTORY, TRIAL_SALES

START = dt.datetime(2024, 1, 1, 10)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(trials.offers_during_markdowns, M.OFFERS_DURING_MARKDOWNS_SQL), (history.time_to_markdown, M.TIME_TO_MARKDOWN_SQL),
                                     (history.late_corrections, C.LATE_CORRECTIONS_SQL)])
def test_markdown_job_matches_reference(spark, scale, job, sql):
    data_dir = os.path.join(data_root(), scale)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def made_sales(spark, rows):
    """Made-up offers: (half day, shop, product_id, price, units)."""
    return spark.createDataFrame([(i, START + dt.timedelta(hours=12 * t), shop, p, price, units) for i, (t, shop, p, price, units) in enumerate(rows)], TRIAL_SALES)


def made_latest(spark, rows):
    """Made-up snapshot rows: (product_id, type, fit, colour, materials)."""
    return spark.createDataFrame([(p, p[:7], p[7:], name, color, fit, 20.0, None, None, *[float(m in materials) for m in MATERIALS], "2024-01-01 08:00:00")
                                  for p, name, fit, color, materials in rows], PRODUCT_HISTORY)


@pytest.mark.parametrize("in_memory", [AS.FEW_PROFILES, 0])
def test_each_article_chosen_adds_most(spark, monkeypatch, in_memory):
    monkeypatch.setattr(AS, "FEW_PROFILES", in_memory)
    rng = random.Random(4)
    articles = {f"{i:010}": (rng.choice("ab"), rng.choice(["x", "y", None]), rng.choice(["p", "q", "r", None])) for i in range(40)}
    revenue = {p: rng.choice([0, 5, 10, rng.randint(1, 99)]) for p in articles}
    latest = made_latest(spark, [(p, *a, "") for p, a in articles.items()] + [("9999999001", "a", "x", "p", "")])
    sales = made_sales(spark, [(0, "s", p, 1.0, r) for p, r in revenue.items()] + [(0, "s", "0000000000", None, 5), (0, "s", "8888888001", 1.0, 5)])

    def alike(p, q):
        return 1 if p == q else sum(a == b and a is not None for a, b in zip(articles[p], articles[q])) / 4

    def captured(chosen):
        return sum(r * max((alike(p, q) for q in chosen), default=0) for p, r in revenue.items())

    chosen, n = [], 30 if in_memory else 6
    for r in AS.starting_assortment(sales, latest, n).orderBy("rank").collect():
        gains = {p: captured([*chosen, p]) - captured(chosen) for p in articles if p not in chosen}
        assert r["gain"] == pytest.approx(gains[r["product_id"]]) and r["gain"] == pytest.approx(max(gains.values()))
        chosen.append(r["product_id"])
        assert r["captured"] == pytest.approx(captured(chosen) / sum(revenue.values()))
        assert r["revenue"] == revenue[r["product_id"]] and r["rank"] == len(chosen)
    assert len(chosen) == n
    assert AS.starting_assortment(sales.where("product_id < '0000000003'"), latest, 5).count() == 3
    assert AS.starting_assortment(sales.limit(0), latest).count() == 0


def test_elasticity_equals_dense_least_squares(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        product, t, shop = f"{i % 9:010}", int(rng.integers(0, 6)), f"s{rng.integers(0, 2)}"
        price = float(rng.choice([10, 12, 15]))
        rows.append((t, shop, product, price, int(rng.poisson(40 / price + t))))
    rows += rows[:20] + [(1, "s0", "0000000020", 10.0, 4), (2, "s0", "0000000020", 10.0, 6)] + [(1, "s0", "0000000001", -1.0, 4)]
    types = {f"{i:010}": "ab"[i % 2] for i in range(9)} | {"0000000020": "one price"}
    found = {r["product_name"]: r for r in E.price_elasticity(made_sales(spark, rows), made_latest(spark, [(p, t, "f", "c", "") for p, t in types.items()])).collect()}
    assert set(found) == {"a", "b", "one price"}
    for name in "ab":
        mine = [r for r in rows if types[r[2]] == name and r[3] > 0]
        groups, times = sorted({(r[1], r[2]) for r in mine}), sorted({r[0] for r in mine})
        dense = np.array([[math.log(r[3])] + [float((r[1], r[2]) == g) for g in groups] + [float(r[0] == t) for t in times] for r in mine])
        units = np.array([float(r[4]) for r in mine])
        slope = np.linalg.lstsq(dense, units, rcond=None)[0][0]
        r = found[name]
        assert r["offers"] == len(mine) and r["mean_units"] == pytest.approx(units.mean())
        assert r["slope"] == pytest.approx(slope, rel=1e-9) and r["elasticity"] == pytest.approx(slope / units.mean(), rel=1e-9)
    assert found["one price"]["slope"] is None and found["one price"]["elasticity"] is None


def test_stretches_equal_all_ways_to_cut():
    rng = np.random.default_rng(6)
    for n in range(0, 10):
        for penalty in (0.01, 0.05, 0.5):
            values = np.repeat(rng.normal(0, 0.3, n), rng.integers(1, 4, n))[:n] + rng.choice([0, 0.05], n)
            ways = []
            for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
                edges = [0, *cuts, n]
                parts = [values[a:b] for a, b in itertools.pairwise(edges)]
                ways.append((sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), len(parts), cuts))
            least = min((w[0] for w in ways), default=0)
            best = min(((count, cuts) for cost, count, cuts in ways if cost <= least + 1e-9), default=(0, ()))
            assert M.best_stretches(values, penalty) == ([0, *best[1]] if n else [])


def test_regimes_cover_every_slot_once(spark, sf0001):
    trend = [r for r in history.price_trend_by_fit(spark, sf0001).collect() if r["median_price"]]
    regimes = history.price_regimes(spark, sf0001).collect()
    for fit in {r["fit"] for r in trend}:
        mine = sorted((r["regime"], r["from_slot"], r["to_slot"], r["slots"], r["level"]) for r in regimes if r["fit"] == fit)
        prices = {r["run_slot"]: r["median_price"] for r in trend if r["fit"] == fit}
        covered = [[s for s in sorted(prices) if a <= s <= b] for _, a, b, _, _ in mine]
        assert sum(covered, []) == sorted(prices) and [len(c) for c in covered] == [m[3] for m in mine]
        for slots, m in zip(covered, mine):
            assert m[4] == pytest.approx(math.exp(np.mean([math.log(prices[s]) for s in slots])))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_markdown_attributes_equal_plain_counts(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    items, styles = {}, {}
    for r in history.latest_snapshot(spark, data_dir).collect():
        mine = items.setdefault(r["product_id"], set())
        mine |= {f"{n}={r[c]}" for n, c in (("type", "product_name"), ("fit", "fit"), ("color", "color_name")) if r[c] is not None}
        mine |= {f"material={m}" for m in MATERIALS if (r[m] or 0) > 0}
        styles.setdefault(r["product_id"], set()).add(r["style_id"])
    marked = {r["product_id"] for r in history.markdown_events(spark, data_dir).collect()} & set(items)
    sets = {}
    for p, mine in items.items():
        for k in range(1, len(mine) + 1):
            for s in itertools.combinations(sorted(mine), k):
                sets.setdefault(" & ".join(s), set()).add(p)
    share = len(marked) / len(items)
    want = {s: (len(ps), len(set().union(*(styles[p] for p in ps))), len(ps & marked), pytest.approx(len(ps & marked) / len(ps)),
                pytest.approx(len(ps & marked) / len(ps) / share) if marked else None) for s, ps in sets.items() if 50 * len(ps) >= len(items)}
    assert {r[0]: tuple(r)[1:] for r in history.markdown_attributes(spark, data_dir).collect()} == want
