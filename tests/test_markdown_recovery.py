"""The per-product recovery scan against a brute-force search over every later change."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.operators import history as H

BASE = dt.datetime(2025, 1, 1)


def brute(rows, min_cut):
    out = {}
    for i, (pid, at, old, new, rel) in enumerate(rows):
        if rel is None or rel > -min_cut:
            continue
        later = [a for (p, a, _, n, _) in rows if p == pid and a > at and n is not None and n >= old]
        out[(pid, at)] = min(later) if later else None
    return out


# Made-up price paths: a few price levels, repeated times and a missing new price.
change = st.tuples(st.sampled_from(["p1", "p2"]), st.integers(0, 12),
                   st.sampled_from([10.0, 20.0, 25.0, 30.0]),
                   st.one_of(st.none(), st.sampled_from([10.0, 15.0, 20.0, 25.0, 30.0])))


@settings(max_examples=200, deadline=None)
@given(st.lists(change, max_size=25))
def test_scan_equals_brute_force(raw):
    rows = []
    for pid, hour, old, new in raw:
        rel = None if new is None else (new - old) / old
        rows.append((pid, BASE + dt.timedelta(hours=hour), old, new, rel))
    pdf = pd.DataFrame(rows, columns=["product_id", "observed_at", "old_price", "new_price",
                                      "rel_change"])
    pdf["observed_at"] = pd.to_datetime(pdf["observed_at"])
    got = {}
    for _, group in pdf.groupby("product_id"):
        res = H._recoveries(0.2)(group.copy())
        for r in res.itertuples():
            got[(r.product_id, r.started_at.to_pydatetime())] = (
                None if pd.isna(r.ended_at) else r.ended_at.to_pydatetime())
    want = brute(rows, 0.2)
    assert set(got) == set(want)
    assert got == want


def test_spark_markdowns_on_built_changes(spark):
    # Made-up changes: a cut, a further cut, a partial rise and a full recovery.
    rows = [("a", BASE, 30.0, 20.0), ("a", BASE + dt.timedelta(hours=12), 20.0, 15.0),
            ("a", BASE + dt.timedelta(hours=24), 15.0, 25.0),
            ("a", BASE + dt.timedelta(hours=36), 25.0, 30.0),
            ("b", BASE, 10.0, 5.0)]
    df = spark.createDataFrame([(p, t, o, n, (n - o) / o) for p, t, o, n in rows],
                               "product_id string, observed_at timestamp, old_price double, "
                               "new_price double, rel_change double")
    got = {(r.product_id, r.started_at): r.ended_at for r in H.markdown_events(df).collect()}
    assert got == {("a", BASE): BASE + dt.timedelta(hours=36),
                   ("a", BASE + dt.timedelta(hours=12)): BASE + dt.timedelta(hours=24),
                   ("b", BASE): None}
