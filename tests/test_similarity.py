"""Groups of nearly equal pages, on page contents made up for the test."""

from datetime import datetime

import numpy as np

from shoptrail.operators import similarity as S


def test_pages_that_differ_from_the_smallest_of_their_bucket_stay_together(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    near = words[:150] + [f"v{i}" for i in range(50)]
    pages = {"a": words, "b": near, "c": [*near[:-1], "other"], "d": [f"u{i}" for i in range(200)]}
    rows = [(datetime(2024, 1, 1), k, i, k, " ".join(v), "9.99", ["x"], ["y"]) for i, (k, v) in enumerate(pages.items())]
    content = spark.createDataFrame(rows, "run_ts timestamp, url string, page_id long, article string, name string, "
                                          "price_text string, swatches array<string>, items array<string>")
    monkeypatch.setattr(S, "visible_content", lambda parsed: parsed)
    found = S.near_duplicate_pages(content).collect()
    assert sorted((r["url"], r["group_pages"]) for r in found) == [("b", 2), ("c", 2)]


def test_links_join_just_the_similar_rows():
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 3, (120, 6))
    near = (rows[:, None] == rows[None]).sum(2) >= 5

    def groups(pairs):
        group = np.arange(len(rows))
        for i, j in pairs:
            group[group == group[j]] = group[i]
        return {frozenset(np.flatnonzero(group == g).tolist()) for g in group}

    links = S.joining_links(rows, 5)
    assert all(near[i, j] for i, j in links)
    assert groups(links) == groups(np.argwhere(near)) and len(links) == len(rows) - len(groups(links))
