"""Comparing a Spark result with a DuckDB reference query as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["crawl_runs", "page_archive", "scrape_details", "product_history", "trial_sales"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def bag(rows, digits=9):
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def assert_same(spark_df, con, sql, digits=9):
    cols = spark_df.columns
    got = bag(spark_df.collect(), digits)
    rel = con.sql(sql)
    want_cols = rel.columns
    assert list(want_cols) == list(cols), (want_cols, cols)
    want = bag(rel.fetchall(), digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
                             f"only in spark: {extra}\nonly in reference: {missing}")
