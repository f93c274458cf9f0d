"""History table writes, validation, dimensions and the swatch graph."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from compare import bag
from conftest import data_root
from shoptrail.operators import clean as C
from shoptrail.operators import dims as D
from shoptrail.operators import history as H
from shoptrail.operators.graph import connected_components
from shoptrail.schemas import SCRAPE_DETAILS
from shoptrail.sources import tables


def test_validation_reasons(spark):
    t = dt.datetime(2025, 3, 17, 8, 0)
    # Made-up feed rows, each with one defect.
    rows = [
        (t, "s", "1007229006", "Cotton 100%", "Slim fit", None, None, None, "\n x", "19.99",
         "Black", "1007229", "006", "2025-03-17 08:10:00", t + dt.timedelta(hours=1)),
        (t, "s", None, None, None, None, None, None, "x", "19.99", None, None, None,
         "2025-03-17 08:10:00", t),
        (t, "s", "923741001", None, None, None, None, None, "x", "abc", "Red", "0923741", "001",
         "17/03/2025", t),
        (t, "s", "1007229006", None, None, None, None, None, "x", "19.99", "Red", "1007229", "006",
         "2025-03-17 08:10:00", t + dt.timedelta(hours=30)),
    ]
    df = spark.createDataFrame(rows, SCRAPE_DETAILS)
    got = [(r.reasons, r.valid) for r in C.validate_details(df).collect()]
    assert got == [
        ([], True),
        (["no_color", "null_product_id"], False),
        (["bad_article", "bad_price", "bad_stamp", "split_mismatch"], False),
        (["late"], True),
    ]


def test_clean_products_ignores_fan_out_and_partitioning(spark):
    sf = os.path.join(data_root(), "sf0.01")
    details = tables.scrape_details(spark, sf)
    once = bag(C.clean_products(details).collect())
    doubled = details.unionByName(details).repartition(13, "composition")
    assert bag(C.clean_products(doubled).collect()) == once
    deduped = C.dedup_details(details).drop("seeds", "copies", "first_loaded_at") \
        .withColumn("seed_id", F.lit("x"))
    assert bag(C.clean_products(deduped).collect()) == once


def test_scd2_merge_equals_full_rebuild(spark):
    sf = os.path.join(data_root(), "sf0.01")
    rows = H.repair_history(tables.product_history(spark, sf))
    early = rows.where(F.col("scrapy_datetime") < "2025-03-10")
    late = rows.where(F.col("scrapy_datetime") >= "2025-03-10")
    state1 = D.merge_scd_state(spark.createDataFrame([], D.SCD_STATE_SCHEMA), early)
    dim1 = D.scd_versions(state1)
    state2 = D.merge_scd_state(state1, late)
    merged = D.merge_scd(dim1, state2, late)
    full = D.scd_versions(D.scd_state(rows))
    assert bag(merged.collect()) == bag(full.collect())


def test_connected_components_on_a_chain_and_isolated_node(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y")], "src string, dst string")
    nodes = spark.createDataFrame([("z",)], "node string")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z"}
