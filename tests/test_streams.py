"""Stream jobs end in the same tables as their batch forms, and replays change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import bag
from conftest import data_root
from shoptrail.operators import dims as D
from shoptrail.operators import history as H
from shoptrail.plans.analysis import merge_product_batch, product_table
from shoptrail.sources import tables
from shoptrail.sources.keyed_table import KeyedTable, replace_keys


def split_into_files(df, parts, order_col, folder):
    """Write ``df`` as ``parts`` files named in arrival order, split by ``order_col``."""
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{folder}/part-{i:03d}")
    return folder


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def fresh(name):
    return tempfile.mkdtemp(prefix=f"shoptrail-{name}-")


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_product_dim_batches_in_any_order_give_one_table(spark, sf):
    rows = H.repair_history(tables.product_history(spark, sf))
    parts = [rows.where(F.pmod(F.xxhash64("product_name", "scrapy_datetime"), F.lit(3)) == i)
             for i in range(3)]
    a, b = fresh("dim-a"), fresh("dim-b")
    for i in [0, 1, 2]:
        merge_product_batch(spark, a, parts[i])
    for i in [2, 1, 0, 1]:
        merge_product_batch(spark, b, parts[i])
    ta = product_table(spark, a).read()
    tb = product_table(spark, b).read()
    want = D.dim_from_state(D.dim_state(rows))
    assert bag(ta.collect()) == bag(tb.collect()) == bag(want.collect())


def test_a_merge_writes_only_the_partitions_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), StructType.fromDDL("key long, value string"), F.col("key") % 3)
    table.merge(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "key long, value string"), replace_keys("key"))
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "t").rglob("*.parquet")}
    batch = spark.createDataFrame([(4, "new"), (7, "e")], "key long, value string")
    for _ in range(2):
        table.merge(batch, replace_keys("key"))
        assert {tuple(r) for r in table.read().collect()} == {(1, "a"), (2, "b"), (3, "c"), (4, "new"), (7, "e")} and table.read().count() == 5
    after = {f: f.stat().st_mtime_ns for f in (tmp_path / "t").rglob("*.parquet")}
    assert {f.parent.name for f in before.keys() - after.keys()} == {"part=1"}
    table.merge(batch, lambda old, new: old.where("false"))
    assert {r["key"] for r in table.read().collect()} == {2, 3}
