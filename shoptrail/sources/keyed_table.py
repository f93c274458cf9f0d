"""Tables kept up to date batch by batch: plain Parquet, partitioned by a value of their keys.

Merging a batch reads and rewrites only the partitions that hold its keys, through
Spark's dynamic partition overwrite.  Merges must give the same rows when a batch
comes again, so a batch repeated after a crash completes whatever was cut short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import text as T
from shoptrail.session import cut_lineage


def by_hash(*keys: str, parts: int = 16) -> Column:
    """One of ``parts`` partitions, for keys that do not come in order of time."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts))


def by_run(run_ts: str = "run_ts") -> Column:
    """A partition per run time, so that a batch of new runs leaves all earlier ones alone."""
    return T.run_id(run_ts)


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema, part: Column):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.part = F.coalesce(part.cast("long"), F.lit(-1).cast("long"))

    def _rows(self) -> DataFrame:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], self.schema).withColumn("part", F.lit(0).cast("long"))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        rows = self.spark.read.schema(f"{columns}, part long").parquet(self.path)
        return rows.where(F.coalesce(*[F.col(c).cast("string") for c in self.schema.names]).isNotNull())

    def read(self) -> DataFrame:
        return self._rows().drop("part")

    def touched_by(self, batch: DataFrame) -> DataFrame:
        """The rows of all partitions that keys of ``batch`` belong to."""
        return self._rows().where(F.col("part").isin(self._parts(batch))).drop("part")

    def _parts(self, batch: DataFrame) -> list[int]:
        return [r["part"] for r in batch.select(self.part.alias("part")).distinct().collect()]

    def merge(self, batch: DataFrame, function: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the partitions that ``batch`` touches by ``function(their rows, batch)``.

        A partition left without rows keeps a blank one, which readers skip.
        """
        parts = self._parts(batch)
        if not parts:
            return
        old = self._rows().where(F.col("part").isin(parts)).drop("part")
        new = cut_lineage(function(old, batch).select(*self.schema.names).withColumn("part", self.part))
        filled = {r["part"] for r in new.select("part").distinct().collect()}
        blank = self.spark.createDataFrame([(p,) for p in parts if p not in filled], "part long")
        (new.unionByName(blank, allowMissingColumns=True).hint("rebalance", "part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path))


def replace_keys(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that puts the batch's rows in place of those with the same keys."""
    return lambda old, new: old.join(new.select(*keys).distinct(), list(keys), "left_anti").unionByName(new.select(*old.columns))


def add_keys(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that only adds rows whose keys are not there yet."""
    return lambda old, new: old.unionByName(new.select(*old.columns).join(old.select(*keys).distinct(), list(keys), "left_anti"))
