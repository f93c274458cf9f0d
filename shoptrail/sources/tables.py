"""Readers for the crawl tables stored as Parquet below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, projecting it onto its declared schema.

    The projection is a plain ``select`` of named, cast columns, so Catalyst
    still prunes unused columns and pushes filters into the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_runs")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_archive")


def scrape_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_details")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_history")


def trial_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_sales")
