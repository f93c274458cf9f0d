"""Jobs over the trial sales of our own shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import assortment as AS
from shoptrail.operators import elasticity as E
from shoptrail.operators import markdowns as M
from shoptrail.operators import trials as TR
from shoptrail.plans.crawl import fabric_shares
from shoptrail.plans.history import latest_snapshot, markdown_events, price_observations
from shoptrail.session import cut_lineage, new_work_dir
from shoptrail.sources import tables


def competitor_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.competitor_price_gap(tables.trial_sales(spark, data_dir), price_observations(spark, data_dir))


def attribute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.attribute_sales(tables.trial_sales(spark, data_dir), latest_snapshot(spark, data_dir))


def best_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales per trial price; the held-out error goes to a table beside the baseline's."""
    prices, errors = TR.best_price(tables.trial_sales(spark, data_dir))
    errors.write.json(new_work_dir(spark, "best_price") + "/errors")
    return prices


def starting_assortment(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The few articles to open a shop with, in buying order."""
    return AS.starting_assortment(tables.trial_sales(spark, data_dir), latest_snapshot(spark, data_dir), n)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.price_elasticity(tables.trial_sales(spark, data_dir), latest_snapshot(spark, data_dir))


def offers_during_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.offers_during_markdowns(tables.trial_sales(spark, data_dir), markdown_events(spark, data_dir))


def raw_material_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials to order; articles sold without a known fabric go to a table beside it."""
    needs, unknown = TR.raw_material_needs(tables.trial_sales(spark, data_dir), cut_lineage(fabric_shares(spark, data_dir)))
    unknown.write.parquet(new_work_dir(spark, "raw_material_needs") + "/unknown_fabric")
    return needs
