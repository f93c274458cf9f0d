"""How sales respond to price, free of article, shop and time effects."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.trials import usable_offer

#: Share of the squared prices up to which what the constants leave of them is rounding.
ROUNDING = 1e-12


class Sums:
    """What the regression needs to know of offers: sums that add up over tasks.

    ``between`` and the columns of ``sides`` are the normal equations of the half days'
    constants once every shop and article's mean is taken away.
    """

    def __init__(self, times: int):
        self.between, self.sides = np.zeros((times, times)), np.zeros((times, 2))
        self.totals = np.zeros(5)  # offers, pieces, squared prices, and squares and products about the means

    def add_article(self, cells: pd.DataFrame) -> None:
        """One article in one shop: a row per half day with its offers, and sums of x, y, x x and x y."""
        at, count = cells["time"].to_numpy(), cells["offers"].to_numpy(float)
        sums = cells[["x", "y"]].to_numpy(float)
        offers = count.sum()
        means = sums.sum(axis=0) / offers
        self.between[at, at] += count
        self.between[np.ix_(at, at)] -= np.outer(count, count) / offers
        self.sides[at] += sums - np.outer(count, means)
        squares = cells["xx"].sum()
        self.totals += [offers, sums[:, 1].sum(), squares, squares - offers * means[0] ** 2, cells["xy"].sum() - offers * means[0] * means[1]]

    def slope(self) -> float | None:
        """Pieces sold more per unit of x; nothing if the constants alone explain x."""
        constants = np.linalg.lstsq(self.between, self.sides, rcond=1e-10)[0]
        left, together = self.totals[3:] - self.sides[:, 0] @ constants
        return together / left if left > ROUNDING * self.totals[2] else None


def price_elasticity(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Per product type, the least-squares slope of pieces sold on the logarithm of the price.

    Each shop and article has a constant of its own, and so has each half day.  Taking away
    the means of every shop and article removes the first ones exactly.  What remains are the
    half days' constants, whose equations are as many as the trial has half days.  Tasks add
    them up article by article, so no type has to fit into one task.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = latest.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    offers = sales.where(usable_offer()).join(names, "product_id").withColumns({"x": F.log("offer_price"), "y": F.col("units_sold").cast("double")})
    calendar = [r["offered_at"] for r in offers.select("offered_at").distinct().orderBy("offered_at").collect()]
    times = sales.sparkSession.createDataFrame(list(enumerate(calendar)), "time int, at timestamp_ntz")
    cells = (offers.join(F.broadcast(times), F.col("offered_at").eqNullSafe(F.col("at")))
             .groupBy("product_name", "shop", "product_id", "time")
             .agg(F.count(F.lit(1)).alias("offers"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
                  F.sum(F.col("x") * F.col("y")).alias("xy")))
    keys, size = ["product_name", "shop", "product_id"], len(calendar)

    def add_up(batches):
        sums = {}
        for rows in batches:
            for name, shop_article in zip(rows["product_name"], rows["cells"]):
                sums.setdefault(name, Sums(size)).add_article(pd.DataFrame([tuple(c.values()) for c in shop_article], columns=["time", "offers", "x", "y", "xx", "xy"]))
        yield pd.DataFrame({"product_name": list(sums), "part": [np.concatenate([s.between.ravel(), s.sides.ravel(), s.totals]).tobytes()
                                                                 for s in sums.values()]})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        whole = Sums(size)
        total = np.sum([np.frombuffer(part) for part in rows["part"]], axis=0)
        whole.between, whole.sides, whole.totals = total[:size * size].reshape(size, size), total[size * size:-5].reshape(size, 2), total[-5:]
        slope, mean = whole.slope(), whole.totals[1] / whole.totals[0]
        elasticity = slope / mean if slope is not None and mean else None
        return pd.DataFrame({"product_name": [rows["product_name"].iloc[0]], "offers": [int(whole.totals[0])], "mean_units": [mean],
                             "slope": pd.Series([slope], dtype=object), "elasticity": pd.Series([elasticity], dtype=object)})

    per_article = cells.groupBy(*keys).agg(F.collect_list(F.struct("time", "offers", "x", "y", "xx", "xy")).alias("cells"))
    parts = per_article.select("product_name", "cells").mapInPandas(add_up, "product_name string, part binary")
    return parts.groupBy("product_name").applyInPandas(fit, "product_name string, offers long, mean_units double, slope double, elasticity double")
