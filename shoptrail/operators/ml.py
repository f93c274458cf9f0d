"""Models over the current assortment: material profiles, prices, markdowns.

Training and scoring run on Spark ML; the driver only holds model
parameters (k centres, coefficients), whose size is set by the parameters,
not by the data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators import history as H
from shoptrail.schemas import MATERIALS
from shoptrail.session import cut_lineage

# ---------------------------------------------------------------- material profiles


def _nearest(centres) -> F.Column:
    """Index of the nearest centre (ties to the lower index) as a column expression."""
    d2 = [sum((F.col(m) - F.lit(float(c[j]))) ** 2 for j, m in enumerate(MATERIALS))
          for c in centres]
    best = F.lit(0)
    best_d = d2[0]
    for i in range(1, len(d2)):
        closer = d2[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, d2[i]).otherwise(best_d)
    return best


def material_clusters(latest: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster products by their four material shares (k-means, Lloyd-refined).

    Spark ML's k-means|| gives the start; Lloyd steps then run until the
    assignment is stable, so every product sits at a nearest centre and every
    centre is the mean of its products.  An emptied cluster is re-seeded with
    the product farthest from its centre.
    """
    points = cut_lineage(H.product_material_shares(latest))
    distinct = points.select(*MATERIALS).distinct().count()
    k = max(1, min(k, distinct))
    vec = VectorAssembler(inputCols=MATERIALS, outputCol="features").transform(points)
    if k == 1:
        means = points.agg(*[F.avg(m) for m in MATERIALS]).first()
        centres = [[float(x or 0) for x in means]]
    else:
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(vec)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centres) < k:
        extra = points.select(*MATERIALS).distinct().limit(k).collect()
        for r in extra:
            if len(centres) >= k:
                break
            cand = [float(r[m]) for m in MATERIALS]
            if cand not in centres:
                centres.append(cand)
    while k > 1:
        assigned = points.withColumn("cluster", _nearest(centres))
        stats = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(
            *[F.avg(m).alias(m) for m in MATERIALS]).collect()}
        new = [[float(stats[i][m]) for m in MATERIALS] if i in stats else centres[i]
               for i in range(len(centres))]
        empty = [i for i in range(len(centres)) if i not in stats]
        if empty:
            dist = sum((F.col(m) - F.element_at(F.array(*[F.lit(float(c[j])) for c in centres]),
                                                F.col("cluster") + 1)) ** 2
                       for j, m in enumerate(MATERIALS))
            far = (assigned.withColumn("_d", dist).orderBy(F.col("_d").desc(), "product_id")
                   .limit(len(empty)).collect())
            for i, r in zip(empty, far):
                new[i] = [float(r[m]) for m in MATERIALS]
        moved = points.where(_nearest(new) != _nearest(centres)).limit(1).count()
        centres = new
        if not moved and not empty:  # every centre is now the mean of its products
            break
    final = points.withColumn("cluster", _nearest(centres).cast("int"))
    table = F.array(*[F.struct(*[F.lit(float(c[j])).alias(m) for j, m in enumerate(MATERIALS)])
                      for c in centres])
    centre = F.element_at(table, F.col("cluster") + 1)
    return final.select("product_id", "cluster",
                        *[centre[m].alias(f"c_{m}") for m in MATERIALS])


# ---------------------------------------------------------------- price model

CATEGORICAL = ["product_name", "fit", "color_name", "size_model"]


def _split_by_style(style: str, seed: int, test_share: float = 0.2) -> F.Column:
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(style)), F.lit(10000)) / F.lit(10000.0)
    return F.when(u < test_share, F.lit("test")).otherwise(F.lit("train"))


def price_training_rows(latest: DataFrame) -> DataFrame:
    """One row per priced product: features of its cheapest row, label its price."""
    priced = latest.where(F.col("product_price").isNotNull())
    # Ties at the lowest price go to the smallest attributes, whatever the row order.
    best = F.min(F.struct("product_price", "style_id", *CATEGORICAL, *MATERIALS))
    g = priced.groupBy("product_id").agg(best.alias("_f"))
    return g.select("product_id", F.col("_f.product_price").alias("price"), *[F.col(f"_f.{c}").alias(c)
                                             for c in ["style_id", *CATEGORICAL, *MATERIALS]])


def _price_pipeline(seed: int) -> Pipeline:
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
              for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + MATERIALS,
                                  outputCol="features"))
    # Absolute loss and shallow trees: a few odd prices do not pull the trees.
    stages.append(GBTRegressor(featuresCol="features", labelCol="price", lossType="absolute",
                               maxIter=30, maxDepth=3, minInstancesPerNode=3, stepSize=0.3,
                               seed=seed))
    return Pipeline(stages=stages)


SHRINK_STEPS = [0.0, 0.25, 0.5, 0.75, 1.0]
CV_FOLDS = 5


def _median(df: DataFrame) -> float:
    return df.select(F.percentile("price", 0.5)).first()[0]


def _out_of_fold(train: DataFrame, seed: int) -> DataFrame:
    """Out-of-fold tree predictions for every training row, folds by style.

    Each row carries the median of the folds it was not in, so a shrink share
    can be scored against that median later.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("style_id")), F.lit(CV_FOLDS))
    train = train.withColumn("_fold", fold)
    parts = []
    for k in range(CV_FOLDS):
        fit_part, val_part = train.where(F.col("_fold") != k), train.where(F.col("_fold") == k)
        if fit_part.isEmpty() or val_part.isEmpty():
            continue
        base = _median(fit_part)
        pred = _price_pipeline(seed).fit(fit_part).transform(val_part)
        parts.append(pred.select("style_id", "price", "prediction", F.lit(base).alias("base")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _t_critical(df: int, z: float = 1.6448536) -> float:
    """Upper 5% point of Student's t with ``df`` degrees of freedom.

    Cornish-Fisher expansion around the normal point ``z``; within 0.5% of the
    exact value from three degrees of freedom up.
    """
    return (z + (z ** 3 + z) / (4 * df) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * df ** 2)
            + (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / (384 * df ** 3))


def _choose_shrink(oof: DataFrame) -> float:
    """Largest gain over the median that holds up across styles.

    For every share, the per-style sum of (error with the share) minus (error
    of the median alone) is averaged over styles; styles, not rows, are the
    unit, since rows of one style move together.  A share is taken only when
    a one-sided paired t-test at the 5% level finds that mean below zero;
    otherwise the model keeps the median.
    """
    if oof is None:
        return 0.0
    dev = F.col("prediction") - F.col("base")
    zero = F.abs(F.col("base") - F.col("price"))
    per_style = oof.groupBy("style_id").agg(
        *[F.sum(F.abs(F.col("base") + F.lit(lam) * dev - F.col("price")) - zero).alias(f"d{i}")
          for i, lam in enumerate(SHRINK_STEPS)])
    stats = per_style.agg(F.count(F.lit(1)).alias("n"),
                          *[F.avg(f"d{i}").alias(f"m{i}") for i in range(len(SHRINK_STEPS))],
                          *[F.stddev_samp(f"d{i}").alias(f"s{i}") for i in range(len(SHRINK_STEPS))]
                          ).first()
    n = stats["n"]
    if n < 2:
        return 0.0
    best, best_gain = 0.0, 0.0
    for i, lam in enumerate(SHRINK_STEPS):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"] or 0.0
        if mean is None or lam == 0.0:
            continue
        if mean + _t_critical(n - 1) * sd / math.sqrt(n) < 0.0 and mean < best_gain:
            best, best_gain = lam, mean
    return best


def predict_prices(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` (as ``price_training_rows`` gives them) with ``predicted_price`` by a saved model."""
    median, shrink = rows.sparkSession.read.parquet(f"{model_path}/blend").select("median", "shrink").first()
    trees = PipelineModel.load(f"{model_path}/trees")
    predicted = F.lit(median) + F.lit(shrink) * (F.col("prediction") - F.lit(median))
    return trees.transform(rows.fillna("(none)", subset=CATEGORICAL)).withColumn("predicted_price", predicted)


def price_model(latest: DataFrame, model_path: str, seed: int = 11):
    """Fit a price model; return predictions and held-out metrics.

    Styles, not products, are split 80/20 by a seeded hash, so no style is in
    both sets.  The prediction is the training median plus a share ``lam`` of
    the boosted trees' deviation from it.  ``lam`` is chosen on out-of-fold
    predictions over training styles only (five folds by style), and a share
    above zero must beat the median significantly across styles; features
    without price signal thus fall back to the median.  The
    metric row compares the test mean absolute error with that of predicting
    the training median.
    """
    rows = price_training_rows(latest).withColumn("split", _split_by_style("style_id", seed))
    filled = cut_lineage(rows.fillna("(none)", subset=CATEGORICAL))
    train = filled.where(F.col("split") == "train")
    lam = _choose_shrink(_out_of_fold(train, seed))
    median = _median(train)
    _price_pipeline(seed).fit(train).save(f"{model_path}/trees")
    latest.sparkSession.createDataFrame([(median, lam)], "median double, shrink double").write.parquet(f"{model_path}/blend")
    scored = cut_lineage(predict_prices(filled, model_path).select("product_id", "split", "price", "predicted_price"))
    test = scored.where(F.col("split") == "test")
    metrics = test.agg(F.avg(F.abs(F.col("predicted_price") - F.col("price"))).alias("mae"),
                       F.avg(F.abs(F.lit(median) - F.col("price"))).alias("baseline_mae"),
                       F.count(F.lit(1)).alias("test_rows"),
                       F.lit(lam).alias("shrink"))
    return scored.select("product_id", "split", "predicted_price"), metrics


# ---------------------------------------------------------------- markdown propensity

# Only features whose meaning does not drift with time: the split is by time,
# so running counts (slots seen, changes so far) would put every test row
# outside the range the model was fitted on.
FEATURES = ["price_to_peak", "price_to_first", "at_peak", "changed_now", "since_change_share"]


def propensity_examples(observations: DataFrame, markdowns: DataFrame) -> DataFrame:
    """Per (product, slot): features from observations up to that slot and the label."""
    per = (observations.groupBy("product_id", "run_slot")
           .agg(F.min("price").alias("price"), F.max(F.size("fits")).alias("fits")))
    w = Window.partitionBy("product_id").orderBy("run_slot")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("price").over(w)
    per = per.select(
        "product_id", "run_slot", "price", F.col("fits").cast("double").alias("fits"),
        F.max("price").over(upto).alias("_peak"),
        F.first("price", ignorenulls=True).over(upto).alias("_first"),
        F.row_number().over(w).cast("double").alias("slot_index"),
        F.when(prev.isNotNull() & F.col("price").isNotNull() & (prev != F.col("price")), 1)
        .otherwise(0).alias("_chg"),
        F.lead("run_slot").over(w).alias("next_slot"))
    per = per.withColumn("_last_chg", F.max(F.when(F.col("_chg") == 1, F.col("slot_index")))
                         .over(upto))
    cut_slots = (markdowns.select("product_id", F.col("started_at"))
                 .withColumn("next_slot", H.T.run_slot("started_at"))
                 .select("product_id", "next_slot").distinct()
                 .withColumn("_next_cut", F.lit(1.0)))
    per = per.join(cut_slots, ["product_id", "next_slot"], "left")
    to_peak = F.coalesce(F.col("price") / F.col("_peak"), F.lit(1.0))
    since = F.coalesce(F.col("slot_index") - F.col("_last_chg"), F.col("slot_index"))
    return per.select(
        "product_id", "run_slot", "next_slot",
        F.coalesce("price", F.lit(0.0)).alias("price"),
        to_peak.alias("price_to_peak"),
        F.coalesce(F.col("price") / F.col("_first"), F.lit(1.0)).alias("price_to_first"),
        (to_peak >= 1.0).cast("double").alias("at_peak"),
        (since == 0).cast("double").alias("changed_now"),
        (since / F.col("slot_index")).alias("since_change_share"),
        "slot_index", since.alias("slots_since_change"),
        F.coalesce("fits", F.lit(0.0)).alias("fits"),
        F.coalesce("_next_cut", F.lit(0.0)).alias("label"))


def markdown_propensity(observations: DataFrame, markdowns: DataFrame, model_path: str):
    """Logistic model of 'marked down in the next present slot'; scores and test AUC."""
    ex = cut_lineage(propensity_examples(observations, markdowns))
    slots = [r.run_slot for r in ex.select("run_slot").distinct().orderBy("run_slot").collect()]
    cutoff = slots[min(len(slots) - 1, int(math.ceil(len(slots) * 0.8)))] if slots else None
    labelled = ex.where(F.col("next_slot").isNotNull())
    train = labelled.where(F.col("run_slot") < F.lit(cutoff)) if cutoff is not None else labelled
    test = labelled.where(F.col("run_slot") >= F.lit(cutoff)) if cutoff is not None else labelled
    assembler = VectorAssembler(inputCols=[c for c in FEATURES], outputCol="features")
    # Markdowns are rare and come in a few sale slots: a firm L2 penalty keeps
    # the few positives from fixing the coefficients.
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    model.save(model_path)
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    latest = Window.partitionBy("product_id").orderBy(F.col("run_slot").desc())
    current = ex.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
    scored = model.transform(current).select(
        "product_id", "run_slot",
        F.get(vector_to_array("probability"), 1).alias("score"))
    return scored, auc
