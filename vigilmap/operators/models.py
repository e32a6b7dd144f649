"""Risk classifiers on MLlib: fitting, class probabilities and evaluation.

Inputs are DataFrames with a ``features`` array<double> (see
:mod:`vigilmap.operators.features`) and ``label_code`` (high 0, low 1,
medium 2).  Three estimators are offered:

* ``logistic`` - multinomial logistic regression with an L2 penalty of
  inverse strength C on the summed log-loss (MLlib averages the loss, so its
  regParam is 1 / (C * n)), no internal standardisation, up to 1,000
  iterations.
* ``forest`` - random forest with square-root feature sampling per split,
  nodes of fewer than 5 rows left whole, grown as deep as MLlib allows (30 levels).
* ``boosted`` - three-class gradient-boosted trees: one boosted binary model
  per class (fitted in parallel), whose margins m give class scores
  1 / (1 + exp(-2 m)) normalised to sum to 1.

The trees are grown side by side (:mod:`vigilmap.operators.trees`), or by MLlib
where the training table is too large to send to tasks; MLlib bounds the rows
of a child instead of those of a split node.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilmap.operators import trees as tr
from vigilmap.operators.features import LABELS, code_label
from vigilmap.session import scratch_path, work_root

# Deepest tree MLlib grows.
MAX_TREE_DEPTH = 30

# Independent fits that run at the same time.
FITS_AT_ONCE = 3

DEFAULT_PARAMS = {
    "logistic": {"c": 1.0},
    "forest": {"trees": 300},
    "boosted": {"rounds": 200, "depth": 7, "learning_rate": 0.2},
}

# The setting that a model can be cut short by.
SIZE = {"forest": "trees", "boosted": "rounds"}
SMALLEST_SPLIT_NODE = 5


def to_ml(df: DataFrame, features: str = "features") -> DataFrame:
    """Adds the MLlib vector column ``_x`` and the double label ``_y``."""
    out = df.withColumn("_x", array_to_vector(F.col(features)))
    if "label_code" in df.columns:
        out = out.withColumn("_y", F.col("label_code").cast("double"))
    return out


def estimator(kind: str, params: dict | None = None, n_train: int | None = None, seed: int = 42):
    """An unfitted MLlib estimator of the given kind reading ``_x``/``_y``."""
    p = {**DEFAULT_PARAMS[kind], **(params or {})}
    if kind == "logistic":
        if not n_train:
            raise ValueError("logistic regression needs the training row count")
        return LogisticRegression(featuresCol="_x", labelCol="_y", family="multinomial",
                                  regParam=1.0 / (float(p["c"]) * n_train), elasticNetParam=0.0,
                                  standardization=False, maxIter=1000, tol=1e-6)
    if kind == "forest":
        # Each child keeps at least one row.
        # Deep trees: rows keep their node ids between levels instead of the
        # growing forest being shipped to the tasks at every level, and each
        # pass may split more nodes at once.
        return RandomForestClassifier(featuresCol="_x", labelCol="_y",
                                      numTrees=int(p["trees"]), featureSubsetStrategy="sqrt",
                                      maxDepth=MAX_TREE_DEPTH, minInstancesPerNode=1,
                                      cacheNodeIds=True, checkpointInterval=10,
                                      maxMemoryInMB=1024, seed=seed)
    if kind == "boosted":
        gbt = GBTClassifier(maxIter=int(p["rounds"]), maxDepth=int(p["depth"]),
                            stepSize=float(p["learning_rate"]), seed=seed)
        return OneVsRest(classifier=gbt, featuresCol="_x", labelCol="_y",
                         parallelism=len(LABELS))
    raise ValueError(f"unknown model kind {kind!r}")


def fit(kind: str, train: DataFrame, params: dict | None = None, seed: int = 42):
    """Fits a model of ``kind`` on rows with ``features`` and ``label_code``."""
    if kind == "boosted":
        return fit_boosted(train, {**DEFAULT_PARAMS[kind], **(params or {})}, seed)
    work_root(train.sparkSession)  # tree fits checkpoint node ids there
    data = to_ml(train).select("_x", "_y")
    n = data.count() if kind == "logistic" else None
    return estimator(kind, params, n, seed).fit(data)


def fit_boosted(train: DataFrame, params: dict, seed: int = 42) -> tr.BoostedTrees:
    spark, path = train.sparkSession, scratch_path(train.sparkSession, "boosted")
    rows = with_row_ids(train.select("features", "label_code", F.lit(0).alias("fold")))
    if table := tr.Table.collect(rows):
        settings = {k: v for k, v in params.items() if k != "rounds"}
        tr.boosted_nodes(rows, table, int(params["rounds"]), len(LABELS), settings).write.parquet(path)
        return tr.BoostedTrees.load(spark, path)
    estimator("boosted", params, seed=seed).fit(to_ml(train).select("_x", "_y")).write().save(path)
    return tr.BoostedTrees(tr.saved_mllib_nodes(spark, path, len(LABELS)))


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Adds ``row_id``; the rows are saved, so that it stays."""
    work_root(rows.sparkSession)
    return rows.withColumn("row_id", F.monotonically_increasing_id()).checkpoint()


def held_out(kind: str, rows: DataFrame, fits: list[tr.Fit], seed: int = 42) -> DataFrame:
    """Class probabilities ``p`` of held-out rows: one row per fit (its number),
    size and held-out row, with ``row_id`` and ``label_code``.

    ``rows`` has ``row_id``, ``features``, ``label_code`` and ``fold``.  Settings
    that a fit doesn't name are the usual ones; a logistic fit has the size 0."""
    usual = {k: v for k, v in DEFAULT_PARAMS[kind].items() if k != SIZE.get(kind)}
    fits = [tr.Fit(f.train, f.held, f.sizes, {**usual, **f.params}) for f in fits]
    if kind != "logistic" and (table := tr.Table.collect(rows)):
        if kind == "forest":
            fits = [tr.Fit(f.train, f.held, f.sizes, {"depth": MAX_TREE_DEPTH, "min_rows": SMALLEST_SPLIT_NODE}) for f in fits]
        votes = tr.held_out_votes(kind, rows, table, fits, len(LABELS), seed)
        p = class_shares(F.col("votes")) if kind == "boosted" else F.col("votes")
        return votes.select("fit", "size", "row_id", "label_code", p.alias("p"))

    def one(number: int, fit_: tr.Fit, size: int) -> DataFrame:
        params = fit_.params | ({SIZE[kind]: size} if kind in SIZE else {})
        model = fit(kind, rows.filter(F.col("fold").isin(fit_.train)), params, seed)
        held = rows.filter(F.col("fold").isin(fit_.held))
        return predict(kind, model, held).select(F.lit(number).alias("fit"), F.lit(size).alias("size"), "row_id",
                                                 "label_code", "p")

    return reduce(DataFrame.unionByName, at_once(
        rows.sparkSession, [partial(one, n, f, size) for n, f in enumerate(fits) for size in f.sizes]))


def forest_importances(rows: DataFrame, n_features: int, seed: int = 42) -> list[float]:
    """Share of each feature in what the splits of a forest on ``rows`` gain."""
    rows = with_row_ids(rows.select("features", "label_code", F.lit(0).alias("fold")))
    if table := tr.Table.collect(rows):
        return tr.forest_gains(rows, table, DEFAULT_PARAMS["forest"]["trees"],
                               {"depth": MAX_TREE_DEPTH, "min_rows": SMALLEST_SPLIT_NODE}, len(LABELS), seed)
    found = fit("forest", rows, seed=seed).featureImportances.toArray()
    return [float(v) for v in found[:n_features]]


def at_once(spark: SparkSession, fits: list[Callable]) -> list:
    """Results of independent fits, in their order, run next to each other:
    most of a small fit is waiting for one short job after another."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(lambda fit: fit(), [inheritable_thread_target(spark)(f) for f in fits], chunksize=1)


def class_shares(margins: Column) -> Column:
    """Probabilities from the margins of one-vs-rest boosted models."""
    scores = F.transform(margins, lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m)))
    total = F.aggregate(scores, F.lit(0.0), lambda a, x: a + x)
    return F.transform(scores, lambda x: x / total)


def with_prediction(scored: DataFrame) -> DataFrame:
    """Adds ``predicted_code``: the largest probability in ``p``, ties to the first class."""
    code = F.array_position(F.col("p"), F.array_max(F.col("p"))) - 1
    return scored.withColumn("predicted_code", code.cast("int"))


def predict(kind: str, model, df: DataFrame) -> DataFrame:
    """Adds ``p`` (array of three probabilities), ``predicted_code`` and
    ``predicted_label``."""
    if kind == "boosted":
        scored = (df.withColumn("p", model.margins(df.sparkSession, "features"))
                  .withColumn("p", class_shares(F.col("p"))))
    else:
        scored = model.transform(to_ml(df)).select(*df.columns, vector_to_array(F.col("probability")).alias("p"))
    return with_prediction(scored).withColumn("predicted_label", code_label(F.col("predicted_code")))


def with_class_columns(pred: DataFrame) -> DataFrame:
    """Splits ``p`` into p_high, p_low, p_medium."""
    return pred.select("*", *[F.col("p")[i].alias(f"p_{lab}") for i, lab in enumerate(LABELS)])


def accuracy_row(pred: DataFrame, model_name: str, train_rows: int) -> DataFrame:
    """One row: model, train_rows, test_rows, accuracy and majority_share."""
    per_label = pred.groupBy("label_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_code") == F.col("label_code")).alias("correct"))
    totals = per_label.agg(F.sum("n").alias("test_rows"), F.sum("correct").alias("correct"),
                           F.max("n").alias("top"))
    return totals.select(
        F.lit(model_name).alias("model"), F.lit(train_rows).cast("long").alias("train_rows"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        F.try_divide(F.col("correct").cast("double"), F.col("test_rows")).alias("accuracy"),
        F.try_divide(F.col("top").cast("double"), F.col("test_rows")).alias("majority_share"))


def confusion(pred: DataFrame) -> DataFrame:
    """Counts of (actual, predicted) for all nine label pairs, zeros included."""
    grid = pred.sparkSession.createDataFrame(
        [(a, b) for a in range(len(LABELS)) for b in range(len(LABELS))],
        "label_code int, predicted_code int")
    counts = pred.groupBy("label_code", "predicted_code").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["label_code", "predicted_code"], "left")
            .select(code_label(F.col("label_code")).alias("actual"),
                    code_label(F.col("predicted_code")).alias("predicted"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("row_count")))


def class_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; macro and weighted means;
    and an accuracy row (0 wherever a denominator is 0)."""
    conf = confusion(pred)
    per = conf.groupBy("actual").agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("row_count"))).alias("tp"),
        F.sum("row_count").alias("support"))
    pred_n = conf.groupBy(F.col("predicted").alias("actual")).agg(
        F.sum("row_count").alias("predicted_n"))
    z = F.lit(0.0)
    per = per.join(pred_n, "actual").select(
        F.col("actual").alias("label"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_n")), z)
        .alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), z).alias("recall"),
        F.col("support").cast("long"), F.col("tp"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), z))
    total = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    total.cast("long").alias("support"))
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), total), z)
        .alias("precision"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), total), z)
        .alias("recall"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), total), z).alias("f1"),
        total.cast("long").alias("support"))
    acc = F.coalesce(F.try_divide(F.sum("tp").cast("double"), total), z)
    accuracy = per.agg(F.lit("accuracy").alias("label"), acc.alias("precision"),
                       acc.alias("recall"), acc.alias("f1"), total.cast("long").alias("support"))
    cols = ["label", "precision", "recall", "f1", "support"]
    return (per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))
            .unionByName(accuracy.select(*cols)))


def t_cdf_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with whole degrees of freedom.

    Uses the finite trigonometric series for the probability A(t | v) that
    |T| < t (Abramowitz and Stegun 26.7.3 for odd v, 26.7.4 for even v), so
    the p-value 1 - A is a column expression."""
    theta = F.atan(F.abs(t) / F.sqrt(dof.cast("double")))
    c2 = F.pow(F.cos(theta), 2)
    even = (dof % 2) == 0
    # Number of series terms after the leading 1.
    k = F.when(even, (dof - 2) / 2).otherwise((dof - 3) / 2).cast("int")

    def series(ratio):
        init = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
        agg = F.aggregate(
            F.sequence(F.lit(1), F.greatest(k, F.lit(1))), init,
            lambda acc, j: F.struct(
                (acc["term"] * ratio(j) * c2).alias("term"),
                (acc["total"] + acc["term"] * ratio(j) * c2).alias("total")))
        return F.when(k >= 1, agg["total"]).otherwise(F.lit(1.0))

    a_even = F.sin(theta) * series(lambda j: (2 * j - 1).cast("double") / (2 * j))
    a_odd = F.when(dof == 1, F.lit(2 / math.pi) * theta).otherwise(
        F.lit(2 / math.pi) * (theta + F.sin(theta) * F.cos(theta)
                              * series(lambda j: (2 * j).cast("double") / (2 * j + 1))))
    a = F.when(even, a_even).otherwise(a_odd)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - a))


def paired_t_test(scores: DataFrame, arm: str = "model", pair: str = "fold",
                  value: str = "accuracy", alpha: float = 0.05) -> DataFrame:
    """For every unordered pair of arms (a < b): mean difference a - b over
    matched pairs, t, df, two-sided p and significance.  t and p are null and
    the pair not significant when the differences do not vary."""
    a = scores.select(F.col(arm).alias("model_a"), pair, F.col(value).alias("_va"))
    b = scores.select(F.col(arm).alias("model_b"), pair, F.col(value).alias("_vb"))
    d = (a.join(b, pair).filter(F.col("model_a") < F.col("model_b"))
         .withColumn("_d", F.col("_va") - F.col("_vb")))
    g = d.groupBy("model_a", "model_b").agg(F.count("_d").alias("n"),
                                            F.avg("_d").alias("mean_diff"),
                                            F.stddev_samp("_d").alias("_s"))
    ok = F.col("_s").isNotNull() & (F.col("_s") > 0)
    t = F.when(ok, F.col("mean_diff") / (F.col("_s") / F.sqrt(F.col("n").cast("double"))))
    out = g.withColumn("t", t).withColumn("df", (F.col("n") - 1).cast("int"))
    p = F.when(ok & (F.col("df") >= 1), t_cdf_two_sided_p(F.col("t"), F.col("df")))
    return out.select("model_a", "model_b", F.col("n").cast("long"), "mean_diff", "t", "df",
                      p.alias("p_value"),
                      F.coalesce(p < F.lit(alpha), F.lit(False)).alias("significant"))
