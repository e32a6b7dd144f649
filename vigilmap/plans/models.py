"""Queries that build, compare, tune, explain and apply the risk classifiers.

The training table is the zone-month model table.  Fitted models are kept in
a model store under the shared work folder, keyed by a fingerprint of the
exact training rows and the model settings, so the queries that read the same
fit (held-out metrics, confusion, importances, explanations) share one
distributed training job, and a rerun after a failure resumes from the saved
models instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
from functools import cached_property, partial, reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilmap.functions.text import category_slug, season_of_month
from vigilmap.operators import explain as ex
from vigilmap.operators import features as fx
from vigilmap.operators import models as mx
from vigilmap.operators.trees import BoostedTrees, Fit
from vigilmap.operators.zones import landmark_features as landmark_feature_rows
from vigilmap.operators.zones import model_table as zone_model_table
from vigilmap.plans.context import Stages
from vigilmap.session import work_root
from vigilmap.sources.published import PublishedFolders

KINDS = ("logistic", "forest", "boosted")

# Fold of the rows that no fit may learn from.
TEST = -1

# Settings searched by the grid searches.
BOOSTED_GRID = {"rounds": [200, 300, 400], "depth": [7, 9, 11], "learning_rate": [0.2, 0.3, 0.4]}
FOREST_GRID = {"trees": [300, 400, 500]}
LOGISTIC_GRID = {"c": [10 ** (-3 + 6 * i / 26) for i in range(27)]}


# ------------------------------------------------------------------ storage


def store(spark: SparkSession) -> PublishedFolders:
    """The model and result store under the shared work folder."""
    return PublishedFolders(spark, f"{work_root(spark)}/models")


def _stable(field) -> F.Column:
    """A column with doubles rounded, so sums taken in another order (which
    differ in the last bits) hash alike."""
    c = F.col(field.name)
    kind = field.dataType.simpleString()
    if kind == "double":
        return F.round(c, 9)
    if kind == "array<double>":
        return F.transform(c, lambda x: F.round(x, 9))
    return c


def fingerprint(df: DataFrame, *parts) -> str:
    """Content hash of a training table (order-free) plus the given settings."""
    cols = [_stable(f) for f in df.schema.fields]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
    text = json.dumps([row["n"], str(row["h"]), df.columns, *parts], default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def model_key(data: DataFrame, name: str, kind: str, params: dict | None = None,
              seed: int = 42) -> str:
    return f"{name}-{kind}-{fingerprint(data, name, kind, params or {}, seed)}"


def stored_model(spark: SparkSession, name: str, kind: str, train: DataFrame,
                 params: dict | None = None, seed: int = 42):
    """The logistic or boosted model fitted on ``train``: loaded from the model
    store when this exact fit was published before, otherwise fitted and published."""
    data = train.select("features", "label_code")
    key = model_key(data, name, kind, params, seed)
    folders = store(spark)
    found = folders.lookup(key)
    if found:
        return BoostedTrees.load(spark, found) if kind == "boosted" else LogisticRegressionModel.load(found)
    model = mx.fit(kind, data, params, seed)
    folders.publish(key, lambda path: model.save(path))
    return model


def write_table(df: DataFrame, name: str, made_from: DataFrame | None = None, *settings) -> DataFrame:
    """Writes a result table to the store once and reads it back.  Where the
    table is costly, ``made_from`` and the settings, which settle what it
    holds, identify it instead of its own rows."""
    spark = df.sparkSession
    key = f"{name}-{fingerprint(df if made_from is None else made_from, name, *settings)}"
    path = store(spark).get_or_publish(key, lambda p: df.write.parquet(p))
    return spark.read.parquet(path)


# ------------------------------------------------------------------ stages


class ModelStages(Stages):
    """Training data of the classifiers, built once per folder."""

    @cached_property
    def model_table(self) -> DataFrame:
        # The name tells apart the rows of a zone that goes by two.
        return zone_model_table(self.zone_months, self.density, "zone_name")

    @cached_property
    def usable(self) -> DataFrame:
        # The model table's lineage covers cleaning, the nearest join and the
        # zone aggregates; it is cut once because every fit reads it again.
        return fx.usable_rows(self.model_table).checkpoint()

    @cached_property
    def split_rows(self) -> DataFrame:
        return fx.stratified_split(self.usable).checkpoint()

    @cached_property
    def encoding(self) -> fx.Encoding:
        return fx.fit_encoding(self.split_rows.filter(~F.col("is_test")))

    @cached_property
    def split(self) -> DataFrame:
        return fx.encode(self.split_rows, self.encoding)

    @cached_property
    def matrix(self) -> DataFrame:
        return self.split.drop("is_test")

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.split.filter(~F.col("is_test"))

    @cached_property
    def test_rows(self) -> DataFrame:
        return self.split.filter(F.col("is_test"))

    @cached_property
    def train_scaler(self) -> fx.Scaler:
        return fx.fit_scaler(self.train_rows)

    def scaled(self, df: DataFrame, scaler: fx.Scaler | None = None) -> DataFrame:
        return df.withColumn("features", fx.scaled_array(scaler or self.train_scaler))

    @cached_property
    def n_train(self) -> int:
        return self.train_rows.count()

    @cached_property
    def folded(self) -> DataFrame:
        """Scaled rows for fits that are scored on rows held out: training rows
        in fold 0, test rows in fold TEST."""
        rows = self.scaled(self.split).select("features", "label_code", "risk_label", *fx.ROW_KEY, "zone_name",
                                              F.when(F.col("is_test"), TEST).otherwise(0).alias("fold"))
        return mx.with_row_ids(rows)

    def folded_train(self, folds: int, seed: int) -> DataFrame:
        """As ``folded``, with the training rows in stratified folds from 0 on."""
        train = fx.stratified_folds(self.folded.filter(F.col("fold") != TEST).drop("fold"), folds, seed)
        return train.unionByName(self.folded.filter(F.col("fold") == TEST)).checkpoint()

    def holdout_model(self, kind: str, params: dict | None = None):
        return stored_model(self.spark, "holdout", kind, self.scaled(self.train_rows), params)

    def holdout_predictions(self, kind: str, params: dict | None = None) -> DataFrame:
        """Test rows with the predictions of a model of the training rows."""
        if kind == "forest":  # asked tree by tree, never assembled
            sizes = [(params or mx.DEFAULT_PARAMS[kind])["trees"]]
            return mx.with_prediction(mx.held_out(kind, self.folded, [Fit([0], [TEST], sizes)]))
        return mx.predict(kind, self.holdout_model(kind, params), self.scaled(self.test_rows))


# ------------------------------------------------------------------ queries: data


def model_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows encoded as a numeric feature array with a label code."""
    s = ModelStages(spark, folder)
    return s.matrix.select(*fx.ROW_KEY, "features", "label_code")


def standardise_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature arrays with the six numeric values z-scored on the training rows
    (every row by default); one-hot values pass unchanged."""
    s = ModelStages(spark, folder)
    scaler = fx.fit_scaler(s.matrix)
    return s.matrix.select(*fx.ROW_KEY, fx.scaled_array(scaler).alias("z"))


def stratified_split(spark: SparkSession, folder: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded 80/20 split keeping each risk label's share."""
    s = ModelStages(spark, folder)
    split = s.split_rows if (test_share, seed) == (0.2, 42) else fx.stratified_split(
        s.usable, test_share, seed)
    return split.select(*fx.ROW_KEY, "risk_label", "is_test")


def explain_sample_rows(spark: SparkSession, folder: str, n: int = 500,
                        seed: int = 42) -> DataFrame:
    """A fixed-size seeded sample of test rows."""
    s = ModelStages(spark, folder)
    return fx.sample_rows(s.test_rows.select(*fx.ROW_KEY), n, seed)


# ------------------------------------------------------------------ queries: held-out fits


def _holdout_report(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    s = ModelStages(spark, folder)
    return mx.accuracy_row(s.holdout_predictions(kind), kind, s.n_train)


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the multinomial logistic classifier (C = 1)."""
    return _holdout_report(spark, folder, "logistic")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the 300-tree random forest."""
    return _holdout_report(spark, folder, "forest")


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the three-class boosted trees (200 rounds, depth 7, rate 0.2)."""
    return _holdout_report(spark, folder, "boosted")


def holdout_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support of the boosted classifier on test rows."""
    return mx.class_report(ModelStages(spark, folder).holdout_predictions("boosted"))


def holdout_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted labels of the boosted classifier on test rows."""
    return mx.confusion(ModelStages(spark, folder).holdout_predictions("boosted"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded features ranked by tree importance in the forest and boosted models."""
    s = ModelStages(spark, folder)
    names = s.encoding.names
    rows = []
    found = {"forest": mx.forest_importances(s.scaled(s.train_rows), len(names)),
             "boosted": s.holdout_model("boosted").gains(len(names))}
    for kind, imp in found.items():
        order = sorted(range(len(names)), key=lambda i: (-imp[i], names[i]))
        rows += [(kind, names[i], imp[i], r + 1) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


# ------------------------------------------------------------------ queries: selection


def _grid_settings(grid: dict) -> list[dict]:
    settings = [{}]
    for name, values in grid.items():
        settings = [{**st, name: v} for st in settings for v in values]
    return settings


def grid_search(s: ModelStages, kind: str, grid: dict, folds: int = 3,
                seed: int = 42) -> tuple[list[dict], list[float], int]:
    """Mean accuracy of every setting over stratified folds of the training
    rows, and the best setting (ties to the first listed).

    A model cut short is the smaller model, so one fit answers for all sizes of
    a grid.  The scores are saved, and a search that was stopped after them
    goes on from there."""
    size = mx.SIZE.get(kind)
    settings = _grid_settings(grid)
    others = _grid_settings({k: v for k, v in grid.items() if k != size})
    rows = s.folded_train(folds, seed)
    fits = [Fit([f for f in range(folds) if f != held], [held], grid.get(size, [0]), other)
            for other in others for held in range(folds)]
    right = (F.col("predicted_code") == F.col("label_code")).cast("double")
    found = write_table(mx.with_prediction(mx.held_out(kind, rows, fits, seed)).groupBy("fit", "size")
                        .agg(F.avg(right).alias("accuracy")), "grid", rows.drop("row_id"), kind, grid, folds, seed)
    scores = {(r["setting"], r["size"]): r["mean"] for r in
              found.groupBy(F.floor(F.col("fit") / folds).alias("setting"), "size").agg(F.avg("accuracy").alias("mean")).collect()}
    means = [scores[others.index({k: v for k, v in st.items() if k != size}), st.get(size, 0)] for st in settings]
    return settings, means, max(range(len(settings)), key=lambda i: (means[i], -i))


def refitted(s: ModelStages, kind: str, setting: dict) -> DataFrame:
    """Test rows as predicted by the winning setting fitted on all training rows, saved as a table."""
    predicted = s.holdout_predictions(kind, setting).select("label_code", "p", "predicted_code")
    return write_table(predicted, "tuned", s.folded.drop("row_id"), kind, setting)


def _tuning_table(spark, settings, scores, best, grid, schema, names) -> DataFrame:
    rows = []
    for i, (st, sc) in enumerate(zip(settings, scores)):
        edge = i == best and any(st[k] == max(grid[k]) for k in grid)
        rows.append(tuple(st[n] for n in names) + (float(sc), i == best, edge))
    return spark.createDataFrame(rows, schema)


def tune_boosted(spark: SparkSession, folder: str, grid: dict | None = None) -> DataFrame:
    """Cross-validated grid search over boosted rounds, depth and learning rate."""
    return tune_boosted_held_out(spark, folder, grid).drop("test_accuracy")


def tune_boosted_held_out(spark: SparkSession, folder: str, grid: dict | None = None) -> DataFrame:
    """The same search with the winner's accuracy on the test rows."""
    g, s = grid or BOOSTED_GRID, ModelStages(spark, folder)
    settings, scores, best = grid_search(s, "boosted", g)
    table = _tuning_table(spark, settings, scores, best, g,
                          "rounds int, depth int, learning_rate double, mean_accuracy double, "
                          "is_best boolean, on_edge boolean", ["rounds", "depth", "learning_rate"])
    tested = refitted(s, "boosted", settings[best]).agg(
        F.avg((F.col("predicted_code") == F.col("label_code")).cast("double")).alias("_tested"))
    return table.crossJoin(tested).withColumn("test_accuracy", F.when(F.col("is_best"), F.col("_tested"))).drop("_tested")


def tune_forest(spark: SparkSession, folder: str, grid: dict | None = None) -> DataFrame:
    """Cross-validated grid search over the forest's tree count."""
    g, s = grid or FOREST_GRID, ModelStages(spark, folder)
    settings, scores, best = grid_search(s, "forest", g)
    refitted(s, "forest", settings[best])
    return _tuning_table(spark, settings, scores, best, g,
                         "trees int, mean_accuracy double, is_best boolean, on_edge boolean",
                         ["trees"])


def tune_logistic(spark: SparkSession, folder: str, grid: dict | None = None) -> DataFrame:
    """Cross-validated grid search over the logistic regularisation C."""
    g, s = grid or LOGISTIC_GRID, ModelStages(spark, folder)
    settings, scores, best = grid_search(s, "logistic", g)
    refitted(s, "logistic", settings[best])
    return _tuning_table(spark, settings, scores, best, g,
                         "c double, mean_accuracy double, is_best boolean, on_edge boolean",
                         ["c"])


def fold_scores(s: ModelStages, folds: int = 5, seed: int = 42, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Accuracy of each model on each of the same stratified folds of all
    rows, fitted on the other folds with scaling fitted on them."""
    rows = mx.with_row_ids(fx.stratified_folds(s.matrix, folds, seed))
    others = lambda held: [f for f in range(folds) if f != held]

    def one(kind: str, held: int) -> DataFrame:
        # Only the logistic model heeds the scale of a feature.
        scaled = s.scaled(rows, fx.fit_scaler(rows.filter(F.col("fold") != held)))
        return mx.held_out(kind, scaled, [Fit(others(held), [held], [0])], seed).withColumn("fit", F.lit(held))

    scores = []
    for kind in kinds:
        if kind in mx.SIZE:
            size = mx.DEFAULT_PARAMS[kind][mx.SIZE[kind]]
            found = mx.held_out(kind, rows, [Fit(others(f), [f], [size]) for f in range(folds)], seed)
        else:
            found = reduce(DataFrame.unionByName, mx.at_once(s.spark, [partial(one, kind, f) for f in range(folds)]))
        right = (F.col("predicted_code") == F.col("label_code")).cast("double")
        scores.append(mx.with_prediction(found).groupBy(F.lit(kind).alias("model"), F.col("fit").alias("fold"))
                      .agg(F.avg(right).alias("accuracy")))
    return reduce(DataFrame.unionByName, scores)


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fold accuracies of the three classifiers on five shared stratified folds."""
    s = ModelStages(spark, folder)
    scores = write_table(fold_scores(s), "fold_scores", s.matrix, mx.DEFAULT_PARAMS)
    stats = scores.groupBy("model").agg(F.avg("accuracy").alias("mean_accuracy"),
                                        F.stddev_pop("accuracy").alias("sd_accuracy"))
    return scores.join(stats, "model").select("model", "fold", "accuracy", "mean_accuracy",
                                              "sd_accuracy")


def model_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Paired t-tests between the cross-validated accuracies of model pairs."""
    return mx.paired_t_test(cross_validate_models(spark, folder))


def stacked_ensemble(spark: SparkSession, folder: str, folds: int = 5,
                     seed: int = 42) -> DataFrame:
    """Logistic meta-model over out-of-fold class probabilities of the three
    classifiers, compared with each of them on the test rows."""
    s = ModelStages(spark, folder)
    rows = s.folded_train(folds, seed)
    every = list(range(folds))

    def probabilities(kind: str) -> DataFrame:
        """Of every row, by a model that has not seen it."""
        size = mx.DEFAULT_PARAMS[kind][mx.SIZE[kind]] if kind in mx.SIZE else 0
        fits = [Fit([f for f in every if f != held], [held], [size]) for held in every] + [Fit(every, [TEST], [size])]
        found = mx.held_out(kind, rows, fits, seed)
        return write_table(found.select("row_id", F.col("p").alias(kind)), f"stack-{kind}", rows, kind,
                           mx.DEFAULT_PARAMS[kind], folds, seed)

    joined = reduce(lambda a, b: a.join(b, "row_id"), map(probabilities, KINDS), rows.select("row_id", "fold", "label_code"))
    stacked = joined.withColumn("features", F.concat(*KINDS)).checkpoint()
    meta = stored_model(spark, "stack-meta", "logistic", stacked.filter(F.col("fold") != TEST))
    tested = stacked.filter(F.col("fold") == TEST)
    reports = [mx.accuracy_row(mx.with_prediction(tested.withColumn("p", F.col(kind))), kind, s.n_train) for kind in KINDS]
    reports.append(mx.accuracy_row(mx.predict("logistic", meta, tested), "stacked", s.n_train))
    return reduce(DataFrame.unionByName, reports).select("model", "test_rows", "accuracy")


def city_transfer_test(spark: SparkSession, folder: str,
                       train_city: str = "calderport") -> DataFrame:
    """Boosted classifier trained on one city without the city feature, scored
    on every other point city."""
    s = ModelStages(spark, folder)
    enc = fx.fit_encoding(s.usable.filter(F.col("city") == train_city),
                          [c for c in fx.CATEGORICAL_FEATURES if c != "city"])
    rows = fx.encode(s.usable, enc)
    train = rows.filter(F.col("city") == train_city)
    scaler = fx.fit_scaler(train)
    model = stored_model(spark, f"transfer-{train_city}", "boosted", s.scaled(train, scaler))
    pred = mx.predict("boosted", model, s.scaled(rows.filter(F.col("city") != train_city), scaler))
    per = pred.groupBy("city", "label_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_code") == F.col("label_code")).alias("correct"))
    return per.groupBy("city").agg(
        F.sum("n").alias("test_rows"), F.sum("correct").alias("correct"), F.max("n").alias("top")
    ).select(F.lit(train_city).alias("train_city"), F.col("city").alias("test_city"),
             F.col("test_rows").cast("long"),
             (F.col("correct") / F.col("test_rows")).alias("accuracy"),
             (F.col("top") / F.col("test_rows")).alias("majority_share"))


def _fit_accuracies(kind: str, rows: DataFrame, fits: list[Fit], *by: str) -> DataFrame:
    """Accuracy, size and largest label share of the held-out rows of every fit
    (its number) and value of the ``by`` columns."""
    size = mx.DEFAULT_PARAMS[kind][mx.SIZE[kind]]
    scored = mx.with_prediction(mx.held_out(kind, rows, [Fit(f.train, f.held, [size], f.params) for f in fits]))
    per_label = (scored.join(rows.select("row_id", *by), "row_id").groupBy("fit", *by, "label_code")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_code") == F.col("label_code")).alias("right")))
    return per_label.groupBy("fit", *by).agg(
        F.sum("n").alias("test_rows"), (F.sum("right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"))


def future_year_test(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the boosted classifier on every year but the first, learned
    from the years before it.

    A category level that the earlier years lack is always 0 there, so their
    trees never ask for it, just as if it had no column."""
    s = ModelStages(spark, folder)
    rows = fx.encode(s.usable, fx.fit_encoding(s.usable)).withColumn("fold", F.col("year"))
    rows = mx.with_row_ids(rows.select("features", "label_code", "fold", "year"))
    counts = {r["year"]: r["count"] for r in rows.groupBy("year").count().orderBy("year").collect()}
    years = list(counts)
    before = [(n, year, sum(map(counts.get, years[:n + 1]))) for n, year in enumerate(years[1:])]
    found = _fit_accuracies("boosted", rows, [Fit(years[:n + 1], [year], []) for n, year, _ in before])
    return spark.createDataFrame(before, "fit int, test_year int, train_rows long").join(found, "fit").select(
        "test_year", "train_rows", "test_rows", "accuracy", "majority_share")


def city_specific_models(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on each city's test rows of the one boosted classifier and of
    one learned from that city's training rows alone.

    Within a city the city feature never varies, so its trees leave it out."""
    s = ModelStages(spark, folder)
    counts = s.folded.groupBy("city").agg(F.count_if(F.col("fold") != TEST).alias("train_rows"),
                                          F.count_if(F.col("fold") == TEST).alias("test_rows"))
    cities = [(n, *r) for n, r in enumerate(counts.filter("train_rows > 0 and test_rows > 0").orderBy("city").collect())]
    numbered = spark.createDataFrame(cities, "number int, city string, train_rows long, test_rows long")
    # Each city has a fold of training rows (even) and one of test rows (odd).
    rows = (s.folded.join(F.broadcast(numbered.select("city", "number")), "city")
            .withColumn("fold", 2 * F.col("number") + (F.col("fold") == TEST).cast("int")).checkpoint())
    numbers = [c[0] for c in cities]
    shared = _fit_accuracies("boosted", rows, [Fit([2 * n for n in numbers], [2 * n + 1 for n in numbers], [])], "city")
    own = _fit_accuracies("boosted", rows, [Fit([2 * n], [2 * n + 1], []) for n in numbers], "city")
    return (numbered.join(shared.select("city", F.col("accuracy").alias("shared_accuracy"), "majority_share"), "city")
            .join(own.select("city", F.col("accuracy").alias("own_accuracy")), "city")
            .select("city", "train_rows", "test_rows", "shared_accuracy", "own_accuracy", "majority_share"))


def explained_rows(s: ModelStages, n: int | None = None, seed: int = 42) -> DataFrame:
    """Exact Shapley contributions of every feature to each class margin of the
    boosted classifier, for all test rows or a seeded sample of ``n``, written
    once as a table."""
    trees = s.holdout_model("boosted").classes
    key = model_key(s.scaled(s.train_rows).select("features", "label_code"), "holdout", "boosted")
    names = s.encoding.names
    columns = [*fx.ROW_KEY, "zone_name"]
    rows = s.scaled(s.test_rows).select(*columns, "features")
    if n is not None:
        rows = fx.sample_rows(rows, n, seed)
    # Spread thinly: a row takes hundreds of trees, and few rows fill a task.
    rows = (rows.repartition(s.spark.sparkContext.defaultParallelism)
            .withColumn("row_id", F.monotonically_increasing_id()).checkpoint())
    per_row = ex.contributions(rows.select("row_id", "features"), trees, len(names))
    return write_table(
        per_row.join(rows.drop("features"), "row_id").select(
            *columns, fx.code_label(F.col("class_index")).alias("label"),
            F.element_at(F.array(*[F.lit(x) for x in names]), F.col("feature_index") + 1)
            .alias("feature"), "contribution", "base_value", "margin"),
        "explain-rows", rows.drop("row_id"), key, names)


def explain_predictions_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every test row's contributions to each class, with base value and margin."""
    return explained_rows(ModelStages(spark, folder)).select(
        "city", "zone_code", "zone_name", "year", "month_number", "label", "feature", "contribution",
        "base_value", "margin")


def explain_predictions(spark: SparkSession, folder: str, n: int = 500, seed: int = 42,
                        top: int = 10) -> DataFrame:
    """Features ranked per class by mean absolute exact Shapley contribution
    to the boosted classifier's margin over a seeded sample of test rows.
    The per-row contributions with base values are written as a table."""
    per_row = explained_rows(ModelStages(spark, folder), n, seed)
    mean_abs = per_row.groupBy("label", "feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    w = Window.partitionBy("label").orderBy(F.desc("mean_abs_contribution"), "feature")
    return (mean_abs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("label", F.col("rank").cast("int"), "feature", "mean_abs_contribution"))


# ------------------------------------------------------------------ production model


class Bundle:
    """The production classifier with its encoding, scaler and label map."""

    def __init__(self, model, encoding: fx.Encoding, scaler: fx.Scaler):
        self.model, self.encoding, self.scaler = model, encoding, scaler

    def meta_json(self) -> str:
        return json.dumps({"encoding": self.encoding.to_dict(), "means": self.scaler.means,
                           "sds": self.scaler.sds, "labels": fx.LABELS,
                           "features": self.encoding.names})

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.save(f"{path}/model")
        spark.createDataFrame([(self.meta_json(),)], "value string").coalesce(1) \
            .write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        return cls(BoostedTrees.load(spark, f"{path}/model"),
                   fx.Encoding.from_dict(meta["encoding"]),
                   fx.Scaler(means=meta["means"], sds=meta["sds"]))

    def score(self, df: DataFrame) -> DataFrame:
        """Encodes, scales and predicts rows holding the raw feature columns."""
        enc = df.withColumn("features", fx.feature_array(self.encoding))
        enc = enc.withColumn("features", fx.scaled_array(self.scaler))
        return mx.with_class_columns(mx.predict("boosted", self.model, enc))


def final_bundle_key(s: ModelStages, params: dict | None = None) -> str:
    fp = fingerprint(s.matrix.select("features", "label_code"), "final", params or {}, s.encoding.names)
    return f"final-bundle-{fp}"


def final_bundle(s: ModelStages, params: dict | None = None) -> tuple[Bundle, str]:
    """The production bundle: loaded when published before, else fitted on
    every model row (scaled on all of them), saved, reloaded and checked."""
    folders = store(s.spark)
    key = final_bundle_key(s, params)
    found = folders.lookup(key)
    if found:
        return Bundle.load(s.spark, found), found
    scaler = fx.fit_scaler(s.matrix)
    model = mx.fit("boosted", s.scaled(s.matrix, scaler), params)
    bundle = Bundle(model, s.encoding, scaler)

    def save_and_check(path: str) -> None:
        bundle.save(s.spark, path)
        reloaded = Bundle.load(s.spark, path)
        before = bundle.score(s.usable).select(*s.usable.columns, F.col("p").alias("_before"))
        mismatched = reloaded.score(before).filter(F.col("p") != F.col("_before")).count()
        if mismatched:
            raise RuntimeError(f"reloaded model disagrees on {mismatched} rows")

    path = folders.publish(key, save_and_check)
    return Bundle.load(s.spark, path), path


def train_final_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fits and saves the production classifier; lists its feature order and scaling."""
    s = ModelStages(spark, folder)
    bundle, _ = final_bundle(s)
    n = len(bundle.scaler.means)
    rows = [(i, name, bundle.scaler.means[i] if i < n else None,
             bundle.scaler.sds[i] if i < n else None)
            for i, name in enumerate(bundle.encoding.names)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, sd double")


def zone_month_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every model row scored by the reloaded production classifier."""
    s = ModelStages(spark, folder)
    bundle, _ = final_bundle(s)
    return bundle.score(s.usable).select(*fx.ROW_KEY, "risk_label", "predicted_label",
                                         "p_high", "p_low", "p_medium")


def scenario_features(scenarios: DataFrame, pois: DataFrame) -> DataFrame:
    """Raw model columns of each what-if scenario: its own city, year, month,
    season and slugged category, and each distance or count override when
    given, else the value derived from the named landmark."""
    lm = landmark_feature_rows(scenarios, pois).select(
        "scenario_id", *[F.col(c).alias(f"_lm_{c}") for c in
                         ["avg_distance_km", "min_distance_km", "poi_count_500m", "poi_count_1km"]])
    df = scenarios.join(lm, "scenario_id", "left").select(
        "scenario_id", "city", F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month_number"),
        season_of_month(F.col("month")).alias("season"),
        category_slug(F.col("category")).alias("most_common_category"),
        F.coalesce(F.col("avg_distance_km"), F.col("_lm_avg_distance_km"))
        .alias("avg_distance_to_poi_km"),
        F.coalesce(F.col("min_distance_km"), F.col("_lm_min_distance_km"))
        .alias("min_distance_to_poi_km"),
        F.coalesce(F.col("poi_count_500m"), F.col("_lm_poi_count_500m"))
        .alias("poi_count_within_500m"),
        F.coalesce(F.col("poi_count_1km"), F.col("_lm_poi_count_1km"))
        .alias("poi_count_within_1km"))
    return df


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Risk label and class probabilities of every what-if scenario."""
    s = ModelStages(spark, folder)
    bundle, _ = final_bundle(s)
    feats = scenario_features(s.raw.risk_scenarios, s.pois)
    complete = F.lit(True)
    for c in fx.NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    ok = feats.filter(complete)
    scored = bundle.score(ok).select("scenario_id", "predicted_label", "p_high", "p_low",
                                     "p_medium")
    return feats.join(scored, "scenario_id", "left").select(
        F.col("scenario_id").cast("long"), "season", "predicted_label", "p_high", "p_low",
        "p_medium")
