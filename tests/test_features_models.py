"""Exact ranks, stratified splits and folds, scaling, t-test and reports."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vigilmap.operators import features as fx
from vigilmap.operators import models as mx
from vigilmap.operators.zones import quantile_cuts


def labelled_rows(spark, n=500, seed=3):
    rnd = random.Random(seed)
    labels = ["low"] * 5 + ["medium"] * 3 + ["high"] * 2
    rows = [(f"c{i % 3}", f"z{i}", 2020 + i % 4, 1 + i % 12, rnd.choice(labels))
            for i in range(n)]
    return spark.createDataFrame(rows, "city string, zone_code string, year int, "
                                       "month_number int, risk_label string")


def test_rank_within_is_exact_and_independent_of_partitioning(spark):
    df = labelled_rows(spark).withColumn("h", F.xxhash64("zone_code"))
    a = fx.rank_within(df, ["risk_label"], ["h", "zone_code"], partitions=7)
    b = fx.rank_within(df.repartition(3), ["risk_label"], ["h", "zone_code"], partitions=2)
    pa = a.select("zone_code", "risk_label", "h", "rank").toPandas()
    pb = b.select("zone_code", "rank").toPandas().set_index("zone_code")["rank"]
    for label, grp in pa.groupby("risk_label"):
        expected = grp.sort_values(["h", "zone_code"]).reset_index(drop=True)
        assert list(expected["rank"]) == list(range(1, len(grp) + 1))
    assert (pa.set_index("zone_code")["rank"] == pb.loc[pa["zone_code"]].values).all()


def test_stratified_split_takes_rounded_share_per_label(spark):
    df = labelled_rows(spark)
    split = fx.stratified_split(df).toPandas()
    for label, grp in split.groupby("risk_label"):
        assert grp["is_test"].sum() == int(0.2 * len(grp) + 0.5)
    again = fx.stratified_split(df.repartition(5)).toPandas()
    assert set(split[split.is_test].zone_code) == set(again[again.is_test].zone_code)


def test_fold_sizes_differ_by_at_most_one(spark):
    folds = fx.stratified_folds(labelled_rows(spark), folds=5).toPandas()
    for label, grp in folds.groupby("risk_label"):
        sizes = grp.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([([1.0, 1.0],), ([2.0, 1.0],), ([3.0, 1.0],)], "features array<double>")
    scaler = fx.fit_scaler(df, n_numeric=2)
    z = [r[0] for r in df.select(fx.scaled_array(scaler)).collect()]
    assert [round(v[0], 6) for v in z] == [-1.224745, 0.0, 1.224745]
    assert [v[1] for v in z] == [0.0, 0.0, 0.0]


def test_unseen_levels_encode_as_zeros(spark):
    train = spark.createDataFrame([("winter", "a", "x"), ("summer", "b", "x")],
                                  "season string, most_common_category string, city string")
    enc = fx.fit_encoding(train)
    assert enc.levels == {"season": ["summer", "winter"], "most_common_category": ["a", "b"],
                          "city": ["x"]}
    enc.numeric = []
    other = spark.createDataFrame([("spring", "b", "y")], train.schema)
    assert other.select(fx.feature_array(enc)).first()[0] == [0.0, 0.0, 0.0, 1.0, 0.0]


def test_quantile_cuts_interpolate(spark):
    df = spark.createDataFrame([("a", v) for v in [1, 2, 3, 4, 10, 20]], "city string, n long")
    row = quantile_cuts(df, "n", ["city"]).first()
    assert row["cut_low"] == pytest.approx(2.65) and row["cut_high"] == pytest.approx(5.8)


def test_paired_t_test_matches_table_value(spark):
    rows = [(m, f, v) for f, d in enumerate([1.0, 2.0, 3.0, 4.0, 5.0])
            for m, v in (("a", 10.0 + d), ("b", 10.0))]
    out = mx.paired_t_test(spark.createDataFrame(rows, "model string, fold int, accuracy double"))
    r = out.first()
    assert (r["model_a"], r["model_b"], r["n"], r["df"]) == ("a", "b", 5, 4)
    assert r["t"] == pytest.approx(4.242641, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.013236, abs=1e-6)
    assert r["significant"]


@pytest.mark.parametrize("dof,t,p", [(1, 2.0, 0.295167), (2, 2.0, 0.183503), (3, 2.0, 0.139326),
                                     (9, 2.262157, 0.05)])
def test_t_distribution_tail(spark, dof, t, p):
    got = spark.range(1).select(mx.t_cdf_two_sided_p(F.lit(t), F.lit(dof))).first()[0]
    assert got == pytest.approx(p, abs=1e-5)


def test_constant_differences_give_no_t(spark):
    rows = [(m, f, 0.5) for f in range(3) for m in ("a", "b")]
    r = mx.paired_t_test(spark.createDataFrame(rows, "model string, fold int, accuracy double")).first()
    assert r["t"] is None and r["p_value"] is None and r["significant"] is False


def test_class_report_and_confusion(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0)]
    pred = spark.createDataFrame(pairs, "label_code int, predicted_code int")
    conf = {(r["actual"], r["predicted"]): r["row_count"] for r in mx.confusion(pred).collect()}
    assert len(conf) == 9 and sum(conf.values()) == 5 and conf[("low", "low")] == 2
    rep = {r["label"]: r for r in mx.class_report(pred).collect()}
    assert rep["high"]["precision"] == pytest.approx(0.5)
    assert rep["low"]["recall"] == pytest.approx(1.0)
    assert rep["medium"]["f1"] == 0.0
    assert rep["accuracy"]["precision"] == pytest.approx(0.6) and rep["accuracy"]["support"] == 5


def test_logistic_beats_majority_on_planted_signal(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        code = i % 3
        rows.append(([code + rnd.gauss(0, 0.3), rnd.gauss(0, 1)], code))
    df = spark.createDataFrame(rows, "features array<double>, label_code int")
    model = mx.fit("logistic", df)
    acc = mx.accuracy_row(mx.predict("logistic", model, df), "logistic", 600).first()
    assert acc["accuracy"] > acc["majority_share"] + 0.3


def test_boosted_probabilities_sum_to_one(spark):
    rnd = random.Random(8)
    rows = [([i % 3 + rnd.gauss(0, 0.2)], i % 3) for i in range(150)]
    df = spark.createDataFrame(rows, "features array<double>, label_code int")
    model = mx.fit("boosted", df, {"rounds": 5, "depth": 2})
    pred = mx.predict("boosted", model, df).collect()
    assert all(abs(sum(r["p"]) - 1) < 1e-9 and min(r["p"]) >= 0 for r in pred)
    assert sum(r["predicted_code"] == r["label_code"] for r in pred) > 120
