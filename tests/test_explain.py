"""Shapley contributions add up to the boosted model's own margins."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vigilmap.operators import explain as ex
from vigilmap.operators import models as mx


def test_contributions_add_up_to_model_margins(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(240):
        code = i % 3
        rows.append((i, [code + rnd.gauss(0, 0.6), rnd.random(), float(i % 2)], code))
    df = spark.createDataFrame(rows, "row_id long, features array<double>, label_code int")
    model = mx.fit("boosted", df, {"rounds": 4, "depth": 3, "learning_rate": 0.3})
    contrib = ex.contributions(df, model.classes, 3).toPandas()
    raw = df.select("row_id", model.margins(spark, "features").alias("m")).toPandas().set_index("row_id")
    sums = contrib.groupby(["row_id", "class_index"]).agg(
        phi=("contribution", "sum"), base=("base_value", "first"), margin=("margin", "first"))
    for (row_id, k), r in sums.iterrows():
        assert r["base"] + r["phi"] == pytest.approx(r["margin"], abs=1e-9)
        assert r["margin"] == pytest.approx(raw.loc[row_id, "m"][k], abs=1e-9)


def test_single_split_tree_shapley_values():
    # Root splits feature 0 at 0.5; left leaf 1.0 (cover 3), right leaf 5.0 (cover 1).
    tree = ex.Tree(weight=1.0, left=np.array([1, -1, -1]), right=np.array([2, -1, -1]),
                   feature=np.array([0, -1, -1]), threshold=np.array([0.5, 0.0, 0.0]),
                   value=np.array([0.0, 1.0, 5.0]), cover=np.array([4.0, 3.0, 1.0]))
    x = np.array([[0.0, 9.0], [1.0, 9.0]])
    phi = ex.tree_shap(tree, x)
    assert ex.expected_value(tree) == pytest.approx(2.0)
    assert phi[:, 0] == pytest.approx([-1.0, 3.0])
    assert phi[:, 1] == pytest.approx([0.0, 0.0])
