"""Trees grown side by side: splits against an exhaustive search, fits cut
short against separate ones, and the way taken by tables too large to send."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilmap.operators import models as mx
from vigilmap.operators import trees as tr


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(4)
    features = np.column_stack([random.normal(size=(300, 3)), random.integers(0, 2, (300, 3))])
    labels = (features[:, 0] + features[:, 3] > 0.5).astype(int) + (features[:, 1] > 1)
    return mx.with_row_ids(spark.createDataFrame(
        [(f.tolist(), int(y), n % 3) for n, (f, y) in enumerate(zip(features, labels))],
        "features array<double>, label_code int, fold int"))


def squared_error(targets: np.ndarray) -> float:
    return float(((targets - targets.mean(0)) ** 2).sum()) if len(targets) else 0.0


def test_a_split_is_the_best_of_all():
    random = np.random.default_rng(1)
    for _ in range(20):
        features, targets = random.normal(size=(40, 4)).round(1), random.normal(size=(40, 2))
        tree, leaf, _ = tr.grow(tr.Binned.of(features), targets, np.ones(40), depth=1)
        best = min(squared_error(targets[column <= cut]) + squared_error(targets[column > cut])
                   for column in features.T for cut in column)
        assert sum(squared_error(targets[leaf == n]) for n in (1, 2)) == pytest.approx(best)
        assert (tree.leaves(features) == leaf).all()
        assert tree.value[1] == pytest.approx(targets[leaf == 1].mean(0))


def test_boosted_trees_sum_up_one_column_per_category():
    random = np.random.default_rng(5)
    level = np.eye(6)[random.integers(0, 6, 500)]
    features = np.column_stack([random.normal(size=(500, 2)), level, random.integers(0, 2, 500)])
    targets = features[:, 0] + 2 * level[:, 3] + random.normal(size=500).round(3)
    known, every = tr.Binned.of(features[:400]), tr.Binned.of(features[:400])
    every.bins = every.bins_of(features)
    columns = tr.SharedColumns(known)
    assert len(columns.columns) == 4  # two numbers, the category and the last feature
    for depth in (1, 4, 8):
        tree, leaf = tr.boosted_tree(every, columns, targets[:400], depth)
        plain, plain_leaf, _ = tr.grow(known, targets[:400, None], np.ones(400), depth)
        assert tree.value[leaf[:400]] == pytest.approx(plain.value[plain_leaf, 0])
        assert (tree.leaves(features) == leaf).all()


def test_small_nodes_are_not_split():
    random = np.random.default_rng(3)
    features, classes = random.normal(size=(200, 5)), np.eye(3)[random.integers(0, 3, 200)]
    for seed in range(5):
        tree, _ = tr.forest_tree(tr.Binned.of(features), classes, [seed], 30, min_rows=5)
        drawn = np.unique(np.random.default_rng([seed]).integers(0, 200, 200))
        node, reached = np.zeros(len(drawn), int), {0: len(drawn)}
        while (inner := tree.feature[node] != tr.LEAF).any():
            goes_left = features[drawn, tree.feature[node]] <= tree.threshold[node]
            node = np.where(inner, np.where(goes_left, tree.left[node], tree.right[node]), node)
            reached |= {n: int((node == n).sum()) for n in set(node[inner].tolist())}
        assert len(reached) == len(tree.left) > 20
        assert all(reached[n] >= 5 for n in np.flatnonzero(tree.feature != tr.LEAF))


@pytest.mark.parametrize("kind,params", [("boosted", {"depth": 3, "learning_rate": 0.3}), ("forest", {})])
def test_a_fit_cut_short_is_the_smaller_fit(rows, kind, params):
    def shares(sizes):
        found = mx.held_out(kind, rows, [tr.Fit([0, 1], [2], sizes, params)])
        return {(r["size"], r["row_id"]): r["p"] for r in found.collect()}

    together = shares([3, 12, 25])
    assert len(together) == 300
    for size in (3, 12, 25):
        for key, p in shares([size]).items():
            assert p == pytest.approx(together[key]) and sum(p) == pytest.approx(1)


def test_held_out_rows_do_not_influence_the_fit(rows):
    changed = rows.withColumn("label_code", F.when(F.col("fold") == 2, 0).otherwise(F.col("label_code")))
    shares = lambda df: {r["row_id"]: r["p"] for r in mx.held_out("boosted", df, [tr.Fit([0, 1], [2], [5])]).collect()}
    assert shares(rows) == shares(changed)


def test_saved_boosted_trees_agree(spark, rows, tmp_path):
    model = mx.fit("boosted", rows, {"rounds": 4, "depth": 3})
    model.save(str(tmp_path / "model"))
    again = tr.BoostedTrees.load(spark, str(tmp_path / "model"))
    first, second = (mx.predict("boosted", m, rows).select("row_id", "p") for m in (model, again))
    assert first.exceptAll(second).count() == 0
    gains = model.gains(6)
    assert sum(gains) == pytest.approx(1) and max(gains) == gains[0]


def test_tables_too_large_to_send_are_fitted_by_mllib(rows, monkeypatch):
    monkeypatch.setattr(tr, "LARGEST_TABLE", 0)
    monkeypatch.setattr(mx, "MAX_TREE_DEPTH", 5)
    for kind in ("forest", "boosted"):
        found = mx.with_prediction(mx.held_out(kind, rows, [tr.Fit([0, 1], [2], [3], {"depth": 3} if kind == "boosted" else {})]))
        assert found.count() == 100 and found.filter("predicted_code = label_code").count() > 80
    assert sum(mx.fit("boosted", rows, {"rounds": 2, "depth": 2}).gains(6)) == pytest.approx(1)
