"""Exact Shapley contributions of boosted-tree margins (path-dependent TreeSHAP).

For each class model, the margin of a row is the weighted sum of its trees'
outputs.  The contribution of a feature is its exact Shapley value under the
trees' own path-dependent expectation (Lundberg, Erion and Lee, 2018,
"Consistent individualized feature attribution for tree ensembles",
Algorithm 2), so for every row and class

    base value + sum of contributions = margin.

The trees' size is bounded by rounds x 2^(depth+1) per class, not by data size, so they are
broadcast to the tasks; the rows to explain stay distributed and each Arrow
batch is explained with the recursion vectorised over the batch's rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.operators.trees import Tree
from vigilmap.session import ship_with_tasks

ship_with_tasks(__name__)


def expected_value(tree: Tree) -> float:
    """Cover-weighted mean of the leaf values (the tree's path-dependent expectation)."""
    leaves = tree.feature < 0
    return float((tree.value[leaves] * tree.cover[leaves]).sum() / tree.cover[0])


def _extend(path, pz, po, pi, n_rows):
    path = [list(e) for e in path]
    depth = len(path)
    path.append([pi, pz, po, np.ones(n_rows) if depth == 0 else np.zeros(n_rows)])
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] = path[i + 1][3] + po * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = pz * path[i][3] * (depth - i) / (depth + 1)
    return path


def _unwind(path, i):
    depth = len(path) - 1
    o, z = path[i][2], path[i][1]
    ws = [e[3].copy() for e in path]
    n = ws[depth]
    hot = o != 0
    safe_o = np.where(hot, o, 1.0)
    for j in range(depth - 1, -1, -1):
        w_hot = n * (depth + 1) / ((j + 1) * safe_o)
        n_hot = ws[j] - w_hot * z * (depth - j) / (depth + 1)
        w_cold = ws[j] * (depth + 1) / (z * (depth - j)) if z != 0 else np.zeros_like(ws[j])
        ws[j] = np.where(hot, w_hot, w_cold)
        n = np.where(hot, n_hot, n)
    out = []
    for j in range(depth):
        src = path[j + 1] if j >= i else path[j]
        out.append([src[0], src[1], src[2], ws[j]])
    return out


def _unwound_sum(path, i):
    depth = len(path) - 1
    o, z = path[i][2], path[i][1]
    hot = o != 0
    safe_o = np.where(hot, o, 1.0)
    total = np.zeros_like(path[0][3])
    n = path[depth][3]
    for j in range(depth - 1, -1, -1):
        tmp = n * (depth + 1) / ((j + 1) * safe_o)
        cold = path[j][3] * (depth + 1) / (z * (depth - j)) if z != 0 else 0.0
        total = total + np.where(hot, tmp, cold)
        n = path[j][3] - tmp * z * (depth - j) / (depth + 1)
    return total


def tree_shap(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Contributions (rows x features) of one tree's output for the rows of x."""
    n_rows, n_feat = x.shape
    phi = np.zeros((n_rows, n_feat))

    def recurse(node, path, pz, po, pi):
        path = _extend(path, pz, po, pi, n_rows)
        f = tree.feature[node]
        if f < 0:
            for i in range(1, len(path)):
                w = _unwound_sum(path, i)
                phi[:, path[i][0]] += w * (path[i][2] - path[i][1]) * tree.value[node]
            return
        goes_left = (x[:, f] <= tree.threshold[node]).astype(float)
        iz, io = 1.0, np.ones(n_rows)
        k = next((i for i in range(1, len(path)) if path[i][0] == f), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = _unwind(path, k)
        left, right = tree.left[node], tree.right[node]
        recurse(left, path, iz * tree.cover[left] / tree.cover[node], io * goes_left, f)
        recurse(right, path, iz * tree.cover[right] / tree.cover[node], io * (1 - goes_left), f)

    if tree.feature[0] >= 0:
        recurse(0, [], 1.0, np.ones(n_rows), -1)
    return phi


def margins(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Weighted sum of tree outputs (the class margin) for the rows of x."""
    total = np.zeros(x.shape[0])
    for t in trees:
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(len(t.feature)):
            f = t.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            go_left = x[np.arange(len(node)), np.where(inner, f, 0)] <= t.threshold[node]
            node = np.where(inner, np.where(go_left, t.left[node], t.right[node]), node)
        total += t.weight * t.value[node]
    return total


CONTRIBUTION_SCHEMA = ("row_id long, class_index int, feature_index int, contribution double, "
                       "base_value double, margin double")


def contributions(rows: DataFrame, trees: list[list[Tree]], n_features: int,
                  features: str = "features", row_id: str = "row_id") -> DataFrame:
    """One row per (row, class, feature) with its contribution, the class base
    value and the row's class margin."""
    bases = [sum(t.weight * expected_value(t) for t in cls) for cls in trees]
    # Plain dicts of arrays: tasks rebuild the trees without importing this package.
    shipped = rows.sparkSession.sparkContext.broadcast(
        [[dict(vars(t)) for t in cls] for cls in trees])

    def explain(batches):
        model = [[Tree(**d) for d in cls] for cls in shipped.value]
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.array(pdf[features].tolist(), dtype=float)
            ids = pdf[row_id].to_numpy()
            parts = []
            for k, cls in enumerate(model):
                phi = np.zeros((len(ids), n_features))
                for t in cls:
                    phi += t.weight * tree_shap(t, x)
                m = margins(cls, x)
                parts.append(pd.DataFrame({
                    "row_id": np.repeat(ids, n_features),
                    "class_index": k,
                    "feature_index": np.tile(np.arange(n_features), len(ids)),
                    "contribution": phi.reshape(-1),
                    "base_value": bases[k],
                    "margin": np.repeat(m, n_features)}))
            yield pd.concat(parts, ignore_index=True)

    return rows.select(F.col(row_id).cast("long").alias("row_id"), features).mapInPandas(
        explain, CONTRIBUTION_SCHEMA)
