"""Decision trees grown side by side: many fits, folds and trees in one job.

The classifiers' training table has one row per zone and month, so it stays
small however many incidents lie behind it.  It is sent to every task once,
behind a check of its size, and the tasks share out what there is to grow: the
trees of a forest, or the class models of a boosted fit.  A task asks its trees
for the rows of the held-out folds at once and returns only their votes, so a
deep forest is never assembled anywhere.

A forest of 500 trees begins with one of 300, and 400 rounds of boosting begin
with 200; one fit answers for all its sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilmap.session import ship_with_tasks

ship_with_tasks(__name__)

LARGEST_TABLE = 256 << 20  # bytes of features sent to tasks
BINS = 64
CELLS = 1 << 22  # histogram cells held at a time
TREES_PER_TASK = 10
LEAF = -1
EXACT = 2.0 ** -30  # unit of the boosted trees' targets


@dataclass
class Tree:
    """A tree in node order; leaves have feature -1.  ``value`` is the mean of
    the targets, one column per class in a forest."""

    weight: float
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """The leaf that every row ends in."""
        node = np.zeros(len(features), np.int64)
        moving = np.arange(len(features))
        while len(moving := moving[self.feature[node[moving]] != LEAF]):
            at = node[moving]
            goes_left = features[moving, self.feature[at]] <= self.threshold[at]
            node[moving] = np.where(goes_left, self.left[at], self.right[at])
        return node


@dataclass
class Fit:
    """Fitted on the rows of the ``train`` folds and asked for the ``held``
    ones.  ``params`` holds the settings other than the size; ``sizes`` are the
    tree or round counts to answer for."""

    train: list[int]
    held: list[int]
    sizes: list[int]
    params: dict = field(default_factory=dict)


@dataclass
class Binned:
    """Features of some rows as bin numbers.  A row is at or below the cut c of
    a feature exactly when its bin is c at most."""

    bins: np.ndarray
    cuts: list[np.ndarray]

    @cached_property
    def firsts(self) -> np.ndarray:
        """Where each feature's bins begin if all are put side by side."""
        return np.cumsum([0, *(len(c) + 1 for c in self.cuts)])

    @cached_property
    def places(self) -> np.ndarray:
        return (self.bins + self.firsts[:-1]).astype(np.int32)

    @classmethod
    def of(cls, features: np.ndarray) -> "Binned":
        cuts = []
        for column in features.T:
            values = np.unique(column)
            if len(values) > BINS:
                values = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
            cuts.append((values[:-1] + values[1:]) / 2)
        rows = cls(np.zeros((0, len(cuts)), np.uint8), cuts)
        rows.bins = rows.bins_of(features)
        return rows

    def bins_of(self, features: np.ndarray) -> np.ndarray:
        """The bins that other rows fall in."""
        bins = [np.searchsorted(c, column, "left") for c, column in zip(self.cuts, features.T)]
        return np.stack(bins, axis=1).astype(np.uint8)


def grow(rows: Binned, targets: np.ndarray, counts: np.ndarray, depth: int, min_rows: int = 2,
         tried: int | None = None, random: np.random.Generator | None = None) -> tuple[Tree, np.ndarray, np.ndarray]:
    """A tree that predicts the mean of ``targets`` (rows by classes), each row
    counted ``counts`` times, with the leaf of every row and the gain that each
    feature brought.

    Every node of at least ``min_rows`` rows is split where the squared error
    falls most (for 0/1 class targets that is the Gini impurity), among
    ``tried`` random features or all of them."""
    n_rows, n_features = rows.bins.shape
    tried = tried or n_features
    weighted = np.column_stack([targets * counts[:, None], counts])
    feature, threshold, left, sums = [], [], [], []
    leaf, gains = np.zeros(n_rows, np.int64), np.zeros(n_features)
    order, starts, made = np.arange(n_rows), np.array([0, n_rows]), 1
    for level in range(depth + 1):
        sizes = np.diff(starts)
        totals = np.add.reduceat(weighted[order], starts[:-1]) if len(sizes) else np.zeros((0, weighted.shape[1]))
        sums.append(totals)
        best = np.full(len(sizes), LEAF), np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
        if level < depth:
            step = max(1, CELLS // (min(tried * BINS, rows.firsts[-1]) * weighted.shape[1]))
            wide = np.flatnonzero(sizes >= min_rows)
            for at in range(0, len(wide), step):
                nodes = wide[at:at + step]
                found = _best_splits(rows, weighted, order, starts, nodes, tried, random)
                for whole, part in zip(best, found):
                    whole[nodes] = part
        chosen, cut, gain = best
        split = np.flatnonzero(chosen != LEAF)
        np.add.at(gains, chosen[split], gain[split])
        children = np.full(len(sizes), LEAF)
        children[split] = made + 2 * np.arange(len(split))
        feature.append(chosen)
        threshold.append(np.array([rows.cuts[f][c] if f != LEAF else 0.0 for f, c in zip(chosen.tolist(), cut.tolist())]))
        left.append(children)
        if not len(split):
            break
        # Rows of split nodes move on, those of the left child first.
        node = np.repeat(np.arange(len(sizes)), sizes)
        moving = chosen[node] != LEAF
        order, node = order[moving], node[moving]
        side = rows.bins[order, chosen[node]] > cut[node]
        child = children[node] + side
        leaf[order] = child
        order = order[np.argsort(child, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(child - made, minlength=2 * len(split)))])
        made += 2 * len(split)
    sums, left = np.concatenate(sums), np.concatenate(left)
    tree = Tree(1.0, left, np.where(left == LEAF, LEAF, left + 1), np.concatenate(feature), np.concatenate(threshold),
                sums[:, :-1] / sums[:, -1:], sums[:, -1])
    return tree, leaf, gains


def _best_splits(rows: Binned, weighted: np.ndarray, order: np.ndarray, starts: np.ndarray, nodes: np.ndarray,
                 tried: int, random: np.random.Generator | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature (or LEAF), last bin of the left side and gain for each node."""
    sizes = starts[nodes + 1] - starts[nodes]
    ends = np.cumsum(sizes)
    mine = order[np.arange(ends[-1]) + np.repeat(starts[nodes] - ends + sizes, sizes)]
    node, every = np.repeat(np.arange(len(nodes)), sizes), tried == rows.bins.shape[1]
    if every:  # the bins of all features side by side, as many as each has
        firsts, width = rows.firsts[:-1], int(rows.firsts[-1])
        cell = rows.places[mine] + (node * width)[:, None]
    else:
        features = np.argpartition(random.random((len(nodes), rows.bins.shape[1])), tried, axis=1)[:, :tried]
        firsts, width = np.arange(tried) * BINS, tried * BINS
        cell = rows.bins[mine[:, None], features[node]] + firsts + (node * width)[:, None]
    cell, spans = cell.ravel(), np.diff(firsts, append=width)

    def below(column: np.ndarray) -> np.ndarray:
        """Sums over the bins of a feature up to each of them."""
        sums = np.bincount(cell, np.repeat(column, tried), len(nodes) * width).reshape(len(nodes), width).cumsum(1)
        before = np.where(firsts > 0, sums[:, firsts - 1], 0)
        return sums - np.repeat(before, spans, axis=1)

    *left_sums, left_count = map(below, weighted[mine].T)
    *totals, count = (np.add.reduceat(weighted[mine], ends - sizes)[:, [k]] for k in range(weighted.shape[1]))
    score = np.zeros((len(nodes), width))
    with np.errstate(divide="ignore", invalid="ignore"):
        for left, whole in zip(left_sums, totals):
            score += left ** 2 / left_count + (whole - left) ** 2 / (count - left_count) - whole ** 2 / count
    score[(left_count < 0.5) | (left_count > count - 0.5)] = 0
    top = score.argmax(1)
    gain = score[np.arange(len(nodes)), top]
    which = np.searchsorted(firsts, top, "right") - 1
    feature = which if every else features[np.arange(len(nodes)), which]
    return np.where(gain > 1e-9 * count[:, 0], feature, LEAF), top - firsts[which], gain


@dataclass
class Table:
    """Rows to fit on and to score, in an order that depends on their content
    alone, so that seeded draws are the same on every run."""

    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def collect(cls, rows: DataFrame) -> "Table | None":
        """From ``row_id``, ``features``, ``label_code`` and ``fold``; None if
        they are too many to send to tasks."""
        size = rows.agg(F.sum(8 * F.size("features"))).first()[0] or 0
        if size > LARGEST_TABLE:
            return None
        found = (rows.select("row_id", "features", "label_code", "fold", F.xxhash64("features", "label_code").alias("place"))
                 .toArrow().sort_by([("place", "ascending"), ("row_id", "ascending")]).combine_chunks())
        flat = found["features"].combine_chunks().flatten().to_numpy()
        return cls(found["row_id"].to_numpy(), flat.reshape(len(found), -1),
                   found["label_code"].to_numpy(), found["fold"].to_numpy())


class SharedColumns:
    """Binned features with one column for features of which at most one is up
    in a row, such as those of a category's levels: the sums over a feature's
    upper bin are then one cell, and the lower bin is what is left of the node.

    Cells of all columns lie side by side.  A cell stands for a split: the rows
    up to a cut of its feature, or the upper bin of a feature with one cut."""

    def __init__(self, rows: Binned):
        self.columns, numeric, shared = [], [], []
        for f, cuts in enumerate(rows.cuts):
            if len(cuts) != 1:
                numeric.append(([f] * (len(cuts) + 1), rows.bins[:, f].astype(np.intp)))
                continue
            up = np.flatnonzero(rows.bins[:, f])
            features, column = next((s for s in shared if not s[1][up].any()), (None, None))
            if features is None:
                features, column = [f], np.zeros(len(rows.bins), np.intp)  # cell 0: none of them is up
                shared.append((features, column))
            features.append(f)
            column[up] = len(features) - 1
        self.columns = numeric + shared
        widths = [len(features) for features, _ in self.columns]
        self.firsts = np.cumsum([0, *widths])
        self.summed = len(numeric)  # columns whose cells hold all rows up to a cut
        self.feature = np.array([f for features, _ in self.columns for f in features], np.int64)
        self.cut = np.concatenate([np.arange(w) if c < self.summed else np.zeros(w, int) for c, w in enumerate(widths)])
        self.upper = np.arange(len(self.feature)) >= self.firsts[self.summed]
        self.no_split = self.firsts[self.summed:-1]

    def sums(self, rows: np.ndarray, node: np.ndarray, n_nodes: int, targets: np.ndarray) -> np.ndarray:
        """Sum of the targets, and number of rows, in every bin of every node."""
        found, mine = np.empty((2, n_nodes, self.firsts[-1])), targets[rows]
        for (_, column), first, last in zip(self.columns, self.firsts, self.firsts[1:]):
            cell = column[rows] + node * (last - first)
            found[0, :, first:last] = np.bincount(cell, mine, n_nodes * (last - first)).reshape(n_nodes, -1)
            found[1, :, first:last] = np.bincount(cell, minlength=n_nodes * (last - first)).reshape(n_nodes, -1)
        return found

    def best(self, sums: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each node the cell that splits it best, the gain in squared
        error, and the sums (targets, rows) on the cell's side."""
        part = sums.copy()
        for first, last in zip(self.firsts[:self.summed], self.firsts[1:]):
            np.cumsum(sums[:, :, first:last], axis=2, out=part[:, :, first:last])
        part[:, :, self.no_split] = 0
        rest = totals[:, :, None] - part
        score = part[0] ** 2 / np.maximum(part[1], 1) + rest[0] ** 2 / np.maximum(rest[1], 1)
        top, each = score.argmax(1), np.arange(len(score))
        return top, score[each, top] - totals[0] ** 2 / totals[1], part[:, each, top]


def boosted_tree(rows: Binned, columns: SharedColumns, targets: np.ndarray, depth: int) -> tuple[Tree, np.ndarray]:
    """The tree that :func:`grow` finds for one target, and the leaf of every
    row.  ``rows`` begins with the rows that the targets belong to; those after
    them only pass through the tree.

    Only the smaller child of a node is summed up; the other one is the rest."""
    n_features, bins = rows.bins.shape[1], rows.bins.ravel()
    moving, leaf = np.arange(len(rows.bins)), np.zeros(len(rows.bins), np.int64)
    node, made = leaf, 1
    sums = columns.sums(moving[:len(targets)], node[:len(targets)], 1, targets)
    totals = np.array([[targets.sum()], [float(len(targets))]])
    all_totals, feature, threshold, left = [totals], [], [], []
    for level in range(depth):
        cell, gain, part = columns.best(sums, totals)
        split = np.flatnonzero(gain > 1e-9 * totals[1])
        chosen, cut = np.full(len(cell), LEAF), columns.cut[cell]
        chosen[split] = columns.feature[cell[split]]
        children = np.full(len(cell), LEAF)
        children[split] = made + 2 * np.arange(len(split))
        feature.append(chosen)
        threshold.append(np.array([rows.cuts[f][c] if f != LEAF else 0.0 for f, c in zip(chosen.tolist(), cut.tolist())]))
        left.append(children)
        if not len(split):
            break
        # Sums of the children, left and right in turn.
        part, rest = part[:, split], totals[:, split] - part[:, split]
        upper = columns.upper[cell[split]]
        totals = np.stack([np.where(upper, rest, part), np.where(upper, part, rest)], axis=2).reshape(2, -1)
        all_totals.append(totals)
        if len(split) < len(cell):
            goes_on = chosen[node] != LEAF
            moving, node = moving[goes_on], node[goes_on]
        child = children[node] + (bins[moving * n_features + chosen[node]] > cut[node])
        leaf[moving] = child
        node = child - made
        made += 2 * len(split)
        if level + 1 < depth:
            smaller = 2 * np.arange(len(split)) + (totals[1, 1::2] < totals[1, ::2])
            known = np.searchsorted(moving, len(targets))
            summed = np.flatnonzero(smaller[node[:known] >> 1] == node[:known])
            found = columns.sums(moving[summed], node[summed] >> 1, len(split), targets)
            parents, sums = sums[:, split], np.empty((2, 2 * len(split), found.shape[2]))
            sums[:, smaller], sums[:, smaller ^ 1] = found, parents - found
    else:  # the deepest nodes are leaves
        feature.append(np.full(totals.shape[1], LEAF))
        threshold.append(np.zeros(totals.shape[1]))
        left.append(np.full(totals.shape[1], LEAF))
    (value, cover), left = np.concatenate(all_totals, axis=1), np.concatenate(left)
    return Tree(1.0, left, np.where(left == LEAF, LEAF, left + 1), np.concatenate(feature), np.concatenate(threshold),
                value / cover, cover), leaf


def boosted_class(rows: np.ndarray, is_class: np.ndarray, rounds: int, depth: int, learning_rate: float,
                  asked: np.ndarray | None = None) -> Iterator[tuple[Tree, np.ndarray]]:
    """Trees of a boosted model that tells one class from the others, with the
    margin of each row, then of each ``asked`` one, after every round.  The
    probability is 1 / (1 + exp(-2 margin))."""
    binned, sign = Binned.of(rows), np.where(is_class, 1.0, -1.0)
    columns = SharedColumns(binned)
    if asked is not None:
        binned = Binned(np.concatenate([binned.bins, binned.bins_of(asked)]), binned.cuts)
    margin = np.zeros(len(binned.bins))
    for turn in range(rounds):
        residual = 4 * sign / (1 + np.exp(2 * sign * margin[:len(sign)])) if turn else sign
        # Whole multiples of EXACT add up to the same sum in any order.
        tree, leaf = boosted_tree(binned, columns, np.rint(residual / EXACT) * EXACT, depth)
        tree.weight = learning_rate if turn else 1.0
        margin = margin + tree.weight * tree.value[leaf]
        yield tree, margin


def forest_tree(rows: Binned, classes: np.ndarray, seed: list[int], depth: int,
                min_rows: int) -> tuple[Tree, np.ndarray]:
    """One tree of a forest, on rows drawn with replacement, and its features' gains."""
    random = np.random.default_rng(seed)
    counts = np.bincount(random.integers(0, len(classes), len(classes)), minlength=len(classes)).astype(float)
    drawn = np.flatnonzero(counts)
    tried = max(1, round(rows.bins.shape[1] ** 0.5))
    tree, _, gains = grow(Binned(rows.bins[drawn], rows.cuts), classes[drawn], counts[drawn], depth, min_rows, tried, random)
    return tree, gains


def _shared_out(table: Table, work: list[tuple], schema: str, run, rows: DataFrame) -> DataFrame:
    """Runs ``run(table, item number)`` for every item, each in its own task."""
    spark = rows.sparkSession
    # As plain arrays, so that tasks need not import this package.
    sent = spark.sparkContext.broadcast(vars(table))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item in batch["id"]:
                yield from run(Table(**sent.value), work[item])

    return spark.range(0, len(work), 1, len(work)).mapInPandas(each, schema)


def held_out_votes(kind: str, rows: DataFrame, table: Table, fits: list[Fit], n_classes: int, seed: int) -> DataFrame:
    """``fit`` (its number), ``size``, ``row_id``, ``label_code`` and ``votes``:
    for every held-out row the mean class shares of a forest's leaves, or the
    class margins of a boosted fit."""

    def votes(number: int, size: int, table: Table, held: np.ndarray, values: np.ndarray, first: int) -> pd.DataFrame:
        columns = {f"v{k}": values[:, k - first] if first <= k < first + values.shape[1] else 0.0 for k in range(n_classes)}
        return pd.DataFrame({"fit": number, "size": size, "row_id": table.ids[held], "label_code": table.labels[held],
                             **columns})

    def boosted(table: Table, item: tuple) -> Iterator[pd.DataFrame]:
        number, wanted = item
        fit = fits[number]
        train, held = np.isin(table.folds, fit.train), np.isin(table.folds, fit.held)
        grown = boosted_class(table.features[train], table.labels[train] == wanted, max(fit.sizes),
                              asked=table.features[held], **fit.params)
        for done, (_, margin) in enumerate(grown, 1):
            if done in fit.sizes:
                yield votes(number, done, table, held, margin[train.sum():, None], wanted)

    def forest(table: Table, item: tuple) -> Iterator[pd.DataFrame]:
        number, first, last = item
        fit = fits[number]
        train, held = np.isin(table.folds, fit.train), np.isin(table.folds, fit.held)
        binned, classes = Binned.of(table.features[train]), np.eye(n_classes)[table.labels[train]]
        asked, total = table.features[held], np.zeros((held.sum(), n_classes))
        for t in range(first, last):
            tree, _ = forest_tree(binned, classes, [seed, t], **fit.params)
            total += tree.value[tree.leaves(asked)]
        for size in fit.sizes:
            if size >= last:
                yield votes(number, size, table, held, total / size, 0)

    if kind == "boosted":
        # The deepest take longest and start first.
        deepest = sorted(range(len(fits)), key=lambda n: -fits[n].params.get("depth", 0))
        work = [(n, k) for n in deepest for k in range(n_classes)]
    else:
        work = [(n, a, min(a + TREES_PER_TASK, end)) for n, fit in enumerate(fits)
                for start, end in zip([0, *sorted(fit.sizes)], sorted(fit.sizes)) for a in range(start, end, TREES_PER_TASK)]
    columns = [f"v{k}" for k in range(n_classes)]
    schema = "fit int, size int, row_id long, label_code int, " + ", ".join(f"{c} double" for c in columns)
    found = _shared_out(table, work, schema, boosted if kind == "boosted" else forest, rows)
    return (found.groupBy("fit", "size", "row_id", "label_code").agg(*[F.sum(c).alias(c) for c in columns])
            .select("fit", "size", "row_id", "label_code", F.array(*columns).alias("votes")))


def forest_gains(rows: DataFrame, table: Table, trees: int, params: dict, n_classes: int, seed: int) -> list[float]:
    """Share of each feature in what a forest's splits gain, the mean over trees."""

    def run(table: Table, item: tuple) -> Iterator[pd.DataFrame]:
        binned, classes = Binned.of(table.features), np.eye(n_classes)[table.labels]
        for t in range(*item):
            _, gains = forest_tree(binned, classes, [seed, t], **params)
            yield pd.DataFrame({"feature": np.arange(len(gains)), "share": gains / (gains.sum() or 1)})

    work = [(a, min(a + TREES_PER_TASK, trees)) for a in range(0, trees, TREES_PER_TASK)]
    found = _shared_out(table, work, "feature int, share double", run, rows)
    shares = {r["feature"]: r["share"] for r in found.groupBy("feature").agg((F.sum("share") / trees).alias("share")).collect()}
    return [shares.get(f, 0.0) for f in range(table.features.shape[1])]


NODES = ("class_index int, tree int, weight double, node int, left int, right int, feature int, threshold double, "
         "value double, cover double")


def boosted_nodes(rows: DataFrame, table: Table, rounds: int, n_classes: int, params: dict) -> DataFrame:
    """The nodes of a boosted fit on all rows, one model per class."""

    def run(table: Table, item: tuple) -> Iterator[pd.DataFrame]:
        # One class model a task; its rounds follow one another.
        for number, (tree, _) in enumerate(boosted_class(table.features, table.labels == item[0], rounds, **params)):
            yield pd.DataFrame({"class_index": item[0], "tree": number, "weight": tree.weight,
                                "node": np.arange(len(tree.left)), "left": tree.left, "right": tree.right,
                                "feature": tree.feature, "threshold": tree.threshold, "value": tree.value,
                                "cover": tree.cover})

    return _shared_out(table, [(k,) for k in range(n_classes)], NODES, run, rows)


def saved_mllib_nodes(spark: SparkSession, folder: str, n_classes: int) -> DataFrame:
    """The same table from a saved one-vs-rest model of boosted trees."""
    models = []
    for k in range(n_classes):
        nodes = spark.read.parquet(f"{folder}/model_{k}/data").select("treeID", "nodeData.*")
        weights = spark.read.parquet(f"{folder}/model_{k}/treesMetadata").select(
            F.col("_1").alias("treeID"), F.col("_3").alias("weight"))
        models.append(nodes.join(weights, "treeID").select(
            F.lit(k).alias("class_index"), F.col("treeID").alias("tree"), "weight", F.col("id").alias("node"),
            F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
            F.when(F.col("leftChild") < 0, LEAF).otherwise(F.col("split.featureIndex")).alias("feature"),
            F.coalesce(F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)), F.lit(0.0)).alias("threshold"),
            F.col("prediction").alias("value"), F.col("rawCount").cast("double").alias("cover")))
    return reduce(DataFrame.unionByName, models)


class BoostedTrees:
    """A boosted classifier: the trees of every class model.  Their number and
    depth are settings, so the model's size does not grow with the data."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes
        found = nodes.toPandas().sort_values(["class_index", "tree", "node"])
        columns = ["left", "right", "feature", "threshold", "value", "cover"]
        trees = {key: Tree(float(t["weight"].iloc[0]), *(t[c].to_numpy() for c in columns))
                 for key, t in found.groupby(["class_index", "tree"])}
        self.classes = [[t for (of, _), t in trees.items() if of == k] for k in sorted({of for of, _ in trees})]

    def save(self, path: str) -> None:
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls(spark.read.parquet(path))

    def margins(self, spark: SparkSession, features: str) -> Column:
        """Array of one margin per class for a column of feature arrays."""
        sent = spark.sparkContext.broadcast([[vars(t) for t in trees] for trees in self.classes])

        @F.pandas_udf("array<double>")
        def margins(rows: pd.Series) -> pd.Series:
            asked = np.array(rows.tolist(), float).reshape(len(rows), -1)
            found = np.zeros((len(rows), len(sent.value)))
            for k, trees in enumerate(sent.value):
                for tree in (Tree(**t) for t in trees):
                    found[:, k] += tree.weight * tree.value[tree.leaves(asked)]
            return pd.Series(list(found))

        return margins(F.col(features))

    def gains(self, n_features: int) -> list[float]:
        """Share of each feature in what the splits gain, the mean over classes."""
        shares = np.zeros((len(self.classes), n_features))
        for share, trees in zip(shares, self.classes):
            for t in trees:
                split = np.flatnonzero(t.feature != LEAF)
                explained = t.cover * t.value ** 2
                np.add.at(share, t.feature[split], explained[t.left[split]] + explained[t.right[split]] - explained[split])
        return (shares / np.maximum(shares.sum(1, keepdims=True), 1e-300)).mean(0).tolist()
