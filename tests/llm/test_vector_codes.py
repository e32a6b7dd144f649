"""Vector codes against a version that measures every distance."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from vigilmap.llm.vector_codes import distances, nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, code string"


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def all_distances(rows: list[tuple], parts: int, entries: int, rounds: int) -> Counter:
    rows = sorted((r for r in rows if usable(r[1])), key=lambda r: r[0])
    points = np.array([[math.floor(4096 * x) for x in v] for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = points[:entries].copy()
    for turn in range(rounds + 1):
        squared = ((points[:, None] - books[None]) ** 2).sum(-1)
        chosen = squared.argmin(1)
        if turn < rounds:
            for e, p in np.ndindex(books.shape[:2]):
                if (mine := points[chosen[:, p] == e, p]).size:
                    books[e, p] = mine.sum(0) // len(mine)
    errors = squared.min(1).sum(1).tolist()
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).ravel().tolist())).encode()).hexdigest()
    return Counter((i, label, "".join(f"{c:02x}" for c in codes), error, by_label[label], digest)
                   for (i, _, label), codes, error in zip(rows, chosen.tolist(), errors))


@pytest.mark.parametrize("count", [9, 700])
def test_codes_equal_those_of_all_distances(spark, count):
    random = np.random.default_rng(count)
    vectors = np.float32(random.normal(0, 0.2, (count, 16))).tolist()
    vectors[3] = vectors[5] = vectors[7]  # ties
    labels = [None if n % 5 == 0 else n % 3 for n in range(count)]
    rows = list(zip(range(count), vectors, labels))
    rows += [rows[8], (count, None, 1), (count + 1, [None] * 16, 1), (count + 2, [math.nan] * 16, None),
             (count + 3, [math.inf] + [0.0] * 15, 2), (count + 4, [0.0] * 16, 2)]
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    got = vector_codes(table, parts=4, entries=16, rounds=3)
    assert Counter(map(tuple, got.collect())) == all_distances(rows, 4, 16, 3)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, "x", "x", "x"), (2, [], 1, "x", "x", "x")], SCHEMA)
    assert vector_codes(table).count() == vector_codes(table.limit(0)).count() == 0


def test_vectors_of_another_length_are_left_out(spark):
    table = spark.createDataFrame([(1, [0.5] * 8), (2, [0.5] * 16), (3, [0.25] * 8)], "vec_id long, embedding array<float>")
    got = vector_codes(table.selectExpr("*", "1 as label"))
    assert sorted((r.vec_id, r.code, r.error) for r in got.collect()) == [(1, "00" * 8, 0), (3, "01" * 8, 0)]


def test_bounds_spare_distances_without_changing_the_nearest():
    random = np.random.default_rng(2)
    points, entries, pivots = (random.integers(-900, 900, (n, 8)) for n in (500, 16, 4))
    entries[4] = entries[2]
    chosen, squared = nearest_entries(points, entries, distances(points[:, None], pivots[None]),
                                      distances(pivots[:, None], entries[None]))
    every = ((points[:, None] - entries[None]) ** 2).sum(-1)
    assert (chosen == every.argmin(1)).all() and (squared == every.min(1)).all()
