"""Exact set membership from a cascade of Bloom filters.

The first filter encodes the listed keys.  Some unlisted keys of the universe
pass it by chance; the second filter encodes exactly those, the third the
listed keys that pass the second, and so on until nothing passes wrongly.
For every key of the universe the first level that rejects it then tells for
certain whether it is listed: no join, no key table, only a few bits a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.text_arrays import mixed
from vigilmap.session import work_root

# A cascade is held by every task, so its size is checked when it is built.
MAX_FILTER_BYTES = 256 << 20
LATER_FALSE_POSITIVES = 1 / 16


def key_hashes(key: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, from which all bit positions derive."""
    return F.xxhash64(key), F.xxhash64(F.lit("second"), key)


@dataclass
class Level:
    number: int
    hashes: int
    words: np.ndarray

    def positions(self, first: np.ndarray, second: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(self.hashes):
            step = np.uint64(64 * self.number + i + 1)
            yield mixed(first + second * step) % np.uint64(64 * len(self.words))

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), bool)
        for at in self.positions(first, second):
            found &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


@dataclass
class BloomCascade:
    levels: list[Level] = field(default_factory=list)

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys of the universe, given by their two hashes, are listed."""
        first, second = first.view(np.uint64), second.view(np.uint64)
        listed = np.zeros(len(first), bool)
        open_keys = np.arange(len(first))
        for number, level in enumerate(self.levels):
            passed = level.passes(first[open_keys], second[open_keys])
            open_keys = open_keys[passed]
            # What passes the last level so far belongs to the kind that level encodes.
            listed[open_keys] = number % 2 == 0
        return listed


def _filtered(keys: DataFrame, level: Level) -> DataFrame:
    """The keys (key, first, second) that pass one level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.asarray(batch.column(c)).view(np.uint64) for c in ("first", "second"))
            yield batch.filter(pa.array(level.passes(first, second)))

    return keys.mapInArrow(run, keys.schema)


def _encoded(keys: DataFrame, count: int, number: int, false_positives: float, max_bytes: int) -> Level:
    """A level that every one of ``keys`` passes, its words merged by Spark."""
    bits = max(64, int(np.ceil(count * -np.log(false_positives) / np.log(2) ** 2)))
    if bits // 8 > max_bytes:
        raise ValueError(f"a filter of {bits // 8} bytes exceeds max_bytes={max_bytes}: "
                         "split the list and judge by each part")
    level = Level(number, max(1, round(-np.log2(false_positives))), np.zeros(-(-bits // 64), np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.asarray(batch.column(c)).view(np.uint64) for c in ("first", "second"))
            at = np.concatenate(list(level.positions(first, second)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["word", "bits"])

    words = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    merged = words.toArrow()
    level.words[np.asarray(merged["word"])] = np.asarray(merged["bits"]).view(np.uint64)
    return level


def build_cascade(universe: DataFrame, listed: DataFrame, universe_size: int,
                  max_bytes: int = MAX_FILTER_BYTES) -> BloomCascade:
    """Cascade over ``universe`` (column ``key``, repeats allowed, read once)
    for the keys of ``listed``.  ``universe_size`` only tunes the first level.

    Null keys are ignored.  Nothing listed: no key is contained."""
    work_root(universe.sparkSession)

    def with_hashes(keys: DataFrame) -> DataFrame:
        first, second = key_hashes(F.col("key"))
        return keys.select("key", first.alias("first"), second.alias("second")).filter("key is not null")

    inside = with_hashes(listed.select("key").distinct()).checkpoint()
    count = inside.count()
    if not count:
        return BloomCascade()
    rate = min(0.5, max(1e-9, 0.7 * count / max(universe_size, 1)))
    levels = [_encoded(inside, count, 0, rate, max_bytes)]
    outside = (_filtered(with_hashes(universe), levels[0]).distinct()
               .join(inside.select("key"), "key", "left_anti").checkpoint())
    encoded, tested = outside, inside
    while count := encoded.count():
        if len(levels) == 64:
            raise ValueError("two keys share both hashes")
        levels.append(_encoded(encoded, count, len(levels), LATER_FALSE_POSITIVES, max_bytes))
        encoded, tested = _filtered(tested, levels[-1]).checkpoint(), encoded
    return BloomCascade(levels)
