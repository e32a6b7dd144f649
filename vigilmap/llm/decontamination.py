"""Finding benchmark passages in a corpus by a prefix-filtered set join.

A benchmark item contributes windows of consecutive words, and a document that
contains a window contains each of its shingles.  So it is enough to join on
one necessary shingle per window: the one rarest in the corpus.  Where a
document has it, its place fixes where the window would start; if the window
fits into the document there, its words are compared one by one.

The benchmark is the query set: it travels to the tasks in blocks of bounded
size, and every block meets all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.text_arrays import (Words, byte_offsets, row_key, selected_columns, sequence_hashes, slices,
                                      split_words, text_bytes)

SHINGLE_WORDS = 3
BLOCK_BYTES = 8 << 20

# What each byte counts as: A-Z as a-z; letters, digits and all characters
# outside ASCII as themselves; anything else separates words.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                       for b in range(256)], np.uint8)


def _texts_words(texts: pa.Array) -> Words:
    return split_words(*byte_offsets(texts), WORD_BYTES)


class WindowIndex:
    """The distinct windows of some benchmark items, found by their rarest shingle."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        words = _texts_words(texts)
        hashes = words.hashes()
        self.items: dict[bytes, set[str]] = defaultdict(set)
        self.shingles: dict[bytes, tuple[int, np.ndarray]] = {}  # by window: shingle length, hashes
        for item, first, last in zip(ids, words.firsts[:-1], words.firsts[1:]):
            length = min(window, last - first)
            for start in range(first, last - length + 1 if length else first):
                text = words.joined(start, start + length)
                self.items[text].add(item)
                if text not in self.shingles:
                    size = min(SHINGLE_WORDS, length)
                    self.shingles[text] = size, sequence_hashes(hashes[start:start + length], size)
        self.by_shingle: dict[int, dict[int, list[tuple[int, int, bytes]]]] = {}

    def sought(self) -> dict[int, np.ndarray]:
        """By shingle length, the hashes to look for: all of them, or once
        ``order_by_rarity`` has run, the necessary ones."""
        found = {size: list(places) for size, places in self.by_shingle.items()}
        if not found:
            for size, hashes in self.shingles.values():
                found.setdefault(size, []).extend(hashes.tolist())
        return {size: np.unique(np.array(values, np.uint64)) for size, values in found.items()}

    def order_by_rarity(self, counts: dict[tuple[int, int], int]) -> None:
        for text, (size, hashes) in self.shingles.items():
            rarest = min(range(len(hashes)), key=lambda i: (counts.get((size, int(hashes[i])), 0), int(hashes[i])))
            self.by_shingle.setdefault(size, {}).setdefault(int(hashes[rarest]), []).append(
                (rarest, len(hashes) + size - 1, text))
        self.shingles = {}


def _places(hashes: np.ndarray, size: int, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sought shingles stand, and which of them."""
    shingles = sequence_hashes(hashes, size)
    rough = np.zeros(1 << 16, bool)
    rough[sought & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(rough[shingles & np.uint64(0xFFFF)])
    which = np.minimum(np.searchsorted(sought, shingles[at]), len(sought) - 1)
    same = sought[which] == shingles[at]
    return at[same], which[same]


def _shingle_counts(texts: DataFrame, sought: dict[int, np.ndarray]) -> dict[tuple[int, int], int]:
    """Occurrences in the whole corpus of the benchmark's shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(values), np.int64) for size, values in sought.items()}
        for batch in slices(batches):
            hashes = _texts_words(batch.column("text")).hashes()
            for size, values in sought.items():
                totals[size] += np.bincount(_places(hashes, size, values)[1], minlength=len(values))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), size), pa.int32()), pa.array(seen),
                                              pa.array(total[seen])], ["size", "which", "n"])

    counts = (texts.select("text").mapInArrow(run, "size int, which long, n long")
              .groupBy("size", "which").agg(F.sum("n").alias("n")).toArrow().to_pylist())
    return {(r["size"], int(sought[r["size"]][r["which"]])): r["n"] for r in counts}


def _hits(texts: DataFrame, index: WindowIndex) -> DataFrame:
    """(doc_id, key, n_words, places of hit words, items) per document row."""
    sought = index.sought()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _texts_words(batch.column("text"))
            hashes = words.hashes()
            change = np.zeros(len(hashes) + 1, np.int64)
            items: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for size, values in sought.items():
                at, which = _places(hashes, size, values)
                docs = np.searchsorted(words.firsts, at, side="right") - 1
                for place, value, doc in zip(at.tolist(), values[which].tolist(), docs.tolist()):
                    for offset, length, text in index.by_shingle[size][value]:
                        start = place - offset
                        if (words.firsts[doc] <= start and start + length <= words.firsts[doc + 1]
                                and words.joined(start, start + length) == text):
                            change[start] += 1
                            change[start + length] -= 1
                            items[doc] |= index.items[text]
            hits: list[list[int]] = [[] for _ in range(batch.num_rows)]
            covered = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            docs = np.searchsorted(words.firsts, covered, side="right") - 1
            for word, doc in zip(covered.tolist(), docs.tolist()):
                hits[doc].append(word - int(words.firsts[doc]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(np.diff(words.firsts)),
                 pa.array(hits, pa.list_(pa.int32())), pa.array([list(i) for i in items], pa.list_(pa.string()))],
                ["doc_id", "key", "n_words", "hits", "items"])

    return texts.mapInArrow(run, "doc_id long, key long, n_words long, hits array<int>, items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document row: doc_id, key (see ``row_key``), n_words, n_hit
    (words inside any occurrence of a benchmark window) and item_ids (array of
    the items whose windows occur, as strings in order).

    A window is ``window`` consecutive words of an item; a shorter item is one
    window, one without words none.  Null texts have no words.  An item with a
    null id counts for n_hit only.  An empty benchmark hits nothing."""
    texts = selected_columns(docs, doc_id=F.col("doc_id").cast("long"), key=row_key(), text=text_bytes())
    items = selected_columns(benchmark, id=F.col("item_id").cast("string"), text=text_bytes()).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = WindowIndex(part["id"].to_pylist(), part["text"], window)
        index.order_by_rarity(_shingle_counts(texts, index.sought()))
        hits = _hits(texts, index).withColumn("block", F.lit(block))
        found = hits if found is None else found.unionByName(hits)
    if blocks > 1:  # rows that repeat id and text are alike: they part again at the end
        found = (found.groupBy("doc_id", "key")
                 .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
                      F.flatten(F.collect_list("items")).alias("items"),
                      F.count_if(F.col("block") == 0).cast("int").alias("copies"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    return found.select("doc_id", "key", "n_words", F.size(F.array_distinct("hits")).cast("long").alias("n_hit"),
                        F.array_sort(F.array_compact(F.array_distinct("items"))).alias("item_ids"))
