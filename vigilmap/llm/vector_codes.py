"""Short codes for long vectors: each vector is cut into parts, and each part is
replaced by the number of the nearest entry of its position's codebook.

Components are whole numbers, so results do not depend on how rows are spread.
Finding the nearest entry needs few exact distances.  How far every part lies
from a few fixed pivots is worked out once and stored.  In each round the
pivots' distances to the entries then give, by the triangle inequality, how near
an entry can be at best.  Entries are tried in the order of that bound until it
exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.session import scratch_path

PIVOTS = 4
LARGEST = 1 << 27  # so that squared distances of 64 components fit a long
ROUNDING = 1e-6  # relative error allowed for in stored distances
BATCH_ROWS = 4096


@dataclass
class Codebooks:
    """``entries[part, entry]`` holds an entry's components, ``pivots[part]``
    the fixed points that distances of that part are stored for."""

    entries: np.ndarray
    pivots: np.ndarray

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance for every part of every vector."""
        chosen = np.empty(parts.shape[:2], np.int64)
        squared = np.empty(parts.shape[:2], np.int64)
        for p, entries in enumerate(self.entries):
            pivot_entry = distances(self.pivots[p][:, None], entries[None])
            chosen[:, p], squared[:, p] = nearest_entries(parts[:, p], entries, to_pivots[:, p], pivot_entry)
        return chosen, squared


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1).astype(np.float64))


def nearest_entries(points: np.ndarray, entries: np.ndarray, to_pivots: np.ndarray,
                    pivot_entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to every point (the lower of equals) and its
    squared distance."""
    bound = np.zeros((len(points), len(entries)))
    for mine, theirs in zip(to_pivots.T[:, :, None], pivot_entry[:, None]):
        np.maximum(bound, np.abs(mine - theirs) - ROUNDING * (mine + theirs), out=bound)
    order = np.argsort(bound, axis=1)
    least = np.take_along_axis(bound, order, 1) ** 2 * (1 - ROUNDING)
    best = np.full(len(points), np.iinfo(np.int64).max)
    chosen = np.full(len(points), len(entries))
    open_ = np.arange(len(points))
    for turn in range(len(entries)):
        open_ = open_[least[open_, turn] <= best[open_]]
        if not len(open_):
            break
        entry = order[open_, turn]
        squared = ((points[open_] - entries[entry]) ** 2).sum(1)
        better = (squared < best[open_]) | (squared == best[open_]) & (entry < chosen[open_])
        best[open_[better]], chosen[open_[better]] = squared[better], entry[better]
    return chosen, best


def spread_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from one another: each has the largest sum of distances to
    those chosen before it."""
    chosen, total = [0], distances(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        total[chosen] = -1
        chosen.append(int(np.argmax(total)))
        total += distances(entries, entries[chosen[-1]])
    return entries[chosen]


def whole_numbers(vectors: pa.Array, shape: tuple[int, ...], scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(shape)


def vector_codes(vectors: DataFrame, vector_column: str = "embedding", id_column: str = "vec_id",
                 label_column: str = "label", parts: int = 8, entries: int = 16, rounds: int = 6,
                 scale: int = 4096) -> DataFrame:
    """One row per usable vector: its id and label, ``code`` (entry numbers in
    part order, two hex digits each), ``error`` (squared distances to the
    entries, summed over parts), ``label_error`` (errors summed over the rows
    of one label, null labels together) and ``codebooks_sha256``.

    Components are multiplied by ``scale`` and rounded down.  The codebooks
    start as the parts of the ``entries`` vectors with the smallest ids (of
    repeated ids the smaller vector first) and are moved to the mean of their
    parts, rounded down, ``rounds`` times.

    Rows whose vector is null, empty or holds null or infinite components or no
    numbers are left out, and so are vectors shorter or longer than that of the
    smallest id; the length must be a multiple of ``parts``.  Repeated rows
    count as often as they occur.  Components beyond 2**27 after scaling count
    as 2**27.  An empty table gives no rows; other columns are not read."""
    spark = vectors.sparkSession
    usable = (vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                             F.col(vector_column).cast("array<double>").alias("vector"))
              .filter("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"))
    first = usable.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    schema = f"`{id_column}` {usable.schema['id'].dataType.simpleString()}, " \
             f"`{label_column}` {usable.schema['label'].dataType.simpleString()}"
    if not first:
        return spark.createDataFrame([], f"{schema}, code string, error long, label_error long, codebooks_sha256 string")
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    usable = usable.filter(F.size("vector") == length)
    start = np.array([r.vector for r in first if len(r.vector) == length])
    if len(start) < len(first):
        start = np.array([r.vector for r in usable.select("id", "vector")
                          .orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()])
    start = whole_numbers(pa.array(list(start)), (len(start), parts, length // parts), scale).swapaxes(0, 1)
    books = Codebooks(start, np.stack([spread_pivots(e, PIVOTS) for e in start]))

    stored = scratch_path(spark, "vector-parts")
    _measured(usable, books, scale).write.parquet(stored)
    measured = spark.read.parquet(stored)
    for _ in range(rounds):
        books = Codebooks(_moved(measured, books), books.pivots)

    coded_at, totals_at = scratch_path(spark, "vector-codes"), scratch_path(spark, "label-errors")
    _coded(measured, books).write.parquet(coded_at)
    coded = spark.read.parquet(coded_at)
    # Read back, so that Spark knows the size of the totals when it chooses the join.
    coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(totals_at)
    return (coded.join(spark.read.parquet(totals_at), F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_column), F.col("label").alias(label_column), "code", "error", "label_error",
                    F.lit(books.sha256()).alias("codebooks_sha256")))


def _measured(usable: DataFrame, books: Codebooks, scale: int) -> DataFrame:
    """Components as whole numbers, and the distances of parts to their pivots."""
    parts, _, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                piece = batch.slice(start, BATCH_ROWS)
                points = whole_numbers(piece.column("vector"), (piece.num_rows, parts, width), scale)
                to_pivots = distances(points[:, :, None], books.pivots[None]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), piece.column("label"), _packed(points.astype(np.int32)), _packed(to_pivots)],
                    ["id", "label", "parts", "to_pivots"])

    schema = f"id {usable.schema['id'].dataType.simpleString()}, label {usable.schema['label'].dataType.simpleString()}"
    return usable.mapInArrow(run, f"{schema}, parts binary, to_pivots binary")


def _packed(rows: np.ndarray) -> pa.Array:
    size = rows[0].nbytes
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(np.arange(0, (len(rows) + 1) * size, size, dtype=np.int32)), pa.py_buffer(rows.tobytes())])


def _pieces(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the stored table with their parts and pivot distances."""
    parts, _, width = books.entries.shape
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            piece = batch.slice(start, BATCH_ROWS)
            points, to_pivots = (np.frombuffer(b"".join(piece.column(name).to_pylist()), kind).reshape(len(piece), parts, -1)
                                 for name, kind in (("parts", np.int32), ("to_pivots", np.float32)))
            yield piece, points.astype(np.int64), to_pivots.astype(np.float64)


def _moved(measured: DataFrame, books: Codebooks) -> np.ndarray:
    """Every entry moved to the mean of the parts nearest to it.  Tasks send one
    sum per component and entry."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for _, points, to_pivots in _pieces(batches, books):
            chosen, _ = books.nearest(points, to_pivots)
            counted = np.concatenate([points, np.ones((*points.shape[:2], 1), np.int64)], axis=2)
            np.add.at(sums, (np.arange(parts)[None], chosen), counted)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(sums.ravel()[used])], ["slot", "total"])

    totals = np.zeros(parts * entries * (width + 1), np.int64)
    rows = measured.select("parts", "to_pivots").mapInArrow(run, "slot long, total long")
    for slot, total in rows.groupBy("slot").agg(F.sum("total")).collect():
        totals[slot] = total
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[..., -1:]
    return np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books.entries)


def _coded(measured: DataFrame, books: Codebooks) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, points, to_pivots in _pieces(batches, books):
            chosen, squared = books.nearest(points, to_pivots)
            digits = chosen.astype(np.uint8).tobytes().hex()
            size = 2 * chosen.shape[1]
            codes = [digits[i:i + size] for i in range(0, len(digits), size)]
            yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("label"), pa.array(codes, pa.string()),
                                              pa.array(squared.sum(1))], ["id", "label", "code", "error"])

    schema = ", ".join(f"{c} {measured.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    return measured.mapInArrow(run, f"{schema}, code string, error long")
