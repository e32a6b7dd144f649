"""Removing long byte strings that occur more than once, by longest previous
factors over the suffixes that can have one.

A string of ``min_bytes`` that occurs twice has the same anchor, the least
hash of its short substrings, at the same place both times.  Consecutive
strings with one anchor form a run.  Runs meet by a hash of the anchor and its
surroundings; most meet nobody and are done with, and runs that are equal as a
whole repeat altogether.  What remains, runs that agree around the anchor but
not to their ends, are the edges of copied passages.  Only their texts are
fetched and their suffixes sorted: the previous and next smaller positions in
suffix order give each suffix its longest previous factor.  Where very many
runs meet, as around a footer that much of the corpus has, they are cut into
short ones, which meet again by nearly all of their text; few of those differ.
If very many still do, they are not gathered; their windows find each other by
digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.key_filter import key_bitmap, map_with_spans, possible, with_items
from vigilmap.llm.text_arrays import (byte_offsets, mixed, prefix_hash, row_key, selected_columns, slices,
                                      substring_hashes, text_bytes, window_minimum)
from vigilmap.llm.window_digests import digest_columns, repeated_windows
from vigilmap.session import work_root

BUCKET_BYTES = 8 << 20
SORTED_RUNS = 256  # most runs of one meeting whose suffixes are sorted together
WINDOW_ROWS = 1000  # runs cut into windows at a time
LAST_ID = np.iinfo(np.int64).max
RUNS = "meeting long, body long, id long, key long, first long, count long, anchor long"


def _runs(min_bytes: int):
    """Per text, the runs of windows with one anchor: meeting (hash of the
    anchor and what surrounds it), body (hash of the whole run), first window
    and number of windows."""
    anchor = max(1, min_bytes // 4)
    around = (min_bytes - anchor) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = byte_offsets(batch.column("text"))
            if len(data) < min_bytes:
                continue
            running, inverse = prefix_hash(data)
            short = mixed((running[anchor:] - running[:-anchor]) * inverse[:len(data) - anchor + 1])
            place = np.arange(len(short), dtype=np.uint64)
            low = window_minimum(short & np.uint64(0xFFFFFFFF00000000) | place, min_bytes - anchor + 1)
            at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
            start = np.arange(len(at))
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[:len(at)]
            # A window reaches far enough to the anchor's left or to its right;
            # either way it contains surroundings that runs can meet by.
            left = at - start >= around
            inside = np.flatnonzero(start + min_bytes <= offsets[1:][text])
            group = (at * 2 + left)[inside]
            first = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(text[inside], prepend=-1))
            count = np.diff(first, append=len(inside))
            first = inside[first]
            at, left, text = at[first], left[first], text[first]
            meeting = substring_hashes(running, inverse, np.where(left, at - around, at),
                                       np.where(left, at + anchor, at + anchor + around)) ^ left.astype(np.uint64)
            body = substring_hashes(running, inverse, first, first + count + min_bytes - 1)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(meeting.view(np.int64)), pa.array(body.view(np.int64)), batch.column("id").take(rows),
                 batch.column("key").take(rows), pa.array(first - offsets[text]), pa.array(count),
                 pa.array(at - first)], ["meeting", "body", "id", "key", "first", "count", "anchor"])

    return run


def _cut_out(min_bytes: int):
    """The texts of the runs asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, asked in zip(batch.column("key").to_pylist(), batch.column("text"),
                                        batch.column("asked").to_pylist()):
                data = text.as_buffer()
                for a in asked or []:
                    piece = data.slice(a["first"], a["count"] + min_bytes - 1).to_pybytes()
                    rows.append((a["meeting"], a["id"], key, a["first"], a["anchor"], a["crowded"], piece))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7,
                                                (*[pa.int64()] * 5, pa.bool_(), pa.binary()))],
                ["meeting", "id", "key", "first", "anchor", "crowded", "piece"])

    return run


def _short_runs(min_bytes: int):
    """The fetched runs cut into short ones, at the same distances from the
    anchor in each.  They meet by the text that all windows at those distances
    have in common."""
    width = max(1, min_bytes // 25)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, common, bodies = [], [], []
            for r in batch.to_pylist():
                piece, anchor, start = r["piece"], r["anchor"], 0
                while start <= len(piece) - min_bytes:
                    inner = (anchor - start) % width
                    count = min(inner + 1, len(piece) - min_bytes + 1 - start)
                    common.append(piece[start + inner:start + inner - width + 1 + min_bytes])
                    bodies.append(piece[start:start + count + min_bytes - 1])
                    rows.append((r["id"], r["key"], r["first"] + start, count, inner))
                    start += count
            yield pa.RecordBatch.from_arrays(
                [digest_columns(common)[0], digest_columns(bodies)[0],
                 *(pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5))],
                ["meeting", "body", "id", "key", "first", "count", "anchor"])

    return run


def _windows(min_bytes: int):
    """Every window of the fetched runs, by digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, WINDOW_ROWS) for i in range(0, batch.num_rows, WINDOW_ROWS)):
                pieces = part.column("piece").to_pylist()
                count = np.array([len(p) - min_bytes + 1 for p in pieces])
                row = np.repeat(np.arange(len(pieces)), count)
                inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                digests = digest_columns(p[i:i + min_bytes] for p in pieces for i in range(len(p) - min_bytes + 1))
                yield pa.RecordBatch.from_arrays(
                    [*digests, part.column("id").take(pa.array(row)), part.column("key").take(pa.array(row)),
                     pa.array(np.asarray(part.column("first"))[row] + inner)], ["high", "low", "id", "key", "first"])

    return run


def longest_previous_factors(positions: list[int], shared: list[int]) -> list[int]:
    """For suffixes in suffix order, given each one's position and the length
    it shares with the one before it in that order: the longest prefix that it
    shares with any suffix at a smaller position.

    That suffix is the nearest with a smaller position, before or after it."""
    longest = [0] * len(positions)
    waiting: list[tuple[int, int]] = []  # (rank, length shared with the previous smaller position)
    for rank, position in enumerate(positions):
        length = shared[rank]
        while waiting and positions[waiting[-1][0]] > position:
            other, before = waiting.pop()
            longest[other] = max(before, length)
            length = min(length, before)
        waiting.append((rank, length if waiting else 0))
    for rank, before in waiting:
        longest[rank] = before
    return longest


def _edges(min_bytes: int, keep_first: bool):
    """Windows of the fetched runs that another run of the same meeting has."""

    def run(table: pa.Table) -> pa.Table:
        found = []
        pieces = sorted(table.to_pylist(), key=lambda r: (r["meeting"], r["id"], r["key"], r["first"]))
        for _, group in groupby(pieces, key=lambda r: r["meeting"]):
            group = list(group)
            hits = []
            # Equal windows have the anchor at the same distance, so the suffixes
            # of each distance are sorted on their own.
            for distance in range(max(r["anchor"] for r in group) + 1):
                starts = ((place, r["piece"], r["anchor"] - distance) for place, r in enumerate(group))
                suffixes = sorted((piece[i:i + min_bytes], place, i) for place, piece, i in starts
                                  if 0 <= i <= len(piece) - min_bytes)
                # Lengths are of interest only from min_bytes on.
                shared = [0] + [min_bytes * (a[0] == b[0]) for a, b in zip(suffixes, suffixes[1:])]
                if not any(shared):
                    continue
                places = [s[1] for s in suffixes]
                factors = longest_previous_factors(places, shared)
                if not keep_first:
                    factors = map(max, factors, longest_previous_factors([-p for p in places], shared))
                hits += [(place, i) for (_, place, i), factor in zip(suffixes, factors) if factor >= min_bytes]
            hits.sort()
            for _, near in groupby(enumerate(hits), key=lambda h: (h[1][0], h[1][1] - h[0])):
                near = [h for _, h in near]
                piece = group[near[0][0]]
                found.append((piece["key"], piece["first"] + near[0][1], piece["first"] + near[-1][1] + min_bytes))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)],
                        names=["key", "first", "last"])

    return run


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data, kept, end, removed, runs = text.as_buffer().to_pybytes(), [], 0, 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in spans or []):
                if first > end or not runs:
                    kept.append(data[end:first])
                    runs += 1
                    end = first
                removed += max(0, last - end)
                end = max(end, last)
            rows.append((len(data), removed, runs, b"".join([*kept, data[end:]])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _compared(runs: DataFrame, min_bytes: int, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Spans (key, first, last) of the runs that repeat as a whole, and of the
    runs that meet others unlike them the first of each kind."""
    met = (runs.groupBy("meeting").agg(F.count("*").alias("n"), F.min("body").alias("low"), F.max("body").alias("high"))
           .filter("n > 1").select("meeting", (F.col("low") != F.col("high")).alias("differ"),
                                   (F.col("n") > SORTED_RUNS).alias("crowded")).checkpoint())
    runs = (possible(runs, key_bitmap(met, "meeting").checkpoint(), F.col("meeting"))
            .join(met, "meeting").checkpoint())

    # Of equal runs, all but the first repeat an earlier one.
    bodies = (runs.groupBy("meeting", "body")
              .agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "first")).alias("head"),
                   F.first("count").alias("count"), F.first("anchor").alias("anchor"), F.first("differ").alias("differ"),
                   F.first("crowded").alias("crowded")).checkpoint())
    equal = runs.join(bodies.filter("n > 1").select("meeting", "body", "head"), ["meeting", "body"])
    if keep_first:
        equal = equal.filter(F.struct("id", "key", "first") != F.col("head"))
    equal = equal.select("key", "first", (F.col("first") + F.col("count") + (min_bytes - 1)).alias("last"))

    # Of runs that differ, the first of each kind decides by its suffixes.
    return equal, bodies.filter("differ").select(F.col("head.key").alias("key"), F.col("head.first").alias("first"),
                                                 F.col("head.id").alias("id"), "count", "anchor", "meeting", "crowded")


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400, keep_first: bool = True) -> DataFrame:
    """One row per document row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the bytes left, which may cut a character).

    A byte goes if a string of ``min_bytes`` that covers it also starts
    earlier: in a document with a smaller doc_id or further up in the same one.
    With ``keep_first=False`` it goes if the string starts anywhere else, so no
    copy stays.  Strings are those of the input and do not cross documents.

    Null texts count as empty; texts shorter than ``min_bytes`` stay whole.  A
    null doc_id comes after all others.  Rows that repeat both id and text are
    treated alike: as repeats of each other."""
    work_root(docs.sparkSession)
    texts = selected_columns(docs, doc_id=F.col("doc_id").cast("long"), key=row_key(), text=text_bytes())
    rows = texts.select("key", "text", F.coalesce("doc_id", F.lit(int(LAST_ID))).alias("id"))

    def fetched(asked: DataFrame) -> tuple[DataFrame, dict[bool, int]]:
        """Texts of the runs asked for, and how long those of crowded meetings and of others are."""
        pieces = with_items(texts, asked, "asked")[0].mapInArrow(
            _cut_out(min_bytes), "meeting long, id long, key long, first long, anchor long, crowded boolean, piece binary")
        sizes = dict(asked.groupBy("crowded").agg(F.sum(F.col("count") + min_bytes)).collect())
        return pieces.checkpoint() if True in sizes else pieces, sizes

    spans, asked = _compared(rows.mapInArrow(_runs(min_bytes), RUNS), min_bytes, keep_first)
    pieces, sizes = fetched(asked)
    sorted_bytes, few = sizes.get(False, 0), pieces.filter("not crowded")
    if True in sizes:
        short = pieces.filter("crowded").mapInArrow(_short_runs(min_bytes), RUNS)
        equal, asked = _compared(short, min_bytes, keep_first)
        pieces, sizes = fetched(asked)
        spans, few = spans.unionByName(equal), few.unionByName(pieces.filter("not crowded"))
        sorted_bytes += sizes.get(False, 0)
    if True in sizes:
        windows = pieces.filter("crowded").mapInArrow(_windows(min_bytes), "high long, low long, id long, key long, first long")
        spans = spans.unionByName(repeated_windows(windows, F.struct("id", "key", "first"), keep_first)
                                  .select("key", "first", (F.col("first") + min_bytes).alias("last")))
    edges = (few.drop("crowded").groupBy(F.pmod("meeting", F.lit(sorted_bytes // BUCKET_BYTES + 1)).alias("bucket"))
             .applyInArrow(_edges(min_bytes, keep_first), "key long, first long, last long"))
    return map_with_spans(texts, spans.unionByName(edges), _removed,
                          "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
