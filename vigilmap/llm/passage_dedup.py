"""Removing word passages that an earlier document has, by super-k-mers.

Every window of consecutive words has a minimiser, the least hash of its short
word sequences.  Consecutive windows mostly share it and so travel together as
one packed string to the bucket of their minimiser, where equal windows are
sure to meet.  There all windows are sorted, and one that also starts in a
document with a smaller id is marked.  Strings that repeat within a slice of
the input are sent once, which thins out large groups of copies beforehand.
Windows of a minimiser too common for one bucket find each other by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.key_filter import map_with_spans
from vigilmap.llm.text_arrays import (Words, byte_offsets, row_key, selected_columns, sequence_hashes, slices,
                                      split_words, text_bytes, window_minimum)
from vigilmap.llm.window_digests import digest_columns, repeated_windows
from vigilmap.session import work_root

BUCKET_BYTES = 4 << 20  # of input text
SENT_BYTES = 2 << 20  # of input text searched for repeated strings at a time
COMMON_WINDOWS = 1 << 19  # of one minimiser, about as many as a bucket's text has
SAMPLED = 256  # one text in so many is looked at to find common minimisers
MINIMISER_WORDS = 3
LONGEST_RUN = 4096
LAST_ID = np.iinfo(np.int64).max

# Space and the control characters from tab to carriage return separate words.
WORD_BYTES = np.array([32 if b == 32 or 9 <= b <= 13 else b for b in range(256)], np.uint8)


def _normal_words(texts: pa.Array) -> tuple[bytes, Words]:
    """Texts with single spaces between words, and their words."""
    plain = [b" ".join(t.as_buffer().to_pybytes().split()) for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in plain])]).astype(np.int64)
    data = b" ".join([*plain, b""])
    return data, split_words(np.frombuffer(data, np.uint8), offsets, WORD_BYTES)


def _runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, number of windows, minimiser) of every run of
    windows that share a minimiser."""
    size = min(MINIMISER_WORDS, window)
    low = window_minimum(sequence_hashes(words.hashes(), size), window - size + 1)
    text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))[:len(low)]
    inside = np.flatnonzero(np.arange(len(low)) + window <= words.firsts[1:][text])
    low, text = low[inside], text[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    place = np.arange(len(inside))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % LONGEST_RUN == 0
    starts = np.flatnonzero(new)
    return text[starts], inside[starts], np.diff(starts, append=len(inside)), low[starts]


def _minimisers(window: int):
    """Number of windows per minimiser."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, count, low = _runs(_normal_words(batch.column("text"))[1], window)
            low, which = np.unique(low, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(low.view(np.int64)), pa.array(np.bincount(which, count, len(low)).astype(np.int64))], ["low", "n"])

    return run


def _common_windows(window: int, common: np.ndarray):
    """Every window of the common minimisers, by digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, words = _normal_words(batch.column("text"))
            text, first, count, low = _runs(words, window)
            chosen = np.isin(low, common)
            text, first, count = text[chosen], first[chosen], count[chosen]
            text = np.repeat(text, count)
            at = np.arange(len(text)) + np.repeat(first - np.cumsum(count) + count, count)
            digests = digest_columns(data[a:b] for a, b in zip(words.starts[at].tolist(),
                                                               words.ends[at + window - 1].tolist()))
            yield pa.RecordBatch.from_arrays(
                [*digests, batch.column("id").take(pa.array(text)), batch.column("key").take(pa.array(text)),
                 pa.array(at - words.firsts[text])], ["high", "low", "id", "key", "first"])

    return run


def _pack(window: int, buckets: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in slices(batches, max_bytes=SENT_BYTES):
            data, words = _normal_words(batch.column("text"))
            ids = np.asarray(batch.column("id"))
            runs = _runs(words, window)
            text, first, count, low = (a[~np.isin(runs[3], common)] for a in runs)
            begins, ends = words.starts[first], words.ends[first + count + window - 2]
            # The earliest document with a string stands for all others here.
            order = np.argsort(ids[text], kind="stable")
            known: dict[bytes, int] = {}
            send, repeats = [], []
            for i, a, b in zip(order.tolist(), begins[order].tolist(), ends[order].tolist()):
                earlier = known.setdefault(data[a:b], i)
                (repeats if ids[text[earlier]] < ids[text[i]] else send).append(i)
            send = np.array(send, np.int64)
            send = send[np.lexsort((first[send], low[send] % np.uint64(buckets)))]
            repeats = np.array(repeats, np.int64)
            bucket = (low[send] % np.uint64(buckets)).astype(np.int64)
            place = first - words.firsts[text]
            keys = np.asarray(batch.column("key"))
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            rows = []
            for part in np.split(send, cuts[1:]) if len(send) else []:
                head = np.stack([ids[text[part]], keys[text[part]], place[part]]).astype("<i8").tobytes()
                rows.append((int(low[part[0]] % np.uint64(buckets)), pack(head), len(part),
                             pack(b"\n".join([data[a:b] for a, b in zip(begins[part], ends[part])]))))
            if len(repeats):
                head = np.stack([keys[text[repeats]], place[repeats], place[repeats] + count[repeats]])
                rows.append((int(keys[0]) % buckets, pack(head.astype("<i8").tobytes()), len(repeats), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4,
                                                (pa.int64(), pa.binary(), pa.int64(), pa.binary()))],
                ["bucket", "head", "n", "strings"])

    return run


def _count(window: int):
    """One bucket: sorts its windows and returns the runs of those that an
    earlier document has too (key, first, last: word places, last excluded)."""

    def run(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        found, buffers, parts = [], [], []
        for head, n, strings in zip(*(table[c].to_pylist() for c in ("head", "n", "strings"))):
            fields = np.frombuffer(unpack(head), "<i8").reshape(3, n)
            if strings is None:
                keys, first, last = fields
                found.append(np.stack([keys, first, last + window - 1]))
                continue
            data = unpack(strings)
            flat = np.frombuffer(data, np.uint8)
            offsets = np.concatenate([[0], np.flatnonzero(flat == 10) + 1, [len(flat) + 1]])
            words = split_words(flat, np.minimum(offsets, len(flat)), WORD_BYTES)
            windows = sequence_hashes(words.hashes(), window)
            string = np.repeat(np.arange(n), np.diff(words.firsts))[:len(windows)]
            at = np.flatnonzero(np.arange(len(windows)) + window <= words.firsts[1:][string])
            string = string[at]
            parts.append((windows[at], fields[0][string], fields[1][string],
                          fields[2][string] + at - words.firsts[string], np.full(len(at), len(buffers)),
                          words.starts[at], words.ends[at + window - 1]))
            buffers.append(data)
        if parts:
            hashes, ids, keys, places, buffer, begins, ends = map(np.concatenate, zip(*parts))
            order = np.lexsort((ids, hashes))
            ordered = hashes[order]
            same = np.zeros(len(order) + 1, bool)
            same[1:-1] = ordered[1:] == ordered[:-1]
            order = order[same[1:] | same[:-1]]
            marked, current, texts = [], None, {}
            for i, value, id_, b, start, end in zip(*(x.tolist() for x in (
                    order, hashes[order], ids[order], buffer[order], begins[order], ends[order]))):
                if value != current:
                    current, texts = value, {}
                if texts.setdefault(buffers[b][start:end], id_) < id_:
                    marked.append(i)
            marked = np.array(marked, np.int64)
            found.append(np.stack([keys[marked], places[marked], places[marked] + window]))
        keys, first, last = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        order = np.lexsort((first, keys))
        keys, first, last = keys[order], first[order], last[order]
        # Windows one word apart make one span.
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (first[1:] > last[:-1])
        starts = np.flatnonzero(new)
        return pa.table({"key": keys[starts], "first": first[starts],
                         "last": np.maximum.reduceat(last, starts) if len(starts) else last})

    return run


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            words = text.as_buffer().to_pybytes().split()
            gone = np.zeros(len(words), bool)
            for span in spans or []:
                gone[span["first"]:span["last"]] = True
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(np.array(words, object)[~gone]) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string(), safe=False)], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per document row: doc_id, n_words, n_removed and kept_text, the
    words left joined by single spaces.

    A word goes if a window of ``window`` words that covers it also starts in a
    document with a smaller doc_id.  Windows are those of the input, not of
    what is left.  Null texts have no words; texts shorter than a window stay
    whole.  A null doc_id comes after all others, and rows with the same id
    take nothing from each other."""
    work_root(docs.sparkSession)
    texts = selected_columns(docs, doc_id=F.col("doc_id").cast("long"), key=row_key(), text=text_bytes())
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    rows = texts.select("key", "text", F.coalesce("doc_id", F.lit(int(LAST_ID))).alias("id"))
    sample = rows.filter(F.pmod("key", F.lit(SAMPLED)) == 0).mapInArrow(_minimisers(window), "low long, n long")
    common = np.array([r["low"] for r in sample.groupBy("low").agg(F.sum("n").alias("n"))
                       .filter(F.col("n") * SAMPLED > COMMON_WINDOWS).collect()], np.int64).view(np.uint64)
    packed = rows.mapInArrow(_pack(window, size // BUCKET_BYTES + 1, common), "bucket long, head binary, n long, strings binary")
    spans = packed.groupBy("bucket").applyInArrow(_count(window), "key long, first long, last long")
    if len(common):
        windows = rows.mapInArrow(_common_windows(window, common), "high long, low long, id long, key long, first long")
        spans = spans.unionByName(repeated_windows(windows, F.col("id"))
                                  .select("key", "first", (F.col("first") + window).alias("last")))
    return map_with_spans(texts, spans, _removed, "doc_id long, n_words long, n_removed long, kept_text string")
