"""Word pairs of a corpus, counted and looked up in blocks.

Nearly every pair of words is rare, so a table of pairs is as large as its
corpus.  Pairs therefore travel packed: a task sorts a million of them, and
those with the same bucket become one row of compressed numbers.  The most
frequent words are numbered by rank; all others go by their hash.  A bucket has
all pairs of its first words, except that very frequent ones are dealt to
several buckets by the second word.

A task knows the figures of the numbered words.  What it needs of other words
is asked for by name and joined later, which concerns few tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.text_arrays import BASE, byte_offsets, mixed, slices, split_words

NUMBERED = 1 << 19  # most words known by rank
BLOCK_PAIRS = 1 << 20  # word pairs sorted at a time
BUCKET_TOKENS = 1 << 21
MARKS = np.array([1, 2], np.uint64)  # stand for the start and the end of a text
START, END = mixed(MARKS)
BY_HASH = np.uint64(1 << 63)  # set in the id of a word that has no number
UNKNOWN = np.uint64((1 << 32) - 1)

# A-Z count as a-z; space and tab to carriage return separate words.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else 32 if b == 32 or 9 <= b <= 13 else b for b in range(256)],
                      np.uint8)
BLOCK = "bucket int, n long, texts binary, pairs binary"


class NumberedWords:
    """The most frequent words, the first being the most frequent, and to how
    many buckets each one's pairs are dealt.  The start of a text has the next
    number."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, buckets: int):
        self.ranks = np.argsort(hashes).astype(np.uint32)
        self.hashes = hashes[self.ranks]
        self.shares = (1 + np.append(counts, counts.max(initial=0)) // BUCKET_TOKENS).astype(np.uint32)
        self.buckets = buckets

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        ids = hashes | BY_HASH
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            ids = np.where(self.hashes[at] == hashes, self.ranks[at].astype(np.uint64), ids)
        ids[hashes == START] = len(self.hashes)
        return ids

    def bucket(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        shares = self.shares[np.minimum(first, np.uint64(len(self.hashes))).astype(np.int64)]
        share = mixed(second) % shares.astype(np.uint64)
        share[first >= BY_HASH] = 0
        return (mixed(first * BASE + share) % np.uint64(self.buckets)).astype(np.int32)


def pack(*columns: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of the same weight side by side."""
    planes = np.zeros((len(columns), 8, len(columns[0])), np.uint8)
    for column, out in zip(columns, planes):
        column = column.astype(np.uint64, copy=False)
        for weight in range((int(column.max(initial=0)).bit_length() + 7) // 8):
            out[weight] = column >> np.uint64(8 * weight)
    return pa.compress(pa.py_buffer(planes), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, columns: int, out: np.ndarray | None = None) -> np.ndarray:
    """One row per packed column, written to ``out`` (zeros) if given."""
    planes = np.frombuffer(pa.decompress(data, n * columns * 8, codec="zstd"), np.uint8).reshape(columns, 8, n)
    out = np.zeros((columns, n), np.uint64) if out is None else out
    for column, bytes_of in zip(out, planes):
        for weight, plane in enumerate(bytes_of):
            if plane.any():
                column |= plane.astype(np.uint64) << np.uint64(8 * weight)
    return out


def unnumbered(*columns: np.ndarray) -> np.ndarray:
    """The distinct ids of words without a number, in order."""
    return np.unique(np.concatenate([c[c >= BY_HASH] for c in columns]))


def pair_keys(first: np.ndarray, second: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """One number per pair, in the order of the pairs.  ``rare`` are the ids of
    unnumbered words in question; pairs with any other equal no pair of these."""

    def short(ids: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(ids >= BY_HASH)
        if not len(at):
            return ids
        ids, asked = ids.copy(), ids[at]
        ids[at] = UNKNOWN
        if len(rare):
            place = np.minimum(np.searchsorted(rare, asked), len(rare) - 1)
            ids[at] = np.where(rare[place] == asked, place.astype(np.uint64) + np.uint64(2 * NUMBERED), UNKNOWN)
        return ids

    return short(first) << np.uint64(32) | short(second)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before; the first always does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for c in columns:
        differs[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(differs)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice of texts, each text between a start and an end
    mark, and the number of them in each text."""
    words = split_words(*byte_offsets(batch.column("_bytes")), WORD_BYTES)
    sizes = np.diff(words.firsts) + 2
    ends = np.cumsum(sizes)
    tokens = np.zeros(ends[-1], np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends - sizes] = inner[ends - 1] = False
    tokens[inner] = mixed(words.hashes())
    tokens[ends - sizes], tokens[ends - 1] = START, END
    return tokens, sizes


def _gathered(batches: Iterator[pa.RecordBatch], names: str | None = None) -> Iterator[list[np.ndarray]]:
    """Tokens of many texts at a time, the number of them in each text, and
    the column ``names``.  Only a slice of texts that is larger on its own
    comes to more than BLOCK_PAIRS tokens."""
    parts, size = [], 0

    def emptied() -> list[np.ndarray]:
        columns = [np.concatenate(c) for c in zip(*parts)]
        parts.clear()
        return columns

    for batch in slices(batches, "_bytes"):
        tokens, sizes = _tokens(batch)
        if parts and size + len(tokens) > BLOCK_PAIRS:
            yield emptied()
            size = 0
        parts.append((tokens, sizes, batch.column(names).to_numpy(zero_copy_only=False) if names else sizes[:0]))
        size += len(tokens)
    if parts:
        yield emptied()


def word_counts(texts: DataFrame) -> DataFrame:
    """gram (a word's hash) and count; the end of a text counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _, _ in _gathered(batches):
            grams, n = np.unique(tokens[tokens != START], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    return texts.select("_bytes").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("count"))


def pair_blocks(texts: DataFrame, words: NumberedWords, per_text: bool) -> DataFrame:
    """The distinct word pairs of ``texts`` (``_bytes``) with their number,
    packed by bucket: first word, second word, number.  With ``per_text`` they
    are counted text by text; a fourth column then points into ``texts``, the
    values of ``_text``."""

    def numbers(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's words in order, and each token's place there."""
        known, tokens = np.unique(tokens, return_inverse=True)
        ids = words.ids(known)
        by = np.argsort(ids)
        place = np.empty(len(by), np.uint32)
        place[by] = np.arange(len(by), dtype=np.uint32)
        return ids[by], place[tokens]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, sizes, names in _gathered(batches, "_text" if per_text else None):
            ids, tokens = numbers(tokens)
            names, row = np.unique(names, return_inverse=True)
            # A place among the block's words takes few bits, so that one number
            # stands for a pair and its text.
            word_bits, text_bits = (np.uint64(max(0, n - 1).bit_length()) for n in (len(ids), len(names)))
            keys = tokens[:-1].astype(np.uint64)
            keys <<= word_bits
            keys |= tokens[1:]
            keys <<= text_bits
            if per_text:
                keys |= np.repeat(row.astype(np.uint32), sizes)[:-1]
            inner = np.ones(len(keys), bool)
            inner[np.cumsum(sizes)[:-1] - 1] = False  # from the end of a text to the next one's start
            keys = keys[inner]
            del tokens, inner
            keys.sort()
            at = changes(keys)
            n, keys = np.diff(at, append=len(keys)), keys[at]
            del at

            def pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                keys = keys >> text_bits
                return ids[keys >> word_bits], ids[keys & ((np.uint64(1) << word_bits) - np.uint64(1))]

            bucket = words.bucket(*pairs(keys)).astype(np.min_scalar_type(words.buckets))
            by = np.argsort(bucket, kind="stable")
            edges = changes(bucket[by])
            rows = []
            for mine in np.split(by, edges[1:]):
                columns, asked = [*pairs(keys[mine]), n[mine]], b""
                if per_text:
                    own, places = np.unique(keys[mine] & ((np.uint64(1) << text_bits) - np.uint64(1)), return_inverse=True)
                    columns, asked = [*columns, places], names[own.astype(np.int64)].tobytes()
                rows.append((int(bucket[mine[0]]), len(mine), asked, pack(*columns)))
            del keys, n, bucket, by
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                ["bucket", "n", "texts", "pairs"])

    return texts.select("_bytes", *(["_text"] if per_text else [])).mapInArrow(run, BLOCK)


def merged_pairs(blocks: DataFrame) -> DataFrame:
    """One row per bucket with its distinct pairs in order, and how many of
    them occur once, twice and so on up to six times (``having``)."""

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_pylist()
        columns, end = np.zeros((3, sum(sizes)), np.uint64), 0
        for size, packed in zip(sizes, table.column("pairs")):
            unpack(packed.as_py(), size, 3, columns[:, end:end + size])
            end += size
        first, second, n = columns
        keys = pair_keys(first, second, unnumbered(first, second))
        by = np.argsort(keys)
        at = changes(keys[by])
        count, by = np.add.reduceat(n[by], at), by[at]
        first, second = first[by], second[by]
        del columns, keys, by, n
        having = np.bincount(np.minimum(count, np.uint64(7)).astype(np.int64), minlength=8)[1:7]
        return pa.table({"bucket": table.column("bucket")[:1], "n": [len(at)], "pairs": [pack(first, second, count)],
                         "having": [having.tolist()]})

    return blocks.groupBy("bucket").applyInArrow(run, "bucket int, n long, pairs binary, having array<long>")


def per_bucket(pairs: DataFrame, run: Callable[..., dict], schema: str) -> DataFrame:
    """Rows that ``run`` makes of each bucket's first words, second words and counts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, packed in zip(batch.column("n").to_pylist(), batch.column("pairs")):
                yield pa.RecordBatch.from_pydict(run(*unpack(packed.as_py(), n, 3)))

    return pairs.select("n", "pairs").mapInArrow(each, schema)
