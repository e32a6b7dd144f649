"""Ragged byte arrays: the texts of an Arrow batch as one flat numpy buffer.

Texts travel to tasks as bytes (``text`` cast to binary), so any content is
accepted and no per-row decoding is paid for.  Work proceeds in slices of
a megabyte, which bounds the memory of the numpy temporaries; one text
longer than that forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# Odd multiplier of the polynomial hash (arithmetic modulo 2**64) and its inverse.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_bytes(text: str | Column = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.cast("string"), F.lit("")).cast("binary")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def byte_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary array; text i is bytes[offsets[i]:offsets[i+1]]."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    kind = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    _, offsets, data = array.buffers()
    if len(array) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[array.offset:array.offset + len(array) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return flat, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each slice holds about ``max_bytes`` of text."""
    for batch in batches:
        _, offsets = byte_offsets(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of a byte buffer and the inverse powers that
    make the hash of any substring independent of where it stands."""
    n = len(data)
    powers = np.full(n + 1, BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=running[1:])
    inverse = np.full(n + 1, BASE_INVERSE, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return running, inverse


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (an invertible finaliser)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def substring_hashes(running: np.ndarray, inverse: np.ndarray, starts: np.ndarray,
                     ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every substring [start, end)."""
    return mixed((running[ends] - running[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in linear time: each
    window spans the tail of one block and the head of the next."""
    n = len(values)
    if width <= 1 or n < width:
        return values[:max(0, n - width + 1)]
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    grid = padded.reshape(blocks, width)
    heads = np.minimum.accumulate(grid, axis=1).ravel()
    tails = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - width + 1
    return np.minimum(tails[:count], heads[width - 1:width - 1 + count])


def selected_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Only the named columns, so extra input columns never clash."""
    return df.select(*[c.alias(name) for name, c in columns.items()])


@dataclass
class Words:
    """The words of a slice of texts: word w is data[starts[w]:ends[w]], and
    text i has the words firsts[i] to firsts[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def hashes(self) -> np.ndarray:
        return substring_hashes(*prefix_hash(self.data), self.starts, self.ends)

    def joined(self, first: int, last: int) -> bytes:
        """Words first to last - 1, one space between each two."""
        return b" ".join(self.data[self.starts[first]:self.ends[last - 1]].tobytes().split())


def split_words(data: np.ndarray, offsets: np.ndarray, characters: np.ndarray) -> Words:
    """``characters`` maps every byte to what it counts as; space separates words."""
    data = characters[data]
    inside = data != 32
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = words[:count].copy()
    for i in range(1, size):
        total = total * BASE + words[i:i + count]
    return mixed(total)
