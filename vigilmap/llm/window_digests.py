"""Finding equal windows of text where very many of them share a key.

Gathering such a key's strings would put them all into one task.  Instead each
window is known by a 128-bit digest of its bytes.  Copies are counted where
they are before anything moves, so a window costs a task the same however
often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.key_filter import key_bitmap, possible


def digest_columns(windows: Iterable[bytes]) -> list[pa.Array]:
    """Both halves of every window's digest, the columns high and low."""
    joined = b"".join([blake2b(w, digest_size=16).digest() for w in windows])
    halves = np.frombuffer(joined, "<i8").reshape(-1, 2)
    return [pa.array(np.ascontiguousarray(half)) for half in halves.T]


def repeated_windows(windows: DataFrame, place: Column, keep_first: bool = True) -> DataFrame:
    """Rows of ``windows`` (high, low and more) whose window also occurs at a
    smaller ``place``, or with ``keep_first=False`` in any other row."""
    head = [F.min(place).alias("head")] if keep_first else []
    met = (windows.groupBy("high", "low").agg(F.count("*").alias("n"), *head).filter("n > 1")
           .drop("n").checkpoint())
    found = possible(windows, key_bitmap(met, "low").checkpoint(), F.col("low")).join(met, ["high", "low"])
    return (found.filter(place > F.col("head")) if keep_first else found).select(*windows.columns)
