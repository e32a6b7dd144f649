"""Judging urls by allow and block lists of host and path rules.

A rule such as ``example.org/es/`` fits its host and every subdomain where the
path starts with the rule's path.  All rules that could fit a url are
substrings of it, so each url yields its few possible rule keys, and two Bloom
cascades (one per list), exact over all keys of all urls, tell which of them
are rules.  The urls are never joined with the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.bloom_cascade import MAX_FILTER_BYTES, build_cascade, key_hashes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host runs from the first ``://`` to ``/``, ``?``,
    ``#`` or the end, A-Z in lower case; the path from there to ``?``, ``#`` or
    the end.  Both are empty without ``://`` and for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(F.substring_index(F.substring_index(rest, "?", 1), "#", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id",
               max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """One row (id, host, path, rule, verdict) per row of ``urls`` (id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``).  The longest
    fitting rule decides; where a rule stands in both lists, block wins.  A url
    that no rule fits is on no list: rule is null and the verdict ``allow``.
    So are null urls and those without ``://``.  Repeated rows stay."""
    listed = rules.select(F.concat(F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))).alias("key"),
                          F.size(F.split("host", r"\.")).alias("labels"),
                          F.length(F.coalesce("path", F.lit(""))).alias("cut"), "verdict")
    # Labels in the host and characters in the path: the shapes that rules come in.
    shapes = [tuple(r) for r in listed.filter("key is not null").select("labels", "cut").distinct().collect()]

    host, path = url_parts(F.col("url"))
    parts = urls.select(F.col(id_column), host.alias("host"), path.alias("path"))
    labels = F.size(F.split("host", r"\."))
    keys = [F.when((labels >= n) & (F.length("path") >= cut) & (F.col("host") != ""),
                   F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, cut)))
            for n, cut in shapes]
    keys = F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")
    longest_first = F.transform(
        F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False),
        lambda k: k["key"])
    parts = parts.withColumn("keys", longest_first)

    size = parts.count() * max(1, len(shapes))
    universe = parts.select(F.explode("keys").alias("key"))
    cascades = {v: build_cascade(universe, listed.filter(F.col("verdict") == v), size, max_filter_bytes)
                for v in ("block", "allow")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            owner = np.repeat(np.arange(batch.num_rows), np.asarray(lists.value_lengths().fill_null(0)))
            first, second = (np.asarray(batch.column(c).flatten()) for c in ("first", "second"))
            blocked = cascades["block"].contains(first, second)
            hits = np.flatnonzero(blocked | cascades["allow"].contains(first, second))
            row, place = np.unique(owner[hits], return_index=True)  # the longest: keys stand longest first
            chosen = np.full(batch.num_rows, -1)
            chosen[row] = hits[place]
            rule = lists.flatten().take(pa.array(chosen, mask=chosen < 0))
            block = np.zeros(batch.num_rows, bool)
            block[row] = blocked[hits[place]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (id_column, "host", "path")), rule.cast(pa.string()),
                 pa.array(np.where(block, "block", "allow"), pa.string())],
                [id_column, "host", "path", "rule", "verdict"])

    hashed = parts.select("*", F.transform("keys", lambda k: key_hashes(k)[0]).alias("first"),
                          F.transform("keys", lambda k: key_hashes(k)[1]).alias("second"))
    kind = urls.select(id_column).schema[0].dataType.simpleString()
    return hashed.mapInArrow(run, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")
