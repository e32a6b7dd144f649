"""SimHash near-duplicate groups through a byte-position inverted index.

A fingerprint of 64 bits is eight positional bytes.  Two fingerprints that
differ in at most d bits differ in at most d of the eight, so they share at
least 8 - d positional bytes.  Posting lists are keyed by groups of positional
bytes that any such pair must share; within a list the shared positional bytes
of each pair are tallied, pairs below the guaranteed minimum are dropped and
the bit distance of the rest is verified.

Equal fingerprints are folded into one entry first, so large groups of copies
cost one entry.  A posting list too long for pairs (a large group of slightly
different copies) is linked through shared neighbours instead: its members
emit the fingerprints half the distance away, and two members within the
distance meet at one of them.  That is exact too and linear in the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.components import connected_components
from vigilmap.llm.text_arrays import row_key, selected_columns, text_bytes
from vigilmap.session import work_root

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: a bit is set when more than half of the shingle
    hashes have it.  Fewer words than a shingle: the whole sequence; none: 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row (doc_id, key, fingerprint long) per document row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(values, pa.int64())],
                ["doc_id", "key", "fingerprint"])

    narrow = selected_columns(docs, doc_id=F.col("doc_id").cast("long"), key=row_key(), text=text_bytes())
    return narrow.mapInArrow(run, "doc_id long, key long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Signed 64-bit masks of at most ``most`` of the given bits."""
    masks = [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)]
    return [_signed(m) for m in masks]


def fingerprint_links(entries: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links between distinct ``fingerprint`` values that differ in at
    most ``max_bits`` bits.

    Any two such values are linked, directly or, from a long posting list,
    by way of one more value within the distance of both."""
    if not 1 <= max_bits <= 6:
        raise ValueError("max_bits must be from 1 to 6")
    groups = max_bits + 2  # at most max_bits of them differ, so two stay whole
    cuts = [8 * g // groups for g in range(groups + 1)]
    slots = [sum(0xFF << 8 * byte for g in pair for byte in range(cuts[g], cuts[g + 1]))
             for pair in combinations(range(groups), 2)]
    postings = entries.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(_signed(s))) for s in slots])).alias("slot", "key"))
    sizes = postings.groupBy("slot", "key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = postings.join(sizes, ["slot", "key"]).checkpoint()

    # Neighbours half the distance away; of an odd distance one differing bit
    # is left over, which is blanked and named by the tag.
    neighbours = []
    for slot, mask in enumerate(slots):
        free = [b for b in range(64) if not mask >> b & 1]
        for tag in free if max_bits % 2 else [None]:
            blank = -1 if tag is None else _signed(~(1 << tag) & (1 << 64) - 1)
            neighbours += [(slot, tag, blank, flip)
                           for flip in _flips([b for b in free if b != tag], max_bits // 2)]
    longest = 2 * len(neighbours) // len(slots)  # beyond it, pairs outnumber neighbours

    short = shared.filter(F.col("size") <= longest)
    a, b = F.col("a"), F.col("b")
    same_bytes = sum((F.shiftrightunsigned(a.bitwiseXOR(b), 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int")
                     for i in range(8))
    pairs = (short.select("slot", "key", F.col("fingerprint").alias("a"))
             .join(short.select("slot", "key", F.col("fingerprint").alias("b")), ["slot", "key"])
             .filter((a < b) & (same_bytes >= 8 - max_bits) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits))
             .select("a", "b"))

    flips = entries.sparkSession.createDataFrame(neighbours, "slot int, tag int, blank long, flip long")
    near = (shared.filter(F.col("size") > longest).join(F.broadcast(flips), "slot")
            .select("fingerprint", F.coalesce("tag", F.lit(-1)).alias("tag"),
                    F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("blank")).alias("at")))
    meeting = near.groupBy("tag", "at").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z"))
    hubs = near.join(meeting.filter("a < z"), ["tag", "at"]).select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(hubs.filter("a <> b")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Near-duplicate groups: one row (doc_id, fingerprint, component_id, key,
    kept) per document row.

    ``fingerprint`` is 16 hex digits.  Documents link when their fingerprints
    differ in at most ``max_bits`` bits; ``component_id`` is the smallest
    doc_id that links reach, the document's own included.  ``kept`` marks the
    document of that id, one per group; ``key`` is its ``row_key``.

    Texts without words (null, empty) have fingerprint zero and link like any
    other.  A null doc_id comes after all others.  Repeated rows stay, and rows
    that repeat both id and text are kept or not together."""
    work_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    entries = rows.groupBy("fingerprint").agg(first.alias("first"))
    components = connected_components(fingerprint_links(entries.select("fingerprint"), max_bits))
    rooted = (entries.join(components, entries["fingerprint"] == components["node"], "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    named = rooted.join(heads, "root").select("fingerprint", "head")
    return (rows.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("head.doc_id").alias("component_id"), "key",
                    (F.col("key") == F.col("head.key")).alias("kept")))
