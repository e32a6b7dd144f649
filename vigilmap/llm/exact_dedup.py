"""Exact duplicates by an exchange of compressed fingerprints.

1. Every sender (an Arrow batch of documents) sorts the fingerprints of its
   texts and sends each owner, a range of fingerprint values, its share as a
   Golomb-Rice coded list: a few bits more than the fingerprints' entropy.
2. Each owner merges the lists it gets and answers every sender with a bitmap
   of the fingerprints that other senders hold as well.
3. Only texts whose fingerprint is marked (suspects) are shuffled and compared
   byte for byte.  Texts never leave their task otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.text_arrays import row_key
from vigilmap.session import work_root

# Bits of a fingerprint that travel; a clash only makes one more suspect.
FINGERPRINT_BITS = 48
# Bits of the map that keeps texts without a suspect fingerprint out of the
# shuffle.  Its size is fixed: 64-bit words of at most 16 bytes a row.
FILTER_BITS = 1 << 23

SENT = ("doc_id long, key long, fingerprint long, text_sha256 string, sender long, owner int, place int, "
        "twice boolean, row int, codes binary")


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as gaps: quotients in unary,
    remainders in a fixed number of bits that suits the mean gap."""
    gaps = np.diff(values, prepend=0)
    width = max(0, int(np.log2(max(1.0, gaps.mean() * 0.69))))
    quotients = gaps >> width
    ends = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rests = (gaps[:, None] >> np.arange(width)) & 1
    head = np.array([len(values), len(unary), width], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rests.astype(np.uint8).ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    count, unary_bits, width = np.frombuffer(code, "<i8", 3)
    body = np.frombuffer(code, np.uint8, offset=24)
    split = (int(unary_bits) + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:split], count=int(unary_bits)))
    quotients = np.diff(ends, prepend=-1) - 1
    rests = np.unpackbits(body[split:], count=int(count * width)).reshape(int(count), int(width))
    return np.cumsum((quotients << width) + rests.astype(np.int64) @ (1 << np.arange(width, dtype=np.int64)))


def _send(owners: int):
    """Per batch: its documents with their place in the sorted lists, then the lists."""
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sender = uuid.uuid4().int >> 65
            prints = np.asarray(batch.column("fingerprint")).view(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS)
            values, inverse, counts = np.unique(prints.astype(np.int64), return_inverse=True, return_counts=True)
            owner = values // span
            firsts = np.searchsorted(owner, np.arange(owners + 1))
            n = batch.num_rows
            docs = {"sender": np.full(n, sender), "owner": owner[inverse].astype(np.int32),
                    "place": (inverse - firsts[owner[inverse]]).astype(np.int32),
                    "twice": counts[inverse] > 1, "row": np.arange(n, dtype=np.int32)}
            columns = [batch.column(c) for c in ("doc_id", "key", "fingerprint", "text_sha256")]
            schema = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("fingerprint", pa.int64()), ("text_sha256", pa.string()),
                                ("sender", pa.int64()), ("owner", pa.int32()), ("place", pa.int32()),
                                ("twice", pa.bool_()), ("row", pa.int32()), ("codes", pa.binary())])
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(v) for v in docs.values()), pa.nulls(n, pa.binary())], schema=schema)
            held = np.flatnonzero(np.diff(firsts))
            lists = [golomb_encode(values[firsts[o]:firsts[o + 1]] - o * span) for o in held]
            m = len(held)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(m, f.type) for f in schema][:4]
                + [pa.array(np.full(m, sender)), pa.array(held.astype(np.int32))]
                + [pa.nulls(m, f.type) for f in schema][6:9] + [pa.array(lists, pa.binary())], schema=schema)

    return run


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """One owner's lists -> for each sender, the places of fingerprints that
    another sender has too, as 64-bit words."""
    decoded = [golomb_decode(c) for c in lists["codes"]]
    values, inverse, counts = np.unique(np.concatenate(decoded), return_inverse=True, return_counts=True)
    marks = np.split((counts > 1)[inverse], np.cumsum([len(d) for d in decoded])[:-1])
    words = [np.packbits(np.pad(m, (0, -len(m) % 64)), bitorder="little").view("<i8") for m in marks]
    return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"], "marks": words})


def _filter_place(fingerprint: Column) -> Column:
    return F.pmod(fingerprint, F.lit(FILTER_BITS))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of byte-identical texts: one row per document row with doc_id,
    keep_id (doc_id of the row that stays: the largest), group_size, kept,
    text_sha256 and key (see ``row_key``).

    A null text counts as empty.  A null doc_id counts as smaller than any
    other.  Of rows that repeat both doc_id and text exactly one is kept."""
    spark = docs.sparkSession
    work_root(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"), F.xxhash64(text).alias("fingerprint"),
                         F.sha2(text, 256).alias("text_sha256"))
    sent = hashed.mapInArrow(_send(owners), SENT).checkpoint()
    rows = sent.filter("codes is null").drop("codes")
    answers = (sent.filter("codes is not null").select("sender", "owner", "codes").groupBy("owner")
               .applyInPandas(_answer, "sender long, owner int, marks array<long>"))

    marked = F.expr("getbit(marks[place div 64], place % 64) = 1")
    suspects = (rows.join(answers, ["sender", "owner"]).filter(F.col("twice") | marked)
                .select("doc_id", "fingerprint", "text_sha256", "sender", "row").checkpoint())

    # Texts of suspects, byte by byte: equal ones meet in one group.
    place = _filter_place(F.col("fingerprint"))
    words = (suspects.select(place.alias("at")).groupBy(F.expr("at div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")))
    texts = (docs.select(text.alias("text")).withColumn("at", _filter_place(F.xxhash64("text")))
             .withColumn("word", F.expr("at div 64"))
             .join(F.broadcast(words), "word").filter("getbit(bits, cast(at % 64 as int)) = 1"))
    groups = (texts.groupBy("text").agg(F.count("*").alias("group_size")).filter("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "group_size"))
    keepers = (suspects.groupBy("text_sha256")
               .agg(F.max(F.struct("doc_id", "sender", "row")).alias("keeper")))
    found = groups.join(keepers, "text_sha256").checkpoint()  # the rows of one text can then be split
    return (rows.join(found, "text_sha256", "left")
            .select("doc_id",
                    F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.col("keeper").isNull()
                     | ((F.col("keeper.sender") == F.col("sender")) & (F.col("keeper.row") == F.col("row")))).alias("kept"),
                    "text_sha256", "key"))
