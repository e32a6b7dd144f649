"""How the tokens of two tokenizers lie over the same texts.

Tokens become spans of bytes.  A backward as-of merge per document finds for
every token start the token of the other side that covers it; both directions
together give all overlapping pairs, and starts that meet cut the text into
groups that both sides tile.

How often two token ids overlap in the whole corpus is counted by blocks of
texts: a block sends each of its pairs once, with a count, gets the corpus-wide
counts back, and sums them over its documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.byte_codec import PARTS, ByteCodec
from vigilmap.llm.piece_codec import PieceCodec
from vigilmap.llm.text_arrays import selected_columns, slices, text_bytes
from vigilmap.session import scratch_path

BLOCK_BYTES = 2 << 20

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
DOCUMENT = "struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups:string>"
BLOCK_SCHEMA = f"block long, documents array<{DOCUMENT}>, pairs array<long>, times array<long>, links binary"
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups string")


@dataclass
class Tokens:
    """One tokenizer: how it encodes texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    bytes_of: dict[int, bytes]
    sizes: np.ndarray = field(init=False)

    def __post_init__(self):
        self.sizes = np.zeros(max(self.bytes_of) + 1, np.int64)
        self.sizes[list(self.bytes_of)] = list(map(len, self.bytes_of.values()))

    def over(self, texts: list[str], wanted: list[bytes]) -> list[np.ndarray | None]:
        """Ids of every text, or None where their bytes are not the ``wanted`` ones."""
        return [np.array(ids, np.int64) if b"".join(map(self.bytes_of.__getitem__, ids)) == w else None
                for ids, w in zip(self.encode(texts), wanted)]


def byte_tokens(tokenizer: bytes) -> Tokens:
    """Strings of special tokens in a text are ordinary text."""
    codec = ByteCodec(tokenizer.decode(), special_tokens=False)
    merged = [codec.ids[token] for token in codec.ranks]
    if merged != sorted(merged):
        raise ValueError("tokens must be numbered in the order of their merges")
    ranks = {token.encode("latin-1"): i for token, i in codec.ids.items()}
    encoding = tiktoken.Encoding("aligned", pat_str=PARTS.pattern, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda texts: [encoding.encode_ordinary(f" {t}") for t in texts], codec.bytes_of)


def piece_tokens(model: bytes) -> Tokens:
    """The model puts the space before a text itself."""
    codec = PieceCodec(model)
    return Tokens(lambda texts: codec.vocabulary.processor.encode(texts, num_threads=1), codec.bytes_of)


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row of the other side's token over every token's start, and whether that
    begins there too."""
    found = pd.merge_asof(tokens, others.assign(row=np.arange(len(others)), begins=others["start"]),
                          on="start", by="document")
    return found["row"].to_numpy(np.int64), (found["begins"] == found["start"]).to_numpy()


def aligned(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For tokens in text order, each with its ``document`` and ``start``: the
    rows of a and b in every overlapping pair, and whether each token of a and
    of b begins a group."""
    over_a, a_meets = covering(a, b)
    over_b, b_meets = covering(b, a)
    apart = np.flatnonzero(~b_meets)
    return (np.concatenate([np.arange(len(a)), over_b[apart]]), np.concatenate([over_a, apart]), a_meets, b_meets)


def group_texts(a: pd.DataFrame, b: pd.DataFrame, a_begins: np.ndarray, b_begins: np.ndarray,
                documents: int) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for every document: ids of a and b, group by group."""
    group_a, group_b = np.cumsum(a_begins), np.cumsum(b_begins)
    strings = np.empty(len(a) + len(b), object)
    sides = ((a, group_a, np.searchsorted(group_b, group_a, "left"), "|"),
             (b, group_b, np.searchsorted(group_a, group_b, "right"), ";"))
    for tokens, group, before, end in sides:
        if len(tokens):
            ids = tokens["id"].to_numpy()
            known, where = np.unique(ids * 2 + (np.diff(group, append=-1) != 0), return_inverse=True)
            written = np.array([f"{k >> 1}{end if k & 1 else ','}" for k in known.tolist()], object)
            strings[np.arange(len(ids)) + before] = written[where]
    sizes = np.bincount(a["document"], minlength=documents) + np.bincount(b["document"], minlength=documents)
    ends = np.cumsum(sizes).tolist()
    strings = strings.tolist()
    return ["".join(strings[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def packed_links(documents: np.ndarray, pairs: np.ndarray) -> bytes:
    """The pairs of every document in ascending order, as compressed steps."""
    order = np.sort(documents * (1 << 32) + pairs) & 0xFFFFFFFF
    steps = np.diff(order, prepend=0).astype(np.int32)
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked_links(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel(), dtype=np.int64)


def align_tokens(docs: DataFrame, tokenizer: bytes, model: bytes, digests: bool = False) -> DataFrame:
    """One row per document row: the tokens of a byte-level merge tokenizer (a)
    and of a SentencePiece model (b) over a space and the text.

    ``n_a`` and ``n_b`` are their numbers, ``n_groups`` counts the pieces between
    places where tokens of both end, ``n_links`` the overlapping pairs.  A pair
    of ids counts as often as it overlaps in the whole corpus: ``count_sum`` sums
    that over the links, ``n_best`` is the number of links whose count is the
    highest of their b id, ties included.  ``groups`` lists the ids of every
    group as ``a1,a2|b1;a3|b2,b3``, or with ``digests`` its SHA-256 in hex.

    Texts that are null or empty, or that one of the tokenizers does not give
    back byte by byte, have no tokens: zeros and an empty ``groups``.  Repeated
    rows count each time.  A task holds a block of 2 MB of text, or one longer
    text whole.  Other columns are not read; an empty table gives no rows."""
    spark = docs.sparkSession

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_tokens(tokenizer), piece_tokens(model)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, max_bytes=BLOCK_BYTES)):
            yield _block(first + number, batch, *sides, digests)

    stored, counts_at = scratch_path(spark, "token-links"), scratch_path(spark, "token-pairs")
    narrow = selected_columns(docs, doc_id=F.col("doc_id").cast("long"), text=text_bytes())
    narrow.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(stored)
    held = spark.read.parquet(stored)

    counted = (held.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
               .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count")))
    counted.write.parquet(counts_at)
    counts = spark.read.parquet(counts_at).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))  # one row per id of b
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    asked = held.select("block", F.explode("pairs").alias("pair")).join(counts, "pair")
    documents = spark.read.parquet(stored).select("block", "documents", "links")
    return (asked.groupBy("block").cogroup(documents.groupBy("block"))
            .applyInArrow(_summed, RESULT_SCHEMA))


def _block(number: int, batch: pa.RecordBatch, first: Tokens, second: Tokens, digests: bool) -> pa.RecordBatch:
    contents = [t.as_buffer().to_pybytes() for t in batch.column("text")]
    texts, wanted = [c.decode("utf-8", "replace") for c in contents], [b" " + c for c in contents]
    found = [side.over(texts, wanted) for side in (first, second)]
    usable = [len(c) > 0 and x is not None and y is not None for c, x, y in zip(contents, *found)]
    sides = []
    for side, of_texts in zip((first, second), found):
        kept = [ids if use else np.zeros(0, np.int64) for ids, use in zip(of_texts, usable)]
        ids = np.concatenate(kept)
        ends = np.cumsum(side.sizes[ids])
        sides.append(pd.DataFrame({"document": np.repeat(np.arange(len(texts)), list(map(len, kept))),
                                   "start": ends - side.sizes[ids], "id": ids}))
    a, b = sides
    of_a, of_b, a_begins, b_begins = aligned(a[["document", "start"]], b[["document", "start"]])
    document = a["document"].to_numpy()[of_a]
    links = a["id"].to_numpy()[of_a] << 32 | b["id"].to_numpy()[of_b]
    pairs = np.unique(links)
    which = np.searchsorted(pairs, links)
    times = np.bincount(which, minlength=len(pairs))
    groups = group_texts(a, b, a_begins, b_begins, len(texts))
    if digests:
        groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
    numbers = [np.bincount(d, minlength=len(texts)) for d in (a["document"], b["document"],
                                                              a["document"][a_begins], document)]
    documents = pa.StructArray.from_arrays([batch.column("doc_id"), *map(pa.array, numbers), pa.array(groups, pa.string())],
                                           ["doc_id", *COUNTS, "groups"])
    as_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), as_list(documents), as_list(pa.array(pairs)), as_list(pa.array(times)),
         pa.array([packed_links(document, which)], pa.binary())], ["block", "documents", "pairs", "times", "links"])


def _summed(counts: pa.Table, held: pa.Table) -> pa.Table:
    """The documents of one block with the sums over their links."""
    documents = held.column("documents").combine_chunks().flatten()
    columns = dict(zip(["doc_id", *COUNTS, "groups"], documents.flatten()))
    sizes = columns["n_links"].to_numpy()
    links = unpacked_links(held.column("links")[0].as_py(), int(sizes.sum()))
    order = np.argsort(counts.column("pair").to_numpy())
    document = np.repeat(np.arange(len(sizes)), sizes)
    sums = []
    for name in ("best", "count"):
        values = counts.column(name).to_numpy()[order].astype(np.int64)[links]
        total = np.zeros(len(sizes), np.int64)
        np.add.at(total, document, values)
        sums.append(pa.array(total))
    return pa.table([columns["doc_id"], *(columns[c] for c in COUNTS), *sums, columns["groups"]],
                    ["doc_id", *COUNTS, "n_best", "count_sum", "groups"])
