"""Scoring texts by an n-gram language model with Katz backoff.

Seen n-grams get their relative frequency, discounted after Good and Turing;
what the discounts free in a context is shared out among the words not seen
there, in proportion to the next shorter n-grams.  Backoff weights are worked
out from the successors of each context, so every context sums to one.

A model is as large as its corpus makes it.  Word pairs are counted and looked
up in packed blocks.  Longer n-grams are joined row by row with a set of tables
partitioned by n-gram length, which a model of pairs writes only when asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.text_arrays import byte_offsets, mixed, sequence_hashes, slices, split_words, text_bytes
from vigilmap.llm.word_pairs import (BUCKET_TOKENS, BY_HASH, MARKS, NUMBERED, WORD_BYTES, NumberedWords, changes,
                                     merged_pairs, pair_blocks, pair_keys, per_bucket, unnumbered, unpack, word_counts)
from vigilmap.session import scratch_path

DISCOUNTED = 5  # counts up to this are discounted
ADDED = 0.1  # to the count of every single word, and of one unknown word
SUMS = ["text", "word", "n_texts", "n_tokens", "n_unseen", "n_before", "base_score", "score"]
START, END = MARKS


def text_ngrams(texts: DataFrame, order: int, *keep: str) -> DataFrame:
    """For every row of ``texts`` (``_bytes``), its distinct n-grams of
    length ``order`` with their number n: g1 to g``order`` are the hashes of
    the n-grams that end in the same word.  A text ends in an end mark, which
    counts as a word."""
    names = [f"g{i}" for i in range(1, order + 1)] + [f"c{i}" for i in range(2, order + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_bytes"):
            words = split_words(*byte_offsets(batch.column("_bytes")), WORD_BYTES)
            pad = order - 1
            sizes = np.diff(words.firsts) + pad + 1
            ends = np.cumsum(sizes)
            tokens = np.full(ends[-1], START, np.uint64)
            text = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.arange(len(tokens)) - (ends - sizes)[text]
            tokens[(place >= pad) & (place < sizes[text] - 1)] = words.hashes()
            tokens[ends - 1] = END
            at = np.flatnonzero(place >= pad)
            grams = {i: sequence_hashes(tokens, i) for i in range(1, order + 1)}
            longest = grams[order][at - pad]
            by = np.lexsort((longest, text[at]))
            first = np.flatnonzero((np.diff(text[at][by], prepend=-1) != 0) | np.append(True, np.diff(longest[by]) != 0))
            n, at = np.diff(first, append=len(by)), at[by[first]]
            columns = [grams[i][at - i + 1] for i in range(1, order + 1)]
            columns += [grams[i - 1][at - i + 1] for i in range(2, order + 1)]
            rows = pa.array(text[at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in keep), *(pa.array(c.view(np.int64)) for c in columns), pa.array(n)],
                [*keep, *names, "n"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*keep).schema] if keep else []
    return texts.select(*keep, "_bytes").mapInArrow(run, ", ".join([*kept, *(f"{c} long" for c in names), "n long"]))


def discounts(having: dict[int, int]) -> list[float]:
    """Factors for the counts 1 to DISCOUNTED, given how many n-grams occur
    once, twice and so on.

    Good and Turing's factors hold only where those numbers fall off evenly.  If
    one of them is not between 0 and 1, or would leave a count less than a
    smaller count keeps, half a count is taken off all of them instead."""
    counts = range(1, DISCOUNTED + 1)
    if all(having.get(r) for r in counts):
        cut = (DISCOUNTED + 1) * having.get(DISCOUNTED + 1, 0) / having[1]
        turing = [(r + 1) * having.get(r + 1, 0) / (r * having[r]) for r in counts]
        factors = [(t - cut) / (1 - cut) if cut < 1 else 0.0 for t in turing]
        kept = [0.0, *(r * f for r, f in zip(counts, factors)), DISCOUNTED + 1.0]
        if all(0 < f < 1 for f in factors) and kept == sorted(kept):
            return factors
    return [(r - 0.5) / r for r in counts]


@dataclass
class KatzModel:
    """Tokens and vocabulary of the training ``texts``, and the word counts
    below ``path``; a model of order 2 has its ``pairs`` there as well."""

    texts: DataFrame
    path: str
    order: int
    tokens: int
    vocabulary: int
    pairs: PairFigures | None = None

    def probability(self, count: Column | np.ndarray) -> Column | np.ndarray:
        """Of a single word that occurs ``count`` times."""
        return (count + ADDED) / (self.tokens + ADDED * (self.vocabulary + 1))

    @cached_property
    def folder(self) -> str:
        """Where ``words`` (gram, count), ``ngrams`` (gram, p) and ``contexts``
        (context, weight) are, the last two partitioned by ``length``."""
        _write_tables(self)
        return self.path


@dataclass
class PairFigures:
    """What every task knows of a model of pairs: the numbered words, how much
    is left of the counts up to DISCOUNTED, and by number each word's log10
    probability, its count as a context and the log10 of its backoff weight."""

    words: NumberedWords
    left: np.ndarray
    single: np.ndarray
    total: np.ndarray
    weight: np.ndarray

    def kept(self, count: np.ndarray) -> np.ndarray:
        return np.where(count <= DISCOUNTED, self.left[np.minimum(count, np.uint64(DISCOUNTED)).astype(np.int64)], count)


def fit_katz(texts: DataFrame, order: int = 2) -> KatzModel:
    """Counts the n-grams of all rows of ``texts`` (column text; null counts as
    empty) and saves them in the shared work folder."""
    spark = texts.sparkSession
    texts = texts.select(text_bytes().alias("_bytes"))
    path = scratch_path(spark, "katz")
    word_counts(texts).write.parquet(f"{path}/words")
    total = spark.read.parquet(f"{path}/words").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = KatzModel(texts, path, order, *total)
    if order == 2:
        model.pairs = _fit_pairs(model)
    return model


def _fit_pairs(model: KatzModel) -> PairFigures:
    spark = model.texts.sparkSession
    words = spark.read.parquet(f"{model.path}/words")
    top = words.orderBy(F.desc("count"), "gram").limit(NUMBERED).toArrow()
    counts = top.column("count").to_numpy()
    numbered = NumberedWords(top.column("gram").to_numpy().view(np.uint64), counts, model.tokens // BUCKET_TOKENS + 1)
    merged_pairs(pair_blocks(model.texts, numbered, per_text=False)).write.parquet(f"{model.path}/pairs")
    pairs = spark.read.parquet(f"{model.path}/pairs")
    having = {r.pos + 1: r.n for r in pairs.select(F.posexplode("having")).groupBy("pos").agg(F.sum("col").alias("n"))
              .collect()}
    left = np.array([0.0, *(r * f for r, f in enumerate(discounts(having), 1))])
    single, size = model.probability(counts), len(counts)
    figures = PairFigures(numbered, left, np.log10(single), np.ones(size + 1), np.zeros(size + 1))

    def successors(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> dict:
        at = changes(first)
        below = np.append(single, 0.0)[np.minimum(second, np.uint64(size)).astype(np.int64)]
        return {"word": first[at].view(np.int64), "total": np.add.reduceat(count, at).view(np.int64),
                "used": np.add.reduceat(figures.kept(count), at), "below": np.add.reduceat(below, at)}

    def rare_successors(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> dict:
        rare = second >= BY_HASH
        return {"word": first[rare].view(np.int64), "id": second[rare].view(np.int64)}

    rare = (per_bucket(pairs, rare_successors, "word long, id long").join(_by_id(words), "id")
            .select("word", F.lit(0).cast("long").alias("total"), F.lit(0.0).alias("used"),
                    model.probability(F.col("count")).alias("below")))
    context = (per_bucket(pairs, successors, "word long, total long, used double, below double").unionByName(rare)
               .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("total", "used", "below"))))
    # A context without a discounted successor keeps one count for the unseen.
    total = F.col("total") + F.when(F.col("used") > F.col("total") - 1e-6, 1).otherwise(0)
    (context.withColumn("total", total)
     .select("word", "total", F.log10((1 - F.col("used") / F.col("total"))
                                      / F.greatest(1 - F.col("below"), F.lit(1e-12))).alias("weight"))
     .write.parquet(f"{model.path}/successors"))
    known = spark.read.parquet(f"{model.path}/successors").filter("word >= 0").toArrow()
    at = known.column("word").to_numpy()
    figures.total[at], figures.weight[at] = known.column("total").to_numpy(), known.column("weight").to_numpy()
    return figures


def _by_id(words: DataFrame) -> DataFrame:
    """Word counts by the id that words without a number have."""
    return words.select(F.col("gram").bitwiseOR(F.lit(int(BY_HASH.view(np.int64)))).alias("id"), "count")


def _score_blocks(figures: PairFigures):
    """Sums (SUMS) for the texts of a bucket's blocks.  Word 0 stands for all
    numbered words.  The rows of another word say how often a text has it: as a
    token, and as the second and the first word of pairs unseen in training."""
    size = np.uint64(len(figures.single))
    end = figures.words.ids(mixed(MARKS[1:]))[0]
    single, weight = np.append(figures.single, 0.0), np.append(figures.weight, 0.0)

    def run(asked: pa.Table, pairs: pa.Table) -> pa.Table:
        keys, logs, rare_words = np.zeros(1, np.uint64), np.zeros(1), np.zeros(0, np.uint64)
        trained = pairs.num_rows > 0
        if trained:
            first, second, count = unpack(pairs.column("pairs")[0].as_py(), pairs.column("n")[0].as_py(), 3)
            rare_words = unnumbered(first, second)
            keys = pair_keys(first, second, rare_words)
            kept, at = figures.kept(count), changes(first)
            # Words without a number have all their successors here.
            total = np.add.reduceat(count, at).astype(float)
            total += np.add.reduceat(kept, at) > total - 1e-6
            numbered = first[at] <= size
            total[numbered] = figures.total[first[at][numbered].astype(np.int64)]
            logs = np.log10(kept / np.repeat(total, np.diff(at, append=len(first))))
            del first, second, count, kept
        found = []
        for n_pairs, names, packed in zip(*(asked.column(c) for c in ("n", "texts", "pairs"))):
            first, second, n, text = unpack(packed.as_py(), n_pairs.as_py(), 4)
            text, names = text.astype(np.int64), np.frombuffer(names.as_py(), np.int64)
            key = pair_keys(first, second, rare_words)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            unseen = (keys[at] != key) | (not trained)
            one = single[np.minimum(second, size).astype(np.int64)]
            back = one + weight[np.minimum(first, size + np.uint64(1)).astype(np.int64)]
            rare, before = second >= BY_HASH, unseen & (first >= BY_HASH)

            def summed(values: np.ndarray) -> np.ndarray:
                return np.bincount(text, values, len(names))

            tokens, none = summed(n * ~rare), np.zeros(len(names), np.int64)
            found.append((names, none, summed(n * (second == end)), tokens, none, none, summed(n * one),
                          summed(n * np.where(unseen, back, logs[at]))))
            for rows, word, columns in ((rare, second, (n, n * unseen, 0 * n)), (before, first, (0 * n, 0 * n, n))):
                none = np.zeros(rows.sum(), np.int64)
                found.append((names[text[rows]], word[rows].view(np.int64), none, *(c[rows] for c in columns), none, none))
        return pa.table([pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*found), ["i8"] * 6 + ["f8"] * 2)]
                        if found else [pa.array([], t) for t in [pa.int64()] * 6 + [pa.float64()] * 2], names=SUMS)

    return run


def _score_by_pairs(docs: DataFrame, model: KatzModel, *keep: str) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(*keep, text_bytes().alias("_bytes")).withColumn("_text", F.xxhash64("_bytes"))
    asked = pair_blocks(texts, model.pairs.words, per_text=True)
    pairs = spark.read.parquet(f"{model.path}/pairs").select("bucket", "n", "pairs")
    schema = ", ".join(f"{c} {'double' if 'score' in c else 'long'}" for c in SUMS)
    sums = (asked.groupBy("bucket").cogroup(pairs.groupBy("bucket")).applyInArrow(_score_blocks(model.pairs), schema)
            .groupBy("text", "word").agg(*(F.sum(c).alias(c) for c in SUMS[2:])).checkpoint())
    weights = spark.read.parquet(f"{model.path}/successors").select(F.col("word").alias("id"), "weight")
    rare = (sums.filter("word <> 0").withColumnRenamed("word", "id")
            .join(_by_id(spark.read.parquet(f"{model.path}/words")), "id", "left").join(weights, "id", "left"))
    single = F.log10(model.probability(F.coalesce("count", F.lit(0))))
    known = F.when(F.col("count") > 0, F.col("n_tokens")).otherwise(0)
    rare = rare.select("text", "n_texts", "n_tokens", known.alias("n_known"),
                       (F.col("n_tokens") * single).alias("base_score"),
                       (F.col("n_unseen") * single + F.col("n_before") * F.coalesce("weight", F.lit(0.0))).alias("score"))
    columns = ["n_texts", "n_tokens", "n_known", "base_score", "score"]
    sums = (sums.filter("word = 0").withColumn("n_known", F.col("n_tokens")).select("text", *columns).unionByName(rare)
            .groupBy("text").agg(*(F.sum(c).alias(c) for c in columns)))
    # Equal texts were summed together.
    sums = sums.select(F.col("text").alias("_text"), *(F.expr(f"{c} div n_texts").alias(c) for c in columns[1:3]),
                       *((F.col(c) / F.col("n_texts")).alias(c) for c in columns[3:]))
    return texts.select("_text", *keep).join(sums, "_text").drop("_text")


def _write_tables(model: KatzModel) -> None:
    spark, folder = model.texts.sparkSession, model.path
    grams = text_ngrams(model.texts, model.order)
    words = spark.read.parquet(f"{folder}/words")
    lower = words.select("gram", model.probability(F.col("count")).alias("p"))
    for length in range(2, model.order + 1):
        counts = f"{folder}/counts/length={length}"
        (grams.groupBy(F.col(f"g{length}").alias("gram"), F.col(f"c{length}").alias("context"),
                       F.col(f"g{length - 1}").alias("rest")).agg(F.sum("n").alias("count")).write.parquet(counts))
        seen = spark.read.parquet(counts)
        having = dict(seen.filter(F.col("count") <= DISCOUNTED + 1).groupBy("count").agg(F.count("*")).collect())
        factor = F.coalesce(F.get(F.array(*map(F.lit, discounts(having))), F.col("count").cast("int") - 1), F.lit(1.0))
        seen = seen.withColumn("left", factor * F.col("count"))
        # A context without a discounted successor keeps one count for the unseen.
        context = (seen.join(lower.select(F.col("gram").alias("rest"), F.col("p").alias("below")), "rest")
                   .groupBy("context").agg(F.sum("count").alias("all"), F.sum("left").alias("used"),
                                           F.sum("below").alias("below"))
                   .withColumn("all", F.col("all") + F.when(F.col("used") > F.col("all") - 1e-6, 1).otherwise(0)))
        context = context.select("context", "all", ((1 - F.col("used") / F.col("all"))
                                                    / F.greatest(1 - F.col("below"), F.lit(1e-12))).alias("weight"))
        context.write.parquet(f"{folder}/contexts/length={length}")
        context = spark.read.parquet(f"{folder}/contexts/length={length}")
        (seen.join(context, "context").select("gram", (F.col("left") / F.col("all")).alias("p"))
         .write.parquet(f"{folder}/ngrams/length={length}"))
        lower = spark.read.parquet(f"{folder}/ngrams/length={length}")


def score_texts(docs: DataFrame, model: KatzModel, *keep: str) -> DataFrame:
    """The ``keep`` columns of every row with n_tokens (words and one end),
    n_known (those in the training text), base_score (log10 probability from
    single words alone) and score (from the model).

    Null and empty texts consist of the end alone.  Repeated rows stay."""
    if model.order == 2:
        return _score_by_pairs(docs, model, *keep)
    return _score_by_tables(docs, model, *keep)


def _score_by_tables(docs: DataFrame, model: KatzModel, *keep: str) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), *keep, text_bytes().alias("_bytes"))
    words = spark.read.parquet(f"{model.folder}/words").withColumnRenamed("gram", "g1")
    scored = text_ngrams(texts, model.order, "_row", *keep).join(words, "g1", "left")
    single = F.log10(model.probability(F.coalesce("count", F.lit(0))))
    log_p = single
    for length in range(2, model.order + 1):
        ngrams = spark.read.parquet(f"{model.folder}/ngrams/length={length}")
        contexts = spark.read.parquet(f"{model.folder}/contexts/length={length}")
        scored = (scored.join(ngrams.select(F.col("gram").alias(f"g{length}"), F.col("p").alias(f"p{length}")),
                              f"g{length}", "left")
                  .join(contexts.select(F.col("context").alias(f"c{length}"), F.col("weight").alias(f"w{length}")),
                        f"c{length}", "left"))
        log_p = F.coalesce(F.log10(f"p{length}"), F.log10(F.coalesce(f"w{length}", F.lit(1.0))) + log_p)
    return (scored.groupBy("_row", *keep)
            .agg(F.sum("n").alias("n_tokens"), F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
                 F.sum(F.col("n") * single).alias("base_score"), F.sum(F.col("n") * log_p).alias("score")).drop("_row"))
