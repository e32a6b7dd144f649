"""Language identification in two steps: family first, language second.

Linear support vector machines on byte-pair frequencies separate the language
families from one another, then each two languages of the chosen family.
Distinctions between related languages are thus learned from those languages
alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.llm.text_arrays import byte_offsets, slices, text_bytes
from vigilmap.session import work_root

# Families by ISO 639-1 code; any other language forms a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
}
BUCKETS = 4096
UNDETERMINED = "und"


@dataclass
class Duel:
    """One linear machine: a positive margin speaks for ``left``."""

    left: str
    right: str
    weights: np.ndarray
    intercept: float


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    duels: list[Duel]


def _buckets(data: np.ndarray) -> np.ndarray:
    """Feature number of every byte pair, A-Z in lower case."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    pairs = folded[:-1] << 8 | folded[1:]
    return (pairs * np.uint32(2654435761)) >> np.uint32(20)


def _pair_frequencies(texts: DataFrame) -> DataFrame:
    """(lang, features): each text's byte-pair frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = byte_offsets(batch.column("text"))
            rows = []
            for start, end in zip(offsets[:-1], offsets[1:]):
                counts = np.bincount(_buckets(data[start:end]), minlength=BUCKETS)
                rows.append(counts / max(1, end - start - 1))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["lang", "features"])

    return texts.mapInArrow(run, "lang string, features array<double>")


def fit_language_model(labelled: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Learns from (text, lang) rows, about ``rows_per_language`` different
    texts of each language, chosen by a hash of the text.  Rows without text or
    lang are left out; without any, the model knows no language."""
    work_root(labelled.sparkSession)
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return LanguageModel({}, [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n)])
    unit = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.filter(unit < F.element_at(share, F.col("lang"))).distinct()
    rows = (_pair_frequencies(sample.select("lang", text_bytes().alias("text")))
            .select("lang", array_to_vector("features").alias("features")).checkpoint().coalesce(4))

    known = {code: family for family, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(known.get(lang, f"only {lang}"), []).append(lang)

    def duel(left: str, right: str, lefts: list[str], rights: list[str]) -> Duel:
        both = rows.filter(F.col("lang").isin(lefts + rights))
        machine = LinearSVC(maxIter=10, regParam=1e-3).fit(
            both.select("features", F.col("lang").isin(lefts).cast("double").alias("label")))
        return Duel(left, right, machine.coefficients.toArray(), machine.intercept)

    duels = [duel(a, b, families[a], families[b]) for a, b in combinations(families, 2)]
    for langs in families.values():
        duels += [duel(a, b, [a], [b]) for a, b in combinations(langs, 2)]
    return LanguageModel(families, duels)


def _winner(names: list[str], margins: dict[tuple[str, str], np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name that does best against all others, and how surely (0 to 1)."""
    belief = np.ones((len(names), rows))
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        left = 1 / (1 + np.exp(-np.clip(2 * margins[a, b], -50, 50)))
        belief[i] = np.minimum(belief[i], left)
        belief[j] = np.minimum(belief[j], 1 - left)
    best = belief.argmax(axis=0)
    return best, belief[best, np.arange(rows)]


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, then lang_pred and score (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.  Only the text is looked at."""
    if not model.families:
        return docs.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    table = np.array([d.weights for d in model.duels]).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, offsets = byte_offsets(batch.column("_text"))
            n, codes = batch.num_rows, _buckets(data)
            margins = {}
            for duel, weights in zip(model.duels, table):
                sums = np.concatenate([[0.0], np.cumsum(weights[codes], dtype=np.float64)])
                last = np.maximum(offsets[1:] - 1, offsets[:-1])  # pairs do not cross texts
                last, first = np.minimum(last, len(codes)), np.minimum(offsets[:-1], len(codes))
                margins[duel.left, duel.right] = (sums[last] - sums[first]) / np.maximum(1, last - first) + duel.intercept
            family, sure = _winner(list(model.families), margins, n)
            lang, score = np.full(n, UNDETERMINED, object), np.zeros(n)
            for f, langs in enumerate(model.families.values()):
                best, own = _winner(langs, margins, n)
                here = family == f
                lang[here], score[here] = np.array(langs, object)[best[here]], (sure * own)[here]
            known = np.asarray(batch.column("_letter"))
            lang[~known], score[~known] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(lang, pa.string()), pa.array(score)],
                [*keep, "lang_pred", "score"])

    narrow = docs.select(*keep, text_bytes().alias("_text"), has_letter.alias("_letter"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return narrow.mapInArrow(run, f"{kept}, lang_pred string, score double")
