"""From raw documents to token ids in five stages, each written as Parquet and
read back by the next.

Every stage takes (spark, docs, folder) and returns the documents it keeps with
all their columns, whatever these are called; the last returns their token ids.
Rows may repeat, and an empty table passes through.  A run that was stopped
goes on after the last stage it finished, unless the input files have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilmap.llm import queries
from vigilmap.llm.decontamination import find_contamination
from vigilmap.llm.exact_dedup import exact_duplicates
from vigilmap.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from vigilmap.llm.piece_codec import encode_documents
from vigilmap.llm.simhash import simhash_groups
from vigilmap.llm.text_arrays import row_key
from vigilmap.plans.streams import StageStore, refresh_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which no language can be told: null texts and texts
    without letters.  Where no document says its language, none can be learned
    and all documents stay."""
    model = fit_language_model(docs.filter(~queries.in_fold(5)))
    if not model.families:
        return docs
    named = identify_languages(docs.select(F.struct(*docs.columns).alias("document"), "text"), model, keep=("document",))
    return named.filter(F.col("lang_pred") != UNDETERMINED).select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every text, that of the largest id.  Null counts
    as the empty text, a null id as smaller than any other."""
    kept = _chosen(docs, exact_duplicates(docs).filter("kept"), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("document.*")


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates, that of the
    smallest id.  Texts without words are near-duplicates of one another; rows
    that repeat id and text stay or go together."""
    groups = simhash_groups(docs, shingle_words=3, max_bits=2)
    return _chosen(docs, groups.filter("not kept"), "left_anti").select("document.*")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or
    more.  Null and empty texts have none and stay."""
    found = find_contamination(docs, queries.read(spark, folder, "benchmark"), window=13)
    return _chosen(docs, found.filter(queries.is_contaminated()), "left_anti").select("document.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The kept documents as token ids, with a digest of the text they decode
    to.  Null and empty texts have no ids."""
    return encode_documents(docs, queries.tokenizer_model(), keep=("doc_id",),
                            outputs=("ids", "n_tokens", "decoded_sha256"))


def _chosen(docs: DataFrame, judged: DataFrame, join: str) -> DataFrame:
    """Documents (``id``, ``key`` and all columns in ``document``) that are among
    the ``judged`` ones, or with a "left_anti" join are not.  Id and hash
    together tell rows apart."""
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), row_key().alias("key"),
                       F.struct(*docs.columns).alias("document"))
    judged = judged.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
    return rows.join(judged, (F.col("key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id")), join)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("benchmark decontamination", free_of_benchmarks),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` of a folder of tables."""
    stages = StageStore(spark, refresh_folder(spark, "corpus", folder, ("documents", "benchmark")))
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        docs = stages.read(name) if stages.done(name) else stages.write(name, stage(spark, docs, folder))
    return docs
