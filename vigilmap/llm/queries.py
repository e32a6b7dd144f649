"""The operators applied to a folder of tables: (spark, folder) -> DataFrame.

Documents come from ``documents.parquet``, urls from ``pages.parquet``, vectors
from ``embeddings.parquet`` and benchmark items from ``benchmark.parquet``.  Every query covers all rows and
whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilmap.llm import byte_codec
from vigilmap.llm.decontamination import find_contamination
from vigilmap.llm.exact_dedup import exact_duplicates
from vigilmap.llm.katz import fit_katz, score_texts
from vigilmap.llm.language_id import fit_language_model, identify_languages
from vigilmap.llm.passage_dedup import remove_repeated_passages
from vigilmap.llm.piece_codec import encode_documents
from vigilmap.llm.repeated_bytes import remove_repeated_bytes
from vigilmap.llm.simhash import simhash_groups
from vigilmap.llm.token_alignment import align_tokens
from vigilmap.llm.token_counts import count_tokens
from vigilmap.llm.url_rules import judge_urls
from vigilmap.llm.vector_codes import vector_codes

# Which parts of which hosts may be crawled.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
TOKEN_LIMIT = 4096


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder`` (default: the variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def in_fold(folds: int) -> Column:
    """Whether a document is held out: one in ``folds``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl rules on every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word SimHashes differ in 2 bits at most."""
    return simhash_groups(read(spark, folder, "documents"), shingle_words=3, max_bits=2)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a 13-word benchmark passage;
    contaminated means one word in twenty or more."""
    found = find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text, and which one stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in tokens, and whether it exceeds the context."""
    counts = count_tokens(read(spark, folder, "documents"), tokenizer_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_documents(read(spark, folder, "documents"), tokenizer_model(),
                            outputs=("n_tokens", "ids_sha256", "decoded_sha256"))


def document_byte_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """The same digests for the byte-level tokenizer."""
    return byte_codec.encode_documents(read(spark, folder, "documents"), tokenizer_model("byte_bpe_50k.json"),
                                       outputs=("n_tokens", "ids_sha256", "decoded_sha256"))


def document_token_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both tokenizers lie over each other in every document,
    and how usual their overlaps are in the whole corpus."""
    aligned = align_tokens(read(spark, folder, "documents"), tokenizer_model("byte_bpe_50k.json"), tokenizer_model(),
                           digests=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings and the squared error they leave."""
    coded = vector_codes(read(spark, folder, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents").withColumn("held_out", in_fold(5))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, keep=("doc_id", "held_out"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 13-word passages that earlier documents have."""
    kept = remove_repeated_passages(read(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without any copy of the 400-byte strings that occur twice."""
    kept = remove_repeated_bytes(read(spark, folder, "documents"), min_bytes=400, keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a word-pair model learned
    from nine tenths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", in_fold(10).alias("held_out"))
    model = fit_katz(docs.filter(~F.col("held_out")), order=2)
    scores = score_texts(docs, model, "doc_id", "held_out")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
