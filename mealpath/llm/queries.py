"""The operators over a folder of tables: each job is a function of (spark, root)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealpath.llm import byte_bpe, decontamination, language_model, lexical_search, merkle, near_duplicates as copies, near_vectors as vectors, quality, repeated_bytes, repeated_passages, secret_scan, token_store, unigram_counts
from mealpath.session import run_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    return secret_scan.secret_findings(read(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    return decontamination.benchmark_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    return byte_bpe.token_digests(read(spark, root, "documents"), ranks_path())


def text_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return unigram_counts.text_token_counts(read(spark, root, "documents"), ranks_path())


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    return language_model.corpus_scores(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return copies.near_duplicates(read(spark, root, "documents"))


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    return repeated_passages.passage_removals(read(spark, root, "documents"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.near_vectors(read(spark, root, "embeddings"))


def byte_removals(spark: SparkSession, root: str) -> DataFrame:
    return repeated_bytes.byte_removals(read(spark, root, "documents"))


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Store the tokens of all documents, and read back where each document's begin, their number and a checksum."""
    path = f"{run_dir(spark, 'token-store')}/shards"
    token_store.write_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=0)
    return token_store.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(tokens) div 4").cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def tampering_found(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the dataset's root, after lower-casing the texts of about a fifth of them."""
    docs = read(spark, root, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", merkle.row_digest(*fields, F.col("text")).alias("leaf"),
                         F.when(tampered, merkle.row_digest(*fields, lowered)).alias("tampered"))
    found = merkle.proofs(leaves, "source", ["doc_id"])
    return found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"),
                        merkle.fold(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Index all documents, and find the 50 that match each benchmark item best."""
    path = f"{run_dir(spark, 'lexical-index')}/shards"
    lexical_search.write_index(read(spark, root, "documents"), path)
    items = read(spark, root, "benchmark").select("item_id", "text")
    return lexical_search.rank_documents(spark, path, items, size=50).select("item_id", "rank", "doc_id", "score")
