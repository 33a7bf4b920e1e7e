"""Prepares a document corpus for training: five stages, each written as a table that the next one reads."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealpath.llm import byte_bpe, decontamination, near_duplicates, quality, secret_scan
from mealpath.llm.queries import ranks_path, read
from mealpath.llm.staging import stage


#: Bytes of rows that a Python worker gets at once. Some texts are thousands of times as long as others, so a number of rows is no bound.
BATCH_BYTES = "8m"


def in_small_batches(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage in a session that sends BATCH_BYTES to its Python workers at once."""
    @wraps(step)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return step(spark, docs, sf_dir)
    return bounded


@in_small_batches
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


@in_small_batches
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the least id."""
    found = near_duplicates.near_duplicates(docs)
    gone = found.filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


@in_small_batches
def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark, and count the characters anew."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


@in_small_batches
def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian 32-bit integers, their number, and a digest of the text that they decode to."""
    ids = stage(byte_bpe.encode_texts(docs, ranks_path()), "token-ids")  # so that no task runs two Python workers at once
    return byte_bpe.decode_texts(ids, ranks_path()) \
        .select("doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secret scan", redacted_documents),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
