"""Prepare a document corpus for training, stage by stage.

Every stage takes the documents that the one before kept.  Its result is
written as Parquet and read again, so a lost executor costs at most one stage.

Stages that look at texts in Python have them sent in small batches, which
bounds the memory beside the executors' heaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import byte_bpe, decontamination, language_id, secret_scan, simhash
from scoreline.llm.jobs import documents, rank_file
from scoreline.plans.common import materialize


#: Most bytes of a batch of texts on its way to Python.
BATCH_BYTES = "8m"


def send_small_batches(spark: SparkSession) -> None:
    """Set the session's batch size for the stage at hand and those after it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in one of the languages that the labelled documents have."""
    send_small_batches(spark)
    return language_id.known(docs, "text", "lang")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    send_small_batches(spark)
    return simhash.one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    send_small_batches(spark)
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with the secrets in them replaced by a placeholder."""
    redacted = secret_scan.redact_documents(docs, materialize(secret_scan.scan(docs), "secret-ledger"))
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``token_ids`` is what a model is trained on."""
    send_small_batches(spark)
    tokenizer = byte_bpe.Tokenizer(spark, rank_file())
    encoded = docs.withColumn("token_ids", tokenizer.encode(F.coalesce("text", F.lit(""))))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
