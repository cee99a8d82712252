"""Jobs over a folder of text tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scoreline.llm import (byte_bpe, decontamination, language_id, private_data, repeated_passages, secret_scan, simhash,
                           token_alignment)
from scoreline.plans.common import materialize


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def rank_file() -> str:
    """The vocabulary of the byte-level BPE jobs, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    """The sentence-piece model that the byte-level vocabulary is aligned with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids, decode them again, and report digests of both."""
    return byte_bpe.round_trip_digests(documents(spark, folder), byte_bpe.Tokenizer(spark, rank_file()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a third is held out from training."""
    return language_id.held_out_predictions(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and group those that are nearly equal."""
    return simhash.near_duplicate_report(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every distinct text for secrets into a new ledger, and list the findings of every document."""
    rows = documents(spark, folder)
    return secret_scan.secret_report(rows, materialize(secret_scan.scan(rows), "secret-ledger"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by made-up values of the same kind."""
    return private_data.pseudonymize(documents(spark, folder).select("doc_id", "text"), key="corpus")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return decontamination.contamination_report(
        documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    return token_alignment.alignment_report(
        documents(spark, folder), token_alignment.TokenizerPair(rank_file(), piece_model()))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeated_passages.repeat_report(documents(spark, folder))
