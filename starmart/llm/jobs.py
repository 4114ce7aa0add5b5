"""Corpus jobs: functions of (spark, source_dir) over the tables documents, labels, benchmark and embeddings.

The folder of tokenizer files is read from TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.bpe import token_digests
from starmart.llm.decontamination import benchmark_leaks
from starmart.llm.digest_index import duplicate_report
from starmart.llm.filter_audit import filter_report
from starmart.llm.lattice_model import likelihood_report
from starmart.llm.lexical_search import search_report
from starmart.llm.licenses import license_report
from starmart.llm.repeats import repeat_report
from starmart.llm.secrets import secret_report
from starmart.llm.sharding import document_shards
from starmart.llm.shingle_join import shingle_groups
from starmart.llm.toxicity import toxicity_report
from starmart.llm.vector_search import nearest_embeddings


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return benchmark_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_report(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_report(table(spark, source_dir, "documents"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with nearly equal shingle sets."""
    return shingle_groups(table(spark, source_dir, "documents"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most similar embeddings of every twentieth one."""
    return nearest_embeddings(table(spark, source_dir, "embeddings"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded."""
    return token_digests(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that repeat."""
    return repeat_report(table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in documents."""
    return secret_report(table(spark, source_dir, "documents"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of the corpus."""
    return likelihood_report(table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return document_shards(table(spark, source_dir, "documents"))


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that rank highest for every benchmark item."""
    return search_report(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays for every text."""
    return duplicate_report(table(spark, source_dir, "documents"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove from the documents, in every order."""
    return filter_report(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
