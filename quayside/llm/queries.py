"""One function per corpus query: ``(spark, base)``, where ``base`` is the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import language_model as language_model_
from quayside.llm import line_templates as line_templates_
from quayside.llm import embedding_join, jaccard_join, mixing, secret_scan, sharding, source_divergence, token_files, whitening
from quayside.llm import packing as packing_
from quayside.llm import quality as quality_
from quayside.llm import toxicity as toxicity_
from quayside.session import run_folder


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(_table(spark, base, "documents"))


def shards(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible shuffle of all documents into 16 shards."""
    return sharding.document_shards(_table(spark, base, "documents"))


def mixture(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.mixture(_table(spark, base, "documents"))


def line_templates(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates_.line_report(_table(spark, base, "documents"))


def packing(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token sequences of 2048, packed into as few as possible."""
    return packing_.packed(_table(spark, base, "documents"))


def language_model(spark: SparkSession, base: str) -> DataFrame:
    """The log-probability of every document under a model of the corpus."""
    return language_model_.held_out_scores(_table(spark, base, "documents"))


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity_.document_toxicity(_table(spark, base, "documents"), _table(spark, base, "labels"))


def quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality statistics of every document, and whether it is worth keeping."""
    return quality_.judged(_table(spark, base, "documents"), _table(spark, base, "labels"))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return embedding_join.linked(_table(spark, base, "embeddings"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return jaccard_join.linked(_table(spark, base, "documents"))


def token_archive(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token ids in binary files, and what the files hold of each when read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(_table(spark, base, "documents"), run_folder(spark, "tokens"), tokenizer, end_id=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language diverge, and the terms that set each apart."""
    return source_divergence.divergence(_table(spark, base, "documents"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings on their first 32 principal components, at unit variance."""
    return whitening.whitened_components(_table(spark, base, "embeddings"))
