"""Corpus jobs over a data folder: ``(spark, data_dir) -> DataFrame``, one row per document
or vector unless said otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railprice.llm import (jaccard, language, leaks, licenses, lines, mixing, repeats, search, shards, tokens,
                           toxicity, vectors, whitening)
from railprice.llm.common import documents


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan training cost and context length. The vocabulary
    is read from the folder in ``TOKENIZER_DIR``."""
    return tokens.count_tokens(documents(spark, data_dir),
                               os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 13 or more words that an earlier document has."""
    return repeats.remove_repeats(documents(spark, data_dir)).drop("text")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sites share."""
    return lines.remove_widespread_lines(documents(spark, data_dir))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vectors.similar_vectors(_table(spark, data_dir, "embeddings"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are alike by 0.8 or more."""
    return jaccard.similar_documents(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, as learned from the labelled ones."""
    return language.language_of_documents(documents(spark, data_dir))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return shards.shard_plan(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that the document holds, edited or not."""
    return leaks.find_leaks(documents(spark, data_dir), _table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix to source weights takes."""
    return mixing.mix_sources(documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_of_documents(documents(spark, data_dir), _table(spark, data_dir, "labels"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to look through by hand."""
    return search.rank_documents(documents(spark, data_dir), _table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, each with variance 1."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names or quotes."""
    return licenses.find_licenses(documents(spark, data_dir))
