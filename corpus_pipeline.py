"""From raw documents to training shards, in five stages.

``run`` applies the stages in order. Each one works on everything its predecessor kept and
is written to the shared folder before the next one starts, so a lost executor never costs
more than one stage. The tables that a stage needs in between are removed after it.

Ids may be null or repeated: what happens to one row does not touch another with the same id,
unless their texts are equal, too. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railprice.llm import jaccard, language, leaks, mixing, shards
from railprice.llm.common import documents
from railprice.session import broadcast_if_small, materialize, temporary_tables


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_row`` that stands for one document: its id or, where that is null
    or repeated, a hash of id and text."""
    counts = docs.groupBy(F.col("doc_id").alias("_id")).count()
    unclear = materialize(counts.where("count > 1 OR _id IS NULL").select("_id", F.lit(True).alias("_unclear")), "unclear_ids")
    row = F.when(F.col("_unclear"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return (docs.join(broadcast_if_small(unclear), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select(*docs.columns, row.alias("_row")))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: texts that are null or have no letter,
    and those that could as well be in several languages. The labelled documents teach the
    languages; without labels, all texts with letters stay."""
    return language.with_known_language(docs, docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones. Repeated rows count as similar."""
    rows = by_row(docs)
    groups = jaccard.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = by_row(docs)
    leaked = leaks.find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return rows.join(leaked.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources come near their target weights."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training shard of every document."""
    return shards.assign_shards(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with their ``shard``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = materialize(stage(spark, docs, sf_dir), "corpus_stage", keep=True)
    return docs
