"""Removing boilerplate lines: lines that stand on many different sites.

Each line's sites are counted with HyperLogLog sketches, which merge while they are
aggregated, so a line found in a third of all documents is no bottleneck. Lines whose
estimate is near the threshold are counted exactly before anything is removed. All steps
are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprice.session import materialize

# 2**12 registers: a standard error of 1.6 %. Exact counts are taken within 10 %.
SKETCH_BITS = 12
NEAR = 0.1


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def widespread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``line_hash`` of every line, apart from blank ones, that ``min_sites`` or more
    different values of ``source`` share."""
    lines = (docs.where(F.col("source").isNotNull())
             .select("source", F.explode(_lines(F.col("text"))).alias("line"))
             .where(F.col("line").rlike(r"\S"))
             .select("source", _key(F.col("line")).alias("line_hash")))
    spread = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("sites"))
    spread = materialize(spread.where(F.col("sites") >= min_sites * (1 - NEAR)), "line_spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line_hash")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line_hash")
    counted = (lines.join(near, "line_hash").distinct()
               .groupBy("line_hash").agg(F.count("*").alias("sites")))
    return sure.union(counted.where(F.col("sites") >= min_sites).select("line_hash"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_removed`` and the ``text`` left.

    A line is the text between line feeds; white space around it does not matter for the
    comparison. Blank lines stay. Null texts give null with 0 lines. Documents without a
    source do not count as a site, but their lines are removed like all others. Null and
    repeated ids are kept, row by row.
    """
    widespread = materialize(widespread_lines(docs, min_sites), "widespread_lines")
    row_key = F.xxhash64("doc_id", "text")
    found = (docs.select(row_key.alias("row_key"), F.explode(_lines(F.col("text"))).alias("line"))
             .select("row_key", _key(F.col("line")).alias("line_hash"))
             .join(widespread, "line_hash")
             .groupBy("row_key").agg(F.collect_set("line_hash").alias("found")))
    rows = (docs.select("doc_id", "text", row_key.alias("row_key")).join(found, "row_key", "left")
            .select("doc_id", "text", "found", _lines(F.col("text")).alias("lines")))
    kept = F.when(F.col("found").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("found", _key(line))))
    return (rows.withColumn("kept", kept)
            .select("doc_id", F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
                    F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).alias("n_removed"),
                    F.array_join("kept", "\n").alias("text")))
