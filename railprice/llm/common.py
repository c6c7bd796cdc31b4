"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railprice.operators.pages import ship_package
from railprice.session import materialize


def python_stage(df: DataFrame, step: Callable, schema: str) -> DataFrame:
    """Run ``step`` (Arrow batches in, Arrow batches out) on every partition of ``df``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) of an undirected graph.

    ``links`` has two LONG columns, ``a`` and ``b``. Each round moves every node's larger
    neighbours, then its smaller ones, to its smallest neighbour, until all nodes point to
    the smallest of their component. The number of rounds grows with the logarithm of the
    node count. Each round's links are written to the shared folder, so a lost executor
    costs one round. Minima are aggregated before the shuffle, so a node with very many
    links is no bottleneck. Nodes without links do not appear.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links = materialize(links.distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        wide = (both.where("b > a").join(lowest, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct())
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(lowest, "a").select("b", "low").where("b != low")
        links = materialize(near.union(lowest).toDF("a", "b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())


# Rows of one group are spread over this many cells for running sums. Fixed, so that
# results do not depend on the cluster's settings.
CELLS = 4096


def running_offsets(rows: DataFrame, group: str, order: list[str], weight, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``weight`` over earlier rows of the same ``group``.

    Rows are ordered by a hash of the ``order`` columns, then by those columns. Each group
    is cut into cells by that hash: cell totals give each cell's start, and sums run within
    cells only, so a group that holds a third of all rows is still worked on in parallel.
    ``group`` must not be null.
    """
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(CELLS)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (celled.groupBy(group, "_cell").agg(F.sum(weight).alias("_total"))
              .select(group, "_cell", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (celled.join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.sum(weight).over(within) - weight)
            .drop("_cell", "_start"))
