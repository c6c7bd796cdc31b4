"""Writing and reading fare tables and CSV fare logs.

Paths go through Hadoop's file-system API, so the same code works on a local disk,
HDFS or an object store mounted by the cluster.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railprice.schema import FARE_COLUMNS, FARE_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, in place of an earlier one."""
    fs, target, _ = _fs(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, source, jvm = _fs(spark, path)
    stream = fs.open(source)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files below it."""
    fs, p, _ = _fs(spark, path)
    return fs.makeQualified(p).toString()


def write_run(spark: SparkSession, root: str, outputs: dict[str, DataFrame],
              partition_by: dict[str, list[str]] | None = None) -> str:
    """Write the outputs of one run, by name, so that they become visible together.

    Each one is a table of its own under ``root`` with a partition per run; ``fares`` are
    partitioned by site, too, and others as ``partition_by`` says. The run's marker, with the
    schemas, is written last. Readers only see runs that have one, so a failed run shows nothing."""
    run = f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    by = {"fares": ["scrapping_web"]} | (partition_by or {})
    for name, df in outputs.items():
        df.write.mode("errorifexists").partitionBy(*by.get(name, [])).parquet(f"{root}/{name}/run={run}")
    schemas = {name: df.schema.jsonValue() for name, df in outputs.items()}
    write_text(spark, f"{root}/_runs/{run}", json.dumps(schemas))
    return run


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """The complete runs under ``root``, oldest first."""
    fs, folder, _ = _fs(spark, f"{root}/_runs")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def read_runs(spark: SparkSession, root: str, name: str, runs: list[str] | None = None) -> DataFrame:
    """One output of all complete runs, or of the given ones."""
    runs = complete_runs(spark, root) if runs is None else runs
    if not runs:
        raise FileNotFoundError(f"no complete run under {root}")
    schema = T.StructType.fromJson(json.loads(read_text(spark, f"{root}/_runs/{runs[-1]}"))[name])
    return (spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col("run").isin(runs))
            .select(*schema.names))


def append_fares(fares: DataFrame, folder: str) -> None:
    """Append fare rows to CSV logs, one sub-folder per site.

    Every append adds new files with a header; earlier files are never touched, and
    the first append creates the folder. Repeated batches stay repeated. NULL is
    written as ``NA``, dates as ISO text and prices with a dot decimal."""
    (fares.select(*FARE_COLUMNS, F.col("scrapping_web").alias("_site"))
     .write.mode("append").partitionBy("_site")
     .option("header", True).option("nullValue", "NA").option("emptyValue", "")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(folder))


def read_fare_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV fare logs written by ``append_fares`` (typed, ``NA`` as NULL)."""
    schema = T.StructType(FARE_SCHEMA.fields + [T.StructField("_site", T.StringType())])
    return (spark.read.schema(schema)
            .option("header", True).option("nullValue", "NA").option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST").option("enforceSchema", False)
            .csv(folder)
            .select(*FARE_COLUMNS))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created in the same run."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def new_run_id() -> str:
    return uuid.uuid4().hex


def list_batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Batch numbers of the ``batch_id=N`` folders under ``root`` (metadata only)."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing any earlier
    attempt of the same batch, so a replayed batch leaves one copy."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """Rows of all (or all earlier) batches written by ``write_batch``."""
    ids = [b for b in list_batch_ids(spark, root) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/batch_id={b}" for b in ids]
    return spark.read.schema(schema).parquet(*paths)


def has_partitions(spark: SparkSession, root: str, part_col: str) -> bool:
    """Whether ``root`` holds at least one ``part_col=value`` folder. A dynamic
    partition overwrite commits through a staging folder and leaves no ``_SUCCESS``
    marker at the root, so the partition folders are the only sign of a table."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return False
    prefix = f"{part_col}="
    return any(s.isDirectory() and s.getPath().getName().startswith(prefix)
               for s in fs.listStatus(p))


def merge_into_partitions(spark: SparkSession, root: str, incoming: DataFrame, part_col: str,
                          reduce_fn) -> None:
    """Merge ``incoming`` rows into a table partitioned by ``part_col``.

    The incoming rows are written first, so their plan runs once. Only partitions that
    they touch are read; ``reduce_fn`` merges both, and the result, staged beside
    ``root``, overwrites exactly those partitions. Untouched partitions are not rewritten."""
    stage = f"{root}_staging/{new_run_id()}"
    incoming.write.mode("errorifexists").parquet(f"{stage}/incoming")
    incoming = spark.read.parquet(f"{stage}/incoming")
    if has_partitions(spark, root, part_col):
        touched = incoming.select(part_col).distinct()
        current = spark.read.parquet(root).join(touched, part_col, "left_semi")
        incoming = current.unionByName(incoming, allowMissingColumns=True)
    reduce_fn(incoming).write.mode("errorifexists").parquet(f"{stage}/merged")
    (spark.read.parquet(f"{stage}/merged").hint("rebalance", part_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(root))
    remove_path(spark, stage)
