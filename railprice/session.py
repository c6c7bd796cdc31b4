"""Session settings, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows below which a join side may be broadcast. A page manifest or a header table
# under this bound is a few megabytes at most.
BROADCAST_ROW_LIMIT = 200_000
# Tables written by ``materialize`` in the current ``temporary_tables`` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def build_session(master: str = "local[*]", app_name: str = "railprice",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run
    time, and splits skewed partitions of sort-merge joins. Arrow carries the page
    batches to the Python parser.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, taken from ``spark.checkpoint.dir``.

    A cluster names this folder in its settings. Only a local session without the
    setting gets a fresh temporary folder, which is then registered as the
    checkpoint directory so that later calls agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="railprice-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Plain file-system path of a ``file:`` URI (other schemes are returned as is)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it has at most ``limit`` rows.

    Beyond the bound the plain DataFrame is returned, and the join falls back to a
    shuffle join, whose skewed partitions adaptive execution splits.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over the cores, so
    per-row work runs in parallel. With ``keys`` (unique per row) rows are hashed on
    them, which is deterministic on retry without the local sort a round-robin
    repartition needs. Large inputs already have enough splits and pass through
    unchanged (no shuffle)."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside the block when it ends, also after
    an error. What is needed later has to be written in the block with ``keep=True``."""
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the shared folder and
    read it back, cutting its lineage: later uses (size checks, several joins) read
    the written table instead of recomputing its plan. Meant for small derived tables
    that several steps of one job read. They stay in the shared folder, except in a
    ``temporary_tables`` block without ``keep``."""
    path = fresh_dir(df.sparkSession, purpose)
    made = _temporary.get()
    if made is not None and not keep:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
