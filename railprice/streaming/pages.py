"""Incremental page loads and monitors on Structured Streaming.

Captured pages land as Parquet files in a landing folder. Three streams read them:

- ``start_page_ingest`` extracts fares micro-batch by micro-batch and writes them
  with an idempotent sink: every batch replaces its own ``batch_id`` partition. The pages
  seen are kept in the stream's state, so a page delivered again adds nothing, and a batch
  costs the same however many came before.
- ``start_daily_min_board`` keeps the lowest captured price per route, site and
  capture day as a streaming aggregation.
- ``start_capture_lag_monitor`` counts landed pages, late pages and the longest
  capture-to-landing lag per landing day and site.

State lives in RocksDB on the executors' disks and is saved with the checkpoint, so it may
outgrow their memory. Checkpoints make every stream restartable: after a stop, the next run
resumes from the last committed offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railprice.operators import pages
from railprice.sources import fare_store

PAGE_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Each part of the state is opened and saved in every batch, however few rows it gets.
STATE_PARTS_PER_CORE = 2


def page_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGE_SNAPSHOT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(stream: DataFrame, checkpoint: str, sink, output_mode: str = "append") -> StreamingQuery:
    """Start a stream whose state has a few parts per core, or fewer if the session has fewer shuffle
    partitions. A stream that was begun earlier keeps its number."""
    conf = stream.sparkSession.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    partitions = conf.get("spark.sql.shuffle.partitions")
    cores = stream.sparkSession.sparkContext.defaultParallelism
    conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTS_PER_CORE * cores))
    try:
        return (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)


def _batch_sink(folder: str):
    def sink(df: DataFrame, batch_id: int) -> None:
        fare_store.write_batch(df, folder, batch_id)
    return sink


# ------------------------------------------------------------------------ ingest

def start_page_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      search_log: DataFrame, files_per_batch: int | None = None) -> StreamingQuery:
    """Process every page not yet processed and add its fares to ``table``."""
    manifest = pages.page_manifest(pages.parse_pages(page_stream(spark, landing, files_per_batch)), search_log)
    return _start(pages.load_page_fares(manifest), checkpoint, _batch_sink(f"{table}/fares"))


def read_ingested_fares(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/fares").drop("batch_id")


# ------------------------------------------------------------ streaming boards

def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The latest full board written by a complete-mode stream."""
    last = fare_store.list_batch_ids(spark, board)[-1]
    return spark.read.parquet(f"{board}/batch_id={last}")


def daily_min_prices(stream: DataFrame, search_log: DataFrame) -> DataFrame:
    """Lowest price, priced fares and pages per route, site and capture day.

    A group is one route on one site on one day, so its set of page ids is a
    handful of searches and stays small in state."""
    manifest = pages.page_manifest(pages.parse_pages(stream), search_log)
    fares = pages.load_page_fares(manifest).where(F.col("price").isNotNull())
    return (fares.groupBy("departure_station", "arrival_station", "scrapping_web", "scrapping_date")
            .agg(F.min("price").alias("min_price"), F.count(F.lit(1)).alias("fares"),
                 F.collect_set("snapshot_id").alias("_pages"))
            .select("departure_station", "arrival_station", "scrapping_web", "scrapping_date",
                    "min_price", "fares", F.size("_pages").cast("bigint").alias("pages")))


def start_daily_min_board(spark: SparkSession, landing: str, board: str, checkpoint: str,
                          search_log: DataFrame, files_per_batch: int | None = None) -> StreamingQuery:
    return _start(daily_min_prices(page_stream(spark, landing, files_per_batch), search_log),
                  checkpoint, _batch_sink(board), "complete")


def capture_lag(stream: DataFrame) -> DataFrame:
    """Per landing day and site (second segment of the landing path): pages, pages
    landed on a later day than captured, and the longest lag in whole minutes.

    A page counts once on each day it lands. A group is one site's day, so its set of page
    ids stays small in state."""
    lag = F.expr("(unix_micros(landed_at) - unix_micros(captured_at)) div 60000000")
    late = F.when(F.to_date("landed_at") > F.to_date("captured_at"), F.col("snapshot_id"))
    return (stream.groupBy(F.to_date("landed_at").alias("landing_day"), F.get(F.split("file_path", "/"), 1).alias("site"))
            .agg(F.size(F.collect_set("snapshot_id")).cast("bigint").alias("pages"),
                 F.size(F.collect_set(late)).cast("bigint").alias("late"),
                 F.max(lag).cast("bigint").alias("max_lag_minutes")))


def start_capture_lag_monitor(spark: SparkSession, landing: str, board: str, checkpoint: str,
                              files_per_batch: int | None = None) -> StreamingQuery:
    return _start(capture_lag(page_stream(spark, landing, files_per_batch)), checkpoint,
                  _batch_sink(board), "complete")
