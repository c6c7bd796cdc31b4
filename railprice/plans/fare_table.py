"""The combined fare table: rebuild, merge, reconciliation and the all-source report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railprice.operators.fares import conform
from railprice.plans.lead_time import price_stats
from railprice.schema import FARE_COLUMNS, OBSERVATION_KEY, PRICE_TYPE, ROUTE
from railprice.sources import fare_store


def tag_sources(log_fares: DataFrame, page_fares: DataFrame, rendered_fares: DataFrame) -> DataFrame:
    """All fare rows with their ``source`` (``log``, ``page`` or ``rendered``), repeats kept."""
    return (conform(log_fares, [F.lit("log").alias("source")])
            .unionByName(conform(page_fares, [F.lit("page").alias("source")]))
            .unionByName(conform(rendered_fares, [F.lit("rendered").alias("source")])))


def build_fare_table(spark: SparkSession, all_fares: DataFrame, root: str,
                     quarantine: DataFrame | None = None) -> DataFrame:
    """Write the full fare table, partitioned by site, and the ``quarantine`` of log lines
    beside it. Readers switch to both at once. Returns the table as read back."""
    outputs = {"fares": all_fares} | ({} if quarantine is None else {"quarantine": quarantine})
    fare_store.write_run(spark, root, outputs)
    return read_fare_table(spark, root)


def read_fare_table(spark: SparkSession, root: str, name: str = "fares") -> DataFrame:
    """The newest complete fare table under ``root``, or its ``quarantine``."""
    return fare_store.read_runs(spark, root, name, fare_store.complete_runs(spark, root)[-1:])


def lead_time_report(all_fares: DataFrame) -> DataFrame:
    """Price statistics per route and lead time over every fare source."""
    df = (all_fares.where(F.col("price").isNotNull())
          .withColumn("lead_days", F.datediff("departure_date", "scrapping_date").cast("int")))
    return price_stats(df, ROUTE + ["lead_days"])


def observation_prices(fares: DataFrame, name: str) -> DataFrame:
    """Lowest non-NULL price per observation key (no NULL key column), named ``name``."""
    df = fares.withColumn("train_company", F.upper("train_company"))
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in OBSERVATION_KEY])
    return (df.where(cond & F.col("price").isNotNull())
            .groupBy(*OBSERVATION_KEY).agg(F.min("price").cast(PRICE_TYPE).alias(name)))


def log_capture_reconcile(log_fares: DataFrame, page_fares: DataFrame) -> DataFrame:
    """Observations present in both the logs and the captured pages whose lowest
    prices differ."""
    both = observation_prices(log_fares, "log_price").join(
        observation_prices(page_fares, "page_price"), OBSERVATION_KEY)
    return (both.where(F.col("log_price") != F.col("page_price"))
            .withColumn("diff", (F.col("log_price") - F.col("page_price")).cast("decimal(11,2)")))


def _capture_day():
    """Days since 1970 of the capture, -1 if unknown: a partition value that is never NULL."""
    return F.coalesce(F.unix_date("scrapping_date"), F.lit(-1))


def lowest_per_observation(fares: DataFrame) -> DataFrame:
    """One row per observation key (NULL keys equal): the row with the lowest non-NULL
    price, or a row with NULL price when none has one."""
    df = conform(fares.withColumn("train_company", F.upper("train_company")))
    best = F.min_by(F.struct(*FARE_COLUMNS),
                    F.struct(F.col("price").isNull(), F.col("price")))
    return (df.groupBy(*[F.col(c) for c in OBSERVATION_KEY]).agg(best.alias("_row"))
            .select("_row.*"))


def upsert_fare_observations(spark: SparkSession, incoming: DataFrame, root: str) -> None:
    """Merge ``incoming`` fares into the observation table at ``root``.

    The table is partitioned by capture day, which is part of the observation key. A merge
    reads only the days that the incoming rows hold, keeps the lowest-priced row per key,
    stages the result and overwrites exactly those days; a new day's captures leave all
    other days as they are. Merging the same rows again leaves the table unchanged."""
    def lowest(df: DataFrame) -> DataFrame:
        return lowest_per_observation(df).withColumn("capture_day", _capture_day())
    fare_store.merge_into_partitions(spark, root, lowest(incoming), "capture_day", lowest)


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).select(*FARE_COLUMNS)
