"""The price analysis over every fare source, in one run: lead times, departure periods and the
reseller's gap to the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railprice.functions.text import clock_hour
from railprice.operators.fares import exact_mean, lead_days, priced, with_carrier_key
from railprice.plans.comparisons import departure_period
from railprice.schema import OBSERVATION_KEY, RESELLER, ROUTE, SITES
from railprice.session import materialize
from railprice.sources import fare_store

SECTIONS = ("lead", "period", "channel")
REPORT_COLUMNS = ["section", *ROUTE, "lead_days", "period", "scrapping_web", "n", "mean_price", "euros_per_minute", "mean_gap"]


def observations(all_fares: DataFrame) -> DataFrame:
    """One row per observation with its lowest price and shortest duration, so that a fare found
    in several sources counts once. Rows without a price or a part of the key are left out."""
    minutes = F.when(F.col("duration_min_clean") > 0, F.col("duration_min_clean"))
    return (with_carrier_key(priced(all_fares)).dropna(subset=OBSERVATION_KEY)
            .groupBy(*OBSERVATION_KEY).agg(F.min("price").alias("price"), F.min(minutes).alias("minutes")))


def report_sections(rows: DataFrame) -> dict[str, DataFrame]:
    """The three sections of the report, from ``observations``."""
    basics = [F.count("*").alias("n"), exact_mean("price").alias("mean_price")]
    timed = F.col("minutes").isNotNull()
    per_minute = F.try_divide(F.sum(F.when(timed, F.col("price"))).cast("double"), F.sum("minutes"))
    journey = [c for c in OBSERVATION_KEY if c != "scrapping_web"]
    prices = rows.groupBy(*journey).agg(
        F.min(F.when(F.col("scrapping_web") == RESELLER, F.col("price"))).alias("_reseller"),
        F.collect_list(F.when(F.col("scrapping_web") != RESELLER, F.struct("scrapping_web", "price"))).alias("_offers"))
    pairs = prices.where("_reseller IS NOT NULL").select(*ROUTE, "_reseller", F.inline("_offers"))
    return {
        "lead": rows.groupBy(*ROUTE, lead_days().alias("lead_days")).agg(*basics),
        "period": (rows.groupBy("scrapping_web", departure_period(clock_hour(F.col("departure_time"))).alias("period"))
                   .agg(*basics, per_minute.alias("euros_per_minute"))),
        "channel": (pairs.where(F.col("scrapping_web").isin(*[s for s in SITES if s != RESELLER]))
                    .groupBy(*ROUTE, "scrapping_web")
                    .agg(*basics, exact_mean(F.col("_reseller") - F.col("price")).alias("mean_gap"))),
    }


def price_analysis_report(spark: SparkSession, all_fares: DataFrame, root: str) -> DataFrame:
    """Write the report's sections under ``root``, one table each, and return them as one.
    All are made from the same observations and become visible together."""
    run = fare_store.write_run(spark, root, report_sections(materialize(observations(all_fares), "observations")))
    sections = [fare_store.read_runs(spark, root, name, [run]).withColumn("section", F.lit(name)) for name in SECTIONS]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections)
    return whole.select(REPORT_COLUMNS)
