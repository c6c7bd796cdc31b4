"""Reporting roll-ups, rolling indices, sketches and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.operators.fares import exact_mean, priced
from railprice.schema import FARE_COLUMNS, PRICE_TYPE, ROUTE
from railprice.sources.fare_logs import LOG_FARES_CTE


def monthly_route_site_rollup(fares: DataFrame) -> DataFrame:
    """Monthly price summary per route and site, rolled up to route and to all
    routes, in one grouping-sets aggregation (one shuffle)."""
    df = priced(fares).withColumn("month", F.trunc("scrapping_date", "month"))
    g = df.groupingSets(
        [["month", "departure_station", "arrival_station", "scrapping_web"],
         ["month", "departure_station", "arrival_station"],
         ["month"]],
        "month", "departure_station", "arrival_station", "scrapping_web",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        exact_mean("price").alias("mean_price"),
        F.min("price").cast(PRICE_TYPE).alias("min_price"),
        F.max("price").cast(PRICE_TYPE).alias("max_price"),
    )
    level = (F.when(F.col("_gid") == 0, "route_site").when(F.col("_gid") == 1, "route")
             .otherwise("all"))
    return g.select(level.alias("level"), "month", *ROUTE, "scrapping_web", "n", "mean_price",
                    "min_price", "max_price")


MONTHLY_ROUTE_SITE_ROLLUP_SQL = LOG_FARES_CTE + """
SELECT CASE grouping(departure_station, arrival_station, scrapping_web) WHEN 0 THEN 'route_site'
            WHEN 1 THEN 'route' ELSE 'all' END AS level,
       date_trunc('month', scrapping_date)::DATE AS month, departure_station, arrival_station, scrapping_web,
       count(*) AS n, sum(price)::DOUBLE / count(*) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM priced
GROUP BY GROUPING SETS ((date_trunc('month', scrapping_date)::DATE, departure_station, arrival_station, scrapping_web),
                        (date_trunc('month', scrapping_date)::DATE, departure_station, arrival_station),
                        (date_trunc('month', scrapping_date)::DATE))
"""


def site_carrier_lead_cube(fares: DataFrame) -> DataFrame:
    """Mean price over every combination of site, carrier and lead time, with all
    subtotals; flags tell rolled-up NULLs from real ones."""
    df = priced(fares).withColumn("train_company", F.upper("train_company"))
    return df.cube("scrapping_web", "train_company", "lead_days").agg(
        F.grouping("scrapping_web").cast("boolean").alias("all_site"),
        F.grouping("train_company").cast("boolean").alias("all_carrier"),
        F.grouping("lead_days").cast("boolean").alias("all_lead"),
        F.count(F.lit(1)).alias("n"),
        exact_mean("price").alias("mean_price"),
    )


SITE_CARRIER_LEAD_CUBE_SQL = LOG_FARES_CTE + """
SELECT scrapping_web, upper(train_company) AS train_company, lead_days,
       grouping(scrapping_web) = 1 AS all_site, grouping(upper(train_company)) = 1 AS all_carrier,
       grouping(lead_days) = 1 AS all_lead, count(*) AS n, sum(price)::DOUBLE / count(*) AS mean_price
FROM priced GROUP BY CUBE (scrapping_web, upper(train_company), lead_days)
"""


def rolling_route_price_index(fares: DataFrame, days: int = 7) -> DataFrame:
    """Rolling mean of each route's daily mean price over the last ``days`` calendar
    days of captures (days without captures are skipped, each day weighs once)."""
    daily = (priced(fares).groupBy(*ROUTE, "scrapping_date")
             .agg(F.count(F.lit(1)).alias("n"), exact_mean("price").alias("day_mean"))
             .withColumn("_day", F.unix_date("scrapping_date")))
    w = Window.partitionBy(*ROUTE).orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(*ROUTE, "scrapping_date", "n", "day_mean",
                        F.avg("day_mean").over(w).alias("rolling_7"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


ROLLING_ROUTE_PRICE_INDEX_SQL = LOG_FARES_CTE + """, d AS (
    SELECT departure_station, arrival_station, scrapping_date, count(*) AS n, sum(price)::DOUBLE / count(*) AS day_mean
    FROM priced GROUP BY ALL
)
SELECT *, avg(day_mean) OVER w AS rolling_7, CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM d WINDOW w AS (PARTITION BY departure_station, arrival_station ORDER BY scrapping_date
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def price_quantiles_approx(fares: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles per route and site from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so memory does not grow with a hot group; with the default accuracy
    the rank error is at most n / 10,000, and small groups are exact.
    """
    g = priced(fares).groupBy(*ROUTE, "scrapping_web").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", list(QUANTILES), accuracy).alias("_q"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return g.select(*ROUTE, "scrapping_web", "n",
                    *[F.col("_q")[i].cast(PRICE_TYPE).alias(n) for i, n in enumerate(names)])


def distinct_journeys_approx(fares: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct journeys per route and capture month.

    Uses Spark's mergeable HyperLogLog sketch (``hll_sketch_agg``). Its sketch keeps
    exact hash coupons while a group is small, so small groups are counted without
    register collisions; large groups switch to 2**lg_config_k registers, a relative
    standard error of about 0.8% at the default. The aggregation is partial, so each
    task ships one small sketch per group however hot the route is."""
    df = (fares.where(F.col("departure_time").isNotNull())
          .withColumn("month", F.trunc("scrapping_date", "month")))
    key = F.concat_ws("|", F.coalesce(F.col("departure_date").cast("string"), F.lit("")),
                      F.col("departure_time"),
                      F.coalesce(F.upper("train_company"), F.lit("\u0000")))
    return (df.groupBy(*ROUTE, "month")
            .agg(F.hll_sketch_agg(key, lg_config_k).alias("_sketch"))
            .select(*ROUTE, "month", F.hll_sketch_estimate("_sketch").cast("bigint").alias("journeys")))


DISTINCT_JOURNEYS_EXACT_SQL = LOG_FARES_CTE + """
SELECT departure_station, arrival_station, date_trunc('month', scrapping_date)::DATE AS month,
       count(DISTINCT (departure_date, departure_time, coalesce(upper(train_company), chr(0)))) AS journeys
FROM log_fares WHERE departure_time IS NOT NULL GROUP BY ALL
"""


def fare_sample_by_route(fares: DataFrame, size: int = 200, seed: int | None = None) -> DataFrame:
    """A uniform random sample without replacement of ``size`` fare rows per route
    (all rows of smaller routes).

    Rows get a random key and the ``size`` smallest keys per route are kept. Spark
    plans the ``row_number() <= size`` filter with a partial group limit before the
    shuffle, so a hot route ships at most ``size`` rows per input partition.
    """
    key = F.rand(seed) if seed is not None else F.rand()
    w = Window.partitionBy(*ROUTE).orderBy("_key", "log_file", "line_no")
    return (fares.withColumn("_key", key)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= size)
            .select(*FARE_COLUMNS, "log_file", "line_no"))
