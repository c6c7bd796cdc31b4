"""How prices move as departure approaches.

All analyses read priced fare rows (``operators.fares.priced``), count repeated rows,
and compare stations and carriers as exact text. Aggregates are algebraic, or, for
medians, read off a per-group price histogram that a partial aggregation builds
map-side, so a hot route never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.functions.text import clock_hour
from railprice.operators.fares import exact_mean, keyed_journeys, priced, with_group_median
from railprice.schema import PRICE_TYPE, ROUTE
from railprice.sources.fare_logs import LOG_FARES_CTE

LEAD_CHOICES = (1, 7, 14, 30)


def price_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """n, min, exact mean, median (mean of the middle pair) and max of price.

    All five come from one price histogram per group: rows are counted per group and
    price in a partial hash aggregation, so a hot route is reduced map-side to its
    distinct prices before the shuffle. The median is read off the histogram's
    cumulative counts and the mean is the exact decimal sum over the count."""
    hist = (df.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("_w"))
            .withColumn("_p", F.col("price").cast("double")))
    return (with_group_median(hist, keys, "_p", "_w", "_median")
            .groupBy(*keys).agg(
                F.sum("_w").alias("n"),
                F.min("price").cast(PRICE_TYPE).alias("min_price"),
                F.try_divide(F.sum(F.col("price") * F.col("_w")).cast("double"), F.sum("_w"))
                .alias("mean_price"),
                F.first("_median").alias("median_price"),
                F.max("price").cast(PRICE_TYPE).alias("max_price")))


def price_by_lead_time(fares: DataFrame) -> DataFrame:
    """Per route and lead time: count, minimum, mean, median and maximum price."""
    return price_stats(priced(fares), ROUTE + ["lead_days"]).select(
        *ROUTE, "lead_days", "n", "min_price", "mean_price", "median_price", "max_price")


PRICE_BY_LEAD_TIME_SQL = LOG_FARES_CTE + """
SELECT departure_station, arrival_station, lead_days, count(*) AS n,
       min(price) AS min_price, sum(price)::DOUBLE / count(*) AS mean_price,
       median(CAST(price * 100 AS BIGINT)) / 100.0 AS median_price, max(price) AS max_price
FROM priced GROUP BY ALL
"""


def lead_time_curve_by_site(fares: DataFrame) -> DataFrame:
    """Price by lead time per route and site, relative to the same site's lead-30 mean."""
    stats = price_stats(priced(fares), ROUTE + ["scrapping_web", "lead_days"])
    w = Window.partitionBy(*ROUTE, "scrapping_web")
    at30 = F.max(F.when(F.col("lead_days") == 30, F.col("mean_price"))).over(w)
    return stats.select(
        *ROUTE, "scrapping_web", "lead_days", "n", "mean_price", "median_price",
        F.try_divide(F.col("mean_price"), at30).alias("rel_to_lead30"))


LEAD_TIME_CURVE_BY_SITE_SQL = LOG_FARES_CTE + """, g AS (
    SELECT departure_station, arrival_station, scrapping_web, lead_days, count(*) AS n,
           sum(price)::DOUBLE / count(*) AS mean_price,
           median(CAST(price * 100 AS BIGINT)) / 100.0 AS median_price
    FROM priced GROUP BY ALL
)
SELECT g.*, g.mean_price / b.mean_price AS rel_to_lead30
FROM g LEFT JOIN g b ON b.lead_days = 30
    AND b.departure_station IS NOT DISTINCT FROM g.departure_station
    AND b.arrival_station IS NOT DISTINCT FROM g.arrival_station
    AND b.scrapping_web IS NOT DISTINCT FROM g.scrapping_web
"""


def best_booking_lead(fares: DataFrame) -> DataFrame:
    """Per route, the lead time (1, 7, 14 or 30) with the lowest mean price, ties kept."""
    g = (priced(fares).where(F.col("lead_days").isin(*LEAD_CHOICES))
         .groupBy(*ROUTE, "lead_days")
         .agg(exact_mean("price").alias("mean_price"), F.count(F.lit(1)).alias("n")))
    best = F.min("mean_price").over(Window.partitionBy(*ROUTE))
    return (g.withColumn("_best", best).where(F.col("mean_price") == F.col("_best"))
            .select(*ROUTE, "lead_days", "mean_price", "n"))


BEST_BOOKING_LEAD_SQL = LOG_FARES_CTE + """, g AS (
    SELECT departure_station, arrival_station, lead_days,
           sum(price)::DOUBLE / count(*) AS mean_price, count(*) AS n
    FROM priced WHERE lead_days IN (1, 7, 14, 30) GROUP BY ALL
)
SELECT * FROM g QUALIFY mean_price = min(mean_price) OVER (PARTITION BY departure_station, arrival_station)
"""


def departure_hour_lead_matrix(fares: DataFrame) -> DataFrame:
    """Mean price for every departure hour and lead time seen on each route."""
    return (priced(fares).where(F.col("departure_time").isNotNull())
            .withColumn("hour", clock_hour(F.col("departure_time")))
            .groupBy(*ROUTE, "hour", "lead_days")
            .agg(F.count(F.lit(1)).alias("n"), exact_mean("price").alias("mean_price")))


DEPARTURE_HOUR_LEAD_MATRIX_SQL = LOG_FARES_CTE + """
SELECT departure_station, arrival_station, CAST(substr(departure_time, 1, 2) AS INTEGER) AS hour,
       lead_days, count(*) AS n, sum(price)::DOUBLE / count(*) AS mean_price
FROM priced WHERE departure_time IS NOT NULL GROUP BY ALL
"""


def journey_lead_premium(fares: DataFrame) -> DataFrame:
    """For journeys seen both 1 and 30 days ahead on a site: the premium of the late
    price (lowest at lead 1) over the early one (lowest at lead 30)."""
    per_journey = (keyed_journeys(priced(fares))
                   .where(F.col("lead_days").isin(1, 30))
                   .groupBy("departure_station", "arrival_station", "departure_date",
                            "departure_time", "train_company", "scrapping_web")
                   .agg(F.min(F.when(F.col("lead_days") == 1, F.col("price"))).alias("p1"),
                        F.min(F.when(F.col("lead_days") == 30, F.col("price"))).alias("p30"))
                   .where(F.col("p1").isNotNull() & F.col("p30").isNotNull()))
    return per_journey.groupBy(*ROUTE, "scrapping_web").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.avg((F.col("p1") - F.col("p30")).cast("double")).alias("mean_premium"),
        F.avg(F.try_divide(F.col("p1").cast("double"), F.col("p30").cast("double"))).alias("mean_ratio"),
        F.count_if(F.col("p1") > F.col("p30")).alias("dearer"),
    )


JOURNEY_LEAD_PREMIUM_SQL = LOG_FARES_CTE + """, j AS (
    SELECT departure_station, arrival_station, departure_date, departure_time,
           upper(train_company) AS train_company, scrapping_web,
           min(price) FILTER (WHERE lead_days = 1) AS p1,
           min(price) FILTER (WHERE lead_days = 30) AS p30
    FROM priced
    WHERE departure_station IS NOT NULL AND arrival_station IS NOT NULL
      AND departure_time IS NOT NULL AND train_company IS NOT NULL
    GROUP BY ALL
)
SELECT departure_station, arrival_station, scrapping_web, count(*) AS journeys,
       avg((p1 - p30)::DOUBLE) AS mean_premium, avg(p1::DOUBLE / p30::DOUBLE) AS mean_ratio,
       count(*) FILTER (WHERE p1 > p30) AS dearer
FROM j WHERE p1 IS NOT NULL AND p30 IS NOT NULL GROUP BY ALL
"""
