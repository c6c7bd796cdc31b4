"""Comparisons of carriers, sites, departure times and routes.

Group keys compare stations and carriers as exact text, and NULL keys form their own
groups. Ratios ignore rows without a positive duration, and every division that
could meet a zero uses ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.functions.text import clock_hour
from railprice.operators.fares import exact_mean, keyed_journeys, priced, with_group_median
from railprice.operators.joins import join_group_stats
from railprice.schema import PRICE_TYPE, ROUTE
from railprice.session import materialize
from railprice.sources.fare_logs import LOG_FARES_CTE

SEARCH = ROUTE + ["scrapping_web", "departure_date", "scrapping_date"]


def price_by_operator(fares: DataFrame) -> DataFrame:
    """Per route, site and carrier: count, min, mean, max and sample standard deviation."""
    return priced(fares).groupBy(*ROUTE, "scrapping_web", "train_company").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").cast(PRICE_TYPE).alias("min_price"),
        exact_mean("price").alias("mean_price"),
        F.max("price").cast(PRICE_TYPE).alias("max_price"),
        F.stddev_samp(F.col("price").cast("double")).alias("sd_price"),
    )


PRICE_BY_OPERATOR_SQL = LOG_FARES_CTE + """
SELECT departure_station, arrival_station, scrapping_web, train_company, count(*) AS n,
       min(price) AS min_price, sum(price)::DOUBLE / count(*) AS mean_price,
       max(price) AS max_price, stddev_samp(price::DOUBLE) AS sd_price
FROM priced GROUP BY ALL
"""


def departure_period(hour):
    return (F.when(hour < 6, "night").when(hour < 12, "morning")
            .when(hour < 18, "afternoon").otherwise("evening"))


def period_site_summary(fares: DataFrame) -> DataFrame:
    """Per departure period of the day and site: count, mean price, mean duration and
    euros per minute of travel."""
    df = (priced(fares).where(F.col("departure_time").isNotNull())
          .withColumn("period", departure_period(clock_hour(F.col("departure_time")))))
    timed = F.col("duration_min_clean") > 0
    return df.groupBy("period", "scrapping_web").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean("price").alias("mean_price"),
        F.avg(F.when(timed, F.col("duration_min_clean"))).alias("mean_duration"),
        F.try_divide(F.sum(F.when(timed, F.col("price"))).cast("double"),
                     F.sum(F.when(timed, F.col("duration_min_clean"))).cast("double"))
        .alias("euros_per_minute"),
    )


PERIOD_SITE_SUMMARY_SQL = LOG_FARES_CTE + """, p AS (
    SELECT *, CASE WHEN CAST(substr(departure_time, 1, 2) AS INTEGER) < 6 THEN 'night'
                   WHEN CAST(substr(departure_time, 1, 2) AS INTEGER) < 12 THEN 'morning'
                   WHEN CAST(substr(departure_time, 1, 2) AS INTEGER) < 18 THEN 'afternoon'
                   ELSE 'evening' END AS period
    FROM priced WHERE departure_time IS NOT NULL
)
SELECT period, scrapping_web, count(*) AS n, sum(price)::DOUBLE / count(*) AS mean_price,
       avg(duration_min_clean) FILTER (WHERE duration_min_clean > 0) AS mean_duration,
       sum(price) FILTER (WHERE duration_min_clean > 0)::DOUBLE
         / sum(duration_min_clean) FILTER (WHERE duration_min_clean > 0)::DOUBLE AS euros_per_minute
FROM p GROUP BY ALL
"""


def weekday_price_profile(fares: DataFrame) -> DataFrame:
    """Mean price per ISO weekday of travel (1 = Monday), per route and site, and its
    ratio to the route and site's overall mean."""
    g = (priced(fares).withColumn("weekday", (F.weekday("departure_date") + 1).cast("int"))
         .groupBy(*ROUTE, "scrapping_web", "weekday")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("_sum")))
    w = Window.partitionBy(*ROUTE, "scrapping_web")
    overall = F.sum("_sum").over(w).cast("double") / F.sum("n").over(w)
    mean = F.col("_sum").cast("double") / F.col("n")
    return g.select(*ROUTE, "scrapping_web", "weekday", "n", mean.alias("mean_price"),
                    F.try_divide(mean, overall).alias("rel_to_route"))


WEEKDAY_PRICE_PROFILE_SQL = LOG_FARES_CTE + """, g AS (
    SELECT departure_station, arrival_station, scrapping_web, CAST(isodow(departure_date) AS INTEGER) AS weekday,
           count(*) AS n, sum(price) AS s
    FROM priced GROUP BY ALL
)
SELECT departure_station, arrival_station, scrapping_web, weekday, n, s::DOUBLE / n AS mean_price,
       (s::DOUBLE / n) / (sum(s) OVER w::DOUBLE / sum(n) OVER w) AS rel_to_route
FROM g WINDOW w AS (PARTITION BY departure_station, arrival_station, scrapping_web)
"""


def price_histogram(fares: DataFrame, width: int = 5) -> DataFrame:
    """Prices in ``width``-euro bins per route and site, with each bin's share."""
    g = (priced(fares)
         .withColumn("bin_low", (F.floor(F.col("price") / width) * width).cast("int"))
         .groupBy(*ROUTE, "scrapping_web", "bin_low").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy(*ROUTE, "scrapping_web"))
    return g.withColumn("share", F.col("n") / total)


PRICE_HISTOGRAM_SQL = LOG_FARES_CTE + """, g AS (
    SELECT departure_station, arrival_station, scrapping_web,
           CAST(5 * floor(price / 5) AS INTEGER) AS bin_low, count(*) AS n
    FROM priced GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY departure_station, arrival_station, scrapping_web) AS share FROM g
"""


def route_value_ranking(fares: DataFrame) -> DataFrame:
    """Routes ranked by euros per minute of travel, cheapest first."""
    g = (priced(fares).where(F.col("duration_min_clean") > 0)
         .groupBy(*ROUTE)
         .agg(F.count(F.lit(1)).alias("n"),
              F.sum("price").cast("decimal(20,2)").alias("sum_price"),
              F.sum("duration_min_clean").cast("bigint").alias("sum_minutes"),
              exact_mean("price").alias("mean_price"),
              F.avg("duration_min_clean").alias("mean_duration")))
    g = g.withColumn("euros_per_minute",
                     F.try_divide(F.col("sum_price").cast("double"), F.col("sum_minutes").cast("double")))
    # One row per route: the global ordering runs on the small aggregated table.
    rank = F.rank().over(Window.orderBy("euros_per_minute")).cast("int")
    return g.select(*ROUTE, "n", "sum_price", "sum_minutes", "euros_per_minute",
                    "mean_price", "mean_duration", rank.alias("value_rank"))


ROUTE_VALUE_RANKING_SQL = LOG_FARES_CTE + """, g AS (
    SELECT departure_station, arrival_station, count(*) AS n, sum(price) AS sum_price,
           CAST(sum(duration_min_clean) AS BIGINT) AS sum_minutes,
           sum(price)::DOUBLE / sum(duration_min_clean)::DOUBLE AS euros_per_minute,
           sum(price)::DOUBLE / count(*) AS mean_price, avg(duration_min_clean) AS mean_duration
    FROM priced WHERE duration_min_clean > 0 GROUP BY ALL
)
SELECT *, CAST(rank() OVER (ORDER BY euros_per_minute) AS INTEGER) AS value_rank FROM g
"""


def cheapest_departure_hours(fares: DataFrame) -> DataFrame:
    """Per route, the departure hour(s) with the lowest mean price, ties kept."""
    g = (priced(fares).where(F.col("departure_time").isNotNull())
         .withColumn("hour", clock_hour(F.col("departure_time")))
         .groupBy(*ROUTE, "hour")
         .agg(F.count(F.lit(1)).alias("n"), exact_mean("price").alias("mean_price")))
    best = F.min("mean_price").over(Window.partitionBy(*ROUTE))
    return (g.withColumn("_best", best).where(F.col("mean_price") == F.col("_best"))
            .select(*ROUTE, "hour", "n", "mean_price"))


CHEAPEST_DEPARTURE_HOURS_SQL = LOG_FARES_CTE + """, g AS (
    SELECT departure_station, arrival_station, CAST(substr(departure_time, 1, 2) AS INTEGER) AS hour,
           count(*) AS n, sum(price)::DOUBLE / count(*) AS mean_price
    FROM priced WHERE departure_time IS NOT NULL GROUP BY ALL
)
SELECT * FROM g QUALIFY mean_price = min(mean_price) OVER (PARTITION BY departure_station, arrival_station)
"""


def carrier_share_by_route(fares: DataFrame) -> DataFrame:
    """Each carrier's share of the distinct journeys a site lists on a route.

    Journeys are deduplicated first, so the count is a plain partial aggregate and a
    hot route is combined map-side."""
    journeys = (keyed_journeys(fares)
                .select(*ROUTE, "scrapping_web", "train_company", "departure_date", "departure_time")
                .distinct()
                .groupBy(*ROUTE, "scrapping_web", "train_company")
                .agg(F.count(F.lit(1)).alias("journeys")))
    total = F.sum("journeys").over(Window.partitionBy(*ROUTE, "scrapping_web"))
    return journeys.withColumn("share", F.col("journeys") / total)


CARRIER_SHARE_BY_ROUTE_SQL = LOG_FARES_CTE + """, j AS (
    SELECT DISTINCT departure_station, arrival_station, scrapping_web, upper(train_company) AS train_company,
           departure_date, departure_time
    FROM log_fares
    WHERE departure_station IS NOT NULL AND arrival_station IS NOT NULL AND departure_date IS NOT NULL
      AND departure_time IS NOT NULL AND train_company IS NOT NULL
), g AS (
    SELECT departure_station, arrival_station, scrapping_web, train_company, count(*) AS journeys
    FROM j GROUP BY ALL
)
SELECT *, journeys / sum(journeys) OVER (PARTITION BY departure_station, arrival_station, scrapping_web) AS share FROM g
"""


def cheapest_offer_per_trip(fares: DataFrame) -> DataFrame:
    """Per route, travel day and capture day, the cheapest journeys on any site."""
    trip = ROUTE + ["departure_date", "scrapping_date"]
    df = priced(fares).where(F.col("departure_time").isNotNull())
    low = F.min("price").over(Window.partitionBy(*trip))
    return (df.withColumn("_low", low).where(F.col("price") == F.col("_low"))
            .select(*trip, "departure_time", "train_company", "scrapping_web", "price")
            .distinct())


CHEAPEST_OFFER_PER_TRIP_SQL = LOG_FARES_CTE + """
SELECT DISTINCT departure_station, arrival_station, departure_date, scrapping_date, departure_time,
       train_company, scrapping_web, price
FROM priced WHERE departure_time IS NOT NULL
QUALIFY price = min(price) OVER (PARTITION BY departure_station, arrival_station, departure_date, scrapping_date)
"""


def cheapest_carrier_frequency(fares: DataFrame) -> DataFrame:
    """How often each carrier holds the lowest price of a search, per route."""
    per_carrier = (priced(fares).withColumn("carrier", F.upper("train_company"))
                   .groupBy(*SEARCH, "carrier").agg(F.min("price").alias("carrier_min")))
    search_min = F.min("carrier_min").over(Window.partitionBy(*SEARCH))
    return (per_carrier.withColumn("won", F.col("carrier_min") == search_min)
            .where(F.col("carrier").isNotNull())
            .groupBy(*ROUTE, F.col("carrier").alias("train_company"))
            .agg(F.count_if("won").alias("wins"), F.count(F.lit(1)).alias("searches"))
            .withColumn("win_rate", F.col("wins") / F.col("searches")))


CHEAPEST_CARRIER_FREQUENCY_SQL = LOG_FARES_CTE + """, c AS (
    SELECT departure_station, arrival_station, scrapping_web, departure_date, scrapping_date,
           upper(train_company) AS carrier, min(price) AS carrier_min
    FROM priced GROUP BY ALL
), w AS (
    SELECT *, carrier_min = min(carrier_min) OVER (PARTITION BY departure_station, arrival_station,
                  scrapping_web, departure_date, scrapping_date) AS won
    FROM c
)
SELECT departure_station, arrival_station, carrier AS train_company,
       count(*) FILTER (WHERE won) AS wins, count(*) AS searches,
       (count(*) FILTER (WHERE won))::DOUBLE / count(*) AS win_rate
FROM w WHERE carrier IS NOT NULL GROUP BY ALL
"""


def price_rank_within_search(fares: DataFrame) -> DataFrame:
    """Each fare's rank within its search result (cheapest first) and its premium
    over the cheapest fare of the search."""
    w = Window.partitionBy(*SEARCH)
    return priced(fares).select(
        "log_file", "line_no", "price",
        F.rank().over(w.orderBy("price")).cast("int").alias("price_rank"),
        F.count(F.lit(1)).over(w).alias("n_in_search"),
        (F.col("price") - F.min("price").over(w)).cast("decimal(11,2)").alias("premium"),
    )


PRICE_RANK_WITHIN_SEARCH_SQL = LOG_FARES_CTE + """
SELECT log_file, line_no, price,
       CAST(rank() OVER (PARTITION BY departure_station, arrival_station, scrapping_web, departure_date, scrapping_date ORDER BY price) AS INTEGER) AS price_rank,
       count(*) OVER (PARTITION BY departure_station, arrival_station, scrapping_web, departure_date, scrapping_date) AS n_in_search,
       price - min(price) OVER (PARTITION BY departure_station, arrival_station, scrapping_web, departure_date, scrapping_date) AS premium
FROM priced
"""


def price_outliers(fares: DataFrame, min_rows: int = 5, threshold: float = 5.0) -> DataFrame:
    """Fares far from their route, site and lead-time median, by the median absolute
    deviation: rows with |price - median| > threshold x MAD (MAD > 0), in groups of at
    least ``min_rows`` priced fares.

    Both medians are exact and come from a histogram: one pass counts rows per group
    and price (a partial aggregation) and writes that small table once to the shared
    folder; the median is read off its cumulative counts, and the MAD is the median
    of the deviations of its distinct prices weighted by their counts. The per-group
    statistics are written once as well, and a second pass over the fares joins
    them, broadcast behind a count of the groups.
    """
    keys = ROUTE + ["scrapping_web", "lead_days"]
    rows = priced(fares).select(*keys, "log_file", "line_no",
                                F.col("price").cast("double").alias("_p"), "price")
    hist = materialize(rows.groupBy(*keys, "_p").agg(F.count(F.lit(1)).alias("_w")), "price_histogram")
    centred = (with_group_median(hist, keys, "_p", "_w", "group_median")
               .where(F.col("_n") >= min_rows)
               .withColumn("_dev", F.abs(F.col("_p") - F.col("group_median"))))
    dev_hist = centred.groupBy(*keys, "_dev").agg(F.sum("_w").alias("_w"),
                                                  F.first("group_median").alias("group_median"))
    spread_ = with_group_median(dev_hist, keys, "_dev", "_w", "mad")
    stats = materialize(spread_.groupBy(*keys)
                        .agg(F.first("group_median").alias("group_median"), F.first("mad").alias("mad"))
                        .where(F.col("mad") > 0), "price_outlier_stats")
    out = (join_group_stats(rows, stats, keys)
           .withColumn("_dev", F.abs(F.col("_p") - F.col("group_median"))))
    # Medians of cents are multiples of half a cent, and medians of those of a quarter, so
    # whole quarter cents compare exactly.
    return (out.where(F.round(F.col("_dev") * 400) > threshold * F.round(F.col("mad") * 400))
            .select("log_file", "line_no", "price", "group_median", "mad",
                    ((F.col("_p") - F.col("group_median")) / F.col("mad")).alias("score")))


PRICE_OUTLIERS_SQL = LOG_FARES_CTE + """, m AS (
    SELECT departure_station, arrival_station, scrapping_web, lead_days,
           median(CAST(price * 100 AS BIGINT)) / 100.0 AS group_median
    FROM priced GROUP BY ALL HAVING count(*) >= 5
), d AS (
    SELECT p.log_file, p.line_no, p.price, m.group_median, p.departure_station, p.arrival_station,
           p.scrapping_web, p.lead_days, abs(p.price::DOUBLE - m.group_median) AS dev
    FROM priced p JOIN m ON p.departure_station IS NOT DISTINCT FROM m.departure_station
        AND p.arrival_station IS NOT DISTINCT FROM m.arrival_station
        AND p.scrapping_web = m.scrapping_web AND p.lead_days = m.lead_days
), a AS (
    SELECT departure_station, arrival_station, scrapping_web, lead_days,
           median(CAST(round(dev * 1000) AS BIGINT)) / 1000.0 AS mad
    FROM d GROUP BY ALL
)
SELECT d.log_file, d.line_no, d.price, d.group_median, a.mad, (d.price::DOUBLE - d.group_median) / a.mad AS score
FROM d JOIN a ON d.departure_station IS NOT DISTINCT FROM a.departure_station
    AND d.arrival_station IS NOT DISTINCT FROM a.arrival_station
    AND d.scrapping_web = a.scrapping_web AND d.lead_days = a.lead_days
WHERE a.mad > 0 AND d.dev > 5 * a.mad
"""


def price_by_capture_hour(page_fares: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per route, site and hour of day at which the result page was captured: pages,
    fares, and the minimum, mean and maximum price.

    This is the purchase-time view: a page's capture time is when a buyer would have
    seen those prices. ``page_fares`` are fare rows keyed by ``snapshot_id``;
    ``snapshots`` give each page's ``captured_at`` (copies of a page share it).
    Priced fares are first reduced to one row per page and route with decomposable
    sums, so the join to capture times moves one small row per page instead of one
    per fare, and both join sides are partitioned by ``snapshot_id``.
    """
    per_page = priced(page_fares).groupBy("snapshot_id", *ROUTE, "scrapping_web").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("price").alias("_sum"),
        F.min("price").alias("_min"),
        F.max("price").alias("_max"),
    )
    captured = (snapshots.select("snapshot_id", "captured_at")
                .groupBy("snapshot_id").agg(F.min("captured_at").alias("captured_at")))
    return (per_page.join(captured, "snapshot_id")
            .groupBy(*ROUTE, "scrapping_web", F.hour("captured_at").alias("capture_hour"))
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum("_n").alias("fares"),
                 F.min("_min").cast(PRICE_TYPE).alias("min_price"),
                 F.try_divide(F.sum("_sum").cast("double"), F.sum("_n")).alias("mean_price"),
                 F.max("_max").cast(PRICE_TYPE).alias("max_price")))
