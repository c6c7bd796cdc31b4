"""Reseller versus operator sites.

The reseller (Trainline) sells the operators' trains; its price for a journey is
compared with the operator sites' (Ouigo, Renfe) on the same capture day. Each site
is reduced to its lowest price per journey key and capture day, so logs appended
twice never multiply pairs; the journey key has no hot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.functions.text import official_site
from railprice.operators.fares import keyed_journeys, priced
from railprice.schema import JOURNEY_KEY, PRICE_TYPE, RESELLER, ROUTE
from railprice.sources.fare_logs import LOG_FARES_CTE

OPERATOR_SITES = ("Ouigo", "Renfe")
PAIR_KEY = JOURNEY_KEY + ["scrapping_date"]


def match_channel_offers(fares: DataFrame) -> DataFrame:
    """Pairs of the reseller's and an operator site's lowest price for one journey on
    one capture day, with the gap and the gap in percent of the operator's price.

    One aggregation per journey and capture day computes the lowest price of each
    site side by side; the operator sites are then unpivoted into rows. Pairing thus
    needs one shuffle and no join."""
    web = F.col("scrapping_web")
    lows = (keyed_journeys(priced(fares))
            .where(web.isin(RESELLER, *OPERATOR_SITES))
            .groupBy(*PAIR_KEY)
            .agg(F.min(F.when(web == RESELLER, F.col("price"))).alias("reseller_price"),
                 *[F.min(F.when(web == s, F.col("price"))).alias(f"_{s}") for s in OPERATOR_SITES]))
    offers = F.array(*[F.struct(F.lit(s).alias("official_site"), F.col(f"_{s}").alias("official_price"))
                       for s in OPERATOR_SITES])
    pairs = (lows.where(F.col("reseller_price").isNotNull())
             .select(*PAIR_KEY, "reseller_price", F.explode(offers).alias("_o"))
             .select(*PAIR_KEY, "reseller_price", "_o.official_site", "_o.official_price")
             .where(F.col("official_price").isNotNull()))
    gap = (F.col("reseller_price") - F.col("official_price")).cast("decimal(11,2)")
    return pairs.select(
        *PAIR_KEY, "official_site",
        F.col("reseller_price").cast(PRICE_TYPE).alias("reseller_price"),
        F.col("official_price").cast(PRICE_TYPE).alias("official_price"),
        gap.alias("gap"),
        F.when(F.col("official_price") != 0,
               gap.cast("double") * 100 / F.col("official_price").cast("double")).alias("gap_pct"),
    )


_PAIRS_SQL = LOG_FARES_CTE + """, lows AS (
    SELECT departure_station, arrival_station, departure_date, departure_time,
           upper(train_company) AS train_company, scrapping_date, scrapping_web, min(price) AS low
    FROM priced
    WHERE departure_station IS NOT NULL AND arrival_station IS NOT NULL
      AND departure_time IS NOT NULL AND train_company IS NOT NULL
      AND scrapping_web IN ('Trainline', 'Ouigo', 'Renfe')
    GROUP BY ALL
), pairs AS (
    SELECT r.departure_station, r.arrival_station, r.departure_date, r.departure_time, r.train_company,
           r.scrapping_date, o.scrapping_web AS official_site, r.low AS reseller_price,
           o.low AS official_price, r.low - o.low AS gap,
           CASE WHEN o.low <> 0 THEN 100 * (r.low - o.low)::DOUBLE / o.low::DOUBLE END AS gap_pct
    FROM lows r JOIN lows o
      ON r.scrapping_web = 'Trainline' AND o.scrapping_web IN ('Ouigo', 'Renfe')
     AND r.departure_station = o.departure_station AND r.arrival_station = o.arrival_station
     AND r.departure_date = o.departure_date AND r.departure_time = o.departure_time
     AND r.train_company = o.train_company AND r.scrapping_date = o.scrapping_date
)
"""

MATCH_CHANNEL_OFFERS_SQL = _PAIRS_SQL + "SELECT * FROM pairs"


def channel_price_gap(pairs: DataFrame) -> DataFrame:
    """Per route and operator site: pairs, mean gap, mean percentage gap, and how
    often the reseller is dearer, equal or cheaper."""
    return pairs.groupBy(*ROUTE, "official_site").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("gap").cast("double")).alias("mean_gap"),
        F.avg("gap_pct").alias("mean_gap_pct"),
        F.count_if(F.col("gap") > 0).alias("dearer"),
        F.count_if(F.col("gap") == 0).alias("equal"),
        F.count_if(F.col("gap") < 0).alias("cheaper"),
    )


CHANNEL_PRICE_GAP_SQL = _PAIRS_SQL + """
SELECT departure_station, arrival_station, official_site, count(*) AS pairs, avg(gap::DOUBLE) AS mean_gap,
       avg(gap_pct) AS mean_gap_pct, count(*) FILTER (WHERE gap > 0) AS dearer,
       count(*) FILTER (WHERE gap = 0) AS equal, count(*) FILTER (WHERE gap < 0) AS cheaper
FROM pairs GROUP BY ALL
"""


def reseller_markup_trend(pairs: DataFrame) -> DataFrame:
    """Month by month and per operator site, how far the reseller's prices sit from
    the operator's."""
    return (pairs.withColumn("month", F.trunc("scrapping_date", "month"))
            .groupBy("month", "official_site").agg(
                F.count(F.lit(1)).alias("pairs"),
                F.avg(F.col("gap").cast("double")).alias("mean_gap"),
                F.avg("gap_pct").alias("mean_gap_pct"),
                (F.count_if(F.col("gap") > 0) / F.count(F.lit(1))).alias("dearer_share")))


RESELLER_MARKUP_TREND_SQL = _PAIRS_SQL + """
SELECT date_trunc('month', scrapping_date)::DATE AS month, official_site, count(*) AS pairs,
       avg(gap::DOUBLE) AS mean_gap, avg(gap_pct) AS mean_gap_pct,
       (count(*) FILTER (WHERE gap > 0))::DOUBLE / count(*) AS dearer_share
FROM pairs GROUP BY ALL
"""


def channel_only_journeys(fares: DataFrame) -> DataFrame:
    """Journeys listed on only one channel on a capture day, where both the reseller
    and the journey's operator site were captured for that route and day.

    One pass: the fares are reduced to distinct (route, capture day, site, journey)
    rows; a window per route and capture day collects the sites captured that day
    (at most three values); the journey aggregation then reuses that window's
    partitioning, so no second scan or join of capture days is needed."""
    distinct = (fares.where(F.col("departure_station").isNotNull() & F.col("arrival_station").isNotNull())
                .select(*ROUTE, "scrapping_date", "scrapping_web", "departure_date", "departure_time",
                        F.upper("train_company").alias("train_company"))
                .distinct())
    day = Window.partitionBy(*ROUTE, "scrapping_date")
    with_sites = distinct.withColumn("_sites", F.collect_set("scrapping_web").over(day))
    journeys = (with_sites
                .where(F.col("departure_date").isNotNull() & F.col("departure_time").isNotNull()
                       & F.col("train_company").isNotNull())
                .withColumn("official_site", official_site(F.col("train_company")))
                .where(F.col("official_site").isNotNull()
                       & ((F.col("scrapping_web") == RESELLER)
                          | (F.col("scrapping_web") == F.col("official_site"))))
                .groupBy(*PAIR_KEY, "official_site")
                .agg(F.max(F.col("scrapping_web") == RESELLER).alias("on_reseller"),
                     F.max(F.col("scrapping_web") == F.col("official_site")).alias("on_official"),
                     F.first("_sites").alias("_sites")))
    both = (F.array_contains("_sites", F.lit(RESELLER))
            & F.array_contains("_sites", F.col("official_site")))
    side = (F.when(F.col("on_reseller") & ~F.col("on_official"), F.lit("reseller_only"))
            .when(F.col("on_official") & ~F.col("on_reseller"), F.lit("official_only")))
    return (journeys.where(both).withColumn("side", side).where(F.col("side").isNotNull())
            .select(*PAIR_KEY, "side"))


CHANNEL_ONLY_JOURNEYS_SQL = LOG_FARES_CTE + """, k AS (
    SELECT departure_station, arrival_station, departure_date, departure_time,
           upper(train_company) AS train_company, scrapping_date, scrapping_web,
           CASE upper(train_company) WHEN 'OUIGO' THEN 'Ouigo'
                WHEN 'AVE' THEN 'Renfe' WHEN 'AVLO' THEN 'Renfe' WHEN 'ALVIA' THEN 'Renfe'
                WHEN 'INTERCITY' THEN 'Renfe' WHEN 'MD' THEN 'Renfe' WHEN 'AVANT' THEN 'Renfe' END AS official_site
    FROM log_fares
    WHERE departure_station IS NOT NULL AND arrival_station IS NOT NULL
      AND departure_time IS NOT NULL AND train_company IS NOT NULL
), j AS (
    SELECT departure_station, arrival_station, departure_date, departure_time, train_company,
           scrapping_date, official_site,
           bool_or(scrapping_web = 'Trainline') AS on_reseller, bool_or(scrapping_web = official_site) AS on_official
    FROM k WHERE official_site IS NOT NULL AND (scrapping_web = 'Trainline' OR scrapping_web = official_site)
    GROUP BY ALL
), cap AS (
    SELECT DISTINCT departure_station, arrival_station, scrapping_date, scrapping_web FROM log_fares
    WHERE departure_station IS NOT NULL AND arrival_station IS NOT NULL
)
SELECT j.departure_station, j.arrival_station, j.departure_date, j.departure_time, j.train_company, j.scrapping_date,
       CASE WHEN on_reseller AND NOT on_official THEN 'reseller_only' ELSE 'official_only' END AS side
FROM j
WHERE (on_reseller <> on_official)
  AND EXISTS (SELECT 1 FROM cap c WHERE c.departure_station = j.departure_station AND c.arrival_station = j.arrival_station
              AND c.scrapping_date = j.scrapping_date AND c.scrapping_web = 'Trainline')
  AND EXISTS (SELECT 1 FROM cap c WHERE c.departure_station = j.departure_station AND c.arrival_station = j.arrival_station
              AND c.scrapping_date = j.scrapping_date AND c.scrapping_web = j.official_site)
"""
