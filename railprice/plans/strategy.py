"""How prices are set: carriers that move together, the two directions of a route, a price
index free of changes in the mix, and trips that are cheaper with a change of trains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railprice.functions.text import clock_minutes
from railprice.operators.fares import exact_mean, lead_days, priced, with_carrier_key
from railprice.plans.trajectory import DAILY_PRICES_SQL, daily_journey_prices
from railprice.schema import PRICE_TYPE, ROUTE
from railprice.session import broadcast_if_small
from railprice.sources.fare_logs import LOG_FARES_CTE

TRIP = ["departure_date", "scrapping_date"]


def carrier_price_comovement(fares: DataFrame) -> DataFrame:
    """How often two carriers on a route raise and lower their prices together.

    Each carrier's lowest price of a travel day is followed over the captures that show both.
    One row per route, site and pair with at least one move. ``correlation`` is null when a
    carrier's price always changed by the same amount, such as never."""
    market = [*ROUTE, "scrapping_web", "departure_date"]
    lowest = (with_carrier_key(fares).dropna(subset=["price", "train_company", *ROUTE])
              .groupBy(*market, "scrapping_date", "train_company").agg(F.min("price").alias("price")))
    a = lowest.withColumnsRenamed({"train_company": "carrier_a", "price": "_a"})
    b = lowest.withColumnsRenamed({"train_company": "carrier_b", "price": "_b"})
    both = a.join(b, [*market, "scrapping_date"]).where("carrier_a < carrier_b")
    onwards = Window.partitionBy(*market, "carrier_a", "carrier_b").orderBy("scrapping_date")
    moves = (both.withColumn("_a", F.col("_a") - F.lag("_a").over(onwards))
             .withColumn("_b", F.col("_b") - F.lag("_b").over(onwards)).where("_a IS NOT NULL"))
    direction, a, b = F.signum("_a") * F.signum("_b"), F.col("_a").cast("double"), F.col("_b").cast("double")
    vary = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    return (moves.groupBy(*ROUTE, "scrapping_web", "carrier_a", "carrier_b")
            .agg(F.count("*").alias("moves"), F.count_if(direction > 0).alias("together"),
                 F.count_if(direction < 0).alias("apart"),
                 F.when(vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))).alias("correlation")))


CARRIER_PRICE_COMOVEMENT_SQL = LOG_FARES_CTE + """, lowest AS (
    SELECT departure_station, arrival_station, scrapping_web, departure_date, scrapping_date,
           upper(train_company) AS carrier, min(price) AS price
    FROM priced WHERE departure_station IS NOT NULL AND arrival_station IS NOT NULL AND train_company IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT a.departure_station, a.arrival_station, a.scrapping_web, a.carrier AS carrier_a, b.carrier AS carrier_b,
           a.price - lag(a.price) OVER w AS da, b.price - lag(b.price) OVER w AS db
    FROM lowest a JOIN lowest b USING (departure_station, arrival_station, scrapping_web, departure_date, scrapping_date)
    WHERE a.carrier < b.carrier
    WINDOW w AS (PARTITION BY a.departure_station, a.arrival_station, a.scrapping_web, a.departure_date,
                 a.carrier, b.carrier ORDER BY a.scrapping_date)
)
SELECT departure_station, arrival_station, scrapping_web, carrier_a, carrier_b, count(*) AS moves,
       count(*) FILTER (WHERE da * db > 0) AS together, count(*) FILTER (WHERE da * db < 0) AS apart,
       CASE WHEN min(da) < max(da) AND min(db) < max(db) THEN corr(da::DOUBLE, db::DOUBLE) END AS correlation
FROM moves WHERE da IS NOT NULL GROUP BY ALL
"""


def return_route_parity(fares: DataFrame) -> DataFrame:
    """Mean prices of the two directions of a route, per site and lead, where both have fares."""
    there = F.col("departure_station") < F.col("arrival_station")
    rows = (priced(fares).where("departure_station != arrival_station")
            .withColumns({"city_a": F.least(*ROUTE), "city_b": F.greatest(*ROUTE)}))
    both = rows.groupBy("city_a", "city_b", "scrapping_web", "lead_days").agg(
        F.count(F.when(there, 1)).alias("n_ab"), exact_mean(F.when(there, F.col("price"))).alias("mean_ab"),
        F.count(F.when(~there, 1)).alias("n_ba"), exact_mean(F.when(~there, F.col("price"))).alias("mean_ba"))
    gap = F.col("mean_ab") - F.col("mean_ba")
    return (both.where("n_ab > 0 AND n_ba > 0").withColumn("gap", gap)
            .withColumn("gap_pct", F.try_divide(100 * gap, F.col("mean_ba"))))


RETURN_ROUTE_PARITY_SQL = LOG_FARES_CTE + """, means AS (
    SELECT departure_station AS a, arrival_station AS b, scrapping_web, lead_days, count(*) AS n, sum(price)::DOUBLE / count(*) AS mean
    FROM priced WHERE departure_station <> arrival_station GROUP BY ALL
)
SELECT t.a AS city_a, t.b AS city_b, t.scrapping_web, t.lead_days, t.n AS n_ab, t.mean AS mean_ab, r.n AS n_ba, r.mean AS mean_ba,
       t.mean - r.mean AS gap, CASE WHEN r.mean <> 0 THEN 100 * (t.mean - r.mean) / r.mean END AS gap_pct
FROM means t JOIN means r ON t.a = r.b AND t.b = r.a AND t.scrapping_web = r.scrapping_web AND t.lead_days = r.lead_days
WHERE t.a < t.b
"""


def like_for_like_price_index(fares: DataFrame) -> DataFrame:
    """Monthly price index per site over the items that both of two neighbouring months have.

    An item is a route, carrier and lead. The index starts at 100 and follows the geometric
    mean of the items' price changes, so a new mix of items does not move it."""
    item = ["scrapping_web", *ROUTE, "train_company", "lead_days"]
    prices = (daily_journey_prices(fares).where("price > 0").withColumn("lead_days", lead_days())
              .withColumn("month", F.trunc("scrapping_date", "month"))
              .groupBy(*item, "month").agg(exact_mean("price").alias("_price")))
    onwards = Window.partitionBy(*item).orderBy("month")
    by_site = Window.partitionBy("scrapping_web").orderBy("month")
    months = (prices.select("scrapping_web", "month").distinct()
              .withColumn("_earlier", F.lag("month").over(by_site)))
    changes = (prices.withColumn("_last", F.lag("month").over(onwards))
               .withColumn("_change", F.log(F.col("_price") / F.lag("_price").over(onwards)))
               .join(broadcast_if_small(months), ["scrapping_web", "month"]))
    change = F.when(F.col("_last") == F.col("_earlier"), F.col("_change"))
    return (changes.groupBy("scrapping_web", "month")
            .agg(F.count(change).alias("matched_items"), F.avg(change).alias("_link"))
            .select("scrapping_web", "month", "matched_items", F.exp("_link").alias("link"),
                    (100 * F.exp(F.sum(F.coalesce("_link", F.lit(0.0))).over(by_site))).alias("price_index")))


LIKE_FOR_LIKE_PRICE_INDEX_SQL = DAILY_PRICES_SQL + """, items AS (
    SELECT scrapping_web, departure_station, arrival_station, train_company, departure_date - scrapping_date AS lead,
           date_trunc('month', scrapping_date)::DATE AS month, sum(price)::DOUBLE / count(*) AS price
    FROM daily WHERE price > 0 GROUP BY ALL
), months AS (
    SELECT scrapping_web, month, lag(month) OVER (PARTITION BY scrapping_web ORDER BY month) AS earlier
    FROM (SELECT DISTINCT scrapping_web, month FROM items)
), links AS (
    SELECT m.scrapping_web, m.month, count(b.price) AS matched_items, avg(ln(a.price / b.price)) AS link
    FROM months m JOIN items a USING (scrapping_web, month)
    LEFT JOIN items b ON b.month = m.earlier AND a.scrapping_web = b.scrapping_web AND a.departure_station = b.departure_station
         AND a.arrival_station = b.arrival_station AND a.train_company = b.train_company AND a.lead = b.lead
    GROUP BY ALL
)
SELECT scrapping_web, month, matched_items, exp(link) AS link,
       100 * exp(sum(coalesce(link, 0)) OVER (PARTITION BY scrapping_web ORDER BY month)) AS price_index
FROM links
"""


CHANGE_MINUTES = 30


def _no_better(legs: DataFrame, time: Column) -> DataFrame:
    """Legs of a route for which no leg that is at least as early (by ``time``) costs as little."""
    earlier = Window.partitionBy(*ROUTE, *TRIP).orderBy("_time").rowsBetween(Window.unboundedPreceding, -1)
    return (legs.groupBy(*ROUTE, *TRIP, time.alias("_time")).agg(F.min("price").alias("price"))
            .withColumn("_cheapest", F.min("price").over(earlier))
            .where("_cheapest IS NULL OR price < _cheapest").drop("_cheapest"))


def cheapest_connections(fares: DataFrame) -> DataFrame:
    """The cheapest trip with one change, per pair of cities, travel day and capture day, with
    its city of change and the cheapest direct fare.

    The first train arrives on its own day, and the second leaves at least half an hour
    later. Of each route, only trains that no better one replaces are combined: cheaper than
    all that arrive earlier, or leave later."""
    legs = fares.where("price IS NOT NULL AND departure_station != arrival_station")
    leaves, arrives = clock_minutes(F.col("departure_time")), clock_minutes(F.col("arrival_time"))
    first = _no_better(legs.where(arrives > leaves), arrives)
    second = _no_better(legs.where(leaves.isNotNull() & arrives.isNotNull()), -leaves)
    first = first.select("departure_station", F.col("arrival_station").alias("via"), *TRIP,
                         F.col("_time").alias("_arrives"), F.col("price").alias("_first"))
    second = second.select(F.col("departure_station").alias("via"), "arrival_station", *TRIP,
                           (-F.col("_time")).alias("_leaves"), F.col("price").alias("_second"))
    total = (F.col("_first") + F.col("_second")).cast("decimal(11,2)")
    best = (first.join(second, ["via", *TRIP])
            .where(F.col("_leaves") >= F.col("_arrives") + CHANGE_MINUTES).where("departure_station != arrival_station")
            .groupBy(*ROUTE, *TRIP).agg(F.min(F.struct(total.alias("price"), "via")).alias("_best")))
    direct = legs.groupBy(*ROUTE, *TRIP).agg(F.min("price").cast(PRICE_TYPE).alias("direct_price"))
    return (best.join(direct, [*ROUTE, *TRIP], "left")
            .select(*ROUTE, *TRIP, "_best.via", "_best.price", "direct_price"))


CHEAPEST_CONNECTIONS_SQL = LOG_FARES_CTE + """, legs AS (
    SELECT DISTINCT departure_station, arrival_station, departure_date, scrapping_date, departure_time, arrival_time, price
    FROM priced WHERE departure_station <> arrival_station
), direct AS (
    SELECT departure_station, arrival_station, departure_date, scrapping_date, min(price) AS direct_price FROM legs GROUP BY ALL
), trips AS (
    SELECT a.departure_station, b.arrival_station, a.departure_date, a.scrapping_date, a.arrival_station AS via, min(a.price + b.price) AS price
    FROM legs a JOIN legs b ON a.arrival_station = b.departure_station AND a.departure_date = b.departure_date
         AND a.scrapping_date = b.scrapping_date AND b.arrival_station <> a.departure_station
    WHERE a.arrival_time > a.departure_time AND b.arrival_time IS NOT NULL
      AND date_diff('minute', a.arrival_time::TIME, b.departure_time::TIME) >= 30
    GROUP BY ALL
)
SELECT departure_station, arrival_station, departure_date, scrapping_date, via, price, direct_price
FROM trips LEFT JOIN direct USING (departure_station, arrival_station, departure_date, scrapping_date)
QUALIFY row_number() OVER (PARTITION BY departure_station, arrival_station, departure_date, scrapping_date ORDER BY price, via) = 1
"""
