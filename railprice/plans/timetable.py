"""Timetables inferred from the fare rows, and checks of clocks and durations.

These read every fare row, priced or not: a sold-out train still runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.functions.text import clock_minutes
from railprice.operators.fares import with_carrier_key
from railprice.schema import ROUTE
from railprice.sources.fare_logs import LOG_FARES_CTE

DEPARTURE = ROUTE + ["train_company", "departure_time"]
TIMETABLE_CHANGE = dt.date(2025, 12, 14)


def timetable_inference(fares: DataFrame) -> DataFrame:
    """Per route, carrier and departure clock: the travel days it ran and its most
    frequent arrival clock (earliest on ties).

    One pass: rows are counted per departure slot, travel day and arrival clock (a
    partial aggregation); a window per slot and arrival clock totals each arrival,
    and the slot aggregation reuses the window's partitioning. A slot's window holds
    its travel days times its arrival clocks, however many rows a route has."""
    per_day = (with_carrier_key(fares).where(F.col("departure_time").isNotNull())
               .groupBy(*DEPARTURE, "departure_date", "arrival_time")
               .agg(F.count(F.lit(1)).alias("_n")))
    arrival_total = F.sum("_n").over(Window.partitionBy(*DEPARTURE, "arrival_time"))
    ranked = per_day.withColumn("_arr_n", arrival_total)
    best = F.min(F.when(F.col("arrival_time").isNotNull(),
                        F.struct((-F.col("_arr_n")).alias("k"), F.col("arrival_time").alias("a"))))
    return (ranked.groupBy(*DEPARTURE)
            .agg(F.min("departure_date").alias("first_day"),
                 F.max("departure_date").alias("last_day"),
                 F.count_distinct("departure_date").alias("days"),
                 best.alias("_best"))
            .select(*DEPARTURE, "first_day", "last_day", "days", F.col("_best.a").alias("usual_arrival")))


TIMETABLE_INFERENCE_SQL = LOG_FARES_CTE + """, f AS (
    SELECT departure_station, arrival_station, upper(train_company) AS train_company, departure_time,
           departure_date, arrival_time
    FROM log_fares WHERE departure_time IS NOT NULL
), a AS (
    SELECT departure_station, arrival_station, train_company, departure_time, arrival_time, count(*) AS n
    FROM f WHERE arrival_time IS NOT NULL GROUP BY ALL
), u AS (
    SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY departure_station, arrival_station, train_company,
           departure_time ORDER BY n DESC, arrival_time) = 1
), d AS (
    SELECT departure_station, arrival_station, train_company, departure_time, min(departure_date) AS first_day,
           max(departure_date) AS last_day, count(DISTINCT departure_date) AS days
    FROM f GROUP BY ALL
)
SELECT d.*, u.arrival_time AS usual_arrival FROM d LEFT JOIN u
  ON d.departure_station IS NOT DISTINCT FROM u.departure_station
 AND d.arrival_station IS NOT DISTINCT FROM u.arrival_station
 AND d.train_company IS NOT DISTINCT FROM u.train_company AND d.departure_time = u.departure_time
"""


def timetable_changes(fares: DataFrame, change_date: dt.date = TIMETABLE_CHANGE) -> DataFrame:
    """Departures seen only before (``dropped``) or only after (``added``) a
    timetable change date."""
    before = F.col("departure_date") < F.lit(change_date)
    g = (with_carrier_key(fares).where(F.col("departure_time").isNotNull())
         .groupBy(*DEPARTURE)
         .agg(F.max(before).alias("_before"), F.max(~before).alias("_after")))
    change = (F.when(F.col("_before") & ~F.col("_after"), F.lit("dropped"))
              .when(F.col("_after") & ~F.col("_before"), F.lit("added")))
    return g.withColumn("change", change).where(F.col("change").isNotNull()).select(*DEPARTURE, "change")


TIMETABLE_CHANGES_SQL = LOG_FARES_CTE + """, g AS (
    SELECT departure_station, arrival_station, upper(train_company) AS train_company, departure_time,
           bool_or(departure_date < DATE '2025-12-14') AS b, bool_or(departure_date >= DATE '2025-12-14') AS a
    FROM log_fares WHERE departure_time IS NOT NULL GROUP BY ALL
)
SELECT departure_station, arrival_station, train_company, departure_time,
       CASE WHEN b THEN 'dropped' ELSE 'added' END AS change
FROM g WHERE b <> a
"""


def overnight_journeys(fares: DataFrame) -> DataFrame:
    """Journeys arriving after midnight, per route, clocks and carrier."""
    df = (with_carrier_key(fares)
          .where(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()
                 & (F.col("arrival_time") < F.col("departure_time"))))
    return df.groupBy(*ROUTE, "departure_time", "arrival_time", "train_company").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("departure_date").alias("days"))


OVERNIGHT_JOURNEYS_SQL = LOG_FARES_CTE + """
SELECT departure_station, arrival_station, departure_time, arrival_time, upper(train_company) AS train_company,
       count(*) AS n, count(DISTINCT departure_date) AS days
FROM log_fares WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL AND arrival_time < departure_time
GROUP BY ALL
"""


def link_shifted_departures(fares: DataFrame, tolerance_minutes: int = 5) -> DataFrame:
    """Link departure clocks of one route and carrier that lie within
    ``tolerance_minutes`` of each other, transitively.

    Clocks lie on a line, so the linked groups are runs of sorted clocks without a
    gap above the tolerance: a lag and a running sum over one route and carrier
    (at most 1,440 distinct clocks) find them without any pairwise join.
    """
    group = ROUTE + ["train_company"]
    nodes = (with_carrier_key(fares).where(F.col("departure_time").isNotNull())
             .select(*group, "departure_time").distinct()
             .withColumn("_m", clock_minutes(F.col("departure_time"))))
    w = Window.partitionBy(*group).orderBy("_m", "departure_time")
    starts = F.coalesce((F.col("_m") - F.lag("_m").over(w)) > tolerance_minutes, F.lit(True))
    runs = (nodes.withColumn("_start", starts.cast("int"))
            .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    wr = Window.partitionBy(*group, "_run")
    return runs.select(*group, "departure_time",
                       F.min("departure_time").over(wr).alias("train_ref"),
                       F.count(F.lit(1)).over(wr).alias("group_size"))


LINK_SHIFTED_DEPARTURES_SQL = LOG_FARES_CTE + """, nodes AS (
    SELECT DISTINCT departure_station, arrival_station, upper(train_company) AS train_company, departure_time,
           CAST(split_part(departure_time, ':', 1) AS INTEGER) * 60
           + CAST(split_part(departure_time, ':', 2) AS INTEGER) AS m
    FROM log_fares WHERE departure_time IS NOT NULL
), starts AS (
    SELECT *, CASE WHEN m - lag(m) OVER w <= 5 THEN 0 ELSE 1 END AS s
    FROM nodes WINDOW w AS (PARTITION BY departure_station, arrival_station, train_company ORDER BY m)
), runs AS (
    SELECT *, sum(s) OVER (PARTITION BY departure_station, arrival_station, train_company ORDER BY m
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
    FROM starts
)
SELECT departure_station, arrival_station, train_company, departure_time,
       min(departure_time) OVER g AS train_ref, count(*) OVER g AS group_size
FROM runs WINDOW g AS (PARTITION BY departure_station, arrival_station, train_company, r)
"""


def duration_consistency_check(fares: DataFrame) -> DataFrame:
    """Per site: rows whose stored duration agrees with the clocks (modulo a day),
    negative durations, and rows without a duration."""
    clock_diff = F.pmod(clock_minutes(F.col("arrival_time")) - clock_minutes(F.col("departure_time")),
                        F.lit(1440))
    checked = (F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()
               & F.col("duration_min_clean").isNotNull())
    g = fares.groupBy("scrapping_web").agg(
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (F.col("duration_min_clean") == clock_diff)).alias("agree"),
        F.count_if(checked & (F.col("duration_min_clean") < 0)).alias("negative"),
        F.count_if(F.col("duration_min_clean").isNull()).alias("missing"))
    return g.select("scrapping_web", "checked", "agree", "negative",
                    (F.col("checked") - F.col("agree")).alias("disagree"), "missing")


DURATION_CONSISTENCY_CHECK_SQL = LOG_FARES_CTE + """, c AS (
    SELECT *, departure_time IS NOT NULL AND arrival_time IS NOT NULL AND duration_min_clean IS NOT NULL AS chk,
           ((CAST(substr(arrival_time, 1, 2) AS INTEGER) * 60 + CAST(substr(arrival_time, 4, 2) AS INTEGER))
            - (CAST(substr(departure_time, 1, 2) AS INTEGER) * 60 + CAST(substr(departure_time, 4, 2) AS INTEGER))
            + 1440) % 1440 AS cm
    FROM log_fares
)
SELECT scrapping_web, count(*) FILTER (WHERE chk) AS checked,
       count(*) FILTER (WHERE chk AND duration_min_clean = cm) AS agree,
       count(*) FILTER (WHERE chk AND duration_min_clean < 0) AS negative,
       count(*) FILTER (WHERE chk) - count(*) FILTER (WHERE chk AND duration_min_clean = cm) AS disagree,
       count(*) FILTER (WHERE duration_min_clean IS NULL) AS missing
FROM c GROUP BY ALL
"""
