"""The fare table and its keys.

A fare row is one journey's displayed price on one booking site on one capture day.
Column names follow the existing CSV fare logs, including the ``scrapping_`` spelling,
so that old logs load unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(10, 2)

FARE_COLUMNS = [
    "departure_time", "departure_station", "arrival_time", "arrival_station",
    "duration_raw", "duration_min_clean", "price", "train_company",
    "departure_date", "scrapping_date", "scrapping_web",
]

FARE_SCHEMA = T.StructType([
    T.StructField("departure_time", T.StringType()),
    T.StructField("departure_station", T.StringType()),
    T.StructField("arrival_time", T.StringType()),
    T.StructField("arrival_station", T.StringType()),
    T.StructField("duration_raw", T.StringType()),
    T.StructField("duration_min_clean", T.IntegerType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("train_company", T.StringType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("scrapping_date", T.DateType()),
    T.StructField("scrapping_web", T.StringType()),
])

# The header line every accepted CSV fare log starts with.
FARE_LOG_HEADER = ",".join(FARE_COLUMNS)

SITES = ("Ouigo", "Renfe", "Trainline")
RESELLER = "Trainline"

ROUTE = ["departure_station", "arrival_station"]
# A journey: one train on one travel day. No train number survives extraction, so the
# clock and the carrier (case-folded) stand in for it.
JOURNEY_KEY = ["departure_station", "arrival_station", "departure_date", "departure_time",
               "train_company"]
# An observation: a journey seen on one site on one capture day.
OBSERVATION_KEY = JOURNEY_KEY + ["scrapping_date", "scrapping_web"]
