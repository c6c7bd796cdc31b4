"""Prices by the hour of page capture: hand-made rows and a brute-force check."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from railprice import jobs
from railprice.plans import comparisons
from railprice.sources.tables import read_table

FARE_COLS = ("snapshot_id BIGINT, departure_station STRING, arrival_station STRING, "
             "price DECIMAL(10,2), departure_date DATE, scrapping_date DATE, scrapping_web STRING")
DAY = dt.date(2025, 3, 1)


def test_hand_made_pages(spark):
    fares = spark.createDataFrame([
        (1, "Madrid", "Barcelona", Decimal("40.00"), DAY, DAY, "Renfe"),
        (1, "Madrid", "Barcelona", Decimal("60.00"), DAY, DAY, "Renfe"),
        (1, "Madrid", "Barcelona", None, DAY, DAY, "Renfe"),          # sold out: ignored
        (1, "Madrid", "Barcelon", Decimal("10.00"), DAY, DAY, "Renfe"),  # odd station: own route
        (2, "Madrid", "Barcelona", Decimal("30.00"), DAY, DAY, "Renfe"),
        (3, "Madrid", "Barcelona", Decimal("99.00"), DAY, DAY, "Renfe"),  # no capture row
    ], FARE_COLS)
    snaps = spark.createDataFrame([
        (1, dt.datetime(2025, 3, 1, 9, 15)),
        (1, dt.datetime(2025, 3, 1, 9, 15)),   # the same page delivered twice
        (2, dt.datetime(2025, 3, 1, 9, 59)),
        (4, dt.datetime(2025, 3, 1, 22, 0)),   # page without fares
    ], "snapshot_id BIGINT, captured_at TIMESTAMP")
    rows = {(r["arrival_station"], r["capture_hour"]): r
            for r in comparisons.price_by_capture_hour(fares, snaps).collect()}
    assert set(rows) == {("Barcelona", 9), ("Barcelon", 9)}
    r = rows[("Barcelona", 9)]
    assert (r["pages"], r["fares"], r["min_price"], r["max_price"]) == (2, 3, Decimal("30.00"), Decimal("60.00"))
    assert abs(r["mean_price"] - 130 / 3) < 1e-9


def test_matches_brute_force(spark, sf01):
    fares = jobs.load_page_fares(spark, sf01).select(
        "snapshot_id", "departure_station", "arrival_station", "scrapping_web", "price").collect()
    hours = {}
    for r in read_table(spark, sf01, "page_snapshots", ["snapshot_id", "captured_at"]).collect():
        hours[r["snapshot_id"]] = r["captured_at"].hour
    groups = defaultdict(lambda: {"pages": set(), "prices": []})
    for r in fares:
        if r["price"] is None or r["snapshot_id"] not in hours:
            continue
        g = groups[(r["departure_station"], r["arrival_station"], r["scrapping_web"], hours[r["snapshot_id"]])]
        g["pages"].add(r["snapshot_id"])
        g["prices"].append(r["price"])
    got = {(r[0], r[1], r[2], r[3]): r for r in jobs.price_by_capture_hour(spark, sf01).collect()}
    assert len(got) > 0 and set(got) == set(groups)
    for k, g in groups.items():
        r = got[k]
        assert r["pages"] == len(g["pages"]) and r["fares"] == len(g["prices"])
        assert r["min_price"] == min(g["prices"]) and r["max_price"] == max(g["prices"])
        assert abs(r["mean_price"] - float(sum(g["prices"])) / len(g["prices"])) < 1e-6
