"""Booking advice and price strategy: reference SQL, and rules on small made-up rows."""

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest

from railprice import jobs
from railprice.plans import booking, strategy
from railprice.schema import FARE_SCHEMA
from tests.compare import assert_matches_sql

CASES = [
    (jobs.carrier_price_comovement, strategy.CARRIER_PRICE_COMOVEMENT_SQL),
    (jobs.return_route_parity, strategy.RETURN_ROUTE_PARITY_SQL),
    (jobs.like_for_like_price_index, strategy.LIKE_FOR_LIKE_PRICE_INDEX_SQL),
    (jobs.cheapest_connections, strategy.CHEAPEST_CONNECTIONS_SQL),
    (jobs.booking_rule_backtest, booking.BOOKING_RULE_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert assert_matches_sql(job(spark, sf01), sql, sf01) > 0


def fare(price, seen, travel=dt.date(2026, 8, 31), carrier="AVE", dep="08:00", arr="10:00", start="Madrid", end="Sevilla"):
    return (dep, start, arr, end, "2h00", 120, Decimal(price), carrier, travel, seen, "Renfe")


def test_a_carrier_that_never_moves_has_no_correlation(spark):
    days = [dt.date(2026, 8, d) for d in (1, 2, 3, 4)]
    rows = [fare(p, d) for p, d in zip((10, 12, 9, 9), days)] + [fare(20, d, carrier="Still") for d in days]
    rows += [fare(p, d, carrier="b") for p, d in zip((5, 7, 6, 6), days)] + [fare(99, days[0])]
    got = {(r["carrier_a"], r["carrier_b"]): tuple(r)[5:] for r in strategy.carrier_price_comovement(
        spark.createDataFrame(rows, FARE_SCHEMA)).collect()}
    assert got["AVE", "STILL"] == (3, 0, 0, None) and got["B", "STILL"] == (3, 0, 0, None)
    assert got["AVE", "B"][:3] == (3, 2, 0) and got["AVE", "B"][3] > 0.9


def test_the_change_of_trains_needs_half_an_hour(spark):
    day = dt.date(2026, 8, 1)
    rows = [fare(10, day, end="Cuenca"), fare(5, day, arr="10:31", end="Cuenca"), fare(7, day, dep="23:50", arr="00:40", end="Cuenca"),
            fare(20, day, start="Cuenca", dep="10:30", arr="12:00"), fare(30, day, start="Cuenca", dep="11:01", arr="00:30"),
            fare(1, day, start="Cuenca", dep="12:00", end="Madrid"), fare(2, day, start="Cuenca", dep=None), fare(50, day)]
    got = [tuple(r) for r in strategy.cheapest_connections(spark.createDataFrame(rows, FARE_SCHEMA)).collect()]
    assert got == [("Madrid", "Sevilla", rows[0][8], day, "Cuenca", Decimal(30), Decimal(50))]


def test_advice_does_not_look_ahead(spark, scratch_dir):
    pick = random.Random(3)
    rows = []
    for trip in range(120):
        travel = dt.date(2026, 6, 1) + dt.timedelta(trip % 80)
        for lead in (30, 14, 7, 1):
            rows.append(fare(pick.randint(20, 90), travel - dt.timedelta(lead), travel, dep=f"{8 + trip // 80:02d}:00"))
    last = dt.date(2026, 7, 20)
    changed = [r[:6] + (r[6] * 3,) + r[7:] if r[9] > last else r for r in rows]

    def scores(table, name):
        got = booking.buy_or_wait_model(spark, spark.createDataFrame(table, FARE_SCHEMA), os.path.join(scratch_dir, name))
        return {(r["departure_date"], r["departure_time"], r["scrapping_date"]): r["drop_probability"] for r in got.collect()}
    first, second = scores(rows, "a"), scores(changed, "b")
    assert first.keys() == second.keys() and min(k[2] for k in first) >= booking.MODEL_SPLIT
    known = [k for k in first if k[2] <= last]
    assert known and all(first[k] == pytest.approx(second[k]) for k in known) and all(0 <= p <= 1 for p in first.values())
    assert json.load(open(os.path.join(scratch_dir, "a", "metrics.json")))["scored"] == len(first)
    early = booking.buy_or_wait_model(spark, spark.createDataFrame([r for r in rows if r[9] > last], FARE_SCHEMA), scratch_dir)
    assert {r["drop_probability"] for r in early.collect()} == {0.5}
