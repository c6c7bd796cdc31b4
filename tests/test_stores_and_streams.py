"""Fare stores and incremental loads on small inputs written by the test."""

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railprice.operators import pages as page_rules
from railprice.plans import fare_table, searches
from railprice.schema import FARE_COLUMNS, FARE_SCHEMA
from railprice.sources import fare_store
from railprice.streaming import pages as page_streams

DAY = dt.date(2025, 3, 1)


def fares(spark, rows):
    return spark.createDataFrame(rows, FARE_SCHEMA)


def fare(time, price, web="Renfe", carrier="AVE", day=DAY, lead=1):
    return (time, "Madrid", "10:00", "Barcelona", "2h00", 120,
            None if price is None else Decimal(price), carrier, day + dt.timedelta(lead), day, web)


def test_append_keeps_repeats_and_nulls(spark, scratch_dir):
    batch = fares(spark, [fare("08:00", "10.50"), fare(None, None, web="Ouigo", carrier=None)])
    folder = os.path.join(scratch_dir, "logs")
    fare_store.append_fares(batch, folder)
    fare_store.append_fares(batch, folder)
    back = fare_store.read_fare_csv(spark, folder)
    assert back.count() == 4
    assert back.where(F.col("price").isNull() & F.col("train_company").isNull()).count() == 2
    assert sorted(p for p in os.listdir(folder) if p.startswith("_site=")) == ["_site=Ouigo", "_site=Renfe"]


def test_upsert_keeps_lowest_and_is_idempotent(spark, scratch_dir):
    root = os.path.join(scratch_dir, "obs")
    first = fares(spark, [fare("08:00", "30.00"), fare("09:00", None)])
    second = fares(spark, [fare("08:00", "25.00", carrier="ave"), fare("09:00", None), fare("10:00", "5.00")])
    fare_table.upsert_fare_observations(spark, first, root)
    fare_table.upsert_fare_observations(spark, second, root)
    fare_table.upsert_fare_observations(spark, second, root)
    rows = {r["departure_time"]: r for r in fare_table.read_observations(spark, root).collect()}
    assert set(rows) == {"08:00", "09:00", "10:00"}
    assert rows["08:00"]["price"] == Decimal("25.00") and rows["08:00"]["train_company"] == "AVE"
    assert rows["09:00"]["price"] is None


def test_upsert_rewrites_only_the_capture_days_it_brings(spark, scratch_dir):
    root = os.path.join(scratch_dir, "obs_days")
    later = DAY + dt.timedelta(1)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}

    fare_table.upsert_fare_observations(spark, fares(spark, [fare("08:00", "30.00"), fare("08:00", "31.00", day=later)]), root)
    before = files()
    fare_table.upsert_fare_observations(spark, fares(spark, [fare("09:00", "20.00", day=later)]), root)
    kept = before & files()
    assert len(before) == 2 and len(kept) == 1
    rows = {(r["scrapping_date"], r["departure_time"]): r["price"] for r in fare_table.read_observations(spark, root).collect()}
    assert rows == {(DAY, "08:00"): Decimal("30.00"), (later, "08:00"): Decimal("31.00"), (later, "09:00"): Decimal("20.00")}


def test_readers_keep_the_old_table_until_the_new_one_is_complete(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    a = fares(spark, [fare("08:00", "1.00")]).withColumn("source", F.lit("log"))
    b = fares(spark, [fare("08:00", "1.00"), fare("09:00", None)]).withColumn("source", F.lit("page"))
    assert fare_table.build_fare_table(spark, a, root).count() == 1
    # A newer run whose other outputs have not been written yet.
    b.write.partitionBy("scrapping_web").parquet(os.path.join(root, "fares", f"run=r{time.time_ns():020d}-unfinished"))
    assert fare_table.read_fare_table(spark, root).count() == 1
    back = fare_table.build_fare_table(spark, b, root)
    assert back.count() == 2 and back.where(F.col("price").isNull()).count() == 1


def test_csv_with_another_column_order_is_refused(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "swapped")
    swapped = list(FARE_COLUMNS)
    swapped[0], swapped[2] = swapped[2], swapped[0]
    fares(spark, [fare("08:00", "10.50")]).select(*swapped, F.lit("Renfe").alias("_site")).write.partitionBy("_site").csv(folder, header=True)
    with pytest.raises(Exception, match="(?i)header|schema"):
        fare_store.read_fare_csv(spark, folder).collect()


def test_lag_monitor_counts_pages_months_late(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "late_pages")
    days = [dt.datetime(2025, 6, 1, 8), dt.datetime(2025, 6, 2, 8), dt.datetime(2025, 6, 3, 8),
            dt.datetime(2025, 3, 1, 8), dt.datetime(2025, 6, 4, 8), dt.datetime(2025, 3, 1, 8)]
    for i, landed in enumerate(days):  # the last file delivers the March page again
        row = (min(i, 3) if i != 4 else 4, None, "landing/renfe/x.html", landed - dt.timedelta(hours=1), landed, None)
        page = spark.createDataFrame([row], page_streams.PAGE_SNAPSHOT_SCHEMA)
        page.coalesce(1).write.mode("append").parquet(landing)
    board = os.path.join(scratch_dir, "late_board")
    page_streams.start_capture_lag_monitor(spark, landing, board, os.path.join(scratch_dir, "late_cp"),
                                           files_per_batch=1).awaitTermination()
    rows = {str(r["landing_day"]): r["pages"] for r in page_streams.read_board(spark, board).collect()}
    assert rows == {"2025-03-01": 1, "2025-06-01": 1, "2025-06-02": 1, "2025-06-03": 1, "2025-06-04": 1}


def _land(df, folder, name):
    staging = folder + "_" + name
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
    os.replace(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


PAGE = ('<div role="button" data-testid="e2e_journey-results_journeys_journey-item-0"><span>'
        "<div>08:10</div><div>Madrid - Norte</div><div>10:45</div><div>Barcelona - Sants</div>"
        "<div>37€</div><div>2h35</div></span></div>")


def ouigo_search(spark):
    return spark.createDataFrame(
        [(1, "Ouigo", "Madrid", "Barcelona", DAY, 1, DAY + dt.timedelta(1), "ok")],
        "search_id BIGINT, scrapping_web STRING, origin STRING, destination STRING, "
        "scrapping_date DATE, lead_days INT, departure_date DATE, status STRING")


def test_page_stream_state_has_few_parts(spark, scratch_dir):
    """A batch opens and saves every part of the state, so many shuffle partitions must not make many parts."""
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    spark.createDataFrame([], page_streams.PAGE_SNAPSHOT_SCHEMA).write.parquet(landing)
    earlier = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        page_streams.start_capture_lag_monitor(
            spark, landing, os.path.join(scratch_dir, "board"), checkpoint).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", earlier)
    parts = [name for name in os.listdir(os.path.join(checkpoint, "state", "0")) if name.isdigit()]
    assert len(parts) == min(100, 2 * spark.sparkContext.defaultParallelism)


def test_page_streams_count_a_redelivered_page_once(spark, scratch_dir):
    """The page first lands without its HTML, then twice with it, on three days."""
    landing = os.path.join(scratch_dir, "landing")
    streams = {"ingest": page_streams.start_page_ingest, "board": page_streams.start_daily_min_board}
    for day, html in enumerate([None, PAGE, PAGE]):
        landed = dt.datetime(2025, 3, 1 + day, 12)
        _land(spark.createDataFrame([(5, 1, "landing/ouigo/5.html", dt.datetime(2025, 3, 1, 11), landed, html)],
                                    page_streams.PAGE_SNAPSHOT_SCHEMA), landing, str(day))
        for name, start in streams.items():
            out, cp = (os.path.join(scratch_dir, f"{name}_{x}") for x in ("out", "cp"))
            start(spark, landing, out, cp, ouigo_search(spark)).awaitTermination()
    out = page_streams.read_ingested_fares(spark, os.path.join(scratch_dir, "ingest_out")).collect()
    assert len(out) == 1 and out[0]["price"] == Decimal("37.00")
    assert set(FARE_COLUMNS) <= set(out[0].asDict())
    board = page_streams.read_board(spark, os.path.join(scratch_dir, "board_out")).collect()
    assert [(r["min_price"], r["fares"], r["pages"]) for r in board] == [(Decimal("37.00"), 1, 1)]
    lags = page_streams.capture_lag(spark.read.schema(page_streams.PAGE_SNAPSHOT_SCHEMA).parquet(landing)).collect()
    assert sorted((r["landing_day"].day, r["pages"], r["late"], r["max_lag_minutes"]) for r in lags) == [
        (1, 1, 0, 60), (2, 1, 1, 1500), (3, 1, 1, 2940)]


def test_a_failed_run_shows_none_of_its_outputs(spark, scratch_dir):
    good = fares(spark, [fare("08:00", "1.00")])
    fare_store.write_run(spark, scratch_dir, {"fares": good, "notes": good.limit(0)})
    with pytest.raises(Exception, match="broken"):
        fare_store.write_run(spark, scratch_dir, {"fares": good, "notes": good.select(F.raise_error(F.lit("broken")).alias("x"))})
    assert fare_store.read_runs(spark, scratch_dir, "fares").count() == 1
    assert fare_store.read_runs(spark, scratch_dir, "notes").count() == 0


def test_health_shows_days_without_any_fare(spark):
    log = spark.createDataFrame([(i, "Renfe", DAY + dt.timedelta(i // 3), "failed" if i == 5 else "ok") for i in range(7)],
                                "search_id LONG, scrapping_web STRING, scrapping_date DATE, status STRING")
    captured = spark.createDataFrame([(i,) for i in (0, 0, 1, 3, 5, 6, 99, None)], "search_id LONG")
    found = spark.createDataFrame([(0, "08:00", None, 5, None, "AVE"), (0, None, "09:00", None, None, None)],
                                  "search_id LONG, departure_time STRING, arrival_time STRING, duration_min_clean INT, price INT, train_company STRING")
    rows = {r["scrapping_date"]: tuple(r)[2:] for r in searches.scrape_health_by_day(log, captured, found).collect()}
    assert rows == {DAY: (2, 1, 2, 1, 1, 1, 2, 1), DAY + dt.timedelta(1): (1, 1) + (0,) * 6, DAY + dt.timedelta(2): (1, 1) + (0,) * 6}


def test_capture_latency_counts_each_page_once(spark):
    start = dt.datetime(2025, 3, 1, 8)
    log = spark.createDataFrame([(1, "Renfe", DAY, start), (2, "Renfe", DAY, None), (3, "Ouigo", DAY, start)],
                                "search_id LONG, scrapping_web STRING, scrapping_date DATE, started_at TIMESTAMP")
    pages = [(1, 1, 10.5), (1, 1, 10.5), (2, 1, 20), (3, 2, 5), (4, 3, -1), (5, 9, 1), (6, None, 1)]
    landed = spark.createDataFrame([(i, s, start + dt.timedelta(seconds=x)) for i, s, x in pages],
                                   "snapshot_id LONG, search_id LONG, captured_at TIMESTAMP")
    rows = {tuple(r) for r in searches.search_capture_latency(log, landed).collect()}
    assert rows == {("Renfe", DAY, 2, 15.25, 20.0), ("Ouigo", DAY, 1, -1.0, -1.0)}


def test_carrier_catalog_shows_unknown_labels(spark):
    cards = [{"carrier_text": c} for c in ("Renfe Ave", " Renfe Ave", "Renfe AVE", "", None)]
    manifest = spark.createDataFrame(
        [("Trainline", cards, []), ("Renfe", [], ["Imagen de Tren. Tipo de tren AVE"]), ("Ouigo", cards, [])],
        "scrapping_web STRING, site_cards ARRAY<STRUCT<carrier_text: STRING>>, labels ARRAY<STRING>")
    logos = spark.createDataFrame([("Imagen de Tren. Tipo de tren AVE ",), (None,)], "alt STRING")
    rows = {tuple(r) for r in page_rules.carrier_label_catalog(manifest, logos).collect()}
    assert rows == {("Trainline", "Renfe Ave", "AVE", 2), ("Trainline", "Renfe AVE", "Renfe AVE", 1), ("Renfe", "AVE", "AVE", 2)}
