"""Jobs over whole folders of small made-up tables, compared with results written out by hand."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from railprice import jobs
from railprice.schema import FARE_LOG_HEADER
from tests.test_page_rules import DAY, OUIGO_PAGE, RENFE_MISMATCH, RENFE_PAGE, SEARCH_SCHEMA, TRAINLINE_PAGE

WEEK = DAY + dt.timedelta(7)
SHOWN = dt.datetime(2025, 3, 1, 9)
TABLES = {
    "search_log": (SEARCH_SCHEMA, [
        (1, "Ouigo", "Madrid", "Barcelona", DAY, 1, DAY + dt.timedelta(1), "ok"),
        (2, "Renfe", "Madrid ", "Barcelona", DAY, 7, WEEK, "ok"),
        (3, "Renfe", "Madrid", "Barcelona", DAY, 7, WEEK, "ok"),
        (4, "Trainline", "Madrid", "Barcelona", DAY, 7, WEEK, "ok"),
        (5, "Ouigo", "Madrid", "Barcelona", DAY, 7, WEEK, "ok"),
        (6, "Renfe", "Madrid", "Sevilla", DAY, 7, WEEK, "ok"),
        (7, "Renfe", "Madrid", "Sevilla", DAY, 7, WEEK, "failed")]),
    "page_snapshots": ("snapshot_id LONG, search_id LONG, file_path STRING, captured_at TIMESTAMP, landed_at TIMESTAMP, html STRING", [
        (10, 1, "landing/ouigo/a", SHOWN, SHOWN, OUIGO_PAGE), (20, 2, "landing/ouigo/misfiled", SHOWN, SHOWN, RENFE_PAGE),
        (21, 3, "landing/renfe/c", SHOWN, SHOWN, RENFE_MISMATCH), (40, 4, "landing/trainline/d", SHOWN, SHOWN, TRAINLINE_PAGE),
        (40, 4, "landing/trainline/d", SHOWN, SHOWN, TRAINLINE_PAGE), (50, 7, "landing/renfe/e", SHOWN, SHOWN, RENFE_PAGE)]),
    "rendered_cards": ("search_id LONG, card_pos INT, card_text STRING, detail_text STRING, price_text STRING", [
        (5, 0, "Oferta 08:10 Madrid 10:45 Barcelona 2h35", "08:10\r\n Madrid - Atocha \r\n10:45\r\nBarcelona - Sants\r\n40€\r\n2h35", None),
        (5, 0, "Oferta 08:10 Madrid 10:45 Barcelona 2h35", "08:10\r\n Madrid - Atocha \r\n10:45\r\nBarcelona - Sants\r\n40€\r\n2h35", None),
        (6, 0, "09:00 h\n2 horas 30 minutos\n11:30 h", None, "Precio desde 50 €"),
        (6, 1, "21:00 h\n3 horas\n00:00 h", None, "Completo")]),
    "carrier_logos": ("search_id LONG, label_pos INT, alt STRING", [
        (6, 0, "Imagen de Tren. Tipo de tren AVE"), (6, 1, "Imagen de Tren. Tipo de tren AVLO")]),
    "fare_log_lines": ("log_file STRING, line_no LONG, line STRING", [
        ("r.csv", 1, FARE_LOG_HEADER), ("r.csv", 2, f"08:10,Madrid,10:45,Barcelona,2h35,155,1200,Ave,{WEEK},{DAY},Renfe"),
        ("r.csv", 3, f"07:00,Madrid,10:00,Barcelona,3h00,180,45,Alvia,{WEEK},{DAY},Renfe"), ("r.csv", 4, "")]),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("captures"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def values(df, *columns):
    return sorted((tuple(float(r[c]) if isinstance(r[c], Decimal) else r[c] for c in columns) for r in df.collect()), key=repr)


def test_rendered_cards_become_fares(spark, data_dir):
    columns = ("search_id", "card_pos", "departure_time", "departure_station", "arrival_time", "arrival_station",
               "duration_raw", "duration_min_clean", "price", "train_company")
    assert values(jobs.load_rendered_fares(spark, data_dir), *columns) == [
        (5, 0, "08:10", "Madrid", "10:45", "Barcelona", "2h35", 155, 40.0, "Ouigo"),
        (6, 0, "09:00", "Madrid", "11:30", "Sevilla", "2h30", 150, 50.0, "AVE"),
        (6, 1, "21:00", "Madrid", "00:00", "Sevilla", "3h00", 180, None, "AVLO")]


def test_cards_and_labels_keep_page_order(spark, data_dir):
    cards = values(jobs.explode_journey_cards(spark, data_dir), "snapshot_id", "scrapping_web", "card_pos")
    assert cards == [(10, "Ouigo", 0), (10, "Ouigo", 1), (20, "Renfe", 0), (20, "Renfe", 1), (21, "Renfe", 0),
                     *[(40, "Trainline", i) for i in range(4)]]
    assert values(jobs.extract_carrier_labels(spark, data_dir), "snapshot_id", "label_pos", "train_company") == [
        (20, 0, "AVE"), (20, 1, "Alvia"), (21, 0, "AVE"), (21, 1, "AVLO")]


def test_site_jobs_follow_the_search_not_the_folder(spark, data_dir):
    assert values(jobs.renfe_page_fares(spark, data_dir), "snapshot_id", "price") == [(20, 1234.5), (20, 45.0)]
    assert values(jobs.ouigo_page_fares(spark, data_dir), "snapshot_id", "price") == [(10, 37.5), (10, None)]
    assert values(jobs.trainline_page_fares(spark, data_dir), "snapshot_id", "price") == [(40, 1234.5), (40, 63.15)]


def test_coverage_and_yield(spark, data_dir):
    assert values(jobs.route_site_coverage(spark, data_dir), "scrapping_web", "destination", "searches", "fares", "priced") == [
        ("Ouigo", "Barcelona", 2, 3, 2), ("Renfe", "Barcelona", 2, 2, 2), ("Renfe", "Sevilla", 2, 2, 1), ("Trainline", "Barcelona", 1, 2, 2)]
    assert values(jobs.search_yield_by_site(spark, data_dir), "scrapping_web", "pages", "mean_cards", "mean_fares", "max_cards") == [
        ("Ouigo", 1, 2.0, 2.0, 2), ("Renfe", 2, 1.5, 1.0, 2), ("Trainline", 1, 4.0, 2.0, 4)]
    assert values(jobs.unpriced_share_by_lead(spark, data_dir), "scrapping_web", "lead_days", "n", "unpriced", "share") == [
        ("Ouigo", 1, 2, 1, 0.5), ("Renfe", 7, 2, 0, 0.0), ("Trainline", 7, 2, 0, 0.0)]
    assert values(jobs.scrape_health_by_day(spark, data_dir), "scrapping_web", "captured", "without_fares", "fares", "no_price") == [
        ("Ouigo", 2, 0, 3, 1), ("Renfe", 3, 1, 4, 1), ("Trainline", 1, 0, 2, 0)]


def test_sources_are_compared_and_joined(spark, data_dir):
    gap = values(jobs.channel_gap_from_captures(spark, data_dir), "departure_station", "arrival_station", "pairs", "mean_gap")
    assert gap == [("Madrid", "Barcelona", 1, 63.15 - 1234.5)]
    assert values(jobs.log_capture_reconcile(spark, data_dir), "departure_time", "log_price", "page_price", "diff") == [
        ("08:10", 1200.0, 1234.5, -34.5)]
    report = values(jobs.lead_time_report_all_sources(spark, data_dir), "arrival_station", "lead_days", "n", "min_price", "max_price")
    assert report == [("Barcelona", 1, 1, 37.5, 37.5), ("Barcelona", 7, 7, 40.0, 1234.5), ("Sevilla", 7, 1, 50.0, 50.0)]


def test_fare_table_tags_sources_and_keeps_quarantine(spark, data_dir, scratch_dir):
    table = jobs.build_fare_table(spark, data_dir, scratch_dir)
    assert {r["source"]: r["count"] for r in table.groupBy("source").count().collect()} == {"log": 2, "page": 6, "rendered": 3}
    assert values(jobs.fare_table.read_fare_table(spark, scratch_dir, "quarantine"), "line_no", "reason") == [(4, "empty")]
    folder = os.path.join(scratch_dir, "log_import")
    assert jobs.import_fare_logs(spark, data_dir, folder).count() == 2
    assert values(jobs.fare_store.read_runs(spark, folder, "files"), "log_file", "accepted", "rejected") == [("r.csv", 2, 1)]


def test_report_counts_a_fare_of_several_sources_once(spark, data_dir, scratch_dir):
    report = jobs.price_analysis_report(spark, data_dir, scratch_dir)
    lead = values(report.where("section = 'lead'"), "arrival_station", "lead_days", "n", "mean_price")
    assert lead == [("Barcelona", 1, 1, 37.5), ("Barcelona", 7, 5, pytest.approx((1200 + 45 + 63.15 + 1234.5 + 40) / 5)), ("Sevilla", 7, 1, 50.0)]
    period = values(report.where("section = 'period'"), "scrapping_web", "period", "n", "euros_per_minute")
    assert period == [("Ouigo", "morning", 2, 77.5 / 310), ("Renfe", "morning", 3, 1295 / 485),
                      ("Trainline", "evening", 1, 1234.5 / 110), ("Trainline", "morning", 1, 63.15 / 155)]
    assert values(report.where("section = 'channel'"), "scrapping_web", "n", "mean_price", "mean_gap") == [
        ("Renfe", 1, 1200.0, pytest.approx(63.15 - 1200))]
