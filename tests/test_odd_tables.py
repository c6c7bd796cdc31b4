"""Every batch job runs over the small tables with NULLs, repeats and repeated keys."""

import os

import pytest

from railprice import jobs
from tests.compare import assert_matches_sql
from railprice.sources import fare_logs

BATCH_JOBS = [
    "import_fare_logs", "log_file_validation", "quarantine_reason_counts", "price_by_lead_time",
    "lead_time_curve_by_site", "best_booking_lead", "departure_hour_lead_matrix", "journey_lead_premium",
    "price_by_operator", "period_site_summary", "weekday_price_profile", "price_histogram",
    "route_value_ranking", "cheapest_departure_hours", "carrier_share_by_route", "cheapest_offer_per_trip",
    "cheapest_carrier_frequency", "price_rank_within_search", "price_outliers", "fare_trajectory",
    "journey_price_span", "price_volatility_by_route", "timetable_inference", "timetable_changes",
    "overnight_journeys", "link_shifted_departures", "duration_consistency_check",
    "monthly_route_site_rollup", "site_carrier_lead_cube", "rolling_route_price_index",
    "price_quantiles_approx", "distinct_journeys_approx", "fare_sample_by_route", "match_channel_offers",
    "channel_price_gap", "reseller_markup_trend", "channel_only_journeys", "load_page_fares",
    "explode_journey_cards", "extract_carrier_labels", "dedup_journeys", "audit_carrier_counts",
    "page_parse_audit", "load_rendered_fares", "station_label_catalog", "build_search_grid",
    "missing_captures", "daily_capture_coverage", "rerun_searches", "calendar_mismatch_searches",
    "late_landings", "duplicate_snapshots", "resolve_stations", "route_site_coverage",
    "search_yield_by_site", "unpriced_share_by_lead", "channel_gap_from_captures",
    "log_capture_reconcile", "lead_time_report_all_sources", "price_by_capture_hour",
    "repair_fare_history", "recover_misheaded_logs", "repeated_log_appends", "carrier_price_comovement",
    "return_route_parity", "like_for_like_price_index", "cheapest_connections", "booking_rule_backtest",
    "buy_or_wait_model", "scrape_health_by_day", "load_pages_with_ledger", "build_fare_table",
    "price_analysis_report",
]


@pytest.fixture(scope="module")
def odd_dir():
    from tests.conftest import data_root
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_runs_on_odd_rows(spark, odd_dir, name):
    getattr(jobs, name)(spark, odd_dir).write.format("noop").mode("overwrite").save()


def test_import_matches_reference_on_odd_rows(spark, odd_dir):
    assert_matches_sql(jobs.import_fare_logs(spark, odd_dir), fare_logs.IMPORT_FARE_LOGS_SQL, odd_dir)
