"""One function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is the folder holding the capture tables as Parquet (see
``railprice.sources.tables``). The functions only assemble plans; the caller's
action runs them. Shared inputs, such as the validated log fares or the fares
extracted from captured pages, are built by the ``*_fares`` helpers below, so that
every job derives its rows the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railprice.operators import pages, rendered
from railprice.plans import (booking, channels, comparisons, fare_table, lead_time, log_repair, models,
                             page_loads, report, rollups, searches, strategy, timetable, trajectory)
from railprice.session import fresh_dir, materialize
from railprice.schema import FARE_COLUMNS
from railprice.sources import fare_logs, fare_store
from railprice.sources.tables import read_table


# --------------------------------------------------------------------------- inputs

def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_log_lines", ["log_file", "line_no", "line"])


def log_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed rows of the legacy CSV fare logs."""
    return fare_logs.import_fare_logs(log_lines(spark, data_dir))


# ------------------------------------------------------------------- fare-log import

def import_fare_logs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate and type the legacy fare logs. Writes the accepted rows as a fare table under
    ``root`` (a new folder by default), with the quarantined lines and the counts per file
    beside it, and returns the fares."""
    root = root or fresh_dir(spark, "log_import")
    classified = fare_logs.classify_log_lines(log_lines(spark, data_dir)).persist()
    try:
        run = fare_store.write_run(spark, root, fare_logs.import_outputs(classified))
    finally:
        classified.unpersist()
    return fare_store.read_runs(spark, root, "fares", [run])


def log_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: header check and accepted and rejected line counts."""
    return fare_logs.log_file_validation(log_lines(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected log lines per file and reason."""
    return fare_logs.quarantine_reason_counts(log_lines(spark, data_dir))


def repair_fare_history(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Log fares with lost carriers, prices and durations restored, written as a fare table
    (under the shared folder by default) and read back."""
    root = table_root or fresh_dir(spark, "repaired_fares")
    captured = page_fares(spark, data_dir).select(*FARE_COLUMNS).unionByName(
        rendered_fares(spark, data_dir).select(*FARE_COLUMNS))
    repaired = log_repair.repair_fare_history(log_fares(spark, data_dir), captured)
    run = fare_store.write_run(spark, root, {"fares": repaired})
    return fare_store.read_runs(spark, root, "fares", [run])


def recover_misheaded_logs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fares of log files with a misordered header. Adds them to the fares under ``root`` (a
    new folder by default), keeps unread lines in quarantine there, and returns the fares."""
    root = root or fresh_dir(spark, "recovered_logs")
    read = materialize(log_repair.read_misheaded_lines(log_lines(spark, data_dir)), "misheaded_lines")
    run = fare_store.write_run(spark, root, {
        "fares": read.where("reading IS NOT NULL").drop("reason"),
        "quarantine": read.where("reading IS NULL").select("log_file", "line_no", "reason")})
    return fare_store.read_runs(spark, root, "fares", [run])


def repeated_log_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches that were appended to a log more than once."""
    return log_repair.repeated_log_appends(log_fares(spark, data_dir))


# ------------------------------------------------------------------------ lead time

def price_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per route and days before departure."""
    return lead_time.price_by_lead_time(log_fares(spark, data_dir))


def lead_time_curve_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price by days before departure per route and site."""
    return lead_time.lead_time_curve_by_site(log_fares(spark, data_dir))


def best_booking_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest lead time per route."""
    return lead_time.best_booking_lead(log_fares(spark, data_dir))


def departure_hour_lead_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per route, departure hour and lead time."""
    return lead_time.departure_hour_lead_matrix(log_fares(spark, data_dir))


def journey_lead_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium of booking one day ahead over thirty days ahead, per route and site."""
    return lead_time.journey_lead_premium(log_fares(spark, data_dir))


# ------------------------------------------------------------------- comparisons

def price_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per route, site and carrier."""
    return comparisons.price_by_operator(log_fares(spark, data_dir))

def period_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and euros per minute per departure period and site."""
    return comparisons.period_site_summary(log_fares(spark, data_dir))

def weekday_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per weekday of travel, route and site."""
    return comparisons.weekday_price_profile(log_fares(spark, data_dir))

def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-euro price bins per route and site."""
    return comparisons.price_histogram(log_fares(spark, data_dir))

def route_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes ranked by euros per minute."""
    return comparisons.route_value_ranking(log_fares(spark, data_dir))

def cheapest_departure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest departure hour per route."""
    return comparisons.cheapest_departure_hours(log_fares(spark, data_dir))

def carrier_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier shares of distinct journeys per route and site."""
    return comparisons.carrier_share_by_route(log_fares(spark, data_dir))

def cheapest_offer_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest journey per route, travel day and capture day."""
    return comparisons.cheapest_offer_per_trip(log_fares(spark, data_dir))

def cheapest_carrier_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each carrier is the cheapest of a search."""
    return comparisons.cheapest_carrier_frequency(log_fares(spark, data_dir))

def price_rank_within_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every fare within its search result."""
    return comparisons.price_rank_within_search(log_fares(spark, data_dir))

def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares far from their group's median by the MAD score."""
    return comparisons.price_outliers(log_fares(spark, data_dir))


# -------------------------------------------------------------------- trajectory

def fare_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history of every journey on every site."""
    return trajectory.fare_trajectory(log_fares(spark, data_dir))

def journey_price_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and extreme prices of every journey on every site."""
    return trajectory.journey_price_span(log_fares(spark, data_dir))

def price_volatility_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moves between captures per route and site."""
    return trajectory.price_volatility_by_route(log_fares(spark, data_dir))


# ---------------------------------------------------------------------- strategy

def carrier_price_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether carriers on a route move their prices together."""
    return strategy.carrier_price_comovement(log_fares(spark, data_dir))


def return_route_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price difference between the two directions of a route."""
    return strategy.return_route_parity(log_fares(spark, data_dir))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per site, free of changes in the mix."""
    return strategy.like_for_like_price_index(log_fares(spark, data_dir))


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest trip with one change, beside the direct fare."""
    return strategy.cheapest_connections(log_fares(spark, data_dir))


def booking_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What always booking at the same lead would have cost."""
    return booking.booking_rule_backtest(log_fares(spark, data_dir))


def buy_or_wait_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Chance of a lower price at a later capture, learned from earlier log fares."""
    return booking.buy_or_wait_model(spark, log_fares(spark, data_dir),
                                     model_dir or fresh_dir(spark, "buy_or_wait_model"))


# --------------------------------------------------------------------- timetable

def timetable_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred timetable per route and carrier."""
    return timetable.timetable_inference(log_fares(spark, data_dir))

def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures added or dropped at the timetable change."""
    return timetable.timetable_changes(log_fares(spark, data_dir))

def overnight_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys arriving after midnight."""
    return timetable.overnight_journeys(log_fares(spark, data_dir))

def link_shifted_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure clocks linked across small timetable shifts."""
    return timetable.link_shifted_departures(log_fares(spark, data_dir))

def duration_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored durations against the clocks, per site."""
    return timetable.duration_consistency_check(log_fares(spark, data_dir))


# ----------------------------------------------------------------------- rollups

def monthly_route_site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price summary with route and overall roll-ups."""
    return rollups.monthly_route_site_rollup(log_fares(spark, data_dir))

def site_carrier_lead_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price cube over site, carrier and lead time."""
    return rollups.site_carrier_lead_cube(log_fares(spark, data_dir))

def rolling_route_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling mean of each route's daily mean price."""
    return rollups.rolling_route_price_index(log_fares(spark, data_dir))

def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quantiles per route and site."""
    return rollups.price_quantiles_approx(log_fares(spark, data_dir))

def distinct_journeys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct journeys per route and month."""
    return rollups.distinct_journeys_approx(log_fares(spark, data_dir))

def fare_sample_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random review sample of up to 200 fares per route."""
    return rollups.fare_sample_by_route(log_fares(spark, data_dir))


# ----------------------------------------------------------------------- channels

def match_channel_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseller and operator prices paired per journey and capture day."""
    return channels.match_channel_offers(log_fares(spark, data_dir))


def channel_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseller price gap per route and operator site."""
    return channels.channel_price_gap(channels.match_channel_offers(log_fares(spark, data_dir)))


def reseller_markup_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reseller price gap per operator site."""
    return channels.reseller_markup_trend(channels.match_channel_offers(log_fares(spark, data_dir)))


def channel_only_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys listed on only one channel on a capture day."""
    return channels.channel_only_journeys(log_fares(spark, data_dir))


# -------------------------------------------------------------------------- pages

def page_manifest(spark: SparkSession, data_dir: str, site: str | None = None) -> DataFrame:
    """Captured pages parsed once, deduplicated and joined to their ok searches. With
    ``site``, only pages of its searches are parsed."""
    snapshots = read_table(spark, data_dir, "page_snapshots", ["snapshot_id", "search_id", "html"])
    searches = read_table(spark, data_dir, "search_log")
    if site:
        snapshots = pages.pages_of_site(snapshots, searches, site)
    return pages.page_manifest(pages.parse_pages(snapshots), searches)


def page_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rows extracted from all captured pages."""
    return pages.load_page_fares(page_manifest(spark, data_dir))


def price_by_capture_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices by the hour of day at which the result page was captured."""
    snapshots = read_table(spark, data_dir, "page_snapshots", ["snapshot_id", "captured_at"])
    return comparisons.price_by_capture_hour(page_fares(spark, data_dir), snapshots)


def load_page_fares(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the fares of all captured pages to the table under ``root`` (a new folder by
    default), with an account of every page beside them, and return the table."""
    root = root or fresh_dir(spark, "page_fares")
    page_loads.load_pages(spark, read_table(spark, data_dir, "page_snapshots"), read_table(spark, data_dir, "search_log"), root)
    return fare_store.read_runs(spark, root, "fares")


def load_pages_with_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the fares of all captured pages to the table under ``root`` (a new folder by
    default) and return its ledger of landing days."""
    root = root or fresh_dir(spark, "page_fares")
    page_loads.load_pages(spark, read_table(spark, data_dir, "page_snapshots"), read_table(spark, data_dir, "search_log"), root)
    return page_loads.read_ledger(spark, root)


def ouigo_page_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of captured Ouigo pages."""
    return pages.ouigo_page_fares(page_manifest(spark, data_dir, "Ouigo"))


def renfe_page_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of captured Renfe pages."""
    return pages.renfe_page_fares(page_manifest(spark, data_dir, "Renfe"))


def trainline_page_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of captured reseller pages."""
    return pages.trainline_page_fares(page_manifest(spark, data_dir, "Trainline"))


def explode_journey_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey cards of every captured page in document order."""
    return pages.explode_journey_cards(page_manifest(spark, data_dir))


def extract_carrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logo labels of captured Renfe pages."""
    return pages.extract_carrier_labels(page_manifest(spark, data_dir, "Renfe"))


def carrier_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier labels of all sites with their recoded names and counts."""
    return pages.carrier_label_catalog(page_manifest(spark, data_dir), read_table(spark, data_dir, "carrier_logos"))


def dedup_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy and copy count of repeated reseller cards per page."""
    return pages.dedup_journeys(page_manifest(spark, data_dir, "Trainline"))


def audit_carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and logo counts of Renfe pages."""
    return pages.audit_carrier_counts(page_manifest(spark, data_dir, "Renfe"))


def page_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each captured page did or did not yield fares."""
    snapshots = read_table(spark, data_dir, "page_snapshots", ["snapshot_id", "search_id", "html"])
    return pages.page_parse_audit(snapshots, read_table(spark, data_dir, "search_log")).drop("search_id")


# ------------------------------------------------------------------ rendered cards

def rendered_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rows of browser-rendered Ouigo and Renfe cards."""
    return rendered.load_rendered_fares(
        read_table(spark, data_dir, "rendered_cards"),
        read_table(spark, data_dir, "carrier_logos"),
        read_table(spark, data_dir, "search_log"))


def load_rendered_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of rendered Ouigo and Renfe cards."""
    return rendered_fares(spark, data_dir)


def station_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station labels on rendered Ouigo cards and their cities."""
    return rendered.station_label_catalog(read_table(spark, data_dir, "rendered_cards"),
                                          read_table(spark, data_dir, "search_log"))


# ----------------------------------------------------------------------- searches

def build_search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily search grid expanded from the route plan."""
    return searches.build_search_grid(read_table(spark, data_dir, "route_plan"))


def missing_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned searches without a successful run."""
    return searches.missing_captures(build_search_grid(spark, data_dir),
                                     read_table(spark, data_dir, "search_log"))


def daily_capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches run, succeeded and captured per day and site."""
    return searches.daily_capture_coverage(
        read_table(spark, data_dir, "search_log"),
        read_table(spark, data_dir, "page_snapshots", ["search_id"]),
        read_table(spark, data_dir, "rendered_cards", ["search_id"]))


def rerun_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches run more than once."""
    return searches.rerun_searches(read_table(spark, data_dir, "search_log"))


def calendar_mismatch_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches whose travel day is not capture day plus lead."""
    return searches.calendar_mismatch_searches(read_table(spark, data_dir, "search_log"))


def search_capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from search start to page capture per site and day."""
    return searches.search_capture_latency(
        read_table(spark, data_dir, "search_log"),
        read_table(spark, data_dir, "page_snapshots", ["snapshot_id", "search_id", "captured_at"]))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages landed on a later day than captured."""
    return searches.late_landings(read_table(spark, data_dir, "page_snapshots",
                                             ["snapshot_id", "search_id", "file_path",
                                              "captured_at", "landed_at"]))


def duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages delivered more than once."""
    return searches.duplicate_snapshots(read_table(spark, data_dir, "page_snapshots"))


def resolve_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station picked from each site's autocomplete list."""
    return searches.resolve_stations(read_table(spark, data_dir, "station_requests"),
                                     read_table(spark, data_dir, "station_suggestions"))


def route_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and fares per site and requested route."""
    manifest = page_manifest(spark, data_dir)
    page = pages.load_page_fares(manifest, ("search_id",)).select("search_id", "price")
    rend = rendered_fares(spark, data_dir).select("search_id", "price")
    return searches.route_site_coverage(read_table(spark, data_dir, "search_log"),
                                        page.unionByName(rend))


def scrape_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches without fares and fares with missing fields, per site and capture day."""
    page = pages.load_page_fares(page_manifest(spark, data_dir), ("search_id",))
    captured = read_table(spark, data_dir, "page_snapshots", ["search_id"]).unionByName(
        read_table(spark, data_dir, "rendered_cards", ["search_id"]))
    fares = page.unionByName(rendered_fares(spark, data_dir).select(*page.columns))
    return searches.scrape_health_by_day(read_table(spark, data_dir, "search_log"), captured, fares)


def search_yield_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards and fares per parsed page, per site and route."""
    snapshots = read_table(spark, data_dir, "page_snapshots", ["snapshot_id", "search_id", "html"])
    log = read_table(spark, data_dir, "search_log")
    audit = pages.page_parse_audit(snapshots, log)
    return searches.search_yield_by_site(audit, log)


def unpriced_share_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unpriced journeys per site and lead time, from captured pages."""
    return searches.unpriced_share_by_lead(page_fares(spark, data_dir))


# --------------------------------------------------------------- page analyses

def channel_gap_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseller price gap computed from captured pages."""
    return channels.channel_price_gap(channels.match_channel_offers(page_fares(spark, data_dir)))


def log_capture_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose log price differs from the captured page price."""
    return fare_table.log_capture_reconcile(log_fares(spark, data_dir), page_fares(spark, data_dir))


def all_source_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rows of every source with their ``source`` tag, repeats kept."""
    return fare_table.tag_sources(log_fares(spark, data_dir), page_fares(spark, data_dir),
                                  rendered_fares(spark, data_dir))


def lead_time_report_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time price report over logs, captured pages and rendered cards."""
    return fare_table.lead_time_report(all_source_fares(spark, data_dir))


def price_analysis_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lead times, departure periods and the reseller's gap over every fare source, written
    under ``root`` (a new folder by default) as one table per section."""
    return report.price_analysis_report(spark, all_source_fares(spark, data_dir), root or fresh_dir(spark, "price_report"))


def build_fare_table(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Rebuild the fare table from every source into ``table_root`` (a new folder
    under the shared folder by default), keep rejected log lines in quarantine beside it, and
    return it as read back."""
    root = table_root or fresh_dir(spark, "fare_table")
    classified = fare_logs.classify_log_lines(log_lines(spark, data_dir)).persist()
    try:
        fares = fare_table.tag_sources(fare_logs.accepted_fares(classified), page_fares(spark, data_dir),
                                       rendered_fares(spark, data_dir))
        return fare_table.build_fare_table(spark, fares, root, fare_logs.quarantined_lines(classified))
    finally:
        classified.unpersist()


# ------------------------------------------------------------------- fare stores

def append_fares(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the imported log fares twice to a CSV log folder (a new folder under
    the shared folder by default) and read the folder back: every row appears
    twice, since appends never deduplicate."""
    target = folder or fresh_dir(spark, "fare_logs_csv")
    batch = log_fares(spark, data_dir).select(*FARE_COLUMNS)
    fare_store.append_fares(batch, target)
    fare_store.append_fares(batch, target)
    return fare_store.read_fare_csv(spark, target)


def upsert_fare_observations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge log fares, then captured-page fares, into an observation table keyed by
    observation (a new table under the shared folder by default); return the table."""
    target = root or fresh_dir(spark, "fare_observations")
    fare_table.upsert_fare_observations(spark, log_fares(spark, data_dir), target)
    fare_table.upsert_fare_observations(spark, page_fares(spark, data_dir), target)
    return fare_table.read_observations(spark, target)


# ------------------------------------------------------------------------- models

def fare_price_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Price model trained on earlier log fares, scoring later ones."""
    return models.fare_price_model(spark, log_fares(spark, data_dir),
                                   model_dir or fresh_dir(spark, "fare_price_model"))


def sold_out_risk_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Probability that a listed journey is sold out, from captured pages."""
    return models.sold_out_risk_model(spark, pages.listed_page_journeys(page_manifest(spark, data_dir)),
                                      model_dir or fresh_dir(spark, "sold_out_model"))


def route_price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes grouped by the shape of their price-versus-lead curve."""
    return models.route_price_clusters(log_fares(spark, data_dir))
