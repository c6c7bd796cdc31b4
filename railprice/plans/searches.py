"""The search plan, search runs and page deliveries.

The route plan is a small fixed table; it expands into the daily search grid, which
is compared with the searches that actually ran. Delivery checks read only the
metadata columns of the page table, never the HTML, so they stay cheap at any size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.functions.text import utrim
from railprice.session import broadcast_if_small

FIRST_CAPTURE_DAY = dt.date(2025, 1, 1)
LAST_CAPTURE_DAY = dt.date(2026, 12, 30)
DEFAULT_LEADS = (1, 7, 14, 30)
GRID_KEY = ["scrapping_web", "origin", "destination", "scrapping_date", "lead_days"]


def build_search_grid(route_plan: DataFrame, first_day: dt.date = FIRST_CAPTURE_DAY,
                      last_day: dt.date = LAST_CAPTURE_DAY) -> DataFrame:
    """One search per capture day, site, route and lead time of every active plan.

    Plans listed twice add no rows. The plan table is tiny, so it is spread over the
    cluster before each plan row expands into its days."""
    start = F.greatest(F.col("first_date"), F.lit(first_day))
    end = F.least(F.coalesce(F.col("last_date"), F.lit(last_day)), F.lit(last_day))
    leads = F.array_distinct(F.coalesce(F.col("lead_days"),
                                        F.array(*[F.lit(x) for x in DEFAULT_LEADS])))
    sc = route_plan.sparkSession.sparkContext
    plans = route_plan.repartition(sc.defaultParallelism, "plan_id")
    grid = (plans.where(start <= end)
            .select("scrapping_web", "origin", "destination",
                    F.explode(F.sequence(start, end)).alias("scrapping_date"), leads.alias("_leads"))
            .select("scrapping_web", "origin", "destination", "scrapping_date",
                    F.explode("_leads").alias("lead_days"))
            .where(F.col("lead_days").isNotNull())
            .distinct())
    return grid.withColumn("departure_date", F.date_add("scrapping_date", F.col("lead_days")))


BUILD_SEARCH_GRID_SQL = """
WITH p AS (
    SELECT scrapping_web, origin, destination,
           greatest(first_date, DATE '2025-01-01') AS s,
           least(coalesce(last_date, DATE '2026-12-30'), DATE '2026-12-30') AS e,
           list_distinct(coalesce(lead_days, [1, 7, 14, 30])) AS leads
    FROM route_plan
), d AS (
    SELECT scrapping_web, origin, destination, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS scrapping_date, leads
    FROM p WHERE s <= e
), l AS (
    SELECT scrapping_web, origin, destination, scrapping_date, unnest(leads) AS lead_days FROM d
)
SELECT DISTINCT scrapping_web, origin, destination, scrapping_date, CAST(lead_days AS INTEGER) AS lead_days,
       CAST(scrapping_date + CAST(lead_days AS INTEGER) AS DATE) AS departure_date
FROM l WHERE lead_days IS NOT NULL
"""


def ok_runs(search_log: DataFrame) -> DataFrame:
    return (search_log.where(F.col("status") == "ok")
            .select("scrapping_web", utrim(F.col("origin")).alias("origin"),
                    utrim(F.col("destination")).alias("destination"), "scrapping_date", "lead_days"))


def missing_captures(grid: DataFrame, search_log: DataFrame) -> DataFrame:
    """Planned searches without a successful run."""
    return grid.join(ok_runs(search_log), GRID_KEY, "left_anti")


MISSING_CAPTURES_SQL = "WITH grid AS (" + BUILD_SEARCH_GRID_SQL + """)
SELECT * FROM grid g WHERE NOT EXISTS (
    SELECT 1 FROM search_log s
    WHERE s.status = 'ok' AND s.scrapping_web = g.scrapping_web AND trim(s.origin) = g.origin
      AND trim(s.destination) = g.destination AND s.scrapping_date = g.scrapping_date
      AND s.lead_days = g.lead_days)
"""


def daily_capture_coverage(search_log: DataFrame, page_snapshots: DataFrame,
                           rendered_cards: DataFrame) -> DataFrame:
    """Per capture day and site: searches run, succeeded, failed, and those that
    delivered a page or rendered cards."""
    with_page = page_snapshots.select("search_id").where(F.col("search_id").isNotNull()).distinct() \
        .withColumn("_page", F.lit(True))
    with_cards = rendered_cards.select("search_id").distinct().withColumn("_cards", F.lit(True))
    df = (search_log.select("search_id", "scrapping_date", "scrapping_web", "status")
          .join(with_page, "search_id", "left").join(with_cards, "search_id", "left"))
    ok = F.col("status") == "ok"
    page = F.coalesce(F.col("_page"), F.lit(False))
    cards = F.coalesce(F.col("_cards"), F.lit(False))
    g = df.groupBy("scrapping_date", "scrapping_web").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(ok).alias("ok"),
        F.count_if(~ok).alias("failed"),
        F.count_if(ok & page).alias("with_page"),
        F.count_if(ok & cards).alias("with_rendered"),
        F.count_if(ok & (page | cards)).alias("_captured"))
    return g.withColumn("uncaptured", F.col("ok") - F.col("_captured")).drop("_captured")


DAILY_CAPTURE_COVERAGE_SQL = """
SELECT s.scrapping_date, s.scrapping_web, count(*) AS searches,
       count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status <> 'ok') AS failed,
       count(*) FILTER (WHERE status = 'ok' AND p.search_id IS NOT NULL) AS with_page,
       count(*) FILTER (WHERE status = 'ok' AND r.search_id IS NOT NULL) AS with_rendered,
       count(*) FILTER (WHERE status = 'ok') - count(*) FILTER (WHERE status = 'ok' AND (p.search_id IS NOT NULL OR r.search_id IS NOT NULL)) AS uncaptured
FROM search_log s
LEFT JOIN (SELECT DISTINCT search_id FROM page_snapshots) p ON p.search_id = s.search_id
LEFT JOIN (SELECT DISTINCT search_id FROM rendered_cards) r ON r.search_id = s.search_id
GROUP BY ALL
"""


def rerun_searches(search_log: DataFrame) -> DataFrame:
    """Searches run more than once for the same site, route, capture day and lead.
    A group is one search's reruns, so collecting its ids stays small."""
    df = search_log.select("search_id", "scrapping_web", utrim(F.col("origin")).alias("origin"),
                           utrim(F.col("destination")).alias("destination"), "scrapping_date",
                           "lead_days", "started_at", "status")
    return (df.groupBy(*GRID_KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "ok").alias("ok_runs"),
        F.min("started_at").alias("first_started_at"),
        F.sort_array(F.collect_list("search_id")).alias("search_ids"))
        .where(F.col("runs") > 1))


RERUN_SEARCHES_SQL = r"""
SELECT scrapping_web, trim(origin) AS origin, trim(destination) AS destination, scrapping_date, lead_days,
       count(*) AS runs, count(*) FILTER (WHERE status = 'ok') AS ok_runs, min(started_at) AS first_started_at,
       list_sort(list(search_id)) AS search_ids
FROM search_log GROUP BY ALL HAVING count(*) > 1
"""


def calendar_mismatch_searches(search_log: DataFrame) -> DataFrame:
    """Searches whose stored travel day is not capture day plus lead."""
    expected = F.date_add("scrapping_date", F.col("lead_days"))
    return (search_log.where(F.col("departure_date") != expected)
            .select("search_id", "scrapping_web", expected.alias("expected_date"), "departure_date",
                    F.datediff("departure_date", expected).cast("int").alias("offset_days")))


CALENDAR_MISMATCH_SEARCHES_SQL = """
SELECT search_id, scrapping_web, CAST(scrapping_date + lead_days AS DATE) AS expected_date, departure_date,
       CAST(departure_date - CAST(scrapping_date + lead_days AS DATE) AS INTEGER) AS offset_days
FROM search_log WHERE departure_date <> CAST(scrapping_date + lead_days AS DATE)
"""


def _page_meta(page_snapshots: DataFrame) -> DataFrame:
    """Page metadata once per delivered row, without the HTML column."""
    return page_snapshots.select("snapshot_id", "search_id", "file_path", "captured_at", "landed_at").distinct()


def search_capture_latency(search_log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Median and longest time from a search's start to its page capture, in seconds, per
    site and capture day. Each page counts once; searches without a start are left out."""
    seconds = F.expr("CAST(CAST(captured_at - started_at AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    return (snapshots.select("snapshot_id", "search_id", "captured_at").dropDuplicates(["snapshot_id"])
            .join(search_log.select("search_id", "scrapping_web", "scrapping_date", "started_at"), "search_id")
            .withColumn("seconds", seconds).where(F.col("seconds").isNotNull())
            .groupBy("scrapping_web", "scrapping_date")
            .agg(F.count(F.lit(1)).alias("pages"), F.median("seconds").alias("median_seconds"),
                 F.max("seconds").alias("max_seconds")))


def late_landings(page_snapshots: DataFrame) -> DataFrame:
    """Pages that reached the landing area on a later day than their capture."""
    meta = _page_meta(page_snapshots)
    lag = F.datediff(F.to_date("landed_at"), F.to_date("captured_at"))
    return (meta.where(lag > 0)
            .select("snapshot_id", "search_id", "captured_at", "landed_at", lag.cast("int").alias("lag_days")))


LATE_LANDINGS_SQL = """
SELECT DISTINCT snapshot_id, search_id, captured_at, landed_at,
       CAST(CAST(landed_at AS DATE) - CAST(captured_at AS DATE) AS INTEGER) AS lag_days
FROM page_snapshots WHERE CAST(landed_at AS DATE) > CAST(captured_at AS DATE)
"""


def duplicate_snapshots(page_snapshots: DataFrame) -> DataFrame:
    """Pages delivered more than once and how many distinct versions they have.

    Rows are compared by a digest of all six columns, so the HTML itself is never
    shuffled."""
    exact = [F.col(c).cast("string") for c in page_snapshots.columns]
    # As an array, a null differs from an empty text and fields cannot run together.
    digest = F.sha2(F.to_json(F.array(*exact)), 256)
    return (page_snapshots.select("snapshot_id", digest.alias("_digest"))
            .groupBy("snapshot_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_digest").alias("versions"))
            .where(F.col("copies") > 1))


DUPLICATE_SNAPSHOTS_SQL = """
SELECT snapshot_id, count(*) AS copies,
       count(DISTINCT md5(concat_ws('|', coalesce(CAST(search_id AS VARCHAR), '~'), coalesce(file_path, '~'),
             coalesce(CAST(captured_at AS VARCHAR), '~'), coalesce(CAST(landed_at AS VARCHAR), '~'), coalesce(html, '~')))) AS versions
FROM page_snapshots GROUP BY snapshot_id HAVING count(*) > 1
"""


def resolve_stations(requests: DataFrame, suggestions: DataFrame) -> DataFrame:
    """For each request, the first suggestion in list order whose label matches the
    request's pattern (ties by typed text); NULL when none matches.

    Both lookup tables are small and fixed; the suggestions side is broadcast after
    a size check, and the regular-expression condition runs on the joined pairs of
    one site only."""
    cand = broadcast_if_small(suggestions.select(
        F.col("scrapping_web").alias("_web"), "query_text", "candidate_pos", "label"))
    cond = ((F.col("scrapping_web") == F.col("_web"))
            & F.lower(F.col("query_text")).startswith(F.lower(F.col("city")))
            & F.regexp_like(F.col("label"), F.col("pattern")))
    best = F.min_by(F.struct("label", "candidate_pos"), F.struct("candidate_pos", "query_text"))
    return (requests.join(cand, cond, "left")
            .groupBy("request_id", "scrapping_web", "city")
            .agg(best.alias("_best"))
            .select("request_id", "scrapping_web", "city",
                    F.col("_best.label").alias("label"),
                    F.col("_best.candidate_pos").alias("candidate_pos")))


RESOLVE_STATIONS_SQL = """
WITH m AS (
    SELECT r.request_id, s.label, s.candidate_pos, s.query_text
    FROM station_requests r JOIN station_suggestions s
      ON s.scrapping_web = r.scrapping_web AND starts_with(lower(s.query_text), lower(r.city))
     AND regexp_matches(s.label, r.pattern)
), b AS (
    SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY candidate_pos, query_text) = 1
)
SELECT r.request_id, r.scrapping_web, r.city, b.label, b.candidate_pos
FROM station_requests r LEFT JOIN b ON b.request_id = r.request_id
"""


def search_routes(search_log: DataFrame) -> DataFrame:
    """Searches with their requested route trimmed."""
    return search_log.select("search_id", "scrapping_web", utrim(F.col("origin")).alias("origin"),
                             utrim(F.col("destination")).alias("destination"), "scrapping_date")


def route_site_coverage(search_log: DataFrame, fares_by_search: DataFrame) -> DataFrame:
    """Per site and requested route: searches, capture-day range, fare rows and
    priced rows from pages and rendered cards (``fares_by_search`` carries
    ``search_id`` and ``price``)."""
    s = search_routes(search_log)
    per_route = s.groupBy("scrapping_web", "origin", "destination").agg(
        F.count(F.lit(1)).alias("searches"),
        F.min("scrapping_date").alias("first_day"), F.max("scrapping_date").alias("last_day"))
    per_search = fares_by_search.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("_f"), F.count("price").alias("_p"))
    fares = (s.select("search_id", "scrapping_web", "origin", "destination")
             .join(per_search, "search_id")
             .groupBy("scrapping_web", "origin", "destination")
             .agg(F.sum("_f").alias("fares"), F.sum("_p").alias("priced")))
    return (per_route.join(fares, ["scrapping_web", "origin", "destination"], "left")
            .select("scrapping_web", "origin", "destination", "searches", "first_day", "last_day",
                    F.coalesce("fares", F.lit(0)).cast("bigint").alias("fares"),
                    F.coalesce("priced", F.lit(0)).cast("bigint").alias("priced")))


def search_yield_by_site(audit: DataFrame, search_log: DataFrame) -> DataFrame:
    """Cards and fares per successfully parsed page, per site and route."""
    s = search_routes(search_log).select("search_id", "origin", "destination")
    return (audit.where(F.col("status") == "ok").join(s, "search_id")
            .groupBy("scrapping_web", "origin", "destination")
            .agg(F.count(F.lit(1)).alias("pages"), F.avg("n_cards").alias("mean_cards"),
                 F.avg("n_fares").alias("mean_fares"), F.max("n_cards").alias("max_cards")))


def unpriced_share_by_lead(page_fares: DataFrame) -> DataFrame:
    """Share of listed journeys shown without a price, per site and lead time."""
    lead = F.datediff("departure_date", "scrapping_date").cast("int")
    return (page_fares.withColumn("lead_days", lead)
            .groupBy("scrapping_web", "lead_days")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("price").isNull()).alias("unpriced"))
            .withColumn("share", F.col("unpriced") / F.col("n")))


def scrape_health_by_day(search_log: DataFrame, captured_ids: DataFrame, fares_by_search: DataFrame) -> DataFrame:
    """Per site and capture day: captured searches, those without any fare, and how many fares
    lack each field. A site that changes its pages shows as a sudden rise.

    ``captured_ids`` has the ``search_id`` of every page or rendered card, and
    ``fares_by_search`` the fares taken from them."""
    fields = {"no_departure": "departure_time", "no_arrival": "arrival_time", "no_duration": "duration_min_clean",
              "no_price": "price", "no_carrier": "train_company"}
    per_search = fares_by_search.groupBy("search_id").agg(
        F.count("*").alias("fares"), *[F.count_if(F.col(c).isNull()).alias(name) for name, c in fields.items()])
    counts = ["fares", *fields]
    return (search_log.where("status = 'ok'").select("search_id", "scrapping_web", "scrapping_date")
            .join(captured_ids.select("search_id").distinct(), "search_id", "left_semi")
            .join(per_search, "search_id", "left").groupBy("scrapping_web", "scrapping_date")
            .agg(F.count("*").alias("captured"), F.count_if(F.col("fares").isNull()).alias("without_fares"),
                 *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))
