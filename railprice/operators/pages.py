"""Captured result pages to journey cards and fare rows.

Plan, per page:

1. ``parse_pages``: one ``mapInArrow`` pass reads each page once (the only Python
   step) and returns one row per page with its cards as an array of structs and its
   logo labels. The HTML never leaves this narrow stage: later steps shuffle only the
   small parsed rows.
2. ``page_manifest``: the page rows are joined to the ``ok`` searches, which give site,
   dates and the requested stations, and deduplicated by ``snapshot_id``.
3. Page-local rules stay on the page row as array expressions, without a shuffle:
   the cards of the page's own site are selected, the reseller's repeated cards keep
   only their first copy, and operator logos are paired with cards by position when
   the counts agree.
4. ``posexplode`` turns cards into rows, and the site rules become built-in column
   expressions (whole-stage codegen).
"""

from __future__ import annotations

import os
import tempfile
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railprice.functions import text as T
from railprice.operators.fares import conform
from railprice.schema import PRICE_TYPE
from railprice.session import BROADCAST_ROW_LIMIT, spread

CARD_STRUCT = pa.struct([
    ("site", pa.string()), ("card_id", pa.string()), ("card_text", pa.string()),
    ("lines", pa.list_(pa.string())), ("times", pa.list_(pa.string())),
    ("price_text", pa.string()), ("carrier_text", pa.string()), ("fare_text", pa.string()),
])
PARSED_ARROW = pa.schema([
    ("snapshot_id", pa.int64()), ("search_id", pa.int64()), ("has_html", pa.bool_()),
    ("parsed", pa.bool_()),
    ("cards", pa.list_(CARD_STRUCT)), ("labels", pa.list_(pa.string())),
])
PARSED_SCHEMA = (
    "snapshot_id BIGINT, search_id BIGINT, has_html BOOLEAN, parsed BOOLEAN, "
    "cards ARRAY<STRUCT<site: STRING, card_id: STRING, card_text: STRING, lines: ARRAY<STRING>, "
    "times: ARRAY<STRING>, price_text: STRING, carrier_text: STRING, fare_text: STRING>>, "
    "labels ARRAY<STRING>"
)
PAGE_KEYS = ("snapshot_id", "card_pos")
SEARCH_COLUMNS = ["search_id", "scrapping_web", "origin", "destination", "scrapping_date",
                  "lead_days", "departure_date"]
# Pages whose cards a Python worker holds at once. The cards of a page take many times the
# memory of its HTML, and Spark's batches have up to 10,000 pages.
PAGES_AT_ONCE = 64


def _parse_batches(batches):
    from railprice.functions.html_cards import parse_page

    for part in (b.slice(at, PAGES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PAGES_AT_ONCE)):
        cols = part.to_pydict()
        out = {"snapshot_id": cols["snapshot_id"], "search_id": cols["search_id"],
               "has_html": [h is not None for h in cols["html"]],
               "parsed": [], "cards": [], "labels": []}
        for html in cols["html"]:
            if html is None:
                cards, labels, ok = [], [], False
            else:
                cards, labels, ok = parse_page(html)
            out["parsed"].append(ok)
            out["cards"].append(cards)
            out["labels"].append(labels)
        yield pa.RecordBatch.from_pydict(out, schema=PARSED_ARROW)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    The archive is built on the driver and distributed by Spark's file server."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="railprice-pkg-")
    archive = os.path.join(folder, f"railprice_{app}.zip".replace("-", "_"))
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def parse_pages(pages: DataFrame, keep_missing: bool = False) -> DataFrame:
    """One parsed row per page row that has HTML (see module notes); with
    ``keep_missing``, pages without HTML are kept too, with no cards and
    ``has_html`` false.

    Input columns: ``snapshot_id``, ``search_id``, ``html``. A scan with fewer splits
    than the cluster has cores is spread round-robin first, so the parse runs in
    parallel even when pages arrive as a few large files.
    """
    spark = pages.sparkSession
    ship_package(spark)
    if not keep_missing:
        pages = pages.where(F.col("html").isNotNull())
    pages = pages.select("snapshot_id", "search_id", "html")
    return spread(pages).mapInArrow(_parse_batches, PARSED_SCHEMA)


def ok_searches(search_log: DataFrame) -> DataFrame:
    """Successful searches with trimmed requested stations."""
    return (search_log.where(F.col("status") == "ok")
            .select("search_id", "scrapping_web",
                    T.utrim(F.col("origin")).alias("origin"),
                    T.utrim(F.col("destination")).alias("destination"),
                    "scrapping_date", "lead_days", "departure_date"))


def pages_of_site(snapshots: DataFrame, search_log: DataFrame, site: str) -> DataFrame:
    """Pages whose search was run on ``site``, so that no others are parsed. With too many
    searches to broadcast, all pages stay: HTML is not shuffled to find a few."""
    searches = ok_searches(search_log).where(F.col("scrapping_web") == site).select("search_id")
    if searches.limit(BROADCAST_ROW_LIMIT + 1).count() > BROADCAST_ROW_LIMIT:
        return snapshots
    return snapshots.join(F.broadcast(searches), "search_id", "left_semi")


def page_manifest(parsed: DataFrame, search_log: DataFrame) -> DataFrame:
    """Parsed pages, each once, with their search's parameters; the cards are
    narrowed to the search's own site. Pages are deduplicated within their search, so both
    steps share one shuffle. On a stream, this is the state that remembers every page."""
    joined = (parsed.join(ok_searches(search_log), "search_id")
              .dropDuplicates(["search_id", "snapshot_id"]))
    site_cards = F.filter("cards", lambda c: c["site"] == F.col("scrapping_web"))
    return joined.withColumn("site_cards", site_cards)


def _with_positions(cards: Column) -> Column:
    return F.transform(cards, lambda c, i: F.struct(i.alias("card_pos"), c.alias("card")))


def _first_copies(positioned: Column) -> Column:
    """Cards whose ``card_id`` did not occur earlier on the page."""
    return F.filter(
        positioned,
        lambda p, i: ~F.exists(F.slice(positioned, 1, i),
                               lambda q: q["card"]["card_id"].eqNullSafe(p["card"]["card_id"])))


def _logo_labels(labels: Column) -> Column:
    return F.transform(labels, lambda a: T.logo_carrier(a))


def page_cards(manifest: DataFrame) -> DataFrame:
    """One row per card of the page's site, with its 0-based ``card_pos``."""
    return (manifest.select("*", F.posexplode("site_cards").alias("card_pos", "card"))
            .withColumn("card_pos", F.col("card_pos").cast("int")))


def _lines(card: Column, n: int) -> Column:
    return T.utrim(F.try_element_at(card["lines"], F.lit(n)))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def ouigo_fare_columns(card_text: Column, line: callable) -> dict:
    """Fare columns of one Ouigo card from its text and its ``line(i)`` (1-based)."""
    line1 = line(1)
    raw, minutes = T.compact_duration(card_text)
    return {
        "departure_time": F.when(T.is_clock(line1), line1),
        "departure_station": _nonempty(T.station_city(line(2))),
        "arrival_time": T.last_clock_of_several(card_text),
        "arrival_station": _nonempty(T.station_city(line(4))),
        "duration_raw": raw,
        "duration_min_clean": minutes,
        "price": T.parse_price(line(5)),
        "train_company": F.lit("Ouigo"),
    }


def renfe_fare_columns(card_text: Column, fare_text: Column, carrier: Column) -> dict:
    """Fare columns of one Renfe card."""
    raw, minutes = T.spanish_duration(card_text)
    return {
        "departure_time": T.leading_clock(T.utrim(card_text)),
        "departure_station": F.col("origin"),
        "arrival_time": T.last_clock_of_several(card_text),
        "arrival_station": F.col("destination"),
        "duration_raw": raw,
        "duration_min_clean": minutes,
        "price": T.parse_price(T.euro_amount(fare_text)),
        "train_company": carrier,
    }


def _fare_cards(manifest: DataFrame, outer: bool = False) -> DataFrame:
    """One row per card that gives a fare row, with its 0-based ``card_pos`` on the
    page and the page's carriers, chosen per page by array expressions:

    - Ouigo: every card;
    - Renfe: every card when the page has as many logo labels as cards, else none;
    - Trainline: the first copy of each card identity.

    With ``outer``, a page without such cards keeps one row with NULL ``card``.
    """
    site = F.col("scrapping_web")
    positioned = _with_positions(F.col("site_cards"))
    carriers = _logo_labels(F.col("labels"))
    labels_fit = (F.size("site_cards") > 0) & (F.size("site_cards") == F.size(carriers))
    chosen = (F.when(site == "Ouigo", positioned)
              .when(site == "Renfe", F.when(labels_fit, positioned))
              .when(site == "Trainline", _first_copies(positioned)))
    return (manifest.withColumn("carriers", carriers)
            .select("*", (F.explode_outer if outer else F.explode)(chosen).alias("_p"))
            .select("*", F.col("_p.card_pos").cast("int").alias("card_pos"),
                    F.col("_p.card").alias("card"))
            .drop("_p"))


def trainline_fare_columns(card: Column) -> dict:
    """Fare columns of one reseller card."""
    dep = T.utrim(F.try_element_at(card["times"], F.lit(1)))
    arr = T.utrim(F.try_element_at(card["times"], F.lit(2)))
    dep = F.when(T.is_clock(dep), dep)
    arr = F.when(T.is_clock(arr), arr)
    minutes = F.pmod(T.clock_minutes(arr) - T.clock_minutes(dep), F.lit(1440))
    carrier = _nonempty(T.utrim(card["carrier_text"]))
    return {
        "departure_time": dep,
        "departure_station": T.strip_all_stations_suffix(F.col("origin")),
        "arrival_time": arr,
        "arrival_station": T.strip_all_stations_suffix(F.col("destination")),
        "duration_raw": minutes.cast("string"),
        "duration_min_clean": minutes,
        "price": T.parse_price(card["price_text"]),
        "train_company": T.recode_reseller_carrier(carrier),
    }


def page_fare_rows(manifest: DataFrame, keys: tuple = PAGE_KEYS,
                   keep_unpriced: bool = False, outer: bool = False) -> DataFrame:
    """Fare rows of the captured pages of all three sites in one pass.

    Each page row is exploded once into its fare-giving cards, and every fare column
    takes the rule of the row's site (``CASE WHEN`` on the site, so only that site's
    expression is evaluated). One plan reads and parses each page once, where a union
    of three site plans would parse every page three times. The reseller's unpriced
    cards are dropped unless ``keep_unpriced``; operator sites keep theirs.
    """
    cards = _fare_cards(manifest, outer)
    card = F.col("card")
    carrier = F.element_at(F.col("carriers"), F.col("card_pos") + 1)
    by_site = {
        "Ouigo": ouigo_fare_columns(card["card_text"], lambda i: _lines(card, i)),
        "Renfe": renfe_fare_columns(card["card_text"], card["fare_text"], carrier),
        "Trainline": trainline_fare_columns(card),
    }
    site = F.col("scrapping_web")
    cols = {}
    for name in by_site["Ouigo"]:
        expr = None
        for s, rules in by_site.items():
            expr = F.when(site == s, rules[name]) if expr is None else expr.when(site == s, rules[name])
        cols[name] = expr
    fares = conform(cards.withColumns(cols), list(keys))
    if keep_unpriced:
        return fares
    return fares.where((F.col("scrapping_web") != "Trainline") | F.col("price").isNotNull())


def ouigo_page_fares(manifest: DataFrame, keys: tuple = PAGE_KEYS) -> DataFrame:
    """Fares of Ouigo pages: one row per card, unpriced cards kept."""
    return page_fare_rows(manifest.where(F.col("scrapping_web") == "Ouigo"), keys)


def renfe_page_fares(manifest: DataFrame, keys: tuple = PAGE_KEYS) -> DataFrame:
    """Fares of Renfe pages; card n takes logo label n, and a page whose label count
    differs from its card count gives no rows."""
    return page_fare_rows(manifest.where(F.col("scrapping_web") == "Renfe"), keys)


def trainline_first_cards(manifest: DataFrame) -> DataFrame:
    """Reseller cards, first copy per card identity on each page, with ``card_pos``."""
    return _fare_cards(manifest.where(F.col("scrapping_web") == "Trainline"))


def trainline_page_fares(manifest: DataFrame, keys: tuple = PAGE_KEYS,
                         keep_unpriced: bool = False) -> DataFrame:
    """Reseller fares: first copy of each repeated card, carriers recoded, unpriced
    cards dropped (after the first-copy rule)."""
    return page_fare_rows(manifest.where(F.col("scrapping_web") == "Trainline"), keys, keep_unpriced)


def load_page_fares(manifest: DataFrame, keys: tuple = PAGE_KEYS) -> DataFrame:
    """Fares of all captured pages of the three sites, keyed by snapshot and card
    (``keys`` may add manifest columns such as ``search_id``)."""
    return page_fare_rows(manifest, keys)


def listed_page_journeys(manifest: DataFrame) -> DataFrame:
    """Every journey listed on a captured page, sold-out ones included: the fare rows
    of the three sites before the reseller's unpriced cards are dropped."""
    return page_fare_rows(manifest, keep_unpriced=True)


def explode_journey_cards(manifest: DataFrame) -> DataFrame:
    """Every card element of the page's site in document order, repeats included."""
    return page_cards(manifest).select(
        "snapshot_id", "scrapping_web", "card_pos",
        F.col("card.card_id").alias("card_id"), F.col("card.card_text").alias("card_text"))


def extract_carrier_labels(manifest: DataFrame) -> DataFrame:
    """Logo labels of Renfe pages in page order."""
    return (manifest.where(F.col("scrapping_web") == "Renfe")
            .select("snapshot_id", F.posexplode(_logo_labels(F.col("labels")))
                    .alias("label_pos", "train_company"))
            .withColumn("label_pos", F.col("label_pos").cast("int")))


def carrier_label_catalog(manifest: DataFrame, carrier_logos: DataFrame) -> DataFrame:
    """Every carrier label that the sites print, its recoded name and how often it occurs:
    labels of reseller cards, and logos of captured and rendered Renfe pages. A label that
    keeps its name on the reseller's site may be missing from the recode table."""
    site = F.col("scrapping_web")
    labels = (F.when(site == "Trainline", F.transform("site_cards", lambda c: T.utrim(c["carrier_text"])))
              .when(site == "Renfe", _logo_labels(F.col("labels"))))
    logos = carrier_logos.select(F.lit("Renfe").alias("scrapping_web"), T.logo_carrier(F.col("alt")).alias("label"))
    counted = (manifest.select("scrapping_web", F.explode(labels).alias("label")).unionByName(logos)
               .where(F.col("label") != "").groupBy("scrapping_web", "label").agg(F.count(F.lit(1)).alias("n")))
    name = F.when(site == "Trainline", T.recode_reseller_carrier(F.col("label"))).otherwise(F.col("label"))
    return counted.select("scrapping_web", "label", name.alias("train_company"), "n")


def dedup_journeys(manifest: DataFrame) -> DataFrame:
    """Per reseller page and card identity: first position and number of copies."""
    cards = page_cards(manifest.where(F.col("scrapping_web") == "Trainline"))
    return (cards.groupBy("snapshot_id", F.col("card.card_id").alias("card_id"))
            .agg(F.min("card_pos").alias("kept_pos"), F.count(F.lit(1)).alias("copies")))


def audit_carrier_counts(manifest: DataFrame) -> DataFrame:
    """Per Renfe page: cards, logo labels and whether carriers can be attached."""
    n_cards = F.size("site_cards").cast("bigint")
    n_labels = F.size("labels").cast("bigint")
    status = (F.when(n_cards == 0, "empty").when(n_labels != n_cards, "mismatch")
              .otherwise("ok"))
    return (manifest.where(F.col("scrapping_web") == "Renfe")
            .select("snapshot_id", n_cards.alias("n_cards"), n_labels.alias("n_labels"),
                    status.alias("status")))


def page_parse_audit(snapshots: DataFrame, search_log: DataFrame) -> DataFrame:
    """Per distinct page: why it did or did not yield fares (see ``audit_parsed_pages``).
    Pages without HTML go through the parse as empty rows."""
    return audit_parsed_pages(parse_pages(snapshots, keep_missing=True), search_log)


def audit_parsed_pages(parsed: DataFrame, search_log: DataFrame) -> DataFrame:
    """Per distinct parsed page: why it did or did not yield fares, with card and fare counts
    (and the page's ``search_id``).

    The search is attached with a left join, and fare rows are counted from an outer
    explode, so a page without fare cards keeps its row. Deduplication shuffles by
    ``snapshot_id``; the per-page count reuses that partitioning.
    """
    searches = search_log.select(
        "search_id", "scrapping_web", (F.col("status") == "ok").alias("_ok"),
        T.utrim(F.col("origin")).alias("origin"), T.utrim(F.col("destination")).alias("destination"),
        "scrapping_date", "lead_days", "departure_date")
    site_cards = F.filter("cards", lambda c: c["site"] == F.col("scrapping_web"))
    joined = (parsed.dropDuplicates(["snapshot_id"]).join(searches, "search_id", "left")
              .withColumn("site_cards", site_cards)
              .withColumn("_cards", F.size("site_cards").cast("bigint")))
    rows = page_fare_rows(joined, ("snapshot_id", "card_pos", "search_id", "has_html", "_ok", "_cards"),
                          keep_unpriced=True, outer=True)
    is_fare = (F.col("card_pos").isNotNull()
               & ((F.col("scrapping_web") != "Trainline") | F.col("price").isNotNull()))
    per_page = rows.groupBy("snapshot_id").agg(
        F.first("search_id").alias("search_id"), F.first("scrapping_web").alias("scrapping_web"),
        F.first("has_html").alias("_has_html"), F.first("_ok").alias("_ok"),
        F.max("_cards").alias("_cards"), F.count_if(is_fare).alias("_fares"))
    status = (F.when(~F.col("_has_html"), "no_html")
              .when(~F.coalesce(F.col("_ok"), F.lit(False)), "orphan")
              .when(F.coalesce(F.col("_cards"), F.lit(0)) == 0, "no_cards")
              .otherwise("ok"))
    counted = ~status.isin("no_html", "orphan")
    return per_page.select(
        "snapshot_id", "search_id", "scrapping_web", status.alias("status"),
        F.when(counted, F.coalesce("_cards", F.lit(0))).otherwise(0).cast("bigint").alias("n_cards"),
        F.when(counted, F.col("_fares")).otherwise(0).cast("bigint").alias("n_fares"))


__all__ = ["parse_pages", "page_manifest", "ok_searches", "load_page_fares", "PRICE_TYPE"]
