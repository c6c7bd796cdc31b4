"""Site rules on small hand-built result pages (the markup is made up for the test)."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from railprice.functions.html_cards import CardParser, parse_page
from railprice.operators import pages

SEARCH_SCHEMA = ("search_id BIGINT, scrapping_web STRING, origin STRING, destination STRING, "
                 "scrapping_date DATE, lead_days INT, departure_date DATE, status STRING")
PAGE_SCHEMA = "snapshot_id BIGINT, search_id BIGINT, html STRING"
DAY = dt.date(2025, 3, 1)

OUIGO_PAGE = """<html><head><script>var t = "<div role='button' data-testid='e2e_journey-results_journeys_journey-item-9'>";</script></head>
<body><div role="button" data-testid="e2e_journey-results_journeys_journey-item-0"><span>
  <div>08:10</div><div>Madrid - Puerta de Atocha</div>
  <div>10:45</div><div>Barcelona - Sants</div><div>37,50&euro;</div><div>2h35</div>
</span><p>Directo</div>
<div role="button" data-testid="e2e_journey-results_journeys_journey-item-1"><span>
  <div>22:30</div><div>Vitoria-Gasteiz - Dato</div><div>00:20</div><div>Madrid</div>
</span></div>
<div role="button" data-testid="e2e_journey-results_journeys_journey-item-2"><span><div>09:00</div>
</body></html>"""

RENFE_PAGE = """<div class="row selectedTren"><div>08:10 h</div><div>2 horas 35 minutos</div><div>10:45 h</div>
<div class="trenes-enlaces"><img alt="Imagen de Tren. Tipo de tren AVE"></div>
<div class="precio-final">Precio desde 1.234,50 &euro;</div></div>
<div class="row selectedTren"><div>07:00 h</div><div>3 horas</div><div>10:00 h</div>
<div class="trenes-enlaces"><img alt="Imagen de Tren. Tipo de tren Alvia"><img src="x.png"></div>
<div class="precio-final">Precio desde 45&nbsp;€</div></div>"""

RENFE_MISMATCH = """<div class="row selectedTren"><div>07:00 h</div><div>45 minutos</div><div>07:45 h</div>
<div class="trenes-enlaces"><img alt="Imagen de Tren. Tipo de tren AVE"><img alt="Imagen de Tren. Tipo de tren AVLO"></div>
<div class="precio-final">Completo</div></div>"""

TRAINLINE_PAGE = """<ol><li><div data-test="eu-journey-row-a-wrapper"><time>08:10</time><time>10:45</time>
<svg><title>Renfe Ave</title></svg><span data-test="standard-ticket-price">63,15&nbsp;€</span>
<span data-test="standard-ticket-price">70,00 €</span></div>
<li><div data-test="eu-journey-row-a-wrapper"><time>09:00</time><time>11:00</time>
<span data-test="standard-ticket-price">10,00 €</span></div>
<li><div data-test="eu-journey-row-b-wrapper"><time>22:30</time><time>00:20</time>
<svg><title>Renfe</title></svg><span data-test="standard-ticket-price">N/A</span></div>
<li><div data-test="eu-journey-row-c-wrapper"><time>22:30</time><time>00:20</time>
<svg><title>Iryo</title></svg><span data-test="standard-ticket-price">1.234,50 €</span></div></ol>"""


@pytest.fixture(scope="module")
def manifest(spark):
    searches = spark.createDataFrame([
        (1, "Ouigo", "Madrid", "Barcelona", DAY, 1, DAY + dt.timedelta(1), "ok"),
        (2, "Renfe", "Madrid ", "Barcelona", DAY, 7, DAY + dt.timedelta(7), "ok"),
        (3, "Renfe", "Madrid", "Barcelona", DAY, 7, DAY + dt.timedelta(7), "ok"),
        (4, "Trainline", "Madrid Todas", "Barcelona Todas", DAY, 14, DAY + dt.timedelta(14), "ok"),
        (5, "Renfe", "Madrid", "Barcelona", DAY, 30, DAY + dt.timedelta(30), "failed"),
    ], SEARCH_SCHEMA)
    snapshots = spark.createDataFrame([
        (10, 1, OUIGO_PAGE), (20, 2, RENFE_PAGE), (21, 3, RENFE_MISMATCH), (40, 4, TRAINLINE_PAGE),
        (40, 4, TRAINLINE_PAGE), (50, 5, RENFE_PAGE), (60, None, RENFE_PAGE), (70, 2, None),
    ], PAGE_SCHEMA)
    return pages.page_manifest(pages.parse_pages(snapshots), searches).cache()


def by_pos(df):
    return {r["card_pos"]: r for r in df.collect()}


def test_parser_skips_scripts_and_unclosed_cards():
    cards, labels, ok = parse_page(OUIGO_PAGE)
    assert ok and [c["card_id"][-1] for c in cards] == ["0", "1"]
    assert cards[0]["lines"][:2] == ["08:10", "Madrid - Puerta de Atocha"]


def test_ouigo_rules(manifest):
    rows = by_pos(pages.ouigo_page_fares(manifest))
    assert set(rows) == {0, 1}
    first = rows[0]
    assert (first["departure_time"], first["arrival_time"]) == ("08:10", "10:45")
    assert (first["departure_station"], first["arrival_station"]) == ("Madrid", "Barcelona")
    assert first["price"] == Decimal("37.50")
    assert (first["duration_raw"], first["duration_min_clean"]) == ("2h35", 155)
    second = rows[1]
    assert second["departure_station"] == "Vitoria"
    assert second["price"] is None and second["duration_min_clean"] is None
    assert second["train_company"] == "Ouigo"


def test_renfe_rules(manifest):
    fares = pages.renfe_page_fares(manifest)
    assert {r["snapshot_id"] for r in fares.collect()} == {20}
    rows = by_pos(fares)
    assert rows[0]["price"] == Decimal("1234.50") and rows[0]["train_company"] == "AVE"
    assert (rows[0]["duration_raw"], rows[0]["duration_min_clean"]) == ("2h35", 155)
    assert rows[0]["departure_station"] == "Madrid"
    assert rows[1]["price"] == Decimal("45.00") and rows[1]["train_company"] == "Alvia"
    assert (rows[1]["duration_raw"], rows[1]["duration_min_clean"]) == ("3h00", 180)


def test_carrier_audit(manifest):
    audit = {r["snapshot_id"]: r["status"] for r in pages.audit_carrier_counts(manifest).collect()}
    assert audit == {20: "ok", 21: "mismatch"}


def test_trainline_rules(manifest):
    rows = by_pos(pages.trainline_page_fares(manifest))
    assert set(rows) == {0, 3}
    assert rows[0]["price"] == Decimal("63.15") and rows[0]["train_company"] == "AVE"
    assert (rows[0]["departure_station"], rows[0]["arrival_station"]) == ("Madrid", "Barcelona")
    assert rows[3]["duration_min_clean"] == 110 and rows[3]["duration_raw"] == "110"
    assert rows[3]["price"] == Decimal("1234.50") and rows[3]["train_company"] == "Iryo"
    dedup = {r["card_id"]: (r["kept_pos"], r["copies"]) for r in pages.dedup_journeys(manifest).collect()}
    assert dedup["eu-journey-row-a-wrapper"] == (0, 2)


def test_page_audit(spark, manifest):
    snapshots = spark.createDataFrame([(10, 1, OUIGO_PAGE), (50, 5, RENFE_PAGE), (60, None, "x"),
                                       (70, 2, None)], PAGE_SCHEMA)
    searches = spark.createDataFrame([(1, "Ouigo", "Madrid", "Barcelona", DAY, 1, DAY, "ok"),
                                      (5, "Renfe", "Madrid", "Barcelona", DAY, 1, DAY, "failed"),
                                      (2, "Renfe", "Madrid", "Barcelona", DAY, 1, DAY, "ok")], SEARCH_SCHEMA)
    audit = pages.page_parse_audit(snapshots, searches)
    status = {r["snapshot_id"]: (r["status"], r["n_fares"]) for r in audit.collect()}
    assert status == {10: ("ok", 2), 50: ("orphan", 0), 60: ("orphan", 0), 70: ("no_html", 0)}


def test_audit_fare_counts_match_page_fares(spark, sf01):
    from pyspark.sql import functions as F
    from railprice import jobs
    audit = jobs.page_parse_audit(spark, sf01)
    assert audit.count() == audit.select("snapshot_id").distinct().count()
    per_page = {r[0]: r[1] for r in jobs.load_page_fares(spark, sf01).groupBy("snapshot_id").count().collect()}
    counted = {r["snapshot_id"]: r["n_fares"] for r in audit.where(F.col("n_fares") > 0).collect()}
    assert counted == per_page


def test_only_pages_of_the_site_are_parsed(spark):
    """The search decides, whatever folder a page was filed in."""
    snapshots = spark.createDataFrame([(1, 5, "x"), (2, 6, "x"), (3, 7, "x"), (4, None, "x")], PAGE_SCHEMA)
    log = spark.createDataFrame([(i, site, "A", "B", DAY, 1, DAY, "ok") for i, site in ((5, "Renfe"), (6, "Ouigo"), (7, "Renfe"))], SEARCH_SCHEMA)
    assert {r["snapshot_id"] for r in pages.pages_of_site(snapshots, log, "Renfe").collect()} == {1, 3}


def test_a_worker_holds_the_cards_of_few_pages_at_once():
    """Memory follows the pages held together, not the size of Spark's batches."""
    n = 3 * pages.PAGES_AT_ONCE + 5
    batch = pa.RecordBatch.from_pydict({"snapshot_id": list(range(n)), "search_id": [1] * n, "html": [RENFE_PAGE, None] * (n // 2) + [OUIGO_PAGE] * (n % 2)})
    parsed = list(pages._parse_batches([batch, batch.slice(0, 0)]))
    assert max(b.num_rows for b in parsed) <= pages.PAGES_AT_ONCE
    assert [i for b in parsed for i in b["snapshot_id"].to_pylist()] == list(range(n))
    assert [len(c) for b in parsed for c in b["cards"].to_pylist()] == [2, 0] * (n // 2) + [2] * (n % 2)


@pytest.mark.parametrize("page", [
    OUIGO_PAGE, RENFE_PAGE, TRAINLINE_PAGE, RENFE_PAGE + OUIGO_PAGE[:-60], RENFE_PAGE.replace('"', "'"),
    "<!DOCTYPE html><!-- <div> > --><p>a &lt; b<p>" + RENFE_PAGE.replace('class="row', 'ID=a class="row') + "<script>",
    RENFE_PAGE.replace("<div>08:10 h", "<style media='x'>div > p </b></style><div title='a > b' hidden>08:10 < h &amp", 1),
])
def test_plain_tags_read_as_by_the_standard_parser(page):
    """Made-up pages, some with broken markup."""
    expected, found = CardParser(), CardParser()
    expected.feed(page)
    expected.close()
    found.read(page)
    cards = [[(c.order, c.site, c.card_id, c.text, c.lines, c.times, c.price_text, c.carrier_text, c.fare_text)
              for c in parser.cards] for parser in (expected, found)]
    assert cards[0] == cards[1] and expected.labels == found.labels
    assert cards[0]
