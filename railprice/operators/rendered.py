"""Browser-rendered card text to fare rows.

When a page was not saved as HTML, the capture kept the text the browser rendered
for each card (and, for Renfe, the page's logo labels). The same site rules apply as
for captured pages; only the input layout differs. All steps key on ``search_id``,
so the card ranking, the label arrays and the search join share one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.functions import text as T
from railprice.operators.fares import conform
from railprice.operators.pages import ok_searches, ouigo_fare_columns, renfe_fare_columns

RENDERED_KEYS = ("search_id", "card_pos")


def rendered_cards_once(rendered_cards: DataFrame) -> DataFrame:
    """Rendered cards with exact repeats removed (a card is keyed by search and position)."""
    return rendered_cards.dropDuplicates(["search_id", "card_pos"])


def search_logo_labels(carrier_logos: DataFrame) -> DataFrame:
    """Per search, its carriers in logo order (absent alt text dropped)."""
    return (carrier_logos.where(F.col("alt").isNotNull())
            .dropDuplicates(["search_id", "label_pos"])
            .groupBy("search_id")
            .agg(F.sort_array(F.collect_list(F.struct("label_pos", T.logo_carrier(F.col("alt"))
                                                          .alias("carrier")))).alias("_labels"))
            .select("search_id", F.col("_labels.carrier").alias("carriers")))


def ouigo_rendered_fares(cards: DataFrame) -> DataFrame:
    lines = T.split_lines(F.col("detail_text"))
    cols = ouigo_fare_columns(F.col("card_text"),
                              lambda i: T.utrim(F.try_element_at(lines, F.lit(i))))
    return conform(cards.where(F.col("scrapping_web") == "Ouigo").withColumns(cols),
                   list(RENDERED_KEYS))


def renfe_rendered_fares(cards: DataFrame, carrier_logos: DataFrame) -> DataFrame:
    """Renfe cards take their search's n-th carrier; a search whose label count
    differs from its card count gives no rows."""
    renfe = cards.where(F.col("scrapping_web") == "Renfe")
    w = Window.partitionBy("search_id")
    ranked = (renfe.withColumn("_rank", F.row_number().over(w.orderBy("card_pos")))
              .withColumn("_cards", F.count(F.lit(1)).over(w)))
    joined = (ranked.join(search_logo_labels(carrier_logos), "search_id")
              .where(F.size("carriers") == F.col("_cards")))
    carrier = F.element_at(F.col("carriers"), F.col("_rank"))
    cols = renfe_fare_columns(F.col("card_text"), F.col("price_text"), carrier)
    return conform(joined.withColumns(cols), list(RENDERED_KEYS))


def load_rendered_fares(rendered_cards: DataFrame, carrier_logos: DataFrame,
                        search_log: DataFrame) -> DataFrame:
    """Fare rows of rendered Ouigo and Renfe cards of successful searches."""
    cards = rendered_cards_once(rendered_cards).join(ok_searches(search_log), "search_id")
    return ouigo_rendered_fares(cards).unionByName(renfe_rendered_fares(cards, carrier_logos))


def station_label_catalog(rendered_cards: DataFrame, search_log: DataFrame) -> DataFrame:
    """Station labels printed on rendered Ouigo cards and the city each reduces to."""
    ouigo = search_log.where(F.col("scrapping_web") == "Ouigo").select("search_id").distinct()
    cards = rendered_cards_once(rendered_cards).join(ouigo, "search_id", "left_semi")
    lines = T.split_lines(F.col("detail_text"))
    labels = F.array(T.utrim(F.try_element_at(lines, F.lit(2))),
                     T.utrim(F.try_element_at(lines, F.lit(4))))
    return (cards.select(F.explode(labels).alias("label"))
            .where(F.col("label").isNotNull() & (F.col("label") != ""))
            .groupBy("label").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("city", T.station_city(F.col("label")))
            .select("label", "city", "n"))


# DuckDB statement of the station label catalogue over views named rendered_cards and
# search_log; the character class is the same Unicode white space that utrim removes.
STATION_LABEL_CATALOG_SQL = r"""
WITH cards AS (
    SELECT DISTINCT search_id, card_pos, detail_text FROM rendered_cards
    WHERE search_id IN (SELECT search_id FROM search_log WHERE scrapping_web = 'Ouigo')
), lines AS (
    SELECT string_split_regex(detail_text, '\r?\n') AS l FROM cards
), labels AS (
    SELECT regexp_replace(l[2], '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS label FROM lines
    UNION ALL
    SELECT regexp_replace(l[4], '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS label FROM lines
)
SELECT label,
       regexp_replace(regexp_replace(label, '-.*$', '', 's'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS city,
       count(*) AS n
FROM labels WHERE label IS NOT NULL AND label <> '' GROUP BY label
"""
