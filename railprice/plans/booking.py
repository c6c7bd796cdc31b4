"""When to book: simple rules tried on past fares, and a model of the chance of a lower price."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railprice.functions.text import clock_hour
from railprice.operators.fares import exact_mean, lead_days
from railprice.operators.joins import join_group_stats
from railprice.plans.trajectory import DAILY_PRICES_SQL, JOURNEY_SITE, daily_journey_prices
from railprice.schema import ROUTE
from railprice.session import materialize
from railprice.sources import fare_store

BOOKING_LEADS = (1, 7, 14, 30)


def booking_rule_backtest(fares: DataFrame) -> DataFrame:
    """What always booking 30, 14, 7 or 1 days ahead would have cost, per route and site.

    Only journeys with a price at all four leads count, so every rule faces the same ones. The
    best price of a journey is the lowest of its four."""
    at = {lead: F.min(F.when(F.col("_lead") == lead, F.col("price"))) for lead in BOOKING_LEADS}
    journeys = (daily_journey_prices(fares).withColumn("_lead", lead_days())
                .where(F.col("_lead").isin(*BOOKING_LEADS)).groupBy(*JOURNEY_SITE)
                .agg(*[price.alias(f"_{lead}") for lead, price in at.items()])
                .dropna(subset=[f"_{lead}" for lead in BOOKING_LEADS]))
    bought = F.array(*[F.struct(F.lit(lead).alias("lead_days"), F.col(f"_{lead}").alias("_paid")) for lead in BOOKING_LEADS])
    over = F.col("_paid") - F.col("_best")
    return (journeys.withColumn("_best", F.least(*[f"_{lead}" for lead in BOOKING_LEADS]))
            .select(*ROUTE, "scrapping_web", "_best", F.inline(bought))
            .groupBy(*ROUTE, "scrapping_web", "lead_days")
            .agg(F.count("*").alias("journeys"), exact_mean("_paid").alias("mean_paid"), exact_mean(over).alias("mean_overpaid"),
                 F.max(over).cast("decimal(11,2)").alias("max_overpaid"),
                 F.avg((over == 0).cast("int")).alias("best_share")))


BOOKING_RULE_BACKTEST_SQL = DAILY_PRICES_SQL + """, chosen AS (
    SELECT *, (departure_date - scrapping_date)::INT AS lead_days, min(price) OVER w AS best, count(*) OVER w AS n
    FROM daily WHERE departure_date - scrapping_date IN (1, 7, 14, 30)
    WINDOW w AS (PARTITION BY departure_station, arrival_station, departure_date, departure_time, train_company, scrapping_web)
)
SELECT departure_station, arrival_station, scrapping_web, lead_days, count(*) AS journeys,
       sum(price)::DOUBLE / count(*) AS mean_paid, sum(price - best)::DOUBLE / count(*) AS mean_overpaid,
       max(price - best) AS max_overpaid, avg((price = best)::INT) AS best_share
FROM chosen WHERE n = 4 GROUP BY ALL
"""

MODEL_SPLIT = dt.date(2026, 7, 1)
MARKET = [*ROUTE, "scrapping_web", "train_company"]
FEATURES = ["lead", "hour", "weekday", "seen", "to_lowest", "to_highest", "to_last", "to_usual", "to_later", "drop_share"]


def booking_history(fares: DataFrame) -> DataFrame:
    """Every daily journey price with what was known that day: the journey's earlier prices
    and the calendar."""
    so_far = Window.partitionBy(*JOURNEY_SITE).orderBy("scrapping_date").rowsBetween(Window.unboundedPreceding, 0)
    onwards = Window.partitionBy(*JOURNEY_SITE).orderBy("scrapping_date")
    price = F.col("price").cast("double")

    def ratio(other: Column) -> Column:
        return F.coalesce(F.try_divide(price, other.cast("double")), F.lit(1.0))
    return daily_journey_prices(fares).select(
        *JOURNEY_SITE, "scrapping_date", "price", lead_days().alias("lead_days"), lead_days().cast("double").alias("lead"),
        F.coalesce(clock_hour(F.col("departure_time")).cast("double"), F.lit(-1.0)).alias("hour"),
        F.weekday("departure_date").cast("double").alias("weekday"), F.count("*").over(so_far).cast("double").alias("seen"),
        ratio(F.min("price").over(so_far)).alias("to_lowest"), ratio(F.max("price").over(so_far)).alias("to_highest"),
        ratio(F.coalesce(F.lag("price").over(onwards), F.col("price"))).alias("to_last"))


def with_outcome(history: DataFrame) -> DataFrame:
    """Prices that have a later capture in ``history``: the lowest later price as ``later``,
    and whether that is lower as ``cheaper_later``."""
    after = Window.partitionBy(*JOURNEY_SITE).orderBy("scrapping_date").rowsBetween(1, Window.unboundedFollowing)
    return (history.withColumn("later", F.min("price").over(after)).where("later IS NOT NULL")
            .withColumn("cheaper_later", F.col("later") < F.col("price")))


def buy_or_wait_model(spark: SparkSession, fares: DataFrame, model_dir: str, split: dt.date = MODEL_SPLIT) -> DataFrame:
    """The chance that a journey's price falls at a later capture, for captures from ``split`` on.

    The model learns from captures before ``split``, whose outcomes also lie before it. It
    compares a price with the journey's earlier ones and with what its market (route, site and
    carrier) used to cost at that lead and afterwards. Saves the model and, in
    ``metrics.json``, its mean squared error beside that of the usual share of falling prices
    per site and lead. Prices without a later capture are left out. Without anything to learn
    from, the probability is a half."""
    history = materialize(booking_history(fares), "booking_history")
    learned = materialize(with_outcome(history.where(F.col("scrapping_date") < F.lit(split))), "booking_outcomes")
    judged = with_outcome(history).where(F.col("scrapping_date") >= F.lit(split))
    fell = F.avg(F.col("cheaper_later").cast("double"))
    overall = learned.agg(fell).first()[0]
    output = [*JOURNEY_SITE, "scrapping_date", "price", "cheaper_later", "drop_probability"]
    if overall is None:
        return judged.withColumn("drop_probability", F.lit(0.5)).select(output)
    usual = learned.groupBy(*MARKET, "lead_days").agg(F.avg("price").alias("_usual"), F.avg("later").alias("_later"))
    share = learned.groupBy("scrapping_web", "lead_days").agg(fell.alias("_share"))

    def prepare(rows: DataFrame) -> DataFrame:
        rows = join_group_stats(join_group_stats(rows, usual, [*MARKET, "lead_days"], "left"),
                                share, ["scrapping_web", "lead_days"], "left")
        return rows.select(
            "*", F.coalesce("_share", F.lit(overall)).alias("drop_share"), F.col("cheaper_later").cast("double").alias("_fell"),
            *[F.coalesce(F.try_divide(F.col("price").cast("double"), F.col(c).cast("double")), F.lit(1.0)).alias(name)
              for c, name in (("_usual", "to_usual"), ("_later", "to_later"))])

    # A regression of 0 and 1 keeps the squared error small, which is what counts here.
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_features"),
                                GBTRegressor(featuresCol="_features", labelCol="_fell", maxIter=20, maxDepth=4,
                                             minInstancesPerNode=20, subsamplingRate=0.7, seed=7)])
    model = pipeline.fit(prepare(learned))
    model.write().overwrite().save(f"{model_dir}/model")
    scored = model.transform(prepare(judged)).withColumn(
        "drop_probability", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction"))))
    scored = materialize(scored.select(*output, "_fell", "drop_share"), "booking_advice")
    errors = scored.agg(F.avg((F.col("drop_probability") - F.col("_fell")) ** 2).alias("error"),
                        F.avg((F.col("drop_share") - F.col("_fell")) ** 2).alias("baseline_error"),
                        F.count("*").alias("scored")).first().asDict()
    fare_store.write_text(spark, f"{model_dir}/metrics.json", json.dumps(errors))
    return scored.select(output)
