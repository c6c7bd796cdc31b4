"""Helpers shared by the analyses of the fare table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railprice.schema import FARE_COLUMNS, JOURNEY_KEY


def lead_days() -> Column:
    """Days between capture and travel."""
    return F.datediff(F.col("departure_date"), F.col("scrapping_date")).cast("int")


def priced(fares: DataFrame) -> DataFrame:
    """Fare rows that carry a price, with ``lead_days`` added."""
    return fares.where(F.col("price").isNotNull()).withColumn("lead_days", lead_days())


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column as a double: exact decimal sum divided by the count."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def with_carrier_key(fares: DataFrame) -> DataFrame:
    """Carrier case-folded, as journey keys compare it."""
    return fares.withColumn("train_company", F.upper("train_company"))


def keyed_journeys(fares: DataFrame) -> DataFrame:
    """Rows eligible for journey keys: carrier upper-cased, no NULL key column."""
    df = with_carrier_key(fares)
    cond = F.lit(True)
    for c in JOURNEY_KEY:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def conform(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The 11 fare columns in table order with their types, plus ``extra``."""
    from railprice.schema import FARE_SCHEMA
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FARE_SCHEMA.fields]
    return df.select(*cols, *(extra or []))


def with_group_median(hist: DataFrame, keys: list[str], value: str, weight: str,
                       name: str) -> DataFrame:
    """Histogram rows (one per group and distinct ``value``, with row count
    ``weight``) with the group's total count ``_n`` and the exact median of ``value``
    as column ``name``: the value at the middle position, or halfway between the two
    middle values for an even count, as Spark's ``median``.

    Cumulative counts over the histogram locate the middle positions. A window
    partition holds one group's distinct values, never its rows, so a hot group
    costs no more than its number of distinct prices."""
    group = Window.partitionBy(*keys)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (hist.withColumn("_cum", F.sum(weight).over(upto))
         .withColumn("_n", F.sum(weight).over(group)))

    def at(pos):
        covers = (F.col("_cum") - F.col(weight) < pos) & (pos <= F.col("_cum"))
        return F.max(F.when(covers, F.col(value))).over(group)
    return (h.withColumn("_lo", at(F.floor((F.col("_n") + 1) / 2)))
            .withColumn("_hi", at(F.floor(F.col("_n") / 2) + 1))
            .withColumn(name, F.col("_lo") + (F.col("_hi") - F.col("_lo")) * 0.5)
            .drop("_cum", "_lo", "_hi"))


__all__ = ["FARE_COLUMNS", "lead_days", "priced", "exact_mean", "with_carrier_key",
           "keyed_journeys", "conform", "with_group_median"]
