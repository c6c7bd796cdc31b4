"""Each analysis of the log fares against its DuckDB reference statement."""

import pytest


def test_histogram_median_equals_spark_median(spark):
    import random
    from pyspark.sql import functions as F
    from railprice.operators.fares import with_group_median
    rnd = random.Random(7)
    rows = []
    for g, size in enumerate([1, 2, 3, 4, 7, 10, 51]):
        rows += [(g, float(rnd.choice([5, 5, 10, 12.5, 40, 99.99]))) for _ in range(size)]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    got = {r["g"]: (r["_n"], r["m"]) for r in
           with_group_median(hist, ["g"], "v", "w", "m").select("g", "_n", "m").distinct().collect()}
    want = {r["g"]: (r["n"], r["m"]) for r in
            df.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.median("v").alias("m")).collect()}
    assert got == want
