"""The station label catalogue of rendered cards against its DuckDB statement."""

from railprice import jobs
from railprice.operators.rendered import STATION_LABEL_CATALOG_SQL
from tests.compare import assert_matches_sql


def test_station_label_catalog_matches_sql(spark, sf01):
    n = assert_matches_sql(jobs.station_label_catalog(spark, sf01), STATION_LABEL_CATALOG_SQL, sf01)
    assert n > 0


def test_station_label_catalog_on_odd_rows(spark):
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    assert_matches_sql(jobs.station_label_catalog(spark, odd), STATION_LABEL_CATALOG_SQL, odd)
