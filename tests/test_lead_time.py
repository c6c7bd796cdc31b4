import pytest

from railprice import jobs
from railprice.plans import lead_time
from railprice.sources import fare_logs
from tests.compare import assert_matches_sql

CASES = [
    (jobs.import_fare_logs, fare_logs.IMPORT_FARE_LOGS_SQL),
    (jobs.log_file_validation, fare_logs.LOG_FILE_VALIDATION_SQL),
    (jobs.quarantine_reason_counts, fare_logs.QUARANTINE_REASON_COUNTS_SQL),
    (jobs.price_by_lead_time, lead_time.PRICE_BY_LEAD_TIME_SQL),
    (jobs.lead_time_curve_by_site, lead_time.LEAD_TIME_CURVE_BY_SITE_SQL),
    (jobs.best_booking_lead, lead_time.BEST_BOOKING_LEAD_SQL),
    (jobs.departure_hour_lead_matrix, lead_time.DEPARTURE_HOUR_LEAD_MATRIX_SQL),
    (jobs.journey_lead_premium, lead_time.JOURNEY_LEAD_PREMIUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    n = assert_matches_sql(job(spark, sf01), sql, sf01)
    assert n > 0
