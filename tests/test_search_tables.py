"""Search-plan and delivery jobs against their DuckDB reference statements."""

import pytest

from railprice import jobs
from railprice.plans import searches
from tests.compare import assert_matches_sql

CASES = [
    (jobs.build_search_grid, searches.BUILD_SEARCH_GRID_SQL),
    (jobs.missing_captures, searches.MISSING_CAPTURES_SQL),
    (jobs.daily_capture_coverage, searches.DAILY_CAPTURE_COVERAGE_SQL),
    (jobs.rerun_searches, searches.RERUN_SEARCHES_SQL),
    (jobs.calendar_mismatch_searches, searches.CALENDAR_MISMATCH_SEARCHES_SQL),
    (jobs.late_landings, searches.LATE_LANDINGS_SQL),
    (jobs.duplicate_snapshots, searches.DUPLICATE_SNAPSHOTS_SQL),
    (jobs.resolve_stations, searches.RESOLVE_STATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert assert_matches_sql(job(spark, sf01), sql, sf01) > 0
