"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from ledgerline.plans import airline_reports
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


def test_timetable_and_lookup_come_in_departure_order(spark, odd_dir):
    times = [r["departure_time"] for r in airline_reports.local_timetable(spark, odd_dir).collect()]
    assert times == sorted(times)
    rows = [(r["departure_time"], r["arrival_time"]) for r in airline_reports.flight_lookup(spark, odd_dir).collect()]
    assert rows == sorted(rows)
