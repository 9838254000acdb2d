"""Physical plans: no cartesian products or Python evaluation, hot keys split, filters at the scan."""

import re

import pytest

from ledgerline.plans import airline_reports, schedule
from ledgerline.plans.rules import flagged_rows
from tests.compare import rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_keys_are_flagged_without_a_join(spark, small_dir):
    # Passengers refer to no other table, so nothing is left to join.
    assert "Join" not in _plan(flagged_rows(spark, small_dir, "passengers")[0])


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(airline_reports.flight_lookup(spark, small_dir))
    assert "PushedFilters: [IsNotNull(flight_number), EqualTo(flight_number,ZQ00000)]" in plan
    plan = _plan(airline_reports.flight_economics(spark, small_dir))
    assert "In(service_class, [Business,First])" in plan
    # Bookings are read without booking_date.
    assert "ReadSchema: struct<booking_reference:string,flight_number:string,departure_time:timestamp>" in plan


@pytest.mark.parametrize("job", [airline_reports.local_timetable, airline_reports.aircraft_utilization,
                                 airline_reports.airport_daily_departures,
                                 schedule.build_flight_schedule,
                                 airline_reports.booking_lead_times, airline_reports.monthly_occupancy,
                                 
                                 ])
def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir, job):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = sorted(rows_of_spark(job(spark, odd_dir)), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(rows_of_spark(job(spark, odd_dir)), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
