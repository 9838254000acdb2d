"""What deletes, bookings and loads write, and that other jobs can read it.

Names and codes are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

from ledgerline.plans import airline_reports, maintenance, ticketing
from ledgerline.sources.tables import read_table
from tests.tables import write_tables
from tests.test_jobs_edge_cases import T0, _flight, airline_dir

__all__ = ["airline_dir"]


def test_deleting_a_dentist_without_a_row_takes_the_specialties_too(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "in"), {
        "dentist_specialties": [("GONE", "Clean"), ("LIC1", "Clean")],
        "appointment_treatments": [(1, "Clean", "GONE", 1, Decimal("5.00")), (2, "Other", "GONE", 1, Decimal("5.00"))],
    })
    target = str(tmp_path / "out")
    found = sorted(tuple(r) for r in maintenance.delete_dentists(spark, base, doomed=["GONE"], target=target).collect())
    assert found == [("cascade", "appointment_treatments", "1|Clean|GONE"), ("cascade", "dentist_specialties", "GONE|Clean")]
    assert [tuple(r) for r in read_table(spark, target, "dentist_specialties").collect()] == [("LIC1", "Clean")]
    assert [r["appointment_id"] for r in read_table(spark, target, "appointment_treatments").collect()] == [2]


def test_flights_of_an_aircraft_without_a_row_block_its_delete(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "in"), {"flightschedule": [_flight("F1", T0, reg="r9"), _flight("F1", T0, hours=3, reg="r9")]})
    target = str(tmp_path / "out")
    found = [tuple(r) for r in maintenance.delete_aircraft(spark, base, doomed=["r9"], target=target).collect()]
    assert found == [("blocker", "flightschedule", "F1|2026-05-01 08:00:00")] * 2
    assert not os.path.exists(target)


def test_flights_added_between_two_runs_get_one_booking_each(spark, tmp_path):
    target = str(tmp_path / "out")
    flights = [_flight(f"F{i}", T0) for i in (2, 3)]
    first = write_tables(spark, str(tmp_path / "first"), {"flightschedule": flights})
    ticketing.generate_bookings(spark, first, target=target)
    second = write_tables(spark, str(tmp_path / "second"), {"flightschedule": [_flight("F1", T0), *flights, _flight("F9", T0)]})
    ticketing.generate_bookings(spark, second, target=target)
    stored = read_table(spark, target, "reservations", distinct=False).collect()
    assert sorted(r["flight_number"] for r in stored) == ["F1", "F2", "F3", "F9"]
    assert len({r["booking_reference"] for r in stored}) == 4


def test_manifest_lists_each_ticket_with_its_passenger_and_flight(spark, airline_dir):
    rows = {r["passport_number"]: r for r in airline_reports.passenger_manifest(spark, airline_dir).collect()}
    assert {p for p in rows if p} >= {"111", "222", "333"}
    assert rows["111"]["booking_reference"] == "BK1" and rows["111"]["flight_number"] == "F1"
    assert rows["111"]["seat_number"] == "1A"


def test_monthly_fares_add_up_to_the_flights_revenue(spark, airline_dir):
    got = {(r["month"], r["service_class"]): (r["flights"], r["revenue"]) for r in airline_reports.fare_revenue_by_month(spark, airline_dir).collect()}
    assert got == {("2026-05", "First"): (2, Decimal("200.00")), ("2026-05", "Business"): (2, Decimal("50.00"))}
