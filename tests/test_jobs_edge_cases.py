"""Jobs on small hand-built tables, each holding a row that breaks or bends a rule.

Names, phones and codes here are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerline.plans import airline_reports, maintenance
from ledgerline.plans.rules import flagged_rows
from tests.tables import write_tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 1, 8, 0, tzinfo=UTC)


def _ac(reg, rate=1000):
    return (reg, "Test", 2, 4, rate, 1, 1, ["A", "B"], 2, 3, ["A", "B"])


def _flight(num, dep, hours=2, reg="R1", f=Decimal("100.00"), b=Decimal("50.00")):
    return (num, reg, "AAA", "BBB", dep, dep + dt.timedelta(hours=hours), f, b)


@pytest.fixture()
def airline_dir(spark, tmp_path):
    rows = {
        "aircrafts": [_ac("R1")],
        "airports": [("AAA", "Alpha", "Acity", "Aland", "Europe", "Europe/London"),
                     ("BBB", "Beta", "Bcity", "Bland", "Asia", "Not/AZone")],
        "flightschedule": [_flight("F1", T0), _flight("F2", T0 + dt.timedelta(days=1))],
        "reservations": [("BK1", "F1", T0, dt.datetime(2026, 4, 1)), ("BK2", "F2", T0 + dt.timedelta(days=1), dt.datetime(2026, 4, 2))],
        "reservation_passengers": [
            # Seat 1A sold twice on F1, seat 9Z is not on the aircraft, one ticket has a lower-case class.
            ("BK1", "111", "Aland", "1A", "First"), ("BK1", "222", "Aland", "1A", "First"),
            ("BK1", "333", "Aland", "9Z", "Business"), ("BK1", "444", "Aland", "2A", "business"),
        ],
        "passengers": [(p, "Aland", "Ann", "Test", None, None, None, None, None, None, dt.date(2030, 1, 1))
                       for p in ("111", "222", "333")]
                      + [("444", "A" * 51, "Bo", "Test", None, None, None, None, None, None, dt.date(2026, 1, 1))],
    }
    return write_tables(spark, str(tmp_path), rows)


def test_seat_sold_twice_earns_two_fares_and_fills_one_seat(spark, airline_dir):
    econ = {r["flight_number"]: r for r in airline_reports.flight_economics(spark, airline_dir).collect()}
    assert econ["F1"]["first_class_revenue"] == Decimal("200.00")
    assert econ["F1"]["business_class_revenue"] == Decimal("50.00")
    assert econ["F2"]["revenue"] == Decimal("0.00") and econ["F2"]["cost"] == Decimal("2000.00")
    avail = {r["flight_number"]: r for r in airline_reports.seat_availability(spark, airline_dir).collect()}
    assert avail["F1"]["seats_filled"] == 2 and avail["F1"]["seats_remaining"] == 4
    assert avail["F1"]["route"] == "AAA to BBB"


def test_unknown_zone_gives_null_local_time(spark, airline_dir):
    rows = airline_reports.local_timetable(spark, airline_dir).collect()
    assert all(r["local_arrival_time"] is None for r in rows)
    assert rows[0]["local_departure_time"] == dt.datetime(2026, 5, 1, 9, 0)


def test_profit_summary_on_empty_schedule(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {})
    (row,) = airline_reports.profit_summary(spark, base).collect()
    assert row["total_revenue"] is None and row["total_cost"] is None
    assert row["is_profitable"] == "No, unprofitable"


def _dental_rows():
    d = lambda h1, m1, h2, m2: {"lo": dt.datetime(2026, 3, 2, h1, m1), "hi": dt.datetime(2026, 3, 2, h2, m2)}
    return {
        "dentists": [("Ann", "Test", 5, "LIC1", "555-0001", dt.date(2020, 1, 1)),
                     ("Bo", "Test", 5, "LIC2", "555-0002", dt.date(2020, 1, 1))],
        "treatments": [("Clean", Decimal("50.00"), dt.date(2025, 1, 1), 30),
                       ("Unused", Decimal("80.00"), dt.date(2025, 1, 1), 30)],
        "dentist_specialties": [("LIC1", "Clean"), ("LIC2", "Clean"), ("LIC1", "Unused")],
        "appointments": [
            (1, "P1", "LIC1", "Clean", d(9, 0, 9, 30), False, False),
            (2, "P2", "LIC1", "Clean", d(9, 30, 10, 0), False, False),   # touches 1: no conflict
            (3, "P3", "LIC2", "Clean", d(11, 0, 12, 0), False, False),
            (4, "P3", "LIC1", "Clean", d(11, 30, 11, 45), False, False),  # patient P3 held by two dentists
        ],
        "appointment_treatments": [(1, "Clean", "LIC1", 1, Decimal("50.00")), (1, "Unused", "LIC1", 0, Decimal("0.00"))],
    }


@pytest.fixture()
def dental_dir(spark, tmp_path):
    return write_tables(spark, str(tmp_path), _dental_rows())


def test_unused_treatment_delete_cascades_and_is_written(spark, dental_dir, tmp_path):
    target = str(tmp_path / "out")
    found = {(r["effect"], r["table_name"], r["row_text"])
             for r in maintenance.delete_treatments(spark, dental_dir, doomed=["Unused"], target=target).collect()}
    assert found == {("cascade", "treatments", "Unused"), ("cascade", "dentist_specialties", "LIC1|Unused"),
                     ("cascade", "appointment_treatments", "1|Unused|LIC1")}
    left = {tuple(r) for r in spark.read.parquet(os.path.join(target, "dentist_specialties.parquet")).collect()}
    assert left == {("LIC1", "Clean"), ("LIC2", "Clean")}


def test_dentist_with_appointments_is_blocked_and_nothing_is_written(spark, dental_dir, tmp_path):
    target = str(tmp_path / "blocked")
    found = maintenance.delete_dentists(spark, dental_dir, doomed=["LIC2"], target=target).collect()
    assert ("blocker", "appointments", "3") in {tuple(r) for r in found}
    assert not os.path.exists(target)


def test_cascade_closure_from_a_specialty_key_text(spark, dental_dir):
    rows = {(r["table_name"], r["row_text"], r["depth"], r["effect"])
            for r in maintenance.cascade_closure(spark, dental_dir, "dentist_specialties", ["LIC1|Clean"]).collect()}
    assert rows == {("dentist_specialties", "LIC1|Clean", 0, "cascade"),
                    ("appointment_treatments", "1|Clean|LIC1", 1, "cascade")}


def test_running_an_append_twice_stores_rows_once(spark, small_dir, tmp_path):
    from ledgerline.plans import schedule, ticketing

    root = str(tmp_path / "twice")
    first = schedule.build_flight_schedule(spark, small_dir, target=root).count()
    schedule.build_flight_schedule(spark, small_dir, target=root)
    assert spark.read.parquet(os.path.join(root, "flightschedule.parquet")).count() == first
    n = ticketing.generate_bookings(spark, small_dir, target=root).count()
    ticketing.generate_bookings(spark, small_dir, target=root)
    assert spark.read.parquet(os.path.join(root, "reservations.parquet")).count() == n


def test_copies_repeat_a_key_and_missing_keys_do_not(spark, tmp_path):
    stored = [("D1", "T1"), ("D1", "T1"), ("D1", "T2"), (None, "T1"), (None, "T1"), (None, "T2")]
    base = write_tables(spark, str(tmp_path), {"dentist_specialties": stored})
    flagged, rules = flagged_rows(spark, base, "dentist_specialties")
    column = {rule: col for _, rule, col in rules}
    found = {(r[0], r[1]): (r[column["key_repeated"]], r[column["key_null"]]) for r in flagged.collect()}
    assert found == {("D1", "T1"): (True, False), ("D1", "T2"): (False, False), (None, "T1"): (False, True), (None, "T2"): (False, True)}
