"""New appointments, free time, moved bookings and journeys on small made-up tables."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.nearest import nearest_in_time
from ledgerline.plans import calendar, journeys, rebooking
from ledgerline.sources.tables import read_table
from tests.tables import write_tables

DAY = dt.datetime(2026, 3, 2)
PEOPLE = {
    "patients": [("Ann", "Test", dt.date(1990, 1, 1), None, p, "Road 1") for p in ("p1", "p2", "p3")],
    "dentists": [("Dan", "Test", None, d, "1", dt.date(2020, 1, 1)) for d in ("d1", "d2")],
    "treatments": [("Clean", Decimal("5.00"), dt.date(2025, 1, 1), 30)],
}


def _at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def _appointment(key, phone, dentist, lo, hi, flags=(False, False)):
    return (key, phone, dentist, "Clean", (None if lo is None else _at(lo), None if hi is None else _at(hi)), *flags)


def test_one_bad_request_stores_none(spark, tmp_path):
    # The two stored appointments of d1 overlap each other, which no request is blamed for.
    stored = [_appointment(7, "p1", "d1", 9, 10), _appointment(8, "p2", "d1", 9, 11)]
    base = write_tables(spark, str(tmp_path / "in"), {**PEOPLE, "appointments": stored})
    columns = "patient_phone string, dentist_license string, treatment_name string, lo timestamp_ntz, hi timestamp_ntz"
    good = [("p1", "d1", "Clean", _at(11), _at(12)), ("p2", "d2", "Clean", _at(11), _at(12))]
    bad = [("p2", "d2", "Clean", _at(10.5), _at(11)), ("nobody", "d1", "x" * 51, _at(14), _at(13))]

    target = str(tmp_path / "refused")
    rows = calendar.schedule_appointment_requests(spark, base, spark.createDataFrame(good + bad, columns), target).collect()
    found = {(r["patient_phone"], r["lo"]): r for r in rows}
    assert sorted(r["appointment_id"] for r in rows) == [9, 10, 11, 12]
    assert all(r["reminder_sent"] is False and r["checked_in"] is False for r in rows)
    assert found["p1", _at(11)]["broken"] == [] and found["p2", _at(11)]["broken"] == []
    assert found["p2", _at(10.5)]["broken"] == ["patient_overlap"]
    assert found["nobody", _at(14)]["broken"] == ["bad_period", "no_patient", "no_treatment", "too_long"]
    assert not os.path.exists(os.path.join(target, "appointments.parquet"))
    assert spark.read.parquet(os.path.join(target, "rejected_requests.parquet")).count() == 2

    target = str(tmp_path / "accepted")
    calendar.schedule_appointment_requests(spark, base, spark.createDataFrame(good, columns), target)
    assert sorted(r["appointment_id"] for r in read_table(spark, target, "appointments").collect()) == [7, 8, 9, 10]


def test_stored_rows_without_an_id_are_requests(spark, tmp_path):
    rows = [_appointment(3, "p1", "d1", None, 9), _appointment(None, "p2", "d1", 8, 9, (None, True)), _appointment(None, "p2", "d1", 8.5, None)]
    base = write_tables(spark, str(tmp_path), {**PEOPLE, "appointments": rows})
    got = sorted(calendar.schedule_appointment_requests(spark, base).collect())
    assert [(r["appointment_id"], r["reminder_sent"], r["checked_in"], r["broken"]) for r in got] == [
        (4, False, True, ["dentist_overlap", "patient_overlap"]), (5, False, False, ["dentist_overlap", "patient_overlap"])]
    empty = write_tables(spark, str(tmp_path / "empty"), {})
    assert calendar.schedule_appointment_requests(spark, empty).count() == 0


def test_gaps_are_what_appointments_leave_of_the_day(spark, tmp_path):
    rows = [_appointment(i, "p1", "d1", lo, hi) for i, (lo, hi) in enumerate(
        [(7, 9), (9, 9.5), (9.25, 9.4), (10, 10), (12, 11), (12, 13), (12, 12.5), (13.25, 14), (17.75, 30), (24 + 17, None)])]
    base = write_tables(spark, str(tmp_path), {**PEOPLE, "appointments": rows, "dentist_specialties": [("d1", "Clean"), ("d2", "Clean"), ("d1", "Clean")]})
    got = calendar.open_appointment_slots(spark, base, "Clean", "2026-03-02", "2026-03-04").collect()
    assert sorted((r["dentist_license"], r["free_from"], r["free_to"], r["free_minutes"]) for r in got) == [
        ("d1", _at(9.5), _at(12), 150.0), ("d1", _at(14), _at(17.75), 225.0), ("d1", _at(24 + 8), _at(24 + 17), 540.0),
        *[("d2", _at(24 * d + 8), _at(24 * d + 18), 600.0) for d in range(3)]]


def test_nearest_in_time_equals_all_pairs(spark):
    draw = random.Random(2)
    asked = [(draw.choice("aab"), draw.randrange(500)) for _ in range(200)]
    offers = [(draw.choice("aabc"), draw.randrange(500), draw.choice("xyz")) for _ in range(60)]
    want = {}
    for k, t in asked:
        near = [(abs(o - t), o, v) for key, o, v in offers if key == k and abs(o - t) <= 11]
        if near:
            want[k, t] = min(near)[1:]
    got = nearest_in_time(spark.createDataFrame(asked, "k string, _at long"), spark.createDataFrame(offers, "k string, _at long, v string"), "k", 11, F.col("v"))
    assert {(r["k"], r["_at"]): (r["_found_at"], r["_found"]) for r in got.collect()} == want


UTC = dt.timezone.utc
START = dt.datetime(2025, 3, 3, tzinfo=UTC)


def _flight(number, day, route, aircraft="R1", hours=2.0):
    leaves = START + dt.timedelta(days=day)
    return (number, aircraft, *route, leaves, leaves + dt.timedelta(hours=hours), Decimal("10.00"), Decimal("5.00"))


def _utc(moment):
    return moment.astimezone(UTC) if moment else None


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_as_many_tickets_move_as_any_matching_could(spark, tmp_path, seed):
    draw = random.Random(seed)
    aircraft = [(f"R{n}", "Small", 1, n, 10, 1, 1, ["A"], 2, 1 + n, ["A"]) for n in (1, 2)]  # one First seat, n Business seats
    routes = [("AAA", "BBB"), ("BBB", "AAA")]
    schedule = [_flight(f"F{i}", draw.choice([0, 1, 3, 6, 7, 8, 9, 10, 12, 14]) + i / 100, draw.choice(routes), draw.choice(["R1", "R2"])) for i in range(24)]
    bookings = [(f"B{i}", f[0], f[4], dt.datetime(2025, 1, 1)) for i, f in enumerate(schedule)]
    held = [(b[0], str(p), "Aland", draw.choice(["1A", "2A", None]), draw.choice(["First", "Business", "Business", "business"])) for b in bookings for p in range(draw.randrange(4))]
    base = write_tables(spark, str(tmp_path / "in"), {"aircrafts": aircraft, "flightschedule": schedule, "reservations": bookings, "reservation_passengers": held})
    target = str(tmp_path / "out")
    moves = rebooking.rebook_cancelled_flights(spark, base, max_wait_days=6, target=target).collect()

    on = {b[0]: f for b, f in zip(bookings, schedule)}
    gone = {f[0] for f in schedule if f[4] < START + dt.timedelta(days=7)}
    taken = {(on[b][0], s) for b, _, _, s, _ in held}
    free = [(f, seat, kind) for f in schedule if f[0] not in gone for seat, kind in [("1A", "First"), ("2A", "Business"), ("3A", "Business")][: 1 + int(f[1][1])] if (f[0], seat) not in taken]
    cancelled = sorted({t for t in held if on[t[0]][0] in gone}, key=repr)
    may = {t: [i for i, (f, _, kind) in enumerate(free) if kind == t[4] and f[2:4] == on[t[0]][2:4] and dt.timedelta(0) < f[4] - on[t[0]][4] <= dt.timedelta(days=6)] for t in cancelled}
    owner = {}

    def seat(ticket, tried):
        for i in may[ticket]:
            if i not in tried:
                tried.add(i)
                if i not in owner or seat(owner[i], tried):
                    owner[i] = ticket
                    return True
        return False

    most = sum(seat(t, set()) for t in cancelled)
    assert len(moves) == len(cancelled)
    placed = [m for m in moves if m["new_seat_number"]]
    assert len(placed) == most and len({(m["new_flight_number"], m["new_seat_number"]) for m in placed}) == most
    places = {(f[0], s): i for i, (f, s, _) in enumerate(free)}
    for m in placed:
        ticket = (m["booking_reference"], m["passport_number"], m["passport_country"], m["old_seat_number"], m["service_class"])
        assert places[m["new_flight_number"], m["new_seat_number"]] in may[ticket]

    assert {r["flight_number"] for r in read_table(spark, target, "flightschedule").collect()} == {f[0] for f in schedule} - gone
    after = read_table(spark, target, "reservation_passengers", distinct=False)
    now = {r["booking_reference"]: r["flight_number"] for r in read_table(spark, target, "reservations", distinct=False).collect()}
    seated = [(now[r["booking_reference"]], r["seat_number"]) for r in after.collect()]
    assert len(seated) == len(set(held)) and {(m["new_flight_number"], m["new_seat_number"]) for m in placed} <= set(seated)
    assert spark.read.parquet(os.path.join(target, "unseated_tickets.parquet")).count() == len(cancelled) - most


def test_relinked_bookings_match_the_schedule(spark, tmp_path):
    schedule = [_flight("F1", 0, ("AAA", "BBB")), _flight("F1", 1, ("AAA", "BBB")), _flight("f1", 1, ("AAA", "BBB")), _flight("F2", 0, ("AAA", "BBB"))]
    times = {"on": ("F1", 0), "half": ("F1", 0.5), "near": (" f1", 0.9), "far": ("F2", 2), "other": ("F3", 0)}
    bookings = [(k, n, START + dt.timedelta(days=d), dt.datetime(2025, 1, 1)) for k, (n, d) in times.items()] + [("none", None, None, dt.datetime(2025, 1, 1))]
    base = write_tables(spark, str(tmp_path / "in"), {"flightschedule": schedule, "reservations": bookings})
    target = str(tmp_path / "out")
    got = {r["booking_reference"]: (r["new_flight_number"], _utc(r["new_departure_time"])) for r in rebooking.relink_orphan_bookings(spark, base, target=target).collect()}
    assert got == {"half": ("F1", START), "near": ("F1", START + dt.timedelta(days=1)), "far": (None, None), "other": (None, None)}
    stored = {r["booking_reference"]: r["flight_number"] for r in read_table(spark, target, "reservations", distinct=False).collect()}
    assert stored == {"on": "F1", "half": "F1", "near": "F1", "far": "F2", "other": "F3", "none": None}


def test_arrivals_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(6)
    airports = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG"]
    schedule = [_flight(f"F{i}", draw.randrange(60) / 12, draw.sample(airports, 2), hours=draw.choice([1, 2, 5, 9, -1])) for i in range(70)]
    base = write_tables(spark, str(tmp_path), {"flightschedule": schedule})
    best = defaultdict(lambda: (START + dt.timedelta(days=99), 0))
    todo = [("AAA", START, 0)]
    while todo:
        at, ready, count = todo.pop()
        for f in schedule:
            if f[2] == at and f[4] >= ready and f[4] < f[5] and count < 6:
                if (f[5], count + 1) < best[f[3]] or count < 3:
                    best[f[3]] = min(best[f[3]], (f[5], count + 1))
                    todo.append((f[3], f[5] + dt.timedelta(hours=1), count + 1))
    got = {r["airport_code"]: (_utc(r["arrival_time"]), r["flights"]) for r in journeys.earliest_arrivals(spark, base, "AAA", "2025-03-03 00:00:00").collect()}
    assert got == {k: v for k, v in best.items() if k != "AAA"} and max(n for _, n in got.values()) > 1


def test_connections_at_both_ends_of_the_window(spark, tmp_path):
    hour = 1 / 24
    schedule = [_flight("IN", 0, ("AAA", "BBB"))] + [_flight(n, d, ("BBB", "CCC")) for n, d in (("SOON", 2.9 * hour), ("MIN", 3 * hour), ("MAX", 26 * hour), ("LATE", 26.1 * hour))]
    bookings = [(f[0], f[0], f[4], dt.datetime(2025, 1, 1)) for f in schedule] + [("AGAIN", "IN", schedule[0][4], dt.datetime(2025, 1, 1))]
    held = [(b[0], n, c, "1A", "First") for b in bookings for n, c in (("1", "Aland"), ("000000000", "Unknown"))]
    base = write_tables(spark, str(tmp_path), {"flightschedule": schedule, "reservations": bookings, "reservation_passengers": held})
    got = sorted((r["passport_number"], r["second_flight"], r["connection_minutes"]) for r in journeys.connecting_itineraries(spark, base).collect())
    assert got == [("1", "MAX", 1440.0), ("1", "MIN", 60.0)]
