"""Laws of the jobs whose output involves random draws or estimates."""

import re

from pyspark.sql import functions as F

from ledgerline.plans import airline_reports, ticketing
from ledgerline.sources.tables import read_table


def test_booking_codes_are_unique_well_formed_and_repeatable(spark, small_dir):
    a = ticketing.generate_bookings(spark, small_dir, seed=11)
    rows = a.collect()
    codes = [r["booking_reference"] for r in rows]
    assert len(codes) == len(set(codes))
    assert all(re.fullmatch(r"[A-Z][1-9][A-Z][1-9][A-Z]{2}", c) for c in codes)
    flights = read_table(spark, small_dir, "flightschedule").select("flight_number", "departure_time").distinct().count()
    assert len(rows) == flights
    for r in rows:
        lead = (r["departure_time"].replace(tzinfo=None) - r["booking_date"]).days
        assert 1 <= lead <= 60
    again = {tuple(r) for r in ticketing.generate_bookings(spark, small_dir, seed=11).collect()}
    assert again == {tuple(r) for r in rows}


def test_seats_to_fill_stays_within_its_bounds(spark, small_dir):
    people = read_table(spark, small_dir, "passengers").select("passport_number", "passport_country").distinct().count()
    for r in ticketing.seats_to_fill(spark, small_dir, seed=3).collect():
        c, b = r["total_seats"], r["booked_seats"]
        low = round(min(0.7 * c - b, people))
        high = round(min(c - b, people))
        assert low <= r["seats_to_add"] <= high


def test_round_robin_pass_follows_its_quota_law(spark, small_dir):
    from ledgerline.plans.airline_reports import flight_load_factors

    out = {r["booking_reference"] for r in ticketing.assign_seats_round_robin(spark, small_dir, seed=5).collect()}
    numbered = ticketing._numbered_bookings(read_table(spark, small_dir, "reservations")).collect()
    people = read_table(spark, small_dir, "passengers").select("passport_number", "passport_country").distinct().count()
    held = (read_table(spark, small_dir, "reservation_passengers")
            .join(read_table(spark, small_dir, "reservations"), "booking_reference")
            .groupBy("flight_number", "departure_time").count().collect())
    b = {(r["flight_number"], r["departure_time"]): r["count"] for r in held}
    cap = {(r["flight_number"], r["departure_time"]): r["total_seats"] for r in flight_load_factors(spark, small_dir).collect()}
    for r in numbered:
        key = (r["flight_number"], r["departure_time"])
        if key not in cap or b.get(key, 0) >= cap[key]:
            assert r["booking_reference"] not in out
            continue
        c, booked, n = cap[key], b.get(key, 0), r["n"]
        if n - 1 < round(min(0.7 * c - booked, people)):
            assert r["booking_reference"] in out
        if n - 1 >= round(min(c - booked, people)):
            assert r["booking_reference"] not in out


def test_distinct_passenger_estimate_within_five_percent(spark, medium_dir):
    est = {(r[0], r[1]): r[2] for r in airline_reports.approx_distinct_passengers_per_route(spark, medium_dir).collect()}
    tk = read_table(spark, medium_dir, "reservation_passengers").join(
        read_table(spark, medium_dir, "reservations").select("booking_reference", "flight_number", "departure_time"), "booking_reference")
    routes = read_table(spark, medium_dir, "flightschedule").select(
        "flight_number", "departure_time", "origin_airport", "destination_airport").distinct()
    exact = tk.join(routes, ["flight_number", "departure_time"]).groupBy("origin_airport", "destination_airport").agg(
        F.countDistinct("passport_number", "passport_country").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r[0], r[1])] - r["n"]) <= 0.05 * r["n"]


def test_lead_time_quantiles_within_one_percent_of_rank(spark, medium_dir):
    leads = airline_reports._booking_leads(spark, medium_dir).collect()
    by = {}
    for r in leads:
        by.setdefault((r[0], r[1]), []).append(r["lead_days"])
    for r in airline_reports.approx_lead_time_quantiles(spark, medium_dir).collect():
        values = sorted(by[(r[0], r[1])])
        n = len(values)
        assert r["bookings"] == n
        for q, got in ((0.5, r["p50_lead_days"]), (0.9, r["p90_lead_days"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_numbering_and_passes_do_not_depend_on_partition_count(spark, small_dir):
    from ledgerline.plans import tidy
    from tests.compare import rows_of_spark

    results = []
    for parts in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append((sorted(rows_of_spark(tidy.number_bookings(spark, small_dir)), key=repr),
                        sorted(rows_of_spark(ticketing.assign_seats_by_tier(spark, small_dir)), key=repr)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_filled_plus_remaining_is_the_seat_map_size(spark, odd_dir):
    from ledgerline.plans.airline_common import flight_columns, seats

    cap = {r[0]: r[1] for r in seats(spark, odd_dir).groupBy("aircraft_registration").count().collect()}
    regs = {}
    for r in flight_columns(spark, odd_dir, ["flight_number", "departure_time", "origin_airport",
                                              "destination_airport", "aircraft_registration"]).collect():
        route = f"{r['origin_airport']} to {r['destination_airport']}"
        regs.setdefault((r["flight_number"], r["departure_time"], route), set()).add(r["aircraft_registration"])
    for r in airline_reports.seat_availability(spark, odd_dir).collect():
        held = [reg for reg in regs[(r["flight_number"], r["departure_time"], r["route"])] if reg in cap]
        if len(held) == 1:
            assert r["seats_filled"] + r["seats_remaining"] == cap[held[0]]


def test_cascaded_delete_leaves_no_orphans(spark, odd_dir, tmp_path):
    import os

    from ledgerline.plans import maintenance

    unused = ["Molar Endodontics", "Porcelain Crown "]
    target = str(tmp_path / "deleted")
    report = maintenance.delete_treatments(spark, odd_dir, doomed=unused, target=target)
    blocked = report.where("effect = 'blocker'").count() > 0
    assert os.path.exists(target) != blocked
    if not blocked:
        specs = spark.read.parquet(os.path.join(target, "dentist_specialties.parquet"))
        lines = spark.read.parquet(os.path.join(target, "appointment_treatments.parquet"))
        assert specs.where(F.col("treatment_name").isin(unused)).count() == 0
        assert lines.join(specs, ["dentist_license", "treatment_name"], "left_anti").join(
            read_table(spark, odd_dir, "appointment_treatments").select("dentist_license", "treatment_name").distinct()
            .where(F.col("treatment_name").isin(unused)), ["dentist_license", "treatment_name"], "left_semi").count() == 0


def test_whole_build_is_consistent(spark, small_dir):
    from ledgerline.operators.expand import seat_map
    from ledgerline.plans.setup import build_airline

    built = build_airline(spark, small_dir, seed=3)
    flights = built["flightschedule"].select("flight_number", "departure_time").distinct().count()
    assert built["reservations"].count() == flights
    assert built["reservations"].select("booking_reference").distinct().count() == flights
    people = read_table(spark, small_dir, "passengers").select("passport_number", "passport_country").distinct().count()
    assert built["passengers"].count() == people
    assert built["passengers"].select("passport_number").distinct().count() == people
    assert built["seat_configurations"].count() == seat_map(read_table(spark, small_dir, "aircrafts")).count()
    tickets = built["reservation_passengers"]
    assert tickets.join(built["reservations"], "booking_reference", "left_anti").count() == 0
    assert tickets.join(built["passengers"], ["passport_number", "passport_country"], "left_anti").count() == 0
    # The second pass gives every booking one passenger while passengers last; the first adds at most one more.
    assert tickets.count() <= 2 * flights
