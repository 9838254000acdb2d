"""Airline reports: economics, profit, occupancy, timetables and seat use.

Money is kept exact: revenue is a count times a decimal fare, and cost is the
block time in microseconds times the hourly rate, divided by 3.6e9 once, at
the end, when it is rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.money import WIDE, round_ratio
from ledgerline.functions.time import (
    MICROS_PER_DAY, MICROS_PER_HOUR, hours_between, instant_micros, local_wall_clock,
    utc_month, wall_micros, with_known_zone,
)
from ledgerline.plans.airline_common import (
    FLIGHT_KEY, aircraft_capacity, bookings, flight_columns, flights, seated_flights, seats, ticket_flights, tickets,
)
from ledgerline.sources.tables import read_columns, read_table

MONEY = "decimal(20,2)"
TOTAL_MONEY = "decimal(30,2)"


def _economics(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct flight row: revenue columns, exact cost numerator ``_cost_num`` and airports."""
    fs = flights(spark, base)
    # Tickets are counted per booking first, so the join carries one row per booking.
    per_booking = (
        tickets(spark, base).where(F.col("service_class").isin("First", "Business"))
        .groupBy("booking_reference")
        .agg(
            F.count_if(F.col("service_class") == "First").alias("_bf"),
            F.count_if(F.col("service_class") == "Business").alias("_bb"),
        )
    )
    per_flight = (
        per_booking.join(bookings(spark, base), "booking_reference")
        .groupBy(*FLIGHT_KEY)
        .agg(F.sum("_bf").alias("_nf"), F.sum("_bb").alias("_nb"))
    )
    rates = read_columns(spark, base, "aircrafts", ["registration_number", "operating_cost_per_hour"]).select(
        F.col("registration_number").alias("aircraft_registration"), F.col("operating_cost_per_hour").alias("_rate")
    )
    e = fs.join(per_flight, FLIGHT_KEY, "left").join(rates, "aircraft_registration", "left")
    first = (F.coalesce(F.col("_nf"), F.lit(0)) * F.col("first_class_fare")).cast(MONEY)
    business = (F.coalesce(F.col("_nb"), F.lit(0)) * F.col("business_class_fare")).cast(MONEY)
    micros = (instant_micros("arrival_time") - instant_micros("departure_time")).cast(WIDE)
    return e.select(
        "flight_number", "departure_time", "arrival_time", "aircraft_registration",
        "origin_airport", "destination_airport",
        first.alias("first_class_revenue"),
        business.alias("business_class_revenue"),
        (first + business).cast(MONEY).alias("revenue"),
        (micros * F.col("_rate").cast(WIDE)).cast(WIDE).alias("_cost_num"),
    )


def flight_economics(spark: SparkSession, base: str) -> DataFrame:
    """Each flight's revenue per class, total revenue and operating cost."""
    e = _economics(spark, base)
    return e.select(
        "flight_number", "departure_time", "arrival_time", "aircraft_registration",
        "first_class_revenue", "business_class_revenue", "revenue",
        round_ratio(F.col("_cost_num"), MICROS_PER_HOUR).alias("cost"),
    )


def _profit_label(revenue, cost):
    return F.when(revenue > cost, F.lit("Yes, profitable")).otherwise(F.lit("No, unprofitable"))


def profit_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: total revenue, total cost, profit and whether the airline makes money."""
    totals = _economics(spark, base).agg(
        F.sum("revenue").cast(TOTAL_MONEY).alias("total_revenue"), F.sum("_cost_num").alias("_num")
    )
    cost = round_ratio(F.col("_num"), MICROS_PER_HOUR, precision=30)
    return totals.select("total_revenue", cost.alias("total_cost")).select(
        "total_revenue", "total_cost",
        (F.col("total_revenue") - F.col("total_cost")).cast(TOTAL_MONEY).alias("profit"),
        _profit_label(F.col("total_revenue"), F.col("total_cost")).alias("is_profitable"),
    )


def route_profitability(spark: SparkSession, base: str) -> DataFrame:
    """Flights, revenue, cost and profit per directed origin-destination pair."""
    g = _economics(spark, base).groupBy("origin_airport", "destination_airport").agg(
        F.count("*").alias("flights"), F.sum("revenue").cast(TOTAL_MONEY).alias("revenue"), F.sum("_cost_num").alias("_num")
    )
    cost = round_ratio(F.col("_num"), MICROS_PER_HOUR, precision=30)
    return g.select("origin_airport", "destination_airport", "flights", "revenue", cost.alias("cost")).withColumn(
        "profit", (F.col("revenue") - F.col("cost")).cast(TOTAL_MONEY)
    )


def monthly_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Seats offered and filled, and occupancy, per UTC departure month and cabin class."""
    fl = seated_flights(spark, base).select(*FLIGHT_KEY, "aircraft_registration")
    seat_rows = seats(spark, base)
    offered = seat_rows.groupBy("aircraft_registration", "service_class").agg(F.count("*").alias("_offered"))
    held = (
        ticket_flights(spark, base)
        .where(F.col("seat_number").isNotNull())
        .select(*FLIGHT_KEY, "seat_number")
        .distinct()
    )
    filled = (
        held.join(fl, FLIGHT_KEY)
        .join(seat_rows, ["aircraft_registration", "seat_number"])
        .groupBy(*FLIGHT_KEY, "aircraft_registration", "service_class")
        .agg(F.count("*").alias("_filled"))
    )
    per_class = fl.select("*", F.explode(F.array(F.lit("First"), F.lit("Business"))).alias("service_class"))
    joined = per_class.join(offered, ["aircraft_registration", "service_class"], "left").join(
        filled, [*FLIGHT_KEY, "aircraft_registration", "service_class"], "left"
    )
    g = joined.groupBy(utc_month("departure_time").alias("month"), "service_class").agg(
        F.count("*").alias("flights"),
        F.sum(F.coalesce(F.col("_offered"), F.lit(0))).cast("long").alias("seats_offered"),
        F.sum(F.coalesce(F.col("_filled"), F.lit(0))).cast("long").alias("seats_filled"),
    )
    return g.withColumn(
        "occupancy",
        F.when(F.col("seats_offered") > 0, F.col("seats_filled").cast("double") / F.col("seats_offered")),
    )


def aircraft_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Flights, block hours and operating cost per aircraft and UTC month."""
    fs = flights(spark, base).where(F.col("arrival_time") > F.col("departure_time"))
    g = fs.groupBy("aircraft_registration", utc_month("departure_time").alias("month")).agg(
        F.count("*").alias("flights"), F.sum(hours_between("departure_time", "arrival_time")).alias("block_hours")
    )
    rates = read_columns(spark, base, "aircrafts", ["registration_number", "operating_cost_per_hour"]).select(
        F.col("registration_number").alias("aircraft_registration"), F.col("operating_cost_per_hour").alias("_rate")
    )
    return g.join(rates, "aircraft_registration", "left").select(
        "aircraft_registration", "month", "flights", "block_hours",
        (F.col("block_hours") * F.col("_rate")).alias("cost"),
    )


def _airport_zones(spark: SparkSession, base: str) -> DataFrame:
    ap = read_table(spark, base, "airports").select("airport_code", "airport_timezone").distinct()
    return with_known_zone(ap, "airport_timezone", spark).select("airport_code", "zone_ok")


def airport_daily_departures(spark: SparkSession, base: str) -> DataFrame:
    """Departures per origin airport and local calendar day of departure."""
    deps = flight_columns(spark, base, [*FLIGHT_KEY, "origin_airport"])
    zones = _airport_zones(spark, base)
    j = deps.join(zones, deps.origin_airport == zones.airport_code, "left")
    local_date = F.to_date(local_wall_clock("departure_time", "zone_ok"))
    days = j.select(*FLIGHT_KEY, "origin_airport", local_date.alias("local_date")).distinct()
    return days.groupBy(F.col("origin_airport").alias("airport_code"), "local_date").agg(
        F.count("*").alias("departures")
    )


def frequent_travellers_top_k(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k passengers with the most distinct scheduled flights."""
    known = flight_columns(spark, base, FLIGHT_KEY)
    flown = (
        ticket_flights(spark, base)
        .select("passport_number", "passport_country", *FLIGHT_KEY)
        .join(known, FLIGHT_KEY, "left_semi")
        .distinct()
    )
    counts = flown.groupBy("passport_number", "passport_country").agg(F.count("*").alias("flights"))
    order = [F.col("flights").desc(), F.col("passport_number").asc(), F.col("passport_country").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one task is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "passport_number", "passport_country", "flights"
    )


def _booking_leads(spark: SparkSession, base: str) -> DataFrame:
    bk = read_table(spark, base, "reservations").where(
        F.col("flight_number").isNotNull() & F.col("departure_time").isNotNull()
    )
    routes = flight_columns(spark, base, [*FLIGHT_KEY, "origin_airport", "destination_airport"])
    lead = (instant_micros("departure_time") - wall_micros("booking_date")) / F.lit(float(MICROS_PER_DAY))
    return bk.join(routes, FLIGHT_KEY).select("origin_airport", "destination_airport", lead.alias("lead_days"))


def booking_lead_times(spark: SparkSession, base: str) -> DataFrame:
    """Bookings and average, shortest and longest lead in days per route."""
    return _booking_leads(spark, base).groupBy("origin_airport", "destination_airport").agg(
        F.count("*").alias("bookings"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
    )


def approx_lead_time_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile lead time per route from a mergeable quantile sketch."""
    return _booking_leads(spark, base).groupBy("origin_airport", "destination_airport").agg(
        F.count("*").alias("bookings"),
        F.percentile_approx("lead_days", 0.5, accuracy).alias("p50_lead_days"),
        F.percentile_approx("lead_days", 0.9, accuracy).alias("p90_lead_days"),
    )


def approx_distinct_passengers_per_route(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Distinct passengers per route, estimated with HyperLogLog++ sketches merged across tasks."""
    routes = flight_columns(spark, base, [*FLIGHT_KEY, "origin_airport", "destination_airport"])
    flown = ticket_flights(spark, base).join(routes, FLIGHT_KEY)
    return flown.groupBy("origin_airport", "destination_airport").agg(
        F.approx_count_distinct(F.struct("passport_number", "passport_country"), rsd).alias("passengers")
    )


def empty_flights(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled flight rows with no ticket."""
    ticketed = ticket_flights(spark, base).select(*FLIGHT_KEY).distinct()
    return flights(spark, base).join(ticketed, FLIGHT_KEY, "left_anti").select(
        *FLIGHT_KEY, "aircraft_registration", "origin_airport", "destination_airport"
    )


def flight_load_factors(spark: SparkSession, base: str) -> DataFrame:
    """Capacity, seated tickets, load factor and open-for-sale flag per flight."""
    fl = seated_flights(spark, base)
    booked = (
        ticket_flights(spark, base).where(F.col("seat_number").isNotNull()).groupBy(*FLIGHT_KEY)
        .agg(F.count("*").alias("booked_seats"))
    )
    j = fl.join(booked, FLIGHT_KEY, "left").withColumn("booked_seats", F.coalesce(F.col("booked_seats"), F.lit(0)))
    return j.select(
        *FLIGHT_KEY, "aircraft_registration", F.col("total_seats").cast("long").alias("total_seats"),
        F.col("booked_seats").cast("long").alias("booked_seats"),
        (F.col("booked_seats") / F.col("total_seats")).cast("double").alias("load_factor"),
        (F.col("booked_seats") < F.col("total_seats")).alias("is_open"),
    )


def overbooked_flights(spark: SparkSession, base: str) -> DataFrame:
    """Flights holding more tickets than their aircraft has seats."""
    fl = seated_flights(spark, base)
    held = ticket_flights(spark, base).groupBy(*FLIGHT_KEY).agg(F.count("*").alias("tickets"))
    j = fl.join(held, FLIGHT_KEY).where(F.col("tickets") > F.col("total_seats"))
    return j.select(
        *FLIGHT_KEY, "aircraft_registration", F.col("total_seats").cast("long").alias("total_seats"), "tickets",
        (F.col("tickets") - F.col("total_seats")).cast("long").alias("excess"),
    )


def double_sold_seats(spark: SparkSession, base: str) -> DataFrame:
    """Seats held by two or more tickets on one flight."""
    g = ticket_flights(spark, base).where(F.col("seat_number").isNotNull()).groupBy(*FLIGHT_KEY, "seat_number").agg(
        F.count("*").alias("tickets")
    )
    return g.where(F.col("tickets") >= 2)


def seats_off_aircraft(spark: SparkSession, base: str) -> DataFrame:
    """Tickets whose seat label is not on the aircraft flying their flight."""
    tf = ticket_flights(spark, base).where(F.col("seat_number").isNotNull())
    regs = read_table(spark, base, "aircrafts").select(F.col("registration_number").alias("aircraft_registration")).distinct()
    fl = flights(spark, base).select(*FLIGHT_KEY, "aircraft_registration", "arrival_time", "origin_airport",
                                     "destination_airport", "first_class_fare", "business_class_fare")
    fl = fl.join(regs, "aircraft_registration", "left_semi")
    j = tf.join(fl, FLIGHT_KEY)
    labels = seats(spark, base).select("aircraft_registration", "seat_number")
    off = j.join(labels, ["aircraft_registration", "seat_number"], "left_anti")
    return off.select(
        "booking_reference", "passport_number", "passport_country", "seat_number", *FLIGHT_KEY, "aircraft_registration"
    )


def passenger_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every ticket with its booking, passenger names, flight, airports, times, seat and class."""
    people = read_columns(spark, base, "passengers", ["passport_number", "passport_country", "first_name", "last_name"])
    j = (
        ticket_flights(spark, base)
        .join(people, ["passport_number", "passport_country"])
        .join(flights(spark, base), FLIGHT_KEY)
    )
    return j.select(
        "booking_reference", "passport_number", "first_name", "last_name", "flight_number",
        "origin_airport", "destination_airport", "departure_time", "arrival_time", "seat_number", "service_class",
    )


def seat_availability(spark: SparkSession, base: str, flight_number: str | None = None,
                      departure_time=None) -> DataFrame:
    """Route label, seats filled and seats remaining per flight, each physical seat counted once."""
    fs = flights(spark, base)
    if flight_number is not None:
        fs = fs.where(F.col("flight_number") == F.lit(flight_number))
    if departure_time is not None:
        fs = fs.where(F.col("departure_time") == F.lit(departure_time).cast("timestamp"))
    route = F.concat(F.col("origin_airport"), F.lit(" to "), F.col("destination_airport"))
    cap = aircraft_capacity(spark, base).select("aircraft_registration", "total_seats")
    fl = fs.select(*FLIGHT_KEY, route.alias("route"), "aircraft_registration").distinct().join(cap, "aircraft_registration")
    grp_key = [*FLIGHT_KEY, "route"]
    grp = fl.groupBy(*grp_key).agg(F.count("*").alias("_nac"), F.max("total_seats").alias("_one"))
    seat_rows = seats(spark, base).select("aircraft_registration", "seat_number")
    # A flight key flown by two aircraft offers the union of their seat labels.
    multi = (
        fl.join(grp.where(F.col("_nac") > 1).select(*grp_key), grp_key)
        .join(seat_rows, "aircraft_registration")
        .select(*grp_key, "seat_number").distinct()
        .groupBy(*grp_key).agg(F.count("*").alias("_many"))
    )
    capacity = grp.join(multi, grp_key, "left").select(
        *grp_key, F.when(F.col("_nac") == 1, F.col("_one")).otherwise(F.col("_many")).alias("_capacity")
    )
    held = ticket_flights(spark, base).where(F.col("seat_number").isNotNull()).select(*FLIGHT_KEY, "seat_number").distinct()
    filled = (
        held.join(fl.select(*grp_key, "aircraft_registration"), FLIGHT_KEY)
        .join(seat_rows, ["aircraft_registration", "seat_number"], "left_semi")
        .select(*grp_key, "seat_number").distinct()
        .groupBy(*grp_key).agg(F.count("*").alias("seats_filled"))
    )
    j = capacity.join(filled, grp_key, "left").withColumn("seats_filled", F.coalesce(F.col("seats_filled"), F.lit(0)))
    return j.select(
        *grp_key, F.col("seats_filled").cast("long").alias("seats_filled"),
        (F.col("_capacity") - F.col("seats_filled")).cast("long").alias("seats_remaining"),
    )


def local_timetable(spark: SparkSession, base: str) -> DataFrame:
    """Flights with both airports' codes and cities and local times, in departure order."""
    fs = flights(spark, base)
    ap = read_table(spark, base, "airports").select("airport_code", "city", "airport_timezone")
    ap = with_known_zone(ap, "airport_timezone", spark).drop("airport_timezone")
    o = ap.select(F.col("airport_code").alias("origin_code"), F.col("city").alias("origin_city"), F.col("zone_ok").alias("_oz"))
    d = ap.select(F.col("airport_code").alias("destination_code"), F.col("city").alias("destination_city"), F.col("zone_ok").alias("_dz"))
    j = fs.join(o, fs.origin_airport == o.origin_code).join(d, fs.destination_airport == d.destination_code)
    out = j.select(
        "flight_number", "departure_time", "origin_code", "origin_city", "destination_code", "destination_city",
        local_wall_clock("departure_time", "_oz").alias("local_departure_time"),
        local_wall_clock("arrival_time", "_dz").alias("local_arrival_time"),
        ((instant_micros("arrival_time") - instant_micros("departure_time")) / F.lit(1e6) / F.lit(3600.0)).alias(
            "flight_duration_hours"
        ),
    )
    return out.orderBy("departure_time")


def flight_lookup(spark: SparkSession, base: str, number: str = "ZQ00000") -> DataFrame:
    """Every departure of one flight number, in time order."""
    fs = flights(spark, base).where(F.col("flight_number") == F.lit(number))
    return fs.select(
        "flight_number", "aircraft_registration", "origin_airport", "destination_airport",
        "departure_time", "arrival_time", "first_class_fare", "business_class_fare",
    ).orderBy("departure_time", "arrival_time")


def route_load_factors(spark: SparkSession, base: str) -> DataFrame:
    """Per directed route: flights with seats, seats offered and booked, and the overall load factor."""
    lf = flight_load_factors(spark, base)
    routes = flight_columns(spark, base, [*FLIGHT_KEY, "aircraft_registration", "origin_airport", "destination_airport"])
    g = lf.join(routes, [*FLIGHT_KEY, "aircraft_registration"]).groupBy("origin_airport", "destination_airport").agg(
        F.count("*").alias("flights"),
        F.sum("total_seats").cast("long").alias("seats_offered"),
        F.sum("booked_seats").cast("long").alias("seats_booked"),
        F.count_if(~F.col("is_open")).alias("full_flights"),
    )
    return g.withColumn("load_factor", F.col("seats_booked") / F.col("seats_offered"))


def fare_revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Flights and ticket revenue per UTC departure month and cabin class, to track seasonality."""
    by_class = F.explode(F.array(
        F.struct(F.lit("First").alias("service_class"), F.col("first_class_revenue").alias("revenue")),
        F.struct(F.lit("Business").alias("service_class"), F.col("business_class_revenue").alias("revenue")),
    ))
    rows = flight_economics(spark, base).select(utc_month("departure_time").alias("month"), by_class.alias("_c"))
    return rows.groupBy("month", F.col("_c.service_class").alias("service_class")).agg(
        F.count("*").alias("flights"), F.sum("_c.revenue").cast(TOTAL_MONEY).alias("revenue")
    )


def aircraft_turnaround_gaps(spark: SparkSession, base: str, minimum: int = 45) -> DataFrame:
    """Ground time between an aircraft's consecutive flights; ``is_short`` marks turns below ``minimum`` minutes.

    A flight stored several times lands at the latest of its arrival times. Flights
    that land before they leave are left out.
    """
    flown = read_table(spark, base, "flightschedule", distinct=False).where("departure_time < arrival_time")
    flown = flown.groupBy("aircraft_registration", *FLIGHT_KEY).agg(F.max("arrival_time").alias("arrival_time"))
    order = Window.partitionBy("aircraft_registration").orderBy("departure_time", "flight_number")
    ground = (instant_micros("next_departure_time") - instant_micros("arrival_time")) / F.lit(60e6)
    return (
        flown.withColumn("next_flight_number", F.lead("flight_number").over(order))
        .withColumn("next_departure_time", F.lead("departure_time").over(order))
        .where(F.col("next_departure_time").isNotNull())
        .select("aircraft_registration", *FLIGHT_KEY, "arrival_time", "next_flight_number", "next_departure_time",
                ground.alias("ground_minutes"), (ground < minimum).alias("is_short"))
    )
