"""Expanding compact plans into rows: seat maps and recurring schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, add_micros, instant_micros

# Cabin classes in the order they win when one seat label appears in both.
CLASS_PRIORITY = [("First", "first"), ("Business", "business")]


def seat_map(aircrafts: DataFrame) -> DataFrame:
    """One row per (aircraft_registration, seat_number, service_class).

    Every row number of a class's inclusive range is combined with each
    distinct letter of its list; a class with any NULL layout column has no
    seats. When one label falls in two classes the earlier class wins.
    """
    parts = []
    for rank, (label, prefix) in enumerate(CLASS_PRIORITY):
        lo, hi, letters = f"{prefix}_rows_from", f"{prefix}_rows_to", f"{prefix}_letters"
        usable = aircrafts.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & F.col(letters).isNotNull())
        rows = usable.select(
            F.col("registration_number").alias("aircraft_registration"),
            # An empty range (from > to) yields no rows.
            F.explode(
                F.when(F.col(lo) <= F.col(hi), F.sequence(F.col(lo).cast("int"), F.col(hi).cast("int")))
                .otherwise(F.array().cast("array<int>"))
            ).alias("_row"),
            F.array_distinct(F.col(letters)).alias("_letters"),
        )
        seats = rows.select("aircraft_registration", "_row", F.explode("_letters").alias("_letter")).select(
            "aircraft_registration",
            F.concat(F.col("_row").cast("string"), F.col("_letter")).alias("seat_number"),
            F.lit(rank).alias("_rank"),
        )
        parts.append(seats)
    allseats = parts[0].unionByName(parts[1])
    best = allseats.groupBy("aircraft_registration", "seat_number").agg(F.min("_rank").alias("_rank"))
    cls = F.when(F.col("_rank") == 0, F.lit(CLASS_PRIORITY[0][0])).otherwise(F.lit(CLASS_PRIORITY[1][0]))
    return best.select("aircraft_registration", "seat_number", cls.alias("service_class"))


def seat_counts(seats: DataFrame) -> DataFrame:
    """Seats per aircraft, with a split by class: total_seats, first_seats, business_seats."""
    return seats.groupBy("aircraft_registration").agg(
        F.count("*").alias("total_seats"),
        F.count_if(F.col("service_class") == "First").alias("first_seats"),
        F.count_if(F.col("service_class") == "Business").alias("business_seats"),
    )


SCHEDULE_COLUMNS = [
    "flight_number", "aircraft_registration", "origin_airport", "destination_airport",
    "departure_time", "arrival_time", "first_class_fare", "business_class_fare",
]


def expand_routes(routes: DataFrame) -> DataFrame:
    """Dated flights from route plans, outbound legs and their return legs.

    Departure k is ``first_departure + k * step_days`` exact days, while it is
    not after ``schedule_end`` and ``k < max_flights`` (when given). The
    number of departures is computed per route first, so the series is built
    at its final length instead of being generated and cut.
    """
    step = F.col("step_days").cast("long") * F.lit(MICROS_PER_DAY)
    span = instant_micros("schedule_end") - instant_micros("first_departure")
    by_end = F.when(span >= 0, F.floor(span / step) + 1).otherwise(F.lit(0))
    count = F.when(F.col("max_flights").isNull(), by_end).otherwise(F.least(by_end, F.greatest(F.col("max_flights"), F.lit(0))))
    usable = routes.where(F.col("step_days").isNotNull() & (F.col("step_days") >= 1))
    legs = usable.withColumn("_n", count.cast("int")).where(F.col("_n") > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_k")
    )
    legs = legs.withColumn("_dep", add_micros("first_departure", F.col("_k").cast("long") * step))
    outbound = legs.select(
        "flight_number", "aircraft_registration", "origin_airport", "destination_airport",
        F.col("_dep").alias("departure_time"),
        add_micros("_dep", F.col("duration_minutes").cast("long") * MICROS_PER_MINUTE).alias("arrival_time"),
        "first_class_fare", "business_class_fare",
    )
    ret_dep = add_micros("_dep", F.col("return_offset_minutes").cast("long") * MICROS_PER_MINUTE)
    inbound = legs.where(F.col("return_flight_number").isNotNull()).select(
        F.col("return_flight_number").alias("flight_number"),
        "aircraft_registration",
        F.col("destination_airport").alias("origin_airport"),
        F.col("origin_airport").alias("destination_airport"),
        ret_dep.alias("departure_time"),
        add_micros(ret_dep, F.col("return_duration_minutes").cast("long") * MICROS_PER_MINUTE).alias("arrival_time"),
        "first_class_fare", "business_class_fare",
    )
    return outbound.unionByName(inbound).select(*SCHEDULE_COLUMNS)
