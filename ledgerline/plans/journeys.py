"""Journeys over several flights: what a timetable allows, and what passengers have booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, instant_from_micros, instant_micros
from ledgerline.plans.airline_common import FLIGHT_KEY, bookings, flights, tickets
from ledgerline.session import scratch_path

# Stands for all unnamed travellers, so two of its tickets are no one's journey.
PLACEHOLDER = ("000000000", "Unknown")


def operated_flights(spark: SparkSession, base: str) -> DataFrame:
    """Flights that land after they leave: of rows with one flight number and departure, those landing last.

    Times are also given in microseconds, as ``_leaves`` and ``_lands``.
    """
    rows = flights(spark, base).withColumns({"_leaves": instant_micros("departure_time"), "_lands": instant_micros("arrival_time")})
    rows = rows.where("_leaves < _lands")
    latest = rows.groupBy(*FLIGHT_KEY).agg(F.max("_lands").alias("_lands"))
    return rows.join(latest, [*FLIGHT_KEY, "_lands"], "left_semi")


def earliest_arrivals(spark: SparkSession, base: str, origin: str | None = None, start: str = "2025-03-01 00:00:00",
                      connection_minutes: int = 60) -> DataFrame:
    """How soon a traveller leaving ``origin`` at ``start`` (UTC) or later can be at every other airport.

    Without ``origin``, the airport with the most departures is taken. Journeys
    grow by one flight a round: each airport that the last round reached sooner offers
    its later flights to the next round, until no arrival improves. An
    airport's time in round n is the best with n flights at most, so the round that
    last improved it is also the smallest number of flights. A round
    keeps one row for each airport; it is checkpointed, so rounds don't pile up in the plan.
    """
    if origin is None:
        busiest = flights(spark, base).groupBy("origin_airport").count().orderBy(F.desc("count"), "origin_airport").first()
        origin = busiest["origin_airport"] if busiest else ""
    legs = operated_flights(spark, base).select("origin_airport", "destination_airport", "_leaves", "_lands").distinct()
    began = spark.range(1).select(F.unix_micros(F.to_timestamp(F.concat(F.lit(start), F.lit("+00:00")))).alias("t")).first()["t"]
    path = scratch_path(spark, "legs")
    legs.where(F.col("_leaves") >= began).write.parquet(path)
    legs = spark.read.schema(legs.schema).parquet(path)

    change = connection_minutes * MICROS_PER_MINUTE
    # The first flight needs no time to change, so the traveller arrives that much before the start.
    reached = spark.createDataFrame([(origin, began - change, 0, True)], "airport string, _lands bigint, flights int, _new boolean")
    rounds = 0
    while True:
        rounds += 1
        at = reached.where("_new").select(F.col("airport").alias("origin_airport"), (F.col("_lands") + change).alias("_ready"))
        further = legs.join(at, "origin_airport").where("_leaves >= _ready").groupBy(F.col("destination_airport").alias("airport")).agg(
            F.min("_lands").alias("_lands")).select("airport", "_lands", F.lit(rounds).alias("flights"), F.lit(True).alias("_new"))
        # The earlier arrival wins, and of equal ones the one with fewer flights.
        both = reached.withColumn("_new", F.lit(False)).unionByName(further)
        reached = both.groupBy("airport").agg(F.min(F.struct("_lands", "flights", "_new")).alias("_s")).select("airport", "_s.*").checkpoint()
        if reached.where("_new").isEmpty():
            break
    return reached.where(F.col("airport") != origin).select(
        F.col("airport").alias("airport_code"), instant_from_micros("_lands").alias("arrival_time"), "flights")


def connecting_itineraries(spark: SparkSession, base: str, min_minutes: int = 60, max_minutes: int = 24 * 60) -> DataFrame:
    """Pairs of a passenger's flights that connect at one airport within a time window, both ends included.

    Each passenger's arrivals at an airport are cut into time buckets as wide as the window
    and joined only to departures there, so a passenger with very many tickets is
    spread over many tasks.
    """
    held = tickets(spark, base).where(~((F.col("passport_number") == PLACEHOLDER[0]) & (F.col("passport_country") == PLACEHOLDER[1])))
    who = ["passport_number", "passport_country"]
    flown = held.select("booking_reference", *who).distinct().join(bookings(spark, base), "booking_reference").select(*who, *FLIGHT_KEY).distinct()
    legs = operated_flights(spark, base).select(*FLIGHT_KEY, "origin_airport", "destination_airport", "_leaves", "_lands").distinct()
    flown = flown.join(legs, FLIGHT_KEY)

    least, most = min_minutes * MICROS_PER_MINUTE, max_minutes * MICROS_PER_MINUTE
    width = F.lit(max(most - least, MICROS_PER_HOUR))
    bucket = lambda micros: F.floor(micros / width).cast("long")
    arrivals = flown.select(
        *who, F.col("destination_airport").alias("connecting_airport"), F.col("flight_number").alias("first_flight"),
        F.col("departure_time").alias("first_departure"), "_lands",
        F.explode(F.sequence(bucket(F.col("_lands") + least), bucket(F.col("_lands") + most))).alias("_b"))
    departures = flown.select(
        *who, F.col("origin_airport").alias("connecting_airport"), F.col("flight_number").alias("second_flight"),
        F.col("departure_time").alias("second_departure"), "_leaves", bucket(F.col("_leaves")).alias("_b")).distinct()
    wait = F.col("_leaves") - F.col("_lands")
    pairs = arrivals.join(departures, [*who, "connecting_airport", "_b"]).where(wait.between(least, most))
    return pairs.select(
        *who, "first_flight", "first_departure", "connecting_airport", "second_flight", "second_departure",
        (wait / F.lit(float(MICROS_PER_MINUTE))).alias("connection_minutes")).distinct()
