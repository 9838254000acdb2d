"""Schedule and seat-map jobs: expand route plans and layouts, merge plans, find aircraft conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, instant_micros
from ledgerline.operators.expand import SCHEDULE_COLUMNS, expand_routes, seat_map
from ledgerline.operators.overlaps import overlapping_pairs
from ledgerline.operators.ranking import rank_within
from ledgerline.sources import sinks
from ledgerline.sources.tables import read_table, table_path

FLIGHT_KEY = ["flight_number", "departure_time"]


def build_seat_configurations(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The seat map of every aircraft, one row per labelled seat.

    With ``target``, the whole stored map ``target/seat_configurations`` is
    cleared and reloaded.
    """
    seats = seat_map(read_table(spark, base, "aircrafts"))
    if target is not None:
        path = table_path(target, "seat_configurations")
        sinks.replace_table(seats, path)
        return spark.read.parquet(path)
    return seats


def seat_positions(spark: SparkSession, base: str) -> DataFrame:
    """Each seat's position within its aircraft and class, labels ordered as text (10A before 3A)."""
    seats = seat_map(read_table(spark, base, "aircrafts"))
    return rank_within(seats, ["aircraft_registration", "service_class"], ["seat_number"], "seat_position")


def build_flight_schedule(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Dated outbound and return flights expanded from the route plan.

    With ``target``, the flights are appended to ``target/flightschedule`` and
    the generated rows whose key repeats or that do not depart before they
    arrive are written to ``target/schedule_findings``.
    """
    flights = expand_routes(read_table(spark, base, "routes"))
    if target is not None:
        sinks.append_missing(flights, table_path(target, "flightschedule"), SCHEDULE_COLUMNS)
        sinks.replace_table(schedule_findings(flights), table_path(target, "schedule_findings"))
    return flights


def schedule_findings(flights: DataFrame) -> DataFrame:
    """Generated flights whose key repeats, or that do not depart before they arrive."""
    repeated = (
        flights.groupBy(*FLIGHT_KEY).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
        .select(*FLIGHT_KEY, F.lit("key_repeated").alias("finding"))
    )
    inverted = flights.where(~(F.col("departure_time") < F.col("arrival_time"))).select(
        *FLIGHT_KEY, F.lit("departs_not_before_arrival").alias("finding")
    )
    return repeated.unionByName(inverted)


def merge_planned_flights(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Upsert the planned flights into the stored schedule; the plan wins on equal keys.

    With ``target``, the merged schedule is written as a new table version
    ``target/flightschedule`` and the replaced stored keys to
    ``target/replaced_keys``.
    """
    planned = expand_routes(read_table(spark, base, "routes"))
    stored = read_table(spark, base, "flightschedule")
    keys = planned.select(*FLIGHT_KEY).distinct()
    merged = stored.join(keys, FLIGHT_KEY, "left_anti").select(*SCHEDULE_COLUMNS).unionByName(planned)
    if target is not None:
        sinks.replace_table(merged, table_path(target, "flightschedule"))
        sinks.replace_table(stored.select(*FLIGHT_KEY).distinct().join(keys, FLIGHT_KEY, "left_semi"), table_path(target, "replaced_keys"))
        return spark.read.parquet(table_path(target, "flightschedule"))
    return merged


def aircraft_schedule_conflicts(spark: SparkSession, base: str, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Pairs of flights holding the same aircraft at overlapping times."""
    fs = read_table(spark, base, "flightschedule").where(F.col("departure_time") < F.col("arrival_time"))
    rows = fs.withColumn("_lo", instant_micros("departure_time")).withColumn("_hi", instant_micros("arrival_time"))
    payload = ["flight_number", "arrival_time", "departure_time", "origin_airport", "destination_airport",
               "first_class_fare", "business_class_fare"]
    pairs = overlapping_pairs(rows, "aircraft_registration", payload, bucket_micros)
    return pairs.select(
        F.col("_k").alias("aircraft_registration"),
        F.col("a.flight_number").alias("first_flight"),
        F.col("a.departure_time").alias("first_departure"),
        F.col("b.flight_number").alias("second_flight"),
        F.col("b.departure_time").alias("second_departure"),
        ((F.least("a._hi", "b._hi") - F.col("b._lo")) / F.lit(float(MICROS_PER_MINUTE))).alias("overlap_minutes"),
    )
