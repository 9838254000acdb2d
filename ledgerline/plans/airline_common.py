"""Relations shared by the airline jobs: flights, bookings, tickets and seat maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators.expand import seat_counts, seat_map
from ledgerline.sources.tables import read_table

FLIGHT_KEY = ["flight_number", "departure_time"]


def flights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flightschedule")


def flight_columns(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    """Distinct projections of the stored flights.

    Removing repeats from the projection gives the same rows as projecting the
    distinct flights, without shuffling the columns that are not needed.
    """
    return read_table(spark, base, "flightschedule", distinct=False).select(*cols).distinct()


def bookings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct bookings that name a flight: booking_reference, flight_number, departure_time.

    Stored rows with the same booking_reference are copies of one another, so
    the flight columns are projected before duplicates are removed and the
    scan never reads booking_date.
    """
    return (
        read_table(spark, base, "reservations", distinct=False)
        .where(F.col("flight_number").isNotNull() & F.col("departure_time").isNotNull())
        .select("booking_reference", *FLIGHT_KEY)
        .distinct()
    )


def tickets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reservation_passengers")


def ticket_flights(spark: SparkSession, base: str, ticket_frame: DataFrame | None = None) -> DataFrame:
    """Distinct tickets with the flight key their booking names (exact booking_reference)."""
    tk = tickets(spark, base) if ticket_frame is None else ticket_frame
    return tk.join(bookings(spark, base), "booking_reference")


def seats(spark: SparkSession, base: str) -> DataFrame:
    """The seat map derived from the aircraft layouts."""
    return seat_map(read_table(spark, base, "aircrafts"))


def aircraft_capacity(spark: SparkSession, base: str) -> DataFrame:
    return seat_counts(seats(spark, base))


def seated_flights(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (flight_number, departure_time, aircraft_registration) whose aircraft has seats, with total_seats."""
    keys = flight_columns(spark, base, [*FLIGHT_KEY, "aircraft_registration"])
    cap = aircraft_capacity(spark, base).select("aircraft_registration", "total_seats")
    return keys.join(cap, "aircraft_registration").select(*FLIGHT_KEY, "aircraft_registration", "total_seats")
