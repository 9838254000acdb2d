"""Table tidying jobs: numbering bookings, deduplicating tickets, flattening addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.text import flatten_lines
from ledgerline.operators.ranking import global_row_number
from ledgerline.sources.tables import read_table


def number_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Booking numbers 1, 2, ... in booking-reference order over the whole table."""
    refs = read_table(spark, base, "reservations").select("booking_reference").distinct()
    return global_row_number(refs, [F.col("booking_reference").asc_nulls_first()], "booking_num")


def dedupe_tickets(spark: SparkSession, base: str) -> DataFrame:
    """One ticket per booking and passenger: the smallest class, then seat, NULLs last.

    The choice is a grouped ``min`` over a struct, which combines map-side, so a
    key repeated many times (the placeholder passenger) is no hotter than others.
    """
    tk = read_table(spark, base, "reservation_passengers", distinct=False)
    key = ["booking_reference", "passport_number", "passport_country"]
    pick = F.min(
        F.struct(
            F.col("service_class").isNull().alias("c0"), F.col("service_class").alias("c1"),
            F.col("seat_number").isNull().alias("s0"), F.col("seat_number").alias("s1"),
        )
    ).alias("_best")
    return tk.groupBy(*key).agg(pick).select(
        *key, F.col("_best.s1").alias("seat_number"), F.col("_best.c1").alias("service_class")
    )


def flatten_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Passenger addresses on one line: each line break becomes ', '."""
    ps = read_table(spark, base, "passengers").where(F.col("address").isNotNull())
    return ps.select("passport_number", "passport_country", flatten_lines("address").alias("address"))
