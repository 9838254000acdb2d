"""The streaming jobs.

* Booking ingest lands reservations in a stored bookings table.
* Flight ticket counts land tickets and bookings (one stream of both, in any
  order) and recompute the count of every flight a batch touches.
* Appointment conflicts land appointments and recompute the double-booking
  flags of every dentist a batch touches, with the same bucketed overlap
  sweep as the batch job, so a late row raises the counts of earlier rows.

Each job runs until the available input is processed and returns the stored
result. Its state lives under ``target`` (by default a fresh folder below the
session's checkpoint folder); rerunning with the same ``target`` resumes from
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ledgerline.functions.time import MICROS_PER_DAY
from ledgerline.operators.overlaps import overlap_counts
from ledgerline.plans.dental import APPOINTMENT_COLUMNS, with_bounds
from ledgerline.session import scratch_path
from ledgerline.sources.catalog import TABLES
from ledgerline.streaming.landing import Versions, append_new, ensure_table, file_stream

FLIGHT_KEY = ["flight_number", "departure_time"]


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_booking_ingest(spark: SparkSession, base: str, target: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Land reservations, in any order and with repeats, in a stored bookings table exactly once."""
    root = (target or scratch_path(spark, "booking-ingest")).rstrip("/")
    table = f"{root}/bookings"
    schema = TABLES["reservations"].schema
    ensure_table(spark, table, schema)

    def land(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, table, ["booking_reference"])

    q = (file_stream(spark, base, "reservations", source=source).writeStream.foreachBatch(land)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(schema).parquet(table)


_COUNT_SCHEMA = T.StructType([
    T.StructField("flight_number", T.StringType()), T.StructField("departure_time", T.TimestampType()),
    T.StructField("tickets", T.LongType()),
])


def _as_events(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """One stream of both inputs: a kind tag plus the columns of each."""
    b = bookings.select(F.lit("booking").alias("kind"), F.struct(*bookings.columns).alias("booking"),
                        F.lit(None).cast(tickets.schema.simpleString()).alias("ticket"))
    t = tickets.select(F.lit("ticket").alias("kind"),
                       F.lit(None).cast(bookings.schema.simpleString()).alias("booking"), F.struct(*tickets.columns).alias("ticket"))
    return b.unionByName(t)


def stream_flight_bookings(spark: SparkSession, base: str, target: str | None = None,
                           bookings_source: str | None = None, tickets_source: str | None = None) -> DataFrame:
    """Running ticket count per flight as tickets and bookings stream in, in any order."""
    root = (target or scratch_path(spark, "flight-bookings")).rstrip("/")
    bk_path, tk_path = f"{root}/bookings", f"{root}/tickets"
    bk_schema, tk_schema = TABLES["reservations"].schema, TABLES["reservation_passengers"].schema
    ensure_table(spark, bk_path, bk_schema)
    ensure_table(spark, tk_path, tk_schema)
    counts = Versions(spark, f"{root}/counts", _COUNT_SCHEMA)

    def land(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new_b = batch.where(F.col("kind") == "booking").select("booking.*")
        new_t = batch.where(F.col("kind") == "ticket").select("ticket.*")
        append_new(new_b, bk_path, ["booking_reference"])
        append_new(new_t, tk_path, ["booking_reference", "passport_number", "passport_country"])
        stored_b = s.read.schema(bk_schema).parquet(bk_path).where(
            F.col("flight_number").isNotNull() & F.col("departure_time").isNotNull())
        stored_t = s.read.schema(tk_schema).parquet(tk_path)
        # Flights this batch can change, from its own rows, so a replay recomputes them again.
        touched = new_b.select(*FLIGHT_KEY).unionByName(
            stored_b.join(new_t.select("booking_reference").distinct(), "booking_reference", "left_semi").select(*FLIGHT_KEY)
        ).where(F.col("flight_number").isNotNull() & F.col("departure_time").isNotNull()).distinct()
        fresh = (stored_t.join(stored_b.join(touched, FLIGHT_KEY, "left_semi"), "booking_reference")
                 .groupBy(*FLIGHT_KEY).agg(F.count("*").alias("tickets")))
        merged = counts.read().join(touched, FLIGHT_KEY, "left_anti").unionByName(fresh)
        counts.write(merged, batch_id)

    events = _as_events(file_stream(spark, base, "reservations", source=bookings_source),
                        file_stream(spark, base, "reservation_passengers", source=tickets_source))
    q = (events.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return counts.read()


_FLAG_SCHEMA = T.StructType([
    T.StructField("appointment_id", T.LongType()), T.StructField("dentist_license", T.StringType()),
    T.StructField("patient_phone", T.StringType()), T.StructField("lo", T.TimestampNTZType()),
    T.StructField("hi", T.TimestampNTZType()), T.StructField("overlaps", T.LongType()),
])


def stream_appointment_conflicts(spark: SparkSession, base: str, target: str | None = None,
                                 source: str | None = None) -> DataFrame:
    """Double-booked dentist appointments, kept current as appointments stream in."""
    root = (target or scratch_path(spark, "appointment-conflicts")).rstrip("/")
    table = f"{root}/appointments"
    schema = TABLES["appointments"].schema
    ensure_table(spark, table, schema)
    flags = Versions(spark, f"{root}/flags", _FLAG_SCHEMA)

    def land(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        append_new(batch, table, list(schema.fieldNames()))
        touched = batch.select("dentist_license").where(F.col("dentist_license").isNotNull()).distinct()
        stored = s.read.schema(schema).parquet(table).distinct().join(touched, "dentist_license", "left_semi")
        rows = stored.select(
            "appointment_id", "patient_phone", "dentist_license", "treatment_name",
            F.col("appointment_period.lo").alias("lo"), F.col("appointment_period.hi").alias("hi"),
            "reminder_sent", "checked_in",
        ).where(F.coalesce(F.col("lo") <= F.col("hi"), F.lit(True)))
        counted = overlap_counts(with_bounds(rows), "dentist_license", APPOINTMENT_COLUMNS, MICROS_PER_DAY)
        fresh = counted.where(F.col("overlaps") > 0).select(*_FLAG_SCHEMA.fieldNames())
        flags.write(flags.read().join(touched, "dentist_license", "left_anti").unionByName(fresh), batch_id)

    q = (file_stream(spark, base, "appointments", source=source).writeStream.foreachBatch(land)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return flags.read()
