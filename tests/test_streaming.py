"""Streams that arrive in pieces, out of order and with a restart equal the batch results."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerline.sources.tables import read_table
from ledgerline.streaming import jobs
from tests.compare import assert_same_rows, rows_of_spark


def _land(spark, df, folder, pieces, start, stop):
    """Write pieces [start, stop) of ``df`` (split by a hash, repeats included) as separate files."""
    parts = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    for p in range(start, stop):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def test_booking_ingest_is_exactly_once_across_restarts(spark, odd_dir, tmp_path):
    bookings = read_table(spark, odd_dir, "reservations", distinct=False)
    landing, target = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, bookings, landing, 3, 0, 1)
    jobs.stream_booking_ingest(spark, odd_dir, target=target, source=landing)
    _land(spark, bookings, landing, 3, 1, 3)
    # The same rows landing again later must not be stored twice.
    _land(spark, bookings, landing, 3, 0, 1)
    jobs.stream_booking_ingest(spark, odd_dir, target=target, source=landing)
    got = jobs.stream_booking_ingest(spark, odd_dir, target=target, source=landing)
    assert_same_rows(rows_of_spark(got), rows_of_spark(bookings.distinct()), "ingest")


def test_ticket_counts_with_tickets_before_bookings(spark, odd_dir, tmp_path):
    bookings = read_table(spark, odd_dir, "reservations", distinct=False)
    tickets = read_table(spark, odd_dir, "reservation_passengers", distinct=False)
    bl, tl, target = str(tmp_path / "b"), str(tmp_path / "t"), str(tmp_path / "state")
    _land(spark, tickets, tl, 2, 0, 2)
    _land(spark, bookings, bl, 2, 0, 1)
    jobs.stream_flight_bookings(spark, odd_dir, target=target, bookings_source=bl, tickets_source=tl)
    _land(spark, bookings, bl, 2, 1, 2)
    got = jobs.stream_flight_bookings(spark, odd_dir, target=target, bookings_source=bl, tickets_source=tl)
    want = (tickets.distinct().join(bookings.distinct().where(F.col("flight_number").isNotNull() & F.col("departure_time").isNotNull()),
                                    "booking_reference")
            .groupBy("flight_number", "departure_time").agg(F.count("*").alias("tickets")))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "counts")


def test_tables_stored_as_folders_are_streamed(spark, small_dir, tmp_path):
    for name in ("reservations", "reservation_passengers", "appointments"):
        read_table(spark, small_dir, name, distinct=False).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_booking_ingest, jobs.stream_flight_bookings, jobs.stream_appointment_conflicts):
        from_file = rows_of_spark(job(spark, small_dir))
        assert from_file
        assert_same_rows(rows_of_spark(job(spark, str(tmp_path))), from_file, job.__name__)


@pytest.mark.parametrize("job", [jobs.stream_flight_bookings, jobs.stream_appointment_conflicts, jobs.stream_booking_ingest])
def test_files_that_wait_make_one_batch(spark, small_dir, tmp_path, job):
    for name in ("reservations", "reservation_passengers", "appointments"):
        read_table(spark, small_dir, name, distinct=False).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    job(spark, str(tmp_path), target=str(tmp_path / "state"))
    assert [f for f in os.listdir(tmp_path / "state" / "_checkpoint" / "commits") if f.isdigit()] == ["0"]
