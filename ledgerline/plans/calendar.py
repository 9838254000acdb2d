"""Keeping the dental calendar: new appointments in, and the free time left for more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, ntz_from_micros
from ledgerline.operators.integrity import APPOINTMENT_DEFAULTS, with_defaults
from ledgerline.operators.overlaps import free_gaps, overlap_counts
from ledgerline.plans.dental import APPOINTMENT_COLUMNS, appointment_rows, with_bounds, with_new_ids
from ledgerline.session import scratch_path
from ledgerline.sources import sinks
from ledgerline.sources.catalog import TABLES
from ledgerline.sources.tables import read_table, table_path

# Column of a request, table and column that must hold its value, and the rule broken otherwise.
_PARENTS = [
    ("patient_phone", "patients", "phone_number", "no_patient"),
    ("dentist_license", "dentists", "dentist_license", "no_dentist"),
    ("treatment_name", "treatments", "treatment_name", "no_treatment"),
]


def _as_stored(rows: DataFrame) -> DataFrame:
    period = F.struct("lo", "hi").cast(TABLES["appointments"].schema["appointment_period"].dataType)
    return rows.withColumn("appointment_period", period).select(*TABLES["appointments"].columns)


def schedule_appointment_requests(spark: SparkSession, base: str, requests: DataFrame | None = None,
                                  target: str | None = None) -> DataFrame:
    """Judge a batch of appointment requests against the stored calendar; store all of it or nothing.

    ``requests`` has ``patient_phone``, ``dentist_license``, ``treatment_name``,
    ``lo`` and ``hi``, and may have ``reminder_sent`` and ``checked_in``, which
    are false where left out or NULL. Without a batch, the stored appointments
    that have no id yet are the requests. Each gets an id above all stored ones.

    Returns every request with the sorted list of rules it has ``broken``: no
    such patient, dentist or treatment, texts that are too long, a period that
    ends before it starts, or one that overlaps another request or a stored
    appointment of the same dentist or patient. What is wrong among stored
    appointments alone is not held against a request.

    With ``target``, the broken requests are written to ``rejected_requests``
    there, and if there are none, the calendar with the requests to
    ``appointments``.
    """
    stored = appointment_rows(spark, base)
    calendar = stored.where(F.col("appointment_id").isNotNull())
    batch = stored.where(F.col("appointment_id").isNull())
    if requests is not None:
        columns = APPOINTMENT_COLUMNS[1:]
        batch = with_defaults(requests, APPOINTMENT_DEFAULTS).select(F.lit(None).cast("long").alias("appointment_id"), *columns).distinct()
    batch = with_new_ids(batch, calendar).fillna(APPOINTMENT_DEFAULTS)
    path = scratch_path(spark, "requests")
    batch.write.parquet(path)
    batch = spark.read.schema(batch.schema).parquet(path)

    judged = batch
    breaks = {}
    for column, table, parent, rule in _PARENTS:
        known = read_table(spark, base, table, distinct=False).select(F.col(parent).alias(column)).distinct().withColumn(f"_{rule}", F.lit(False))
        judged = judged.join(known, column, "left")
        breaks[rule] = F.coalesce(f"_{rule}", F.lit(True))
    periods, booked = with_bounds(batch), with_bounds(calendar)
    for column, rule in (("dentist_license", "dentist_overlap"), ("patient_phone", "patient_overlap")):
        counted = overlap_counts(periods, column, ["appointment_id"], MICROS_PER_DAY, others=booked)
        judged = judged.join(counted.withColumnRenamed("overlaps", f"_{rule}"), "appointment_id", "left")
        breaks[rule] = F.col(f"_{rule}") > 0
    lengths = TABLES["appointments"].lengths
    breaks["too_long"] = F.greatest(*[F.length(c) > n for c, n in lengths.items()])
    breaks["bad_period"] = F.col("lo") > F.col("hi")
    broken = F.array_compact(F.array(*[F.when(breaks[rule], rule) for rule in sorted(breaks)]))
    judged = judged.select(*APPOINTMENT_COLUMNS, broken.alias("broken"))

    if target is not None:
        rejected = table_path(target, "rejected_requests")
        sinks.replace_table(judged.where(F.size("broken") > 0), rejected)
        if spark.read.parquet(rejected).isEmpty():
            sinks.replace_table(_as_stored(calendar.unionByName(batch)), table_path(target, "appointments"))
    return judged


def open_appointment_slots(spark: SparkSession, base: str, treatment: str = "Check-up Exam", first_day: str = "2026-01-01",
                           last_day: str = "2026-12-31", opens: int = 8 * 60, closes: int = 18 * 60) -> DataFrame:
    """Every free gap long enough for a treatment, for each dentist who may perform it.

    Opening hours are given in minutes after midnight and hold on every day from
    ``first_day`` to ``last_day``. A gap is as long as the day's opening hours and
    the dentist's other appointments leave it, so gaps never touch. Appointments
    without a start or an end block all days before or after them.
    """
    length = read_table(spark, base, "treatments").where(F.col("treatment_name") == treatment).agg(F.max("treatment_duration_min")).first()[0]
    day = lambda c: F.datediff(F.lit(c).cast("date"), F.lit("1970-01-01").cast("date"))
    dentists = read_table(spark, base, "dentist_specialties", distinct=False).where(F.col("treatment_name") == treatment).select("dentist_license").distinct()
    days = F.explode(F.when(day(first_day) <= day(last_day), F.sequence(day(first_day), day(last_day))))
    hours = [(F.col("_day") * F.lit(MICROS_PER_DAY) + F.lit(m * MICROS_PER_MINUTE)) for m in (opens, closes)]
    spans = dentists.select("dentist_license", days.alias("_day")).select("*", hours[0].alias("_lo"), hours[1].alias("_hi")).where("_lo < _hi")

    busy = with_bounds(appointment_rows(spark, base, distinct=False)).where("_lo < _hi").join(dentists, "dentist_license", "left_semi")
    of_day = lambda c: F.floor(F.col(c) / F.lit(MICROS_PER_DAY)).cast("int")
    low, high = F.greatest(of_day("_lo"), day(first_day)), F.least(of_day("_hi"), day(last_day))
    busy = busy.select("dentist_license", "_lo", "_hi", F.explode(F.when(low <= high, F.sequence(low, high))).alias("_day"))
    gaps = free_gaps(busy, spans, ["dentist_license", "_day"])
    minutes = (F.col("_hi") - F.col("_lo")) / F.lit(float(MICROS_PER_MINUTE))
    return gaps.where(minutes >= F.lit(length)).select(
        "dentist_license", ntz_from_micros("_lo").alias("free_from"), ntz_from_micros("_hi").alias("free_to"), minutes.alias("free_minutes"))
