"""Patient accounts: what treatment lines charge, what payments settle, and what stays open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerline.plans.dental import appointment_rows
from ledgerline.sources import sinks
from ledgerline.sources.tables import read_table, table_path

MONEY = "decimal(30,2)"
WALK_IN_PHONE = "000-000-0000"  # stands for many people, so it has no one to write to


def _billed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Treatment lines with the ``patient_phone`` and ``day`` they are billed to.

    Both are NULL where no appointment has the line's id, or where its rows disagree on them.
    """
    visits = appointment_rows(spark, base).where(F.col("appointment_id").isNotNull()).groupBy("appointment_id").agg(
        F.min("patient_phone").alias("patient_phone"), F.min("lo").alias("lo"),
        ((F.min("patient_phone") == F.max("patient_phone")) & (F.min("lo") == F.max("lo")) & (F.count("lo") == F.count("*"))).alias("_one"))
    visits = visits.where("_one").select("appointment_id", "patient_phone", F.to_date("lo").alias("day"))
    return read_table(spark, base, "appointment_treatments").join(visits, "appointment_id", "left")


def _entries(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Charges and payments as one list: patient_phone, day, charged, paid."""
    none = F.lit(0).cast(MONEY)
    amount = lambda c: F.coalesce(F.col(c).cast(MONEY), none)
    charges = lines.where(F.col("day").isNotNull()).select("patient_phone", "day", amount("appointment_cost").alias("charged"), none.alias("paid"))
    return charges.unionByName(payments.select("patient_phone", F.col("payment_date").alias("day"), none.alias("charged"), amount("payment_amount").alias("paid")))


def patient_statement_run(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """What each patient was charged and paid in each month, with the balance carried forward.

    Entries are summed by month first, so a phone that many patients share
    carries one row a month into the running balance. With ``target``, writes the
    ``statements`` and the ``unbilled_lines``, whose patient or day is not clear.
    """
    lines = _billed_lines(spark, base)
    monthly = _entries(lines, read_table(spark, base, "patient_payments")).groupBy("patient_phone", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("charged").cast(MONEY).alias("charged"), F.sum("paid").cast(MONEY).alias("paid"))
    so_far = Window.partitionBy("patient_phone").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = monthly.withColumn("balance", F.sum(F.col("charged") - F.col("paid")).over(so_far).cast(MONEY))
    if target is not None:
        sinks.replace_table(out, table_path(target, "statements"))
        sinks.replace_table(lines.where(F.col("day").isNull()).drop("patient_phone", "day"), table_path(target, "unbilled_lines"))
    return out


def overdue_patient_balances(spark: SparkSession, base: str, as_of: str = "2026-07-01") -> DataFrame:
    """What each patient still owes on ``as_of``, by the age of the charge, oldest charges settled first.

    Refunds count as charges, and negative charges as payments. Since payments settle
    the oldest charges, an age's unpaid part follows from the sums of that age and the older
    ones, so one pass of sums does without ordering a patient's charges.
    """
    entries = _entries(_billed_lines(spark, base), read_table(spark, base, "patient_payments")).where(F.col("day") < F.lit(as_of).cast("date"))
    none = F.lit(0).cast(MONEY)
    owed = F.greatest("charged", none) + F.greatest(-F.col("paid"), none)
    settled = F.greatest("paid", none) + F.greatest(-F.col("charged"), none)
    age = F.datediff(F.lit(as_of).cast("date"), "day")
    ages = {"unpaid_older": age > 90, "unpaid_90": age.between(61, 90), "unpaid_60": age.between(31, 60), "unpaid_30": age <= 30}
    sums = entries.where(F.col("patient_phone") != WALK_IN_PHONE).groupBy("patient_phone").agg(
        F.sum(settled).cast(MONEY).alias("_left"), *[F.sum(F.when(of_age, owed).otherwise(none)).cast(MONEY).alias(c) for c, of_age in ages.items()])
    unpaid: dict[str, Column] = {}
    older: Column = none
    for c in ages:
        unpaid[c] = F.least(F.col(c), F.greatest(older + F.col(c) - F.col("_left"), none)).cast(MONEY)
        older = older + F.col(c)
    out = sums.select("patient_phone", *[unpaid[c].alias(c) for c in reversed(list(ages))], (older - F.col("_left")).cast(MONEY).alias("total"))
    return out.where(F.col("total") > 0)
