"""The full rule set of every table, as tagged violating rows.

Each rule yields the distinct rows of one table that break it, tagged with
the rule's kind (too_long, missing, key, orphan, check, overlap) and name.
Audits count these rows; loads quarantine them and store the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.time import MICROS_PER_DAY, wall_micros
from ledgerline.operators.integrity import decimal_overflow, orphan_values, union_all
from ledgerline.operators.overlaps import HIGH, LOW, overlapped_periods
from ledgerline.sources.catalog import AIRLINE_TABLES, DECIMAL_LIMITS, DENTAL_TABLES, TABLES
from ledgerline.sources.sinks import written
from ledgerline.sources.tables import read_table

ALL_TABLES = AIRLINE_TABLES + DENTAL_TABLES
KINDS = ("too_long", "missing", "key", "orphan", "check", "overlap")

# (child table, child columns, parent table, parent columns, rule name)
REFERENCE_RULES = (
    ("flightschedule", ("aircraft_registration",), "aircrafts", ("registration_number",), "aircraft"),
    ("flightschedule", ("origin_airport",), "airports", ("airport_code",), "origin"),
    ("flightschedule", ("destination_airport",), "airports", ("airport_code",), "destination"),
    ("reservation_passengers", ("booking_reference",), "reservations", ("booking_reference",), "booking"),
    ("reservation_passengers", ("passport_number", "passport_country"), "passengers",
     ("passport_number", "passport_country"), "passenger"),
    ("reservations", ("flight_number", "departure_time"), "flightschedule", ("flight_number", "departure_time"), "flight"),
    ("appointments", ("dentist_license",), "dentists", ("dentist_license",), "dentist"),
    ("appointments", ("treatment_name",), "treatments", ("treatment_name",), "treatment"),
    ("dentist_specialties", ("dentist_license",), "dentists", ("dentist_license",), "dentist"),
    ("dentist_specialties", ("treatment_name",), "treatments", ("treatment_name",), "treatment"),
    ("appointment_treatments", ("appointment_id",), "appointments", ("appointment_id",), "appointment"),
    ("appointment_treatments", ("dentist_license", "treatment_name"), "dentist_specialties",
     ("dentist_license", "treatment_name"), "specialty"),
)


def check_rules(as_of: str) -> dict[str, list[tuple[str, F.Column]]]:
    """Value rules per table; a row fails when the rule is false (NULL passes)."""
    return {
        "flightschedule": [("flight_times", F.col("departure_time") < F.col("arrival_time"))],
        "reservation_passengers": [("ticket_class", F.col("service_class").isin("First", "Business"))],
        "passengers": [("passport_expiry", F.col("passport_expire_date") > F.lit(as_of).cast("date"))],
        "appointment_treatments": [("positive_count", F.col("number_treatments") > 0)],
        "appointments": [("period_order", F.col("appointment_period.lo") <= F.col("appointment_period.hi"))],
    }


def applicable_kinds(name: str) -> list[str]:
    spec = TABLES[name]
    kinds = []
    if spec.lengths or any(t == name for t, _ in DECIMAL_LIMITS):
        kinds.append("too_long")
    kinds += ["missing", "key"]
    if any(r[0] == name for r in REFERENCE_RULES):
        kinds.append("orphan")
    if name in check_rules("2026-01-01"):
        kinds.append("check")
    if name == "appointments":
        kinds.append("overlap")
    return kinds


def _any(exprs):
    return reduce(lambda a, b: a | b, exprs)


def _with_period(appointments: DataFrame) -> DataFrame:
    """Add the period's bounds as ``_lo`` and ``_hi`` microseconds, NULL bounds as unbounded."""
    lo, hi = wall_micros(F.col("appointment_period.lo")), wall_micros(F.col("appointment_period.hi"))
    return appointments.withColumns({"_lo": F.coalesce(lo, F.lit(LOW)), "_hi": F.coalesce(hi, F.lit(HIGH))})


def _distinct_rows(stored: DataFrame, key: list[str]) -> DataFrame:
    """Distinct rows, with ``_repeated`` telling whether another stored row, be it a copy, has the same key.

    Rows are dealt by their key once, which serves both questions. Rows without
    a whole key have no partner to meet, so they are dealt by all their values.
    """
    cols = stored.columns
    keyless = _any([F.col(c).isNull() for c in key])
    dealt = stored.withColumn("_alone", F.when(keyless, F.xxhash64(*cols))).repartition(*key, "_alone")
    rows = dealt.groupBy(*cols, "_alone").agg(F.count("*").alias("_copies"))
    same_key = F.sum("_copies").over(Window.partitionBy(*key, "_alone"))
    return rows.select(*cols, (~keyless & (same_key > 1)).alias("_repeated"))


def flagged_rows(spark: SparkSession, base: str, name: str, as_of: str = "2026-01-01",
                 raw: dict[str, DataFrame] | None = None) -> tuple[DataFrame, list[tuple[str, str, str]]]:
    """Distinct rows of ``name`` with one boolean column per rule, and the (kind, rule, column) list.

    Rules on a row's own values are expressions in one projection, and repeated
    keys are found while repeated rows are removed. Rules that need other rows
    (references, overlaps) are each one left join against a distinct,
    pre-aggregated set of offending keys.

    The distinct rows and each set of offending keys are stored first. So a
    table is de-duplicated once, rules read only the columns they need, and
    Spark knows which sets are small enough to be joined without moving the table.
    """
    raw = raw or {}
    get_raw = lambda t: raw[t] if t in raw else read_table(spark, base, t, distinct=False)
    spec = TABLES[name]
    stored = get_raw(name)
    cols = stored.columns
    rows = written(_distinct_rows(stored, list(spec.key)), f"distinct-{name}")
    rules: list[tuple[str, str, str]] = []
    exprs = []

    def add(kind, rule, expr=None):
        col = f"_f{len(rules)}"
        rules.append((kind, rule, col))
        if expr is not None:
            exprs.append(F.coalesce(expr, F.lit(False)).alias(col))
        return col

    for col, limit in spec.lengths.items():
        add("too_long", f"too_long:{col}", F.length(col) > limit)
    for (t, col), (p, sc) in DECIMAL_LIMITS.items():
        if t == name:
            add("too_long", f"precision:{col}", decimal_overflow(col, p, sc))
    for col in spec.required:
        add("missing", f"missing:{col}", F.col(col).isNull())
    key = list(spec.key)
    null_key = _any([F.col(c).isNull() for c in key])
    add("key", "key_null", null_key)
    for rule, expr in check_rules(as_of).get(name, []):
        add("check", rule, ~F.coalesce(expr, F.lit(True)))
    add("key", "key_repeated", F.col("_repeated"))
    flagged = rows.select("*", *exprs)

    def join_flag(kind, rule, offenders: DataFrame, on: list[str]):
        col = add(kind, rule)
        marked = written(offenders.select(*on).distinct(), f"offenders-{name}").withColumn(col, F.lit(True))
        return col, marked

    for child, ccols, parent, pcols, rule in REFERENCE_RULES:
        if child == name:
            bad = orphan_values(rows, list(ccols), get_raw(parent), list(pcols))
            col, marked = join_flag("orphan", rule, bad, list(ccols))
            flagged = flagged.join(marked, list(ccols), "left").withColumn(col, F.coalesce(F.col(col), F.lit(False)))
    if name == "appointments":
        flagged = _with_period(flagged)
        for key, rule in (("dentist_license", "dentist_overlap"), ("patient_phone", "patient_overlap")):
            on = [key, "_lo", "_hi"]
            col, marked = join_flag("overlap", rule, overlapped_periods(_with_period(rows), key, MICROS_PER_DAY), on)
            flagged = flagged.join(marked, on, "left").withColumn(col, F.coalesce(F.col(col), F.lit(False)))
    return flagged.select(*cols, *[c for _, _, c in rules]), rules


def table_violations(spark: SparkSession, base: str, name: str, as_of: str = "2026-01-01",
                     raw: dict[str, DataFrame] | None = None) -> DataFrame:
    """Distinct rows of ``name`` breaking each rule: the table's columns plus ``kind`` and ``rule``."""
    return broken_rules(*flagged_rows(spark, base, name, as_of, raw))


def broken_rules(flagged: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """One row per flagged row and rule it breaks, with the rule's ``kind`` and ``rule``."""
    cols = [c for c in flagged.columns if not c.startswith("_f")]
    tags = F.array(*[F.when(F.col(c), F.struct(F.lit(k).alias("kind"), F.lit(r).alias("rule"))) for k, r, c in rules])
    return (flagged.select(*cols, F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("_t"))
            .select(*cols, "_t.kind", "_t.rule"))


def audit_counts(spark: SparkSession, base: str, names=ALL_TABLES, as_of: str = "2026-01-01") -> DataFrame:
    """Distinct violating rows per table and kind, zero for kinds that apply but find nothing."""
    parts = []
    for name in names:
        flagged, rules = flagged_rows(spark, base, name, as_of)
        kinds = applicable_kinds(name)
        per_kind = {k: _any([F.col(c) for kk, _, c in rules if kk == k]) for k in kinds}
        counts = flagged.agg(*[F.count_if(e).alias(k) for k, e in per_kind.items()])
        stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("long").alias("violations"))
                                      for k in kinds]))
        parts.append(counts.select(stacked.alias("_s")).select(F.lit(name).alias("table_name"), "_s.kind", "_s.violations"))
    return union_all(parts)
