"""Deletes and key changes carried through related tables.

Every job returns what the change touches and, given a ``target`` folder,
writes the new table versions there: deletes only when nothing blocks them,
key changes followed by a key check of the rewritten tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.text import fold_case_trim, joined_text
from ledgerline.operators.changes import (
    AIRLINE_REFERENCES, DENTAL_REFERENCES, blocking_rows, cascade_reach, change_counts, remap, without,
)
from ledgerline.operators.expand import seat_map
from ledgerline.operators.integrity import key_violations, union_all
from ledgerline.sources import sinks
from ledgerline.sources.catalog import SEAT_CONFIGURATIONS, TABLES
from ledgerline.sources.tables import read_table, table_path

DENTAL = ["dentists", "treatments", "dentist_specialties", "appointments", "appointment_treatments"]

# Example parameters, used when a job is run without its own.
DEFAULT_DOOMED_DENTISTS = ("DDS000000003",)
DEFAULT_DOOMED_TREATMENTS = ("Molar Endodontics", "Porcelain Crown ")
DEFAULT_DOOMED_AIRCRAFT = ("ZQ-000002",)
DEFAULT_DOOMED_PASSENGERS = (("000000000", "Unknown"),)
DEFAULT_AIRPORT_CODES = (("CSX", "CSY"), ("JZD", "JZE"))
DEFAULT_REGISTRATIONS = (("ZQ-000001", "ZQ-900001"),)


def _key_of(name: str) -> list[str]:
    return list(SEAT_CONFIGURATIONS.key if name == "seat_configurations" else TABLES[name].key)


def _param_frame(spark: SparkSession, values, cols: list[str]) -> DataFrame:
    """A parameter given as a DataFrame or as Python values, as a DataFrame with ``cols``.

    A composite key may also be given as its key text, parts joined by '|'.
    """
    if isinstance(values, DataFrame):
        return values.toDF(*cols)
    rows = [tuple(v) if isinstance(v, (tuple, list)) else tuple(v.split("|")) if len(cols) > 1 else (v,)
            for v in values]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def _findings(rows: dict[str, DataFrame], effect: str) -> list[DataFrame]:
    out = []
    for name, df in rows.items():
        out.append(df.select(
            F.lit(effect).alias("effect"), F.lit(name).alias("table_name"),
            joined_text(_key_of(name), df.schema, empty_null=True).alias("row_text"),
        ))
    return out


def _dental_tables(spark, base):
    return {n: read_table(spark, base, n) for n in DENTAL}


def _delete(spark, tables, refs, start, doomed, target):
    reached = cascade_reach(tables, refs, start, doomed, from_keys=True)
    blockers = blocking_rows(tables, refs, reached, start, doomed)
    report = union_all(_findings({t: d.drop("_depth") for t, d in reached.items()}, "cascade")
                       + _findings(blockers, "blocker"))
    if target is not None:
        blocked = any(not b.isEmpty() for b in blockers.values())
        if not blocked:
            sinks.write_versions({t: without(tables[t], d.drop("_depth")) for t, d in reached.items()}, target)
    return report


def delete_dentists(spark: SparkSession, base: str, doomed: Iterable[str] | DataFrame = DEFAULT_DOOMED_DENTISTS,
                    target: str | None = None) -> DataFrame:
    """Dentists with their specialties and billed lines, unless an appointment still names one."""
    tables = _dental_tables(spark, base)
    keys = _param_frame(spark, doomed, ["dentist_license"])
    return _delete(spark, tables, DENTAL_REFERENCES, "dentists", keys, target)


def delete_treatments(spark: SparkSession, base: str, doomed: Iterable[str] | DataFrame = DEFAULT_DOOMED_TREATMENTS,
                      target: str | None = None) -> DataFrame:
    """Treatments with their specialties and billed lines, unless an appointment still names one."""
    tables = _dental_tables(spark, base)
    keys = _param_frame(spark, doomed, ["treatment_name"])
    return _delete(spark, tables, DENTAL_REFERENCES, "treatments", keys, target)


def delete_aircraft(spark: SparkSession, base: str, doomed: Iterable[str] | DataFrame = DEFAULT_DOOMED_AIRCRAFT,
                    target: str | None = None) -> DataFrame:
    """Aircraft and their seat maps, refused while any scheduled flight uses one."""
    ac = read_table(spark, base, "aircrafts")
    tables = {"aircrafts": ac, "seat_configurations": seat_map(ac), "flightschedule": read_table(spark, base, "flightschedule")}
    keys = _param_frame(spark, doomed, ["registration_number"])
    return _delete(spark, tables, AIRLINE_REFERENCES, "aircrafts", keys, target)


def _late_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Bookings made after their flight left: a natural set to cancel."""
    from ledgerline.functions.time import utc_wall_clock

    bk = read_table(spark, base, "reservations")
    return bk.where(F.col("booking_date") > utc_wall_clock("departure_time")).select("booking_reference")


def delete_reservations(spark: SparkSession, base: str, doomed: Iterable[str] | DataFrame | None = None,
                        target: str | None = None) -> DataFrame:
    """Cancel bookings with all their tickets; returns the remaining tickets.

    Without ``doomed``, the bookings made after departure are cancelled.
    """
    keys = _late_bookings(spark, base) if doomed is None else _param_frame(spark, doomed, ["booking_reference"])
    keys = keys.distinct()
    bk = read_table(spark, base, "reservations")
    tk = read_table(spark, base, "reservation_passengers")
    remaining = tk.join(keys, "booking_reference", "left_anti")
    if target is not None:
        sinks.write_versions({"reservations": bk.join(keys, "booking_reference", "left_anti"),
                              "reservation_passengers": remaining}, target)
    return remaining


def passenger_delete_blockers(spark: SparkSession, base: str,
                              doomed: Iterable[tuple[str, str]] | DataFrame = DEFAULT_DOOMED_PASSENGERS) -> DataFrame:
    """Tickets that stop the given passengers from being deleted."""
    keys = _param_frame(spark, doomed, ["passport_number", "passport_country"]).distinct()
    tk = read_table(spark, base, "reservation_passengers")
    return tk.join(keys, ["passport_number", "passport_country"], "left_semi").select(*tk.columns)


def delete_dentists_set_null(spark: SparkSession, base: str, doomed: Iterable[str] | DataFrame = DEFAULT_DOOMED_DENTISTS,
                             target: str | None = None) -> DataFrame:
    """Delete dentists under the set-null rule: their specialties keep the treatment with no license."""
    keys = _param_frame(spark, doomed, ["dentist_license"]).distinct().withColumn("_doomed", F.lit(True))
    specs = read_table(spark, base, "dentist_specialties")
    j = specs.join(keys, "dentist_license", "left")
    out = j.select(
        F.when(F.col("_doomed"), F.lit(None).cast("string")).otherwise(F.col("dentist_license")).alias("dentist_license"),
        "treatment_name",
    ).distinct()
    if target is not None:
        dentists = read_table(spark, base, "dentists").join(keys.drop("_doomed"), "dentist_license", "left_anti")
        sinks.write_versions({"dentists": dentists, "dentist_specialties": out}, target)
        missing = out.agg(F.count_if(F.col("dentist_license").isNull()).alias("missing")).select(
            F.lit("dentist_specialties").alias("table_name"), F.lit("dentist_license").alias("column_name"), "missing")
        sinks.replace_table(missing, table_path(target, "missing_values"))
    return out


def cascade_closure(spark: SparkSession, base: str, table: str = "dentists",
                    keys: Iterable | DataFrame = DEFAULT_DOOMED_DENTISTS) -> DataFrame:
    """Every row a delete reaches through cascading references, with its depth, and the rows that block it."""
    tables = _dental_tables(spark, base)
    key_cols = _key_of(table)
    doomed = _param_frame(spark, keys, key_cols)
    types = {f.name: f.dataType for f in tables[table].schema.fields}
    doomed = doomed.select(*[F.col(c).cast(types[c]).alias(c) for c in key_cols])
    reached = cascade_reach(tables, DENTAL_REFERENCES, table, doomed)
    blockers = blocking_rows(tables, DENTAL_REFERENCES, reached)
    parts = []
    for name, df in reached.items():
        parts.append(df.select(
            F.lit(name).alias("table_name"), joined_text(_key_of(name), df.schema, empty_null=True).alias("row_text"),
            F.col("_depth").cast("int").alias("depth"), F.lit("cascade").alias("effect")))
    for name, df in blockers.items():
        parts.append(df.select(
            F.lit(name).alias("table_name"), joined_text(_key_of(name), df.schema, empty_null=True).alias("row_text"),
            F.lit(None).cast("int").alias("depth"), F.lit("blocker").alias("effect")))
    return union_all(parts)


def rekey_airports(spark: SparkSession, base: str, mapping=DEFAULT_AIRPORT_CODES, target: str | None = None) -> DataFrame:
    """Change airport codes and carry them into flight origins and destinations."""
    m = _param_frame(spark, mapping, ["old_code", "new_code"])
    ap = read_table(spark, base, "airports")
    fs = read_table(spark, base, "flightschedule")
    parts = []
    for name, df, col in (("airports", ap, "airport_code"), ("flightschedule", fs, "origin_airport"),
                          ("flightschedule", fs, "destination_airport")):
        c = change_counts(df, (col,), m, ("old_code",), ("new_code",))
        parts.append(c.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                              F.col("_old0").alias("old_value"), F.col("_new0").alias("new_value"), "rows"))
    if target is not None:
        new_ap = remap(ap, ("airport_code",), m, ("old_code",), ("new_code",))
        new_fs = remap(remap(fs, ("origin_airport",), m, ("old_code",), ("new_code",)),
                       ("destination_airport",), m, ("old_code",), ("new_code",))
        paths = sinks.write_versions({"airports": new_ap, "flightschedule": new_fs}, target)
        _write_key_check(spark, paths, target)
    return union_all(parts)


def _write_key_check(spark, paths: dict[str, str], target: str) -> None:
    found = union_all([key_violations(spark.read.parquet(p), n, _key_of(n)) for n, p in paths.items()])
    sinks.replace_table(found, table_path(target, "key_check"))


def rekey_aircraft(spark: SparkSession, base: str, mapping=DEFAULT_REGISTRATIONS, target: str | None = None) -> DataFrame:
    """Re-register aircraft and carry the new registration into seats and flights."""
    m = _param_frame(spark, mapping, ["old_registration", "new_registration"])
    ac = read_table(spark, base, "aircrafts")
    seats = seat_map(ac)
    fs = read_table(spark, base, "flightschedule")
    parts = []
    for name, df, col in (("aircrafts", ac, "registration_number"), ("flightschedule", fs, "aircraft_registration"),
                          ("seat_configurations", seats, "aircraft_registration")):
        c = change_counts(df, (col,), m, ("old_registration",), ("new_registration",))
        parts.append(c.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                              F.col("_old0").alias("old_value"), F.col("_new0").alias("new_value"), "rows"))
    if target is not None:
        o, n = ("old_registration",), ("new_registration",)
        paths = sinks.write_versions({
            "aircrafts": remap(ac, ("registration_number",), m, o, n),
            "flightschedule": remap(fs, ("aircraft_registration",), m, o, n),
            "seat_configurations": remap(seats, ("aircraft_registration",), m, o, n),
        }, target)
        _write_key_check(spark, {k: v for k, v in paths.items() if k != "seat_configurations"}, target)
    return union_all(parts)


def _lengthened_references(spark: SparkSession, base: str) -> DataFrame:
    """Every booking reference given a two-character suffix: a whole-table key change."""
    refs = read_table(spark, base, "reservations").select("booking_reference").distinct()
    return refs.select(F.col("booking_reference").alias("old_reference"),
                       F.concat(F.col("booking_reference"), F.lit("-1")).alias("new_reference"))


def rekey_booking_references(spark: SparkSession, base: str, mapping=None, target: str | None = None) -> DataFrame:
    """Replace booking references and carry them into every ticket of the booking.

    Without ``mapping``, every reference is lengthened.
    """
    m = _lengthened_references(spark, base) if mapping is None else _param_frame(spark, mapping, ["old_reference", "new_reference"])
    bk = read_table(spark, base, "reservations")
    tk = read_table(spark, base, "reservation_passengers")
    parts = []
    for name, df in (("reservations", bk), ("reservation_passengers", tk)):
        c = change_counts(df, ("booking_reference",), m, ("old_reference",), ("new_reference",))
        parts.append(c.select(F.lit(name).alias("table_name"), F.col("_old0").alias("old_value"),
                              F.col("_new0").alias("new_value"), "rows"))
    if target is not None:
        o, n = ("old_reference",), ("new_reference",)
        paths = sinks.write_versions({"reservations": remap(bk, ("booking_reference",), m, o, n),
                                      "reservation_passengers": remap(tk, ("booking_reference",), m, o, n)}, target)
        _write_key_check(spark, paths, target)
    return union_all(parts)


def _folded_passports(spark: SparkSession, base: str) -> DataFrame:
    """Passenger keys whose country carries surrounding blanks, mapped to the trimmed spelling."""
    ps = read_table(spark, base, "passengers").select("passport_number", "passport_country").distinct()
    trimmed = F.regexp_replace(F.col("passport_country"), r"(?U)^\s+|\s+$", "")
    return ps.where(F.col("passport_country") != trimmed).select(
        F.col("passport_number").alias("old_number"), F.col("passport_country").alias("old_country"),
        F.col("passport_number").alias("new_number"), trimmed.alias("new_country"))


def rekey_passports(spark: SparkSession, base: str, mapping=None, target: str | None = None) -> DataFrame:
    """Correct passenger passport keys and carry them into their tickets.

    Without ``mapping``, country spellings with surrounding blanks are trimmed.
    """
    cols = ["old_number", "old_country", "new_number", "new_country"]
    m = _folded_passports(spark, base) if mapping is None else _param_frame(spark, mapping, cols)
    ps = read_table(spark, base, "passengers")
    tk = read_table(spark, base, "reservation_passengers")
    key = ("passport_number", "passport_country")
    parts = []
    for name, df in (("passengers", ps), ("reservation_passengers", tk)):
        c = change_counts(df, key, m, ("old_number", "old_country"), ("new_number", "new_country"))
        parts.append(c.select(F.lit(name).alias("table_name"), F.col("_old0").alias("old_number"),
                              F.col("_old1").alias("old_country"), F.col("_new0").alias("new_number"),
                              F.col("_new1").alias("new_country"), "rows"))
    if target is not None:
        o, n = ("old_number", "old_country"), ("new_number", "new_country")
        paths = sinks.write_versions({"passengers": remap(ps, key, m, o, n),
                                      "reservation_passengers": remap(tk, key, m, o, n)}, target)
        _write_key_check(spark, paths, target)
    return union_all(parts)
