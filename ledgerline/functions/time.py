"""Time expressions that never depend on the session time zone.

Instants (``timestamp``) are turned into UTC wall-clock readings by adding
their epoch microseconds to the NTZ epoch; casting would use the session zone.
Elapsed time is taken from epoch microseconds, because timestamp arithmetic in
Spark runs on session wall-clock time and is off by an hour across a daylight
saving change. Wall-clock readings (``timestamp_ntz``) are measured by NTZ
subtraction and formatted from their date and time fields: ``timestampdiff``
and ``date_format`` pass them through the session zone, which moves a reading
that falls in a skipped hour.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def instant_micros(col) -> Column:
    """Microseconds since the epoch of an instant (``timestamp``)."""
    return F.unix_micros(_c(col))


def wall_micros(col) -> Column:
    """Microseconds since the NTZ epoch of a wall-clock reading (``timestamp_ntz``)."""
    d = _c(col) - F.expr(_NTZ_EPOCH)
    part = lambda unit: F.extract(F.lit(unit), d).cast("long")
    return (part("DAY") * F.lit(MICROS_PER_DAY) + part("HOUR") * F.lit(MICROS_PER_HOUR)
            + part("MINUTE") * F.lit(MICROS_PER_MINUTE)
            + (F.extract(F.lit("SECOND"), d) * F.lit(1_000_000)).cast("long"))


def utc_wall_clock(col) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(col)), F.expr(_NTZ_EPOCH))


def ntz_from_micros(col) -> Column:
    return F.timestamp_add("MICROSECOND", _c(col), F.expr(_NTZ_EPOCH))


def instant_from_micros(col) -> Column:
    return F.timestamp_micros(_c(col))


def add_micros(ts, micros) -> Column:
    """Shift an instant by exact elapsed microseconds."""
    return F.timestamp_micros(F.unix_micros(_c(ts)) + _c(micros))


def local_wall_clock(ts, zone) -> Column:
    """Wall-clock time of an instant in a zone named by a column.

    ``zone`` must already be NULL for names that are not known zones (see
    :func:`known_zone`), so an unknown name yields NULL instead of an error.
    """
    return F.convert_timezone(F.lit("UTC"), _c(zone), utc_wall_clock(ts))


def hours_between(start, end) -> Column:
    """Elapsed hours between two instants, as a double."""
    return (instant_micros(end) - instant_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def utc_month(ts) -> Column:
    """The UTC calendar month of an instant as 'YYYY-MM'."""
    return F.date_format(utc_wall_clock(ts).cast("date"), "yyyy-MM")


def known_zone_names(spark: SparkSession) -> list[str]:
    """Zone ids the JVM can resolve; bounded (a few hundred names)."""
    try:
        return sorted(str(z) for z in spark._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        import zoneinfo

        return sorted(zoneinfo.available_timezones())


def known_zones(spark: SparkSession):
    """A one-column DataFrame (``zone``) of resolvable zone ids, for a broadcast join."""
    return spark.createDataFrame([(z,) for z in known_zone_names(spark)], "zone string")


def with_known_zone(df, zone_col: str, spark: SparkSession, out: str = "zone_ok"):
    """Add ``out``: the zone name when the JVM knows it, else NULL.

    The zone list is a fixed, bounded set, so it is broadcast.
    """
    zones = F.broadcast(known_zones(spark).withColumnRenamed("zone", "_known_zone"))
    joined = df.join(zones, F.col(zone_col) == F.col("_known_zone"), "left")
    return joined.withColumn(out, F.col("_known_zone")).drop("_known_zone")


def ts_text(col) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' in UTC, with '.ffffff' only when nonzero."""
    wall = utc_wall_clock(col)
    return ntz_text(wall)


def ntz_text(wall, fraction: bool = True) -> Column:
    """A wall-clock reading as 'yyyy-MM-dd HH:mm:ss', with '.ffffff' only when nonzero (and ``fraction``)."""
    wall = _c(wall)
    two = lambda c: F.lpad(c.cast("string"), 2, "0")
    text = F.concat(
        F.date_format(wall.cast("date"), "yyyy-MM-dd"), F.lit(" "),
        two(F.hour(wall)), F.lit(":"), two(F.minute(wall)), F.lit(":"), two(F.second(wall)),
    )
    if not fraction:
        return text
    frac = F.pmod(wall_micros(wall), F.lit(1_000_000))
    return F.when(frac == 0, text).otherwise(F.concat(text, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
