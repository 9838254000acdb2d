"""Booking generation and the two ticketing passes.

Bookings and passengers are numbered over the whole table with
:func:`global_row_number`; the passes then pair them with equi-joins on
computed numbers (``n mod P + 1``, seat positions), so no pass needs a
cross join or a per-row lookup. Random draws are keyed hashes of the seed and
the flight, so a rerun or a retried task draws the same values.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.keyed_random import int_draw, unit_draw
from ledgerline.functions.time import utc_wall_clock
from ledgerline.operators.expand import seat_counts, seat_map
from ledgerline.operators.integrity import scalar
from ledgerline.operators.ranking import global_row_number, rank_within
from ledgerline.plans.airline_common import FLIGHT_KEY, flights
from ledgerline.sources import sinks
from ledgerline.sources.catalog import TABLES
from ledgerline.sources.tables import read_columns, read_table, table_path

# Booking code layout: letter, digit 1-9, letter, digit 1-9, letter, letter.
CODE_RADICES = (26, 9, 26, 9, 26, 26)
CODE_SPACE = 26 * 9 * 26 * 9 * 26 * 26  # 37,015,056 codes
TICKET_COLUMNS = ["booking_reference", "passport_number", "passport_country", "seat_number", "service_class"]
TICKET_KEY = ["booking_reference", "passport_number", "passport_country"]


def _affine(seed: int) -> tuple[int, int]:
    """A multiplier coprime to the code space and an offset, both fixed by the seed."""
    a = (int(seed) * 2654435761 + 97) % CODE_SPACE
    while gcd(a, CODE_SPACE) != 1:
        a = (a + 1) % CODE_SPACE
    return a, (int(seed) * 40503 + 7) % CODE_SPACE


def _code_text(index) -> F.Column:
    """Spell a code index in the booking-code layout (most significant position first)."""
    chars = []
    rest = index
    for radix in reversed(CODE_RADICES):
        digit = F.pmod(rest, F.lit(radix))
        rest = F.floor(rest / F.lit(radix)).cast("long")
        chars.append(F.chr(digit + 65) if radix == 26 else (digit + 1).cast("string"))
    return F.concat(*reversed(chars))


def bookings_for(flight_rows: DataFrame, seed: int = 7, used: int = 0) -> DataFrame:
    """One booking per distinct (flight_number, departure_time) of ``flight_rows``.

    Codes come from a one-to-one affine map of the flight's row number onto
    the code space, so they never collide while the flights fit in it. The
    first ``used`` codes are passed over.
    """
    keys = flight_rows.select(*FLIGHT_KEY).distinct()
    numbered = global_row_number(keys, [F.col("flight_number").asc_nulls_first(), F.col("departure_time").asc_nulls_first()], "_n")
    a, b = _affine(seed)
    n = F.col("_n") + F.lit(used)
    index = F.pmod(F.lit(a).cast("long") * (n - 1) + F.lit(b), F.lit(CODE_SPACE))
    checked = F.when(n > CODE_SPACE, F.raise_error(F.lit("more flights than booking codes"))).otherwise(index)
    days = int_draw(seed, "booking_lead_days", 1, 60, "flight_number", "departure_time")
    return numbered.select(
        _code_text(checked.cast("long")).alias("booking_reference"),
        *FLIGHT_KEY,
        F.timestamp_add("DAY", (-days).cast("int"), utc_wall_clock("departure_time")).alias("booking_date"),
    )


def generate_bookings(spark: SparkSession, base: str, seed: int = 7, target: str | None = None) -> DataFrame:
    """One booking per scheduled flight with a unique code, booked 1 to 60 days before departure.

    With ``target``, the bookings are appended to its reservations table. Flights
    that have a booking there are left out, and the others get codes after those
    in use, so a run after new flights were added books just these.
    """
    rows = flights(spark, base)
    if target is None:
        return bookings_for(rows, seed)
    path = table_path(target, "reservations")
    booked = sinks.stored_table(spark, path, TABLES["reservations"].schema)
    new = rows.join(booked.select(*FLIGHT_KEY).distinct(), FLIGHT_KEY, "left_anti")
    out = bookings_for(new, seed, used=booked.count())
    if not out.join(booked, "booking_reference", "left_semi").isEmpty():
        raise ValueError("the stored bookings have codes of another seed")
    out.write.mode("append").parquet(path)
    stored = sinks.stored_table(spark, path, booked.schema)
    return stored.join(rows.select(*FLIGHT_KEY).distinct(), FLIGHT_KEY, "left_semi").select(*booked.columns)


def _distinct_people(people: DataFrame) -> DataFrame:
    return people.select("passport_number", "passport_country").distinct()


def _passenger_keys(spark: SparkSession, base: str) -> DataFrame:
    return read_columns(spark, base, "passengers", ["passport_number", "passport_country"])


def _people_count(people: DataFrame) -> int:
    """P, the number of distinct passengers: one number, used as a literal."""
    return scalar(_distinct_people(people).agg(F.count("*")))


def _quota(seed: int, people: int) -> F.Column:
    u = F.lit(0.7) + F.lit(0.3) * unit_draw(seed, "fill_quota", *FLIGHT_KEY)
    return F.bround(F.least(F.col("total_seats") * u - F.col("_b"), F.lit(float(people))), 0).cast("int")


def _seated(flight_rows: DataFrame, seats: DataFrame) -> DataFrame:
    keys = flight_rows.select(*FLIGHT_KEY, "aircraft_registration").distinct()
    cap = seat_counts(seats).select("aircraft_registration", "total_seats")
    return keys.join(cap, "aircraft_registration")


def _held(booking_rows: DataFrame, ticket_rows: DataFrame, seated_only: bool) -> DataFrame:
    tk = ticket_rows.where(F.col("seat_number").isNotNull()) if seated_only else ticket_rows
    bk = booking_rows.select("booking_reference", *FLIGHT_KEY).distinct()
    return tk.join(bk, "booking_reference").groupBy(*FLIGHT_KEY).agg(F.count("*").alias("_b"))


def seats_to_fill(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """For each open flight, how many seats to sell next: a random 70-100% fill target less seats booked."""
    seats = seat_map(read_table(spark, base, "aircrafts"))
    lf = _seated(flights(spark, base), seats)
    held = _held(read_columns(spark, base, "reservations", ["booking_reference", *FLIGHT_KEY]), read_table(spark, base, "reservation_passengers"), True)
    j = lf.join(held, FLIGHT_KEY, "left").withColumn("_b", F.coalesce(F.col("_b"), F.lit(0)))
    j = j.where(F.col("_b") < F.col("total_seats"))
    people = _people_count(_passenger_keys(spark, base))
    return j.select(
        *FLIGHT_KEY, F.col("total_seats").cast("long").alias("total_seats"),
        F.col("_b").cast("long").alias("booked_seats"), _quota(seed, people).alias("seats_to_add"),
    )


def _numbered_bookings(booking_rows: DataFrame) -> DataFrame:
    bk = booking_rows.select("booking_reference", *FLIGHT_KEY).distinct()
    return global_row_number(bk, ["booking_reference", "flight_number", "departure_time"], "n")


def _numbered_people(people: DataFrame) -> DataFrame:
    return global_row_number(_distinct_people(people), ["passport_number", "passport_country"], "m")


def _seat_positions(seats: DataFrame) -> DataFrame:
    return rank_within(seats, ["aircraft_registration", "service_class"], ["seat_number"], "seat_position")


def round_robin(booking_rows: DataFrame, people: DataFrame, flight_rows: DataFrame, seats: DataFrame,
                ticket_rows: DataFrame, seed: int = 7) -> DataFrame:
    """First pass over DataFrames: booking n on an open flight gets a ticket while n - 1 < its quota.

    Its passenger is number ``n mod P + 1`` and its seat the one at position
    ``n mod class size + 1`` of the aircraft's Business class (First when it
    has no Business seats).
    """
    bk = _numbered_bookings(booking_rows)
    numbered = _numbered_people(people)
    total = _people_count(people)
    open_fl = (
        _seated(flight_rows, seats).join(_held(booking_rows, ticket_rows, False), FLIGHT_KEY, "left")
        .withColumn("_b", F.coalesce(F.col("_b"), F.lit(0))).where(F.col("_b") < F.col("total_seats"))
        .withColumn("_q", _quota(seed, total))
    )
    sizes = seat_counts(seats).select("aircraft_registration", "first_seats", "business_seats")
    cand = (
        bk.join(open_fl, FLIGHT_KEY)
        .where((F.col("n") - 1) < F.col("_q"))
        .join(sizes, "aircraft_registration")
        .withColumn("service_class", F.when(F.col("business_seats") > 0, F.lit("Business")).otherwise(F.lit("First")))
        .withColumn("_size", F.when(F.col("business_seats") > 0, F.col("business_seats")).otherwise(F.col("first_seats")))
        .withColumn("seat_position", F.pmod(F.col("n"), F.col("_size")) + 1)
        .withColumn("m", F.pmod(F.col("n"), F.lit(total)) + 1)
    )
    j = cand.join(numbered, "m").join(_seat_positions(seats), ["aircraft_registration", "service_class", "seat_position"])
    # A booking whose flight key has two aircraft keeps the first by registration.
    best = j.groupBy("booking_reference").agg(
        F.min(F.struct("aircraft_registration", "passport_number", "passport_country", "seat_number", "service_class")).alias("_t")
    )
    return best.select("booking_reference", "_t.passport_number", "_t.passport_country", "_t.seat_number", "_t.service_class")


def by_tier(booking_rows: DataFrame, people: DataFrame, flight_rows: DataFrame, seats: DataFrame,
            share: float = 0.2) -> DataFrame:
    """Second pass over DataFrames: booking n gets passenger n; the first ``share`` of passengers fly First."""
    bk = _numbered_bookings(booking_rows)
    numbered = _numbered_people(people)
    total = _people_count(people)
    aircraft = flight_rows.groupBy(*FLIGHT_KEY).agg(F.min("aircraft_registration").alias("aircraft_registration"))
    pairs = bk.join(numbered, bk.n == numbered.m).drop("m")
    first = F.col("n") <= F.lit(share) * F.lit(total)
    j = (
        pairs.join(aircraft, FLIGHT_KEY, "left")
        .withColumn("service_class", F.when(first, F.lit("First")).otherwise(F.lit("Business")))
        .withColumn("seat_position", F.when(first, F.pmod(F.col("n"), F.lit(10)) + 1).otherwise(F.pmod(F.col("n"), F.lit(40)) + 1))
    )
    return j.join(_seat_positions(seats), ["aircraft_registration", "service_class", "seat_position"], "left").select(*TICKET_COLUMNS)


def assign_seats_round_robin(spark: SparkSession, base: str, seed: int = 7, target: str | None = None) -> DataFrame:
    """First ticketing pass: cycled passengers and seats for bookings on open flights, within a fill quota.

    With ``target``, the tickets are appended to ``target/reservation_passengers``.
    """
    out = round_robin(read_columns(spark, base, "reservations", ["booking_reference", *FLIGHT_KEY]), _passenger_keys(spark, base),
                      flights(spark, base), seat_map(read_table(spark, base, "aircrafts")),
                      read_table(spark, base, "reservation_passengers"), seed)
    if target is not None:
        sinks.append_missing(out, table_path(target, "reservation_passengers"), TICKET_KEY)
    return out


def assign_seats_by_tier(spark: SparkSession, base: str, share: float = 0.2, target: str | None = None) -> DataFrame:
    """Second ticketing pass: booking n gets passenger n; the first 20% of passengers fly First.

    With ``target``, the tickets are appended to ``target/reservation_passengers``
    and those left without a seat are listed in ``target/unseated_tickets``.
    """
    out = by_tier(read_columns(spark, base, "reservations", ["booking_reference", *FLIGHT_KEY]), _passenger_keys(spark, base),
                  flights(spark, base), seat_map(read_table(spark, base, "aircrafts")), share)
    if target is not None:
        written = table_path(target, "reservation_passengers")
        sinks.append_missing(out, written, TICKET_KEY)
        sinks.replace_table(unseated(out), table_path(target, "unseated_tickets"))
    return out


def unseated(tickets_frame: DataFrame) -> DataFrame:
    """Tickets the pass left without a seat."""
    return tickets_frame.where(F.col("seat_number").isNull())
