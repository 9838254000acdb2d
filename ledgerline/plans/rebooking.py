"""Moving bookings to other flights: those that name no scheduled flight, and those of cancelled ones."""

from __future__ import annotations

from collections import deque
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.text import fold_case_trim
from ledgerline.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, instant_from_micros, instant_micros, utc_wall_clock
from ledgerline.operators.integrity import union_all
from ledgerline.operators.nearest import nearest_in_time
from ledgerline.operators.ranking import global_row_number
from ledgerline.plans.airline_common import FLIGHT_KEY, flight_columns, flights, seats, tickets
from ledgerline.session import scratch_path
from ledgerline.sources import sinks
from ledgerline.sources.catalog import TABLES
from ledgerline.sources.tables import read_table, table_path

ROUTE = ["origin_airport", "destination_airport", "service_class"]


def relink_orphan_bookings(spark: SparkSession, base: str, within_hours: float = 12, target: str | None = None) -> DataFrame:
    """Attach bookings that name no scheduled flight to the nearest departure of the same flight number.

    Flight numbers are the same if they differ only in case and surrounding blanks.
    A flight more than ``within_hours`` away is no candidate; the new columns are
    then NULL. With ``target``, all reservations are written there with the
    repaired flight columns.
    """
    stored = read_table(spark, base, "reservations")
    scheduled = flight_columns(spark, base, FLIGHT_KEY)
    named = stored.where(F.col("flight_number").isNotNull() & F.col("departure_time").isNotNull()).select("booking_reference", *FLIGHT_KEY)
    orphans = named.join(scheduled, FLIGHT_KEY, "left_anti").withColumns({"_number": fold_case_trim("flight_number"), "_at": instant_micros("departure_time")})
    offered = scheduled.select(fold_case_trim("flight_number").alias("_number"), instant_micros("departure_time").alias("_at"), "flight_number")
    nearest = nearest_in_time(orphans, offered, "_number", int(within_hours * MICROS_PER_HOUR), F.col("flight_number"))
    out = orphans.join(nearest, ["_number", "_at"], "left").select(
        "booking_reference", *FLIGHT_KEY, F.col("_found").alias("new_flight_number"), instant_from_micros("_found_at").alias("new_departure_time"))
    if target is not None:
        found = out.where(F.col("new_flight_number").isNotNull()).distinct()
        repaired = stored.join(found, ["booking_reference", *FLIGHT_KEY], "left").select(
            "booking_reference", F.coalesce("new_flight_number", "flight_number").alias("flight_number"),
            F.coalesce("new_departure_time", "departure_time").alias("departure_time"), "booking_date")
        sinks.replace_table(repaired, table_path(target, "reservations"))
    return out


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``_n`` = 1, 2, ... within each group, without taking a group to one task."""
    numbered = global_row_number(rows, [F.col(c).asc_nulls_first() for c in [*group, *order]], "_all")
    first = numbered.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group]).agg(F.min("_all").alias("_first"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group])
    return numbered.join(first, same).select(*rows.columns, (F.col("_all") - F.col("_first") + 1).alias("_n"))


def _share_out(max_wait: int):
    """Give the tickets of each cancelled flight seats of later flights, route by route.

    Seats are dealt in order of departure, each to the ticket that has waited longest and
    still may take it. All tickets wait equally long, so no other order seats more. The rows
    are flights with numbers of tickets or seats, not the tickets themselves.
    """

    def share(flights: pd.DataFrame) -> pd.DataFrame:
        waiting: deque[list] = deque()
        out = []
        # A flight takes those who left before it, so at one instant seats come first.
        for row in flights.sort_values(["leaves", "offers", "flight_number"], ascending=[True, False, True]).itertuples(index=False):
            if not row.offers:
                waiting.append([row.flight_number, row.leaves, row.places, 1])
                continue
            seat, left = 1, row.places
            while left and waiting:
                number, at, count, ticket = waiting[0]
                if at < row.leaves - max_wait:
                    waiting.popleft()
                    continue
                moved = min(left, count)
                out.append((row.origin_airport, row.destination_airport, row.service_class, number, at, ticket, moved, row.flight_number, row.leaves, seat))
                seat, left = seat + moved, left - moved
                if moved == count:
                    waiting.popleft()
                else:
                    waiting[0][2:] = [count - moved, ticket + moved]
        return pd.DataFrame(out, columns=_SHARES)

    return share


_SHARES = [*ROUTE, "old_number", "old_at", "ticket", "moved", "new_number", "new_at", "seat"]


def _write_moves(spark: SparkSession, base: str, moves: DataFrame, schedule: DataFrame, target: str) -> None:
    """Store the schedule, and the bookings and tickets after the moves."""
    path = scratch_path(spark, "moves")
    moves.write.parquet(path)
    moves = spark.read.schema(moves.schema).parquet(path)
    changed = moves.where(F.col("new_seat_number").isNotNull()).select("booking_reference", "new_flight_number", "new_departure_time").distinct()
    of_booking = Window.partitionBy("booking_reference").orderBy("new_departure_time", "new_flight_number")
    changed = changed.withColumn("_new", F.concat_ws("-", "booking_reference", F.row_number().over(of_booking)))
    new = changed.select(F.col("_new").alias("booking_reference"), F.col("new_flight_number").alias("flight_number"),
                         F.col("new_departure_time").alias("departure_time"), utc_wall_clock(F.current_timestamp()).alias("booking_date"))
    columns = TABLES["reservation_passengers"].columns
    moved = moves.join(changed, ["booking_reference", "new_flight_number", "new_departure_time"]).select(
        F.col("_new").alias("booking_reference"), "passport_number", "passport_country", F.col("new_seat_number").alias("seat_number"), "service_class")
    unseated = moves.where(F.col("new_seat_number").isNull()).withColumnRenamed("old_seat_number", "seat_number").select(*columns)
    others = tickets(spark, base).join(moves.select("booking_reference").distinct(), "booking_reference", "left_anti")
    sinks.write_versions({
        "flightschedule": schedule,
        "reservations": read_table(spark, base, "reservations").unionByName(new),
        "reservation_passengers": union_all([others, moved, unseated]),
        "unseated_tickets": unseated,
    }, target)


def rebook_cancelled_flights(spark: SparkSession, base: str, first: str = "2025-03-03", until: str = "2025-03-10",
                             max_wait_days: int = 28, target: str | None = None) -> DataFrame:
    """Cancel all flights leaving from ``first`` up to ``until`` (UTC) and move their tickets to later flights.

    Every ticket of a cancelled flight gets a free seat of its class on a later flight of
    the same route within ``max_wait_days``, as long as there is one; otherwise the new
    columns are NULL. As many tickets are seated as is possible.

    Tickets and free seats are counted per flight, and the counts are matched route by
    route: a group then holds the flights of one route in a few weeks, however many
    tickets there are. Tickets and seats are numbered within their flight and meet by number.

    With ``target``, writes the schedule without the cancelled flights, the reservations
    with one new booking for each old booking and new flight, the tickets under their
    new bookings, and the ``unseated_tickets``.
    """
    micros = lambda day: F.unix_micros(F.to_timestamp(F.concat(F.lit(day), F.lit(" 00:00:00+00:00"))))
    leaves = instant_micros("departure_time")
    cancelled = (leaves >= micros(first)) & (leaves < micros(until))
    max_wait = max_wait_days * MICROS_PER_DAY
    schedule = flights(spark, base)
    route = F.min(F.struct("origin_airport", "destination_airport")).alias("_route")
    gone = schedule.where(cancelled).groupBy(*FLIGHT_KEY).agg(route).select(*FLIGHT_KEY, "_route.*")
    later = schedule.where(~cancelled & (leaves > micros(first)) & (leaves < micros(until) + max_wait)).select(
        *FLIGHT_KEY, "aircraft_registration", "origin_airport", "destination_airport").distinct()
    later = later.join(gone.select("origin_airport", "destination_airport").distinct(), ["origin_airport", "destination_airport"], "left_semi")

    named = read_table(spark, base, "reservations").select("booking_reference", *FLIGHT_KEY).distinct()
    held = tickets(spark, base)
    key = ["booking_reference", "passport_number", "passport_country", "seat_number"]
    moving = _numbered(held.join(named.join(gone, FLIGHT_KEY), "booking_reference"), [*FLIGHT_KEY, "service_class"], key)
    taken = held.where(F.col("seat_number").isNotNull()).join(named.join(later, FLIGHT_KEY, "left_semi"), "booking_reference").select(*FLIGHT_KEY, "seat_number").distinct()
    free = later.join(seats(spark, base), "aircraft_registration").join(taken, [*FLIGHT_KEY, "seat_number"], "left_anti")
    # A seat goes to one ticket, whichever aircraft or class a repeated flight row gives it.
    free = free.groupBy(*FLIGHT_KEY, "seat_number").agg(F.max(F.struct("service_class", "origin_airport", "destination_airport")).alias("_s"))
    free = _numbered(free.select(*FLIGHT_KEY, "seat_number", "_s.*"), [*FLIGHT_KEY, "service_class"], ["seat_number"])

    count = lambda rows, offers: rows.groupBy(*ROUTE, "flight_number", leaves.alias("leaves")).agg(F.lit(offers).alias("offers"), F.count("*").alias("places"))
    shares = count(moving, False).unionByName(count(free, True)).groupBy(*ROUTE).applyInPandas(
        _share_out(max_wait), "origin_airport string, destination_airport string, service_class string, old_number string, old_at bigint, "
        "ticket bigint, moved bigint, new_number string, new_at bigint, seat bigint")
    path = scratch_path(spark, "shares")
    shares.write.parquet(path)
    shares = spark.read.schema(shares.schema).parquet(path)

    shares = shares.select("service_class", F.col("old_number").alias("flight_number"), instant_from_micros("old_at").alias("departure_time"),
                           "ticket", "moved", "new_number", instant_from_micros("new_at").alias("new_departure_time"), "seat")
    placed = moving.join(shares, [*FLIGHT_KEY, "service_class"]).where((F.col("_n") >= F.col("ticket")) & (F.col("_n") < F.col("ticket") + F.col("moved")))
    placed = placed.select(*FLIGHT_KEY, "service_class", "_n", "new_number", "new_departure_time", (F.col("seat") + F.col("_n") - F.col("ticket")).alias("_seat"))
    offered = free.select(F.col("flight_number").alias("new_number"), F.col("departure_time").alias("new_departure_time"), "service_class",
                          F.col("_n").alias("_seat"), F.col("seat_number").alias("new_seat_number"))
    placed = placed.join(offered, ["new_number", "new_departure_time", "service_class", "_seat"])
    out = moving.join(placed, [*FLIGHT_KEY, "service_class", "_n"], "left").select(
        "booking_reference", "passport_number", "passport_country", "service_class", F.col("flight_number").alias("old_flight_number"),
        F.col("departure_time").alias("old_departure_time"), F.col("seat_number").alias("old_seat_number"),
        F.col("new_number").alias("new_flight_number"), "new_departure_time", "new_seat_number")
    if target is not None:
        _write_moves(spark, base, out, schedule.where(~cancelled), target)
    return out
