"""The whole airline build, from route plans and layouts to two ticketing passes.

Dimensions are loaded, route plans expanded into flights and layouts into
seat maps, passengers generated (as many as the stored passenger table
holds), one booking made per flight, and both ticketing passes run. Each
built table is cut from its lineage with ``checkpoint`` before the next step
reads it, so a lost executor recomputes one step, not the whole build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators.expand import expand_routes, seat_map
from ledgerline.operators.generate import synthetic_people
from ledgerline.operators.integrity import union_all
from ledgerline.plans.ticketing import by_tier, bookings_for, round_robin
from ledgerline.session import checkpoint_dir
from ledgerline.sources import sinks
from ledgerline.sources.catalog import TABLES
from ledgerline.sources.tables import read_table


def build_airline(spark: SparkSession, base: str, seed: int = 7, as_of: str = "2026-01-01") -> dict[str, DataFrame]:
    """Every airline table of a fresh build, as checkpointed DataFrames."""
    checkpoint_dir(spark)
    airports = read_table(spark, base, "airports")
    aircrafts = read_table(spark, base, "aircrafts")
    flights = expand_routes(read_table(spark, base, "routes")).checkpoint()
    seats = seat_map(aircrafts).checkpoint()
    size = read_table(spark, base, "passengers").select("passport_number", "passport_country").distinct().count()
    people = synthetic_people(spark, size, seed, as_of).checkpoint()
    bookings = bookings_for(flights, seed).checkpoint()
    empty = spark.createDataFrame([], TABLES["reservation_passengers"].schema)
    first = round_robin(bookings, people, flights, seats, empty, seed).checkpoint()
    second = by_tier(bookings, people, flights, seats).checkpoint()
    return {
        "airports": airports, "aircrafts": aircrafts, "flightschedule": flights, "seat_configurations": seats,
        "passengers": people, "reservations": bookings,
        "reservation_passengers": first.unionByName(second),
    }


def airline_setup_run(spark: SparkSession, base: str, seed: int = 7, target: str | None = None,
                      preview: int = 0) -> DataFrame:
    """Build the airline and report each table's row count; ``target`` stores the tables."""
    built = build_airline(spark, base, seed)
    if target is not None:
        sinks.write_versions(built, target)
    if preview:
        for name, df in built.items():
            print(name)
            df.show(preview, truncate=False)
    return union_all([df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                      for name, df in built.items()])
