"""Operators against brute force, exact arithmetic and hand-worked cases."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, settings, strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.money import round_ratio
from ledgerline.functions.time import local_wall_clock
from ledgerline.operators.expand import expand_routes, seat_map
from ledgerline.operators.ranking import global_row_number
from ledgerline.sources.catalog import TABLES

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

bound = st.one_of(st.none(), st.integers(min_value=0, max_value=60))
period = st.tuples(st.sampled_from(["a", "b", "c"]), bound, bound)


def test_global_numbering_matches_sorting_at_any_partition_count(spark):
    values = [(f"K{(i * 7919) % 1000:04d}", i % 3) for i in range(1000)]
    expected = [v for v in sorted(values)]
    for parts in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        df = spark.createDataFrame(values, "k string, t int").repartition(5)
        got = global_row_number(df, ["k", "t"], "n").orderBy("n").collect()
        assert [(r["k"], r["t"]) for r in got] == expected
        assert [r["n"] for r in got] == list(range(1, 1001))
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_round_ratio_is_exact_half_away_from_zero(spark):
    cases = [0, 1, 17999999, 18000000, 18000001, -18000000, -17999999, 10 ** 30 + 18000000, 123456789012345]
    df = spark.createDataFrame([(str(c),) for c in cases], "n string").select(
        "n", round_ratio(F.col("n").cast("decimal(38,0)"), 3_600_000_000, precision=38).alias("r"))
    for row in df.collect():
        exact = Decimal(row["n"]) / Decimal(3_600_000_000)
        want = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact)
        assert row["r"] == want, row["n"]


def test_seat_map_layouts(spark):
    ac = [
        # Letters repeat, First rows overlap Business rows 2 to 2 (the First label wins).
        ("R1", "T", 8, 8, 100, 1, 2, ["A", "B", "A"], 2, 3, ["A", "B"]),
        # No First layout; empty Business range.
        ("R2", "T", 0, 0, 100, None, None, None, 5, 4, ["A"]),
        ("R3", "T", 0, 4, 100, None, None, None, 10, 11, ["C", "D"]),
    ]
    df = spark.createDataFrame(ac, TABLES["aircrafts"].schema)
    got = sorted(tuple(r) for r in seat_map(df).collect())
    assert got == sorted([
        ("R1", "1A", "First"), ("R1", "1B", "First"), ("R1", "2A", "First"), ("R1", "2B", "First"),
        ("R1", "3A", "Business"), ("R1", "3B", "Business"),
        ("R3", "10C", "Business"), ("R3", "10D", "Business"), ("R3", "11C", "Business"), ("R3", "11D", "Business"),
    ])


def test_route_expansion_edges(spark):
    t0 = dt.datetime(2027, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    end = dt.datetime(2027, 3, 22, 10, 0, tzinfo=dt.timezone.utc)
    routes = [
        ("A1", "R", "AAA", "BBB", t0, end, 7, None, 60, Decimal("10.00"), Decimal("5.00"), "A2", -30, 45),
        ("C1", "R", "AAA", "BBB", t0, end, 7, 2, 60, Decimal("10.00"), Decimal("5.00"), None, None, None),
        ("Z0", "R", "AAA", "BBB", t0, end, 0, None, 60, Decimal("10.00"), Decimal("5.00"), None, None, None),
        ("Z1", "R", "AAA", "BBB", end, t0, 7, None, 60, Decimal("10.00"), Decimal("5.00"), None, None, None),
    ]
    df = spark.createDataFrame(routes, TABLES["routes"].schema)
    got = expand_routes(df).collect()
    by = {}
    for r in got:
        by.setdefault(r["flight_number"], []).append(r)
    assert len(by["A1"]) == 4 and len(by["A2"]) == 4 and len(by["C1"]) == 2
    assert "Z0" not in by and "Z1" not in by
    ret = sorted(by["A2"], key=lambda r: r["departure_time"])[0]
    assert ret["origin_airport"] == "BBB"
    assert ret["departure_time"] == dt.datetime(2027, 3, 1, 9, 30)
    assert ret["arrival_time"] == dt.datetime(2027, 3, 1, 10, 15)


def test_local_time_follows_daylight_saving_in_any_session_zone(spark):
    instants = [dt.datetime(2025, 3, 9, 6, 30, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 9, 7, 30, tzinfo=dt.timezone.utc)]
    want = [dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30)]
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(t,) for t in instants], "ts timestamp").select(
            local_wall_clock("ts", F.lit("America/New_York")).alias("local"))
        assert sorted(r["local"] for r in df.collect()) == want
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_defaults_fill_omitted_columns_only(spark):
    from ledgerline.operators.integrity import APPOINTMENT_DEFAULTS, with_defaults

    batch = spark.createDataFrame([(1, None), (2, True)], "appointment_id long, checked_in boolean")
    got = sorted(tuple(r) for r in with_defaults(batch, APPOINTMENT_DEFAULTS).select(
        "appointment_id", "reminder_sent", "checked_in").collect())
    assert got == [(1, False, None), (2, False, True)]


def test_wall_clock_readings_in_a_skipped_hour_stay_put(spark):
    from ledgerline.functions.time import ntz_text, wall_micros

    # 02:30 on 2025-03-09 does not exist in New York; as a wall-clock reading it must not move.
    reading = dt.datetime(2025, 3, 9, 2, 30, 0, 250)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(reading,)], "w timestamp_ntz").select(
            wall_micros("w").alias("m"), ntz_text("w").alias("t"), ntz_text("w", fraction=False).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["m"] == int(reading.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert row["t"] == "2025-03-09 02:30:00.000250" and row["s"] == "2025-03-09 02:30:00"


def test_narrow_reads_of_copy_tables_keep_one_row_per_key(spark, odd_dir):
    from ledgerline.sources.tables import read_columns, read_table

    narrow = read_columns(spark, odd_dir, "passengers", ["passport_number", "passport_country", "last_name"])
    wide = read_table(spark, odd_dir, "passengers").select("passport_number", "passport_country", "last_name")
    assert sorted(map(tuple, narrow.collect()), key=repr) == sorted(map(tuple, wide.collect()), key=repr)
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "address" not in plan
