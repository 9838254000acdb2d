"""Patient accounts on small made-up tables."""

import datetime as dt
import os
from decimal import Decimal

from ledgerline.plans import billing
from tests.tables import write_tables


def _visit(key, phone, day):
    lo = None if day is None else dt.datetime.combine(day, dt.time(9))
    return (key, phone, "d1", "Clean", (lo, None), False, False)


def test_balances_carry_forward_and_age(spark, tmp_path):
    day = dt.date
    base = write_tables(spark, str(tmp_path / "in"), {
        # Appointment 3 belongs to two patients, and 4 has no day.
        "appointments": [_visit(1, "p1", day(2026, 3, 1)), _visit(2, "p1", day(2026, 6, 20)), _visit(3, "p1", day(2026, 6, 1)), _visit(3, "p2", day(2026, 6, 1)), _visit(4, "p1", None)],
        "appointment_treatments": [(k, "Clean", "d1", 1, cost) for k, cost in ((1, Decimal(100)), (2, Decimal(50)), (3, Decimal(7)), (4, Decimal(7)), (9, None))],
        "patient_payments": [("p1", day(2026, 6, 25), Decimal(70), "cash"), ("p2", day(2026, 5, 10), Decimal(-5), "cash"), ("p2", day(2026, 7, 1), Decimal(5), "cash")],
    })
    target = str(tmp_path / "out")
    rows = {(r["patient_phone"], r["month"]): tuple(map(int, r[2:])) for r in billing.patient_statement_run(spark, base, target).collect()}
    assert rows == {("p1", "2026-03"): (100, 0, 100), ("p1", "2026-06"): (50, 70, 80), ("p2", "2026-05"): (0, -5, 5), ("p2", "2026-07"): (0, 5, 0)}
    aside = spark.read.parquet(os.path.join(target, "unbilled_lines.parquet"))
    assert sorted(r["appointment_id"] for r in aside.collect()) == [3, 4, 9]
    owed = {r["patient_phone"]: tuple(map(int, r[1:])) for r in billing.overdue_patient_balances(spark, base).collect()}
    assert owed == {"p1": (50, 0, 0, 30, 80), "p2": (0, 5, 0, 0, 5)}
