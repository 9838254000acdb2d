"""How much of a table the rules and overlap counts move between machines."""

import re
from datetime import datetime, timedelta
from ledgerline.plans.rules import flagged_rows
from ledgerline.sources.catalog import TABLES


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_few_offenders_are_flagged_without_moving_the_table(spark, tmp_path):
    # Made-up appointments; the first two overlap, and no dentist or treatment is stored.
    start = datetime(2025, 3, 3, 9)
    fill = {"patient_phone": "1", "dentist_license": "d", "treatment_name": "t", "reminder_sent": False, "checked_in": False}
    for name in ("appointments", "dentists", "treatments"):
        schema, rows = TABLES[name].schema, []
        if name == "appointments":
            periods = [(start + timedelta(minutes=m), start + timedelta(minutes=m + 30)) for m in (0, 10, 60)]
            rows = [tuple({**fill, "appointment_id": i, "appointment_period": p}.get(c) for c in schema.fieldNames()) for i, p in enumerate(periods)]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    flagged, rules = flagged_rows(spark, str(tmp_path), "appointments")
    assert "hashpartitioning" not in _plan(flagged)
    column = {rule: c for _, rule, c in rules}
    assert [(r[column["dentist_overlap"]], r[column["dentist"]]) for r in flagged.orderBy("appointment_id").collect()] == [(True, True), (True, True), (False, True)]
