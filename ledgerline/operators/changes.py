"""Carrying deletes and key changes through related tables.

References are declared once, with the action taken when the parent row is
deleted or re-keyed. A delete first finds every row it reaches through
cascading references (each round joins the rows found in the round before to
their children), then every row holding a blocking reference to a found row.
Nothing is written until both are known; any blocker cancels the whole
change. The reference graph is acyclic, so the rounds end after at most one
round per reference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.integrity import union_all


@dataclass(frozen=True)
class Reference:
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]
    on_delete: str  # "cascade" or "restrict"


# The dental office's final rules: specialties and their billed lines follow a
# dentist or treatment away; appointments and billed lines block deletes.
DENTAL_REFERENCES = (
    Reference("dentist_specialties", ("dentist_license",), "dentists", ("dentist_license",), "cascade"),
    Reference("dentist_specialties", ("treatment_name",), "treatments", ("treatment_name",), "cascade"),
    Reference("appointment_treatments", ("dentist_license", "treatment_name"), "dentist_specialties",
              ("dentist_license", "treatment_name"), "cascade"),
    Reference("appointments", ("dentist_license",), "dentists", ("dentist_license",), "restrict"),
    Reference("appointments", ("treatment_name",), "treatments", ("treatment_name",), "restrict"),
    Reference("appointment_treatments", ("appointment_id",), "appointments", ("appointment_id",), "restrict"),
)

# Airline rules: seats follow their aircraft and
# tickets their booking; flights and tickets block deletes of what they use.
AIRLINE_REFERENCES = (
    Reference("seat_configurations", ("aircraft_registration",), "aircrafts", ("registration_number",), "cascade"),
    Reference("flightschedule", ("aircraft_registration",), "aircrafts", ("registration_number",), "restrict"),
    Reference("flightschedule", ("origin_airport",), "airports", ("airport_code",), "restrict"),
    Reference("flightschedule", ("destination_airport",), "airports", ("airport_code",), "restrict"),
    Reference("reservation_passengers", ("booking_reference",), "reservations", ("booking_reference",), "cascade"),
    Reference("reservation_passengers", ("passport_number", "passport_country"), "passengers",
              ("passport_number", "passport_country"), "restrict"),
)


def _keys_as(df: DataFrame, src: tuple[str, ...], dst: tuple[str, ...]) -> DataFrame:
    return df.select(*[F.col(s).alias(d) for s, d in zip(src, dst)]).distinct()


def _parent_keys(reached: dict[str, DataFrame], r: Reference, start: str, doomed: DataFrame | None) -> DataFrame:
    """The parent keys that ``r`` follows, named as in its child.

    Given ``doomed``, references to ``start`` follow those keys themselves, so
    children of a key without a parent row are found too.
    """
    if doomed is not None and r.parent == start and set(r.parent_cols) == set(doomed.columns):
        return _keys_as(doomed, r.parent_cols, r.child_cols)
    return _keys_as(reached[r.parent], r.parent_cols, r.child_cols)


def cascade_reach(tables: dict[str, DataFrame], refs, start: str, doomed: DataFrame,
                  from_keys: bool = False) -> dict[str, DataFrame]:
    """Rows reached from ``doomed`` rows of ``start`` over cascading references, with ``_depth``.

    ``doomed`` holds key columns of ``start``; a row of ``start`` is doomed
    when it matches on all of them. Each row keeps its smallest depth. With
    ``from_keys``, rows that refer to a doomed key count as reached even if no
    row of ``start`` holds that key.
    """
    first = tables[start].join(doomed, list(doomed.columns), "left_semi").withColumn("_depth", F.lit(0))
    found = {start: [first]}
    frontier = {start: first}
    for depth in range(1, len(refs) + 2):
        nxt: dict[str, list[DataFrame]] = {}
        for r in refs:
            if r.on_delete != "cascade" or r.parent not in frontier:
                continue
            keys = _parent_keys(frontier, r, start, doomed if from_keys and depth == 1 else None)
            rows = tables[r.child].join(keys, list(r.child_cols), "left_semi").withColumn("_depth", F.lit(depth))
            nxt.setdefault(r.child, []).append(rows)
        if not nxt:
            break
        frontier = {t: union_all(v) for t, v in nxt.items()}
        for t, df in frontier.items():
            found.setdefault(t, []).append(df)
    out = {}
    for t, parts in found.items():
        allrows = union_all(parts)
        cols = [c for c in allrows.columns if c != "_depth"]
        out[t] = allrows.groupBy(*cols).agg(F.min("_depth").alias("_depth"))
    return out


def blocking_rows(tables: dict[str, DataFrame], refs, reached: dict[str, DataFrame], start: str = "",
                  doomed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Rows whose restricting reference points at a reached row, or at a ``doomed`` key of ``start``."""
    out: dict[str, list[DataFrame]] = {}
    for r in refs:
        if r.on_delete != "restrict" or r.parent not in reached:
            continue
        keys = _parent_keys(reached, r, start, doomed)
        out.setdefault(r.child, []).append(tables[r.child].join(keys, list(r.child_cols), "left_semi"))
    return {t: union_all(v).distinct() for t, v in out.items()}


def without(table: DataFrame, gone: DataFrame) -> DataFrame:
    """``table`` minus the rows in ``gone`` (all columns compared, NULLs equal)."""
    return table.subtract(gone.select(*table.columns))


def remap(df: DataFrame, cols: tuple[str, ...], mapping: DataFrame, old: tuple[str, ...], new: tuple[str, ...]) -> DataFrame:
    """Replace ``cols`` by the mapping's new values where they equal its old values."""
    m = mapping.select(*[F.col(o).alias(f"_old{i}") for i, o in enumerate(old)],
                       *[F.col(n).alias(f"_new{i}") for i, n in enumerate(new)])
    cond = None
    for i, c in enumerate(cols):
        e = F.col(c) == F.col(f"_old{i}")
        cond = e if cond is None else cond & e
    j = df.join(m, cond, "left")
    hit = F.col("_old0").isNotNull()
    for i, c in enumerate(cols):
        j = j.withColumn(c, F.when(hit, F.col(f"_new{i}")).otherwise(F.col(c)))
    return j.select(*df.columns)


def change_counts(df: DataFrame, cols: tuple[str, ...], mapping: DataFrame, old: tuple[str, ...],
                  new: tuple[str, ...]) -> DataFrame:
    """Per old value of ``cols``: the new value and how many distinct rows change."""
    m = mapping.select(*[F.col(o).alias(f"_old{i}") for i, o in enumerate(old)],
                       *[F.col(n).alias(f"_new{i}") for i, n in enumerate(new)])
    per_value = df.groupBy(*cols).agg(F.count("*").alias("rows"))
    cond = None
    for i, c in enumerate(cols):
        e = F.col(c) == F.col(f"_old{i}")
        cond = e if cond is None else cond & e
    return per_value.join(m, cond).select(
        *[F.col(f"_old{i}") for i in range(len(cols))], *[F.col(f"_new{i}") for i in range(len(cols))], "rows"
    )
