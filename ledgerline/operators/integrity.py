"""Integrity rules checked over whole tables.

Parquet storage enforces no key, check or length rule, so each rule is a job
that returns the offending rows or per-column counts. Per-column counts are
taken in one aggregate pass per table and unpivoted afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.text import joined_text


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(df: DataFrame, table: str, exprs: dict, value_name: str) -> DataFrame:
    """One aggregate pass computing a count per column, returned as (table_name, column_name, value)."""
    names = list(exprs)
    agg = df.agg(*[exprs[n].alias(f"_c{i}") for i, n in enumerate(names)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_c{i}").alias(value_name)) for i, n in enumerate(names)])
    )
    return agg.select(stacked.alias("_s")).select(F.lit(table).alias("table_name"), "_s.column_name", f"_s.{value_name}")


def too_long_counts(df: DataFrame, table: str, lengths: dict[str, int]) -> DataFrame:
    """Rows per column whose text is longer than the declared length; NULL passes."""
    exprs = {c: F.count_if(F.length(F.col(c)) > n) for c, n in lengths.items()}
    return _unpivot_counts(df, table, exprs, "violations")


def decimal_overflow(col: str, precision: int, scale: int):
    limit = 10 ** (precision - scale) - 10 ** (-scale)
    return F.abs(F.col(col)) > F.lit(limit).cast(f"decimal({precision + 1},{scale})")


def decimal_overflow_counts(df: DataFrame, table: str, limits: dict[str, tuple[int, int]]) -> DataFrame:
    exprs = {c: F.count_if(decimal_overflow(c, p, s)) for c, (p, s) in limits.items()}
    return _unpivot_counts(df, table, exprs, "violations")


def null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    exprs = {c: F.count_if(F.col(c).isNull()) for c in cols}
    return _unpivot_counts(df, table, exprs, "missing")


def key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by two or more rows, and one row counting keys with a NULL part.

    Counting is a grouped aggregate with map-side partial counts, so a key that
    repeats very often costs no more than any other.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    repeated = (
        df.where(~has_null)
        .groupBy(*key)
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), joined_text(key, df.schema).alias("key_text"), "rows")
    )
    nulls = (
        df.agg(F.count_if(has_null).alias("rows"))
        .where(F.col("rows") > 0)
        .select(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("key_text"), "rows")
    )
    return repeated.unionByName(nulls)


def orphan_values(child: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Distinct non-NULL reference values of ``child`` with no matching parent row.

    References are collapsed to distinct values before the anti join, so a
    value carried by many child rows is compared once.
    """
    refs = child.select(*cols).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).distinct()
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    return refs.join(keys, cols, "left_anti")


def rows_with_orphans(child: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    return child.join(orphan_values(child, cols, parent, parent_cols), cols, "left_semi")


def failing(df: DataFrame, rule) -> DataFrame:
    """Rows where a check rule is false; a rule that is NULL passes."""
    return df.where(~F.coalesce(rule, F.lit(True)))


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add columns the batch omits, filled with their defaults.

    A column that is present keeps its values, NULLs included: an explicit
    NULL is not an omitted value.
    """
    for col, value in defaults.items():
        if col not in df.columns:
            df = df.withColumn(col, value if not isinstance(value, (str, int, float, bool)) else F.lit(value))
    return df


# Declared defaults: appointment flags start false; a booking is dated when it is stored.
APPOINTMENT_DEFAULTS = {"reminder_sent": False, "checked_in": False}


def scalar(one_row: DataFrame):
    """The single value of a one-column global aggregate (a table-wide count or maximum)."""
    return one_row.first()[0]


def merge_one_row(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with different columns into one row, without a join."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])
