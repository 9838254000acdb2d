"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.catalog import KEY_COPIES, TABLES


def table_path(base: str, name: str) -> str:
    """Where the table ``name`` of the folder ``base`` lies, for reading and writing alike."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, distinct: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    ``distinct`` removes exact repeated rows, which is how every report treats
    the stored tables; integrity counts read with ``distinct=False`` because a
    repeated row is itself a finding.
    """
    df = spark.read.schema(TABLES[name].schema).parquet(table_path(base, name))
    return df.distinct() if distinct else df


def read_columns(spark: SparkSession, base: str, name: str, cols: list[str]) -> DataFrame:
    """Distinct rows of a table, projected to ``cols`` (which must hold the key).

    Where rows with equal keys are copies, projecting first gives the same rows
    as removing repeats first, and keeps the other columns out of the shuffle.
    """
    key = TABLES[name].key
    missing = [k for k in key if k not in cols]
    if missing:
        raise ValueError(f"columns of {name} must include its key {key}")
    if name in KEY_COPIES:
        return read_table(spark, base, name, distinct=False).select(*cols).distinct()
    return read_table(spark, base, name).select(*cols)
