"""Reading the corpus tables, and tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import scratch_path


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` below the shared checkpoint folder and read them back.

    Later steps then start from files that outlive any executor, and a plan
    that uses the rows several times computes them once.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
