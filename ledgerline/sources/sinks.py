"""Writing tables as whole new versions.

Parquet has no multi-table transaction, so a change is written to new
locations and readers switch only after every write has succeeded. Writes are
Spark jobs with the output committer's all-or-nothing file commit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.session import scratch_path
from ledgerline.sources.tables import table_path


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole content of the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, for steps that use them more than once."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, empty if nothing is stored there. Any other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_versions(frames: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Write several tables below ``target``, where jobs can read them as their base; returns the paths."""
    paths = {}
    for name, df in frames.items():
        path = table_path(target, name)
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def append_missing(df: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows of ``df`` whose ``key`` is not stored at ``path`` yet.

    Re-running a job after a failure, or running it twice, stores nothing
    twice; rows of ``df`` that repeat a key among themselves are all kept.
    """
    stored = stored_table(df.sparkSession, path, df.schema).select(*key).distinct()
    cond = None
    for c in key:
        e = df[c].eqNullSafe(stored[c])
        cond = e if cond is None else cond & e
    df.join(stored, cond, "left_anti").write.mode("append").parquet(path)
