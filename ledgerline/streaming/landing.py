"""Landing a file stream into a stored table, exactly once.

Each micro-batch is reduced to its distinct rows, and rows whose key is
already stored are dropped before appending. A batch replayed after a stop
therefore writes nothing twice, and the checkpoint makes the stream resume
where it stopped. Derived tables are kept as numbered versions: each batch
writes a complete new version from the previous one, and the version list is
itself a small stored table, so readers always see a whole version.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ledgerline.sources.catalog import TABLES
from ledgerline.sources.tables import table_path


def file_stream(spark: SparkSession, base: str, name: str, source: str | None = None) -> DataFrame:
    """Stream table ``name`` with its declared schema.

    All files that have arrived since the last batch make one batch. Every batch is compared with
    what is stored, so a batch for each file would cost the square of their number.

    ``source`` is a landing folder whose Parquet files arrive over time; without
    it, the stored table ``<name>.parquet`` in ``base`` is streamed, be it one file or a folder.
    """
    reader = spark.readStream.schema(TABLES[name].schema)
    # As a pattern (braces with one choice), the path may name a file; a plain path must be a folder.
    return reader.parquet(source or table_path(base, f"{{{name}}}"))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` if nothing is stored there yet."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except Exception:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def append_new(batch: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the batch's distinct rows not yet stored (same key, all columns equal); returns them."""
    spark = batch.sparkSession
    stored = spark.read.schema(batch.schema).parquet(path)
    rows = batch.distinct()
    seen = stored.join(rows.select(*key).distinct(), key, "left_semi")
    fresh = rows.subtract(seen)
    fresh.write.mode("append").parquet(path)
    return fresh


class Versions:
    """Versions of a derived table under one folder.

    Every write goes to a folder of its own, named by batch and attempt, so a
    replayed batch never overwrites the version it reads from. The newest
    entry of the small version list names the current folder.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.index = f"{self.root}/_versions"
        ensure_table(spark, self.index, T.StructType([T.StructField("folder", T.StringType())]))

    def latest(self) -> str | None:
        row = self.spark.read.parquet(self.index).agg(F.max("folder").alias("f")).first()
        return None if row is None else row["f"]

    def read(self) -> DataFrame:
        folder = self.latest()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        folder = f"v{int(batch_id):012d}-{time.time_ns():020d}"
        df.write.mode("overwrite").parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(folder,)], "folder string").write.mode("append").parquet(self.index)
