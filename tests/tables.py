"""Writing small hand-built tables with the declared schemas for tests."""

from __future__ import annotations

import os

from ledgerline.sources.catalog import TABLES


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every stored table to ``folder``; tables not in ``rows`` are empty."""
    for name, spec in TABLES.items():
        df = spark.createDataFrame(rows.get(name, []), spec.schema)
        # Readers expect <name>.parquet; a folder of that name is read the same way as a file.
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
