"""Numbering rows across a whole table.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is range-partitioned on the order (so a hot value is split
across partitions like any other), numbered within each partition, and the
per-partition row counts (one row per partition, a bounded table) give each
partition its offset. The ranged rows are checkpointed first so the partition
a row lands in cannot change between the count and the numbering, even if an
executor is lost and the range bounds would be sampled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sort_col(c) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def global_row_number(df: DataFrame, order: list, out: str = "row_num") -> DataFrame:
    """Add ``out`` = 1, 2, ... over the whole DataFrame in ``order``.

    ``order`` should be a total order over the rows (add tie-breaking columns),
    otherwise tied rows get consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort_cols = [_sort_col(c) for c in order]
    ranged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_gid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_gid"), _LOCAL_BITS)
    local = F.col("_gid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = ranged.groupBy(part.alias("_part")).agg((F.max(local) + 1).alias("_n"))
    # One row per partition: small by construction, so a single-task window is fine.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + local + 1).cast("long")).drop("_gid", "_part", "_offset")


def rank_within(df: DataFrame, partition: list[str], order: list, out: str) -> DataFrame:
    """``row_number`` within small, bounded groups (such as the seats of one aircraft)."""
    w = Window.partitionBy(*partition).orderBy(*[_sort_col(c) for c in order])
    return df.withColumn(out, F.row_number().over(w).cast("long"))
