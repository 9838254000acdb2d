"""Reproducible shuffle of a table into numbered shards.

Rows are numbered 0 to n-1, and a keyed permutation moves each number to a
position in the shuffled order. Position p lies in shard ``p % shards`` at slot
``p // shards``, so the place of any row follows from its number alone: no sort
by a random key, and any worker can compute which row a slot holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROUNDS = 6
MAX_WALK = 64


def global_row_numbers(rows: DataFrame, out: str, ranges: int = 4096) -> DataFrame:
    """Number all rows from 0 without gaps, the same way on every run.

    The order is a hash range, then the columns. The number of rows per range
    gives where each range starts, and ranges are numbered apart, so no task
    sees more than one range of rows. Rows that agree in every column get
    neighbouring numbers in any order; nothing tells them apart.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    ranged = rows.withColumn("__range", F.pmod(F.xxhash64(*columns), F.lit(ranges)))
    in_order = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias("__start"))
    number = F.row_number().over(Window.partitionBy("__range").orderBy(*columns)).cast("long") - 1
    return (
        ranged.withColumn("__number", number)
        .join(F.broadcast(starts), "__range")
        .withColumn(out, F.col("__start") + F.col("__number"))
        .drop("__range", "__start", "__number")
    )


def permuted(number: Column, total: int, seed: int) -> Column:
    """The position of ``number`` in a shuffle of 0 to total-1, as a one-to-one map.

    A Feistel network permutes the grid of ``width * height >= total`` cells:
    each round adds a hash of one coordinate to the other, then swaps them.
    A result past the end is fed through again until it falls inside (cycle
    walking), which keeps the map one-to-one. Fewer than ``width`` cells are
    too many, so a walk of 64 steps ends always for small totals, and for large
    ones but for a chance below 1e-100; such a row would stop the job.
    """
    width = max(1, math.isqrt(max(total - 1, 0)) + 1)
    height = max(1, -(-total // width))

    def half_round(cell: Column, step: Column) -> Column:
        rows = F.when(step % 2 == 0, F.lit(height)).otherwise(F.lit(width)).cast("long")
        columns = F.when(step % 2 == 0, F.lit(width)).otherwise(F.lit(height)).cast("long")
        column = cell % columns
        row = F.call_function("div", cell, columns)
        moved = F.pmod(row + F.pmod(F.xxhash64(column, step, F.lit(seed)), rows), rows)
        return column * rows + moved

    def once(cell: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), cell, half_round)

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), once(number), lambda cell, _: F.when(cell < total, cell).otherwise(once(cell)))
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("the walk did not end")).cast("long"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (from 0 without gaps) to every row.

    Shard sizes differ by one row at most. The same rows, count and seed give
    the same places, however the table is partitioned. Nulls are values like
    any other; an empty table stays empty. Columns named ``shard`` or ``slot``
    are replaced and take no part in the order.
    """
    rows = rows.drop("shard", "slot")
    place = permuted(F.col("__row"), rows.count(), seed)
    return (
        global_row_numbers(rows, "__row")
        .withColumn("__place", place)
        .withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.expr(f"__place div {shards}"))
        .drop("__row", "__place")
    )
