"""Joining each row to the row nearest to it in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def nearest_in_time(wanted: DataFrame, offered: DataFrame, key: str, within_micros: int, value: Column) -> DataFrame:
    """For each distinct (``key``, ``_at``) of ``wanted`` the nearest ``offered`` row of that key.

    ``_at`` is microseconds in both tables. Rows further away than ``within_micros``
    don't count; of two equally near the earlier wins, then the smallest ``value``.
    Returns ``key``, ``_at``, ``_found_at`` and ``_found`` (the value), only where there is one.

    Keys are cut into time buckets as wide as the window, and every offered row also goes to
    the buckets next to its own. Within a bucket only the last offer before a wanted
    instant and the first after it are looked at, so no pairs are listed, and a key with
    a large share of all rows is spread over many tasks.
    """
    width = F.lit(max(within_micros, 1))
    bucket = F.floor(F.col("_at") / width).cast("long")
    asked = wanted.where(F.col(key).isNotNull() & F.col("_at").isNotNull()).select(key, "_at").distinct()
    offers = offered.groupBy(key, "_at").agg(F.min(value).alias("_found"))
    offers = offers.join(asked.select(key).distinct(), key, "left_semi")
    events = asked.select(key, bucket.alias("_b"), "_at", F.lit(None).cast(offers.schema["_found"].dataType).alias("_found"), F.lit(True).alias("_asks")).unionByName(
        offers.select(key, F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_b"), "_at", "_found", F.lit(False).alias("_asks")))
    offer = F.when(~F.col("_asks"), F.struct("_at", "_found"))
    in_time = Window.partitionBy(key, "_b").orderBy("_at")
    before = F.last(offer, ignorenulls=True).over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(offer, ignorenulls=True).over(in_time.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    sided = events.withColumn("_before", before).withColumn("_after", after).where("_asks")
    back, ahead = F.col("_at") - F.col("_before._at"), F.col("_after._at") - F.col("_at")
    best = F.when(F.coalesce(back <= ahead, ahead.isNull()), F.col("_before")).otherwise(F.col("_after"))
    found = sided.withColumn("_best", best).where(F.abs(F.col("_best._at") - F.col("_at")) <= within_micros)
    return found.select(key, "_at", F.col("_best._at").alias("_found_at"), F.col("_best._found").alias("_found"))
