"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) of every node of ``links`` (a, b).

    Each round links every node's neighbours to the smallest of them, first the
    larger ones, then the smaller ones, until nothing changes; the number of
    rounds follows the logarithm of the longest chain. Rounds are written to
    shared storage. A hub is never gathered: its minimum is pre-aggregated, and
    the join that spreads it can be split. Nodes with no link but to themselves
    are left out.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        mark = now
