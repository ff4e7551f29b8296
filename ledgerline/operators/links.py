"""Groups of keys that links join, directly or through other keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint


def components(links: DataFrame) -> DataFrame:
    """The smallest key reachable from each linked one: ``key`` and ``component``.

    ``links`` has the columns ``key`` and ``other``, of one type; their direction doesn't matter,
    and keys linked only to themselves are left out. Each round points the neighbours of a key to
    its smallest one, first the larger ones and then all; after a few rounds every group is a star
    around its smallest key.
    """

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("key", "other").cast("decimal(38,0)"))).first()

    downward = links.where("key <> other").select(F.greatest("key", "other").alias("key"), F.least("key", "other").alias("other"))
    edges = checkpoint(downward.distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("other").alias("key"), F.col("key").alias("other")))
        low = both.groupBy("key").agg(F.least(F.min("other"), "key").alias("low"))
        larger = both.join(low, "key").where("other > key").select(F.col("other").alias("key"), F.col("low").alias("other")).distinct()
        low = larger.groupBy("key").agg(F.min("other").alias("low"))
        moved = larger.join(low, "key").where("other > low").select(F.col("other").alias("key"), F.col("low").alias("other"))
        edges = checkpoint(moved.unionByName(low.withColumnRenamed("low", "other")).distinct())
    return edges.groupBy("key").agg(F.min("other").alias("component"))
