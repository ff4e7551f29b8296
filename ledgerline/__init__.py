"""Batch and streaming analytics for mobile-money transaction tables on Apache Spark.

The package grows a seed sample into a large raw table, lands it in Bronze with lineage,
cleans, keys, deduplicates and upserts it into Silver, publishes Gold marts, checks data
quality across the layers and trains and applies an MLlib fraud model. Every operator is a
DataFrame-to-DataFrame function over the caller's SparkSession; only ``plans.jobs`` and
``streaming`` read or write storage.
"""

__all__ = ["schema", "session"]
