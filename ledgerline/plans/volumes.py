"""Keep every payer's volume, and the list of the top payers, current while loads are merged.

A merge changes a payer's volume only by the transactions it adds, removes or alters. These are found
by comparing the new rows with the Silver rows of the same keys, before the merge. Most rows of a
repeated delivery cancel out, so a payer's volume is touched only if it really changes.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import marts, refine
from ledgerline.operators.marts import with_day_bucket
from ledgerline.plans.jobs import finish_merge, in_days, log_merge, read_silver, unfinished_merges, upsert_table
from ledgerline.schema import DEFAULT_TOP_N, KEY_COLUMN, SILVER_SCHEMA
from ledgerline.session import broadcast_if_small, checkpoint, staged, work_path
from ledgerline.sources import sinks
from ledgerline.sources.readers import read_stored

log = logging.getLogger("ledgerline.volumes")

# Folders the stored volumes are dealt into; an update rewrites only those it touches.
BUCKETS = 256
VOLUMES = "nameOrig string, total_volume double, transaction_count bigint, bucket int"
TOP_LIST = "rank int, nameOrig string, total_volume double, transaction_count bigint"


def in_buckets(volumes: DataFrame) -> DataFrame:
    return volumes.withColumn("bucket", F.pmod(F.xxhash64("nameOrig"), F.lit(BUCKETS)).cast("int"))


def volume_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """What an upsert of ``incoming`` into ``current`` changes in each payer's volume.

    Both have one row per transaction. A transaction that keeps its payer and amount cancels out
    before anything is added up, so repeating a merge changes nothing at all.
    """
    columns = [KEY_COLUMN, "nameOrig", "amount"]
    keys = broadcast_if_small(incoming.select(KEY_COLUMN))
    replaced = current.join(keys, KEY_COLUMN, "left_semi").select(*columns, F.lit(-1).alias("sign"))
    both = incoming.select(*columns, F.lit(1).alias("sign")).unionByName(replaced)
    changed = both.groupBy(*columns).agg(F.sum("sign").alias("n")).where("n <> 0")
    return changed.groupBy("nameOrig").agg(F.sum(F.col("n") * F.col("amount")).alias("total_volume"), F.sum("n").alias("transaction_count"))


def store_volumes(spark: SparkSession, silver_path: str, gold_root: str, n: int = DEFAULT_TOP_N) -> None:
    """Compute all volumes and the top list anew from the whole Silver table."""
    volumes = marts.account_volume(read_silver(spark, silver_path))
    sinks.replace_partitioned(in_buckets(volumes), f"{gold_root}/payer_volumes", "bucket")
    store_top_list(spark, gold_root, n)


def store_top_list(spark: SparkSession, gold_root: str, n: int) -> DataFrame:
    volumes = read_stored(spark, f"{gold_root}/payer_volumes", VOLUMES)
    top = checkpoint(marts.rank_top(volumes, "nameOrig", n).select("rank", "nameOrig", "total_volume", "transaction_count"))
    sinks.replace(top.coalesce(1), f"{gold_root}/top_accounts")
    return top


def refresh_top_accounts(
    spark: SparkSession, bronze_path: str, silver_path: str, gold_root: str, cutoff: datetime, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Merge the loads from ``cutoff`` on into Silver and bring volumes and top list up to date.

    Returns the new list with each account's ``previous_rank``, NULL if it is new there. A log beside
    the volumes notes when a refresh begins and ends. After one that stopped halfway, the volumes
    are computed anew from Silver, since nobody knows whether they have its changes.
    """
    refreshes, volumes_path = f"{gold_root}/payer_volumes_refreshes", f"{gold_root}/payer_volumes"
    before = read_stored(spark, f"{gold_root}/top_accounts", TOP_LIST)
    before = checkpoint(before.select("nameOrig", F.col("rank").alias("previous_rank")))
    stopped = unfinished_merges(spark, refreshes)

    landed = spark.read.option("mergeSchema", "true").parquet(bronze_path).where(F.col("ingest_timestamp") >= F.lit(cutoff))
    incoming = staged(with_day_bucket(refine.silver_rows(landed)), "incoming")
    days = [r[0] for r in incoming.select("day_bucket").distinct().collect()]
    finish_merge(spark, f"{silver_path.rstrip('/')}_merges", silver_path, "day_bucket")
    current = read_stored(spark, silver_path, SILVER_SCHEMA).where(in_days(days))
    changes = checkpoint(in_buckets(volume_changes(current, incoming)))

    run = work_path(spark, "refresh")
    log_merge(spark, refreshes, run, False)
    upsert_table(spark, incoming, silver_path)
    if stopped:
        store_volumes(spark, silver_path, gold_root, n)
    else:
        touched = [r[0] for r in changes.select("bucket").distinct().collect()]
        stored = read_stored(spark, volumes_path, VOLUMES).where(F.col("bucket").isin(touched))
        updated = stored.unionByName(changes).groupBy("nameOrig", "bucket").agg(
            F.sum("total_volume").alias("total_volume"), F.sum("transaction_count").alias("transaction_count")
        )
        sinks.overwrite_partitions(checkpoint(updated).hint("rebalance", "bucket"), volumes_path, "bucket")
    top = store_top_list(spark, gold_root, n)
    for ended in [*stopped, run]:
        log_merge(spark, refreshes, ended, True)
    log.info("volumes: %d payers changed", changes.count())
    return top.join(before, "nameOrig", "left").select("rank", "nameOrig", "total_volume", "transaction_count", "previous_rank")
