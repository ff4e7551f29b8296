"""Upsert on a key, with additive schema evolution, and merge statistics.

Without a transactional table format the merge is a DataFrame: target rows whose key the
source lacks, plus the source rows. When the source is a small batch its keys are broadcast
(after a size check) so the large target is filtered in place without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import packed_text, unpacked_text
from ledgerline.operators.refine import latest_first_order
from ledgerline.schema import KEY_COLUMN
from ledgerline.session import broadcast_if_small

# Parts into which the rows of one day (or other partition) are dealt for a large merge.
DEALS = 16
# Largest source whose keys are broadcast to filter the target.
MAX_BROADCAST_KEYS = 5_000_000


class MergeSchemaError(ValueError):
    """A column present on both sides of a merge has different types."""


def check_merge_schema(target: DataFrame, source: DataFrame) -> None:
    """Raise ``MergeSchemaError`` when a shared column has different types on the two sides."""
    t = {f.name: f.dataType for f in target.schema.fields}
    for f in source.schema.fields:
        if f.name in t and t[f.name] != f.dataType:
            raise MergeSchemaError(
                f"column {f.name!r} is {t[f.name].simpleString()} in the target "
                f"and {f.dataType.simpleString()} in the source"
            )


def unique_source_key(source: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """The source with its key guarded: if any key is held by several rows, reading the
    result fails.

    Duplicates are found by a per-key count that combines map-side (so even a key copied
    into a third of all rows costs one partial row per task) and enter the plan as a
    scalar subquery, evaluated once.
    """
    duplicated = (
        source.where(F.col(key).isNotNull())
        .groupBy(packed_text(key).alias(key))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    guarded: Column = F.when(
        duplicated > 0,
        F.raise_error(F.lit(f"merge source holds several rows for one {key}")),
    ).otherwise(F.col(key))
    return source.withColumn(key, guarded)


def merge_within(target: DataFrame, source: DataFrame, key: str, part: str) -> DataFrame:
    """The upsert of a large source, for keys that never change their value of ``part``.

    Both sides are shuffled once, by ``part`` and a hash of the key. That brings the rows of a key
    together, shows repeated source keys, and leaves the result grouped for a table partitioned by
    ``part``.
    """
    kept = [c for c in target.columns if c not in source.columns]
    both = target.withColumn("_new", F.lit(False)).unionByName(source.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    spread = F.when(F.col(key).isNull(), F.xxhash64(*both.columns)).otherwise(F.xxhash64(key))
    dealt = both.withColumn("_deal", F.pmod(spread, F.lit(DEALS)))
    dealt = dealt.withColumn(key, packed_text(key)).repartition(part, "_deal").withColumn(key, unpacked_text(key))
    same = Window.partitionBy(part, "_deal", key)
    known = F.col(key).isNotNull()
    sources = F.sum(F.col("_new").cast("int")).over(same)
    repeated = F.raise_error(F.lit(f"merge source holds several rows for one {key}")).cast("boolean")
    judged = dealt.withColumn("_sources", sources)
    if kept:
        old = F.max(F.when(~F.col("_new"), F.struct(*kept))).over(same)
        judged = judged.withColumn("_old", F.when(known & F.col("_new"), old))
        judged = judged.withColumns({c: F.when(F.col("_old").isNotNull(), F.col(f"_old.{c}")).otherwise(F.col(c)) for c in kept})
    stays = F.when(known & (F.col("_sources") > 1), repeated).otherwise(F.col("_new") | ~known | (F.col("_sources") == 0))
    return judged.where(stays).drop("_new", "_deal", "_sources", "_old")


def merge_upsert(
    target: DataFrame | None, source: DataFrame, key: str = KEY_COLUMN, part: str | None = None
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``.

    A matched key takes the source row whole, NULLs included; new keys are inserted and
    other target rows stay. Rows are never deleted and NULL keys never match. Columns are
    the target's followed by columns only the source has; a source-only column is NULL on
    untouched target rows, and a target-only column keeps its value on matched rows and is
    NULL on inserted ones. Several source rows with one key are an error. With ``part`` the merge is
    done as in ``merge_within``.
    """
    if target is not None and part:
        check_merge_schema(target, source)
        return merge_within(target, source, key, part)
    source = unique_source_key(source, key)
    if target is None:
        return source
    check_merge_schema(target, source)
    target_only = [c for c in target.columns if c not in source.columns]
    columns = target.columns + [c for c in source.columns if c not in target.columns]
    keys = broadcast_if_small(source.select(key), MAX_BROADCAST_KEYS)
    untouched = target.join(keys, key, "left_anti")
    incoming = source
    if target_only:
        carried = target.join(keys, key, "left_semi").select(key, *target_only)
        incoming = source.join(carried, key, "left")
    return untouched.unionByName(incoming, allowMissingColumns=True).select(*columns)


def merge_latest(
    target: DataFrame | None, source: DataFrame, key: str = KEY_COLUMN
) -> DataFrame:
    """Upsert where the latest delivery wins across both sides.

    For each key the surviving row is chosen by ``latest_first_order`` among the target and
    source rows, so an older row arriving after a newer one does not replace it and
    replaying a batch changes nothing.
    """
    if target is None:
        both = source
    else:
        check_merge_schema(target, source)
        both = target.unionByName(source, allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy(*latest_first_order(both, key))
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_metrics(target: DataFrame, source: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """One row: source keys found in the target (updated), source keys new to it (inserted),
    target keys the source lacks (untouched), and their total."""
    source_keys = source.select(key).where(F.col(key).isNotNull())
    target_keys = target.select(key).where(F.col(key).isNotNull())
    updated = source_keys.join(target_keys, key, "left_semi").agg(F.count(F.lit(1))).scalar()
    source_n = source_keys.agg(F.count(F.lit(1))).scalar()
    target_n = target_keys.agg(F.count(F.lit(1))).scalar()
    spark = source.sparkSession
    return spark.range(1).select(
        updated.alias("updated"),
        (source_n - updated).alias("inserted"),
        (target_n - updated).alias("untouched"),
        (source_n + target_n - updated).alias("total"),
    )


def _merge_sql(cutoff: str, drop_channel: bool) -> str:
    from ledgerline.operators.refine import SURVIVOR_ORDER_SQL, TRANSACTION_ID_SQL

    def dedup(where: str) -> str:
        return f"""
SELECT * EXCLUDE (_survivor) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {SURVIVOR_ORDER_SQL})
         AS _survivor
  FROM ({TRANSACTION_ID_SQL}) keyed WHERE {where})
WHERE _survivor = 1"""

    ts = f"TIMESTAMPTZ '{cutoff}'"
    if not drop_channel:
        return f"""
WITH t AS ({dedup(f'ingest_timestamp < {ts}')}), s AS ({dedup(f'ingest_timestamp >= {ts}')})
SELECT * FROM t WHERE transaction_id NOT IN (SELECT transaction_id FROM s)
UNION ALL SELECT * FROM s
"""
    cols = (
        "step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, "
        "newbalanceDest, isFraud, isFlaggedFraud, ingest_timestamp, source_file"
    )
    return f"""
WITH t AS ({dedup(f'ingest_timestamp < {ts}')}), s AS ({dedup(f'ingest_timestamp >= {ts}')})
SELECT {cols}, CAST(NULL AS VARCHAR) AS channel, transaction_id
FROM t WHERE transaction_id NOT IN (SELECT transaction_id FROM s)
UNION ALL SELECT {cols}, channel, transaction_id FROM s
"""


# DuckDB: Bronze keyed and deduplicated before the cutoff, upserted with the loads after it.
MERGE_UPSERT_SQL = _merge_sql("2026-02-25 00:00:00+00", drop_channel=False)

# DuckDB: the same upsert where the older side lacks the channel column.
MERGE_SCHEMA_EVOLUTION_SQL = _merge_sql("2026-02-19 00:00:00+00", drop_channel=True)


def _merge_metrics_sql() -> str:
    body = MERGE_UPSERT_SQL.split("SELECT * FROM t WHERE")[0]
    return body + """
SELECT (SELECT count(*) FROM s WHERE transaction_id IN (SELECT transaction_id FROM t)) AS updated,
       (SELECT count(*) FROM s WHERE transaction_id NOT IN (SELECT transaction_id FROM t))
         AS inserted,
       (SELECT count(*) FROM t WHERE transaction_id NOT IN (SELECT transaction_id FROM s))
         AS untouched,
       (SELECT count(*) FROM (SELECT transaction_id FROM t UNION SELECT transaction_id FROM s))
         AS total
"""


# DuckDB: rows the upsert updates, inserts and leaves untouched.
MERGE_METRICS_SQL = _merge_metrics_sql()
