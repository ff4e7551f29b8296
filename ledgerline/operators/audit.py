"""Audit reports over the landed loads and Silver: late arrivals, label corrections,
duplicate and colliding keys, per-load statistics, balance-rule breaks, payer skew,
orphan accounts, upscale fidelity and the upscale resume plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import transaction_key
from ledgerline.operators.marts import with_day_bucket
from ledgerline.operators.refine import (
    KEYED_LANDED_SQL,
    SILVER_ROWS_SQL,
    SURVIVOR_ORDER_SQL,
    cast_schema,
    drop_null_keys,
    key_missing,
    latest_first_order,
    prepare_silver_input,
    survivor_order_key,
)
from ledgerline.session import broadcast_if_small

# Most loads whose high marks are broadcast back to the rows.
MAX_LOADS = 1_000_000
# Largest account table broadcast to filter account ids.
MAX_BROADCAST_ACCOUNTS = 2_000_000


def late_arrivals(landed: DataFrame) -> DataFrame:
    """Per load, the rows whose day is below the highest day of all earlier loads.

    A load is a distinct ``ingest_timestamp``. The per-load maxima form a table with one row
    per load, so the running maximum over earlier loads is a window over that small table;
    its result is broadcast back to the rows after a size check.
    """
    rows = with_day_bucket(drop_null_keys(cast_schema(landed)))
    per_load = rows.groupBy("ingest_timestamp").agg(F.max("day_bucket").alias("_load_max"))
    earlier = Window.orderBy("ingest_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select(
        "ingest_timestamp", F.max("_load_max").over(earlier).alias("high_mark")
    )
    late = rows.join(broadcast_if_small(marks, MAX_LOADS), "ingest_timestamp").where(
        F.col("day_bucket") < F.col("high_mark")
    )
    return late.groupBy("ingest_timestamp", "high_mark").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.array_sort(F.collect_set("day_bucket")).alias("reopened_days"),
    ).select("ingest_timestamp", "late_rows", "reopened_days", "high_mark")


def _per_load_survivors(keyed: DataFrame) -> DataFrame:
    """One row per (transaction_id, ingest_timestamp): the one the Silver tie rule keeps."""
    w = Window.partitionBy("transaction_id", "ingest_timestamp").orderBy(
        *latest_first_order(keyed)
    )
    return (
        keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    )


def label_corrections(landed: DataFrame) -> DataFrame:
    """Keys delivered in two or more loads whose label differs between loads.

    NULL counts as its own label value. The first and final labels are taken with
    ``min_by``/``max_by`` on the load time, which aggregate map-side.
    """
    per_load = _per_load_survivors(prepare_silver_input(landed))
    label = F.col("isFraud")
    stats = per_load.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(label).alias("_lo"),
        F.max(label).alias("_hi"),
        F.count_if(label.isNull()).alias("_nulls"),
        F.min_by(label, "ingest_timestamp").alias("first_label"),
        F.max_by(label, "ingest_timestamp").alias("final_label"),
        F.min("ingest_timestamp").alias("first_ingest"),
        F.max("ingest_timestamp").alias("final_ingest"),
    )
    changed = (F.col("_lo") != F.col("_hi")) | (
        (F.col("_nulls") > 0) & (F.col("_nulls") < F.col("deliveries"))
    )
    return stats.where((F.col("deliveries") >= 2) & F.coalesce(changed, F.lit(False))).select(
        "transaction_id",
        "first_label",
        "final_label",
        "first_ingest",
        "final_ingest",
        "deliveries",
    )


def duplicate_key_report(landed: DataFrame) -> DataFrame:
    """Keys held by more than one Bronze row, with their row, load and type counts."""
    keyed = prepare_silver_input(landed)
    return (
        keyed.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("ingest_timestamp").alias("load_count"),
            F.count_distinct("type").alias("type_count"),
            F.min("ingest_timestamp").alias("first_ingest"),
            F.max("ingest_timestamp").alias("last_ingest"),
        )
        .where(F.col("row_count") > 1)
    )


def type_collision_report(landed: DataFrame) -> DataFrame:
    """Keys whose rows carry more than one type, with the type Silver keeps.

    One aggregation per key gathers the type set, the row count and, with ``min_by`` on the
    survivor order, the kept type. It combines map-side, so even a key repeated by a third
    of all rows reaches the final task as one partial row per map task.
    """
    keyed = prepare_silver_input(landed)
    return (
        keyed.groupBy("transaction_id")
        .agg(
            F.array_sort(F.collect_set("type")).alias("types"),
            F.count(F.lit(1)).alias("row_count"),
            F.min_by("type", survivor_order_key(keyed)).alias("kept_type"),
        )
        .where(F.size("types") > 1)
    )


def load_audit(landed: DataFrame) -> DataFrame:
    """Per landed load: rows, rows Silver drops, distinct keys, fraud rows, channel presence."""
    typed = cast_schema(landed)
    missing = key_missing()
    return typed.groupBy("source_file", "ingest_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("dropped_null"),
        F.count_distinct(F.when(~missing, transaction_key())).alias("distinct_keys"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_rows"),
        F.coalesce(F.bool_or(F.col("channel").isNotNull()), F.lit(False)).alias("has_channel"),
    )


def _differs(actual: Column, expected: Column, tolerance: float) -> Column:
    return (
        F.when(actual.isNull() & expected.isNull(), F.lit(False))
        .when(actual.isNull() | expected.isNull(), F.lit(True))
        .otherwise(F.abs(actual - expected) > F.lit(tolerance))
    )


def expected_new_orig() -> Column:
    """Payer balance after the move: old balance minus amount, floored at 0; NULL gives 0."""
    return F.greatest(F.col("oldbalanceOrg") - F.col("amount"), F.lit(0.0))


def expected_new_dest() -> Column:
    """Receiver balance after the move: old balance plus amount; NULL if either is NULL."""
    return F.col("oldbalanceDest") + F.col("amount")


def balance_mismatch_rows(silver: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Silver rows whose recorded balances break the balance rule by more than ``tolerance``."""
    checked = silver.withColumns(
        {"expected_new_orig": expected_new_orig(), "expected_new_dest": expected_new_dest()}
    )
    broken = _differs(F.col("newbalanceOrig"), F.col("expected_new_orig"), tolerance) | _differs(
        F.col("newbalanceDest"), F.col("expected_new_dest"), tolerance
    )
    return checked.where(broken).select(
        "transaction_id",
        "type",
        "amount",
        "oldbalanceOrg",
        "newbalanceOrig",
        "oldbalanceDest",
        "newbalanceDest",
        "expected_new_orig",
        "expected_new_dest",
    )


def account_skew_report(landed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` payers with the most landed rows and their share of all rows.

    The per-payer count is combined map-side, the total is a scalar subquery, and the top
    ``n`` is a ``TakeOrderedAndProject``, so a very hot payer never lands in one task.
    """
    total = landed.agg(F.count(F.lit(1))).scalar()
    counts = landed.where(F.col("nameOrig").isNotNull()).groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    order = [F.col("row_count").desc(), F.col("nameOrig").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "nameOrig",
        "row_count",
        (F.col("row_count") / total).cast("double").alias("share"),
    )


def orphan_accounts(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account ids Silver names as payer or receiver that the account table lacks.

    Rows are first reduced to one per (role, account) with map-side counts, so the anti join
    sees no hot keys.
    """
    named = silver.select(
        F.explode(
            F.array(
                F.struct(F.lit("orig").alias("role"), F.col("nameOrig").alias("account_id")),
                F.struct(F.lit("dest").alias("role"), F.col("nameDest").alias("account_id")),
            )
        ).alias("r")
    ).select("r.role", "r.account_id")
    counts = (
        named.where(F.col("account_id").isNotNull())
        .groupBy("role", "account_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = broadcast_if_small(accounts.select("account_id"), MAX_BROADCAST_ACCOUNTS)
    return counts.join(known, "account_id", "left_anti").select("role", "account_id", "row_count")


def upscale_fidelity(seed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per type: rows, share and mean amount in the typed seed and in the raw output.

    Both tables are tagged and aggregated together in one pass, so no join is needed; the
    share denominators are scalar subqueries.
    """
    seed_total = seed.agg(F.count(F.lit(1))).scalar()
    raw_total = raw.agg(F.count(F.lit(1))).scalar()
    both = seed.select("type", "amount", F.lit(True).alias("_seed")).unionByName(
        raw.select("type", "amount", F.lit(False).alias("_seed"))
    )
    is_seed = F.col("_seed")
    return (
        both.where(F.col("type").isNotNull())
        .groupBy("type")
        .agg(
            F.count_if(is_seed).alias("seed_rows"),
            F.count_if(~is_seed).alias("raw_rows"),
            F.avg(F.when(is_seed, F.col("amount"))).alias("seed_mean_amount"),
            F.avg(F.when(~is_seed, F.col("amount"))).alias("raw_mean_amount"),
        )
        .select(
            "type",
            "seed_rows",
            "raw_rows",
            F.try_divide(F.col("seed_rows"), seed_total).cast("double").alias("seed_share"),
            F.try_divide(F.col("raw_rows"), raw_total).cast("double").alias("raw_share"),
            "seed_mean_amount",
            "raw_mean_amount",
        )
    )


def planned_batches(spark: SparkSession, num_rows: int, batch_size: int) -> DataFrame:
    """Batches 0..ceil(num_rows / batch_size) - 1 with their first row and row count."""
    count = math.ceil(num_rows / batch_size)
    first = F.col("batch_id").cast("bigint") * F.lit(batch_size)
    return (
        spark.range(count)
        .select(F.col("id").cast("int").alias("batch_id"))
        .withColumns(
            {
                "first_row": first,
                "row_count": F.least(F.lit(batch_size).cast("bigint"), F.lit(num_rows) - first),
            }
        )
    )


def finished_batches(
    batch_log: DataFrame, num_rows: int, fraud_ratio: float, batch_size: int
) -> DataFrame:
    """Batch ids with a ``done`` entry in any run with exactly these parameters."""
    return (
        batch_log.where(
            (F.col("status") == "done")
            & (F.col("num_rows") == F.lit(num_rows))
            & (F.col("fraud_ratio") == F.lit(float(fraud_ratio)))
            & (F.col("batch_size") == F.lit(batch_size))
        )
        .select("batch_id")
        .distinct()
    )


def upscale_resume_plan(
    spark: SparkSession,
    batch_log: DataFrame,
    num_rows: int,
    fraud_ratio: float,
    batch_size: int,
) -> DataFrame:
    """Planned batches a rerun with these parameters must still write."""
    done = finished_batches(batch_log, num_rows, fraud_ratio, batch_size)
    return planned_batches(spark, num_rows, batch_size).join(done, "batch_id", "left_anti")


# DuckDB: loads whose rows fall below the highest day of earlier loads.
LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT ingest_timestamp, CAST(step // 24 AS INTEGER) AS day_bucket FROM txn_landed
  WHERE nameOrig IS NOT NULL AND amount IS NOT NULL AND type IS NOT NULL AND NOT isnan(amount)),
m AS (SELECT ingest_timestamp, max(day_bucket) AS load_max FROM r GROUP BY 1),
h AS (SELECT ingest_timestamp,
             max(load_max) OVER (ORDER BY ingest_timestamp
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
      FROM m)
SELECT r.ingest_timestamp, count(*) AS late_rows,
       list_sort(list_distinct(list(r.day_bucket))) AS reopened_days, h.high_mark
FROM r JOIN h USING (ingest_timestamp)
WHERE r.day_bucket < h.high_mark
GROUP BY r.ingest_timestamp, h.high_mark
"""

# DuckDB: keys whose label changed between loads.
LABEL_CORRECTIONS_SQL = f"""
WITH k AS ({KEYED_LANDED_SQL}),
p AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, ingest_timestamp
                                     ORDER BY {SURVIVOR_ORDER_SQL}) AS rn FROM k)
      WHERE rn = 1),
s AS (SELECT transaction_id, count(*) AS deliveries,
             count(DISTINCT coalesce(CAST(isFraud AS VARCHAR), 'null')) AS labels,
             first(isFraud ORDER BY ingest_timestamp) AS first_label,
             last(isFraud ORDER BY ingest_timestamp) AS final_label,
             min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS final_ingest
      FROM p GROUP BY transaction_id)
SELECT transaction_id, first_label, final_label, first_ingest, final_ingest, deliveries
FROM s WHERE deliveries >= 2 AND labels > 1
"""

# DuckDB: keys held by more than one Bronze row.
DUPLICATE_KEY_REPORT_SQL = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT ingest_timestamp) AS load_count,
       count(DISTINCT type) AS type_count, min(ingest_timestamp) AS first_ingest,
       max(ingest_timestamp) AS last_ingest
FROM ({KEYED_LANDED_SQL}) k GROUP BY transaction_id HAVING count(*) > 1
"""

# DuckDB: keys whose rows carry more than one type.
TYPE_COLLISION_REPORT_SQL = f"""
WITH k AS ({KEYED_LANDED_SQL}),
c AS (SELECT transaction_id, list_sort(list_distinct(list(type))) AS types, count(*) AS row_count
      FROM k GROUP BY transaction_id HAVING count(DISTINCT type) > 1)
SELECT c.transaction_id, c.types, c.row_count, s.type AS kept_type
FROM c JOIN ({SILVER_ROWS_SQL}) s USING (transaction_id)
"""

# DuckDB: per-load statistics.
LOAD_AUDIT_SQL = f"""
WITH t AS (
  SELECT *, (nameOrig IS NULL OR amount IS NULL OR type IS NULL OR isnan(amount)) AS missing
  FROM txn_landed),
k AS ({KEYED_LANDED_SQL})
SELECT t.source_file, t.ingest_timestamp, count(*) AS rows,
       count(*) FILTER (WHERE missing) AS dropped_null,
       (SELECT count(DISTINCT transaction_id) FROM k
        WHERE k.source_file = t.source_file AND k.ingest_timestamp = t.ingest_timestamp)
         AS distinct_keys,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_rows,
       coalesce(bool_or(channel IS NOT NULL), false) AS has_channel
FROM t GROUP BY t.source_file, t.ingest_timestamp
"""

# DuckDB: Silver rows breaking the balance rule.
BALANCE_MISMATCH_ROWS_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN isnan(oldbalanceOrg - amount) THEN oldbalanceOrg - amount
                 ELSE greatest(coalesce(oldbalanceOrg - amount, 0.0), 0.0) END
              AS expected_new_orig,
         oldbalanceDest + amount AS expected_new_dest
  FROM ({SILVER_ROWS_SQL}) silver)
SELECT transaction_id, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest,
       newbalanceDest, expected_new_orig, expected_new_dest
FROM s
WHERE (CASE WHEN newbalanceOrig IS NULL AND expected_new_orig IS NULL THEN false
            WHEN newbalanceOrig IS NULL OR expected_new_orig IS NULL THEN true
            ELSE abs(newbalanceOrig - expected_new_orig) > 0.01 END)
   OR (CASE WHEN newbalanceDest IS NULL AND expected_new_dest IS NULL THEN false
            WHEN newbalanceDest IS NULL OR expected_new_dest IS NULL THEN true
            ELSE abs(newbalanceDest - expected_new_dest) > 0.01 END)
"""

# DuckDB: the twenty payers with the most landed rows.
ACCOUNT_SKEW_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, nameOrig) AS INTEGER) AS rank,
       nameOrig, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM txn_landed)::DOUBLE AS share
FROM txn_landed WHERE nameOrig IS NOT NULL GROUP BY nameOrig
ORDER BY row_count DESC, nameOrig LIMIT 20
"""

# DuckDB: accounts Silver names that the account table lacks.
ORPHAN_ACCOUNTS_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
n AS (SELECT 'orig' AS role, nameOrig AS account_id FROM s
      UNION ALL SELECT 'dest', nameDest FROM s)
SELECT role, account_id, count(*) AS row_count FROM n
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
GROUP BY role, account_id
"""

# DuckDB: batches a rerun with 5,000,000 rows, ratio 0.005 and batches of 500,000 must write.
UPSCALE_RESUME_PLAN_SQL = """
SELECT CAST(b AS INTEGER) AS batch_id, b * 500000 AS first_row,
       least(500000, 5000000 - b * 500000) AS row_count
FROM range(0, 10) t(b)
WHERE b NOT IN (SELECT batch_id FROM batch_log WHERE status = 'done' AND num_rows = 5000000
                AND fraud_ratio = 0.005 AND batch_size = 500000)
"""


def _fidelity_sql() -> str:
    from ledgerline.operators.refine import SEED_CAST_SCHEMA_SQL

    return f"""
WITH s AS ({SEED_CAST_SCHEMA_SQL}),
t AS (SELECT type, amount, true AS is_seed FROM s
      UNION ALL SELECT type, amount, false FROM txn_raw)
SELECT type, count(*) FILTER (WHERE is_seed) AS seed_rows,
       count(*) FILTER (WHERE NOT is_seed) AS raw_rows,
       count(*) FILTER (WHERE is_seed) / (SELECT count(*) FROM s)::DOUBLE AS seed_share,
       count(*) FILTER (WHERE NOT is_seed) / (SELECT count(*) FROM txn_raw)::DOUBLE AS raw_share,
       avg(amount) FILTER (WHERE is_seed) AS seed_mean_amount,
       avg(amount) FILTER (WHERE NOT is_seed) AS raw_mean_amount
FROM t WHERE type IS NOT NULL GROUP BY type
"""


# DuckDB: type shares and mean amounts of the typed seed against the raw output.
UPSCALE_FIDELITY_SQL = _fidelity_sql()
