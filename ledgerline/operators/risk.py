"""Account-risk reports: fraud by account status and KYC tier, activity dated before an
account was opened, and the daily channel mix.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_on_key
from ledgerline.operators.marts import fraud_count, fraud_rate, with_day_bucket
from ledgerline.operators.refine import SILVER_ROWS_SQL
from ledgerline.schema import STEP_ORIGIN

# Largest account table broadcast to transaction rows.
MAX_BROADCAST_ACCOUNTS = 2_000_000


def hour_end(step: str = "step", origin: datetime = STEP_ORIGIN) -> Column:
    """End of a step's hour: step 1 is the first hour after ``origin``, so it ends at
    ``origin`` plus ``step`` hours."""
    return F.timestamp_seconds(F.lit(int(origin.timestamp())) + F.col(step).cast("bigint") * 3600)


def fraud_rate_by_account_status(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transaction count, fraud count and rate per payer account status and KYC tier.

    Payers unknown to the account table form the group with NULL status and tier. Rows are
    reduced to one per payer before the join.
    """
    per_payer = silver.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("isFraud").alias("_fraud")
    )
    located = join_on_key(
        per_payer, accounts.select("account_id", "status", "kyc_tier"), "nameOrig",
        "account_id", "left", MAX_BROADCAST_ACCOUNTS,
    )
    return (
        located.groupBy("status", "kyc_tier")
        .agg(
            F.sum("_rows").alias("transaction_count"),
            F.sum("_fraud").cast("bigint").alias("fraud_count"),
        )
        .withColumn("fraud_rate", fraud_rate())
    )


def activity_before_opening(
    silver: DataFrame, accounts: DataFrame, origin: datetime = STEP_ORIGIN
) -> DataFrame:
    """Silver rows whose payer or receiver account was opened only after the transaction's
    hour had ended: one row per (transaction_id, role)."""
    named = silver.where(F.col("step").isNotNull()).select(
        "transaction_id",
        "step",
        "amount",
        "isFraud",
        hour_end("step", origin).alias("hour_end"),
        F.explode(
            F.array(
                F.struct(F.lit("orig").alias("role"), F.col("nameOrig").alias("account_id")),
                F.struct(F.lit("dest").alias("role"), F.col("nameDest").alias("account_id")),
            )
        ).alias("r"),
    ).select("transaction_id", "step", "amount", "isFraud", "hour_end", "r.role", F.col("r.account_id").alias("account"))
    opened = accounts.select("account_id", "opened_at")
    joined = join_on_key(named, opened, "account", "account_id", "inner", MAX_BROADCAST_ACCOUNTS)
    return joined.where(F.col("opened_at") >= F.col("hour_end")).select(
        "transaction_id",
        "role",
        F.col("account").alias("account_id"),
        "step",
        "hour_end",
        "opened_at",
        "amount",
        "isFraud",
    )


def channel_daily_mix(silver: DataFrame) -> DataFrame:
    """Per day and channel (NULL channel its own group): rows, total amount, fraud count
    and fraud rate."""
    return (
        with_day_bucket(silver)
        .groupBy("day_bucket", "channel")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            fraud_count().alias("fraud_count"),
        )
        .withColumn("fraud_rate", fraud_rate())
    )


# DuckDB: fraud rate per payer account status and KYC tier.
FRAUD_RATE_BY_ACCOUNT_STATUS_SQL = f"""
SELECT a.status, a.kyc_tier, count(*) AS transaction_count,
       CAST(sum(s.isFraud) AS BIGINT) AS fraud_count,
       CAST(sum(s.isFraud) AS DOUBLE) / count(*) AS fraud_rate
FROM ({SILVER_ROWS_SQL}) s LEFT JOIN accounts a ON s.nameOrig = a.account_id
GROUP BY 1, 2
"""

# DuckDB: transactions dated before their payer's or receiver's account was opened.
ACTIVITY_BEFORE_OPENING_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_ROWS_SQL}) x WHERE step IS NOT NULL),
n AS (SELECT transaction_id, step, amount, isFraud,
             to_timestamp({int(STEP_ORIGIN.timestamp())} + CAST(step AS BIGINT) * 3600) AS hour_end,
             'orig' AS role, nameOrig AS account FROM s
      UNION ALL
      SELECT transaction_id, step, amount, isFraud,
             to_timestamp({int(STEP_ORIGIN.timestamp())} + CAST(step AS BIGINT) * 3600),
             'dest', nameDest FROM s)
SELECT n.transaction_id, n.role, n.account AS account_id, n.step, n.hour_end, a.opened_at,
       n.amount, n.isFraud
FROM n JOIN accounts a ON n.account = a.account_id
WHERE a.opened_at >= n.hour_end
"""

# DuckDB: daily channel mix.
CHANNEL_DAILY_MIX_SQL = f"""
SELECT CAST(step // 24 AS INTEGER) AS day_bucket, channel, count(*) AS transaction_count,
       sum(amount) AS total_amount, CAST(sum(isFraud) AS BIGINT) AS fraud_count,
       CAST(sum(isFraud) AS DOUBLE) / count(*) AS fraud_rate
FROM ({SILVER_ROWS_SQL}) s GROUP BY 1, 2
"""
