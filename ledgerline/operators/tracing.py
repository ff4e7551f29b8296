"""Following stolen money: cash-outs after transfers, and the accounts that fraud links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import hot_keys, join_on_key, salted_join
from ledgerline.operators.links import components
from ledgerline.operators.refine import SILVER_ROWS_SQL
from ledgerline.session import checkpoint

# Hours after a transfer in which its receiver's cash-outs count.
CASHOUT_HOURS = 24
# The largest table of groups that is broadcast to their accounts.
MAX_BROADCAST_GROUPS = 1_000_000


def transfer_cashout_trace(silver: DataFrame, hours: int = CASHOUT_HOURS) -> DataFrame:
    """How much the receiver of each transfer cashes out within ``hours`` hours.

    The transfer's own hour is the first one. A cash-out counts for every transfer whose hours hold
    it; a transfer without receiver or step has none. Both sides are reduced to one row per account
    and hour before the window, so the busiest account has one row for each hour.
    """
    known = F.col("nameDest").isNotNull() & F.col("step").isNotNull()
    transfers = silver.where(F.col("type") == "TRANSFER").select("transaction_id", "step", "nameDest", "amount")
    asked = transfers.where(known).select("nameDest", "step", F.lit(0).alias("n"), F.lit(0.0).alias("paid"))
    paid = silver.where(F.col("type") == "CASH_OUT").select(
        F.col("nameOrig").alias("nameDest"), "step", F.lit(1).alias("n"), F.col("amount").alias("paid")
    )
    hourly = asked.unionByName(paid.where(known)).groupBy("nameDest", "step").agg(F.sum("n").alias("n"), F.sum("paid").alias("paid"))
    ahead = Window.partitionBy("nameDest").orderBy("step").rangeBetween(0, hours - 1)
    traced = hourly.select(
        "nameDest",
        "step",
        F.sum("n").over(ahead).alias("cashout_count"),
        F.sum("paid").over(ahead).alias("cashout_amount"),
        F.min(F.when(F.col("n") > 0, F.col("step"))).over(ahead).alias("first_cashout_step"),
    )
    keys = ["nameDest", "step"]
    return salted_join(transfers, traced, keys, "left", hot_keys(transfers.where(known), keys)).select(
        "transaction_id",
        "step",
        "nameDest",
        "amount",
        F.coalesce("cashout_count", F.lit(0)).cast("bigint").alias("cashout_count"),
        F.coalesce("cashout_amount", F.lit(0.0)).alias("cashout_amount"),
        "first_cashout_step",
    )


def fraud_account_groups(silver: DataFrame) -> DataFrame:
    """The accounts of fraudulent transactions, grouped by the payments that link them.

    One row per account, with its group (named by the smallest account), the group's number of
    accounts, and the number and amount of its fraudulent transactions. A payer without a known
    receiver is listed as well. Transactions are counted per payer before groups are formed.
    """
    fraud = checkpoint(silver.where(F.col("isFraud") == 1).select("nameOrig", "nameDest", "amount"))
    linked = components(fraud.where("nameDest is not null").select(F.col("nameOrig").alias("key"), F.col("nameDest").alias("other")))
    paid = fraud.groupBy(F.col("nameOrig").alias("key")).agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    received = fraud.where("nameDest is not null").select(F.col("nameDest").alias("key"), F.lit(0).alias("rows"), F.lit(0.0).alias("amount"))
    accounts = paid.unionByName(received).groupBy("key").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
    placed = checkpoint(accounts.join(linked, "key", "left").withColumn("group_id", F.coalesce("component", "key")))
    groups = placed.groupBy(F.col("group_id").alias("name")).agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("rows").alias("transaction_count"), F.sum("amount").alias("total_amount")
    )
    members = placed.select(F.col("key").alias("account_id"), "group_id")
    return join_on_key(members, groups, "group_id", "name", "inner", MAX_BROADCAST_GROUPS).select(
        "account_id", "group_id", "account_count", "transaction_count", "total_amount"
    )


# DuckDB: cash-outs of each transfer's receiver within 24 hours.
TRANSFER_CASHOUT_TRACE_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT t.transaction_id, t.step, t.nameDest, t.amount, count(c.transaction_id) AS cashout_count,
       coalesce(sum(c.amount), 0) AS cashout_amount, min(c.step) AS first_cashout_step
FROM s t LEFT JOIN s c ON c.type = 'CASH_OUT' AND c.nameOrig = t.nameDest
     AND c.step BETWEEN t.step AND t.step + 23
WHERE t.type = 'TRANSFER' GROUP BY ALL
"""

# DuckDB: accounts grouped by the fraudulent transactions that link them.
FRAUD_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE f AS (SELECT * FROM ({SILVER_ROWS_SQL}) s WHERE isFraud = 1),
e AS (SELECT nameOrig AS a, coalesce(nameDest, nameOrig) AS b FROM f
      UNION SELECT coalesce(nameDest, nameOrig), nameOrig FROM f),
r AS (SELECT a, a AS b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
m AS (SELECT a AS account_id, min(b) AS group_id FROM r GROUP BY 1),
t AS (SELECT group_id, count(*) AS transaction_count, sum(amount) AS total_amount
      FROM f JOIN m ON nameOrig = account_id GROUP BY 1)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS account_count,
       transaction_count, total_amount
FROM m JOIN t USING (group_id)
"""
