"""Gold marts and reports over Silver rows: day-and-type summaries, account volumes,
top-k lists, label and type distributions, and the top-account join.

Aggregations group on low-cardinality or account keys and rely on Spark's partial
(map-side) aggregation, so a payer holding a large share of rows costs one row per map task
in the shuffle. Top-k lists use ``TakeOrderedAndProject`` or a window group limit, which
keep only k rows per task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import day_bucket, hour_of_day
from ledgerline.operators.refine import SILVER_ROWS_SQL
from ledgerline.schema import ACCEPTED_TYPES, DEFAULT_TOP_N
from ledgerline.session import broadcast_if_small

# Largest top list the broadcast join ships to every task.
MAX_BROADCAST_TOP = 1_000_000


def with_day_bucket(df: DataFrame, step: str = "step") -> DataFrame:
    """Add ``day_bucket`` = step / 24 truncated toward zero; a NULL step gives NULL."""
    return df.withColumn("day_bucket", day_bucket(step))


def fraud_count() -> Column:
    """Sum of the 0/1 label; NULL when every label of the group is NULL."""
    return F.sum("isFraud").cast("bigint")


def fraud_rate(count_col: str = "fraud_count", rows_col: str = "transaction_count") -> Column:
    """Fraud count over all rows of the group, NULL labels staying in the denominator."""
    return (F.col(count_col) / F.col(rows_col)).cast("double")


def day_type_summary(silver: DataFrame) -> DataFrame:
    """One aggregate per (day_bucket, type) feeding both day-level marts.

    transaction_count counts every row; sum and mean skip NULL amounts; nothing is rounded.
    """
    return (
        with_day_bucket(silver)
        .groupBy("day_bucket", "type")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            fraud_count().alias("fraud_count"),
        )
        .withColumn("fraud_rate", fraud_rate())
    )


def payer_day_volume(silver: DataFrame) -> DataFrame:
    """Transaction count and total amount per payer and day; a NULL day is a day of its own."""
    return with_day_bucket(silver).groupBy("nameOrig", "day_bucket").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount")
    )


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Transaction count, total and mean amount per day and type."""
    return day_type_summary(silver).select(
        "day_bucket", "type", "transaction_count", "total_amount", "avg_amount"
    )


def fraud_summary(silver: DataFrame) -> DataFrame:
    """Transaction count, fraud count and fraud rate per day and type."""
    return day_type_summary(silver).select(
        "day_bucket", "type", "transaction_count", "fraud_count", "fraud_rate"
    )


def sort_by_day_and_type(mart: DataFrame) -> DataFrame:
    """A day-and-type mart ordered by day, then type, for display or a sorted export."""
    return mart.orderBy(F.col("day_bucket").asc_nulls_first(), F.col("type").asc_nulls_first())


def account_volume(silver: DataFrame, account_col: str = "nameOrig") -> DataFrame:
    """Total amount and row count per account, compared as exact strings."""
    return silver.groupBy(account_col).agg(
        F.sum("amount").alias("total_volume"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def rank_top(volumes: DataFrame, account_col: str, n: int, value_col: str = "total_volume") -> DataFrame:
    """The ``n`` rows with the largest value, ties to the smaller account in byte order,
    numbered from 1.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task keeps its own
    top ``n`` and one task merges them, so the numbering window runs over ``n`` rows only.
    """
    order = [F.col(value_col).desc_nulls_last(), F.col(account_col).asc_nulls_first()]
    top = volumes.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_accounts(silver: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` paying accounts with the largest total amount."""
    ranked = rank_top(account_volume(silver, "nameOrig"), "nameOrig", n)
    return ranked.select("rank", "nameOrig", "total_volume", "transaction_count")


def top_destination_accounts(silver: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` receiving accounts with the largest total amount received."""
    received = account_volume(silver.where(F.col("nameDest").isNotNull()), "nameDest")
    ranked = rank_top(received, "nameDest", n)
    return ranked.select("rank", "nameDest", "total_volume", "transaction_count")


def top_accounts_per_group(
    silver: DataFrame, group_col: str, n: int = 10, account_col: str = "nameOrig"
) -> DataFrame:
    """For each value of ``group_col``, the ``n`` accounts with the largest total amount.

    The per-(group, account) aggregate is combined map-side; ``row_number() <= n`` over the
    group lets Spark insert a partial window group limit, so at most ``n`` rows per group and
    task cross the second shuffle even when a group holds most accounts.
    """
    volumes = silver.groupBy(group_col, account_col).agg(
        F.sum("amount").alias("total_volume"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    w = Window.partitionBy(group_col).orderBy(
        F.col("total_volume").desc_nulls_last(), F.col(account_col).asc_nulls_first()
    )
    return (
        volumes.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(group_col, "rank", account_col, "total_volume", "transaction_count")
    )


def top_accounts_per_day(silver: DataFrame, n: int = 10) -> DataFrame:
    """For each day, the ``n`` payers with the largest total amount that day."""
    dated = with_day_bucket(silver.where(F.col("step").isNotNull()))
    return top_accounts_per_group(dated, "day_bucket", n)


def top_accounts_by_type(silver: DataFrame, n: int = 10) -> DataFrame:
    """For each transaction type, the ``n`` payers with the largest total amount of it."""
    return top_accounts_per_group(silver, "type", n)


def label_distribution(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """Row count per label value, NULL included as one value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))


def distinct_types(df: DataFrame, accepted: list[str] | None = None) -> DataFrame:
    """Distinct ``type`` values with their row counts and whether each is accepted."""
    accepted = accepted or ACCEPTED_TYPES
    return (
        df.groupBy("type")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("accepted", F.coalesce(F.col("type").isin(accepted), F.lit(False)))
    )


def account_risk_profile(silver: DataFrame) -> DataFrame:
    """Per payer: volume, fraud count and rate, active step range and distinct receivers."""
    return (
        silver.groupBy("nameOrig")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_volume"),
            fraud_count().alias("fraud_count"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            F.count_distinct("nameDest").alias("distinct_destinations"),
        )
        .withColumn("fraud_rate", fraud_rate())
        .select(
            "nameOrig",
            "transaction_count",
            "total_volume",
            "fraud_count",
            "fraud_rate",
            "first_step",
            "last_step",
            "distinct_destinations",
        )
    )


def hourly_fraud_profile(silver: DataFrame) -> DataFrame:
    """Transaction count and fraud rate per hour of day and type."""
    return (
        silver.where(F.col("step").isNotNull())
        .withColumn("hour_of_day", hour_of_day("step"))
        .groupBy("hour_of_day", "type")
        .agg(F.count(F.lit(1)).alias("transaction_count"), fraud_count().alias("fraud_count"))
        .withColumn("fraud_rate", fraud_rate())
    )


def flag_vs_label(silver: DataFrame) -> DataFrame:
    """Cross-count of the rule flag against the fraud label, NULL a value on either side."""
    return silver.groupBy("isFlaggedFraud", "isFraud").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def flag_large_transfers(silver: DataFrame, threshold: float = 200_000.0) -> DataFrame:
    """Flag transfers above ``threshold``: type exactly TRANSFER and amount greater than it."""
    flagged = (F.col("type") == F.lit("TRANSFER")) & (F.col("amount") > F.lit(float(threshold)))
    flagged = flagged & ~F.isnan(F.col("amount"))
    return silver.select(
        "transaction_id",
        "type",
        "amount",
        "isFlaggedFraud",
        F.coalesce(flagged, F.lit(False)).cast("int").alias("flagged"),
    )


def top_account_join(silver: DataFrame, top: DataFrame, method: str = "broadcast") -> DataFrame:
    """Silver rows of the listed top accounts, with ``top_nameOrig`` beside them.

    ``method`` picks the physical join: ``broadcast`` ships the top list to every task and
    reads Silver without a shuffle (after checking the list has at most
    ``MAX_BROADCAST_TOP`` rows); ``merge`` forces a sort-merge join, shuffling both sides on
    the account. The rows are the same either way.
    """
    listed = top.select(F.col("nameOrig").alias("top_nameOrig"))
    if method == "broadcast":
        listed = broadcast_if_small(listed, MAX_BROADCAST_TOP)
    elif method == "merge":
        listed = listed.hint("merge")
    else:
        raise ValueError(f"unknown join method {method!r}")
    return silver.join(listed, silver["nameOrig"] == listed["top_nameOrig"], "inner")


# DuckDB: the day-and-type Gold summary over Silver's rows.
GOLD_SUMMARY_SQL = f"""
SELECT CAST(step // 24 AS INTEGER) AS day_bucket, type,
       count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       CAST(sum(isFraud) AS BIGINT) AS fraud_count,
       CAST(sum(isFraud) AS DOUBLE) / count(*) AS fraud_rate
FROM ({SILVER_ROWS_SQL}) silver
GROUP BY 1, 2
"""

# DuckDB: count, total and mean amount per day and type.
DAILY_METRICS_SQL = f"""
SELECT day_bucket, type, transaction_count, total_amount, avg_amount
FROM ({GOLD_SUMMARY_SQL}) g
"""

# DuckDB: count, fraud count and fraud rate per day and type.
FRAUD_SUMMARY_SQL = f"""
SELECT day_bucket, type, transaction_count, fraud_count, fraud_rate
FROM ({GOLD_SUMMARY_SQL}) g
"""

# DuckDB: total amount and rows per payer.
ACCOUNT_VOLUME_SQL = f"""
SELECT nameOrig, sum(amount) AS total_volume, count(*) AS transaction_count
FROM ({SILVER_ROWS_SQL}) silver GROUP BY nameOrig
"""

# DuckDB: the 100 largest payers, ties to the smaller id.
TOP_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, nameOrig) AS INTEGER) AS rank,
       nameOrig, total_volume, transaction_count
FROM ({ACCOUNT_VOLUME_SQL}) v
ORDER BY total_volume DESC, nameOrig LIMIT 100
"""

# DuckDB: the 100 largest receivers, ties to the smaller id.
TOP_DESTINATION_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, nameDest) AS INTEGER) AS rank,
       nameDest, total_volume, transaction_count
FROM (SELECT nameDest, sum(amount) AS total_volume, count(*) AS transaction_count
      FROM ({SILVER_ROWS_SQL}) silver WHERE nameDest IS NOT NULL GROUP BY nameDest) v
ORDER BY total_volume DESC, nameDest LIMIT 100
"""

# DuckDB: rows per fraud-label value of the raw output.
LABEL_DISTRIBUTION_SQL = """
SELECT isFraud, count(*) AS row_count FROM txn_raw GROUP BY isFraud
"""

# DuckDB: distinct raw type values with counts and acceptance.
DISTINCT_TYPES_SQL = """
SELECT type, count(*) AS row_count,
       coalesce(type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'), false)
         AS accepted
FROM txn_raw GROUP BY type
"""

# DuckDB: the ten largest payers of each day.
TOP_ACCOUNTS_PER_DAY_SQL = f"""
SELECT day_bucket, rank, nameOrig, total_volume, transaction_count FROM (
  SELECT day_bucket, nameOrig, total_volume, transaction_count,
         CAST(row_number() OVER (PARTITION BY day_bucket
                                 ORDER BY total_volume DESC, nameOrig) AS INTEGER) AS rank
  FROM (SELECT CAST(step // 24 AS INTEGER) AS day_bucket, nameOrig,
               sum(amount) AS total_volume, count(*) AS transaction_count
        FROM ({SILVER_ROWS_SQL}) silver WHERE step IS NOT NULL GROUP BY 1, 2) v) r
WHERE rank <= 10
"""

# DuckDB: the ten largest payers of each type.
TOP_ACCOUNTS_BY_TYPE_SQL = f"""
SELECT type, rank, nameOrig, total_volume, transaction_count FROM (
  SELECT type, nameOrig, total_volume, transaction_count,
         CAST(row_number() OVER (PARTITION BY type
                                 ORDER BY total_volume DESC, nameOrig) AS INTEGER) AS rank
  FROM (SELECT type, nameOrig, sum(amount) AS total_volume, count(*) AS transaction_count
        FROM ({SILVER_ROWS_SQL}) silver GROUP BY 1, 2) v) r
WHERE rank <= 10
"""

# DuckDB: per-payer risk profile.
ACCOUNT_RISK_PROFILE_SQL = f"""
SELECT nameOrig, count(*) AS transaction_count, sum(amount) AS total_volume,
       CAST(sum(isFraud) AS BIGINT) AS fraud_count,
       CAST(sum(isFraud) AS DOUBLE) / count(*) AS fraud_rate,
       min(step) AS first_step, max(step) AS last_step,
       count(DISTINCT nameDest) AS distinct_destinations
FROM ({SILVER_ROWS_SQL}) silver GROUP BY nameOrig
"""

# DuckDB: count and fraud rate per hour of day and type.
HOURLY_FRAUD_PROFILE_SQL = f"""
SELECT CAST(((step % 24) + 24) % 24 AS INTEGER) AS hour_of_day, type,
       count(*) AS transaction_count, CAST(sum(isFraud) AS BIGINT) AS fraud_count,
       CAST(sum(isFraud) AS DOUBLE) / count(*) AS fraud_rate
FROM ({SILVER_ROWS_SQL}) silver WHERE step IS NOT NULL GROUP BY 1, 2
"""

# DuckDB: flag against label.
FLAG_VS_LABEL_SQL = f"""
SELECT isFlaggedFraud, isFraud, count(*) AS row_count
FROM ({SILVER_ROWS_SQL}) silver GROUP BY 1, 2
"""

# DuckDB: large-transfer rule over Silver with a threshold of 200,000.
FLAG_LARGE_TRANSFERS_SQL = f"""
SELECT transaction_id, type, amount, isFlaggedFraud,
       CASE WHEN type = 'TRANSFER' AND amount > 200000 AND NOT isnan(amount) THEN 1 ELSE 0 END
         AS flagged
FROM ({SILVER_ROWS_SQL}) silver
"""

# DuckDB: Silver rows of the 100 largest payers.
TOP_ACCOUNT_JOIN_SQL = f"""
SELECT silver.*, t.nameOrig AS top_nameOrig
FROM ({SILVER_ROWS_SQL}) silver JOIN ({TOP_ACCOUNTS_SQL}) t ON silver.nameOrig = t.nameOrig
"""
