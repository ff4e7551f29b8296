"""What accounts and published figures looked like day by day, and what later loads changed about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import day_bucket
from ledgerline.operators.joins import hot_keys, salted_join
from ledgerline.operators.marts import day_type_summary
from ledgerline.operators.refine import KEYED_LANDED_SQL, SILVER_ROWS_SQL, dedup_by_key, prepare_silver_input
from ledgerline.schema import KEY_COLUMN
from ledgerline.session import broadcast_if_small, checkpoint

# What two deliveries of one transaction share when only its amount was corrected.
SAME_PAYMENT = ["step", "type", "nameOrig", "nameDest", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def account_statement(silver: DataFrame) -> DataFrame:
    """What each account paid and received per day, and up to the end of that day.

    A payment to itself counts once but is both paid and received. Transactions without a step form
    a row of their own, whose totals to date are NULL. Rows are summed per account and day first, so
    the busiest account has one row for each day in the window.
    """
    zero = F.lit(0.0)
    received = F.when(F.col("nameDest") == F.col("nameOrig"), F.col("amount")).otherwise(zero)
    payer = F.struct(F.col("nameOrig").alias("account_id"), F.col("amount").alias("paid"), received.alias("received"))
    payee = F.struct(F.col("nameDest").alias("account_id"), zero.alias("paid"), F.col("amount").alias("received"))
    sides = F.when(F.col("nameDest") != F.col("nameOrig"), F.array(payer, payee)).otherwise(F.array(payer))
    daily = silver.select(day_bucket("step").alias("day_bucket"), F.explode(sides).alias("side")).groupBy("side.account_id", "day_bucket").agg(
        F.sum("side.paid").alias("paid"), F.sum("side.received").alias("received"), F.count(F.lit(1)).alias("transaction_count")
    )
    so_far = Window.partitionBy("account_id").orderBy("day_bucket")
    to_date = {f"{c}_to_date": F.sum(F.when(F.col("day_bucket").isNotNull(), F.col(c))).over(so_far) for c in ("paid", "received")}
    return daily.withColumns(to_date)


def amount_corrections(silver: DataFrame) -> DataFrame:
    """Silver rows that a later load delivered again with another amount, and the latest such amount.

    The amount is part of the key, so both rows stay in Silver and both amounts are counted. The rows
    agree in all of ``SAME_PAYMENT``, NULL equal to NULL. Each payment is first reduced to its latest
    row, so that no two rows of a payment are paired.
    """
    rows = silver.select(KEY_COLUMN, "amount", "ingest_timestamp", F.struct(*SAME_PAYMENT).alias("payment"))
    latest = F.min_by(F.struct(F.col(KEY_COLUMN).alias("id"), "amount"), F.struct(-F.unix_micros("ingest_timestamp"), KEY_COLUMN))
    again = rows.groupBy("payment").agg(
        latest.alias("last"), F.max("ingest_timestamp").alias("last_time"), F.min("ingest_timestamp").alias("first_time")
    ).where("first_time < last_time").drop("first_time")
    met = salted_join(rows, again, ["payment"], "inner", hot_keys(rows.select("payment"), ["payment"]))
    return met.where("ingest_timestamp < last_time and amount <> last.amount").select(
        KEY_COLUMN, "amount", F.col("last.id").alias("corrected_id"), F.col("last.amount").alias("corrected_amount")
    )


def gold_restatements(landed: DataFrame) -> DataFrame:
    """Each day's figures per type when they were first published, and as they are now.

    A day is published by the first load that holds a later one; the last day and rows without a day
    by the newest load. Rows that landed after that, and corrected labels, make up the difference.
    Where one side lacks a type, its figures are NULL.
    """
    rows = checkpoint(prepare_silver_input(landed).select(KEY_COLUMN, *[c for c in landed.columns]))
    dated = rows.withColumn("day_bucket", day_bucket("step"))
    # One row per day, so one task orders them.
    days = dated.groupBy("day_bucket").agg(F.min("ingest_timestamp").alias("begun"))
    later = Window.orderBy(F.col("day_bucket").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.agg(F.max("ingest_timestamp")).scalar()
    over = F.when(F.col("day_bucket").isNotNull(), F.min("begun").over(later))
    published = checkpoint(days.select(F.col("day_bucket").alias("day"), F.coalesce(over, newest).alias("published_at")))
    known = broadcast_if_small(published)
    early = dated.join(known, F.col("day_bucket").eqNullSafe(F.col("day"))).where("ingest_timestamp <= published_at")
    sides = []
    for side, part in (("first", early.select(rows.columns)), ("final", rows)):
        figures = F.struct(F.col("transaction_count").alias("count"), F.col("total_amount").alias("amount"), F.col("fraud_count"))
        sides.append(day_type_summary(dedup_by_key(part)).select("day_bucket", "type", figures.alias(side)))
    # Grouping both sides matches NULL days and types with each other.
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("day_bucket", "type").agg(F.max("first").alias("first"), F.max("final").alias("final"))
    figures = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("count", "amount", "fraud_count") for side in ("first", "final")]
    return both.join(known, F.col("day_bucket").eqNullSafe(F.col("day"))).select("day_bucket", "type", "published_at", *figures)


# DuckDB: daily statements of all accounts.
ACCOUNT_STATEMENT_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
sides AS (
  SELECT nameOrig AS account_id, step, amount AS paid, CASE WHEN nameDest = nameOrig THEN amount ELSE 0 END AS received FROM s
  UNION ALL SELECT nameDest, step, 0, amount FROM s WHERE nameDest <> nameOrig),
days AS (SELECT account_id, CAST(trunc(step / 24) AS INT) AS day_bucket, sum(paid) AS paid, sum(received) AS received, count(*) AS transaction_count
         FROM sides GROUP BY ALL)
SELECT d.*, t.paid_to_date, t.received_to_date FROM days d LEFT JOIN (
  SELECT a.account_id, a.day_bucket, sum(b.paid) AS paid_to_date, sum(b.received) AS received_to_date
  FROM days a JOIN days b ON a.account_id = b.account_id AND b.day_bucket <= a.day_bucket GROUP BY ALL) t
ON d.account_id = t.account_id AND d.day_bucket = t.day_bucket
"""

_SAME = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in SAME_PAYMENT)

# DuckDB: rows whose amount a later load corrected.
AMOUNT_CORRECTIONS_SQL = f"""
WITH s AS MATERIALIZED ({SILVER_ROWS_SQL})
SELECT o.transaction_id, o.amount, n.transaction_id AS corrected_id, n.amount AS corrected_amount
FROM s o JOIN s n ON {_SAME} AND n.amount <> o.amount AND n.ingest_timestamp > o.ingest_timestamp
QUALIFY row_number() OVER (PARTITION BY o.transaction_id ORDER BY n.ingest_timestamp DESC, n.transaction_id) = 1
"""

_KEPT_FIRST = "row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp DESC, {}) = 1".format(
    ", ".join(f"{c} NULLS FIRST" for c in [
        "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest",
        "newbalanceDest", "isFraud", "isFlaggedFraud", "source_file", "channel",
    ])
)
_FIGURES = "count(*) AS n, sum(amount) AS amount, sum(isFraud) AS fraud"

# DuckDB: day and type figures at first publication and now.
GOLD_RESTATEMENTS_SQL = f"""
WITH k AS MATERIALIZED (SELECT *, CAST(trunc(step / 24) AS INT) AS day FROM ({KEYED_LANDED_SQL}) l),
p AS (SELECT d.day, coalesce((SELECT min(k.ingest_timestamp) FROM k WHERE k.day > d.day), (SELECT max(ingest_timestamp) FROM k)) AS published_at
      FROM (SELECT DISTINCT day FROM k) d),
early AS (SELECT k.* FROM k JOIN p ON k.day IS NOT DISTINCT FROM p.day WHERE k.ingest_timestamp <= p.published_at QUALIFY {_KEPT_FIRST}),
now AS (SELECT * FROM k QUALIFY {_KEPT_FIRST}),
a AS (SELECT day, type, {_FIGURES} FROM early GROUP BY ALL),
b AS (SELECT day, type, {_FIGURES} FROM now GROUP BY ALL)
SELECT p.day AS day_bucket, coalesce(a.type, b.type) AS type, p.published_at, a.n AS first_count, b.n AS final_count,
       a.amount AS first_amount, b.amount AS final_amount, a.fraud AS first_fraud_count, b.fraud AS final_fraud_count
FROM a FULL JOIN b ON a.day IS NOT DISTINCT FROM b.day AND a.type = b.type
JOIN p ON p.day IS NOT DISTINCT FROM CASE WHEN b.n IS NULL THEN a.day ELSE b.day END
"""
