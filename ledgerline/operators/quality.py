"""Data-quality checks as DataFrames of ``(check, observed, passed)`` rows.

All row-level rules over one table share a single aggregation; values from other tables
enter as scalar subqueries, so every check stays a distributed Spark job and a failing
check is a row to act on, not an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import ACCEPTED_TYPES, DEFAULT_FRAUD_RATIO, LOAD_COLUMNS, TXN_COLUMNS


def _report(base: DataFrame, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """One row per check, from a one-row ``base`` holding every observed value."""
    rows = [
        F.struct(
            F.lit(name).alias("check"),
            observed.cast("double").alias("observed"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )
        for name, observed, passed in checks
    ]
    return base.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def _missing_columns(df: DataFrame, required: list[str]) -> int:
    present = set(df.columns)
    return sum(1 for c in required if c not in present)


def _null_count(df: DataFrame, c: str) -> Column:
    return F.count_if(F.col(c).isNull()) if c in df.columns else F.lit(None)


def _count_where(df: DataFrame, column: str, condition: Column) -> Column:
    """Rows that meet a condition on ``column``; NULL where the table lacks it."""
    return F.count_if(condition) if column in df.columns else F.lit(None).cast("bigint")


def broken_rules(accepted: list[str] | None = None) -> Column:
    """The names of the row rules of ``raw_quality_checks`` that a row breaks, in ascending order.

    A NaN amount counts as missing, and a missing type isn't an accepted one either.
    """
    broken = {
        "accepted_types": F.col("type").isNull() | ~F.col("type").isin(accepted or ACCEPTED_TYPES),
        "amount_non_negative": F.col("amount") < 0,
        "not_null_amount": F.col("amount").isNull() | F.isnan("amount"),
        "not_null_nameDest": F.col("nameDest").isNull(),
        "not_null_nameOrig": F.col("nameOrig").isNull(),
        "not_null_type": F.col("type").isNull(),
    }
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))


def raw_quality_checks(
    raw: DataFrame,
    target_ratio: float = DEFAULT_FRAUD_RATIO,
    tolerance: float = 0.002,
    accepted: list[str] | None = None,
) -> DataFrame:
    """Checks on the raw output: rows present, layout columns, filled keys, non-negative
    amounts, fraud share within ``tolerance`` of ``target_ratio``, accepted types."""
    accepted = accepted or ACCEPTED_TYPES
    stats = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[_null_count(raw, c).alias(f"null_{c}") for c in ["nameOrig", "nameDest", "amount", "type"]],
        _count_where(raw, "amount", F.col("amount") < 0).alias("negative"),
        _count_where(raw, "isFraud", F.col("isFraud") == 1).alias("fraud"),
        _count_where(
            raw, "type", F.col("type").isNull() | ~F.col("type").isin(accepted)
        ).alias("bad_types"),
    )
    ratio = F.try_divide(F.col("fraud"), F.col("rows"))
    missing = _missing_columns(raw, TXN_COLUMNS)
    checks = [
        ("non_empty", F.col("rows"), F.col("rows") > 0),
        ("columns_present", F.lit(missing), F.lit(missing == 0)),
    ]
    for c in ["nameOrig", "nameDest", "amount", "type"]:
        checks.append((f"not_null_{c}", F.col(f"null_{c}"), F.col(f"null_{c}") == 0))
    checks += [
        ("amount_non_negative", F.col("negative"), F.col("negative") == 0),
        ("fraud_ratio", ratio, F.abs(ratio - F.lit(target_ratio)) <= F.lit(tolerance + 1e-12)),
        ("accepted_types", F.col("bad_types"), F.col("bad_types") == 0),
    ]
    return _report(stats, checks)


def bronze_quality_checks(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Checks on Bronze: rows present, lineage columns present and filled, key columns
    filled, and at least as many rows as the raw output."""
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    stats = landed.agg(
        F.count(F.lit(1)).alias("rows"),
        _null_count(landed, "ingest_timestamp").alias("null_ingest_timestamp"),
        *[_null_count(landed, c).alias(f"null_{c}") for c in ["nameOrig", "nameDest", "amount", "type"]],
    ).withColumn("coverage", F.col("rows") - raw_rows)
    missing = _missing_columns(landed, TXN_COLUMNS + LOAD_COLUMNS)
    checks = [
        ("non_empty", F.col("rows"), F.col("rows") > 0),
        ("columns_present", F.lit(missing), F.lit(missing == 0)),
        (
            "not_null_ingest_timestamp",
            F.col("null_ingest_timestamp"),
            F.col("null_ingest_timestamp") == 0,
        ),
    ]
    for c in ["nameOrig", "nameDest", "amount", "type"]:
        checks.append((f"not_null_{c}", F.col(f"null_{c}"), F.col(f"null_{c}") == 0))
    checks.append(("row_coverage", F.col("coverage"), F.col("coverage") >= 0))
    return _report(stats, checks)


def gold_quality_checks(
    summary: DataFrame,
    top: DataFrame,
    silver: DataFrame,
    top_n: int = 100,
    tolerance: float = 0.01,
) -> DataFrame:
    """Checks the Gold marts against Silver: non-empty marts, counts and fraud totals that
    reconcile, valid ranges, means consistent with totals, and a complete top-N.

    ``summary`` holds the day-and-type rows of both marts (count, total, mean, fraud count
    and rate); ``top`` the top-account list.
    """
    spark = summary.sparkSession
    s = summary.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("transaction_count").alias("count_sum"),
        F.coalesce(F.sum("fraud_count"), F.lit(0)).alias("fraud_sum"),
        F.count_if(F.col("total_amount") < 0).alias("negative_totals"),
        F.count_if(
            F.abs(F.col("avg_amount") - F.try_divide(F.col("total_amount"), F.col("transaction_count")))
            > F.lit(tolerance)
        ).alias("inconsistent"),
        F.count_if((F.col("fraud_rate") < 0) | (F.col("fraud_rate") > 1)).alias("bad_rates"),
    )
    silver_stats = silver.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("isFraud"), F.lit(0)).alias("fraud")
    )
    t = top.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("total_volume").alias("floor"),
        F.count_if(F.col("total_volume") < 0).alias("negative"),
    )
    volumes = silver.groupBy("nameOrig").agg(F.sum("amount").alias("total_volume"))
    outside = volumes.join(top.select("nameOrig"), "nameOrig", "left_anti")
    beaten = outside.where(
        F.col("total_volume") > t.select("floor").scalar()
    ).agg(F.count(F.lit(1))).scalar()

    summary_rows = s.select("rows").scalar()
    reconcile = s.select("count_sum").scalar() - silver_stats.select("rows").scalar()
    fraud_diff = s.select("fraud_sum").scalar() - silver_stats.select("fraud").scalar()
    top_rows = t.select("rows").scalar()
    checks = [
        ("daily_non_empty", summary_rows, summary_rows > 0),
        ("fraud_non_empty", summary_rows, summary_rows > 0),
        ("counts_reconcile", reconcile, reconcile == 0),
        ("fraud_reconcile", fraud_diff, fraud_diff == 0),
        ("total_amount_non_negative", s.select("negative_totals").scalar(), s.select("negative_totals").scalar() == 0),
        ("avg_consistent", s.select("inconsistent").scalar(), s.select("inconsistent").scalar() == 0),
        ("fraud_rate_in_range", s.select("bad_rates").scalar(), s.select("bad_rates").scalar() == 0),
        ("top_n_size", top_rows, top_rows <= F.lit(top_n)),
        ("top_n_complete", beaten, beaten == 0),
        ("top_volume_non_negative", t.select("negative").scalar(), t.select("negative").scalar() == 0),
    ]
    return _report(spark.range(1), checks)


def _duck_checks(rows: list[tuple[str, str, str]], source: str) -> str:
    parts = [
        f"SELECT '{name}' AS check, CAST({obs} AS DOUBLE) AS observed, "
        f"coalesce({passed}, false) AS passed FROM {source}"
        for name, obs, passed in rows
    ]
    return "\nUNION ALL\n".join(parts)


# DuckDB: raw-output checks.
RAW_QUALITY_CHECKS_SQL = "WITH s AS (SELECT count(*) AS n, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in ["nameOrig", "nameDest", "amount", "type"]
) + """, count(*) FILTER (WHERE amount < 0) AS neg,
  count(*) FILTER (WHERE isFraud = 1) AS fraud,
  count(*) FILTER (WHERE type IS NULL OR type NOT IN
    ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')) AS bad
  FROM txn_raw)
""" + _duck_checks(
    [
        ("non_empty", "n", "n > 0"),
        ("columns_present", "0", "true"),
        ("not_null_nameOrig", "null_nameOrig", "null_nameOrig = 0"),
        ("not_null_nameDest", "null_nameDest", "null_nameDest = 0"),
        ("not_null_amount", "null_amount", "null_amount = 0"),
        ("not_null_type", "null_type", "null_type = 0"),
        ("amount_non_negative", "neg", "neg = 0"),
        ("fraud_ratio", "fraud / n", "abs(fraud / n - 0.005) <= 0.002 + 1e-12"),
        ("accepted_types", "bad", "bad = 0"),
    ],
    "s",
)

# DuckDB: Bronze checks.
BRONZE_QUALITY_CHECKS_SQL = "WITH s AS (SELECT count(*) AS n, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}"
    for c in ["ingest_timestamp", "nameOrig", "nameDest", "amount", "type"]
) + ", count(*) - (SELECT count(*) FROM txn_raw) AS cov FROM txn_landed)\n" + _duck_checks(
    [
        ("non_empty", "n", "n > 0"),
        ("columns_present", "0", "true"),
        ("not_null_ingest_timestamp", "null_ingest_timestamp", "null_ingest_timestamp = 0"),
        ("not_null_nameOrig", "null_nameOrig", "null_nameOrig = 0"),
        ("not_null_nameDest", "null_nameDest", "null_nameDest = 0"),
        ("not_null_amount", "null_amount", "null_amount = 0"),
        ("not_null_type", "null_type", "null_type = 0"),
        ("row_coverage", "cov", "cov >= 0"),
    ],
    "s",
)


def _gold_checks_sql() -> str:
    from ledgerline.operators.marts import ACCOUNT_VOLUME_SQL, GOLD_SUMMARY_SQL, TOP_ACCOUNTS_SQL
    from ledgerline.operators.refine import SILVER_ROWS_SQL

    return f"""
WITH g AS ({GOLD_SUMMARY_SQL}), s AS ({SILVER_ROWS_SQL}), t AS ({TOP_ACCOUNTS_SQL}),
v AS ({ACCOUNT_VOLUME_SQL}),
x AS (SELECT
  (SELECT count(*) FROM g) AS rows,
  (SELECT sum(transaction_count) FROM g) - (SELECT count(*) FROM s) AS reconcile,
  (SELECT coalesce(sum(fraud_count), 0) FROM g) - (SELECT coalesce(sum(isFraud), 0) FROM s)
    AS fraud_diff,
  (SELECT count(*) FROM g WHERE total_amount < 0) AS neg,
  (SELECT count(*) FROM g WHERE abs(avg_amount - total_amount / transaction_count) > 0.01)
    AS inconsistent,
  (SELECT count(*) FROM g WHERE fraud_rate < 0 OR fraud_rate > 1) AS bad_rates,
  (SELECT count(*) FROM t) AS top_rows,
  (SELECT count(*) FROM v WHERE nameOrig NOT IN (SELECT nameOrig FROM t)
     AND total_volume > (SELECT min(total_volume) FROM t)) AS beaten,
  (SELECT count(*) FROM t WHERE total_volume < 0) AS top_neg)
""" + _duck_checks(
        [
            ("daily_non_empty", "rows", "rows > 0"),
            ("fraud_non_empty", "rows", "rows > 0"),
            ("counts_reconcile", "reconcile", "reconcile = 0"),
            ("fraud_reconcile", "fraud_diff", "fraud_diff = 0"),
            ("total_amount_non_negative", "neg", "neg = 0"),
            ("avg_consistent", "inconsistent", "inconsistent = 0"),
            ("fraud_rate_in_range", "bad_rates", "bad_rates = 0"),
            ("top_n_size", "top_rows", "top_rows <= 100"),
            ("top_n_complete", "beaten", "beaten = 0"),
            ("top_volume_non_negative", "top_neg", "top_neg = 0"),
        ],
        "x",
    )


# DuckDB: Gold checks against Silver.
GOLD_QUALITY_CHECKS_SQL = _gold_checks_sql()

# DuckDB: landed rows that break a row rule, with the names of the rules.
BRONZE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN 'accepted_types' END,
    CASE WHEN amount < 0 THEN 'amount_non_negative' END,
    CASE WHEN amount IS NULL OR isnan(amount) THEN 'not_null_amount' END,
    CASE WHEN nameDest IS NULL THEN 'not_null_nameDest' END,
    CASE WHEN nameOrig IS NULL THEN 'not_null_nameOrig' END,
    CASE WHEN type IS NULL THEN 'not_null_type' END], lambda rule: rule IS NOT NULL) AS reasons
  FROM txn_landed) WHERE len(reasons) > 0
"""
