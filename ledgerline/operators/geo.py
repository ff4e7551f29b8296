"""Geography: attach home zones and regions to transactions and rate fraud by zone or region.

The account dimension grows with the data, so it is broadcast only after a row-count check;
beyond it the joins shuffle, with the rows of hot accounts salted over several tasks. The
rate reports first reduce Silver to one row per account (and day) map-side, so the join to
the dimension never sees a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_on_key
from ledgerline.operators.marts import fraud_rate, with_day_bucket
from ledgerline.operators.refine import SILVER_ROWS_SQL
from ledgerline.session import broadcast_if_small

# Largest zone table broadcast to the account rows.
MAX_ZONES = 100_000
# Largest account table broadcast to transaction rows.
MAX_BROADCAST_ACCOUNTS = 2_000_000


def account_zones(accounts: DataFrame, zones: DataFrame) -> DataFrame:
    """Each account with its zone id, and the zone's name and region when the zone exists."""
    z = broadcast_if_small(zones.select("zone_id", "zone_name", "region"), MAX_ZONES)
    return accounts.select("account_id", "zone_id").join(z, "zone_id", "left")


def enrich_with_geo(silver: DataFrame, accounts: DataFrame, zones: DataFrame) -> DataFrame:
    """Every Silver row with the payer's and receiver's home zone and region.

    Ids match exactly: no trimming or case folding. A missing account or zone id gives NULL
    zone and region; an unknown zone keeps its id and has a NULL region.
    """
    geo = account_zones(accounts, zones).select("account_id", "zone_id", "region")
    orig = geo.select(
        "account_id",
        F.col("zone_id").alias("orig_zone_id"),
        F.col("region").alias("orig_region"),
    )
    dest = geo.select(
        "account_id",
        F.col("zone_id").alias("dest_zone_id"),
        F.col("region").alias("dest_region"),
    )
    rows = silver.select("transaction_id", "nameOrig", "nameDest")
    with_orig = join_on_key(rows, orig, "nameOrig", "account_id", "left", MAX_BROADCAST_ACCOUNTS)
    return (
        join_on_key(with_orig, dest, "nameDest", "account_id", "left", MAX_BROADCAST_ACCOUNTS)
        .select(
            "transaction_id",
            "nameOrig",
            "orig_zone_id",
            "orig_region",
            "nameDest",
            "dest_zone_id",
            "dest_region",
        )
    )


def _rates(grouped) -> DataFrame:
    return grouped.agg(
        F.sum("_rows").alias("transaction_count"),
        F.sum("_fraud").cast("bigint").alias("fraud_count"),
    ).withColumn("fraud_rate", fraud_rate())


def fraud_rate_by_geo(silver: DataFrame, accounts: DataFrame, zones: DataFrame) -> DataFrame:
    """Transaction count, fraud count and fraud rate per payer home zone.

    A NULL zone forms one group and unknown zone ids keep their own groups.
    """
    per_account = silver.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("isFraud").alias("_fraud")
    )
    geo = account_zones(accounts, zones)
    located = per_account.join(
        broadcast_if_small(geo, MAX_BROADCAST_ACCOUNTS),
        per_account["nameOrig"] == geo["account_id"],
        "left",
    )
    return _rates(located.groupBy("zone_id", "zone_name", "region")).select(
        "zone_id", "zone_name", "region", "transaction_count", "fraud_count", "fraud_rate"
    )


def fraud_rate_by_region(silver: DataFrame, accounts: DataFrame, zones: DataFrame) -> DataFrame:
    """Transaction count, fraud count and fraud rate per payer region and day."""
    per_account_day = with_day_bucket(silver).groupBy("nameOrig", "day_bucket").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("isFraud").alias("_fraud")
    )
    geo = account_zones(accounts, zones).select("account_id", "region")
    located = per_account_day.join(
        broadcast_if_small(geo, MAX_BROADCAST_ACCOUNTS),
        per_account_day["nameOrig"] == geo["account_id"],
        "left",
    )
    return _rates(located.groupBy("region", "day_bucket")).select(
        "region", "day_bucket", "transaction_count", "fraud_count", "fraud_rate"
    )


_GEO_SQL = """
SELECT a.account_id, a.zone_id, z.zone_name, z.region
FROM accounts a LEFT JOIN geo_zones z ON a.zone_id = z.zone_id
"""

# DuckDB: payer and receiver zones and regions of every Silver row.
ENRICH_WITH_GEO_SQL = f"""
WITH g AS ({_GEO_SQL})
SELECT s.transaction_id, s.nameOrig, o.zone_id AS orig_zone_id, o.region AS orig_region,
       s.nameDest, d.zone_id AS dest_zone_id, d.region AS dest_region
FROM ({SILVER_ROWS_SQL}) s
LEFT JOIN g o ON s.nameOrig = o.account_id
LEFT JOIN g d ON s.nameDest = d.account_id
"""

# DuckDB: fraud rate per payer home zone.
FRAUD_RATE_BY_GEO_SQL = f"""
WITH g AS ({_GEO_SQL})
SELECT g.zone_id, g.zone_name, g.region, count(*) AS transaction_count,
       CAST(sum(s.isFraud) AS BIGINT) AS fraud_count,
       CAST(sum(s.isFraud) AS DOUBLE) / count(*) AS fraud_rate
FROM ({SILVER_ROWS_SQL}) s LEFT JOIN g ON s.nameOrig = g.account_id
GROUP BY 1, 2, 3
"""

# DuckDB: fraud rate per payer region and day.
FRAUD_RATE_BY_REGION_SQL = f"""
WITH g AS ({_GEO_SQL})
SELECT g.region, CAST(s.step // 24 AS INTEGER) AS day_bucket, count(*) AS transaction_count,
       CAST(sum(s.isFraud) AS BIGINT) AS fraud_count,
       CAST(sum(s.isFraud) AS DOUBLE) / count(*) AS fraud_rate
FROM ({SILVER_ROWS_SQL}) s LEFT JOIN g ON s.nameOrig = g.account_id
GROUP BY 1, 2
"""
