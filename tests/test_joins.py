"""Salted joins give the rows of a plain join while spreading hot keys."""

from pyspark.sql import functions as F

from ledgerline.operators import joins, refine


# Accounts, amounts and labels below are made up for the tests.
def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    fact = spark.range(20_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))).alias("k"),
        (F.col("id") % 7).alias("v"),
    )
    fact = fact.unionByName(fact.where("k = 'HOT'").limit(500))
    other = spark.createDataFrame([("HOT", "h")] + [(f"K{i}", f"d{i}") for i in range(0, 50, 2)], "k string, d string")
    hot = joins.hot_keys(fact, ["k"], 0.05)
    assert [r.k for r in hot.collect()] == ["HOT"]
    for how in ["inner", "left"]:
        salted = joins.salted_join(fact, other, ["k"], how, hot, salts=8)
        plain = fact.join(other, ["k"], how)
        assert sorted(map(tuple, salted.select("k", "v", "d").collect())) == sorted(
            map(tuple, plain.select("k", "v", "d").collect())
        )
    saved = {k: spark.conf.get(k) for k in ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = joins.salted_join(fact, other, ["k"], "inner", hot, salts=8)
        parts = spread.where("k = 'HOT'").groupBy(F.spark_partition_id()).count().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert parts > 1


def test_join_on_key_uses_salting_beyond_the_broadcast_bound(spark):
    fact = spark.createDataFrame([("A", 1)] * 50 + [("B", 2), (None, 3)], "name string, v int")
    dim = spark.createDataFrame([("A", 10), ("C", 30)], "account_id string, zone int")
    small = joins.join_on_key(fact, dim, "name", "account_id", "left", 10)
    big = joins.join_on_key(fact, dim, "name", "account_id", "left", 0, share=0.5, salts=4)
    want = sorted([("A", 1, 10)] * 50 + [("B", 2, None), (None, 3, None)], key=str)
    for df in (small, big):
        assert sorted(map(tuple, df.select("name", "v", "zone").collect()), key=str) == want


def test_survivor_order_key_agrees_with_dedup(spark):
    schema = "transaction_id string, step int, type string, amount double, ingest_timestamp timestamp"
    rows = [
        ("a", None, "X", 1.0, None), ("a", 3, "Y", 1.0, None), ("a", 2, None, 1.0, None),
        ("b", 1, "Z", float("nan"), None), ("b", 1, "Z", 2.0, None),
        ("c", 1, "P", 1.0, None),
    ]
    df = spark.createDataFrame(rows, schema)
    by_window = {r.transaction_id: r.type for r in refine.dedup_by_key(df).collect()}
    by_min = {
        r.transaction_id: r.t
        for r in df.groupBy("transaction_id").agg(
            F.min_by("type", refine.survivor_order_key(df)).alias("t")
        ).collect()
    }
    assert by_window == by_min == {"a": "X", "b": "Z", "c": "P"}


def test_rows_without_a_key_are_spread(spark):
    fact = spark.range(2000).selectExpr("id", "cast(if(id < 1900, null, id) as string) as account")
    other = spark.range(1900, 2000).selectExpr("cast(id as string) as account", "id * 2 as twice")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = joins.salted_join(fact, other, ["account"], "left", other.select("account").limit(0))
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(rows) == 2000 and all((r.twice is None) == (r.account is None) for r in rows)
    assert len({r.task for r in rows if r.account is None}) > 1
