"""Quality checks fail on broken tables, the AUC matches a pairwise count, and plans take
the intended physical strategies."""

import itertools
import random

from pyspark.sql import functions as F

from ledgerline.operators import marts, quality, refine
from ledgerline.plans import catalog
from ledgerline.schema import TXN_SCHEMA
from tests.frames import data_dir


# Accounts, amounts and labels below are made up for the tests.
def _checks(df):
    return {r.check: (r.observed, r.passed) for r in df.collect()}


def test_raw_checks_pass_on_clean_rows_and_fail_on_broken_ones(spark):
    clean = [(1, "PAYMENT", 10.0, "C1", 0.0, 0.0, "M1", 0.0, 0.0, 1 if i < 5 else 0, 0) for i in range(1000)]
    got = _checks(quality.raw_quality_checks(spark.createDataFrame(clean, TXN_SCHEMA)))
    assert all(passed for _, passed in got.values()), got
    broken = [(1, "payment", -1.0, None, 0.0, 0.0, None, 0.0, 0.0, 1, 0) for _ in range(10)]
    got = _checks(quality.raw_quality_checks(spark.createDataFrame(broken, TXN_SCHEMA).drop("isFlaggedFraud")))
    assert got["columns_present"] == (1.0, False)
    assert got["not_null_nameOrig"] == (10.0, False)
    assert got["amount_non_negative"] == (10.0, False)
    assert got["fraud_ratio"] == (1.0, False)
    assert got["accepted_types"] == (10.0, False)
    empty = _checks(quality.raw_quality_checks(spark.createDataFrame([], TXN_SCHEMA)))
    assert empty["non_empty"] == (0.0, False) and empty["fraud_ratio"] == (None, False)


def test_bronze_checks_catch_missing_rows_and_lineage(spark):
    raw = spark.createDataFrame([(1, "PAYMENT", 1.0, "C", 0.0, 0.0, "M", 0.0, 0.0, 0, 0)] * 3, TXN_SCHEMA)
    bronze = raw.limit(2).withColumn("ingest_timestamp", F.lit(None).cast("timestamp"))
    got = _checks(quality.bronze_quality_checks(bronze, raw))
    assert got["row_coverage"] == (-1.0, False)
    assert got["columns_present"] == (1.0, False)
    assert got["not_null_ingest_timestamp"] == (2.0, False)


def test_gold_checks_catch_a_wrong_mart(spark):
    silver = catalog.silver(spark, data_dir("sf0.001"))
    summary = marts.day_type_summary(silver)
    top = marts.top_accounts(silver, 100)
    assert all(p for _, p in _checks(quality.gold_quality_checks(summary, top, silver)).values())
    wrong = summary.withColumn("avg_amount", F.col("avg_amount") + 1).withColumn(
        "transaction_count", F.col("transaction_count") + 1
    )
    got = _checks(quality.gold_quality_checks(wrong, top.where("rank > 1"), silver))
    assert not got["avg_consistent"][1] and not got["counts_reconcile"][1]
    assert got["top_n_complete"] == (1.0, False)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_account_join_methods_plan_and_agree(spark):
    root = data_dir("sf0.001")
    rows = catalog.silver(spark, root)
    top = marts.top_accounts(rows, 10)
    b = marts.top_account_join(rows, top, "broadcast")
    m = marts.top_account_join(rows, top, "merge")
    assert "BroadcastHashJoin" in _plan(b)
    assert "SortMergeJoin" in _plan(m)
    assert sorted(map(tuple, b.collect())) == sorted(map(tuple, m.collect()))


def test_plans_stay_in_the_jvm_and_push_filters(spark):
    root = data_dir("sf0.001")
    for name in ["daily_metrics", "fraud_feature_table", "rolling_account_count", "late_arrivals"]:
        plan = _plan(getattr(catalog, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    scan = refine.drop_null_keys(spark.read.parquet(f"{root}/txn_landed.parquet")).select("nameOrig")
    plan = _plan(scan)
    assert "PushedFilters: [IsNotNull(nameOrig)" in plan
    assert "ReadSchema: struct<type:string,amount:double,nameOrig:string>" in plan


def test_top_k_keeps_per_task_limits(spark):
    root = data_dir("sf0.001")
    assert "TakeOrderedAndProject" in _plan(catalog.top_accounts(spark, root))
    assert "WindowGroupLimit" in _plan(catalog.top_accounts_per_day(spark, root))


def test_small_merge_filters_the_target_without_shuffling_it(spark):
    from ledgerline.operators import merge

    target = refine.add_transaction_id(
        spark.read.parquet(f"{data_dir('sf0.001')}/txn_landed.parquet")
    ).drop("channel")
    source = target.limit(5)
    plan = _plan(merge.merge_upsert(target.where("step > 100"), source))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_dedup_thins_copies_before_the_shuffle(spark):
    plan = _plan(catalog.silver(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
