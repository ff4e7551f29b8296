"""Layer jobs and streams end to end on the smallest tables, written under a test folder."""

import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerline.operators import marts, refine
from ledgerline.plans import catalog, jobs, volumes
from ledgerline.schema import DEFAULT_MERGE_CUTOFF, SILVER_COLUMNS, TXN_COLUMNS
from ledgerline.streaming import bronze_stream, silver_stream
from tests.frames import data_dir, same_rows


def rows_of(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_bronze_appends_each_run_and_fails_without_input(spark, tmp_path):
    root = data_dir("sf0.001")
    raw = f"{root}/txn_raw.parquet"
    bronze = str(tmp_path / "bronze")
    t1 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    first = jobs.bronze_job(spark, raw, bronze, t1, "landing/raw")
    jobs.bronze_job(spark, raw, bronze, t2)
    n = spark.read.parquet(raw).count()
    table = spark.read.parquet(bronze)
    assert first.count() == n and table.count() == 2 * n
    assert first.select("source_file").distinct().collect()[0][0] == "landing/raw"
    ok, msg = same_rows(rows_of(first, TXN_COLUMNS), rows_of(spark.read.parquet(raw), TXN_COLUMNS))
    assert ok, msg
    with pytest.raises(AnalysisException):
        jobs.bronze_job(spark, str(tmp_path / "missing"), bronze, t1)


def test_bronze_accepts_a_load_time_twice(spark, tmp_path):
    raw, bronze = f"{data_dir('sf0.001')}/txn_raw.parquet", str(tmp_path / "bronze")
    when = datetime(2026, 3, 1, tzinfo=timezone.utc)
    n = jobs.bronze_job(spark, raw, bronze, when).count()
    assert jobs.bronze_job(spark, raw, bronze, when).count() == 2 * n == spark.read.parquet(bronze).count()


@pytest.mark.parametrize("loads", ["none before the cutoff", "one", "all but the newest"])
def test_layers_follow_from_any_cutoff(spark, tmp_path, loads):
    landed = spark.read.parquet(f"{data_dir('sf0.001')}/txn_landed.parquet")
    times = sorted(r[0] for r in landed.select("ingest_timestamp").distinct().collect())
    if loads == "one":
        landed = landed.where(F.col("ingest_timestamp") == times[0])
    cutoff = times[-1] if loads.startswith("all") else times[0]
    bronze, silver, gold = (str(tmp_path / name) for name in ("bronze", "silver", "gold"))
    landed.write.parquet(bronze)
    jobs.silver_job(spark, bronze, silver, until=cutoff)
    jobs.gold_job(spark, jobs.read_silver(spark, silver), gold, 100)
    volumes.store_volumes(spark, silver, gold, 100)
    older = {r.nameOrig: r.rank for r in marts.top_accounts(jobs.read_silver(spark, silver), 100).collect()}
    top = volumes.refresh_top_accounts(spark, bronze, silver, gold, cutoff, 100).collect()
    expected = refine.silver_rows(landed)
    ok, msg = same_rows(rows_of(jobs.read_silver(spark, silver), SILVER_COLUMNS), rows_of(expected, SILVER_COLUMNS))
    assert ok, msg
    best = marts.top_accounts(expected, 100)
    ok, msg = same_rows([tuple(r[:4]) for r in top], rows_of(best, best.columns))
    assert ok, msg
    assert all(r.previous_rank == older.get(r.nameOrig) for r in top)
    # The merge is over, so merging again changes no volume; the day marts follow by their own refresh.
    again = volumes.refresh_top_accounts(spark, bronze, silver, gold, cutoff, 100).collect()
    assert sorted(tuple(r[:4]) for r in again) == sorted(tuple(r[:4]) for r in top)
    summary = jobs.merge_and_refresh(spark, bronze, silver, gold, cutoff).drop("refreshed")
    full = marts.day_type_summary(expected)
    ok, msg = same_rows(rows_of(summary, full.columns), rows_of(full, full.columns))
    assert ok, msg


def test_volumes_recover_from_a_refresh_that_stopped(spark, tmp_path):
    bronze = f"{data_dir('sf0.001')}/txn_landed.parquet"
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    jobs.silver_job(spark, bronze, silver, until=DEFAULT_MERGE_CUTOFF)
    volumes.store_volumes(spark, silver, gold, 20)
    # The first run merged into Silver and stopped before it reached the volumes.
    jobs.log_merge(spark, f"{gold}/payer_volumes_refreshes", "stopped", False)
    jobs.silver_job(spark, bronze, silver, since=DEFAULT_MERGE_CUTOFF)
    top = volumes.refresh_top_accounts(spark, bronze, silver, gold, DEFAULT_MERGE_CUTOFF, 20)
    best = marts.top_accounts(refine.silver_rows(spark.read.parquet(bronze)), 20)
    ok, msg = same_rows(rows_of(top, best.columns), rows_of(best, best.columns))
    assert ok, msg
    assert jobs.unfinished_merges(spark, f"{gold}/payer_volumes_refreshes") == []


def test_silver_rerun_leaves_table_unchanged(spark, tmp_path):
    bronze = f"{data_dir('sf0.001')}/txn_landed.parquet"
    silver = str(tmp_path / "silver")
    counts = jobs.silver_job(spark, bronze, silver).first()
    assert counts.rows_read == counts.dropped_null + counts.dropped_duplicate + counts.rows_stored
    before = rows_of(jobs.read_silver(spark, silver), SILVER_COLUMNS)
    jobs.silver_job(spark, bronze, silver)
    after = rows_of(jobs.read_silver(spark, silver), SILVER_COLUMNS)
    assert len(before) == counts.rows_stored
    ok, msg = same_rows(before, after)
    assert ok, msg


def test_gold_marts_are_partitioned_and_refresh_is_exact(spark, tmp_path):
    root = data_dir("sf0.001")
    landed = spark.read.parquet(f"{root}/txn_landed.parquet")
    gold = str(tmp_path / "gold")
    older = landed.where(F.col("ingest_timestamp") < F.lit(DEFAULT_MERGE_CUTOFF))
    jobs.gold_job(spark, refine.silver_rows(older), gold, 100)
    assert any(p.startswith("day_bucket=") for p in os.listdir(f"{gold}/daily_metrics"))
    assert spark.read.parquet(f"{gold}/top_accounts").count() <= 100
    jobs.gold_incremental_refresh(spark, landed, gold, DEFAULT_MERGE_CUTOFF)
    refreshed = jobs.read_gold_summary(spark, gold)
    full = marts.day_type_summary(refine.silver_rows(landed))
    ok, msg = same_rows(rows_of(refreshed, full.columns), rows_of(full, full.columns))
    assert ok, msg
    pruned = spark.read.parquet(f"{gold}/daily_metrics").where(F.col("day_bucket") == 3)
    assert "PartitionFilters: [isnotnull(day_bucket" in pruned._jdf.queryExecution().executedPlan().toString()


def test_incremental_silver_then_gold_from_silver_partitions(spark, tmp_path):
    bronze = f"{data_dir('sf0.001')}/txn_landed.parquet"
    landed = spark.read.parquet(bronze)
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    jobs.silver_job(spark, bronze, silver, until=DEFAULT_MERGE_CUTOFF)
    jobs.gold_job(spark, jobs.read_silver(spark, silver), gold, 100)
    jobs.silver_job(spark, bronze, silver, since=DEFAULT_MERGE_CUTOFF)
    expected = refine.silver_rows(landed)
    ok, msg = same_rows(rows_of(jobs.read_silver(spark, silver), SILVER_COLUMNS), rows_of(expected, SILVER_COLUMNS))
    assert ok, msg
    jobs.gold_refresh_from_silver(spark, silver, gold, jobs.touched_days(landed, DEFAULT_MERGE_CUTOFF))
    full = marts.day_type_summary(expected)
    ok, msg = same_rows(rows_of(jobs.read_gold_summary(spark, gold), full.columns), rows_of(full, full.columns))
    assert ok, msg


def test_upscale_resume_equals_clean_run(spark, tmp_path):
    seed = f"{data_dir('sf0.001')}/txn_seed.parquet"
    args = dict(num_rows=2500, fraud_ratio=0.01, batch_size=1000, seed=9)
    a = str(tmp_path / "a")
    report = jobs.upscale_job(spark, seed, f"{a}/raw", f"{a}/log", **args)
    assert sum(r.row_count for r in report.collect()) == 2500
    clean = jobs.read_raw(spark, f"{a}/raw")
    assert clean.count() == 2500
    # a run that stopped after its first batch: its log shows only batch 0 done
    b = str(tmp_path / "b")
    jobs.upscale_job(spark, seed, f"{b}/raw", f"{b}/log", rows_per_job=1000, **args)
    assert spark.read.parquet(f"{b}/log").where("status = 'done'").count() == 3
    spark.read.parquet(f"{b}/log").where("batch_id = 0").write.parquet(f"{b}/partial-log")
    todo, resumed = jobs.remaining_batches(
        spark, f"{b}/partial-log",
        {"num_rows": 2500, "fraud_ratio": 0.01, "batch_size": 1000, "seed": 9, "seed_path": seed},
    )
    assert todo == [1, 2] and resumed
    jobs.upscale_job(spark, seed, f"{b}/raw", f"{b}/partial-log", rows_per_job=1000, **args)
    ok, msg = same_rows(rows_of(clean, TXN_COLUMNS), rows_of(jobs.read_raw(spark, f"{b}/raw"), TXN_COLUMNS))
    assert ok, msg
    assert jobs.remaining_batches(
        spark, f"{b}/partial-log",
        {"num_rows": 2500, "fraud_ratio": 0.01, "batch_size": 1000, "seed": 9, "seed_path": seed},
    )[0] == []


def test_bronze_stream_lands_each_file_once_across_restarts(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/txn_raw.parquet")
    incoming = str(tmp_path / "incoming")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    parts[0].write.parquet(incoming)
    bronze, cp = str(tmp_path / "bronze"), str(tmp_path / "cp")
    bronze_stream.run_bronze_stream(spark, incoming, bronze, cp)
    for p in parts[1:]:
        time.sleep(1)
        p.write.mode("append").parquet(incoming)
    bronze_stream.run_bronze_stream(spark, incoming, bronze, cp)
    bronze_stream.run_bronze_stream(spark, incoming, bronze, cp)
    landed = spark.read.parquet(bronze)
    ok, msg = same_rows(rows_of(landed, TXN_COLUMNS), rows_of(raw, TXN_COLUMNS))
    assert ok, msg
    assert landed.where(F.col("source_file").isNull() | F.col("ingest_timestamp").isNull()).count() == 0


def test_silver_stream_keeps_latest_delivery_when_loads_arrive_out_of_order(spark, tmp_path):
    landed = spark.read.parquet(f"{data_dir('sf0.001')}/txn_landed.parquet")
    loads = [r[0] for r in landed.select("ingest_timestamp").distinct().orderBy(F.desc("ingest_timestamp")).collect()]
    incoming = str(tmp_path / "bronze")
    for i, ts in enumerate(loads):
        landed.where(F.col("ingest_timestamp") == F.lit(ts)).coalesce(1).write.mode("append").parquet(incoming)
        time.sleep(1)
    silver, cp = str(tmp_path / "silver"), str(tmp_path / "cp")
    out = silver_stream.run_silver_stream(spark, incoming, silver, cp, max_files_per_trigger=3)
    expected = refine.silver_rows(landed)
    ok, msg = same_rows(rows_of(out, SILVER_COLUMNS), rows_of(expected, SILVER_COLUMNS))
    assert ok, msg
    # a restart from the checkpoint finds nothing new; a replay from scratch changes nothing
    want = rows_of(expected, SILVER_COLUMNS)
    for checkpoint_dir in (cp, str(tmp_path / "cp2")):
        table = silver_stream.run_silver_stream(spark, incoming, silver, checkpoint_dir)
        ok, msg = same_rows(rows_of(table, SILVER_COLUMNS), want)
        assert ok, msg


def test_stream_queries_read_file_or_folder_tables(spark, tmp_path):
    root = str(tmp_path / "tables")
    spark.read.parquet(f"{data_dir('sf0.001')}/txn_raw.parquet").repartition(3).write.parquet(
        f"{root}/txn_raw.parquet"
    )
    assert catalog.bronze_stream_ingest(spark, root).count() == spark.read.parquet(
        f"{root}/txn_raw.parquet"
    ).count()
    assert catalog.bronze_stream_ingest(spark, data_dir("sf0.001")).count() == spark.read.parquet(
        f"{data_dir('sf0.001')}/txn_raw.parquet"
    ).count()
