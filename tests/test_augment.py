"""Resampling and perturbation: exact counts, distributions within bounds, reproducibility."""

import math
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators import augment
from ledgerline.plans import catalog
from ledgerline.schema import TXN_COLUMNS, TXN_SCHEMA
from ledgerline.sources.readers import with_dense_row_index, with_file_row_id
from tests.frames import data_dir


# Accounts, amounts and labels below are made up for the tests.
def _rows(n):
    types = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]
    rows = [
        (i % 700, types[i % 5], float(i), f"C{i % 37}", 100.0, 0.0, f"M{i % 11}", 5.0, 6.0,
         1 if i % 50 == 0 else 0, 0)
        for i in range(n - 4)
    ]
    # odd rows: NULLs, NaN, a negative amount and an unknown type
    rows += [
        (None, None, None, None, None, None, None, None, None, None, None),
        (-1, "CASH_IN", float("nan"), "C1", None, None, "M1", None, None, None, 1),
        (0, "REVERSAL", -5.0, "C1 ", 0.0, 0.0, None, 0.0, 0.0, 0, 0),
        (743, "payment", 1e7, "C2", 1e-4, 0.0, "M2", 0.0, 0.0, 1, 0),
    ]
    return rows


def _write(spark, tmp_path, n=3000, files=3):
    path = str(tmp_path / "raw")
    df = spark.createDataFrame(_rows(n), TXN_SCHEMA)
    # a repeated block, as a batch written twice
    df.unionByName(df.limit(200)).repartition(files).write.parquet(path)
    return path


def test_dense_index_is_dense(spark, tmp_path):
    path = _write(spark, tmp_path)
    idx = with_dense_row_index(spark.read.parquet(path)).select("row_index")
    stats = idx.agg(F.min("row_index"), F.max("row_index"), F.count_distinct("row_index"), F.count("*")).first()
    assert tuple(stats) == (0, 3199, 3200, 3200)


def test_bootstrap_exact_count_bounds_and_partitioning(spark, tmp_path):
    path = _write(spark, tmp_path)

    def draw():
        indexed = with_dense_row_index(spark.read.parquet(path)).select("row_index", *TXN_COLUMNS)
        return augment.bootstrap_resample(indexed, 32_000, 7, "row_index", TXN_COLUMNS)

    first = draw().collect()
    assert any(r.step is None for r in first)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        second = draw().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(first) == 32_000
    assert Counter(map(str, first)) == Counter(map(str, second))
    n, big_n = 32_000, 3200
    per_amount = Counter(str(r.amount) for r in first)
    assert max(per_amount.values()) <= 2 * (12 + 4 * n / big_n)
    source = spark.read.parquet(path)
    p = source.where(F.col("type") == "PAYMENT").count() / source.count()
    share = sum(1 for r in first if r.type == "PAYMENT") / n
    assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_approx_resample_size_and_reproducibility(spark, tmp_path):
    path = _write(spark, tmp_path)
    raw = with_file_row_id(spark.read.parquet(path))
    out = augment.approx_resample(raw, 3.0, 11)
    n = out.count()
    assert abs(n - 3 * 3200) <= 4 * math.sqrt(3 * 3200)
    again = augment.approx_resample(with_file_row_id(spark.read.parquet(path)), 3.0, 11)
    assert sorted(map(str, out.select(*TXN_COLUMNS).collect())) == sorted(
        map(str, again.select(*TXN_COLUMNS).collect())
    )


def test_poisson_thresholds_cover_the_mass():
    k0, cdf = augment.poisson_thresholds(3.0)
    assert k0 == 0 and abs(cdf[0] - math.exp(-3)) < 1e-12 and cdf[-1] > 1 - 1e-14
    k0, cdf = augment.poisson_thresholds(5000.0)
    assert k0 > 0 and cdf[-1] > 1 - 1e-12


def test_labels_and_skew_ratios(spark, tmp_path):
    path = _write(spark, tmp_path, n=20_000, files=2)
    raw = with_file_row_id(spark.read.parquet(path))
    n = raw.count()
    labels = augment.inject_labels(raw, 0.05, 3).agg(F.avg("isFraud"), F.count_if(F.col("isFraud").isNull())).first()
    assert abs(labels[0] - 0.05) <= 4 * math.sqrt(0.05 * 0.95 / n) and labels[1] == 0
    p0 = raw.where(F.col("nameOrig") == "C5").count() / n
    q = 0.3 + 0.7 * p0
    share = augment.inject_skew(raw, "C5", 0.3, 3).where(F.col("nameOrig") == "C5").count() / n
    assert abs(share - q) <= 4 * math.sqrt(q * (1 - q) / n)


def test_recompute_balances_rules(spark):
    rows = [
        (1, "CASH_IN", 30.0, "C", 100.0, None, "D", 5.0, None, 0, 0),
        (1, "CASH_IN", 300.0, "C", 100.0, None, "D", None, None, 0, 0),
        (1, "CASH_IN", None, "C", 100.0, None, "D", 5.0, None, 0, 0),
        (1, "CASH_IN", float("nan"), "C", 100.0, None, "D", 5.0, None, 0, 0),
    ]
    out = augment.recompute_balances(spark.createDataFrame(rows, TXN_SCHEMA)).collect()
    assert (out[0].newbalanceOrig, out[0].newbalanceDest) == (70.0, 35.0)
    assert (out[1].newbalanceOrig, out[1].newbalanceDest) == (0.0, None)
    assert (out[2].newbalanceOrig, out[2].newbalanceDest) == (0.0, None)
    assert math.isnan(out[3].newbalanceOrig) and math.isnan(out[3].newbalanceDest)


def test_upscale_rows_follow_the_rules(spark, tmp_path):
    path = _write(spark, tmp_path)
    indexed = with_dense_row_index(spark.read.parquet(path)).select("row_index", *TXN_COLUMNS)
    rows = augment.upscale_rows(indexed, 0, 20_000, 5, 3200, 0.01)
    stats = rows.agg(
        F.count("*").alias("n"),
        F.avg("isFraud").alias("fraud"),
        F.count_if(~F.col("nameOrig").rlike("^C(0|[1-9][0-9]{0,8})$")).alias("bad_ids"),
        F.count_if(F.abs(F.col("newbalanceOrig") - F.greatest(F.col("oldbalanceOrg") - F.col("amount"), F.lit(0.0))) > 1e-9).alias("bad_bal"),
    ).first()
    assert stats.n == 20_000 and stats.bad_ids == 0 and stats.bad_bal == 0
    assert abs(stats.fraud - 0.01) <= 4 * math.sqrt(0.01 * 0.99 / 20_000)


def test_catalog_resamples_over_the_raw_table(spark):
    root = data_dir("sf0.001")
    raw_rows = spark.read.parquet(f"{root}/txn_raw.parquet").count()
    assert catalog.bootstrap_resample(spark, root).count() == 10 * raw_rows
    assert catalog.inject_labels(spark, root).count() == raw_rows


def test_the_poisson_draw_is_computed_once_per_row(spark, capsys):
    df = spark.range(100).withColumnRenamed("id", "row_id")
    capsys.readouterr()
    augment.approx_resample(df, 3.0, 7).explain()
    assert 0 < capsys.readouterr().out.count("poisson") <= 2
