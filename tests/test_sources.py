"""Readers and writers: the header CSV seed, partitioned replacement, Z-order clustering."""

import os

from pyspark.sql import functions as F

from ledgerline.operators import marts, refine
from ledgerline.plans import jobs
from ledgerline.schema import TXN_COLUMNS, TXN_SCHEMA
from ledgerline.sources import sinks
from ledgerline.sources.readers import read_seed_csv


def test_csv_seed_reads_as_text_and_types_strictly(spark, tmp_path):
    path = str(tmp_path / "seed.csv")
    with open(path, "w") as f:
        f.write(",".join(TXN_COLUMNS) + "\n")
        f.write("1,PAYMENT, 9839.64 ,C1,170136.0,160296.36,M1,0.0,0.0,0,0\n")
        f.write("12.5,TRANSFER,n/a,C2,,,C3,1.0E7,NaN,true,\n")
    text = read_seed_csv(spark, path)
    assert [f.dataType.simpleString() for f in text.schema.fields] == ["string"] * 11
    rows = refine.read_text_layout(text).collect()
    assert rows[0].amount == 9839.64 and rows[0].step == 1
    assert rows[1].step is None and rows[1].amount is None and rows[1].oldbalanceDest == 1e7
    assert rows[1].isFraud is None
    inferred = read_seed_csv(spark, path, infer_schema=True)
    assert dict(inferred.dtypes)["nameOrig"] == "string"


def test_partitioned_replace_and_partition_overwrite(spark, tmp_path):
    path = str(tmp_path / "mart")
    df = spark.createDataFrame([(d, t, 1) for d in range(3) for t in ["A", "B"]], "day_bucket int, type string, n int")
    sinks.replace_partitioned(df, path, "day_bucket", ["type"])
    assert sorted(p for p in os.listdir(path) if p.startswith("day_bucket=")) == [
        "day_bucket=0", "day_bucket=1", "day_bucket=2"]
    sinks.overwrite_partitions(df.where("day_bucket = 1").withColumn("n", F.lit(5)), path, "day_bucket")
    got = {(r.day_bucket, r.type): r.n for r in spark.read.parquet(path).collect()}
    assert got[(1, "A")] == 5 and got[(0, "A")] == 1 and len(got) == 6
    sinks.replace(df.where("day_bucket = 2"), path)
    assert spark.read.parquet(path).count() == 2


def test_zorder_write_round_trips_and_clusters(spark, tmp_path):
    path = str(tmp_path / "z")
    df = spark.range(20_000).select(
        (F.col("id") % 97).cast("double").alias("amount"), (F.col("id") % 89).alias("step"),
        F.concat(F.lit("C"), (F.col("id") % 13).cast("string")).alias("nameOrig"),
    )
    sinks.zorder_write(df, path, ["amount", "step"], files=8)
    back = spark.read.parquet(path)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    per_file = back.groupBy(F.input_file_name()).agg(F.min("amount"), F.max("amount")).collect()
    assert len(per_file) > 1
    assert sum(r[2] - r[1] for r in per_file) / len(per_file) < 60


def test_clustered_payer_days_skip_files_by_payer_and_by_day(spark, tmp_path):
    schema = "nameOrig string, step int, amount double"
    n = F.col("id")
    many = spark.range(12_000).select(
        F.concat(F.lit("C"), F.lpad((n % 400).cast("string"), 4, "0")).alias("nameOrig"),
        ((n / 400).cast("int") * 24).alias("step"), F.lit(2.0).alias("amount"),
    )
    odd = spark.createDataFrame([(None, 5, 1.0), ("C0001", None, 3.0), ("C0001", None, None), ("C0001", 3, 2.5)], schema)
    out = jobs.payer_days_job(spark, many.unionByName(odd), str(tmp_path / "payer_days")).cache()
    got = {(r.nameOrig, r.day_bucket): (r.transaction_count, r.total_amount) for r in out.collect()}
    assert len(got) == out.count() == 12_002
    assert got[(None, 0)] == (1, 1.0) and got[("C0001", None)] == (2, 3.0) and got[("C0001", 0)] == (2, 4.5)
    files = out.groupBy("data_file").agg(
        F.min("nameOrig"), F.max("nameOrig"), F.min("day_bucket"), F.max("day_bucket"), F.count("*")).collect()
    assert len(files) >= 16 and max(r[5] for r in files) < 12_002 / 5
    for low, values in ((1, {k[0] for k in got}), (3, {k[1] for k in got})):
        values.discard(None)
        hits = sum(r[low] is not None and r[low] <= v <= r[low + 1] for v in values for r in files)
        assert hits <= 0.6 * len(values) * len(files)


def test_sort_by_day_and_type(spark):
    df = spark.createDataFrame([(2, "B"), (None, "A"), (1, "B"), (1, "A")], "day_bucket int, type string")
    assert [tuple(r) for r in marts.sort_by_day_and_type(df).collect()] == [
        (None, "A"), (1, "A"), (1, "B"), (2, "B")]


def test_text_rows_schema_is_the_layout(spark):
    df = spark.createDataFrame([], TXN_SCHEMA)
    assert refine.read_text_layout(df).columns == TXN_COLUMNS


def test_zorder_key_interleaves_bits(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (3, 3)], "a int, b int")
    keys = [r.k for r in df.select(sinks.zorder_key([F.col("a"), F.col("b")], bits=2).alias("k")).collect()]
    assert keys == [0, 1, 2, 3, 4, 15]
