"""Stored tables after empty, interrupted and competing runs, and inputs that lack something."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import joins, quality
from ledgerline.plans import jobs
from ledgerline.sources import readers, sinks

# Keys, amounts and CSV lines below are made up for the tests.
STORED = "transaction_id string, amount double, step int, day_bucket int"


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("transaction_id", "amount").collect())


def test_an_empty_source_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "silver")
    jobs.upsert_table(spark, spark.createDataFrame([("a", 1.0, 3, 0)], STORED), path)
    jobs.upsert_table(spark, spark.createDataFrame([], STORED), path)
    assert table(spark, path) == [("a", 1.0)]


def test_an_interrupted_merge_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "silver")
    jobs.upsert_table(spark, spark.createDataFrame([("a", 1.0, 3, 0), ("b", 2.0, 30, 1)], STORED), path)

    def lose_partition(df, path, column):
        # What a crash leaves: the old partition is gone and the new one isn't there.
        spark.createDataFrame([("b", 2.0, 30, 1)], STORED).write.mode("overwrite").partitionBy(column).parquet(path)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "overwrite_partitions", lose_partition)
        with pytest.raises(OSError):
            jobs.upsert_table(spark, spark.createDataFrame([("c", 3.0, 4, 0)], STORED), path)
    assert table(spark, path) == [("b", 2.0)]
    jobs.upsert_table(spark, spark.createDataFrame([("d", 4.0, 60, 2)], STORED), path)
    assert table(spark, path) == [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0)]


def test_upscale_does_not_keep_rows_of_another_seed(spark, tmp_path):
    seed = str(tmp_path / "seed")
    rows = [(i % 50 + 1, "PAYMENT", 10.0 + i, f"C{i}", 100.0, 90.0, f"M{i}", 0.0, 0.0, 0, 0) for i in range(40)]
    layout = "step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int"
    spark.createDataFrame(rows, layout).write.parquet(seed)

    def run(number):
        jobs.upscale_job(spark, seed, str(tmp_path / "raw"), str(tmp_path / "log"), num_rows=60, batch_size=20, seed=number)
        return sorted(map(str, spark.read.parquet(str(tmp_path / "raw")).collect()))

    first = run(1)
    assert run(2) != first
    assert run(1) == first
    ids = readers.with_file_row_id(spark.read.parquet(str(tmp_path / "raw")))
    assert ids.select("row_id").distinct().count() == 60


def test_bronze_refuses_a_table_written_by_a_stream(spark, tmp_path):
    (tmp_path / "bronze" / "_spark_metadata").mkdir(parents=True)
    (tmp_path / "bronze" / "_spark_metadata" / "0").write_text("v1\n")
    with pytest.raises(ValueError, match="stream"):
        jobs.bronze_job(spark, "unused", str(tmp_path / "bronze"), datetime(2026, 2, 2))


@pytest.mark.parametrize("missing", ["amount", "isFraud", "type", "nameOrig"])
def test_a_missing_column_is_reported(spark, missing):
    raw = spark.createDataFrame([(1, "DEBIT", 5.0, "C1", 0)], "step int, type string, amount double, nameOrig string, isFraud int")
    got = {r["check"] if "check" in r else r[0]: r for r in quality.raw_quality_checks(raw.drop(missing)).collect()}
    assert got["columns_present"]["observed"] == 7


def test_salted_join_does_not_depend_on_row_order(spark):
    rows = [("hot", i) for i in range(200)] + [(f"k{i}", i) for i in range(50)]
    other = spark.createDataFrame([("hot", "x"), ("k3", "y")], "k string, v string")
    results = []
    for order in (rows, rows[::-1]):
        fact = spark.createDataFrame(order, "k string, i int")
        hot = joins.hot_keys(fact, ["k"], 0.5)
        results.append(sorted(map(tuple, joins.salted_join(fact, other, ["k"], "left", hot).select("k", "i", F.coalesce("v", F.lit("")) ).collect())))
    assert results[0] == results[1] and len(results[0]) == 250


def test_csv_lines_follow_their_own_header(spark):
    lines = [
        ("a.csv", 1, "step,type,amount"), ("a.csv", 2, "4,DEBIT,1.5"), ("a.csv", 3, ""), ("a.csv", 4, "5"),
        ("b.csv", 1, '"amount","remark","nameOrig","step"'), ("b.csv", 2, '"1,234.50","said ""no"", twice",C1,7'), ("b.csv", 3, ",,C2,8"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = sorted(tuple(r) for r in readers.csv_line_fields(df).select("step", "type", "amount", "nameOrig").fillna("-").collect())
    assert got == [("4", "DEBIT", "1.5", "-"), ("5", "-", "-", "-"), ("7", "-", "1,234.50", "C1"), ("8", "-", "-", "C2")]


def test_header_csv_in_another_order(spark, tmp_path):
    (tmp_path / "seed.csv").write_text("type,step\nPAYMENT,3\n")
    row = readers.read_seed_csv(spark, str(tmp_path / "seed.csv")).first()
    assert (row["step"], row["type"], row["amount"]) == ("3", "PAYMENT", None)
