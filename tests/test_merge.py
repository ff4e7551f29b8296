"""Upsert scenarios: new keys for changed amounts, update in place, added columns, errors."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.functions.columns import packed_text, unpacked_text
from ledgerline.operators import merge, refine
from ledgerline.plans import jobs

# Accounts, amounts and labels below are made up for the tests.
SCHEMA = "nameOrig string, nameDest string, step bigint, amount double, type string"
BASE = [
    ("C7401", "M88", 26, 12.75, "PAYMENT"),
    ("C5120", "C7401", 49, 8100.0, "TRANSFER"),
    ("C5120", "C9033", 50, 8100.0, "CASH_OUT"),
    ("C3300", "C5120", 171, 0.4, "DEBIT"),
]


def keyed(spark, rows, schema=SCHEMA):
    return refine.add_transaction_id(spark.createDataFrame(rows, schema))


def test_an_empty_target_takes_the_source(spark):
    source = keyed(spark, BASE)
    assert sorted(merge.merge_upsert(None, source).collect()) == sorted(source.collect())


def test_a_corrected_amount_or_hour_is_another_transaction(spark):
    corrected = [("C7401", "M88", 26, 12.57, "PAYMENT"), ("C3300", "C5120", 172, 0.4, "DEBIT")]
    out = merge.merge_upsert(keyed(spark, BASE), keyed(spark, corrected))
    assert sorted(r.amount for r in out.where("nameOrig in ('C7401', 'C3300')").collect()) == [0.4, 0.4, 12.57, 12.75]


def test_matched_row_is_replaced_whole(spark):
    schema = SCHEMA + ", isFraud int, note string"
    target = keyed(spark, [("C612", "M4", 300, 77.1, "PAYMENT", 0, "seen")], schema)
    source = keyed(spark, [("C612", "M4", 300, 77.1, "PAYMENT", 1, None)], schema)
    rows = merge.merge_upsert(target, source).collect()
    assert len(rows) == 1 and rows[0].isFraud == 1 and rows[0].note is None


def test_added_column_is_null_for_untouched_rows(spark):
    target = keyed(spark, BASE)
    source = keyed(spark, [("C2048", "M9", 88, 31.0, "PAYMENT", "ussd")], SCHEMA + ", channel string")
    out = merge.merge_upsert(target, source)
    assert out.columns[-1] == "channel"
    assert [r.channel for r in out.orderBy("step").collect()] == [None, None, None, "ussd", None]


def test_target_only_column_keeps_value_on_match_and_null_on_insert(spark):
    target = keyed(spark, [("C81", "C17", 9, 64.0, "CASH_IN", "x")], SCHEMA + ", legacy string")
    source = keyed(spark, [("C81", "C17", 9, 64.0, "DEBIT"), ("C83", "C17", 9, 2.5, "DEBIT")])
    got = {r.nameOrig: (r.type, r.legacy) for r in merge.merge_upsert(target, source).collect()}
    assert got == {"C81": ("DEBIT", "x"), "C83": ("DEBIT", None)}


def test_merging_twice_changes_nothing(spark):
    table = merge.merge_upsert(keyed(spark, BASE), keyed(spark, BASE[:1]))
    again = merge.merge_upsert(table, keyed(spark, BASE[:1]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_duplicate_source_keys_fail(spark):
    source = keyed(spark, [BASE[0], BASE[0]])
    with pytest.raises(PySparkException):
        merge.merge_upsert(keyed(spark, BASE), source).collect()


def test_type_conflict_fails(spark):
    target = keyed(spark, BASE)
    source = keyed(spark, BASE).withColumn("step", F.col("step").cast("string"))
    with pytest.raises(merge.MergeSchemaError):
        merge.merge_upsert(target, source)


def test_null_keys_never_match(spark):
    schema = "transaction_id string, v int"
    target = spark.createDataFrame([(None, 1), ("a", 1)], schema)
    source = spark.createDataFrame([(None, 2), ("a", 2)], schema)
    rows = sorted(merge.merge_upsert(target, source).collect(), key=lambda r: (r[0] or "", r[1]))
    assert [tuple(r) for r in rows] == [(None, 1), (None, 2), ("a", 2)]


def test_latest_merge_ignores_older_arrivals(spark):
    schema = "transaction_id string, v int, ingest_timestamp timestamp"
    late, early = datetime(2026, 2, 10), datetime(2026, 2, 1)
    target = spark.createDataFrame([("a", 2, late)], schema)
    stale = spark.createDataFrame([("a", 1, early), ("b", 1, early)], schema)
    got = {r.transaction_id: r.v for r in merge.merge_latest(target, stale).collect()}
    assert got == {"a": 2, "b": 1}


def test_merge_metrics_counts(spark):
    target = keyed(spark, BASE)
    source = keyed(spark, [BASE[0], ("C6006", "M88", 27, 5.0, "PAYMENT")])
    r = merge.merge_metrics(target, source).first()
    assert (r.updated, r.inserted, r.untouched, r.total) == (1, 1, 3, 5)


def test_a_large_merge_shuffles_once_and_gives_the_same_rows(spark, capsys):
    target = spark.createDataFrame([(None, 1, 1, "n"), *[(f"k{i}", i % 3, i, f"t{i}") for i in range(40)]], "transaction_id string, day int, v int, old string")
    source = spark.createDataFrame([(None, 1, 7, "n"), *[(f"k{i}", i % 3, -i, None) for i in range(30, 60)]], "transaction_id string, day int, v int, added string")
    merged = merge.merge_upsert(target, source, part="day")
    want = merge.merge_upsert(target, source)
    capsys.readouterr()
    merged.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert merged.columns == want.columns
    assert sorted(map(str, merged.collect())) == sorted(map(str, want.collect())) and merged.count() == 62
    with pytest.raises(PySparkException):
        merge.merge_upsert(target, source.union(source), part="day").collect()


def test_a_large_batch_is_merged_into_a_stored_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    path = f"{tmp_path}/table"
    jobs.upsert_table(spark, keyed(spark, BASE), path)
    jobs.upsert_table(spark, keyed(spark, [(*BASE[0][:4], "DEBIT"), ("C6006", "M88", 27, 5.0, "PAYMENT")]), path)
    got = {(r.nameOrig, r.step): (r.type, r.day_bucket) for r in spark.read.parquet(path).collect()}
    assert len(got) == 5 and got["C7401", 26] == ("DEBIT", 1) and got["C6006", 27] == ("PAYMENT", 1) and got["C3300", 171] == ("DEBIT", 7)


def test_hashes_are_shuffled_as_bytes_and_other_text_as_it_is(spark):
    texts = ["00ff", "00FF", "abc", "0abc", "", "g1", "\u00e9", None]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, key string")
    packed = df.withColumn("key", packed_text("key"))
    assert [bytes(r.key.bytes) for r in packed.orderBy("i").collect() if r.key.bytes is not None] == [b"\x00\xff", b"\x0a\xbc", b""]
    assert [r.key for r in packed.withColumn("key", unpacked_text("key")).orderBy("i").collect()] == texts


def test_a_merge_tells_how_many_rows_it_was_given(spark, tmp_path):
    path = str(tmp_path / "table")
    given = [keyed(spark, BASE), keyed(spark, BASE[:3]), keyed(spark, BASE).limit(0)]
    assert [jobs.upsert_table(spark, source, path) for source in given] == [4, 3, 0]
