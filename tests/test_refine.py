"""Typing, the transaction key, dropping and latest-wins deduplication on small rows."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import day_bucket, hour_of_day, parse_double_text, parse_int_text
from ledgerline.operators import refine
from ledgerline.schema import TXN_COLUMNS, TXN_SCHEMA


# Accounts, amounts and labels below are made up for the tests.
def test_text_parsing_is_strict(spark):
    values = [" 12 ", "12.5", "true", "", "+5", "-1", "99999999999", None, " 1.0E7", "NaN", "n/a",
              "-5.00", ".5", "1.5d", "0x10", "Infinity", "1.0E-4"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", parse_int_text("s").alias("i"), parse_double_text("s").alias("d")).collect()
    got = {r.s: (r.i, r.d) for r in rows}
    assert got[" 12 "] == (12, 12.0)
    assert got["12.5"] == (None, 12.5)
    assert got["true"] == (None, None)
    assert got[""] == (None, None)
    assert got["+5"] == (5, 5.0)
    assert got["99999999999"][0] is None
    assert got[None] == (None, None)
    assert got[" 1.0E7"] == (None, 1.0e7)
    assert got["NaN"][0] is None and math.isnan(got["NaN"][1])
    assert got["n/a"] == (None, None)
    assert got["-5.00"] == (None, -5.0)
    assert got[".5"] == (None, 0.5)
    assert got["1.5d"] == (None, None)
    assert got["0x10"] == (None, None)
    assert got["Infinity"] == (None, None)
    assert got["1.0E-4"] == (None, 1.0e-4)


def test_text_layout_keeps_every_row_and_strings(spark):
    text = spark.createDataFrame(
        [(" 3 ", " PAYMENT ", "n/a", " C1 ", "1", "2", "M1 ", "0", "0", "true", ""),
         (None,) * 11],
        ", ".join(f"{c} string" for c in TXN_COLUMNS),
    )
    rows = refine.read_text_layout(text).collect()
    assert len(rows) == 2
    assert rows[0].step == 3 and rows[0].type == " PAYMENT " and rows[0].nameOrig == " C1 "
    assert rows[0].amount is None and rows[0].isFraud is None and rows[0].isFlaggedFraud is None


def _sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_transaction_key_text(spark):
    rows = [
        (1, "PAYMENT", 100.0, "C1", None, None, "D1", None, None, 0, 0),
        (2, "PAYMENT", 1e7, "C2", None, None, None, None, None, 0, 0),
        (None, "PAYMENT", 1e-4, "C3", None, None, "D3", None, None, 0, 0),
        (4, "PAYMENT", 9839.64, "Ç4 ", None, None, "D4", None, None, 0, 0),
    ]
    df = refine.add_transaction_id(spark.createDataFrame(rows, TXN_SCHEMA))
    got = {r.nameOrig: r.transaction_id for r in df.collect()}
    assert got["C1"] == _sha("C1||D1||1||100.0")
    assert got["C2"] == _sha("C2||2||1.0E7")
    assert got["C3"] == _sha("C3||D3||1.0E-4")
    assert got["Ç4 "] == _sha("Ç4 ||D4||4||9839.64")


def test_drop_null_keys_keeps_blank_strings_and_drops_nan(spark):
    rows = [
        (1, "", 1.0, "", None, None, None, None, None, None, None),
        (1, "PAYMENT", float("nan"), "C1", None, None, "D", None, None, 0, 0),
        (1, None, 1.0, "C1", None, None, "D", None, None, 0, 0),
        (None, "PAYMENT", 2.0, "C1", None, None, None, None, None, None, None),
    ]
    kept = refine.drop_null_keys(spark.createDataFrame(rows, TXN_SCHEMA)).collect()
    assert sorted(r.amount for r in kept) == [1.0, 2.0]


def test_dedup_latest_delivery_wins_and_ties_are_stable(spark):
    schema = "transaction_id string, isFraud int, ingest_timestamp timestamp, source_file string"
    early, late = datetime(2026, 2, 2), datetime(2026, 2, 9)
    rows = [
        ("k1", 0, early, "a"),
        ("k1", 1, late, "b"),
        ("k2", 1, late, "z"),
        ("k2", None, late, "y"),
        ("k2", 0, late, "y"),
        ("k3", 0, None, "n"),
        ("k3", 1, early, "e"),
    ]
    df = spark.createDataFrame(rows, schema)
    one = refine.dedup_by_key(df.repartition(3))
    got = {r.transaction_id: (r.isFraud, r.source_file) for r in one.collect()}
    assert got == {"k1": (1, "b"), "k2": (None, "y"), "k3": (1, "e")}
    again = {r.transaction_id: (r.isFraud, r.source_file) for r in refine.dedup_by_key(one).collect()}
    assert again == got


@pytest.mark.parametrize(
    "step,day,hour", [(-1, 0, 23), (0, 0, 0), (23, 0, 23), (24, 1, 0), (47, 1, 23), (-25, -1, 23)]
)
def test_day_bucket_truncates_and_hour_is_non_negative(spark, step, day, hour):
    row = spark.range(1).select(F.lit(step).alias("step")).select(
        day_bucket("step").alias("d"), hour_of_day("step").alias("h")
    ).first()
    assert (row.d, row.h) == (day, hour)


def test_stage_row_counts_law(spark):
    rows = [
        (1, "PAYMENT", 1.0, "C1", None, None, "D", None, None, 0, 0),
        (1, "PAYMENT", 1.0, "C1", None, None, "D", None, None, 0, 0),
        (1, "PAYMENT", None, "C1", None, None, "D", None, None, 0, 0),
        (2, "PAYMENT", 1.0, "C1", None, None, "D", None, None, 0, 0),
    ]
    r = refine.stage_row_counts(spark.createDataFrame(rows, TXN_SCHEMA)).first()
    assert (r.rows_read, r.dropped_null, r.dropped_duplicate, r.rows_stored) == (4, 1, 1, 2)
