"""Marts, audits and features on small hand-built rows with odd values, against brute force."""
from datetime import datetime

from ledgerline.operators import audit, geo, marts, refine

# Accounts, amounts and labels below are made up for the tests.
SILVER = (
    "transaction_id string, step int, type string, amount double, nameOrig string, "
    "oldbalanceOrg double, newbalanceOrig double, nameDest string, oldbalanceDest double, "
    "newbalanceDest double, isFraud int, isFlaggedFraud int"
)


def silver_rows(spark, rows):
    return spark.createDataFrame(rows, SILVER)


def _row(i, step, typ, amount, orig, dest="M1", fraud=0):
    return (f"t{i}", step, typ, amount, orig, 10.0, 0.0, dest, 0.0, amount, fraud, 0)


ODD = [
    _row(1, -1, "PAYMENT", 5.0, "C1"),
    _row(2, 0, "PAYMENT", 7.0, "C1", fraud=None),
    _row(3, 23, "PAYMENT", 1.0, "C1"),
    _row(4, 24, "TRANSFER", 300000.0, "C2", fraud=1),
    _row(5, None, "PAYMENT", 2.0, "C2", dest=None),
    _row(6, 24, "payment", 3.0, "C2 "),
    _row(7, 30, "TRANSFER", 100.0, "C3", fraud=None),
    _row(8, 30, "TRANSFER", 100.0, "C3"),
    _row(9, 47, "CASH_OUT", 100.0, "C4"),
    _row(10, 48, "CASH_OUT", 100.0, "C4"),
    _row(11, 71, "CASH_OUT", 100.0, "C4"),
    _row(12, 72, "CASH_OUT", 1.0, "C4"),
    _row(13, 720, "TRANSFER", 7.0, "C5", fraud=None),
]


def test_fraud_summary_groups_and_null_labels(spark):
    got = {(r.day_bucket, r.type): r for r in marts.day_type_summary(silver_rows(spark, ODD)).collect()}
    assert got[(0, "PAYMENT")].transaction_count == 3
    assert got[(0, "PAYMENT")].fraud_count == 0 and got[(0, "PAYMENT")].fraud_rate == 0.0
    assert got[(None, "PAYMENT")].transaction_count == 1
    assert got[(1, "TRANSFER")].fraud_count == 2 - 1 and got[(1, "TRANSFER")].transaction_count == 3
    assert got[(30, "TRANSFER")].fraud_count is None and got[(30, "TRANSFER")].fraud_rate is None
    assert (1, "payment") in got
    assert sum(r.transaction_count for r in got.values()) == len(ODD)


def test_top_n_breaks_ties_by_account(spark):
    rows = [_row(i, 1, "PAYMENT", 10.0, name) for i, name in enumerate(["Cb", "Ca", "Cc", "Cé", "Cd"])]
    top = marts.top_accounts(silver_rows(spark, rows), 3).orderBy("rank").collect()
    assert [(r.rank, r.nameOrig) for r in top] == [(1, "Ca"), (2, "Cb"), (3, "Cc")]
    per_day = marts.top_accounts_per_day(silver_rows(spark, ODD), 2).collect()
    assert {(r.day_bucket, r.rank): r.nameOrig for r in per_day}[(1, 1)] == "C2"


def test_late_arrivals_and_label_corrections(spark):
    schema = (
        "step int, type string, amount double, nameOrig string, nameDest string, isFraud int, "
        "ingest_timestamp timestamp"
    )
    l1, l2, l3 = datetime(2026, 2, 2), datetime(2026, 2, 9), datetime(2026, 2, 16)
    rows = [
        (10, "PAYMENT", 1.0, "C1", "M", 0, l1),
        (100, "PAYMENT", 1.0, "C1", "M", 0, l1),
        (30, "PAYMENT", 2.0, "C1", "M", 0, l2),
        (200, "PAYMENT", 2.0, "C1", "M", None, l2),
        (10, "PAYMENT", 1.0, "C1", "M", 1, l3),
        (10, "PAYMENT", 1.0, "C1", "M", 1, l3),
        (None, "PAYMENT", 1.0, "C1", "M", 1, l3),
        (200, "PAYMENT", 2.0, "C1", "M", 0, l3),
    ]
    landed = spark.createDataFrame(rows, schema)
    late = {r.ingest_timestamp: r for r in audit.late_arrivals(landed).collect()}
    assert set(late) == {l2, l3}
    assert late[l2].high_mark == 4 and late[l2].late_rows == 1 and late[l2].reopened_days == [1]
    assert late[l3].high_mark == 8 and late[l3].late_rows == 2 and late[l3].reopened_days == [0]
    fixes = {r.transaction_id: r for r in audit.label_corrections(landed).collect()}
    assert len(fixes) == 2
    firsts = {(r.first_label, r.final_label, r.deliveries) for r in fixes.values()}
    assert firsts == {(0, 1, 2), (None, 0, 2)}


def test_geo_keeps_unknown_zones_and_exact_ids(spark):
    accounts = spark.createDataFrame(
        [("C1", 1), ("C2", 99), ("C3", None), ("M1", 2)], "account_id string, zone_id int"
    )
    zones = spark.createDataFrame(
        [(1, "Z01", "North", "R1", 10), (2, "Z02", "South", "R2", 20)],
        "zone_id int, zone_code string, zone_name string, region string, population bigint",
    )
    rows = [_row(1, 1, "PAYMENT", 1.0, "C1"), _row(2, 1, "PAYMENT", 1.0, "C2"),
            _row(3, 1, "PAYMENT", 1.0, "C3", dest="M1 "), _row(4, 1, "PAYMENT", 1.0, "C9", fraud=None)]
    df = silver_rows(spark, rows)
    got = {r.transaction_id: r for r in geo.enrich_with_geo(df, accounts, zones).collect()}
    assert (got["t1"].orig_zone_id, got["t1"].orig_region, got["t1"].dest_region) == (1, "R1", "R2")
    assert (got["t2"].orig_zone_id, got["t2"].orig_region) == (99, None)
    assert (got["t3"].orig_zone_id, got["t3"].dest_zone_id) == (None, None)
    rates = {r.zone_id: r for r in geo.fraud_rate_by_geo(df, accounts, zones).collect()}
    assert set(rates) == {1, 99, None} and rates[None].transaction_count == 2
    assert sum(r.transaction_count for r in rates.values()) == 4


def test_balance_mismatch_rule(spark):
    rows = [
        ("ok", 1, "CASH_IN", 30.0, "C", 100.0, 70.0, "D", 5.0, 35.0, 0, 0),
        ("floor", 1, "CASH_IN", 300.0, "C", 100.0, 0.0, "D", None, None, 0, 0),
        ("off", 1, "CASH_IN", 30.0, "C", 100.0, 70.5, "D", 5.0, 35.0, 0, 0),
        ("null_side", 1, "CASH_IN", 30.0, "C", 100.0, None, "D", 5.0, 35.0, 0, 0),
        ("null_amount", 1, "CASH_IN", None, "C", None, 0.0, "D", 5.0, None, 0, 0),
    ]
    got = {r.transaction_id for r in audit.balance_mismatch_rows(silver_rows(spark, rows)).collect()}
    assert got == {"off", "null_side"}


def test_dedup_is_idempotent_on_landed_rows(spark):
    landed = spark.createDataFrame(
        [(1, "PAYMENT", 1.0, "C1", "M", 0, datetime(2026, 2, 2)),
         (1, "PAYMENT", 1.0, "C1", "M", 1, datetime(2026, 2, 9)),
         (1, "DEBIT", 1.0, "C1", "M", 1, datetime(2026, 2, 9))],
        "step int, type string, amount double, nameOrig string, nameDest string, isFraud int, "
        "ingest_timestamp timestamp",
    )
    once = refine.silver_rows(landed)
    twice = refine.dedup_by_key(once)
    assert [tuple(r) for r in once.collect()] == [tuple(r) for r in twice.collect()]
    assert once.first().type == "DEBIT"
    report = audit.type_collision_report(landed).first()
    assert report.types == ["DEBIT", "PAYMENT"] and report.kept_type == "DEBIT" and report.row_count == 3


def test_upscale_resume_plan_counts_only_matching_done_entries(spark):
    schema = (
        "log_id bigint, run_id bigint, batch_id int, num_rows bigint, fraud_ratio double, "
        "batch_size bigint, status string"
    )
    rows = [
        (1, 1, 0, 1000, 0.005, 300, "started"),
        (2, 1, 0, 1000, 0.005, 300, "done"),
        (3, 1, 0, 1000, 0.005, 300, "done"),
        (4, 1, 1, 1000, 0.005, 300, "failed"),
        (5, 2, 2, 1000, 0.01, 300, "done"),
        (6, 3, 3, 1000, 0.005, 300, "done"),
    ]
    log = spark.createDataFrame(rows, schema)
    plan = audit.upscale_resume_plan(spark, log, 1000, 0.005, 300).orderBy("batch_id").collect()
    assert [tuple(r) for r in plan] == [(1, 300, 300), (2, 600, 300)]
    done_all = spark.createDataFrame([(i, 1, i, 1000, 0.005, 300, "done") for i in range(4)], schema)
    assert audit.upscale_resume_plan(spark, done_all, 1000, 0.005, 300).count() == 0
    assert audit.upscale_resume_plan(spark, log, 1000, 0.005, 400).count() == 3
