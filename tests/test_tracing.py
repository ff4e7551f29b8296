"""Cash-outs after transfers, linked accounts and transaction versions on rows made up for the tests."""

from ledgerline.operators import tracing

SILVER = "transaction_id string, type string, step int, amount double, nameOrig string, nameDest string, isFraud int"


def test_cashouts_count_for_every_transfer_whose_hours_hold_them(spark):
    rows = [
        ("t1", "TRANSFER", 10, 50.0, "Ca", "Cb", 0),
        ("t2", "TRANSFER", 12, 20.0, "Ca", "Cb", 0),
        ("t3", "TRANSFER", None, 5.0, "Ca", "Cb", 0),
        ("t4", "TRANSFER", 10, 5.0, "Ca", None, 0),
        ("t5", "transfer", 10, 5.0, "Ca", "Cb", 0),
        ("o1", "CASH_OUT", 10, 1.0, "Cb", "Cz", 0),
        ("o2", "CASH_OUT", 12, 2.0, "Cb", "Cz", 0),
        ("o3", "CASH_OUT", 13, 4.0, "Cb", "Cz", 0),
        ("o4", "CASH_OUT", 11, 8.0, "Cb ", "Cz", 0),
        ("o5", "CASH_OUT", None, 8.0, "Cb", "Cz", 0),
    ]
    traced = tracing.transfer_cashout_trace(spark.createDataFrame(rows, SILVER), hours=3)
    got = {r.transaction_id: (r.cashout_count, r.cashout_amount, r.first_cashout_step) for r in traced.collect()}
    assert got == {"t1": (2, 3.0, 10), "t2": (2, 6.0, 12), "t3": (0, 0.0, None), "t4": (0, 0.0, None)}


def test_fraud_links_accounts_through_others(spark):
    pairs = [("C5", "C4"), ("C3", "C4"), ("C3", "C2"), ("C3", "C2"), ("C8", None), ("C9", "C9"), ("C7", "C2 ")]
    rows = [(str(i), "TRANSFER", 1, 1.0, one, two, 1) for i, (one, two) in enumerate(pairs)]
    rows.append(("x", "TRANSFER", 1, 1.0, "C8", "C9", 0))
    got = sorted(map(tuple, tracing.fraud_account_groups(spark.createDataFrame(rows, SILVER)).collect()))
    ring = [(c, "C2", 4, 4, 4.0) for c in ("C2", "C3", "C4", "C5")]
    assert got == sorted([*ring, ("C2 ", "C2 ", 2, 1, 1.0), ("C7", "C2 ", 2, 1, 1.0), ("C8", "C8", 1, 1, 1.0), ("C9", "C9", 1, 1, 1.0)])
