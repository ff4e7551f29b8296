"""Round trips and closeness to fraud against brute force, and corrected figures worked by hand, on rows made up for the tests."""

import random
from datetime import datetime

import numpy as np

from ledgerline.operators import networks, quality, statements, walks
from ledgerline.operators.refine import silver_rows
from ledgerline.schema import TXN_SCHEMA


def payments(rng, count, accounts, hot):
    """Payments in which one account is a party of about half of all."""
    name = lambda: hot if rng.random() < 0.3 else rng.choice(accounts)
    return [(f"t{i}", name(), rng.choice([None, name(), name(), name()]), rng.choice([None, *range(-30, 160)]), float(i)) for i in range(count)]


def trips(rows, start, hours):
    """(end, payments) of every chain that brings the money of ``start`` back."""
    found, chains = [], [(start, 1)]
    while chains:
        last, n = chains.pop()
        for row in rows:
            if row[1] == last[2] and last[3] <= row[3] < start[3] + hours:
                if row[2] == start[1]:
                    found.append((row[3], n + 1))
                if n < 3:
                    chains.append((row, n + 1))
    return found


def test_round_trips_match_all_chains(spark):
    counts = set()
    for seed, accounts in ((1, 6), (3, 40)):
        rows = payments(random.Random(seed), 160, [f"C{i}" for i in range(accounts)], "C0")
        usable = [r for r in rows if r[3] is not None and r[2] not in (None, r[1])]
        want = {r[0]: (min(t for t, _ in found), min(n for _, n in found)) for r in usable if (found := trips(usable, r, 20))}
        got = networks.round_trip_payments(spark.createDataFrame(rows, "transaction_id string, nameOrig string, nameDest string, step int, amount double"), 20).collect()
        assert {r.transaction_id: (r.return_step, r.payment_count) for r in got} == want and len(got) == len(want)
        counts |= {n for _, n in want.values()}
    assert counts == {2, 3, 4}


def test_round_trips_read_the_transactions_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    schema = "transaction_id string, nameOrig string, nameDest string, step int, amount double"
    rows = payments(random.Random(1), 160, [f"C{i}" for i in range(6)], "C0")
    silver = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    assert networks.round_trip_payments(silver, 20).count() and read.value == 2 * len(rows)


def test_closeness_matches_a_dense_solution(spark):
    rng = random.Random(4)
    rows = [(a, b, int(rng.random() < 0.05)) for _, a, b, _, _ in payments(rng, 300, [f"C{i}" for i in range(80)], "C0")]
    rows += [("X1", "X2", 0), ("X2", "X2", 1), ("X3", None, 1), ("X4", "C5", None)]
    linked = [r for r in rows if r[1] not in (None, r[0])]
    names = sorted({a for r in linked for a in r[:2]})
    place = {name: i for i, name in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for a, b, _ in linked:
        links[place[a], place[b]] += 1
        links[place[b], place[a]] += 1
    known = {a for r in linked if r[2] == 1 for a in r[:2]}
    back = np.array([name in known for name in names]) / len(known)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * (links / links.sum(axis=1, keepdims=True)).T, 0.15 * back)
    df = spark.createDataFrame(rows, "nameOrig string, nameDest string, isFraud int")
    got = {r.account_id: r for r in networks.fraud_closeness(df).collect()}
    assert sorted(got) == names and {n for n in names if got[n].known} == known
    assert np.allclose([got[n].closeness for n in names], exact, rtol=1e-3, atol=0) and got["X1"].closeness == 0
    assert abs(sum(r.closeness for r in got.values()) - 1) < 1e-9
    assert networks.fraud_closeness(df.where("isFraud = 0")).count() == 0


def test_a_step_of_a_walk_sends_one_number_per_account(spark):
    pairs = [(0, n) for n in range(1, 40)] + [(n, n + 1) for n in range(1, 39)]
    links = [(a % 3, a, b % 3, b) for one in pairs for a, b in (one, one[::-1])] + [(0, 0, walks.HOME, 0)]
    tiles = walks.packed_tiles(spark.createDataFrame(links, "block int, node long, peer int, other long"), 3)
    assert tiles.count() == len({(block, peer) for block, _, peer, _ in links})
    sent = walks.walked(tiles, spark.createDataFrame([], walks.MAIL), 0.15, 1, None, True)
    # One number for each account that a tile leads to, and two for each account.
    led = {(block, other) for block, _, peer, other in links if peer != walks.HOME}
    assert sum(len(r.numbers) for r in sent.collect()) == 8 * (len(led) + 2 * 40)


def landed(spark, rows):
    """Landed rows from (load day, step, payer, receiver, amount, label)."""
    full = [(step, "PAYMENT", amount, payer, 9.0, None, payee, 0.0, 0.0, fraud, 0, datetime(2026, 2, day), "f") for day, step, payer, payee, amount, fraud in rows]
    types = TXN_SCHEMA.simpleString()[7:-1].replace(":", " ")
    return spark.createDataFrame(full, f"{types}, ingest_timestamp timestamp, source_file string")


def test_corrections_statements_and_restatements(spark):
    rows = landed(spark, [
        (2, 1, "A", "B", 10.0, 0), (3, 1, "A", "B", 11.0, 0), (4, 1, "A", "B", 12.0, 0), (4, 1, "A", "B", 13.0, 0),
        (2, 30, "A", "A", 5.0, 0), (2, None, "B", None, 7.0, 0), (4, 30, "A", "A", 5.0, 1),
    ])
    silver = silver_rows(rows)
    corrected = {r.amount: r.corrected_amount for r in statements.amount_corrections(silver).collect()}
    last = corrected[10.0]
    assert corrected == {10.0: last, 11.0: last} and last in (12.0, 13.0)
    got = {(r.account_id, r.day_bucket): tuple(r[2:]) for r in statements.account_statement(silver).collect()}
    assert got == {
        ("A", 0): (46.0, 0.0, 4, 46.0, 0.0), ("A", 1): (5.0, 5.0, 1, 51.0, 5.0),
        ("B", 0): (0.0, 46.0, 4, 0.0, 46.0), ("B", None): (7.0, 0.0, 1, None, None),
    }
    changed = {r.day_bucket: (r.published_at.day, r.first_count, r.final_count, r.first_fraud_count, r.final_fraud_count) for r in statements.gold_restatements(rows).collect()}
    assert changed == {0: (2, 1, 4, 0, 0), 1: (4, 1, 1, 1, 1), None: (4, 1, 1, 0, 0)}


def test_broken_rules_are_named(spark):
    rows = [("PAYMENT", 1.0, "A", "B"), (None, float("nan"), "A", None), ("payment", -1.0, None, "B")]
    df = spark.createDataFrame(rows, "type string, amount double, nameOrig string, nameDest string")
    assert [r[0] for r in df.select(quality.broken_rules()).collect()] == [
        [], ["accepted_types", "not_null_amount", "not_null_nameDest", "not_null_type"], ["accepted_types", "amount_non_negative", "not_null_nameOrig"],
    ]
