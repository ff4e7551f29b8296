"""Account behaviour, drift of amounts and inferred types, against brute force on rows made up for the tests."""

import random
from datetime import datetime, timedelta
from ledgerline.sources.readers import inferred_types

LANDED = (
    "step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, nameDest string, "
    "oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int, ingest_timestamp timestamp, source_file string, channel string"
)
START = datetime(2026, 2, 1)


def landed_rows(rng, count):
    """Deliveries of a few accounts over ten days; later ones often repeat a transaction with another label."""
    rows = []
    for _ in range(count):
        if rows and rng.random() < 0.4:
            row = list(rng.choice(rows))
            row[9], row[11] = rng.choice([0, 1, None]), row[11] + timedelta(days=rng.randint(0, 3))
        else:
            step, load = rng.choice([None, *range(1, 240)]), START + timedelta(days=rng.randint(0, 9), hours=rng.randint(0, 2))
            dest = rng.choice(["C1", "C2", "M1", None])
            row = [step, rng.choice("AB"), float(rng.randint(1, 9999)), rng.choice(["C1", "C2", "C3"]), 0.0, 0.0, dest, 0.0, 0.0, rng.choice([0, 1]), 0, load, "f", None]
        rows.append(tuple(row))
    return rows


def test_types_inferred_from_all_files(spark):
    files = {
        "a": ['step,"amount",note', '1,"2",', '2,1.0E7,"x, ""y"""', "", "3", "+4,NaN,z,5"],
        "b": ["amount,step,empty,mixed", '"1,234.5",7,,1', " .5 , 8 ,,n/a", '2,9999999999,"",2'],
    }
    lines = [(name, n, line) for name, body in files.items() for n, line in enumerate(body, 1)]
    got = inferred_types(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()
    assert sorted(map(tuple, got)) == [
        ("amount", "string", 2, 6), ("empty", "string", 1, 0), ("mixed", "string", 1, 3), ("note", "string", 1, 2), ("step", "double", 2, 7),
    ]
    clean = [line for line in lines if "234" not in line[2]]
    types = {r.column_name: r.inferred_type for r in inferred_types(spark.createDataFrame(clean, "file_name string, line_no int, line string")).collect()}
    assert types["amount"] == "double"
