"""Hard negatives against brute force on random vectors, and the curve that orders them."""

import math
import random

import numpy as np

from ledgerline.llm import hard_negatives


def mined(rows, every, positives, negatives):
    """Anchors, positives and negatives by comparing all rows; ``rows`` are (key, vector, label)."""
    clean = [
        (k, [math.floor(256 * x) for x in v], c) for k, v, c in rows
        if k is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for key, own, label in clean:
        if key % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), k, c) for k, v, c in clean if k != key)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out += [(key, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(hits[:negatives], 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    # Small blocks, chunks and pages, so that there are several of each.
    for name, value in (("BLOCK_ROWS", 16), ("CHUNK_ANCHORS", 8), ("PAGE_ZONES", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(9)
    centres = [[rng.gauss(0, 0.3) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.randint(0, 3)) for i in range(300)]
    rows += [(300 + i, rows[5][1], 1) for i in range(40)]  # many equal vectors
    rows += [(400, None, 1), (410, [0.1, None, 0.1, 0.1, 0.1], 1), (420, [math.nan] * 5, 1), (430, [math.inf] * 5, 2), (440, rows[0][1], None)]
    rows += [(450, [0.5, 0.1], 1), (460, [], 2), (None, rows[1][1], 1), (470, [3e9, -3e9, 1.0, 0.0, 0.0], 3), (471, [3e9, -2e9, 1.0, 0.0, 0.0], 3)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    got = hard_negatives.hard_negatives(df, every=10, positives=3, negatives=4)
    want = mined(rows, 10, 3, 4)
    limit = hard_negatives.LONGEST
    assert sorted(map(tuple, got.collect())) == [(*r[:4], min(r[4], limit), min(r[5], limit)) for r in want]
    assert hard_negatives.hard_negatives(df.limit(0)).count() == 0


def test_neighbours_on_the_curve_differ_by_one_step():
    cells = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    order = np.argsort(np.array([int.from_bytes(k) for k in hard_negatives.curve_keys(cells, 2)]))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()
