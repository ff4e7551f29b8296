"""Duplicates of whole texts, similar texts and repeated passages, against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from ledgerline.llm import digest_index, jaccard_join, repeated_passages
from pyspark.sql import functions as F

# All texts are random words made up for the tests.
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(rng, count):
    return ["".join(rng.choice("abcdeéF") for _ in range(rng.randint(1, 7))) for _ in range(count)]


def ngrams(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_similar_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)  # so that the texts of an n-gram meet in several blocks
    rng = random.Random(3)
    vocabulary, rows = words(rng, 400), []
    for size in [1, 2, 4, 5, 7, 8, 9, 10, 12, 14, 15, 20, 30, 60, 200] * 2:
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(8):
            text = list(base)
            for _ in range(rng.randint(0, max(1, size // 18))):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n"]).join(text[rng.randint(0, 1) :] or text)))
    # Dissimilar texts that share most of a passage, some with a near copy.
    passage = [rng.choice(vocabulary) for _ in range(60)]
    for _ in range(40):
        text = passage + [rng.choice(vocabulary) for _ in range(rng.randint(8, 40))]
        rows += [(len(rows) + i, " ".join(text[i:])) for i in range(rng.randint(1, 2))]
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "x" * 5000), (9004, rows[5][1]), (9004, rows[5][1])]
    sets, root = [ngrams(t) for _, t in rows], {k: k for k, _ in rows}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if both and 100 * both >= 80 * len(one | sets[j]):
                a, b = sorted((top(rows[i][0]), top(rows[j][0])))
                root[b] = a
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key long")
    got = sorted(map(tuple, jaccard_join.similar_groups(df).collect()))
    assert got == sorted((k, len(s), top(k)) for (k, _), s in zip(rows, sets))


def test_near_copies_are_reported_once_for_each_group():
    # 300 rows in 60 groups, dealt into one block of 200 rows and one of 100; any two may be similar.
    rows = np.arange(300)
    zero = np.zeros(300, "i4")
    table = pa.table({"component": rows % 60, "own": zero, "first": zero, "second": zero})
    starts = (rows == 0) | (rows == 200)
    one, two = jaccard_join.joining_pairs(table, starts, lambda one, two: np.full(len(one), True))
    assert len(one) == 59 + 59 and all((one < 200) == (two < 200))


def test_sketches_pass_all_similar_sets():
    rng = np.random.default_rng(4)
    sets = []
    for size in (5, 40, 900, 2040, 4090, 9000):
        base = rng.integers(0, 2**63, size, "u8")
        sets += [np.unique(np.append(base[rng.integers(0, size // 9 + 1) :], rng.integers(0, 2**63, size // 12, "u8"))) for _ in range(8)]
    size, (one, two) = np.array([len(x) for x in sets]), np.triu_indices(len(sets), 1)
    alike = np.array([jaccard_join.similar(sets[a], sets[b]) for a, b in zip(one, two)])
    for bits in (0.5, 16):
        near = jaccard_join.sketch_test([jaccard_join.parity(x, bits) for x in sets], size)(one, two)
        assert near[alike].all() and near.sum() < 1.5 * alike.sum()
    assert jaccard_join.sketch_test([None, jaccard_join.parity(sets[0])], size[[0, 40]])(np.array([0]), np.array([1])).all()


def test_links_between_groups(spark):
    rng = random.Random(8)
    base = words(rng, 200)
    other = lambda start: base[:start] + words(rng, 12) + base[start + 12 :]
    # Text 9 is similar to 1, but not to 0, the first of its group.
    texts = {0: base[15:], 1: base, 9: base[:-20], 20: other(50), 21: words(rng, 200)}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    sketches = frame([(k, len(ngrams(" ".join(t)))) for k, t in texts.items()], "key long, size int")
    bodies = frame([(k, " ".join(t).encode()) for k, t in texts.items()], "key long, body binary")
    near = frame([(9, 0), (21, 20)], "key long, other long")
    found = jaccard_join.links_between(near, sketches, frame([(1, 0)], "key long, component long"), bodies)
    assert list(map(tuple, found.collect())) == [(9, 1)]


def test_repeated_passages(spark):
    rng = random.Random(5)
    vocabulary = words(rng, 300)
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages, rows = [text(70) for _ in range(4)], []
    for i in range(60):
        own = text(rng.randint(0, 150))
        for _ in range(rng.randint(0, 2)):
            start, at = rng.randint(0, 60), rng.randint(0, len(own))
            own = own[:at] + rng.choice(passages)[start : start + rng.randint(150, 260)] + own[at:]
        rows.append((i, own))
    rows += [(70, None), (71, ""), (72, "a" * 900), (73, "ab" * 400), (74, "é" * 300), (75, "a" * 199), (5, rows[5][1])]
    bodies, seen = [(k, (t or "").encode()) for k, t in rows], Counter()
    for _, body in bodies:
        seen.update(body[i : i + 200] for i in range(len(body) - 199))
    expected = []
    for key, body in bodies:
        covered = bytearray(len(body))
        for i in range(len(body) - 199):
            if seen[body[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, c in zip(body, covered) if not c)
        expected.append((key, len(body), sum(covered), hashlib.sha256(kept).hexdigest()))
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    got = repeated_passages.remove_repeats(df).select("doc_id", "n_bytes", removed, "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert repeated_passages.remove_repeats(df.limit(0)).count() == 0


def test_cut_text_stays_valid():
    text = "aéb".encode()
    assert repeated_passages.without(text, repeated_passages.whole_characters(text, [(2, 3)])) == b"ab"


def test_repeated_texts(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (3, "b"), (None, "c"), (5, None), (6, ""), (7, "A")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for known in (lambda k: k <= 2, lambda k: k < 0, lambda k: k > 0):
        got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in digest_index.repeated_texts(df, known).collect())
        assert got == Counter([
            (1, 2, 2, False), (2, 2, 2, True), (3, 3, 2, False), (3, 3, 2, True),
            (None, None, 1, True), (5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True),
        ])
