"""Benchmark passages and the filter audit, against brute force on texts made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from ledgerline.llm import decontamination, filter_audit

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def found_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def leaks(docs, items, window):
    """The number of words and the words hit and items found, for each document."""
    out = []
    for key, text in docs:
        words, hit, named = found_words(text), set(), set()
        for item, item_text in items:
            its = found_words(item_text)
            n = min(window, len(its))
            for i in range(len(its) - n + 1 if its else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == its[i : i + n]:
                        hit.update(range(j, j + n))
                        named.add(str(item))
        out.append((key, len(words), len(hit), sorted(named)))
    return out


def test_benchmark_overlap(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abÉé1Z") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(i, text(rng.randint(1, 12))) for i in range(20)] + [(20, None), (21, "?!"), (3, text(9)), (22, "one two")]
    docs = [(i, text(rng.randint(0, 40)) + (rng.choice(items)[1] or "") * (i % 3) + text(5)) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "..."), (63, "One,TWO"), (63, "One,TWO"), (63, "two"), (None, "one two"), (64, "one two " * 300)]
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, items string, key int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for table_bytes in (1 << 20, 500):  # the second needs several tables
        overlap = decontamination.benchmark_overlap(df, benchmark, window=5, table_bytes=table_bytes)
        hit = decontamination.hit_words()
        got = [tuple(r) for r in overlap.select("doc_id", "n_words", hit, "items").collect()]
        assert sorted(got, key=str) == sorted(leaks(docs, items, 5), key=str)
    clean = {r.doc_id: r.text for r in decontamination.decontaminated(df, overlap).where("doc_id in (60, 62, 64)").collect()}
    assert clean == {60: None, 62: "...", 64: " "}
    whole = decontamination.decontaminated(df, overlap, whole=True)
    assert whole.count() == sum(not hit for _, _, hit, _ in leaks(docs, items, 5))
    assert decontamination.benchmark_overlap(df, benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert decontamination.benchmark_overlap(df.limit(0), benchmark).count() == 0


def audited(docs, labels):
    """Apply the filters one after the other, in every order."""
    first, fails = {}, {}
    for key, text, _ in docs:
        first[text or ""] = min(key, first.get(text or "", key))
    for key, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < key,
        }
        fails[key] = {c for c, failed in tests.items() if failed}
    out, total = {}, Counter()
    for part in {p or "" for _, _, p in docs}:
        keys = [k for k, _, p in docs if (p or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = list(keys)
            for step, c in enumerate(order, 1):
                gone = [k for k in left if c in fails[k]]
                left = [k for k in left if c not in fails[k]]
                failing = [k for k in keys if c in fails[k]]
                marks = [sum(labels.get(k, (0, 0))[i] == 1 for k in gone) for i in (0, 1)]
                out[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(fails[k] == {c} for k in keys), *marks)
                total[part, c] += len(gone)
    return sorted((*place, *row, total[place[0], place[1][place[2] - 1]]) for place, row in out.items())


def test_filter_audit_in_every_order(spark):
    rng = random.Random(6)
    docs = []
    for i in range(120):
        words = [rng.choice(["ab", "cd", "éf", "g"]) + str(rng.randint(0, rng.choice([9, 400]))) for _ in range(rng.choice([20, 199, 200, 260]))]
        text = " ".join(words) + rng.choice(["", "$", "", "ABCDEFGHIJKLMNOPQRST" * 3])
        docs.append((i, text if rng.random() < 0.7 or not docs else rng.choice(docs)[1], rng.choice(["s1", "s2", None])))
    docs += [(200, None, "s1"), (201, "", "s1"), (202, " \n", "")]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 120, 2)}
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, part int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, filter_audit.audit_filters(df, marks).collect()))
    assert got == audited(docs, labels)
    assert filter_audit.audit_filters(df.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(df, marks.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_fair_shares_of_a_known_game():
    # The first filter removes 6 documents, the second the same 6 and 4 more, the third nothing.
    removed = [0, 6, 10, 10, 0, 6, 10, 10]
    assert [sum(w * v for w, v in zip(row, removed)) for row in filter_audit.shapley_weights(3)] == [18, 42, 0]
