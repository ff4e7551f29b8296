"""URL rules, fingerprints and the quality classifier on small made-up rows."""

import hashlib
import random

from ledgerline.llm import cotraining, order_minhash, url_rules
from pyspark.sql import functions as F


def test_url_rules(spark):
    rules = url_rules.rule_table(spark, [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "block")])
    cases = {
        "http://a.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://b.net/": ("b.net", "/", "net/", "block"),
        "https://b.net": ("b.net", "", None, "allow"),
        "x://planet/": ("planet", "/", None, "allow"),
        "http://w.org/fr/1#a": ("w.org", "/fr/1", "org/fr/", "block"),
        "http://w.org?u=/fr/": ("w.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in cases] * 2, "url string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)


def test_fingerprints(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(n)) for n in (0, 1, 2, 7, 300, 400, 500, 600)]
    texts += [texts[-1], None, "é" * 50]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in order_minhash.edited_fingerprints(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        tail = len(text) // 4
        edited = text[: len(text) - tail] + after[:tail]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[7].fingerprint == got[8].fingerprint and got[7].near_next == 1.0
    assert all(got[i].near_edited > got[i].near_next for i in (4, 5, 6))


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(4)
    plain, rude = ["sun", "rain", "tree", "road", "lake", "bird"], ["awful", "nasty"]
    rows = []
    for i in range(900):
        bad = i % 4 == 0
        text = [rng.choice(plain) for _ in range(40)] + ([rng.choice(rude)] if bad else [])
        rows.append((i, " ".join(text), "s1", None if i % 7 else "en", not bad))
    rows += [(900, None, None, None, True), (901, "", "s1", "en", True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, truth boolean")
    labels = df.where("doc_id < 600").select("doc_id", F.col("truth").alias("good"))
    judged = cotraining.judge_documents(df, labels)
    assert judged.count() == len(rows)
    new = judged.where("doc_id between 600 and 899")
    assert new.where(F.col("accepted") == F.col("truth")).count() >= 0.95 * 300
    nothing = cotraining.judge_documents(df, labels.limit(0))
    assert nothing.where("accepted").count() == len(rows)
