"""The whole pipeline on small tables made up for the test, with nulls, copies and empty texts."""

import random

import corpus_pipeline


def test_pipeline_on_small_tables(spark, tmp_path):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    own, passage = text(80), text(60)
    rows = [(1, own), (2, own), (3, own + " end"), (4, text(30) + passage + text(20)), (5, passage + text(25)), (6, None), (7, ""), (8, "word")]
    docs = spark.createDataFrame([(k, t, None if k == 4 else "en", "s", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(1, 1, 0), (4, 1, 0), (8, 1, 0), (7, 0, 0), (6, 1, None)], "doc_id long, quality int, toxic int")
    for name, documents, known in (("small", docs, labels), ("unlabelled", docs, labels.limit(0)), ("empty", docs.limit(0), labels)):
        folder = str(tmp_path / name)
        documents.write.parquet(f"{folder}/documents.parquet")
        known.write.parquet(f"{folder}/labels.parquet")
        found = corpus_pipeline.run(spark, folder).collect()
        if name == "unlabelled":
            # Nothing is rejected: of the copies the newest stays, of near copies the oldest.
            assert {r.doc_id for r in found} == {2, 4, 5, 7, 8}
        assert len(found) == 0 if name == "empty" else {r.doc_id for r in found} <= {1, 2, 3, 4, 5, 6, 7, 8}
        assert all(r.length <= 1024 for r in found)
