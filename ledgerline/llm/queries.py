"""Ready-made queries over a folder of tables: ``documents``, ``pages`` and ``labels``.

Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    cotraining,
    decontamination,
    digest_index,
    filter_audit,
    jaccard_join,
    order_minhash,
    pattern_packing,
    prefix_bpe,
    repeated_passages,
    sequence_matrices,
    token_counts,
    url_rules,
)

# Tokens that fit a training context; longer documents are flagged.
CONTEXT_TOKENS = 2048
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(docs, tokenizer("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl may use each page, by the rule that fits its URL best."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens."""
    docs = table(spark, folder, "documents")
    return pattern_packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted for training."""
    judged = cotraining.judge_documents(table(spark, folder, "documents"), good_labels(spark, folder))
    return judged.select("doc_id", "text_score", "page_score", "score", "accepted")


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """A document is good if its quality is high and it isn't toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return table(spark, folder, "labels").select("doc_id", good.alias("good"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, named by its smallest id."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = table(spark, folder, "documents")
    return prefix_bpe.encode_and_decode(docs, tokenizer("word_bpe_49k.json")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur elsewhere."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_passages.remove_repeats(table(spark, folder, "documents"), length=200).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def repeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of those with the same text stays: the newest.

    The older half of the table is taken as the existing corpus, the rest as new arrivals.
    """
    docs = table(spark, folder, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).scalar()
    return digest_index.repeated_texts(docs, lambda key: key <= middle).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited copy of it."""
    return order_minhash.edited_fingerprints(table(spark, folder, "documents"))


def training_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids with segment lengths and positions."""
    docs = table(spark, folder, "documents")
    return sequence_matrices.packed_matrices(docs, tokenizer("byte_bpe_50k.json"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes, in every order and for each source."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that also stand in a benchmark, and the items they come from."""
    found = decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = decontamination.hit_words()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
