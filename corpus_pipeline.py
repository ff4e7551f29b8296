"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept. All but the last return the columns of the
documents table; the last says where each piece of each document goes in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import cotraining, digest_index, jaccard_join, pattern_packing, queries, repeated_passages
from ledgerline.session import staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects as poor or toxic."""
    judged = cotraining.judge_documents(docs, queries.good_labels(spark, sf_dir))
    return judged.where("accepted").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id."""
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).scalar()
    judged = digest_index.repeated_texts(docs, lambda key: key <= middle)
    digest = F.hex(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    name = F.concat_ws("-", F.col("doc_id").cast("string"))
    kept = judged.where("kept").select(F.concat(F.hex("digest"), name).alias("_copy"))
    # A row that was delivered twice has the same id and text, and stays once.
    return (
        docs.withColumn("_copy", F.concat(digest, name))
        .join(kept, "_copy", "left_semi")
        .dropDuplicates(["_copy"])
        .select(docs.columns)
    )


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    groups = jaccard_join.similar_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere; documents stay with the rest."""
    found = repeated_passages.remove_repeats(docs).where(F.size("spans") > 0)
    spans = found.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "spans").dropDuplicates(["_id", "_tag"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.hash(F.coalesce("text", F.lit(""))) == F.col("_tag"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(repeated_passages.text_without("text", "spans"))
    cut = docs.join(spans, same, "left").withColumn("text", text)
    n_chars = F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    return pattern_packing.pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("suffix-array dedup", documents_without_repeats),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is stored in between."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
