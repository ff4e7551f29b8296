"""Benchmark passages in training documents, found and removed with DataFrame functions only.

The distinct n-grams of the benchmark go to every task as a hash table. Each window of words of each
document is looked up by a 64-bit hash, and a hit is verified on the words themselves. A benchmark
that is too large for one table is looked up in several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import MAX_BROADCAST_BYTES

# Consecutive words that count as a copied passage; shorter items count as a whole.
WINDOW = 10
# Words are runs of ASCII letters and digits and of any other characters beyond ASCII.
MARKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(body, CAPITALS, SMALL), f"[{MARKS}]+"), "")


def benchmark_ngrams(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Each distinct n-gram of the benchmark with its ``hash`` and the ``items`` it occurs in."""
    split = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words(text).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
    grams = split.where(F.size("words") > 0).select("item", "words", size.alias("length"), starts.alias("start"))
    named = grams.select("item", F.slice("words", F.col("start"), F.col("length")).alias("gram"))
    return named.groupBy("gram").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn("hash", F.xxhash64("gram"))


def looked_up(split: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """The windows of ``split`` (``key``, ``digest``, ``words``) that are n-grams of the benchmark, and for
    each text one row without ``start``.

    The hash of an array is that of its elements in turn, so a window needs no array of its own.
    Exploding, looking up and verifying run as one compiled loop, which copies no text for each
    window. The outer form of explode keeps the planner from splitting every text twice.
    """
    word = lambda n: F.get("words", F.col("start") + n)
    hashes = [F.when(F.col("length") == n, F.xxhash64(*[word(i) for i in range(n)])) for n in lengths]
    fits = (F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.size("words"))
    placed = (
        split.withColumn("start", F.explode_outer(F.sequence(F.lit(-1), F.size("words") - 1)))
        .withColumn("length", F.explode_outer(F.array(*map(F.lit, lengths))) if len(lengths) > 1 else F.lit(lengths[0]))
        .withColumn("at", F.when(fits, F.coalesce(*hashes)))
    )
    # An equality of words would become part of the join key and be computed for every window.
    passage = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("length"))
    same = (F.col("at") == F.col("hash")) & (passage <= F.col("gram")) & (passage >= F.col("gram"))
    itself = (F.col("start") == -1) & (F.col("length") == lengths[0])
    start = F.when(F.col("start") >= 0, F.col("start"))
    return placed.join(F.broadcast(grams), same, "left").where(F.col("gram").isNotNull() | itself).select(
        "key", "digest", F.size("words").cast("long").alias("n_words"), start.alias("start"), (start + F.col("length")).alias("end"), "items"
    )


def benchmark_overlap(
    df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = WINDOW, table_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the passages of each document that the benchmark holds as well.

    A passage is ``window`` consecutive words of a benchmark item, or a whole item with fewer words.
    Returns for each row ``key``, ``digest`` (of its text), ``n_words``, ``spans`` (the first word and
    the one after the last of each passage; overlapping and touching ones are joined) and ``items``
    (the ids whose passages occur, sorted as strings). Null and empty texts have no words, and
    items without words occur nowhere. Repeated rows each get their own result, also if only their
    keys are equal. The n-grams are looked up in tables of about ``table_bytes`` at most.
    """
    digest = F.md5(F.coalesce(df[text], F.lit("")).cast("binary"))
    rows = df.select(df[key].alias("key"), digest.alias("digest"), words(df[text]).alias("words"))
    grams = benchmark_ngrams(benchmark, item, item_text, window)
    width = F.octet_length(F.array_join("gram", " ")) + F.octet_length(F.array_join("items", " ")) + 16 * (F.size("gram") + F.size("items") + 4)
    size = grams.agg(F.sum(width.cast("long")).alias("bytes"), F.sort_array(F.collect_set(F.size("gram"))).alias("lengths")).first()
    tables, lengths = (size.bytes or 0) // table_bytes + 1, size.lengths or [window]
    hits = looked_up(rows, grams.where(F.pmod("hash", F.lit(tables)) == 0), lengths)
    for n in range(1, tables):
        more = looked_up(rows, grams.where(F.pmod("hash", F.lit(tables)) == n), lengths)
        hits = hits.unionByName(more.where(F.col("start").isNotNull()))

    # Hits of one document are joined to spans; there are never more than it has words.
    before = Window.partitionBy("key", "digest").orderBy("start", "end")
    gap = F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)) < F.col("start"), F.col("start").isNotNull())
    numbered = hits.withColumn("gap", gap.cast("int")).withColumn("span", F.sum("gap").over(before))
    spans = numbered.groupBy("key", "digest", "span").agg(
        F.max("n_words").alias("n_words"), F.count_if(F.col("start").isNull()).alias("copies"),
        F.min("start").alias("start"), F.max("end").alias("end"), F.flatten(F.collect_set("items")).alias("items"),
    )
    span = F.when(F.col("start").isNotNull(), F.struct("start", "end"))
    found = spans.groupBy("key", "digest").agg(
        F.max("n_words").alias("n_words"), F.sum("copies").cast("int").alias("copies"), F.sort_array(F.collect_list(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    each = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return found.withColumn("copy", each).select(F.col("key").alias(key), "digest", "n_words", "spans", "items")


def hit_words(spans: str = "spans") -> Column:
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def decontaminated(df: DataFrame, overlap: DataFrame, key: str = "doc_id", text: str = "text", whole: bool = False) -> DataFrame:
    """``df`` without the passages in ``overlap``, or with ``whole`` without the documents that hold any.

    A word goes together with the characters between it and the word before. Texts without such
    passages stay as they are, nulls included.
    """
    hit = overlap.where(F.size("spans") > 0).select(F.col(key).alias("_key"), F.col("digest").alias("_digest"), F.col("spans").alias("_spans"))
    hit = hit.dropDuplicates(["_key", "_digest"])
    same = df[key].eqNullSafe(F.col("_key")) & (F.md5(F.coalesce(df[text], F.lit("")).cast("binary")) == F.col("_digest"))
    if whole:
        return df.join(hit, same, "left_anti")
    pieces = F.regexp_extract_all(text, F.lit(f"[{MARKS}]*[^{MARKS}]+"), F.lit(0))
    rest = F.regexp_extract(text, rf"[{MARKS}]*\z", 0)
    inside = lambda i: F.exists("_spans", lambda s: (i >= s["start"]) & (i < s["end"]))
    kept = F.concat(F.array_join(F.filter(pieces, lambda piece, i: ~inside(i)), ""), rest)
    return df.join(hit, same, "left").withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(kept)).select(df.columns)
