"""Fingerprints of texts that follow their edit distance: Order MinHash in DataFrame functions.

A text is a series of k-mers of words. Numbering the occurrences of equal k-mers makes them
distinct, so repeated passages count. Each slot of the fingerprint picks the k-mers that are
smallest under its hash orders, keeps them in text order, and hashes that tuple. Two texts agree
in a slot only if the same k-mers were picked and stand in the same order.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words in a k-mer; a longer run of letters counts as several words of this many characters.
WORDS = 3
WORD_CHARS = 16
SLOTS = 32
# A smallest k-mer carries its position in the low bits, beside 34 bits of its hash. The longest text
# that a column can hold has fewer words than positions.
POSITION_BITS = 30
# Neighbouring documents are found within ranges of keys of about this many documents.
RANGE_ROWS = 500
MAX_RANGES = 16_000
# Characters of text in one task: its k-mers then take some 100 MB and are sorted in memory.
TASK_CHARS = 4_000_000


def kmer_hashes(text: Column) -> Column:
    """The hash of the k-mer that starts at each word; the last ones are shorter."""
    words = F.regexp_extract_all(text, F.lit(rf"\S{{1,{WORD_CHARS}}}"), F.lit(0))
    later = [lambda w, n=n: F.slice(w, n + 1, F.greatest(F.size(w) - n, F.lit(0))) for n in range(1, WORDS)]
    zipped = F.arrays_zip(words.alias("w0"), *[f(words).alias(f"w{n + 1}") for n, f in enumerate(later)])
    return F.transform(zipped, lambda z: F.xxhash64(z))


def orders(slots: int) -> list[tuple[int, int]]:
    """Two fixed random hash orders for each slot."""
    draw = random.Random(7)
    return [(draw.getrandbits(64) - 2**63, draw.getrandbits(64) - 2**63) for _ in range(slots)]


def slot_hash(one: str, two: str) -> Column:
    """The hash of a slot's two smallest k-mers in text order."""
    mask = F.lit((1 << POSITION_BITS) - 1)
    hashes = [F.shiftrightunsigned(c, POSITION_BITS) for c in (one, two)]
    ordered = F.col(one).bitwiseAND(mask) <= F.col(two).bitwiseAND(mask)
    return F.when(ordered, F.xxhash64(*hashes)).otherwise(F.xxhash64(*hashes[::-1])).bitwiseAND(F.lit(0xFFFFFFFF))


def order_minhash(texts: DataFrame, keys: list[str], text: str, slots: int = SLOTS) -> DataFrame:
    """The columns ``keys`` and ``slots``, an array of hashes, for each text with any word.

    ``keys`` must identify the rows. If ``texts`` is already partitioned by some of them, no
    further shuffle takes place.
    """
    kmers = texts.select(*keys, F.posexplode(kmer_hashes(F.col(text))).alias("position", "kmer"))
    same = Window.partitionBy(*keys, "kmer").orderBy("position")
    marked = kmers.select(
        *keys,
        F.xxhash64("kmer", F.row_number().over(same)).alias("hash"),
        F.least("position", F.lit((1 << POSITION_BITS) - 1)).cast("long").alias("position"),
    )
    top = F.lit(-(1 << POSITION_BITS))
    smallest = [
        F.min(F.col("hash").bitwiseXOR(F.lit(seed)).bitwiseAND(top).bitwiseOR(F.col("position"))).alias(f"{side}{n}")
        for n, pair in enumerate(orders(slots))
        for side, seed in zip("ab", pair)
    ]
    found = marked.groupBy(*keys).agg(*smallest)
    return found.select(*keys, F.array(*[slot_hash(f"a{n}", f"b{n}") for n in range(slots)]).alias("slots"))


def likeness(one: Column, two: Column) -> Column:
    """The share of slots in which two fingerprints agree; texts without words are all alike."""
    agree = F.size(F.filter(F.zip_with(one, two, lambda a, b: a == b), lambda x: x))
    return F.when(one.isNull() & two.isNull(), 1.0).when(one.isNull() | two.isNull(), 0.0).otherwise(agree / F.size(one))


def as_string(slots: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each slot; empty without words."""
    return F.coalesce(F.array_join(F.transform(slots, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), ""), F.lit(""))


def with_neighbours(df: DataFrame) -> DataFrame:
    """Deal out rows with ``key`` and ``text`` so that each stands beside the next by key.

    Adds ``range``, ``rank`` (order within it), ``guest`` and ``next_text``. The first row of a
    range is also a guest at the end of the range before, and the very first at the very end.
    """
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.length("text").cast("long")).alias("chars")).first()
    ranges = max(1, min(MAX_RANGES, size.rows // RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts, cut_list = F.col("cuts"), df.agg(F.percentile_approx("key", shares, 4 * MAX_RANGES)).scalar()
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(MAX_RANGES.bit_length()))])

    def further(at: Column, step: Column) -> Column:
        return F.when((at + step <= F.size(cuts)) & (F.get(cuts, at + step - 1) <= F.col("key")), at + step).otherwise(at)

    ranged = df.withColumn("cuts", cut_list).withColumn("range", F.reduce(steps, F.lit(0), further)).drop("cuts")
    # One row for each range, so a single task and a broadcast hold them.
    all_firsts = Window.orderBy("range")
    whole = all_firsts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = (
        ranged.groupBy("range").agg(F.min("key").alias("key"))
        .select("key", F.coalesce(F.lag("range").over(all_firsts), F.max("range").over(whole)).alias("host"))
    )
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))
    placed = (
        ranged.join(F.broadcast(firsts), "key", "left")
        .withColumn("place", F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest))))
        .select("key", "text", F.coalesce("place.range", F.lit(0)).alias("range"), "place.guest")
        .repartition((size.chars or 0) // TASK_CHARS + 1, "range")
    )
    order = Window.partitionBy("range").orderBy("guest", "key", F.xxhash64("text"))
    return placed.select("*", F.row_number().over(order).alias("rank"), F.lead("text").over(order).alias("next_text"))


def edited_fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each whole text, and the same text with its last quarter replaced.

    The last ``floor(n_chars / 4)`` code points give way to the first as many of the next
    document by ``key`` (after the last one: the first). Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited and to the next text). Null counts as the empty text, whose
    fingerprint is empty; a null key comes first. Rows with equal keys are ordered by a hash of
    their text. ``key`` must be an integer column.
    """
    lowest = F.lit(-(2**63))
    rows = df.select(F.coalesce(df[key].cast("long"), lowest).alias("key"), F.coalesce(df[text], F.lit("")).alias("text"))
    placed = with_neighbours(rows).withColumn("n_chars", F.length("text").cast("long"))
    tail = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - tail).cast("int")), F.substring("next_text", F.lit(1), tail))
    base = placed.withColumn("edited", edited)
    ids = ["range", "rank"]
    versions = F.when(F.col("guest"), F.array("text")).otherwise(F.array("text", "edited"))
    both = base.select(*ids, F.posexplode(versions).alias("version", "text"))
    # The two versions of a text are texts of their own, with even and odd numbers.
    slots = order_minhash(both.select("range", (F.col("rank") * 2 + F.col("version")).alias("number"), "text"), ["range", "number"], "text")
    pairs = slots.groupBy("range", F.floor(F.col("number") / 2).cast("int").alias("rank")).agg(
        F.max(F.when(F.col("number") % 2 == 0, F.col("slots"))).alias("own"),
        F.max(F.when(F.col("number") % 2 == 1, F.col("slots"))).alias("changed"),
    )
    facts = base.select(*ids, "guest", "key", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    after = Window.partitionBy("range").orderBy("rank")
    return (
        facts.join(pairs, ids, "left")
        .withColumn("following", F.lead("own").over(after))
        .where(~F.col("guest"))
        .select(
            F.when(F.col("key") != lowest, F.col("key")).alias(key), "n_chars", "edited_sha256",
            as_string(F.col("own")).alias("fingerprint"), as_string(F.col("changed")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )
