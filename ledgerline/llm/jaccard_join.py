"""An exact similarity join of texts by their word n-grams.

Two sets of n-grams whose Jaccard similarity is at least 0.8 differ in at most a ninth of their
joint size. The join deals the universe of n-grams into more segments than that, so similar sets
agree on whole segments: equal subsets are found by one hash. Sets are compared within size bands
that fix the number of segments. The allocation follows the cost:

* sets of up to 8 n-grams differ in one at most, so they are indexed whole and with each n-gram
  left out once;
* larger sets are indexed by their segments, a few more than needed. These spares let a set leave
  out its empty segments, which would match too many others.

Each text is compared with the first one that shares a signature. A passage that many dissimilar
texts hold would make all further pairs of a signature too many. Texts that still share signatures
across groups are therefore dealt into the finest segments, one for each n-gram. Similar sets differ
in at most a fifth of either, so each is indexed by that many of its n-grams and one more, and the
allocation takes those that are rarest in the corpus. Near copies of one text that aren't similar to
each other still share most of these, so pairs of texts are never written out. The texts of an n-gram
meet in blocks of bounded size, where a few machine words each tell which groups can hold similar texts
at all. The texts of such groups then meet once, whole, and each block reports only the links that join
two groups. Neither step returns more rows than it reads, however large a family of near copies is.

The first candidates pass two cheap tests that no similar pair fails, one on the sizes of their sets and
one on histograms of their n-grams. They are then verified on the n-grams themselves, and similar texts
joined into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices
from ledgerline.llm.repeated_passages import BYTE_NAMES, joined
from ledgerline.operators.links import components
from ledgerline.session import broadcast_if_small, checkpoint, staged

# Words in an n-gram.
WORDS = 5
# Sets up to this size differ in at most one n-gram if they are similar.
SMALL = 8
# The largest size of a band over its smallest.
BAND = 1.5
# N-grams are counted in this many bins to tell common ones from rare ones.
BINS = 1 << 18
# The fewest bits of a parity sketch, as a power of two.
PARITY_POWER = 10
# Texts with one n-gram that meet in one block, and n-grams of the whole texts that do.
BLOCK_TEXTS = 1024
BLOCK_NGRAMS = 1 << 20
LOWER = np.arange(256, dtype="u1")
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=4)
def powers(count: int) -> np.ndarray:
    """Powers of an odd number, so that the place of a byte in its word matters."""
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, 0x5851F42D4C957F2D, "u8")), dtype="u8")


def ngrams(text: bytes) -> np.ndarray:
    """The distinct hashed n-grams of a text, sorted; its whole words if they are fewer."""
    letters = LOWER[np.frombuffer(text, "u1")]
    inside = np.concatenate([[False], ~SPACE[letters], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, "u8")
    size, letters, start = end - start, letters[start[0] :], start - start[0]
    place = np.arange(len(letters)) - np.repeat(start, np.diff(np.append(start, len(letters))))
    longest = 1 << int(size.max()).bit_length()
    worth = np.where(SPACE[letters], np.uint64(0), BYTE_NAMES[letters] * powers(longest)[np.minimum(place, longest - 1)])
    words = np.add.reduceat(worth, start)
    found = words[: max(1, len(words) - WORDS + 1)]
    for n in range(1, min(WORDS, len(words))):
        found = joined(found, words[n : n + len(found)], n)
    return np.unique(found)


@lru_cache(maxsize=None)
def band(number: int) -> tuple[int, int]:
    """The smallest and largest set size of a band."""
    if number == 0:
        return 1, SMALL
    low = band(number - 1)[1] + 1
    return low, int(low * BAND)


@lru_cache(maxsize=100_000)
def bands(size: int) -> tuple[int, ...]:
    """The band of a set and, if it holds larger sets that can be similar, the next one."""
    number = 0
    while band(number)[1] < size:
        number += 1
    return (number, number + 1) if size * 5 // 4 > band(number)[1] else (number,)


@lru_cache(maxsize=None)
def segments(number: int) -> tuple[int, int]:
    """How many segments a band has, and how many of them are spare."""
    low, high = band(number)
    needed, smallest = 2 * high // 9 + 1, low * 4 // 5
    empty = needed * exp(-smallest / needed)
    spare = ceil(empty + 3 * sqrt(empty) + 1)
    return needed + spare, spare


def signatures(grams: np.ndarray) -> np.ndarray:
    """Hashes of which two similar sets share at least one."""
    size, out = len(grams), []
    worth = joined(grams, np.uint64(0), 77)
    for number in bands(size) if size else ():
        if number == 0:
            total = worth.sum(dtype="u8")
            out.append(joined(np.append(total, total - worth), np.uint64(0), 0))
            continue
        count, spare = segments(number)
        # Enough for the largest difference that this set can have from one in this band.
        used = min(count, (size + min(size * 5 // 4, band(number)[1])) // 9 + 1 + spare)
        segment = (joined(grams, np.uint64(0), number) >> np.uint64(33)).astype("i8") % count
        order = np.argsort(segment)
        segment, own = segment[order], worth[order]
        first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        names, sums = segment[first], np.add.reduceat(own, first)
        names, sums = names[names < used], sums[names < used]
        if used - len(names) > spare:  # more empty segments than spares: they count as well
            empty = np.setdiff1d(np.arange(used), names)
            names, sums = np.append(names, empty), np.append(sums, np.zeros(len(empty), "u8"))
        out.append(joined(sums, np.full(len(sums), number, "u8"), names + 1))
    return np.concatenate(out) if out else np.zeros(0, "u8")


def bins(grams: np.ndarray) -> np.ndarray:
    return (joined(grams, np.uint64(0), 79) >> np.uint64(33)).astype("i8") % BINS


def histogram(grams: np.ndarray) -> bytes | None:
    """How many n-grams fall in each bin, with four to eight n-grams for a bin on average."""
    bins = 1 << max(3, (len(grams) // 8).bit_length())
    counts = np.bincount((joined(grams, np.uint64(0), 78) >> np.uint64(33)).astype("i8") % bins, minlength=bins)
    return counts.astype("u1").tobytes() if counts.max() < 256 else None


def may_be_similar(one: bytes, two: bytes) -> bool:
    """Whether two histograms allow a Jaccard similarity of 0.8.

    Similar sets differ in at most a ninth of their joint size, and histograms never differ in
    more than the sets do.
    """
    bins = min(len(one), len(two))
    one, two = (np.frombuffer(x, "u1").reshape(-1, bins).sum(axis=0, dtype="i8") for x in (one, two))
    return 9 * np.abs(one - two).sum() <= one.sum() + two.sum()


def parity(grams: np.ndarray, bits: float = 0.5) -> bytes:
    """For each of a number of bins, whether it holds an odd number of n-grams.

    An n-gram that only one of two sets has turns one bit, so the sketches never differ in more bits
    than the sets do in n-grams. There are at least ``bits`` bins for an n-gram. Their number is a power
    of two, so that a long sketch can be folded to the length of a short one.
    """
    count = 1 << max(PARITY_POWER, int(len(grams) * bits).bit_length())
    odd = np.bincount((joined(grams, np.uint64(0), 80) >> np.uint64(33)).astype("i8") % count, minlength=count) & 1
    return np.packbits(odd.astype("u1")).tobytes()


def sketch_test(sketches: list[bytes | None], size: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test of which pairs of rows can be similar, by their set sizes and parity sketches.

    Pairs are compared at the shortest length first. Rows without a sketch can be similar to any other.
    """
    width, size = np.array([len(x or b"") for x in sketches]), size.astype("i8")
    levels, rows, folded = [], np.zeros(0, "i8"), np.zeros((0, 1), "u8")
    for length in np.unique(width[width > 0])[::-1]:
        own = np.flatnonzero(width == length)
        new = np.frombuffer(b"".join(sketches[i] for i in own), "u8").reshape(len(own), -1)
        if len(rows):
            new = np.concatenate([np.bitwise_xor.reduce(folded.reshape(len(rows), -1, new.shape[1]), axis=1), new])
        rows, folded, place = np.append(rows, own), new, np.zeros(len(width), "i8")
        place[rows] = np.arange(len(rows))
        levels.insert(0, (length, place, folded))

    def near(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        both, shorter = size[one] + size[two], np.minimum(width[one], width[two])
        found = (5 * np.minimum(size[one], size[two]) >= 4 * np.maximum(size[one], size[two])) | (shorter == 0)
        for length, place, folded in levels:
            left = np.flatnonzero(found & (shorter >= length))
            differ = np.bitwise_count(folded[place[one[left]]] ^ folded[place[two[left]]]).sum(axis=1, dtype="i8")
            found[left] = 9 * differ <= both[left]
        return found

    return near


def similar(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two sets have a Jaccard similarity of at least 0.8."""
    if 5 * min(len(one), len(two)) < 4 * max(len(one), len(two)):
        return False
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= 80 * (len(one) + len(two) - both)


def indexed(texts: DataFrame) -> DataFrame:
    """A row for each signature of each text, and one for the text itself.

    ``size`` is the set's size in the text's own row, and -1 in the others. Only the text's own
    row has its ``histogram`` and ``parity``.
    """

    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            owner, sizes, found, histograms, parities = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                grams = ngrams(text.as_py())
                histograms.append(histogram(grams))
                parities.append(parity(grams))
                marks = signatures(grams)
                owner.append(np.full(len(marks) + 1, i))
                sizes.append(np.append(np.full(len(marks), -1), len(grams)))
                found.append(np.append(marks, np.uint64(i)))
            owner, sizes, found = (np.concatenate(x) if x else np.zeros(0, "i8") for x in (owner, sizes, found))
            keys = batch.column(0).take(pa.array(owner, pa.int64()))
            own = pa.array(owner, pa.int64(), mask=sizes < 0)
            sketches = [pa.array(x, pa.binary()).take(own) for x in (histograms, parities)]
            columns = [keys, pa.array(found.astype("i8")), pa.array(sizes.astype("i4")), *sketches]
            return pa.RecordBatch.from_arrays(columns, ["key", "signature", "size", "histogram", "parity"])

        return run

    rows = map_slices(texts, make, "key long, signature long, size int, histogram binary, parity binary")
    return rows.withColumn("signature", F.when(F.col("size") >= 0, F.xxhash64("key")).otherwise(F.col("signature")))


def commonness(texts: DataFrame) -> np.ndarray:
    """For each bin of n-grams, the magnitude of its count over all texts.

    Every task reports only the bins that stand out in it; the others count as rare. There are at
    most ``BINS`` rows in the result, whatever the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS, "i8")
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, bins(ngrams(text.as_py())), 1)
        found = np.flatnonzero(counts > 3 + 2 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bin", "texts"])

    rows = texts.select("body").mapInArrow(run, "bin long, texts long").groupBy("bin").agg(F.sum("texts").alias("texts"))
    found = rows.toPandas()
    magnitude = np.zeros(BINS, "u1")
    magnitude[found["bin"].to_numpy("i8")] = np.log2(found["texts"].to_numpy("f8")).astype("u1")
    return magnitude


def rarest(grams: np.ndarray, magnitude: np.ndarray) -> np.ndarray:
    """The rarest n-grams of a set, of which two similar sets share at least one."""
    return grams[np.lexsort((grams, magnitude[bins(grams)]))[: len(grams) // 5 + 1]]


def rare_ngrams(texts: DataFrame) -> DataFrame:
    """The rarest n-grams of each text: ``key`` and ``gram``."""
    magnitude = commonness(texts)

    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [rarest(ngrams(text.as_py()), magnitude) for text in batch.column(1)]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            grams = np.concatenate(found) if found else np.zeros(0, "u8")
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(grams.astype("i8"))], ["key", "gram"])

        return run

    return map_slices(texts, make, "key long, gram long")


def joining_pairs(
    table: pa.Table,
    starts: np.ndarray,
    near: Callable[[np.ndarray, np.ndarray], np.ndarray],
    linked: Callable[[int, int], bool] = lambda one, two: True,
) -> np.ndarray:
    """Pairs of rows that join the groups of each block, as two rows of numbers.

    ``starts`` marks the first row of each block. A block holds one part of the texts that meet, or two
    that are compared with each other. All blocks are gone through together: each row meets the next
    one, then the one after that, and so on. Groups that a pair has joined aren't compared any more, so
    there are always fewer pairs than groups.
    """
    block = np.cumsum(starts)
    component, own, first, second = (table.column(c).to_numpy() for c in ("component", "own", "first", "second"))
    order = np.lexsort((component, block))
    group = np.empty(len(order), "i8")
    group[order] = np.cumsum(np.append(True, (np.diff(component[order]) != 0) | (np.diff(block[order]) != 0)))
    found, step = [], 1
    while len(one := np.flatnonzero(block[step:] == block[:-step])):
        two = one + step
        wanted = (group[one] != group[two]) & ((own[one] != own[two]) == (first[one] != second[one]))
        one, two = one[wanted], two[wanted]
        close = near(one, two)
        for a, b in zip(one[close].tolist(), two[close].tolist()):
            if group[a] != group[b] and linked(a, b):
                found.append((a, b))
                group[group == group[b]] = group[a]
        step += 1
    return np.array(found, "i8").reshape(-1, 2).T


def met_in_blocks(rows: DataFrame, by: str, columns: list[str], meet: Callable[[pa.Table, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (``key``, ``other``) that ``meet`` finds between rows with the same value of ``by``.

    The rows of a value are dealt into ``parts`` by a hash of their key, and each two parts meet in a block
    of their own.
    """
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = [by, "first", "second"]
    blocks = met.select(by, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", *columns)

    def links(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        one, two = meet(table, starts)
        found = np.unique(np.stack([np.maximum(one, two), np.minimum(one, two)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["key", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table]).combine_chunks()
            values = [table.column(c).to_numpy() for c in place]
            starts = np.append(True, np.any([c[1:] != c[:-1] for c in values], axis=0))
            last = int(np.flatnonzero(starts)[-1])  # the next batch may continue this block
            if last:
                yield links(table.slice(0, last), starts[:last])
            waiting = table.slice(last)
        if waiting is not None:
            yield links(waiting, np.arange(len(waiting)) == 0)

    return blocks.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "key long, other long").distinct()


def near_groups(rare: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links between groups that may hold similar texts: ``key`` and ``other`` are their components.

    ``rare`` has ``key`` and ``gram`` with the ``component`` and the number of ``rows`` of the n-gram, and
    ``sketches`` the ``size`` and ``parity`` of each text's set. Any two groups with similar texts are
    linked, directly or through others.
    """

    def meet(table: pa.Table, starts: np.ndarray) -> np.ndarray:
        near = sketch_test(table.column("parity").to_pylist(), table.column("size").to_numpy())
        return table.column("component").to_numpy()[joining_pairs(table, starts, near)]

    rows = rare.join(sketches, "key").withColumn("parts", F.ceil(F.col("rows") / BLOCK_TEXTS).cast("int"))
    return met_in_blocks(rows, "gram", ["component", "size", "parity"], meet)


def links_between(near: DataFrame, sketches: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of similar texts (``key``, ``other``) that join all groups with similar texts.

    ``near`` links the groups to be compared. One text of several equal ones in a group is enough.
    """
    families = components(near).select(F.explode(F.array("key", "component")).alias("component"), F.col("component").alias("family")).distinct()
    placed = sketches.select("key", "size").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    members = checkpoint(placed.join(broadcast_if_small(families), "component"))
    parts = members.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("parts"))
    members = members.join(broadcast_if_small(parts), "family").drop("size")
    rows = texts.join(broadcast_if_small(members), "key").withColumn("digest", F.sha2("body", 256)).dropDuplicates(["component", "digest"])

    def meet(table: pa.Table, starts: np.ndarray) -> np.ndarray:
        sets = [ngrams(text.as_py()) for text in table.column("body")]
        near = sketch_test([parity(grams, 16) for grams in sets], np.array([len(grams) for grams in sets]))
        pairs = joining_pairs(table, starts, near, lambda one, two: similar(sets[one], sets[two]))
        return table.column("key").to_numpy()[pairs]

    return met_in_blocks(rows, "family", ["key", "component", "body"], meet)


def near_in_content(pairs: DataFrame, histograms: DataFrame) -> DataFrame:
    """The pairs (``key``, ``other``) whose histograms allow them to be similar."""
    others = histograms.select(F.col("key").alias("other"), F.col("histogram").alias("other_histogram"))
    both = pairs.select("key", "other").join(histograms, "key").join(others, "other")

    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            both = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            keep = [one is None or two is None or may_be_similar(one, two) for one, two in both]
            return batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

        return run

    return map_slices(both.select("key", "other", "histogram", "other_histogram"), make, "key long, other long", 4096)


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``key``, ``other``) whose texts are similar."""
    wanted = pairs.select("key").union(pairs.select("other")).distinct()
    texts = staged(texts.join(broadcast_if_small(wanted), "key", "left_semi"), "candidates")
    one = pairs.select("key", "other").join(texts, "key")
    both = one.join(texts.select(F.col("key").alias("other"), F.col("body").alias("other_body")), "other")

    def make():
        last: list = [None, None]  # many pairs in a row have the same other text

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = one.as_py(), two.as_py()
                if two != last[0]:
                    last[:] = two, ngrams(two)
                keep.append(one == two or similar(ngrams(one), last[1]))
            return batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

        return run

    return map_slices(both.select("key", "other", "body", "other_body"), make, "key long, other long")


def near_in_size(pairs: DataFrame, ranges: DataFrame) -> DataFrame:
    """The pairs whose sets are near enough in size to be similar, with both sizes."""
    others = ranges.select(F.col("key").alias("other"), F.col("least").alias("other_least"), F.col("most").alias("other_most"))
    near = (F.col("most") * 5 >= F.col("other_least") * 4) & (F.col("other_most") * 5 >= F.col("least") * 4)
    return pairs.join(ranges, "key").join(others, "other").where(near)


def across_groups(rows: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """The rows whose value of ``by`` occurs in several groups, with their ``component`` and the number of
    ``rows`` with that value."""
    placed = rows.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    sharing = Window.partitionBy(by)
    both = placed.select("*", F.min("component").over(sharing).alias("a"), F.max("component").over(sharing).alias("b"), F.count(F.lit(1)).over(sharing).alias("rows"))
    return both.where("a < b").drop("a", "b")


def similar_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group whole texts that are linked by a Jaccard similarity of 0.8 or more.

    Words are separated by ASCII white space, and A-Z are taken in lower case. The set of a text
    holds its distinct five-word n-grams, or with fewer words all of them as one. Returns for
    each row ``key``, ``n_shingles`` (the size of the set) and ``component_id`` (the smallest key
    that links lead to, or its own). Texts that are null, empty or without words have an empty
    set and no links. Rows with equal keys count as one text with several versions. ``key`` must
    be an integer column; rows with a null key form no groups.
    """
    texts = df.select(df[key].cast("long").alias("key"), F.coalesce(df[text], F.lit("")).cast("binary").alias("body"))
    # The smallest key of those that share a signature is compared with all of them.
    sharing = Window.partitionBy("signature")
    marked = staged(
        indexed(texts)
        .select("*", F.min("key").over(sharing).alias("other"), F.max("key").over(sharing).alias("last"))
        .where("size >= 0 or other < last")
        .drop("last"),
        "signatures",
    )
    sizes, shared = marked.where("size >= 0").select("key", "size"), marked.where("size < 0").drop("histogram", "parity")
    ranges = sizes.groupBy("key").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    # A key with several texts has no histogram, so that its pairs are always verified.
    versions = F.count(F.lit(1))
    histograms = marked.where("size >= 0").groupBy("key").agg(F.when(versions == 1, F.max("histogram")).alias("histogram"))
    alike = (F.min("size") == F.max("size")) & (F.min("parity") == F.max("parity"))
    sketches = marked.where("size >= 0").groupBy("key").agg(F.max("size").alias("size"), F.when(alike, F.max("parity")).alias("parity"))
    pairs = near_in_size(shared.where("key <> other").select("key", "other").distinct(), ranges)
    pairs = checkpoint(near_in_content(pairs, histograms))
    links = checkpoint(verified(pairs, texts))
    groups = checkpoint(components(links))

    # Texts that share a signature and are still in different groups are compared by rare n-grams.
    placed = broadcast_if_small(groups)
    apart = checkpoint(across_groups(shared.select("key", "signature"), placed, "signature").select("key").distinct())
    rare = rare_ngrams(texts.join(broadcast_if_small(apart), "key", "left_semi"))
    rare = staged(across_groups(rare, placed, "gram"), "rare-ngrams")
    near = checkpoint(near_groups(rare, sketches))
    found = checkpoint(links_between(near, sketches, groups, texts))
    if not found.isEmpty():
        groups = components(links.unionByName(found))
    return sizes.join(groups, "key", "left").select(
        F.col("key").alias(key), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )
