"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths matters for how many sequences are needed, and it has at
most ``capacity`` entries whatever the corpus. A configuration linear program over it decides
how often to use each pattern (a multiset of lengths that fits one sequence). Multiplicative
weights solve it: lengths not yet covered gain weight, and a knapsack dynamic program prices
the next pattern. Rounded patterns and a first-fit-decreasing rest then cover every piece.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe
from ledgerline.llm.batches import map_slices, read_model_text
from ledgerline.session import checkpoint

Pattern = Counter  # length -> how many pieces of that length
# Steps of the linear program's solver, and how much of a length one step covers.
STEPS = 400
STEP_SHARE = 1.0
# Pieces of one length are numbered in this many independent parts.
PARTS = 1024


def token_pieces(df: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers). All
    pieces but the first are full. A null or empty text gives one piece with only ``end_id``;
    repeated rows give repeated pieces.
    """
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(read_model_text(spark, tokenizer))
    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    names = ["key", "piece", "start", "length", "ids_crc32"]

    def make():
        bpe = byte_bpe.load(model.value)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            row, piece, start, length, crc = [], [], [], [], []
            for i, x in enumerate(batch.column(1)):
                ids = np.append(bpe.encode(x.as_py()), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names,
            )

        return run

    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long"
    return map_slices(rows, make, schema).withColumnRenamed("key", key)


def best_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> Pattern:
    """The most valuable multiset of lengths within the capacity, by dynamic programming."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(int(lengths[0]), capacity + 1):
        fit = np.searchsorted(lengths, room, "right")
        sums = best[room - lengths[:fit]] + values[:fit]
        taken[room] = k = int(sums.argmax())
        best[room] = sums[k]
    pattern, room = Counter(), capacity
    while room >= lengths[0]:
        pattern[int(lengths[taken[room]])] += 1
        room -= int(lengths[taken[room]])
    return pattern


def fractional_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, float]]:
    """Patterns and how often to use each, so that together they cover the histogram."""
    lengths = np.array(sorted(histogram))
    need = np.array([histogram[x] for x in lengths], float)
    at = {int(x): i for i, x in enumerate(lengths)}
    covered, use = np.zeros(len(need)), Counter()
    patterns: dict[tuple, Pattern] = {}
    for _ in range(STEPS):
        values = np.exp(-8 * (covered - covered.min())) / need
        pattern = best_pattern(lengths, values, capacity)
        times = STEP_SHARE * min(need[at[x]] / n for x, n in pattern.items())
        name = tuple(sorted(pattern.items()))
        patterns[name] = pattern
        use[name] += times
        for x, n in pattern.items():
            covered[at[x]] += n * times / need[at[x]]
    scale = max(covered.min(), STEP_SHARE)
    return [(patterns[name], times / scale) for name, times in use.most_common()]


def whole_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns with whole counts that hold every piece of the histogram exactly once."""
    left = Counter({x: n for x, n in histogram.items() if x < capacity and n})
    chosen = [(Counter({capacity: 1}), histogram[capacity])] if histogram.get(capacity) else []
    if left:
        for pattern, times in fractional_patterns(dict(left), capacity):
            # A pattern that leaves much room is made better by the rest below.
            if sum(x * n for x, n in pattern.items()) < 0.98 * capacity:
                continue
            times = min(int(times), *(left[x] // n for x, n in pattern.items()))
            if times:
                chosen.append((pattern, times))
                left.subtract({x: n * times for x, n in pattern.items()})
    left = +left
    while left:  # each turn uses up at least one length
        pattern, room = Counter(), capacity
        for x in sorted(left, reverse=True):
            if n := min(room // x, left[x]):
                pattern[x] = n
                room -= n * x
        times = min(left[x] // n for x, n in pattern.items())
        chosen.append((pattern, times))
        left.subtract({x: n * times for x, n in pattern.items()})
        left = +left
    return chosen


def places(patterns: list[tuple[Pattern, int]]) -> pd.DataFrame:
    """For runs of equally long pieces, numbered from 0, the sequences and offset they go to."""
    rows, first, used = [], 0, Counter()
    for pattern, times in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            for _ in range(copies):
                rows.append((length, used[length], first, offset))
                used[length] += times
                offset += length
        first += times
    return pd.DataFrame(rows, columns=["length", "number", "sequence", "offset"]).sort_values(["length", "number"])


def numbered(pieces: DataFrame, key: str) -> DataFrame:
    """Number the pieces of each length from 0, in parts so that no length is one task's work."""
    parts = pieces.withColumn("part", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(PARTS)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.groupBy("length", "part").count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    own = Window.partitionBy("length", "part").orderBy(key, "piece", "ids_crc32")
    return (
        parts.withColumn("number", F.row_number().over(own) - 1)
        .join(starts, ["length", "part"])
        .withColumn("number", F.col("number") + F.col("first"))
        .drop("part", "first")
    )


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    The pieces of a sequence follow one another from offset 0 without gaps. ``pieces`` is read
    several times and should be a stored table. An empty table stays empty.
    """
    # One count for each length: at most `capacity` rows reach the driver.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(whole_patterns(histogram, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(table.astype("int64"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        runs = shared.value
        starts = (runs["length"].to_numpy() << 44) + runs["number"].to_numpy()
        for length, number in batches:
            at = np.searchsorted(starts, (length.to_numpy() << 44) + number.to_numpy(), "right") - 1
            run = runs.iloc[at]
            yield pd.DataFrame({
                "sequence_id": run["sequence"].to_numpy() + number.to_numpy() - run["number"].to_numpy(),
                "offset": run["offset"].to_numpy(),
            })

    placed = numbered(pieces, key).withColumn("place", place("length", "number"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(df: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise and pack whole documents; see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(checkpoint(token_pieces(df, tokenizer, capacity, end_id, key, text)), capacity, key)
