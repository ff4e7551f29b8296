"""Hard negatives for contrastive training: rows of another label that score a little below a positive.

Vectors are stored in blocks along a Hilbert curve, so that a block holds vectors close to each other.
A zone map beside each block has the smallest and largest value of every dimension. Interval
arithmetic turns it into bounds on the inner products of an anchor with all of the block, and only
blocks whose bounds meet an anchor's window are read for it.

Every search runs twice. The most promising blocks give each window a number of hits; the worst of
these is a floor for the second search, which reads all blocks that can reach it. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices
from ledgerline.session import checkpoint, staged

BLOCK_ROWS = 4096
# Anchors that are taken to a block together, and zone maps that are looked through together.
CHUNK_ANCHORS, PAGE_ZONES = 1024, 4096
# Rows in a sorted task that writes blocks.
TASK_ROWS = 1 << 18
# Levels of each dimension on the curve: two bits within twice the usual size of a value.
CURVE_BITS = 2
LONGEST = (1 << 63) - 1
ASKS = "asks array<struct<id: long, label: int, vector: array<double>, low: array<long>, high: array<long>>>"


def curve_keys(levels: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row of ``levels`` on a Hilbert curve, as bytes that sort in its order."""
    at = levels.T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in at:
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (at[0] ^ axis) & low)
            at[0] ^= np.where(turned, low, swap)
            if axis is not at[0]:
                axis ^= swap
    at = np.bitwise_xor.accumulate(at, axis=0)
    turn = np.zeros_like(at[-1])
    for bit in range(1, bits):
        turn ^= np.where(at[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    at ^= turn
    planes = np.concatenate([at >> bit & 1 for bit in reversed(range(bits))])
    return [row.tobytes() for row in np.packbits(planes.T.astype("u1"), axis=1)]


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, size)


def inner(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond a long become the nearest long."""
    if np.abs(one).max(initial=0) * np.abs(two).max(initial=0) * one.shape[1] < 2**53:
        return (one @ two.T).astype("i8")
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(one) @ whole(two).T, -LONGEST - 1, LONGEST).astype("i8")


def usable(df: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """The rows that take part, with whole-numbered vectors of one length."""
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(df[key].cast("long").alias("id"), df[label].cast("int").alias("label"), numbers.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    # Beyond 2^53 a double is whole already, and too large for floor.
    whole = lambda x: F.when(F.abs(x) < 2.0**44, F.floor(x * scale).cast("double")).otherwise(x * scale)
    return rows.withColumn("vector", F.transform("vector", whole))


def blocks_along_curve(rows: DataFrame, size: int, spread: float, tasks: int) -> DataFrame:
    """Store ``rows`` in blocks by their place on the curve, each with its zone map."""

    def place():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            steps = (matrix(batch.column(2), size) / (4 * spread) + 0.5) * (1 << CURVE_BITS)
            levels = np.clip(np.floor(steps), 0, (1 << CURVE_BITS) - 1).astype("i8")
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_keys(levels, CURVE_BITS), pa.binary())], names=["id", "label", "vector", "place"])

        return run

    def pack():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            values, labels = matrix(batch.column(2), size), batch.column(1).to_numpy()
            row = {
                "ids": batch.column(0).to_numpy().tobytes(), "labels": labels.astype("i4").tobytes(), "vectors": values.tobytes(),
                "least": values.min(axis=0).tolist(), "most": values.max(axis=0).tolist(), "kinds": np.unique(labels).tolist(),
            }
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()),
                ("least", pa.list_(pa.float64())), ("most", pa.list_(pa.float64())), ("kinds", pa.list_(pa.int32())),
            ]))

        return run

    placed = map_slices(rows, place, "id long, label int, vector array<double>, place binary", BLOCK_ROWS)
    ordered = placed.repartitionByRange(tasks, "place", "id").sortWithinPartitions("place", "id").drop("place")
    packed = map_slices(ordered, pack, "ids binary, labels binary, vectors binary, least array<double>, most array<double>, kinds array<int>", BLOCK_ROWS)
    return staged(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def reachable(asks: pa.StructArray, zones: pa.StructArray, size: int, same: bool, first: bool) -> np.ndarray:
    """Which zones (columns) can hold hits for each anchor (rows); with ``first`` only the best one."""
    anchors = matrix(asks.field("vector"), size)
    least, most = (matrix(zones.field(name), size) for name in ("least", "most"))
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    # Rounding can't move a bound further than this.
    slack = 1e-9 * (np.abs(anchors) @ np.maximum(np.abs(least), np.abs(most)).T)
    highest, lowest = up @ most.T + down @ least.T + slack, up @ least.T + down @ most.T - slack
    labels = asks.field("label").to_numpy()
    kinds = [np.array(k) for k in zones.field("kinds").to_pylist()]
    fits = np.stack([np.isin(labels, k) if same else (len(k) > 1) | (labels != k[0]) for k in kinds], axis=1)
    met = np.zeros_like(fits)
    for i, (low, high) in enumerate(zip(asks.field("low").to_pylist(), asks.field("high").to_pylist())):
        for a, b in zip(low, high):
            met[i] |= (highest[i] >= a) & (lowest[i] <= b)
    fits &= met
    if first:
        best = np.where(fits, highest, -np.inf).argmax(axis=1)
        fits &= np.arange(fits.shape[1]) == best[:, None]
    return fits


def best_of_block(asks: pa.StructArray, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, same: bool, most: int) -> Iterator[tuple]:
    """Per anchor and window, the best rows of a block: anchor, window, ids and scores."""
    scores = inner(matrix(asks.field("vector"), values.shape[1]), values)
    columns = (asks.field(name).to_pylist() for name in ("id", "label", "low", "high"))
    for row, anchor, label, low, high in zip(scores, *columns):
        allowed = ((labels == label) == same) & (ids != anchor)
        for window, (a, b) in enumerate(zip(low, high)):
            hit = np.flatnonzero(allowed & (row >= a) & (row <= b))
            if len(hit) > most:
                hit = hit[row[hit] >= np.partition(row[hit], -most)[-most]]
            hit = hit[np.lexsort((ids[hit], ~row[hit]))[:most]]  # ~x falls as x grows, and can't overflow
            if len(hit):
                yield anchor, window, ids[hit], row[hit]


def found(asks: DataFrame, blocks: DataFrame, size: int, same: bool, most: int, first: bool) -> DataFrame:
    """The best ``most`` rows in every window (``low`` to ``high``) of every anchor, in the blocks that
    ``reachable`` chooses: ``anchor``, ``window``, ``rank``, ``id`` and ``score``."""
    counts = [asks.count(), blocks.count()]
    chunks, pages = counts[0] // CHUNK_ANCHORS + 1, counts[1] // PAGE_ZONES + 1
    chunk = F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk")
    packed = asks.groupBy(chunk).agg(F.collect_list(F.struct("id", "label", "vector", "low", "high")).alias("asks"))
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(F.struct("block", "least", "most", "kinds")).alias("zones"))
    both = packed.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page").select("asks", "zones")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, zoned in zip(batch.column(0), batch.column(1)):
                fits = reachable(asked.values, zoned.values, size, same, first)
                for n in np.flatnonzero(fits.any(axis=0)):
                    part = asked.values.take(pa.array(np.flatnonzero(fits[:, n])))
                    one = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)
                    yield pa.RecordBatch.from_arrays([zoned.values.field("block").take(pa.array([n])), one], ["block", "asks"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, labels, vectors in zip(*batch.columns):
                values = np.frombuffer(vectors.as_py(), "f8").reshape(-1, size)
                hits = list(best_of_block(asked.values, np.frombuffer(ids.as_py(), "i8"), np.frombuffer(labels.as_py(), "i4"), values, same, most))
                if hits:
                    anchors, windows, ids, scores = zip(*hits)
                    times = [len(x) for x in ids]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(anchors, times)), pa.array(np.repeat(windows, times).astype("i4")),
                        pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores)),
                    ], ["anchor", "window", "id", "score"])

    chosen = both.mapInArrow(choose, f"block long, {ASKS}")
    pairs = chosen.join(blocks, "block").select("asks", "ids", "labels", "vectors")
    hits = pairs.mapInArrow(read, "anchor long, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def best(asks: DataFrame, blocks: DataFrame, size: int, same: bool, most: int) -> DataFrame:
    """The best ``most`` rows in every window of every anchor, from all blocks."""
    sure = found(asks, blocks, size, same, most, first=True).where(F.col("rank") == most)
    floors = sure.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("floors"))
    raised = F.transform("low", lambda low, i: F.greatest(low, F.try_element_at("floors", i)))
    narrower = asks.join(floors, "id", "left").withColumn("low", raised).drop("floors")
    return checkpoint(found(checkpoint(narrower), blocks, size, same, most, first=False))


def hard_negatives(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", every: int = 100,
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
) -> DataFrame:
    """Mine hard negatives for every row whose key is divisible by ``every``, against all rows.

    Each component counts as ``floor(scale * x)``, and a row's score is its inner product with the
    anchor. An anchor's positives are its best ``positives`` other rows of the same label. For each of
    them, the best ``negatives`` rows of other labels count whose score is ``low`` to ``high`` percent of the
    positive's. Ties go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without a key or label, or with a null or non-finite component, take no
    part. Shorter vectors are filled up with zeros. Repeated rows count each for themselves; of anchors
    with equal keys, the one with the smallest label and vector is used. ``key`` and ``label`` must be
    integer columns.
    """
    rows = usable(df, key, vector, label, scale)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("size"), F.avg(squares).alias("squares")).first()
    size = max(1, facts.size or 0)
    spread = max(1.0, ((facts.squares or 0.0) / size) ** 0.5)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    blocks = blocks_along_curve(rows, size, spread, facts.rows // TASK_ROWS + 8)
    anchors = rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    anchors = checkpoint(anchors)

    everything = [F.array(F.lit(x).cast("long")).alias(name) for x, name in ((-LONGEST - 1, "low"), (LONGEST, "high"))]
    alike = best(anchors.select("*", *everything), blocks, size, True, positives)
    # A share of a score as a decimal is exact.
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    windows = alike.select("anchor", "rank", F.col("id").alias("positive"), "score", F.ceil(share(low)).cast("long").alias("low"), F.floor(share(high)).cast("long").alias("high"))
    listed = windows.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "low", "high"))).alias("of"))
    asks = checkpoint(anchors.join(listed, "id").select("id", "label", "vector", F.col("of.low").alias("low"), F.col("of.high").alias("high")))
    unlike = best(asks, blocks, size, False, negatives).select("anchor", (F.col("window") + 1).alias("at"), F.col("rank").alias("place"), "id", F.col("score").alias("reached"))
    pairs = windows.withColumn("at", F.col("rank")).join(unlike, ["anchor", "at"])
    return pairs.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"),
        F.col("id").alias("negative_id"), F.col("score").alias("positive_score"), F.col("reached").alias("negative_score"),
    )
