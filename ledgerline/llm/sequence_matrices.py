"""Packed training sequences as binary matrices of token ids.

Each task packs blocks of documents by best fit, longest first. A segment tree over remaining
room finds the fullest open sequence that still takes a piece. Every row of the result is one
sequence of fixed width, with the cumulative lengths of its segments and positions that start
again at each of them, so that attention can be kept within documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm import byte_bpe
from ledgerline.llm.batches import ROWS_PER_SLICE, read_model_text

# Tokens packed together in a task: some MB of memory, a thousand sequences of 2,048.
BLOCK_TOKENS = 2_000_000


class RoomTree:
    """How many open sequences have each amount of room, as a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self.change(room, 1)

    def change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``need``."""
        node = self.leaves + need
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self.change(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers: best fit in order of decreasing length."""
    tree, sequences = RoomTree(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room, sequence = tree.take(need) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(i)
        if room > need:
            tree.add(room - need, sequence)
    return sequences


def packed_matrices(
    df: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 50256, pad_id: int = 50256,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of ``capacity`` ids.

    Each document ends with ``end_id``; one longer than ``capacity`` is split without loss.
    Columns: ``sequence_id``; ``input_ids`` and ``position_ids``, each ``capacity`` little-endian
    unsigned 32-bit integers; ``cu_seqlens``, the cumulative segment lengths from 0, after whose
    last value the row is padding; ``segment_keys`` and ``segment_starts``, the document of each
    segment and the ids before it in that document. Null and empty texts are a segment with only
    ``end_id``; repeated rows are packed each time; an empty table gives no rows.
    """
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(read_model_text(spark, tokenizer))
    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    arrow_kind = rows.limit(0).toArrow().schema.field("key").type
    schema = pa.schema([
        ("sequence_id", pa.int64()), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())), ("segment_keys", pa.list_(arrow_kind)), ("segment_starts", pa.list_(pa.int64())),
    ])
    counter = np.arange(capacity, dtype="<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, first = byte_bpe.load(model.value), TaskContext.get().partitionId() << 33

        def packed(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            found = best_fit(np.array([len(ids) for _, _, ids in pieces]), capacity)
            for at in range(0, len(found), ROWS_PER_SLICE):
                out = []
                for sequence in found[at : at + ROWS_PER_SLICE]:
                    segments = [pieces[i] for i in sequence]
                    ends = np.cumsum([0, *(len(ids) for _, _, ids in segments)])
                    matrix, positions = np.full(capacity, pad_id, "<u4"), np.zeros(capacity, "<u4")
                    for (_, _, ids), a, b in zip(segments, ends, ends[1:]):
                        matrix[a:b], positions[a:b] = ids, counter[: b - a]
                    out.append((first, matrix.tobytes(), positions.tobytes(), ends.tolist(), [s[0] for s in segments], [s[1] for s in segments]))
                    first += 1
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)

        pieces, tokens = [], 0
        for batch in batches:
            for name, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(bpe.encode(x.as_py()), np.uint32(end_id)).astype("<u4")
                pieces += [(name, a, ids[a : a + capacity]) for a in range(0, len(ids), capacity)]
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield from packed(pieces)
                    pieces, tokens = [], 0
        if pieces:
            yield from packed(pieces)

    return rows.mapInArrow(
        run,
        "sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
        f"segment_keys array<{kind}>, segment_starts array<long>",
    )
