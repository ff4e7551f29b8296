"""Removal of passages that occur more than once anywhere in a corpus.

A string of ``length`` bytes counts as repeated if it also starts somewhere else. Strings are
told apart by prefix doubling: a string's name comes from the names of its two halves, or of two
parts that overlap, at growing offsets. Within a text, names double up to 128 bytes in memory.
Across texts, Spark sorts and counts them in rounds. A round covers runs of neighbouring strings:
its *core* is what all strings of a run share, its *whole* is everything they cover. A run whose
core is unique is done, since none of its strings can repeat; one whose whole repeats is done as
well, since all of them do. The others are split into shorter runs with longer cores, until a
run is a single string.

The first runs are the strings that share their smallest 32-byte name. Equal strings share it at
the same place, so a few positions stand for all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices
from ledgerline.session import staged

GRAM = 32
NAME = 128
# Strings in a run in the rounds after the first.
SHORTER_RUNS = (16, 1)
RUN = "struct<core: bigint, whole: bigint, start: int, strings: int, anchor: int>"
RUN_TYPE = pa.struct([("core", pa.int64()), ("whole", pa.int64()), ("start", pa.int32()), ("strings", pa.int32()), ("anchor", pa.int32())])
SPANS = "array<struct<start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
BYTE_NAMES = np.random.default_rng(11).integers(1, 2**63, 256, dtype="u8")


def joined(left: np.ndarray, right: np.ndarray, salt) -> np.ndarray:
    """Names for strings from the names of two parts; ``salt`` tells apart what they stand for."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    x += np.asarray(salt).astype("u8") * np.uint64(0x165667B19E3779F9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def names(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The names of all strings of ``GRAM`` and of ``NAME`` bytes, by where they start."""
    found, size, grams = BYTE_NAMES[np.frombuffer(text, "u1")], 1, None
    while size < NAME:
        found = joined(found[:-size], found[size:], size)
        size *= 2
        if size == GRAM:
            grams = found
    return grams, found


def smallest_at(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest value of each window of ``width`` values is, by doubling."""
    at, low, size = np.arange(len(values), dtype="i4"), values, 1
    while size < width:
        by = min(size, width - size)
        later = low[by:] < low[:-by]
        at, low = np.where(later, at[by:], at[:-by]), np.where(later, low[by:], low[:-by])
        size += by
    return at


def whole_names(parts: np.ndarray, start: np.ndarray, end: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Names for all bytes from ``start`` to ``end``, at most three times ``NAME``."""
    middle = start + (end - start - NAME) // 2
    return joined(joined(parts[start], parts[middle], end - start), parts[end - NAME], anchor - start)


def first_runs(text: bytes, length: int) -> list[np.ndarray]:
    """The runs of a text's strings that share their smallest gram, as columns of ``RUN``."""
    grams, parts = names(text)
    anchors = smallest_at(grams, length - GRAM + 1)
    start = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    strings = np.diff(np.append(start, len(anchors)))
    anchor = anchors[start].astype("i8")
    return [grams[anchor], whole_names(parts, start, start + strings - 1 + length, anchor), start, strings, anchor]


def shorter_runs(text: bytes, length: int, most: int, start: np.ndarray, strings: np.ndarray, anchor: np.ndarray) -> list[np.ndarray]:
    """Split runs where the distance to their anchor passes a multiple of ``most``."""
    _, parts = names(text)
    owner = np.repeat(np.arange(len(start)), strings)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings) + start[owner]
    share = (anchor[owner] - at) // most
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (share[1:] != share[:-1])))
    first, count, anchor, share = at[new], np.diff(np.append(new, len(at))), anchor[owner[new]], share[new]
    # What all strings at these distances from the anchor have in common, whether in this run or not.
    core = anchor - share * most
    common = length - most + 1
    cores = joined(parts[core], parts[core + common - NAME], share)
    return [cores, whole_names(parts, first, first + count - 1 + length, anchor), first, count, anchor]


def as_runs(columns: list[np.ndarray]) -> pa.StructArray:
    kinds = ["i8", "i8", "i4", "i4", "i4"]
    return pa.StructArray.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds)], fields=list(RUN_TYPE))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans widened so that no character of a UTF-8 text is cut."""
    wide = []
    for start, end in spans:
        while start and text[start] & 0xC0 == 0x80:
            start -= 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        wide.append((start, end))
    return merged(wide)


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text's bytes outside the spans."""
    ends = [0, *(end for _, end in spans)]
    starts = [*(start for start, _ in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends, starts))


def judged(runs: DataFrame) -> DataFrame:
    """Which runs repeat: adds ``repeated``, and leaves out those whose strings are all unique.

    Only counts and smallest values are gathered for a name, so a passage that a third of all
    documents share is no single task's work; the joins can be split where a name is frequent.
    """
    cores = runs.groupBy("core").agg(
        F.count(F.lit(1)).alias("copies"), (F.min("whole") != F.max("whole")).alias("mixed")
    ).where("copies > 1").drop("copies")
    shared = staged(runs.join(cores, "core"), "passages")
    wholes = shared.where("mixed").groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "tag", "start")).alias("first")
    )
    plain = shared.where(~F.col("mixed")).select("key", "tag", "start", "strings", "anchor", F.lit(True).alias("repeated"), F.lit(False).alias("open"))
    # Of equal runs, one goes on: some of its strings may occur in other runs.
    own = F.struct("key", "tag", "start")
    other = shared.where("mixed").join(wholes, ["core", "whole"]).select(
        "key", "tag", "start", "strings", "anchor", (F.col("copies") > 1).alias("repeated"),
        ((F.col("copies") == 1) | (F.col("first") == own)).alias("open"),
    )
    return plain.unionByName(other)


def settled(texts: DataFrame, runs: DataFrame, length: int, most: int | None) -> DataFrame:
    """Bring the judged runs to their texts, and split those that are open into shorter ones.

    A text without open runs is finished: ``body`` is then null, and the results are filled in.
    """
    found = judged(runs).groupBy("key", "tag").agg(F.collect_list(F.struct("start", "strings", "anchor", "repeated", "open")).alias("found"))
    rows = texts.join(found, ["key", "tag"], "left").select("key", "tag", "body", "spans", "found")
    names_ = ["key", "tag", "body", "spans", "runs", "n_bytes", "kept_sha256"]

    def finish() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            out: list[list] = [[] for _ in range(5)]
            for body, spans, found in zip(*(batch.column(i) for i in (2, 3, 4))):
                text, found = body.as_py(), found.as_py() or []
                spans = [(s["start"], s["end"]) for s in spans.as_py() or []]
                spans += [(r["start"], r["start"] + r["strings"] - 1 + length) for r in found if r["repeated"]]
                spans, left = merged(spans), [r for r in found if r["open"]] if most else []
                runs = None
                if left:
                    columns = [np.array([r[c] for r in left], "i8") for c in ("start", "strings", "anchor")]
                    runs = as_runs(shorter_runs(text, length, most, *columns)).to_pylist()
                for column, value in zip(out, (
                    text if left else None, [{"start": a, "end": b} for a, b in spans], runs, len(text),
                    None if left else hashlib.sha256(without(text, spans)).hexdigest(),
                )):
                    column.append(value)
            kinds = [pa.binary(), SPANS_TYPE, pa.list_(RUN_TYPE), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, out, kinds)], names_)

        return run

    schema = f"key long, tag int, body binary, spans {SPANS}, runs array<{RUN}>, n_bytes long, kept_sha256 string"
    return map_slices(rows, finish, schema)


def remove_repeats(df: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts elsewhere.

    Strings are judged on the input, never cross texts, and may overlap. ``key`` must be an
    integer column, and ``length`` from 144 to 208. Returns ``key``, ``tag`` (a hash of the
    text, which tells rows with equal keys apart), ``n_bytes``, ``spans`` (what is removed, as
    ``start`` and ``end``) and ``kept_sha256``. Null counts as the empty text, of which nothing is removed. A repeated row repeats its text.
    """
    if not NAME + SHORTER_RUNS[0] <= length <= (3 * NAME + GRAM) // 2:
        raise ValueError("length must be from 144 to 208 bytes")
    texts = df.select(
        F.coalesce(df[key].cast("long"), F.lit(-(2**63))).alias("key"),
        F.hash(F.coalesce(df[text], F.lit(""))).alias("tag"),
        F.coalesce(df[text], F.lit("")).cast("binary").alias("body"),
    )

    def anchored() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            owner, found = [], []
            for i, body in enumerate(batch.column(2)):
                body = body.as_py()
                if len(body) >= length:
                    found.append(first_runs(body, length))
                    owner.append(np.full(len(found[-1][0]), i))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "i8")] * 5
            at = pa.array(np.concatenate(owner) if found else np.zeros(0, "i8"))
            runs = as_runs(columns).flatten()
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *runs],
                ["key", "tag", "core", "whole", "start", "strings", "anchor"],
            )

        return run

    schema = "key long, tag int, core long, whole long, start int, strings int, anchor int"
    runs = staged(map_slices(texts, anchored, schema), "passages")
    texts = texts.withColumn("spans", F.lit(None).cast(SPANS))
    finished = []
    for most in (*SHORTER_RUNS, None):
        table = staged(settled(texts, runs, length, most), "passages")
        finished.append(table.where("body is null"))
        texts = table.where("body is not null").select("key", "tag", "body", "spans")
        runs = table.where("body is not null").select("key", "tag", F.explode("runs").alias("run")).select("key", "tag", "run.*")
    result = finished[0]
    for other in finished[1:]:
        result = result.unionByName(other)
    return result.select(
        F.when(F.col("key") != -(2**63), F.col("key")).alias(key), "tag", "n_bytes", "spans", "kept_sha256"
    )


def text_without(texts: Column, spans: Column) -> Column:
    """Texts without the given spans of bytes; a character that is cut goes whole."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if text and found is not None and len(found):
                body = text.encode()
                text = without(body, whole_characters(body, [(s["start"], s["end"]) for s in found])).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    return cut(texts, spans)
