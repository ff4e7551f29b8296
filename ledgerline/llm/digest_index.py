"""Exact deduplication against a minimal perfect hash of known digests.

The distinct digests of an existing corpus are dealt out by their first bytes. For each share a
minimal perfect hash gives every digest a slot that holds the full digest and where the row that
stays is. New digests are looked up and compared byte by byte: members join the known group,
the others form groups among themselves.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint

# Distinct digests in one index, so that it takes a few MB.
DIGESTS_PER_INDEX = 100_000
# Bits per digest at each level of the hash: more bits, fewer levels.
SPARSENESS = 2


class PerfectHash:
    """Slots 0 to n - 1 for n distinct 32-byte digests.

    At each level the digests that fall on a bit of their own get it; the others go on to the
    next level. A digest's slot is the number of bits set before its own.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        self.size = 0
        while len(digests):
            at = self.spots(digests, len(self.levels), SPARSENESS * len(digests))
            counts = np.bincount(at, minlength=SPARSENESS * len(digests))
            alone = counts == 1
            # The slot of each set bit; -1 where no digest sits.
            slots = np.where(alone, np.cumsum(alone) - 1 + self.size, -1)
            self.levels.append((slots, len(slots)))
            self.size += int(alone.sum())
            digests = digests[~alone[at]]

    @staticmethod
    def spots(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        """Where digests fall at a level; their own words are random enough to mix."""
        words = digests.view("<u8").reshape(-1, 4)
        mixed = (words[:, 1] + np.uint64(level + 1) * (words[:, 2] | np.uint64(1))) ^ (words[:, 3] >> np.uint64(level % 32))
        return (mixed % np.uint64(size)).astype("int64")

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """A slot for each digest, or -1; a digest that is no member may get any slot."""
        found, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, (slots, size) in enumerate(self.levels):
            if not len(open_):
                break
            got = slots[self.spots(digests[open_], level, size)]
            found[open_] = got
            open_ = open_[got < 0]
        return found


def as_rows(digests: pd.Series) -> np.ndarray:
    """Digests as a matrix of bytes."""
    return np.frombuffer(b"".join(map(bytes, digests)), "u1").reshape(-1, 32)


def looked_up(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """The groups of both tables, which have one row for each digest, with members merged."""
    if known.empty or new.empty:
        return new if known.empty else known
    old, own = as_rows(known["digest"]), as_rows(new["digest"])
    index = PerfectHash(old)
    order = np.empty(len(old), "int64")
    order[index.slots(old)] = np.arange(len(old))  # what each slot holds
    slots = index.slots(own)
    holder = order[np.maximum(slots, 0)]
    member = (slots >= 0) & (old[holder] == own).all(axis=1)
    repeats, holder = new[member], holder[member]
    sizes, keys, rows = (known[c].to_numpy().copy() for c in ("group_size", "keep_key", "keep_row"))
    sizes[holder] += repeats["group_size"].to_numpy()
    later = (repeats["keep_key"].to_numpy() > keys[holder]) | (
        (repeats["keep_key"].to_numpy() == keys[holder]) & (repeats["keep_row"].to_numpy() > rows[holder])
    )
    keys[holder[later]] = repeats["keep_key"].to_numpy()[later]
    rows[holder[later]] = repeats["keep_row"].to_numpy()[later]
    return pd.concat([known.assign(group_size=sizes, keep_key=keys, keep_row=rows), new[~member]])


def digest_groups(rows: DataFrame) -> DataFrame:
    """One row for each digest: its number of rows and the locator of the last by key."""
    best = F.max(F.struct("key", "row"))
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best")).select(
        "digest", "group_size", F.col("best.key").alias("keep_key"), F.col("best.row").alias("keep_row")
    )


def repeated_texts(df: DataFrame, is_known, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``df``, which row of those with the same text stays.

    ``is_known`` is a condition on the column ``key`` that marks the rows of the existing corpus;
    the result doesn't depend on it. ``key`` must be an integer column. Returns ``key``,
    ``digest`` (SHA-256 of the UTF-8 text), ``keep_id`` (the largest key of the group),
    ``group_size`` and ``kept``. Null counts as the empty text, and a null key as the smallest
    integer. If the row that stays occurs several times, one of them is kept.
    """
    rows = checkpoint(
        df.select(
            F.coalesce(df[key].cast("long"), F.lit(-(2**63))).alias("key"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(F.coalesce(df[text], F.lit("")), 256)).alias("digest"),
        )
    )
    known = F.coalesce(is_known(F.col("key")), F.lit(False))
    shares = rows.count() // DIGESTS_PER_INDEX + 1
    share = F.pmod(F.conv(F.substring(F.hex("digest"), 1, 12), 16, 10).cast("long"), F.lit(shares))
    old = digest_groups(rows.where(known)).withColumn("share", share)
    # Both sides come from one table; a name of its own keeps their columns apart in the plan.
    new = digest_groups(rows.where(~known)).withColumn("share", share).withColumnRenamed("digest", "new_digest")
    columns = ["digest", "group_size", "keep_key", "keep_row"]
    groups = (
        old.groupBy("share")
        .cogroup(new.groupBy("share"))
        .applyInPandas(
            lambda old, new: looked_up(old, new.rename(columns={"new_digest": "digest"}))[columns],
            "digest binary, group_size long, keep_key long, keep_row long",
        )
    )
    smallest = F.lit(-(2**63))
    return rows.join(groups, "digest").select(
        F.when(F.col("key") != smallest, F.col("key")).alias(key), "digest",
        F.when(F.col("keep_key") != smallest, F.col("keep_key")).alias("keep_id"),
        "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
    )
