"""Skew-safe joins of a large fact table to a table with one row per key.

A key is hot when it holds at least ``share`` of the fact rows, so there are at most
``1 / share`` hot keys and their list can always be broadcast. Fact rows of hot keys are
spread over ``salts`` buckets and the matching rows of the other side are copied to every
bucket, so no task receives more than about ``share / salts`` of the rows for one key.
Cold keys join as usual. Adaptive execution can still split what remains uneven.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import broadcast_if_small

# A key holding at least this share of the fact rows is spread over several tasks.
DEFAULT_HOT_SHARE = 0.001
# Buckets a hot key is spread over.
DEFAULT_SALTS = 32


def hot_keys(fact: DataFrame, keys: list[str], share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Key values holding at least ``share`` of the rows of ``fact``: at most ``1/share`` rows.

    The per-key counts combine map-side; the total is a scalar subquery.
    """
    total = fact.agg(F.count(F.lit(1))).scalar()
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= total * F.lit(share)).select(*keys)


def hot_keys_from_counts(
    counts: DataFrame, keys: list[str], count_col: str, share: float = DEFAULT_HOT_SHARE
) -> DataFrame:
    """Hot keys from an existing per-key count table."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) >= total * F.lit(share)).select(*keys)


def salted_join(
    fact: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str,
    hot: DataFrame,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``fact`` to ``other`` on ``keys`` (``inner`` or ``left``), salting hot keys.

    ``other`` must hold at most one row per key for hot keys to be copied safely; ``hot``
    lists the hot key values (see ``hot_keys``). A fact row's bucket is a hash of its values, so
    a task that runs again deals out its rows in the same way. Rows with a NULL key match nothing
    and are spread as well, however many there are.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    flags = F.broadcast(hot.select(*keys).distinct().withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[fact[c] for c in fact.columns]), F.lit(salts))
    keyless = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    left = (
        fact.join(flags, keys, "left")
        .withColumn("_salt", F.when(F.col("_hot") | keyless, spread).otherwise(F.lit(0)).cast("int"))
        .drop("_hot")
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
        F.array(F.lit(0))
    )
    right = (
        other.join(flags, keys, "left")
        .withColumn("_salt", F.explode(copies))
        .drop("_hot")
    )
    return left.join(right, keys + ["_salt"], how).drop("_salt")


def join_on_key(
    fact: DataFrame,
    other: DataFrame,
    fact_key: str,
    other_key: str,
    how: str,
    max_broadcast_rows: int,
    share: float = DEFAULT_HOT_SHARE,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``fact`` to a one-row-per-key ``other``: by broadcast when ``other`` is proven
    to have at most ``max_broadcast_rows`` rows, otherwise by a salted shuffle join.

    The result keeps ``fact``'s columns and ``other``'s columns except its key.
    """
    side = broadcast_if_small(other, max_broadcast_rows)
    if side is not other:
        joined = fact.join(side, fact[fact_key] == side[other_key], how)
        return joined.drop(side[other_key])
    renamed = other.withColumnRenamed(other_key, fact_key)
    hot = hot_keys(fact.select(fact_key), [fact_key], share)
    return salted_join(fact, renamed, [fact_key], how, hot, salts)
