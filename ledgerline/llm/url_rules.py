"""Allow and block rules for URLs, checked through a blocked Bloom filter.

A rule names a host and the start of a path; it fits the host itself and its subdomains. For
each URL the operator forms only those host and path prefixes that have the shape of some rule.
A blocked Bloom filter of the listed rules drops nearly all of them in one memory access each;
the rest go to an exact join with the rules, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A block is eight 64-bit words; each key sets one bit in every word.
WORDS = 8
KEYS_PER_BLOCK = 32
# The filter has at most this many blocks (64 MB). A longer list makes it less selective, and
# the exact join then removes more.
MAX_BLOCKS = 1 << 20


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case; empty where there is none."""
    return F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def bits(key_hash: Column) -> list[Column]:
    """One bit in each word of a block, from eight 6-bit slices of the hash."""
    one = F.lit(1).cast("long")
    slices = [F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", one, x) for x in slices]


def bloom_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A blocked Bloom filter of the strings in ``key``: an array of blocks by words.

    The blocks are put together in Spark; at most ``MAX_BLOCKS`` rows come to the driver.
    """
    blocks = int(min(MAX_BLOCKS, keys.count() // KEYS_PER_BLOCK + 1))
    h = F.xxhash64(key)
    words = [b.alias(f"w{i}") for i, b in enumerate(bits(h))]
    rows = (
        keys.select(F.pmod(F.shiftright(h, 48), F.lit(blocks)).alias("block"), *words)
        .groupBy("block")
        .agg(*[F.bit_or(f"w{i}") for i in range(WORDS)])
        .toPandas()
        .to_numpy("int64")
    )
    found = np.zeros((blocks, WORDS), "int64")
    found[rows[:, 0]] = rows[:, 1:]
    return found


def may_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each key hash may be in the filter; never false for one that is."""
    rows = blocks[(hashes >> 48) % len(blocks)]
    slices = (hashes[:, None] >> (6 * np.arange(WORDS))) & 63
    return ((rows >> slices) & 1).all(axis=1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``, one row for each host and path.
    Of the rules that fit, the longest (host and path together, then the longer host) wins;
    ``rule`` is its host and path. Where none fits, ``rule`` is null and the verdict
    ``unlisted``. A null URL, or one without ``://``, has an empty host and path. Columns of
    ``pages`` with the names of new ones are replaced.
    """
    spark = pages.sparkSession
    listed = rules.select(
        F.concat("host", "path").alias("rule"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("prefix"),
        F.length("host").alias("host_length"),
        "verdict",
    )
    # Only a few different shapes exist: host names have few labels and paths few lengths.
    shapes = [(r.labels, r.prefix) for r in listed.select("labels", "prefix").distinct().collect()]
    blocks = spark.sparkContext.broadcast(bloom_filter(listed, "rule"))

    @F.pandas_udf("boolean")
    def possible(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series(may_contain(blocks.value, hashes.to_numpy("int64")))

    labels = F.split("host", r"\.")
    keys = [
        F.when(
            (F.size(labels) >= n) & (F.length("path") >= length),
            F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring("path", 1, length)),
        )
        for n, length in shapes
    ]
    own = pages.drop("host", "path", "rule", "verdict")
    named = own.withColumn("host", url_host(own[url])).withColumn("path", url_path(own[url]))
    best = (
        named.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")).alias("rule"))
        .where(possible(F.xxhash64("rule")))
        .join(listed, "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best"))
    )
    return (
        named.join(best, ["host", "path"], "left")
        .select(
            *own.columns, "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"),
        )
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict)."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")
