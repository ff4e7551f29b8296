"""How text filters interact: what each removes in every order, and its fair share of all removals.

A filter chain removes a document if any of its filters does, so its effect depends on the set of
filters only. Five filters form 32 such coalitions. Their removals are counted once; the counts of
each step in each of the 120 orders are differences between two coalitions.

The fair share of a filter (its Shapley value) is the solution of a least-squares problem: the
removals of all coalitions are fitted by one number for each filter, under the kernel weights and the
constraint that these numbers add up to the removals of all filters. The solution is linear in the
removals, so the normal equations are solved once, in exact fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Fewer words make a text too short.
LEAST_WORDS = 200
# The filter that removes later copies; it looks at the whole table.
COPIES = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """For each filter that looks at one text only, whether the text fails it."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    distinct = F.size(F.array_distinct(words)).cast("long")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * distinct < 50 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 2 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def solved(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """Gauss-Jordan elimination: the right-hand columns of ``matrix`` once its left part is the identity."""
    rows, size = [list(row) for row in matrix], len(matrix)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], [x for x in rows[i]]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                factor = rows[r][i]
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def shapley_weights(filters: int) -> list[list[int]]:
    """For each filter, what the removals of each coalition count in its share over all orders.

    The normal equations have one unknown for each filter and a multiplier for the constraint. Each
    coalition has its own right-hand side, so any removals can be put in later.
    """
    everyone = (1 << filters) - 1
    member = lambda i, coalition: coalition >> i & 1
    weight = {}
    for s in range(1, everyone):
        size = s.bit_count()
        weight[s] = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
    equations = []
    for i in range(filters):
        left = [sum(w * member(i, s) * member(j, s) for s, w in weight.items()) for j in range(filters)]
        equations.append([*map(Fraction, left), Fraction(1)] + [weight.get(s, Fraction(0)) * member(i, s) for s in range(everyone + 1)])
    total = [Fraction(int(s == everyone)) for s in range(everyone + 1)]
    equations.append([Fraction(1)] * filters + [Fraction(0)] + total)
    return [[int(x * factorial(filters)) for x in row] for row in solved(equations)[:filters]]


def failures(df: DataFrame, labels: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """How many documents of each ``part`` fail the same filters: ``failed`` (a bit for each), ``rows``,
    and of these ``good`` and ``toxic``."""
    body = F.coalesce(df[text], F.lit(""))
    facts = df.select(
        df[key].cast("long").alias("key"), F.coalesce(df[part].cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(body, 256)).alias("digest"),
        sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(body).values())), F.lit(0)).alias("failed"),
    )
    known = labels.groupBy(F.col(key).cast("long").alias("key")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    # Copies are counted before they meet, so even a text of a third of all rows has few rows left.
    kinds = ["part", "failed", "good", "toxic"]
    judged = facts.join(known, "key", "left").na.fill(0, ["good", "toxic"])
    copies = judged.groupBy("digest", *kinds).agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("key")).alias("first"))
    same = Window.partitionBy("digest")
    stays = (F.col("first") == F.min("first").over(same)).cast("long")
    later = F.struct((F.col("rows") - F.col("stays")).alias("rows"), F.lit(1 << len("ABCD")).alias("copy"))
    both = F.array(F.struct(F.col("stays").alias("rows"), F.lit(0).alias("copy")), later)
    split = copies.withColumn("stays", stays).select("part", "failed", "good", "toxic", F.explode(both).alias("of"))
    rows = F.col("of.rows")
    return split.groupBy("part", (F.col("failed") + F.col("of.copy")).alias("failed")).agg(
        F.sum(rows).alias("rows"), F.sum(rows * F.col("good")).alias("good"), F.sum(rows * F.col("toxic")).alias("toxic")
    )


def interactions(counts: DataFrame, filters: str) -> DataFrame:
    """The audit from ``failures``; ``filters`` names the filter of each bit by one letter."""
    everyone = 1 << len(filters)
    bit = {letter: 1 << i for i, letter in enumerate(filters)}
    # What each coalition removes: 32 rows for each part.
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removed = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone - 1)))).groupBy("part", "coalition").agg(
        *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("rows", "good", "toxic")],
        F.sum("rows").alias("all"),
        F.sum(F.when(F.col("failed") == F.col("coalition"), F.col("rows")).otherwise(0)).alias("exactly"),
    )
    columns = ["rows", "good", "toxic", "exactly"]
    table = removed.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("coalition", *columns))).alias("by"), F.first("all").alias("all"))

    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = table.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    place = {letter: F.instr("filter_order", letter) for letter in filters}
    before = sum((F.when(place[c] < F.col("step"), b).otherwise(0) for c, b in bit.items()), F.lit(0))
    own = sum((F.when(place[c] == F.col("step"), b).otherwise(0) for c, b in bit.items()), F.lit(0))
    steps = steps.withColumns({"before": before, "own": own})
    at = lambda coalition, column: F.get("by", coalition)[column]
    after = F.col("before") + F.col("own")
    gained = lambda column: at(after, column) - at(F.col("before"), column)
    weights = dict(zip(bit.values(), shapley_weights(len(filters))))
    share = F.coalesce(*[
        F.when(F.col("own") == b, sum((F.lit(w).cast("long") * at(F.lit(s), "rows") for s, w in enumerate(weights[b]) if w), F.lit(0).cast("long")))
        for b in bit.values()
    ])
    return steps.select(
        "part", "filter_order", "step", (F.col("all") - at(after, "rows")).alias("kept"), gained("rows").alias("removed"),
        (at(F.col("own"), "rows") - gained("rows")).alias("redundant"), at(F.col("own"), "exactly").alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"), share.alias("shapley"),
    )


def audit_filters(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Audit the five text filters in every order, for each value of ``part``.

    A text fails A with fewer than 200 words, B if under half of its words are distinct, C if over 2 %
    of its characters are capitals A-Z, D if it holds any of ``#$%&*|``, and E if a smaller key has
    the same text. One row for each part, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but removed before), ``unique_fails``
    (failing only its filter), ``good_lost`` and ``toxic_lost`` (of those removed), and ``shapley``, what
    its filter removes summed over all orders.

    ``labels`` has ``key``, ``quality`` and ``toxic``; a key with several labels has all their marks. A
    null text counts as empty, a null part as the empty string, and a null key as the smallest. Of
    equal rows, one counts as the first. ``key`` must be an integer column.
    """
    return interactions(failures(df, labels, key, text, part), "ABCD" + COPIES)
