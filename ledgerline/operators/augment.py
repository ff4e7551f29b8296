"""Grow and perturb a transaction table: exact and approximate resampling with replacement,
amount jitter, new account ids, shifted steps, recomputed balances, injected labels and
injected payer skew.

Every random draw is ``functions.uniform(seed, salt, row_id)``: a hash of the seed, a salt
naming the draw and a stable row identity. Results therefore depend only on the seed and
the input, never on partitioning, task retries or executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import uniform
from ledgerline.schema import TXN_COLUMNS
from ledgerline.session import broadcast_if_small

# Largest indexed input broadcast to the draws instead of shuffling both sides.
MAX_BROADCAST_SEED = 1_000_000
# Draws generated per task.
DRAWS_PER_TASK = 5_000_000


def draw_rows(
    indexed: DataFrame,
    start: int,
    end: int,
    seed: int,
    input_rows: int,
    index_col: str = "row_index",
    id_col: str = "sample_id",
) -> DataFrame:
    """Draws ``start``..``end - 1``, each an independent uniform pick over the input rows.

    ``indexed`` carries a dense index 0..``input_rows`` - 1 in ``index_col``. Each draw id
    hashes to an index and is joined to that row, so repeated input rows are separate
    candidates and the same seed gives the same rows on any cluster. The input is
    broadcast only when it is proven small; otherwise both sides shuffle on the index,
    which is uniform and therefore free of skew.
    """
    if input_rows <= 0:
        raise ValueError("cannot resample an empty table")
    spark = indexed.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-(end - start) // DRAWS_PER_TASK))
    picks = spark.range(start, end, 1, tasks).select(
        F.col("id").alias(id_col),
        F.floor(uniform(seed, "pick", F.col("id")) * F.lit(input_rows)).cast("bigint").alias("_pick"),
    )
    side = broadcast_if_small(indexed, MAX_BROADCAST_SEED)
    return picks.join(side, picks["_pick"] == side[index_col]).drop("_pick", index_col)


def bootstrap_resample(
    indexed: DataFrame,
    n: int,
    seed: int,
    index_col: str = "row_index",
    columns: list[str] | None = None,
) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement over the whole input."""
    columns = columns or [c for c in indexed.columns if c != index_col]
    input_rows = indexed.agg(F.count(F.lit(1))).first()[0]
    return draw_rows(indexed.select(index_col, *columns), 0, n, seed, input_rows, index_col).select(
        *columns
    )


def poisson_thresholds(mean: float, tail: float = 1e-15) -> tuple[int, list[float]]:
    """Lower bound ``k0`` and cumulative probabilities P(K <= k) for k = k0, k0 + 1, ...

    The bounds cover all but ``tail`` of the mass; terms come from log-space so large
    means do not underflow.
    """
    if mean < 0:
        raise ValueError("the fraction must be non-negative")
    if mean == 0:
        return 0, [1.0]
    spread = 12 * math.sqrt(mean) + 12
    k0 = max(0, int(mean - spread))
    k1 = int(mean + spread)
    cdf, total = [], 0.0
    for k in range(k0, k1 + 1):
        total += math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1))
        cdf.append(min(total, 1.0))
        if 1.0 - total < tail and k > mean:
            break
    return k0, cdf


def poisson_count(mean: float, u: Column) -> Column:
    """A Poisson(``mean``) count from a uniform draw ``u`` by inverting the distribution:
    ``k0`` plus the number of cumulative probabilities at or below ``u``. It is a sum of
    comparisons, so it compiles into the generated code of the stage."""
    k0, cdf = poisson_thresholds(mean)
    count = F.lit(k0)
    for c in cdf:
        count = count + (u >= F.lit(c)).cast("int")
    return count.cast("int")


def approx_resample(df: DataFrame, fraction: float, seed: int, row_id: str = "row_id") -> DataFrame:
    """Each row repeated K times, K ~ Poisson(``fraction``) drawn independently per row.

    The output has about ``fraction`` times the input rows. No shuffle is needed: every
    row's count comes from its own id. Rows drawn zero times are dropped after the copies are made: a
    filter on the count would compute the draw anew for each of the count's comparisons.
    """
    drawn = df.withColumn("_u", uniform(seed, "poisson", F.col(row_id)))
    counted = drawn.withColumn("_k", poisson_count(fraction, F.col("_u")))
    return counted.select(
        "*", F.explode_outer(F.array_repeat(F.lit(0), F.col("_k"))).alias("_copy")
    ).where(F.col("_copy").isNotNull()).drop("_u", "_k", "_copy")


def inject_labels(df: DataFrame, ratio: float, seed: int, row_id: str = "row_id") -> DataFrame:
    """Overwrite ``isFraud`` with 1 at probability ``ratio``, independently of every column."""
    draw = uniform(seed, "label", F.col(row_id))
    return df.withColumn("isFraud", (draw < F.lit(float(ratio))).cast("int"))


def inject_skew(
    df: DataFrame,
    hot_key: str,
    share: float,
    seed: int,
    row_id: str = "row_id",
    column: str = "nameOrig",
) -> DataFrame:
    """Reassign each row's ``column`` to ``hot_key`` with probability ``share``."""
    draw = uniform(seed, "skew", F.col(row_id))
    return df.withColumn(
        column, F.when(draw < F.lit(float(share)), F.lit(hot_key)).otherwise(F.col(column))
    )


def recompute_balances(df: DataFrame) -> DataFrame:
    """Balances after each move from the balances before it, ignoring ``type``.

    Payer: old minus amount, floored at 0, a NULL operand giving 0 and NaN propagating.
    Receiver: old plus amount, NULL if either is NULL.
    """
    return df.withColumns(
        {
            "newbalanceOrig": F.greatest(
                F.col("oldbalanceOrg") - F.col("amount"), F.lit(0.0)
            ),
            "newbalanceDest": F.col("oldbalanceDest") + F.col("amount"),
        }
    )


def jitter_amount(
    df: DataFrame, seed: int, row_id: str, low: float = 0.85, high: float = 1.15
) -> DataFrame:
    """Multiply ``amount`` by a factor uniform in [``low``, ``high``), unrounded."""
    factor = F.lit(low) + F.lit(high - low) * uniform(seed, "jitter", F.col(row_id))
    return df.withColumn("amount", F.col("amount") * factor)


def rekey_accounts(df: DataFrame, seed: int, row_id: str, n_accounts: int = 10**9) -> DataFrame:
    """Replace both account ids by ``C`` and an integer uniform in [0, ``n_accounts``)."""

    def account(salt: str) -> Column:
        number = F.floor(uniform(seed, salt, F.col(row_id)) * F.lit(n_accounts)).cast("bigint")
        return F.concat(F.lit("C"), number.cast("string"))

    return df.withColumns({"nameOrig": account("orig"), "nameDest": account("dest")})


def shift_steps(df: DataFrame, seed: int, row_id: str, max_shift: int = 500) -> DataFrame:
    """Add an integer uniform in 0..``max_shift`` - 1 hours to ``step``."""
    shift = F.floor(uniform(seed, "shift", F.col(row_id)) * F.lit(max_shift)).cast("int")
    return df.withColumn("step", F.col("step") + shift)


def upscale_rows(
    indexed_seed: DataFrame,
    start: int,
    end: int,
    seed: int,
    seed_rows: int,
    fraud_ratio: float | None,
    index_col: str = "row_index",
) -> DataFrame:
    """Rows ``start``..``end`` - 1 of an upscaled table: drawn from the seed, then jittered,
    re-keyed, shifted, re-balanced and (unless ``fraud_ratio`` is None) relabelled."""
    rows = draw_rows(
        indexed_seed.select(index_col, *TXN_COLUMNS), start, end, seed, seed_rows, index_col
    )
    rows = shift_steps(rekey_accounts(jitter_amount(rows, seed, "sample_id"), seed, "sample_id"), seed, "sample_id")
    rows = recompute_balances(rows)
    if fraud_ratio is not None:
        rows = inject_labels(rows, fraud_ratio, seed, "sample_id")
    return rows.select("sample_id", *TXN_COLUMNS)



# DuckDB: raw rows with balances recomputed from the balances before each move.
RECOMPUTE_BALANCES_SQL = """
SELECT step, type, amount, nameOrig, oldbalanceOrg,
       CASE WHEN isnan(oldbalanceOrg - amount) THEN oldbalanceOrg - amount
            ELSE greatest(coalesce(oldbalanceOrg - amount, 0.0), 0.0) END AS newbalanceOrig,
       nameDest, oldbalanceDest, oldbalanceDest + amount AS newbalanceDest, isFraud, isFlaggedFraud
FROM txn_raw
"""
