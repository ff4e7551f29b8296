"""Following payments through several accounts: money that returns, and closeness to fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import walks
from ledgerline.operators.joins import DEFAULT_HOT_SHARE, hot_keys, hot_keys_from_counts, salted_join
from ledgerline.operators.refine import SILVER_ROWS_SQL
from ledgerline.schema import KEY_COLUMN
from ledgerline.session import checkpoint, staged

# Hours within which money must be back with its sender.
RETURN_HOURS = 72
# The chance that a walker goes back to an account with known fraud instead of following a payment.
RESTART = 0.15


def payments_by_window(once: DataFrame, hours: int) -> DataFrame:
    """Payments between different accounts, once per hour, in windows of ``2 * hours`` hours.

    ``once`` has one row for each ``nameOrig``, ``nameDest`` and ``step``, and is read several times.
    Windows overlap by half, and a payment is ``first`` in the one whose first half holds it, so all
    that follows it within ``hours`` lies in the same window. Payments that can't be part of a round
    trip are left out: those of a payer who receives nothing or to a receiver who pays nothing there.
    ``payer_rank`` and ``payee_rank`` order the accounts of a window by their number of payments.
    """
    window = F.floor(F.col("step") / hours)
    paid = once.select(F.col("nameOrig").alias("payer"), F.col("nameDest").alias("payee"), "step")
    paid = paid.withColumn("window", F.explode(F.array(window - 1, window))).withColumn("first", F.col("window") == window)
    ends = F.array(
        F.struct(F.col("payer").alias("account"), F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("payee").alias("account"), F.lit(0).alias("out"), F.lit(1).alias("in")),
    )
    busy = paid.select("window", F.explode(ends).alias("end")).groupBy("window", "end.account").agg(F.sum("end.out").alias("out"), F.sum("end.in").alias("in"))
    # Each payment is in two windows. Accounts with many payments stay even if they only pay or only receive, as the joins must spread their payments too.
    many = max(1.0, 2 * once.count() * DEFAULT_HOT_SHARE)
    counted = checkpoint(busy.where((F.col("out") > 0) & (F.col("in") > 0) | (F.greatest("out", "in") >= many)))
    between = counted.where("out > 0 and in > 0").select("window", "account", F.struct(F.expr("out + in").alias("n"), "account").alias("rank"))
    for side, count in (("payer", "out"), ("payee", "in")):
        named = F.col("account").alias(side)
        hot = counted.where(F.col(count) >= many).select("window", named)
        paid = salted_join(paid, between.select("window", named, F.col("rank").alias(f"{side}_rank")), ["window", side], "inner", hot)
    return paid


def successive_pairs(paid: DataFrame, hours: int) -> DataFrame:
    """Pairs of payments ``source`` to ``middle`` to ``target``, unless ``middle`` is the busiest of the three.

    So a busy account's receipts never meet all its payments: each pair is found from an account with
    fewer payments than one of its neighbours, which bounds the pairs by payments^1.5.
    """
    into = paid.select("window", F.col("payer").alias("source"), F.col("payee").alias("middle"), F.col("step").alias("step_in"),
                       F.col("first").alias("first_in"), F.expr("payee_rank < payer_rank").alias("calmer"))
    onward = paid.select("window", F.col("payer").alias("middle"), F.col("payee").alias("target"), F.col("step").alias("step_out"),
                         F.col("first").alias("first_out"), F.expr("payer_rank < payee_rank").alias("calmer"))
    keys = ["window", "middle"]
    columns = ["window", "source", "middle", "target", "step_in", "step_out", "first_in", "first_out"]
    from_calm = salted_join(onward.drop("calmer"), into.where("calmer").drop("calmer"), keys, "inner", checkpoint(hot_keys(onward.select(keys), keys)))
    rest = into.where("not calmer").drop("calmer")
    to_calm = salted_join(rest, onward.where("calmer").drop("calmer"), keys, "inner", checkpoint(hot_keys(rest.select(keys), keys)))
    return from_calm.select(columns).unionByName(to_calm.select(columns)).where((F.abs(F.col("step_in") - F.col("step_out")) < hours) & (F.col("source") != F.col("target")))


def round_trip_payments(silver: DataFrame, hours: int = RETURN_HOURS) -> DataFrame:
    """Transactions whose money can be back with the payer within ``hours``, over at most four payments.

    Each payment of a round trip is made by the receiver of the one before, in the same hour or later.
    ``return_step`` is the earliest hour at which any round trip of the transaction ends, and
    ``payment_count`` the fewest payments of any. A trip of three or four payments is put together
    from two halves that meet in two accounts; what counts of the second half is only how early it
    ends, so a running minimum replaces all pairs of halves.
    """
    keys = ["nameOrig", "nameDest", "step"]
    rows = silver.where("step is not null and nameDest <> nameOrig").select(KEY_COLUMN, *keys, "amount")
    once = checkpoint(rows.groupBy(keys).agg(F.count(F.lit(1)).alias("rows")))
    paid = checkpoint(payments_by_window(once, hours))
    pairs = checkpoint(successive_pairs(paid, hours))
    none, ask = F.lit(None).cast("int"), ["window", "start_at", "end_at", "start"]

    def way(df: DataFrame, start_at: str, end_at: str, start: str, one: Column, two: Column) -> DataFrame:
        names = dict(zip(ask, ["window", start_at, end_at, start]))
        return df.select(*[F.col(c).alias(name) for name, c in names.items()], one.alias("one"), two.alias("two"))

    def question(df: DataFrame, payer: str, payee: str, step: str, start_at: str, end_at: str, start: str, count: int, closing: Column) -> DataFrame:
        names = {"window": "window", "start_at": start_at, "end_at": end_at, "start": start, "nameOrig": payer, "nameDest": payee, "step": step}
        return df.select(*[F.col(c).alias(name) for name, c in names.items()], F.lit(count).alias("count"), closing.alias("closing"))

    onward = pairs.where("step_in <= step_out")
    ways = way(paid, "payer", "payee", "step", F.col("step"), none).unionByName(way(onward, "source", "target", "step_in", none, F.col("step_out")))
    begun = onward.where("first_in").groupBy("window", "source", "middle", "target", "step_in").agg(F.min("step_out").alias("step_out"))
    questions = checkpoint(
        question(paid.where("first"), "payer", "payee", "step", "payee", "payer", "step", 1, none)
        .unionByName(question(begun, "source", "middle", "step_in", "target", "source", "step_out", 2, none))
        # Here the pair is the last and the first payment of the trip.
        .unionByName(question(pairs.where("first_out and step_out <= step_in"), "middle", "target", "step_out", "target", "source", "step_out", 2, F.col("step_in")))
    )
    known = ways.unionByName(questions.select(*ask, none.alias("one"), none.alias("two"))).groupBy(ask).agg(F.min("one").alias("one"), F.min("two").alias("two"))
    later = Window.partitionBy("window", "start_at", "end_at").orderBy(F.col("start").desc())
    answers = known.select(*ask, F.min("one").over(later).alias("one"), F.min("two").over(later).alias("two")).where("one is not null or two is not null")
    met = salted_join(questions, answers, ask, "inner", hot_keys(questions.select(ask), ask))

    def back(end: str) -> Column:
        last = F.when(F.col("closing").isNull(), F.col(end)).when(F.col(end) <= F.col("closing"), F.col("closing"))
        return F.when(last < F.col("step") + hours, last)

    trips = met.select(*keys, "count", back("one").alias("one"), back("two").alias("two")).where("one is not null or two is not null")
    best = trips.groupBy(keys).agg(
        F.min(F.least("one", "two")).alias("return_step"),
        F.min(F.col("count") + F.when(F.col("one").isNotNull(), 1).otherwise(2)).alias("payment_count"),
    )
    return salted_join(rows, best, keys, "inner", hot_keys_from_counts(once, keys, "rows")).select(KEY_COLUMN, "nameOrig", "step", "amount", "return_step", "payment_count")


def fraud_closeness(silver: DataFrame, tolerance: float = 0.0004) -> DataFrame:
    """How much of its time a walker that starts at accounts with known fraud spends at each account.

    The walker follows payments in both directions and returns to a known account with the chance
    ``RESTART`` at each step. One row per linked account; without known fraud there is none. Links are
    packed by number instead of name (see ``walks``), so that a step is cheap.
    """
    fraud = F.coalesce(F.col("isFraud") == 1, F.lit(False))
    rows = staged(silver.where("nameDest <> nameOrig").select("nameOrig", "nameDest", fraud.alias("fraud")), "payments")
    ends = rows.select(F.explode(F.array("nameOrig", "nameDest")).alias("account"), "fraud")
    accounts = staged(ends.groupBy("account").agg(F.count(F.lit(1)).alias("degree"), F.max("fraud").alias("known")), "accounts")
    seed, size = 0, None
    while size is None or size["numbers"] < size["accounts"]:  # until no two accounts have one number
        seed += 1
        number = lambda name: F.xxhash64(F.col(name), F.lit(seed))
        size = accounts.agg(
            F.count(F.lit(1)).alias("accounts"), F.count_distinct(number("account")).alias("numbers"),
            F.count_if("known").alias("known"), F.coalesce(F.sum("degree"), F.lit(0)).alias("links"),
        ).first()
    blocks = max(walks.MIN_BLOCKS, size["accounts"] // walks.BLOCK_ACCOUNTS + 1, size["links"] // walks.BLOCK_LINKS + 1)
    block = lambda name: F.pmod(F.col(name), F.lit(blocks)).cast("int")
    numbered = accounts.withColumn("node", number("account")).withColumn("block", block("node"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    if not size["known"]:
        return accounts.where("false").select(F.col("account").alias("account_id"), F.lit(0.0).alias("closeness"), "known")
    numbers = rows.select(number("nameOrig").alias("one"), number("nameDest").alias("two"))
    both = F.array(F.struct(F.col("one").alias("node"), F.col("two").alias("other")), F.struct(F.col("two").alias("node"), F.col("one").alias("other")))
    links = numbers.select(F.inline(both)).select(block("node").alias("block"), "node", block("other").alias("peer"), "other")
    home = numbered.where("known").select("block", "node", F.lit(walks.HOME).alias("peer"), F.lit(0).cast("long").alias("other"))
    shares = walks.shares_per_link(walks.packed_tiles(links.unionByName(home), blocks), RESTART, size["known"], tolerance)
    placed = numbered.select("account", "degree", "known", "block", place.alias("place"))
    spent = staged(placed.join(shares, ["block", "place"]).select("account", (F.col("share") * F.col("degree")).alias("spent"), "known"), "closeness")
    total = spent.agg(F.sum("spent")).scalar()
    return spent.select(F.col("account").alias("account_id"), (F.col("spent") / total).alias("closeness"), "known")


def _next_payment(before: str) -> str:
    return (
        f"SELECT h.payer, h.payee, h.start, e.payee AS holder, min(e.step) AS step FROM {before} h "
        f"JOIN e ON e.payer = h.holder AND e.step BETWEEN h.step AND h.start + {RETURN_HOURS - 1} GROUP BY ALL"
    )


# DuckDB: where money can be after two, three and four payments, and how early.
ROUND_TRIP_PAYMENTS_SQL = f"""
WITH s AS MATERIALIZED ({SILVER_ROWS_SQL}),
e AS MATERIALIZED (SELECT DISTINCT nameOrig AS payer, nameDest AS payee, step FROM s WHERE step IS NOT NULL AND nameDest <> nameOrig),
h1 AS (SELECT payer, payee, step AS start, payee AS holder, step FROM e),
h2 AS MATERIALIZED ({_next_payment("h1")}),
h3 AS MATERIALIZED ({_next_payment("h2")}),
h4 AS ({_next_payment("h3")}),
back AS (SELECT *, 2 AS n FROM h2 UNION ALL SELECT *, 3 FROM h3 UNION ALL SELECT *, 4 FROM h4),
best AS (SELECT payer, payee, start, min(step) AS return_step, min(n) AS payment_count FROM back WHERE holder = payer GROUP BY ALL)
SELECT s.transaction_id, s.nameOrig, s.step, s.amount, b.return_step, b.payment_count
FROM s JOIN best b ON s.nameOrig = b.payer AND s.nameDest = b.payee AND s.step = b.start
"""
