"""Silver preparation: typing, dropping rows without key columns, the content-hash key,
latest-delivery deduplication, lineage columns and the stage audit.

All functions are lazy transformations; none collects rows or changes session settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import parse_double_text, parse_int_text, transaction_key
from ledgerline.schema import KEY_COLUMN, REQUIRED_COLUMNS, TXN_COLUMNS, TXN_TYPES


def cast_schema(df: DataFrame, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Give the layout columns their pinned types; a value that does not convert is NULL.

    Text columns are parsed strictly (see ``parse_int_text``/``parse_double_text``); other
    source types use ``try_cast``. A column that already has its type is left untouched, so
    well-typed input costs nothing. Columns outside the layout pass through unchanged.
    """
    types = types or TXN_TYPES
    fields = {f.name: f.dataType for f in df.schema.fields}
    changes: dict[str, Column] = {}
    for name, target in types.items():
        if name not in fields or fields[name] == target:
            continue
        if isinstance(fields[name], T.StringType) and isinstance(target, T.IntegerType):
            changes[name] = parse_int_text(name)
        elif isinstance(fields[name], T.StringType) and isinstance(target, T.DoubleType):
            changes[name] = parse_double_text(name)
        else:
            changes[name] = F.col(name).try_cast(target)
    return df.withColumns(changes) if changes else df


def read_text_layout(df: DataFrame) -> DataFrame:
    """Type a text copy of the layout (such as a header CSV) and keep the 11 columns in order.

    No row is dropped and the string columns stay exactly as stored.
    """
    return cast_schema(df).select(*TXN_COLUMNS)


def key_missing(required: list[str] | None = None) -> Column:
    """True where a required column is NULL or the amount is NaN."""
    required = required or REQUIRED_COLUMNS
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    if "amount" in required:
        cond = cond | F.isnan(F.col("amount"))
    return cond


def drop_null_keys(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows lacking the payer, the amount or the type, or with a NaN amount.

    Empty strings are values, not NULLs, and stay. The predicate is a plain filter, so it is
    pushed into the Parquet scan as far as the format allows.
    """
    return df.where(~key_missing(required))


def add_transaction_id(df: DataFrame, parts: list[str] | None = None) -> DataFrame:
    """Append the content-hash key ``transaction_id`` (see ``transaction_key``)."""
    return df.withColumn(KEY_COLUMN, transaction_key(parts))


def prepare_silver_input(df: DataFrame) -> DataFrame:
    """Cast, drop rows missing a key column, and add the key: Silver's row-level steps."""
    return add_transaction_id(drop_null_keys(cast_schema(df)))


def latest_first_order(df: DataFrame, key: str = KEY_COLUMN) -> list[Column]:
    """Sort order that puts the surviving row of a key first.

    The latest ``ingest_timestamp`` wins; among rows sharing it, the smallest by the other
    columns in table order, NULL first. The order is total up to identical rows, so the
    survivor does not depend on partitioning or arrival order.
    """
    order: list[Column] = []
    if "ingest_timestamp" in df.columns:
        order.append(F.col("ingest_timestamp").desc_nulls_last())
    order += [
        F.col(c).asc_nulls_first()
        for c in df.columns
        if c not in (key, "ingest_timestamp")
    ]
    return order


def survivor_order_key(df: DataFrame, key: str = KEY_COLUMN) -> Column:
    """A struct whose smallest value marks the surviving row, for use with ``min_by``.

    It encodes ``latest_first_order``: the negated load time first (a NULL load time last),
    then the other columns in table order; struct comparison puts NULL fields first.
    """
    parts: list[Column] = []
    if "ingest_timestamp" in df.columns:
        parts.append(
            F.coalesce(-F.unix_micros("ingest_timestamp"), F.lit(2**63 - 1)).alias("_latest")
        )
    parts += [F.col(c) for c in df.columns if c not in (key, "ingest_timestamp")]
    return F.struct(*parts)


def dedup_by_key(df: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Keep one row per key: the latest delivery, ties settled by ``latest_first_order``.

    Planned as a hash shuffle on the key with ``row_number() = 1``; Spark adds a partial
    group limit before the shuffle, so repeated deliveries are thinned map-side. The key is
    a content hash, so even a very hot account spreads evenly across partitions.
    """
    w = Window.partitionBy(key).orderBy(*latest_first_order(df, key))
    return (
        df.withColumn("_survivor", F.row_number().over(w))
        .where(F.col("_survivor") == 1)
        .drop("_survivor")
    )


def latest_deliveries(df: DataFrame) -> DataFrame:
    """The rows with their ``transaction_id``, one for each (see ``dedup_by_key``).

    The hash is shuffled as bytes, which take half the room of its text.
    """
    keyed = df.withColumn(KEY_COLUMN, F.unhex(transaction_key()))
    return dedup_by_key(keyed).withColumn(KEY_COLUMN, F.lower(F.hex(KEY_COLUMN)))


def silver_rows(landed: DataFrame) -> DataFrame:
    """Silver's content computed from Bronze rows: cast, drop, key, latest-wins dedup."""
    return latest_deliveries(drop_null_keys(cast_schema(landed)))


def add_ingest_metadata(
    df: DataFrame, load_time: Column | None = None, source_file: str | Column | None = None
) -> DataFrame:
    """Stamp every row with its load time and source path.

    ``load_time`` defaults to the query's ``current_timestamp()``; pass a literal to make runs
    comparable. ``source_file`` defaults to the path of the file each row came from.
    """
    if load_time is None:
        load_time = F.current_timestamp()
    if source_file is None:
        source = F.col("_metadata.file_path")
    elif isinstance(source_file, str):
        source = F.lit(source_file)
    else:
        source = source_file
    return df.withColumns(
        {"ingest_timestamp": load_time.cast("timestamp"), "source_file": source}
    )


def stage_row_counts(landed: DataFrame) -> DataFrame:
    """One row auditing the Silver stage: rows read, dropped for a missing key column,
    dropped as duplicates, and stored. One aggregation with a two-phase distinct count."""
    typed = cast_schema(landed)
    missing = key_missing()
    stats = typed.withColumn(
        "_tid", F.when(~missing, transaction_key())
    ).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(missing).alias("dropped_null"),
        F.count_distinct("_tid").alias("rows_stored"),
    )
    return stats.select(
        "rows_read",
        "dropped_null",
        (F.col("rows_read") - F.col("dropped_null") - F.col("rows_stored")).alias(
            "dropped_duplicate"
        ),
        "rows_stored",
    )


def _java_double_text(c: str) -> str:
    """DuckDB expression rendering a double the way Spark casts a double to text."""
    plain = f"CAST(abs({c}) AS VARCHAR)"
    digits = f"regexp_replace({plain}, '\\.', '')"
    big_sig = f"rtrim({digits}, '0')"
    big = (
        f"(CASE WHEN {c} < 0 THEN '-' ELSE '' END) || left({big_sig}, 1) || '.' || "
        f"(CASE WHEN length({big_sig}) > 1 THEN substr({big_sig}, 2) ELSE '0' END) || "
        f"'E' || CAST(length(split_part({plain}, '.', 1)) - 1 AS VARCHAR)"
    )
    frac = f"split_part({plain}, '.', 2)"
    small_sig = f"rtrim(ltrim({frac}, '0'), '0')"
    small = (
        f"(CASE WHEN {c} < 0 THEN '-' ELSE '' END) || left({small_sig}, 1) || '.' || "
        f"(CASE WHEN length({small_sig}) > 1 THEN substr({small_sig}, 2) ELSE '0' END) || "
        f"'E-' || CAST(length({frac}) - length(ltrim({frac}, '0')) + 1 AS VARCHAR)"
    )
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'NaN' "
        f"WHEN {c} = 0 THEN '0.0' "
        f"WHEN abs({c}) >= 1e7 THEN {big} "
        f"WHEN abs({c}) < 1e-3 AND {plain} NOT LIKE '%e%' THEN {small} "
        f"ELSE CAST({c} AS VARCHAR) END)"
    )


# DuckDB: Bronze rows after Silver's drop, with the content-hash key.
KEYED_LANDED_SQL = f"""
SELECT *, sha256(concat_ws('||', nameOrig, nameDest, CAST(step AS VARCHAR),
                           {_java_double_text('amount')})) AS transaction_id
FROM txn_landed
WHERE nameOrig IS NOT NULL AND amount IS NOT NULL AND type IS NOT NULL AND NOT isnan(amount)
"""

# DuckDB: the latest-wins survivor order over the 14 Bronze columns.
SURVIVOR_ORDER_SQL = (
    "ingest_timestamp DESC NULLS LAST, step ASC NULLS FIRST, type ASC NULLS FIRST, "
    "amount ASC NULLS FIRST, nameOrig ASC NULLS FIRST, oldbalanceOrg ASC NULLS FIRST, "
    "newbalanceOrig ASC NULLS FIRST, nameDest ASC NULLS FIRST, "
    "oldbalanceDest ASC NULLS FIRST, newbalanceDest ASC NULLS FIRST, "
    "isFraud ASC NULLS FIRST, isFlaggedFraud ASC NULLS FIRST, "
    "source_file ASC NULLS FIRST, channel ASC NULLS FIRST"
)

# DuckDB: Silver's rows, one per transaction_id, the latest delivery winning.
SILVER_ROWS_SQL = f"""
SELECT * EXCLUDE (_survivor) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {SURVIVOR_ORDER_SQL})
         AS _survivor
  FROM ({KEYED_LANDED_SQL}) keyed)
WHERE _survivor = 1
"""

# DuckDB: every Bronze row with its key, none dropped.
TRANSACTION_ID_SQL = f"""
SELECT *, sha256(concat_ws('||', nameOrig, nameDest, CAST(step AS VARCHAR),
                           {_java_double_text('amount')})) AS transaction_id
FROM txn_landed
"""

# DuckDB: one Bronze row per key over all rows, the latest delivery winning.
DEDUP_BY_KEY_SQL = f"""
SELECT * EXCLUDE (_survivor) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {SURVIVOR_ORDER_SQL})
         AS _survivor
  FROM ({TRANSACTION_ID_SQL}) keyed)
WHERE _survivor = 1
"""

# DuckDB: Bronze rows that keep their payer, amount and type.
DROP_NULL_KEYS_SQL = """
SELECT * FROM txn_landed
WHERE nameOrig IS NOT NULL AND amount IS NOT NULL AND type IS NOT NULL AND NOT isnan(amount)
"""

# DuckDB: the Silver stage audit.
STAGE_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM txn_landed) AS rows_read,
       (SELECT count(*) FROM txn_landed) - (SELECT count(*) FROM ({KEYED_LANDED_SQL}) k)
         AS dropped_null,
       (SELECT count(*) FROM ({KEYED_LANDED_SQL}) k)
         - (SELECT count(DISTINCT transaction_id) FROM ({KEYED_LANDED_SQL}) k)
         AS dropped_duplicate,
       (SELECT count(DISTINCT transaction_id) FROM ({KEYED_LANDED_SQL}) k) AS rows_stored
"""


def _duck_int_text(c: str) -> str:
    return (
        f"TRY_CAST(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
        f"THEN trim({c}) END AS INTEGER) AS {c}"
    )


def _duck_double_text(c: str) -> str:
    return (
        f"CASE WHEN trim({c}) = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match(trim({c}), "
        f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"
    )


# DuckDB: the text seed typed with the fixed layout, no row dropped.
SEED_CAST_SCHEMA_SQL = f"""
SELECT {_duck_int_text('step')}, type, {_duck_double_text('amount')}, nameOrig,
       {_duck_double_text('oldbalanceOrg')}, {_duck_double_text('newbalanceOrig')}, nameDest,
       {_duck_double_text('oldbalanceDest')}, {_duck_double_text('newbalanceDest')},
       {_duck_int_text('isFraud')}, {_duck_int_text('isFlaggedFraud')}
FROM txn_seed
"""
