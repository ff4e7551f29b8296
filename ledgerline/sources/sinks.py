"""Writers: append, whole replacement, partitioned replacement with clustering,
partition-level overwrite, and multi-column Z-order clustering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import packed_text, unpacked_text

# Rows sampled to find the cut points of a clustered column.
CUT_SAMPLE_ROWS = 20_000
# A clustered table has files of about this many rows, and enough files to skip some.
CLUSTER_FILE_ROWS = 5_000_000
LEAST_CLUSTER_FILES = 32


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it when absent."""
    df.write.mode("append").parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Create or wholly replace the Parquet table at ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def replace_partitioned(
    df: DataFrame, path: str, partition_col: str, cluster_by: list[str] | None = None, key: str | None = None
) -> None:
    """Replace the whole table, one folder per ``partition_col`` value, rows clustered by
    ``cluster_by`` inside each file so Parquet min/max statistics skip row groups.

    ``rebalance`` lets adaptive execution split a large partition value over several
    tasks and files instead of funnelling it through one. ``key`` names a column of hashes in
    hexadecimal text, which is shuffled as bytes.
    """
    _partitioned_writer(df, partition_col, cluster_by, key).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, cluster_by: list[str] | None = None
) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; others stay.

    Rows are shuffled only to be clustered. Without ``cluster_by`` every task writes a file for each
    ``partition_col`` value it holds, so its rows should be grouped, as they are if read from a
    partitioned table.
    """
    writer = _partitioned_writer(df, partition_col, cluster_by) if cluster_by else df.write.option("compression", "zstd").partitionBy(partition_col)
    writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def _partitioned_writer(df: DataFrame, partition_col: str, cluster_by: list[str] | None, key: str | None = None):
    laid_out = (df.withColumn(key, packed_text(key)) if key else df).hint("rebalance", partition_col)
    laid_out = laid_out.withColumn(key, unpacked_text(key)) if key else laid_out
    if cluster_by:
        laid_out = laid_out.sortWithinPartitions(partition_col, *cluster_by)
    return laid_out.write.option("compression", "zstd").partitionBy(partition_col)


def zorder_key(columns: list[Column], bits: int = 10) -> Column:
    """Interleave the low ``bits`` bits of several non-negative integer columns.

    Rows close in every column get close keys, so sorting by the key clusters files on all
    columns at once. Map values to bucket numbers first (see ``bucket_numbers``).
    """
    if not columns:
        raise ValueError("zorder_key needs at least one column")
    key = F.lit(0).cast("bigint")
    width = len(columns)
    for bit in range(bits):
        for i, c in enumerate(columns):
            b = F.shiftright(c.cast("bigint"), bit).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(b, bit * width + i))
    return key


def bucket_numbers(df: DataFrame, column: str, buckets: int = 1024) -> Column:
    """A bucket number in [0, ``buckets``) that follows the order of the column's values.

    The cut points come from a fixed-size sample of the rows, drawn by a hash. A value that
    fills several buckets gets the first of them, so columns with few values spread as widely as
    others. NULL is in bucket 0. ``buckets`` must be a power of two.
    """
    values = df.where(F.col(column).isNotNull()).select(column, F.xxhash64(*df.columns).alias("_draw"))
    sample = sorted(r[0] for r in values.orderBy("_draw", column).limit(CUT_SAMPLE_ROWS).collect())
    if not sample:
        return F.lit(0)
    cuts = F.lit([sample[i * len(sample) // buckets] for i in range(1, buckets)]).cast(f"array<{dict(df.dtypes)[column]}>")
    # Count the cut points below a value by halving steps.
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(buckets.bit_length() - 1))])
    below = F.reduce(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) < F.col(column), at + step).otherwise(at))
    return F.coalesce(below, F.lit(0))


def zorder_write(
    df: DataFrame,
    path: str,
    columns: list[str],
    partition_col: str | None = None,
    files: int | None = None,
) -> None:
    """Replace the table at ``path`` with rows range-partitioned and sorted by a Z-order key
    over ``columns`` (inside each ``partition_col`` value when given). One column is a plain
    range clustering. ``df`` is read several times, so pass one that is stored. By default the
    number of files follows the number of rows."""
    if len(columns) == 1:
        key = F.col(columns[0])
    else:
        key = zorder_key([bucket_numbers(df, c) for c in columns])
    keyed = df.withColumn("_zorder", key)
    sort_cols = ([partition_col] if partition_col else []) + ["_zorder"]
    n = files or max(LEAST_CLUSTER_FILES, df.count() // CLUSTER_FILE_ROWS)
    laid_out = keyed.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).drop("_zorder")
    writer = laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
