"""Helpers that read the caller's session: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Nor is anything broadcast whose values take more than this.
MAX_BROADCAST_BYTES = 256 << 20

# Session settings suggested for large clusters; the library never sets them itself.
# Adaptive execution coalesces small shuffle partitions, splits skewed join partitions and
# turns joins into broadcasts when a side proves small at run time; 256 MB targets keep
# tasks large enough to amortise scheduling yet small enough not to spill.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs stage intermediate tables and checkpoints there so that a lost executor can be
    recovered from shared storage. The setting is read from the session. Only a local-mode
    session, whose executors all live in this process, gets a fresh folder of its own when
    none is set; on a cluster the setting is required.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the shared work folder, and read from there.

    The table is compressed by column and takes a fraction of what a checkpoint does. Later steps
    read only the columns that they need.
    """
    path = work_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` of values.

    One aggregate with partial sums in every task; no rows are gathered.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c, kind in df.dtypes if kind in ("string", "binary")]
    width = sum(texts, F.lit(16 * (len(df.columns) + 1)).cast("long"))
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes")).first()
    return size["rows"] <= max_rows and (size["bytes"] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving that it is small (see ``fits_broadcast``).

    Beyond the bound the frame is returned unchanged and the planner falls back to a
    shuffle join, which adaptive execution can still split when a key is skewed.
    """
    if fits_broadcast(df, max_rows):
        return F.broadcast(df)
    return df
