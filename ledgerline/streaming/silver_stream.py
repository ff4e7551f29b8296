"""Keep Silver current from Bronze read as a stream.

Each micro-batch is cast, filtered, keyed and deduplicated like the batch Silver job, then
merged into the day-partitioned Silver table so that the latest delivery of a key wins over
both the stored row and the batch. That merge is idempotent, so a replayed micro-batch or a
restart from the checkpoint leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import refine
from ledgerline.plans.jobs import read_silver, upsert_table
from ledgerline.schema import LOAD_COLUMNS, TXN_SCHEMA

# Bronze's columns as the stream reads them.
BRONZE_SCHEMA = T.StructType(
    TXN_SCHEMA.fields
    + [
        T.StructField(LOAD_COLUMNS[0], T.TimestampType(), True),
        T.StructField(LOAD_COLUMNS[1], T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
    ]
)


def upsert_batch(silver_path: str):
    """A ``foreachBatch`` function merging one micro-batch into Silver, latest wins."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = refine.silver_rows(batch)
        upsert_table(batch.sparkSession, rows, silver_path, prefer="latest")

    return apply


def start_silver_stream(
    spark: SparkSession,
    bronze_dir: str,
    silver_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start merging new Bronze files into Silver.

    ``file_pattern`` (a glob on file names) limits the stream to matching files.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(bronze_dir)
        .writeStream.foreachBatch(upsert_batch(silver_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def run_silver_stream(
    spark: SparkSession, bronze_dir: str, silver_path: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Merge every Bronze file not merged yet, wait for it, and return the Silver table."""
    query = start_silver_stream(
        spark, bronze_dir, silver_path, checkpoint_path,
        max_files_per_trigger=max_files_per_trigger, file_pattern=file_pattern,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_silver(spark, silver_path)
