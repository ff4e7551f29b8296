"""Land raw transaction files into Bronze continuously.

The raw folder is read as a file stream with the fixed layout; each micro-batch is stamped
with its processing time and the path of the file each row came from, and appended through
the Parquet file sink. The sink's commit log and the stream checkpoint together give
exactly-once landing: a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.schema import TXN_COLUMNS, TXN_SCHEMA


def bronze_stream(
    spark: SparkSession,
    raw_dir: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """The raw folder as a stream of Bronze rows with lineage columns.

    ``file_pattern`` (a glob on file names) limits the stream to matching files.
    """
    reader = spark.readStream.schema(TXN_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(raw_dir)
    return rows.select(
        *TXN_COLUMNS,
        F.current_timestamp().alias("ingest_timestamp"),
        F.col("_metadata.file_path").alias("source_file"),
    )


def start_bronze_stream(
    spark: SparkSession,
    raw_dir: str,
    bronze_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start appending new raw files to Bronze.

    ``available_now`` processes everything present and stops; otherwise the query keeps
    running on a ``processing_time`` trigger.
    """
    writer = (
        bronze_stream(spark, raw_dir, max_files_per_trigger, file_pattern)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start(bronze_path)


def run_bronze_stream(
    spark: SparkSession,
    raw_dir: str,
    bronze_path: str,
    checkpoint_path: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every raw file not landed yet, wait for it, and return the Bronze table."""
    query = start_bronze_stream(
        spark, raw_dir, bronze_path, checkpoint_path,
        max_files_per_trigger=max_files_per_trigger, file_pattern=file_pattern,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(bronze_path)
