"""Small shared helpers for operators that process text inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Rows handed to an operator at once: long texts stay a few MB in a Python worker.
ROWS_PER_SLICE = 256


def map_slices(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
    rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Apply a function to small slices of ``df``; ``make`` builds it once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield function(batch.slice(start, rows))

    return df.mapInArrow(run, schema)


def read_model_text(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, from a local path or any store Spark can read.

    A vocabulary is a few MB whatever the corpus, so it can go to every task.
    """
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]
