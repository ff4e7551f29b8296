"""Readers: Parquet tables, the text seed and stable row identities from file metadata."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import parse_double_text, parse_int_text
from ledgerline.schema import TXN_COLUMNS
from ledgerline.session import broadcast_if_small

# Most files a dense row index will broadcast offsets for.
MAX_INDEXED_FILES = 1_000_000


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder named ``<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name glob that make table ``name`` under ``root`` a file stream.

    A table stored as a folder is streamed as that folder; a table stored as a single file
    is streamed from ``root`` with a glob matching only its file name.
    """
    path = table_path(root, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return path, None
    return root.rstrip("/"), f"{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; a missing path is an error."""
    return read_parquet(spark, table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder; a missing path raises an error at once."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that a job stored, with the schemas of its files merged.

    A partitioned table that was stored without any row has no files; it reads as an empty table of
    ``schema``. A missing path is an error.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)


def read_seed_csv(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Read a header CSV of the 11-column layout.

    By default every field is read as text and matched to the layout by its header name, ready
    for ``refine.read_text_layout``; a column that the header lacks is NULL.
    ``infer_schema=True`` asks Spark to guess the types instead, which costs an extra pass over
    the file. A missing file is an error.
    """
    reader = spark.read.option("header", True)
    if infer_schema:
        return reader.option("inferSchema", True).csv(path)
    fields = reader.csv(path)
    return fields.select(
        *[(fields[c] if c in fields.columns else F.lit(None).cast("string")).alias(c) for c in TXN_COLUMNS]
    )


def named_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lines of CSV files, and find the header of each file.

    ``lines`` has ``file_name``, ``line_no`` (1 is the header) and ``line``. Returns the other lines
    that aren't empty with their ``fields`` and ``header``, and the headers by ``file_name``.
    """
    pattern = F.lit(r',("(?:[^"]|"")*"|[^,]*)')
    quoted = F.regexp_extract_all(F.concat(F.lit(","), "line"), pattern, F.lit(1))

    def value(field: Column) -> Column:
        inner = F.replace(F.regexp_replace(field, '^"|"$', ""), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).when(field != "", field)

    split = lines.where(F.col("line") != "").withColumn("fields", F.transform(quoted, value))
    headers = split.where("line_no = 1").select("file_name", F.col("fields").alias("header"))
    small = broadcast_if_small(headers, MAX_INDEXED_FILES)
    return split.where("line_no > 1").join(small, "file_name"), headers


def csv_line_fields(lines: DataFrame) -> DataFrame:
    """The layout's fields as text from the lines of CSV files whose headers differ.

    ``lines`` are as for ``named_lines``. Each field goes to the column its own file's header names.
    Missing and empty fields are NULL, empty lines are left out, and repeated lines stay.
    """
    named, _ = named_lines(lines)
    at = {c: F.array_position("header", c).cast("int") - 1 for c in TXN_COLUMNS}
    return named.select(*[F.when(i >= 0, F.get("fields", i)).alias(c) for c, i in at.items()])


def inferred_types(lines: DataFrame) -> DataFrame:
    """The narrowest type that holds all values of each column the files' headers name.

    ``lines`` are as for ``named_lines``. One row for each ``column_name``: ``inferred_type`` (``int``,
    ``double`` or ``string``, by the rules for text fields; ``string`` without any value),
    ``file_count`` and ``value_count`` (fields that aren't empty). Types form an order, so every task
    reports the widest one it met for a column, and no value is shuffled.
    """
    named, headers = named_lines(lines)
    placed = named.select(F.explode(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))).alias("of"))
    value = F.col("of.value")
    width = F.when(parse_int_text(value).isNotNull(), 0).when(parse_double_text(value).isNotNull(), 1).otherwise(2)
    # Fields beyond the header have no name, and those a line doesn't reach no value.
    found = placed.where(F.col("of.name").isNotNull() & (value != "")).groupBy(F.col("of.name").alias("column_name"))
    values = found.agg(F.count(F.lit(1)).alias("value_count"), F.max(width).alias("width"))
    names = headers.select(F.explode(F.array_distinct("header")).alias("column_name")).where("column_name is not null")
    return names.groupBy("column_name").agg(F.count(F.lit(1)).alias("file_count")).join(values, "column_name", "left").select(
        "column_name",
        F.coalesce(F.get(F.array(F.lit("int"), F.lit("double"), F.lit("string")), F.col("width")), F.lit("string")).alias("inferred_type"),
        "file_count", F.coalesce("value_count", F.lit(0)).alias("value_count"),
    )


def with_file_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a 64-bit row identity from the source file and the row's position in it.

    A file is known by its name and the partition folders above it.

    It needs the ``_metadata`` column of a file scan, so call it directly on the result of
    ``spark.read``. The value does not depend on how the scan is split into partitions,
    nor on the folder the table is read from.
    """
    file = F.regexp_extract(F.col("_metadata.file_path"), r"((?:[^/=]+=[^/]*/)*[^/]+)$", 1)
    return df.withColumn(name, F.xxhash64(file, F.col("_metadata.row_index")))


def with_dense_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a dense index 0..N-1 over the rows of a Parquet scan, ordered by file and position.

    Per-file row counts (one small aggregate) give each file an offset; the offsets are
    joined back by broadcast once their count is checked. The index does not depend on the
    scan's partitioning.
    """
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    per_file = located.groupBy("_file").agg((F.max("_pos") + 1).alias("_rows"))
    offsets = per_file.select(
        "_file",
        (
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    offsets = broadcast_if_small(offsets, MAX_INDEXED_FILES)
    return (
        located.join(offsets, "_file")
        .withColumn(name, F.col("_offset") + F.col("_pos"))
        .drop("_file", "_pos", "_offset")
    )
