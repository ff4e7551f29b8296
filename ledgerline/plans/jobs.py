"""Layer jobs: upscale a seed into raw, land raw into Bronze, upsert Bronze into Silver,
publish Gold, refresh Gold incrementally, train the fraud model and score new rows.

Each job reads and writes Parquet paths its caller supplies, logs its row counts and
returns a DataFrame of what it produced. Intermediate results that several steps reuse are
checkpointed to the shared folder named by ``spark.checkpoint.dir``, so a lost executor is
recovered from storage instead of recomputing a long lineage.
"""

from __future__ import annotations

import logging
import math
import time
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import augment, audit, history, marts, merge, model, quality, refine
from ledgerline.operators.marts import with_day_bucket
from ledgerline.schema import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_FRAUD_RATIO,
    DEFAULT_SEED,
    DEFAULT_TARGET_ROWS,
    DEFAULT_TOP_N,
    KEY_COLUMN,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    TXN_COLUMNS,
)
from ledgerline.session import broadcast_if_small, checkpoint, fits_broadcast, staged, work_path
from ledgerline.sources import sinks
from ledgerline.sources.readers import read_parquet, read_stored, with_dense_row_index

log = logging.getLogger("ledgerline.jobs")

# Rows the upscale job writes per Spark job (whole batches, each its own partition).
DEFAULT_ROWS_PER_JOB = 100_000_000

# Most touched day buckets broadcast to select the rows of those days.
MAX_TOUCHED_DAYS = 1_000_000

# Columns of the upscale batch log, one entry per batch event.
BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("batch_id", T.IntegerType(), False),
        T.StructField("num_rows", T.LongType(), False),
        T.StructField("fraud_ratio", T.DoubleType(), False),
        T.StructField("batch_size", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("logged_at", T.TimestampType(), False),
        T.StructField("seed_path", T.StringType(), True),
        T.StructField("seed", T.LongType(), True),
    ]
)


def table_exists(spark: SparkSession, path: str, kind: str = "parquet") -> bool:
    """True when a readable table of this format is at ``path``."""
    try:
        spark.read.format(kind).load(path).schema
        return True
    except AnalysisException:
        return False


# Upscale


def typed_seed(spark: SparkSession, seed_path: str, seed_format: str = "parquet") -> DataFrame:
    """The seed typed with the fixed layout plus a dense ``row_index``.

    A Parquet seed is indexed from its file positions. A CSV seed is typed once into a
    Parquet copy in the shared folder and indexed from that copy.
    """
    if seed_format == "csv":
        from ledgerline.sources.readers import read_seed_csv

        copy = work_path(spark, "seed")
        refine.read_text_layout(read_seed_csv(spark, seed_path)).write.parquet(copy)
        seed_path = copy
    indexed = with_dense_row_index(spark.read.parquet(seed_path))
    return refine.cast_schema(indexed).select("row_index", *TXN_COLUMNS)


def _log_batches(
    spark: SparkSession,
    log_path: str,
    run_id: int,
    batch_ids: list[int],
    status: str,
    params: dict,
) -> None:
    """Append one log entry per batch id (a handful of rows built on the driver)."""
    now = datetime.now(timezone.utc)
    first_id = time.time_ns() // 1000
    rows = [
        (
            first_id + i,
            run_id,
            batch_id,
            params["num_rows"],
            float(params["fraud_ratio"]),
            params["batch_size"],
            status,
            now,
            params["seed_path"],
            params["seed"],
        )
        for i, batch_id in enumerate(batch_ids)
    ]
    sinks.append(spark.createDataFrame(rows, BATCH_LOG_SCHEMA).coalesce(1), log_path)


def remaining_batches(
    spark: SparkSession, log_path: str, params: dict
) -> tuple[list[int], bool]:
    """Batch ids still to write under ``params`` and whether any batch already finished.

    A batch counts as finished only under exactly the same row count, ratio, batch size,
    seed and seed path, and only if no run with others has replaced the folder since.
    """
    planned = audit.planned_batches(spark, params["num_rows"], params["batch_size"])
    if not table_exists(spark, log_path):
        return [r.batch_id for r in planned.orderBy("batch_id").collect()], False
    entries = spark.read.parquet(log_path)
    same = F.lit(True)
    for name, value in params.items():
        same = same & F.col(name).eqNullSafe(F.lit(value))
    replaced = entries.where(~same).agg(F.max("log_id")).first()[0]
    entries = entries.where(same & (F.col("log_id") > F.lit(replaced or 0)))
    done = audit.finished_batches(
        entries, params["num_rows"], params["fraud_ratio"], params["batch_size"]
    )
    todo = planned.join(done, "batch_id", "left_anti").orderBy("batch_id")
    ids = [r.batch_id for r in todo.collect()]
    return ids, len(ids) < math.ceil(params["num_rows"] / params["batch_size"])


def upscale_job(
    spark: SparkSession,
    seed_path: str,
    raw_path: str,
    log_path: str,
    num_rows: int = DEFAULT_TARGET_ROWS,
    fraud_ratio: float | None = DEFAULT_FRAUD_RATIO,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
    seed_format: str = "parquet",
    rows_per_job: int = DEFAULT_ROWS_PER_JOB,
) -> DataFrame:
    """Grow the seed to ``num_rows`` rows, written in ``ceil(num_rows / batch_size)``
    batches to ``raw_path`` (one ``batch_id`` partition each).

    Batches are the unit of progress: each finished batch is recorded in ``log_path`` with
    all parameters, and a rerun with the same parameters skips finished batches. Several
    batches (about ``rows_per_job`` rows) are written by one Spark job, each into its own
    partition, and logged once the job commits; a crash before the log entry just rewrites
    identical rows. A fresh run replaces the whole folder with its first job. Returns the
    rows per ``isFraud`` value.
    """
    params = {
        "num_rows": int(num_rows),
        "fraud_ratio": float(fraud_ratio) if fraud_ratio is not None else -1.0,
        "batch_size": int(batch_size),
        "seed": int(seed),
        "seed_path": seed_path,
    }
    todo, resumed = remaining_batches(spark, log_path, params)
    log.info("upscale: %d batches to write, resumed=%s", len(todo), resumed)
    if todo:
        seed_rows_df = checkpoint(typed_seed(spark, seed_path, seed_format))
        seed_rows = seed_rows_df.agg(F.count(F.lit(1))).first()[0]
        run_id = time.time_ns() // 1000
        per_job = max(1, rows_per_job // batch_size)
        for i in range(0, len(todo), per_job):
            group = todo[i : i + per_job]
            start = group[0] * batch_size
            end = min(num_rows, (group[-1] + 1) * batch_size)
            _log_batches(spark, log_path, run_id, group, "started", params)
            rows = (
                augment.upscale_rows(seed_rows_df, start, end, seed, seed_rows, fraud_ratio)
                .withColumn("batch_id", F.floor(F.col("sample_id") / F.lit(batch_size)).cast("int"))
                .where(F.col("batch_id").isin(group))
                .drop("sample_id")
            )
            if i == 0 and not resumed:
                sinks.replace_partitioned(rows, raw_path, "batch_id")
            else:
                sinks.overwrite_partitions(rows.hint("rebalance", "batch_id"), raw_path, "batch_id")
            _log_batches(spark, log_path, run_id, group, "done", params)
            log.info("upscale: batches %d-%d written", group[0], group[-1])
    report = marts.label_distribution(read_raw(spark, raw_path))
    for row in report.collect():
        log.info("upscale: isFraud=%s rows=%d", row["isFraud"], row["row_count"])
    return report


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table's 11 layout columns."""
    return read_parquet(spark, raw_path).select(*TXN_COLUMNS)


# Bronze


def bronze_job(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    load_time: datetime | None = None,
    source_path: str | None = None,
) -> DataFrame:
    """Append every raw row to Bronze with its load time and source path.

    Nothing is cast, trimmed or dropped. A missing input path fails the job. Rerunning
    appends all rows again, also under a load time that was used before. Returns the rows with
    this load time.
    """
    if table_exists(spark, f"{bronze_path}/_spark_metadata", "text"):
        raise ValueError(f"{bronze_path} is written by a stream; its readers would not see these rows")
    raw = read_raw(spark, raw_path)
    load_time = load_time or datetime.now(timezone.utc)
    rows_read = raw.agg(F.count(F.lit(1))).first()[0]

    def loaded() -> DataFrame:
        return spark.read.parquet(bronze_path).where(F.col("ingest_timestamp") == F.lit(load_time).cast("timestamp"))

    before = loaded().count() if table_exists(spark, bronze_path) else 0
    stamped = refine.add_ingest_metadata(raw, F.lit(load_time), source_path or raw_path)
    sinks.append(stamped, bronze_path)
    appended = loaded().count() - before
    log.info("bronze: read %d rows, appended %d rows", rows_read, appended)
    if appended != rows_read:
        raise RuntimeError(f"bronze: read {rows_read} rows but stored {appended}")
    return loaded()


def bronze_quarantine_job(spark: SparkSession, bronze_path: str, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write the Bronze rows that break no row rule to one table and the others, with their
    ``reasons``, to another; returns the quarantined rows. Repeated rows stay repeated."""
    landed = spark.read.option("mergeSchema", "true").parquet(bronze_path)
    judged = landed.withColumn("reasons", quality.broken_rules())
    sinks.replace(judged.where(F.size("reasons") == 0).drop("reasons"), accepted_path)
    sinks.replace(judged.where(F.size("reasons") > 0), quarantine_path)
    return spark.read.parquet(quarantine_path)


# Silver


def read_silver(
    spark: SparkSession, silver_path: str, schema: T.StructType | None = None
) -> DataFrame:
    """The Silver table in its column order, columns added by later merges last.

    Without ``schema`` the file schemas are merged, which reads every file footer; callers
    that know the table's schema can pass it to skip that, and files lacking a column then
    read it as NULL. A table stored from loads without any row is empty.
    """
    if schema is not None:
        table = spark.read.schema(schema).parquet(silver_path)
    else:
        table = read_stored(spark, silver_path, SILVER_SCHEMA)
    extra = [c for c in table.columns if c not in SILVER_COLUMNS and c != "day_bucket"]
    return table.select(*[c for c in SILVER_COLUMNS if c in table.columns], *extra)


def in_days(days: list[int | None], column: str = "day_bucket") -> Column:
    """Whether a row's day is one of ``days``, NULL matching NULL; as a filter it prunes partitions."""
    known = F.col(column).isin([d for d in days if d is not None])
    return (F.col(column).isNotNull() & known) | (F.col(column).isNull() & F.lit(None in days))


def upsert_table(
    spark: SparkSession,
    source: DataFrame,
    table_path: str,
    prefer: str = "source",
    partition_col: str = "day_bucket",
) -> int:
    """Upsert ``source`` into the day-partitioned table at ``table_path`` on the key, and return how
    many rows ``source`` has.

    Only partitions the source has rows for are read, merged and rewritten (the key
    contains ``step``, so a key never changes day). The merged partitions are staged in the
    shared folder first, because Spark cannot overwrite a path the same query reads.
    ``prefer='source'`` replaces matched rows whole; ``prefer='latest'`` keeps the latest
    delivery across both sides. Without a table, the source becomes the table. Otherwise the
    source is stored first, so its day list, key checks and merge read it once. An empty
    source leaves the table as it was.

    A log beside the table names each staged copy. If a run stops while it replaces partitions,
    the next one first puts its staged copy in place, so that no older row is lost.
    """
    merges = f"{table_path.rstrip('/')}_merges"
    finish_merge(spark, merges, table_path, partition_col)
    source = with_day_bucket(source) if partition_col not in source.columns else source
    if not table_exists(spark, table_path):
        sinks.replace_partitioned(source, table_path, partition_col, key=KEY_COLUMN)
        return read_stored(spark, table_path, source.schema).count()
    source = staged(source, "merge-source")
    days = [r[0] for r in source.select(partition_col).distinct().collect()]
    if not days:
        return 0
    current = spark.read.option("mergeSchema", "true").parquet(table_path).where(in_days(days, partition_col))
    large = prefer == "source" and not fits_broadcast(source.select(KEY_COLUMN), merge.MAX_BROADCAST_KEYS)
    if prefer == "source":
        merged = merge.merge_upsert(current, source, part=partition_col if large else None)
    elif prefer == "latest":
        merged = merge.merge_latest(current, source)
    else:
        raise ValueError(f"unknown merge preference {prefer!r}")
    copy = work_path(spark, "staged-merge")
    if large:
        sinks.overwrite_partitions(merged, copy, partition_col)
    else:
        sinks.replace_partitioned(merged, copy, partition_col, key=KEY_COLUMN)
    log_merge(spark, merges, copy, False)
    finish_merge(spark, merges, table_path, partition_col)
    return source.count()


def log_merge(spark: SparkSession, merges: str, staged: str, finished: bool) -> None:
    """Record that a staged copy is complete, or that it is in place."""
    entry = spark.createDataFrame([(staged, finished)], "staged string, finished boolean")
    sinks.append(entry.coalesce(1), merges)


def unfinished_merges(spark: SparkSession, merges: str) -> list[str]:
    """The runs in a log of merges that began and never ended; usually none."""
    if not table_exists(spark, merges):
        return []
    entries = spark.read.parquet(merges).groupBy("staged").agg(F.max("finished").alias("finished"))
    return [row["staged"] for row in entries.where(~F.col("finished")).collect()]


def finish_merge(spark: SparkSession, merges: str, table_path: str, partition_col: str) -> None:
    """Put the staged copy that isn't in place yet, if there is one, into the table."""
    for path in unfinished_merges(spark, merges):
        copy = spark.read.option("mergeSchema", "true").parquet(path)
        sinks.overwrite_partitions(copy, table_path, partition_col)
        log_merge(spark, merges, path, True)


def silver_job(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Clean, key, deduplicate and upsert Bronze rows into Silver.

    With ``since`` only loads at or after that time are read, and with ``until`` only
    loads before it; the filter reaches the Parquet scan. By default all of Bronze.
    The latest delivery of each key wins; a rerun leaves the table unchanged. Returns the
    stage audit row (read, dropped for nulls, dropped as duplicates, stored).
    """
    landed = spark.read.option("mergeSchema", "true").parquet(bronze_path)
    if since is not None:
        landed = landed.where(F.col("ingest_timestamp") >= F.lit(since))
    if until is not None:
        landed = landed.where(F.col("ingest_timestamp") < F.lit(until))
    # What is left after the duplicates is counted in the merge, which saves a shuffle of all keys.
    merged = upsert_table(spark, refine.silver_rows(landed), silver_path, prefer="source")
    read = refine.cast_schema(landed).agg(F.count(F.lit(1)).alias("rows"), F.count_if(refine.key_missing()).alias("missing")).first()
    duplicates = read["rows"] - read["missing"] - merged
    counts = spark.createDataFrame([(read["rows"], read["missing"], duplicates, merged)], refine.stage_row_counts(landed).schema)
    c = counts.first()
    log.info(
        "silver: read %d, dropped %d for nulls, %d as duplicates, %d merged",
        c["rows_read"], c["dropped_null"], c["dropped_duplicate"], c["rows_stored"],
    )
    stored = read_silver(spark, silver_path).agg(F.count(F.lit(1))).first()[0]
    log.info("silver: %d rows now stored", stored)
    return counts


def silver_history_job(spark: SparkSession, bronze_path: str, history_path: str) -> DataFrame:
    """Write every version of each transaction, as ``transaction_history`` finds them in Bronze,
    and return the stored table."""
    landed = spark.read.option("mergeSchema", "true").parquet(bronze_path)
    sinks.replace(history.transaction_history(landed), history_path)
    return spark.read.parquet(history_path)


# Gold


def gold_job(
    spark: SparkSession, silver: DataFrame, gold_root: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Publish the Gold marts from Silver rows, each replaced whole.

    daily_metrics and fraud_summary are partitioned by ``day_bucket`` and clustered by
    ``type``; top_accounts holds the ``top_n`` largest payers. One checkpointed day-and-type
    aggregate feeds both day marts. Returns that aggregate.
    """
    summary = checkpoint(marts.day_type_summary(silver))
    sinks.replace_partitioned(
        summary.select("day_bucket", "type", "transaction_count", "total_amount", "avg_amount"),
        f"{gold_root}/daily_metrics", "day_bucket", ["type"],
    )
    sinks.replace_partitioned(
        summary.select("day_bucket", "type", "transaction_count", "fraud_count", "fraud_rate"),
        f"{gold_root}/fraud_summary", "day_bucket", ["type"],
    )
    sinks.replace(marts.top_accounts(silver, top_n).coalesce(1), f"{gold_root}/top_accounts")
    log.info("gold: %d day-and-type rows", summary.count())
    return summary.select(
        "day_bucket", "type", "transaction_count", "total_amount", "avg_amount",
        "fraud_count", "fraud_rate",
    )


def payer_days_job(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Store volumes per payer and day, clustered by both, and return the stored rows.

    ``data_file`` names the file of each row. A filter on either column skips the files whose
    range lies outside it; the log says how many files a filter on the smallest value reads.
    """
    clustered = ["nameOrig", "day_bucket"]
    sinks.zorder_write(checkpoint(marts.payer_day_volume(silver)), path, clustered)
    file = F.element_at(F.split(F.input_file_name(), "/"), -1)
    stored = spark.read.parquet(path)
    for column in clustered:
        smallest = stored.agg(F.min(column)).first()[0]
        files = stored.where(F.col(column) <= F.lit(smallest)).select(file).distinct().count()
        log.info("payer days: %d files hold %s up to %s", files, column, smallest)
    return stored.withColumn("data_file", file)


def read_gold_summary(spark: SparkSession, gold_root: str) -> DataFrame:
    """Both day marts joined back into one day-and-type table."""
    group = "day_bucket int, type string, transaction_count bigint"
    daily = read_stored(spark, f"{gold_root}/daily_metrics", f"{group}, total_amount double, avg_amount double")
    fraud = read_stored(spark, f"{gold_root}/fraud_summary", f"{group}, fraud_count bigint, fraud_rate double").drop("transaction_count")
    return daily.join(fraud, [daily["day_bucket"].eqNullSafe(fraud["day_bucket"]),
                              daily["type"].eqNullSafe(fraud["type"])]).select(
        daily["day_bucket"].cast("int").alias("day_bucket"), daily["type"], "transaction_count",
        "total_amount", "avg_amount", "fraud_count", "fraud_rate",
    )


def touched_days(landed: DataFrame, cutoff: datetime) -> DataFrame:
    """Day buckets (NULL included) of rows loaded at or after ``cutoff`` that Silver keeps."""
    recent = landed.where(F.col("ingest_timestamp") >= F.lit(cutoff))
    return with_day_bucket(refine.drop_null_keys(refine.cast_schema(recent))).select(
        "day_bucket"
    ).distinct()


def rows_in_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``df`` whose day bucket is one of ``days`` (NULL matching NULL)."""
    dated = with_day_bucket(df) if "day_bucket" not in df.columns else df
    small = broadcast_if_small(days.withColumnRenamed("day_bucket", "_day"), MAX_TOUCHED_DAYS)
    return dated.join(small, dated["day_bucket"].eqNullSafe(small["_day"]), "left_semi")


def gold_refresh_rows(landed: DataFrame, cutoff: datetime) -> DataFrame:
    """Gold's day-and-type rows over all loads, for the days loads after ``cutoff`` touch.

    Bronze is narrowed to those days before keying and deduplication; that is exact
    because a key's step fixes its day.
    """
    days = checkpoint(touched_days(landed, cutoff))
    typed = refine.drop_null_keys(refine.cast_schema(landed))
    rows = refine.dedup_by_key(refine.add_transaction_id(rows_in_days(typed, days)))
    return marts.day_type_summary(rows.drop("day_bucket"))


def gold_incremental_refresh(
    spark: SparkSession, landed: DataFrame, gold_root: str, cutoff: datetime
) -> DataFrame:
    """Rewrite only the day partitions of daily_metrics and fraud_summary that loads at or
    after ``cutoff`` touch; other partitions stay as they are. Returns the new rows."""
    summary = checkpoint(gold_refresh_rows(landed, cutoff))
    sinks.overwrite_partitions(
        summary.select("day_bucket", "type", "transaction_count", "total_amount", "avg_amount"),
        f"{gold_root}/daily_metrics", "day_bucket", ["type"],
    )
    sinks.overwrite_partitions(
        summary.select("day_bucket", "type", "transaction_count", "fraud_count", "fraud_rate"),
        f"{gold_root}/fraud_summary", "day_bucket", ["type"],
    )
    return summary


def gold_refresh_from_silver(
    spark: SparkSession, silver_path: str, gold_root: str, days: DataFrame
) -> DataFrame:
    """Recompute the day marts for ``days`` from the day-partitioned Silver table.

    The day list (one row per touched day, so small) turns into a partition filter: only
    those Silver partitions are read, and only those Gold partitions are rewritten.
    """
    touched = [r[0] for r in days.select("day_bucket").distinct().collect()]
    rows = read_stored(spark, silver_path, SILVER_SCHEMA).where(in_days(touched))
    summary = checkpoint(marts.day_type_summary(rows.drop("day_bucket")))
    sinks.overwrite_partitions(
        summary.select("day_bucket", "type", "transaction_count", "total_amount", "avg_amount"),
        f"{gold_root}/daily_metrics", "day_bucket", ["type"],
    )
    sinks.overwrite_partitions(
        summary.select("day_bucket", "type", "transaction_count", "fraud_count", "fraud_rate"),
        f"{gold_root}/fraud_summary", "day_bucket", ["type"],
    )
    return summary


def merge_and_refresh(
    spark: SparkSession, bronze_path: str, silver_path: str, gold_root: str, cutoff: datetime
) -> DataFrame:
    """Merge the loads from ``cutoff`` on into Silver and bring the Gold day marts up to date.

    Returns all of Gold's day-and-type rows; ``refreshed`` marks the days that were recomputed.
    """
    silver_job(spark, bronze_path, silver_path, since=cutoff)
    days = checkpoint(touched_days(spark.read.option("mergeSchema", "true").parquet(bronze_path), cutoff))
    gold_refresh_from_silver(spark, silver_path, gold_root, days)
    touched = [r[0] for r in days.collect()]
    return read_gold_summary(spark, gold_root).withColumn("refreshed", in_days(touched))


# Model


def fraud_model_train_job(
    spark: SparkSession,
    table: DataFrame,
    model_path: str,
    metrics_path: str,
    algorithm: str = "forest",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the training period, save the model, and write and return test metrics."""
    table = checkpoint(table)
    fitted = model.train_fraud_model(table, algorithm, seed)
    fitted.write().overwrite().save(model_path)
    scored = model.score(fitted, table.where(F.col("split") == "test"))
    metrics = model.evaluate_fraud_model(scored)
    test = table.where(F.col("split") == "test").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("isFraud") == 1).alias("test_positives"),
    )
    m = metrics.first()
    t = test.first()
    out = spark.createDataFrame(
        [(m["auc_roc"], m["precision"], m["recall"], m["f1"], t["test_rows"], t["test_positives"])],
        "auc_roc double, precision double, recall double, f1 double, test_rows bigint, "
        "test_positives bigint",
    )
    sinks.replace(out, metrics_path)
    log.info("model: %s", out.first().asDict())
    return spark.read.parquet(metrics_path)


def fraud_batch_score_job(
    spark: SparkSession, table: DataFrame, model_path: str, predictions_path: str
) -> DataFrame:
    """Score rows whose transaction_id the predictions table lacks and append them.

    A transaction is scored once: a rerun with no new rows appends nothing. Returns the
    rows appended by this run.
    """
    fitted = PipelineModel.load(model_path)
    scored_at = datetime.now(timezone.utc)
    done = (
        spark.read.parquet(predictions_path).select("transaction_id")
        if table_exists(spark, predictions_path)
        else None
    )
    new_rows = model.batch_score(fitted, table, done, scored_at)
    sinks.append(new_rows, predictions_path)
    return spark.read.parquet(predictions_path).where(
        F.col("scored_at") == F.lit(scored_at).cast("timestamp")
    )


def _refresh_sql() -> str:
    from ledgerline.operators.marts import GOLD_SUMMARY_SQL

    return f"""
SELECT g.* FROM ({GOLD_SUMMARY_SQL}) g
WHERE g.day_bucket IN (
    SELECT CAST(step // 24 AS INTEGER) FROM txn_landed
    WHERE ingest_timestamp >= TIMESTAMPTZ '2026-02-25 00:00:00+00' AND nameOrig IS NOT NULL
      AND amount IS NOT NULL AND type IS NOT NULL AND NOT isnan(amount))
   OR (g.day_bucket IS NULL AND EXISTS (
    SELECT 1 FROM txn_landed
    WHERE ingest_timestamp >= TIMESTAMPTZ '2026-02-25 00:00:00+00' AND step IS NULL
      AND nameOrig IS NOT NULL AND amount IS NOT NULL AND type IS NOT NULL
      AND NOT isnan(amount)))
"""


def _newest_load_sql() -> str:
    from ledgerline.operators.marts import GOLD_SUMMARY_SQL

    return f"""
SELECT g.*, EXISTS (
    SELECT 1 FROM ({refine.KEYED_LANDED_SQL}) k
    WHERE k.ingest_timestamp = (SELECT max(ingest_timestamp) FROM txn_landed)
      AND CAST(k.step // 24 AS INTEGER) IS NOT DISTINCT FROM g.day_bucket) AS refreshed
FROM ({GOLD_SUMMARY_SQL}) g
"""


# DuckDB: Gold over all loads, with the days that the newest load touches marked.
GOLD_REFRESH_FROM_SILVER_SQL = _newest_load_sql()

# DuckDB: Gold over all loads for the days that loads from 2026-02-25 on touch.
GOLD_INCREMENTAL_REFRESH_SQL = _refresh_sql()
