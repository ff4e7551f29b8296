"""Ready-to-run queries over a folder of tables.

Each function takes a SparkSession and the folder holding the tables (``txn_seed``,
``txn_raw``, ``txn_landed``, ``accounts``, ``geo_zones``, ``batch_log`` as Parquet) and
returns a lazy DataFrame. Queries described as "over Silver" compute Silver's content from
the Bronze table ``txn_landed`` with the same steps the Silver job runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import (
    audit,
    augment,
    behaviour,
    features,
    geo,
    history,
    marts,
    merge,
    model,
    networks,
    quality,
    refine,
    risk,
    statements,
    tracing,
)
from ledgerline.plans import jobs, volumes
from ledgerline.schema import (
    CHANNEL_ADDED_AT,
    DEFAULT_BATCH_SIZE,
    DEFAULT_FRAUD_RATIO,
    DEFAULT_MERGE_CUTOFF,
    DEFAULT_SEED,
    DEFAULT_SPLIT_STEP,
    DEFAULT_TARGET_ROWS,
    TXN_COLUMNS,
)
from ledgerline.session import checkpoint, work_path
from ledgerline.sources.readers import (
    csv_line_fields,
    inferred_types,
    read_table,
    stream_location,
    table_path,
    with_dense_row_index,
    with_file_row_id,
)
from ledgerline.streaming import bronze_stream, silver_stream


log = logging.getLogger("ledgerline.catalog")


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The Bronze table: every load appended, with lineage columns."""
    return read_table(spark, root, "txn_landed")


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver's rows derived from Bronze: cast, drop, key and latest-wins dedup."""
    return refine.silver_rows(landed(spark, root))


def stored_silver(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of Silver's rows, computed once for a query that reads them several times."""
    return checkpoint(silver(spark, root).select(*columns))


# Silver preparation


def seed_cast_schema(spark: SparkSession, root: str) -> DataFrame:
    """The text seed typed with the fixed layout, NULL where a field does not convert."""
    return refine.read_text_layout(read_table(spark, root, "txn_seed"))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The seed typed from CSV files as delivered, whose headers differ; logs what type each column looks like."""
    for column in seed_schema_inference(spark, root).collect():
        log.info("seed column %s looks like %s", column["column_name"], column["inferred_type"])
    return refine.read_text_layout(csv_line_fields(read_table(spark, root, "txn_seed_csv")))


def seed_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest type that holds all values of each column in the seed files."""
    return inferred_types(read_table(spark, root, "txn_seed_csv"))


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows that have a payer, a non-NaN amount and a type."""
    return refine.drop_null_keys(landed(spark, root))


def transaction_id(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze row with its content-hash key."""
    return refine.add_transaction_id(landed(spark, root))


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One Bronze row per key over all rows, the latest delivery winning."""
    return refine.dedup_by_key(refine.add_transaction_id(landed(spark, root)))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, dropped for missing keys, dropped as duplicates and stored by Silver."""
    return refine.stage_row_counts(landed(spark, root))


# Gold marts and reports


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean amount per day and type over Silver."""
    return marts.daily_metrics(silver(spark, root))


def fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, fraud count and fraud rate per day and type over Silver."""
    return marts.fraud_summary(silver(spark, root))


def account_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total amount and rows per payer over Silver."""
    return marts.account_volume(silver(spark, root))


def top_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 payers with the largest total amount."""
    return marts.top_accounts(silver(spark, root), 100)


def top_destination_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 receivers with the largest total amount received."""
    return marts.top_destination_accounts(silver(spark, root), 100)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per fraud-label value in the raw output."""
    return marts.label_distribution(read_table(spark, root, "txn_raw"))


def distinct_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw type values with counts and whether each is accepted."""
    return marts.distinct_types(read_table(spark, root, "txn_raw"))


def top_accounts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest payers of each day."""
    return marts.top_accounts_per_day(silver(spark, root), 10)


def top_accounts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest payers of each transaction type."""
    return marts.top_accounts_by_type(silver(spark, root), 10)


def account_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-payer volume, fraud, active steps and distinct receivers."""
    return marts.account_risk_profile(silver(spark, root))


def hourly_fraud_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count and fraud rate per hour of day and type."""
    return marts.hourly_fraud_profile(silver(spark, root))


def flag_vs_label(spark: SparkSession, root: str) -> DataFrame:
    """The rule flag cross-counted against the fraud label."""
    return marts.flag_vs_label(silver(spark, root))


def flag_large_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Silver transfers above 200,000 flagged by the large-transfer rule."""
    return marts.flag_large_transfers(silver(spark, root), 200_000.0)


def top_account_join(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the 100 largest payers, joined to the top list by broadcast."""
    rows = silver(spark, root)
    return marts.top_account_join(rows, marts.top_accounts(rows, 100), "broadcast")


def top_account_join_shuffle(spark: SparkSession, root: str) -> DataFrame:
    """The same rows as ``top_account_join`` by a sort-merge join that shuffles both sides."""
    rows = silver(spark, root)
    return marts.top_account_join(rows, marts.top_accounts(rows, 100), "merge")


# Audits


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Loads that reopen days an earlier load had already passed."""
    return audit.late_arrivals(landed(spark, root))


def label_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose fraud label changed between deliveries."""
    return audit.label_corrections(landed(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys Bronze holds more than once."""
    return audit.duplicate_key_report(landed(spark, root))


def type_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys shared by rows of different types."""
    return audit.type_collision_report(landed(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, drops, distinct keys and fraud rows per landed load."""
    return audit.load_audit(landed(spark, root))


def balance_mismatch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows whose balances break the balance rule."""
    return audit.balance_mismatch_rows(silver(spark, root))


def account_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """The twenty payers with the most landed rows."""
    return audit.account_skew_report(landed(spark, root), 20)


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts Silver names that the account table lacks."""
    return audit.orphan_accounts(silver(spark, root), read_table(spark, root, "accounts"))


def upscale_fidelity(spark: SparkSession, root: str) -> DataFrame:
    """Type shares and mean amounts of the typed seed against the raw output."""
    return audit.upscale_fidelity(
        seed_cast_schema(spark, root), read_table(spark, root, "txn_raw")
    )


def upscale_resume_plan(spark: SparkSession, root: str) -> DataFrame:
    """Batches a rerun with the default upscale parameters must still write."""
    return audit.upscale_resume_plan(
        spark,
        read_table(spark, root, "batch_log"),
        DEFAULT_TARGET_ROWS,
        DEFAULT_FRAUD_RATIO,
        DEFAULT_BATCH_SIZE,
    )


# Geography


def enrich_with_geo(spark: SparkSession, root: str) -> DataFrame:
    """Payer and receiver zones and regions of every Silver row."""
    return geo.enrich_with_geo(
        silver(spark, root), read_table(spark, root, "accounts"), read_table(spark, root, "geo_zones")
    )


def fraud_rate_by_geo(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per payer home zone."""
    return geo.fraud_rate_by_geo(
        silver(spark, root), read_table(spark, root, "accounts"), read_table(spark, root, "geo_zones")
    )


def fraud_rate_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per payer region and day."""
    return geo.fraud_rate_by_region(
        silver(spark, root), read_table(spark, root, "accounts"), read_table(spark, root, "geo_zones")
    )


# Quality


def raw_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks on the raw output."""
    return quality.raw_quality_checks(read_table(spark, root, "txn_raw"))


def bronze_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks on Bronze against the raw output."""
    return quality.bronze_quality_checks(landed(spark, root), read_table(spark, root, "txn_raw"))


def gold_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks on the Gold marts against Silver."""
    rows = stored_silver(spark, root, "step", "type", "amount", "nameOrig", "isFraud")
    return quality.gold_quality_checks(
        marts.day_type_summary(rows), marts.top_accounts(rows, 100), rows, 100
    )


# Merge


def _keyed_loads(spark: SparkSession, root: str, cutoff, before: bool) -> DataFrame:
    rows = landed(spark, root)
    when = F.col("ingest_timestamp") < F.lit(cutoff)
    rows = rows.where(when if before else ~when)
    return refine.latest_deliveries(rows)


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """A table of the loads before the default cutoff, with later loads upserted into it."""
    table = work_path(spark, "merge-upsert") + "/table"
    jobs.upsert_table(spark, _keyed_loads(spark, root, DEFAULT_MERGE_CUTOFF, True), table)
    jobs.upsert_table(spark, _keyed_loads(spark, root, DEFAULT_MERGE_CUTOFF, False), table)
    return jobs.read_silver(spark, table)


def merge_schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """An upsert into a table that predates the channel column; the table gains the column."""
    table = work_path(spark, "merge-evolution") + "/table"
    jobs.upsert_table(spark, _keyed_loads(spark, root, CHANNEL_ADDED_AT, True).drop("channel"), table)
    jobs.upsert_table(spark, _keyed_loads(spark, root, CHANNEL_ADDED_AT, False), table)
    return jobs.read_silver(spark, table)


def merge_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows the default upsert updates, inserts and leaves untouched."""
    target = _keyed_loads(spark, root, DEFAULT_MERGE_CUTOFF, True)
    source = _keyed_loads(spark, root, DEFAULT_MERGE_CUTOFF, False)
    return merge.merge_metrics(target, source)


# Features


def row_features(spark: SparkSession, root: str) -> DataFrame:
    """Amount, balance changes and hour of day per Silver row."""
    return features.row_features(silver(spark, root))


def one_hot_type(spark: SparkSession, root: str) -> DataFrame:
    """Type indicator columns per Silver row."""
    return features.one_hot_type(silver(spark, root))


def rolling_account_count(spark: SparkSession, root: str) -> DataFrame:
    """Payer transactions in the 24 hours up to each Silver row."""
    return features.rolling_account_count(stored_silver(spark, root, "transaction_id", "nameOrig", "step"), 24)


def gold_features(spark: SparkSession, root: str) -> DataFrame:
    """The previous day's Gold figures of the same type for each Silver row."""
    return features.gold_features(stored_silver(spark, root, "transaction_id", "step", "type", "amount", "isFraud"))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows split at step 576 into training and test periods."""
    return features.time_split(silver(spark, root), DEFAULT_SPLIT_STEP)


def fraud_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The model's training table built from Silver."""
    return features.fraud_feature_table(checkpoint(silver(spark, root)))


# Augmentation


def _raw_with_ids(spark: SparkSession, root: str) -> DataFrame:
    return with_file_row_id(read_table(spark, root, "txn_raw")).select(*TXN_COLUMNS, "row_id")


def bootstrap_resample(spark: SparkSession, root: str) -> DataFrame:
    """Ten times the raw output's rows, drawn uniformly with replacement."""
    raw = with_dense_row_index(read_table(spark, root, "txn_raw")).select(*TXN_COLUMNS, "row_index")
    n = 10 * raw.agg(F.count(F.lit(1))).first()[0]
    return augment.bootstrap_resample(raw, n, DEFAULT_SEED, "row_index", TXN_COLUMNS)


def approx_resample(spark: SparkSession, root: str) -> DataFrame:
    """The raw output grown three-fold, each row repeated a Poisson number of times."""
    return augment.approx_resample(_raw_with_ids(spark, root), 3.0, DEFAULT_SEED).select(*TXN_COLUMNS)


def inject_labels(spark: SparkSession, root: str) -> DataFrame:
    """The raw output with fraud labels redrawn at a ratio of 0.005."""
    return augment.inject_labels(_raw_with_ids(spark, root), DEFAULT_FRAUD_RATIO, DEFAULT_SEED).select(
        *TXN_COLUMNS
    )


def recompute_balances(spark: SparkSession, root: str) -> DataFrame:
    """The raw output with balances after each move recomputed."""
    return augment.recompute_balances(read_table(spark, root, "txn_raw")).select(*TXN_COLUMNS)


def inject_skew(spark: SparkSession, root: str) -> DataFrame:
    """The raw output with 30% of payers reassigned to one hot account."""
    return augment.inject_skew(_raw_with_ids(spark, root), "C1000000007", 0.3, DEFAULT_SEED).select(
        *TXN_COLUMNS
    )


# Jobs


def upscale_job(spark: SparkSession, root: str) -> DataFrame:
    """Grow the typed seed to 5,000,000 rows in batches of 500,000; returns the raw table."""
    work = work_path(spark, "upscale")
    jobs.upscale_job(
        spark,
        table_path(root, "txn_seed"),
        f"{work}/raw",
        f"{work}/batch_log",
        DEFAULT_TARGET_ROWS,
        DEFAULT_FRAUD_RATIO,
        DEFAULT_BATCH_SIZE,
        DEFAULT_SEED,
    )
    return jobs.read_raw(spark, f"{work}/raw")


def bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw output into a new Bronze table; returns the rows of the load."""
    work = work_path(spark, "bronze")
    return jobs.bronze_job(spark, table_path(root, "txn_raw"), f"{work}/bronze")


def bronze_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw output into a new Bronze table through a file stream."""
    work = work_path(spark, "bronze-stream")
    folder, pattern = stream_location(spark, root, "txn_raw")
    return bronze_stream.run_bronze_stream(
        spark, folder, f"{work}/bronze", f"{work}/checkpoint", file_pattern=pattern
    )


def silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert all of Bronze into a new Silver table; returns the table."""
    work = work_path(spark, "silver")
    jobs.silver_job(spark, table_path(root, "txn_landed"), f"{work}/silver")
    return jobs.read_silver(spark, f"{work}/silver")


def silver_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build Silver from loads before the default cutoff, then merge only the later loads."""
    work = work_path(spark, "silver-incremental")
    bronze = table_path(root, "txn_landed")
    jobs.silver_job(spark, bronze, f"{work}/silver", until=DEFAULT_MERGE_CUTOFF)
    jobs.silver_job(spark, bronze, f"{work}/silver", since=DEFAULT_MERGE_CUTOFF)
    return jobs.read_silver(spark, f"{work}/silver")


def silver_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keep a new Silver table current from Bronze read as a stream; returns the table."""
    work = work_path(spark, "silver-stream")
    folder, pattern = stream_location(spark, root, "txn_landed")
    return silver_stream.run_silver_stream(
        spark, folder, f"{work}/silver", f"{work}/checkpoint", file_pattern=pattern
    )


def silver_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of each transaction with the time it was valid; returns the table."""
    return jobs.silver_history_job(spark, table_path(root, "txn_landed"), work_path(spark, "silver-history"))


def gold_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the Gold marts from Silver; returns the day-and-type rows."""
    work = work_path(spark, "gold")
    rows = stored_silver(spark, root, "step", "type", "amount", "nameOrig", "isFraud")
    return jobs.gold_job(spark, rows, f"{work}/gold", 100)


def zorder_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Volumes per payer and day, stored so that a filter on either one skips files."""
    return jobs.payer_days_job(spark, silver(spark, root), work_path(spark, "payer-days"))


def gold_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold built from loads before the cutoff, refreshed for the days later loads touch."""
    work = work_path(spark, "gold-incremental")
    older = landed(spark, root).where(F.col("ingest_timestamp") < F.lit(DEFAULT_MERGE_CUTOFF))
    jobs.gold_job(spark, refine.silver_rows(older), f"{work}/gold", 100)
    return jobs.gold_incremental_refresh(spark, landed(spark, root), f"{work}/gold", DEFAULT_MERGE_CUTOFF)


def gold_refresh_from_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver and Gold of all loads but the newest, then brought up to date with that one."""
    work, bronze = work_path(spark, "gold-from-silver"), table_path(root, "txn_landed")
    newest = landed(spark, root).agg(F.max("ingest_timestamp")).first()[0]
    jobs.silver_job(spark, bronze, f"{work}/silver", until=newest)
    jobs.gold_job(spark, jobs.read_silver(spark, f"{work}/silver"), f"{work}/gold", 100)
    return jobs.merge_and_refresh(spark, bronze, f"{work}/silver", f"{work}/gold", newest)


def top_accounts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The top payers of all loads but the newest, then brought up to date with that one."""
    work, bronze = work_path(spark, "top-accounts"), table_path(root, "txn_landed")
    newest = landed(spark, root).agg(F.max("ingest_timestamp")).first()[0]
    jobs.silver_job(spark, bronze, f"{work}/silver", until=newest)
    volumes.store_volumes(spark, f"{work}/silver", f"{work}/gold", 100)
    return volumes.refresh_top_accounts(spark, bronze, f"{work}/silver", f"{work}/gold", newest, 100)


def bronze_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Split the landed rows by the row rules into accepted and quarantined ones; returns the latter."""
    work = work_path(spark, "quarantine")
    return jobs.bronze_quarantine_job(spark, table_path(root, "txn_landed"), f"{work}/accepted", f"{work}/quarantine")


# Statements and restatements


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    """What each account paid and received per day and to date, over Silver."""
    return statements.account_statement(silver(spark, root))


def amount_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows delivered again later with another amount."""
    rows = stored_silver(spark, root, "transaction_id", "amount", "ingest_timestamp", *statements.SAME_PAYMENT)
    return statements.amount_corrections(rows)


def gold_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each day's Gold figures when first published and now."""
    return statements.gold_restatements(landed(spark, root))


# Behaviour


def rolling_distinct_receivers(spark: SparkSession, root: str) -> DataFrame:
    """Different receivers each payer paid in the 24 hours up to each Silver row."""
    rows = stored_silver(spark, root, "transaction_id", "nameOrig", "nameDest", "step")
    return behaviour.rolling_distinct_receivers(rows, 24)


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each transaction's payer and receiver at its hour."""
    return behaviour.point_in_time_features(history.transaction_history(landed(spark, root)))


def load_amount_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each type's amounts moved from one load to the next."""
    return behaviour.load_amount_drift(refine.drop_null_keys(refine.cast_schema(landed(spark, root))))


# Model


def _feature_table(spark: SparkSession, root: str) -> DataFrame:
    return checkpoint(features.fraud_feature_table(checkpoint(silver(spark, root))))


def fraud_model_train_job(spark: SparkSession, root: str) -> DataFrame:
    """Train a random forest on the training period; returns its test metrics."""
    work = work_path(spark, "model")
    return jobs.fraud_model_train_job(
        spark, _feature_table(spark, root), f"{work}/model", f"{work}/metrics", "forest"
    )


def fraud_batch_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Train a model, then score every unscored Silver row into a new predictions table."""
    work = work_path(spark, "scoring")
    table = _feature_table(spark, root)
    jobs.fraud_model_train_job(spark, table, f"{work}/model", f"{work}/metrics", "forest")
    return jobs.fraud_batch_score_job(spark, table, f"{work}/model", f"{work}/predictions")


def train_fraud_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest fraud probabilities for the test period."""
    return model.train_and_score(_feature_table(spark, root), "forest", DEFAULT_SEED)


def train_fraud_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-trees fraud probabilities for the test period."""
    return model.train_and_score(_feature_table(spark, root), "gbt", DEFAULT_SEED)


def evaluate_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and AUC of the forest on the test period."""
    scored = model.train_and_score(_feature_table(spark, root), "forest", DEFAULT_SEED)
    return model.evaluate_fraud_model(scored, 0.5)


# Account risk


def fraud_rate_by_account_status(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per payer account status and KYC tier."""
    return risk.fraud_rate_by_account_status(silver(spark, root), read_table(spark, root, "accounts"))


def activity_before_opening(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows dated before their payer's or receiver's account was opened."""
    return risk.activity_before_opening(silver(spark, root), read_table(spark, root, "accounts"))


def channel_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows, amount and fraud rate per day and channel over Silver."""
    return risk.channel_daily_mix(silver(spark, root))


def transfer_cashout_trace(spark: SparkSession, root: str) -> DataFrame:
    """What each transfer's receiver cashes out within 24 hours."""
    rows = stored_silver(spark, root, "transaction_id", "type", "step", "amount", "nameOrig", "nameDest")
    return tracing.transfer_cashout_trace(rows)


def fraud_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped by the fraudulent transactions that link them."""
    return tracing.fraud_account_groups(silver(spark, root))


def round_trip_payments(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose money can be back with the payer within 72 hours."""
    return networks.round_trip_payments(stored_silver(spark, root, "transaction_id", "nameOrig", "nameDest", "step", "amount"))


def fraud_closeness(spark: SparkSession, root: str) -> DataFrame:
    """How closely payments connect each account to accounts with known fraud."""
    return networks.fraud_closeness(silver(spark, root))
