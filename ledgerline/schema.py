"""Column layout of the transaction tables and the constants the jobs share."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# The 11 columns of the transaction layout, in table order.
TXN_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

# Spark type of each layout column once typed.
TXN_TYPES = {
    "step": T.IntegerType(),
    "type": T.StringType(),
    "amount": T.DoubleType(),
    "nameOrig": T.StringType(),
    "oldbalanceOrg": T.DoubleType(),
    "newbalanceOrig": T.DoubleType(),
    "nameDest": T.StringType(),
    "oldbalanceDest": T.DoubleType(),
    "newbalanceDest": T.DoubleType(),
    "isFraud": T.IntegerType(),
    "isFlaggedFraud": T.IntegerType(),
}

TXN_SCHEMA = T.StructType([T.StructField(c, TXN_TYPES[c], True) for c in TXN_COLUMNS])

# The same layout as text, as a header CSV delivers it.
TXN_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TXN_COLUMNS])

# Lineage columns Bronze adds to every landed row.
LOAD_COLUMNS = ["ingest_timestamp", "source_file"]

# Columns a row must have for Silver to keep it.
REQUIRED_COLUMNS = ["nameOrig", "amount", "type"]

# Parts of the content-hash transaction key, in hash order, and its separator.
KEY_PARTS = ["nameOrig", "nameDest", "step", "amount"]
KEY_SEPARATOR = "||"
KEY_COLUMN = "transaction_id"

# The five accepted transaction types, in the order the one-hot columns use.
ACCEPTED_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Start of the hour counter: step 1 is the first hour after this instant.
STEP_ORIGIN = datetime(2026, 2, 1, tzinfo=timezone.utc)

# Hours in one day bucket.
HOURS_PER_DAY = 24

# Defaults of the upscale run and the Gold marts.
DEFAULT_TARGET_ROWS = 5_000_000
DEFAULT_FRAUD_RATIO = 0.005
DEFAULT_BATCH_SIZE = 500_000
DEFAULT_SEED = 42
DEFAULT_TOP_N = 100

# Step cut between the training and the test period of the fraud model.
DEFAULT_SPLIT_STEP = 576

# Load-time cut between the older loads a Silver table was built from and newer ones.
DEFAULT_MERGE_CUTOFF = datetime(2026, 2, 25, tzinfo=timezone.utc)
# Load-time from which Bronze rows carry the channel column.
CHANNEL_ADDED_AT = datetime(2026, 2, 19, tzinfo=timezone.utc)

# Silver's columns with their types, and the day that partitions it.
SILVER_SCHEMA = T.StructType(
    TXN_SCHEMA.fields
    + [
        T.StructField("ingest_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField(KEY_COLUMN, T.StringType()),
        T.StructField("day_bucket", T.IntegerType()),
    ]
)

# Column order of the Silver table.
SILVER_COLUMNS = TXN_COLUMNS + LOAD_COLUMNS + ["channel", KEY_COLUMN]
