"""Column expressions shared by the operators; all are built-in Spark functions."""

from ledgerline.functions.columns import (
    day_bucket,
    hour_of_day,
    parse_double_text,
    parse_int_text,
    transaction_key,
    uniform,
)

__all__ = [
    "day_bucket",
    "hour_of_day",
    "parse_double_text",
    "parse_int_text",
    "transaction_key",
    "uniform",
]
