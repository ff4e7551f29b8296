"""Command line for the layer jobs: ``python -m ledgerline <job> [options]``.

Run it under ``spark-submit`` or plain Python; the session takes its settings (master,
``spark.checkpoint.dir``, memory) from the environment. Defaults of the upscale run and
the Gold marts can also come from ``NUM_ROWS``, ``FRAUD_RATIO``, ``BATCH_SIZE`` and
``TOP_N_ACCOUNTS``.
"""

from __future__ import annotations

import argparse
import logging
import os
from datetime import datetime

from pyspark.sql import SparkSession

from ledgerline.schema import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_FRAUD_RATIO,
    DEFAULT_SEED,
    DEFAULT_TARGET_ROWS,
    DEFAULT_TOP_N,
)


def _env(name: str, default, kind):
    value = os.environ.get(name)
    return kind(value) if value not in (None, "") else default


def _time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("upscale", help="grow a seed into the raw table in resumable batches")
    p.add_argument("--seed-path", required=True)
    p.add_argument("--seed-format", choices=["parquet", "csv"], default="parquet")
    p.add_argument("--raw", required=True)
    p.add_argument("--log", required=True)
    p.add_argument("--rows", type=int, default=_env("NUM_ROWS", DEFAULT_TARGET_ROWS, int))
    p.add_argument("--fraud-ratio", type=float, default=_env("FRAUD_RATIO", DEFAULT_FRAUD_RATIO, float))
    p.add_argument("--batch-size", type=int, default=_env("BATCH_SIZE", DEFAULT_BATCH_SIZE, int))
    p.add_argument("--seed", type=int, default=DEFAULT_SEED)
    p.add_argument("--rows-per-job", type=int, default=100_000_000)

    p = sub.add_parser("bronze", help="append the raw table to Bronze with lineage")
    p.add_argument("--raw", required=True)
    p.add_argument("--bronze", required=True)
    p.add_argument("--load-time", type=_time)
    p.add_argument("--source-path")

    p = sub.add_parser("silver", help="clean, key, deduplicate and upsert Bronze into Silver")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--since", type=_time)
    p.add_argument("--until", type=_time)

    p = sub.add_parser("gold", help="publish the Gold marts from Silver")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p.add_argument("--top-n", type=int, default=_env("TOP_N_ACCOUNTS", DEFAULT_TOP_N, int))

    p = sub.add_parser("gold-refresh", help="rewrite the Gold days touched by loads since a time")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p.add_argument("--since", type=_time, required=True)

    p = sub.add_parser("train", help="train the fraud model on Silver and write test metrics")
    p.add_argument("--silver", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--metrics", required=True)
    p.add_argument("--algorithm", choices=["forest", "gbt"], default="forest")

    p = sub.add_parser("score", help="score Silver rows not yet in the predictions table")
    p.add_argument("--silver", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--predictions", required=True)

    p = sub.add_parser("stream-bronze", help="land raw files into Bronze continuously")
    p.add_argument("--raw", required=True)
    p.add_argument("--bronze", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="process what is there and stop")

    p = sub.add_parser("stream-silver", help="keep Silver current from Bronze continuously")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="process what is there and stop")

    p = sub.add_parser("checks", help="run the data-quality checks and print them")
    p.add_argument("--raw", required=True)
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver")
    p.add_argument("--gold")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    from ledgerline.operators import features, quality
    from ledgerline.plans import jobs
    from ledgerline.streaming import bronze_stream, silver_stream

    if args.job == "upscale":
        jobs.upscale_job(
            spark, args.seed_path, args.raw, args.log, args.rows, args.fraud_ratio,
            args.batch_size, args.seed, args.seed_format, args.rows_per_job,
        ).show()
    elif args.job == "bronze":
        jobs.bronze_job(spark, args.raw, args.bronze, args.load_time, args.source_path)
    elif args.job == "silver":
        jobs.silver_job(spark, args.bronze, args.silver, args.since, args.until).show()
    elif args.job == "gold":
        jobs.gold_job(spark, jobs.read_silver(spark, args.silver), args.gold, args.top_n)
    elif args.job == "gold-refresh":
        landed = spark.read.option("mergeSchema", "true").parquet(args.bronze)
        days = jobs.touched_days(landed, args.since)
        jobs.gold_refresh_from_silver(spark, args.silver, args.gold, days)
    elif args.job == "train":
        table = features.fraud_feature_table(jobs.read_silver(spark, args.silver))
        jobs.fraud_model_train_job(spark, table, args.model, args.metrics, args.algorithm).show()
    elif args.job == "score":
        table = features.fraud_feature_table(jobs.read_silver(spark, args.silver))
        jobs.fraud_batch_score_job(spark, table, args.model, args.predictions)
    elif args.job == "stream-bronze":
        query = bronze_stream.start_bronze_stream(
            spark, args.raw, args.bronze, args.checkpoint, available_now=args.once
        )
        query.awaitTermination()
    elif args.job == "stream-silver":
        query = silver_stream.start_silver_stream(
            spark, args.bronze, args.silver, args.checkpoint, available_now=args.once
        )
        query.awaitTermination()
    elif args.job == "checks":
        raw = spark.read.parquet(args.raw)
        bronze = spark.read.parquet(args.bronze)
        quality.raw_quality_checks(raw).show(truncate=False)
        quality.bronze_quality_checks(bronze, raw).show(truncate=False)
        if args.silver and args.gold:
            silver = jobs.read_silver(spark, args.silver)
            summary = jobs.read_gold_summary(spark, args.gold)
            top = spark.read.parquet(f"{args.gold}/top_accounts")
            quality.gold_quality_checks(summary, top, silver).show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    try:
        run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
