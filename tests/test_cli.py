"""The command line runs the layer jobs in order on the smallest tables."""

from ledgerline.__main__ import build_parser, run
from ledgerline.plans import jobs
from tests.frames import data_dir


def test_cli_runs_bronze_silver_gold_and_checks(spark, tmp_path):
    root = data_dir("sf0.001")
    bronze, silver, gold = (str(tmp_path / n) for n in ("bronze", "silver", "gold"))
    parser = build_parser()
    for argv in (
        ["bronze", "--raw", f"{root}/txn_raw.parquet", "--bronze", bronze],
        ["silver", "--bronze", f"{root}/txn_landed.parquet", "--silver", silver],
        ["gold", "--silver", silver, "--gold", gold, "--top-n", "10"],
        ["gold-refresh", "--bronze", f"{root}/txn_landed.parquet", "--silver", silver,
         "--gold", gold, "--since", "2026-02-25T00:00:00+00:00"],
        ["checks", "--raw", f"{root}/txn_raw.parquet", "--bronze", bronze, "--silver", silver,
         "--gold", gold],
    ):
        run(spark, parser.parse_args(argv))
    assert spark.read.parquet(f"{gold}/top_accounts").count() == 10
    assert jobs.read_silver(spark, silver).count() > 0


def test_cli_upscale_writes_batches_and_resumes(spark, tmp_path):
    seed = f"{data_dir('sf0.001')}/txn_seed.parquet"
    raw, log = str(tmp_path / "raw"), str(tmp_path / "log")
    argv = ["upscale", "--seed-path", seed, "--raw", raw, "--log", log, "--rows", "1500",
            "--batch-size", "500", "--rows-per-job", "1000"]
    parser = build_parser()
    run(spark, parser.parse_args(argv))
    first = sorted(map(str, jobs.read_raw(spark, raw).collect()))
    run(spark, parser.parse_args(argv))
    assert len(first) == 1500
    assert sorted(map(str, jobs.read_raw(spark, raw).collect())) == first
    assert spark.read.parquet(log).where("status = 'done'").count() == 3
