"""The command-line entry points run the library jobs."""

from changeline.__main__ import main
from changeline.plans.rollup import seed_target
from changeline.sinks import rollup_table
from tests.conftest import data_dir


def test_rollup_command(spark):
    base = data_dir("sf0.01")
    target = seed_target(spark, spark.read.parquet(f"{base}/rollup_history.parquet"), "cli-rollup")
    main(["rollup", "--source", f"{base}/landed_changes.parquet", "--target", target, "--day", "20260303"])
    day = rollup_table.read_rollup_table(spark, target, "20260303")
    assert day.count() > 0


def test_archive_command(spark, scratch):
    base = data_dir("sf0.01")
    main(["archive", "--responses", f"{base}/api_responses.parquet", "--destination", f"{scratch}/docs"])
    assert spark.read.text(f"{scratch}/docs").count() > 0


def test_land_and_relay_commands(spark, scratch):
    from changeline.streaming.landing import read_landed

    base = data_dir("sf0.001")
    main(["land", "--messages", f"{base}/change_messages.parquet", "--table", f"{scratch}/landing",
          "--checkpoint", f"{scratch}/ckpt", "--once"])
    assert read_landed(spark, f"{scratch}/landing").count() == spark.read.parquet(f"{base}/change_messages.parquet").count()
    main(["relay", "--lines", f"{base}/feed_lines.parquet", "--runs", f"{base}/feed_runs.parquet",
          "--store", f"{scratch}/relay"])
    assert spark.read.parquet(f"{scratch}/relay/state").count() == spark.read.parquet(f"{base}/feed_runs.parquet").count()
