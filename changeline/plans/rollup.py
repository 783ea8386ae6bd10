"""Batch rollup jobs: one day, every landed day, and the overwrite variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.functions.time import utc_day_key
from changeline.operators.rollup import approx_rollup_changes, filter_day, rollup_changes, rollup_diff
from changeline.schemas import LANDING_SCHEMA
from changeline.session import scratch_path
from changeline.sinks import rollup_table
from changeline.sources.tables import read_table, table_scan

# The processing day the registered rollup jobs work on.
ROLLUP_DAY = "20260303"
# A day that has target rows in the rollup history but no landed rows.
EMPTY_DAY = "20260225"


def read_landing(spark: SparkSession, source: str) -> DataFrame:
    """The landing table by catalog name, Parquet folder, or single Parquet file."""
    if source.endswith(".parquet"):
        return spark.read.parquet(source)
    return table_scan(spark, source, LANDING_SCHEMA)


def daily_rollup(spark: SparkSession, source: str, target: str, day: str) -> DataFrame:
    """Roll one processing day of the landing table up and overwrite that day of the target.

    Reads only day ``day`` of ``source`` (the filter reaches the scan), counts
    distinct comments per page, event second and bot flag, and replaces that
    day's partition of the rollup table at ``target``. Returns the day's rows
    as written. Rerunning gives the same target.
    """
    landed = filter_day(read_landing(spark, source), day)
    rollup_table.overwrite_partition(rollup_changes(landed), target, day)
    return rollup_table.read_rollup_table(spark, target, day)


def rollup_backfill(spark: SparkSession, source: str, target: str, one_job: bool = False) -> DataFrame:
    """Rebuild every processing day present in the landing table.

    By default each landed day is rolled up from its own partition of the
    source and written over its own partition of the target, one day at a
    time: a failure leaves every finished day rebuilt and the rest as they
    were, and a rerun gives the same target. The day keys come from one
    aggregate over ``ts`` (partition values on a partitioned table).
    ``one_job=True`` rolls all days up in a single job with a dynamic
    partition overwrite instead. Days of the target with no landed rows
    stay as they were. Returns the whole target afterwards.
    """
    landed = read_landing(spark, source).where(F.col("ts").isNotNull())
    if one_job:
        rollup_table.overwrite_days(rollup_changes(landed), target)
    else:
        days = sorted(r["ts"] for r in landed.select("ts").distinct().collect())
        for day in days:
            rollup_table.overwrite_partition(rollup_changes(filter_day(landed, day)), target, day)
    return rollup_table.read_rollup_table(spark, target)


def seed_target(spark: SparkSession, history: DataFrame, label: str) -> str:
    """Copy rollup rows into a new partitioned rollup table; returns its path."""
    path = scratch_path(spark, label)
    rollup_table.write_rollup_table(history, path)
    return path


def daily_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up day 20260303 over a copy of the rollup history; returns that day's rows."""
    target = seed_target(spark, read_table(spark, tables_dir, "rollup_history"), "rollup-target")
    return daily_rollup(spark, f"{tables_dir}/landed_changes.parquet", target, ROLLUP_DAY)


def overwrite_partition_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write day 20260303's rollup over a copy of the history; returns the whole target."""
    target = seed_target(spark, read_table(spark, tables_dir, "rollup_history"), "rollup-target")
    daily_rollup(spark, f"{tables_dir}/landed_changes.parquet", target, ROLLUP_DAY)
    return rollup_table.read_rollup_table(spark, target)


def overwrite_empty_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite day 20260225, which has no landed rows; returns the whole target."""
    target = seed_target(spark, read_table(spark, tables_dir, "rollup_history"), "rollup-target")
    daily_rollup(spark, f"{tables_dir}/landed_changes.parquet", target, EMPTY_DAY)
    return rollup_table.read_rollup_table(spark, target)


def overwrite_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the whole target with day 20260303's rollup; returns the target."""
    target = seed_target(spark, read_table(spark, tables_dir, "rollup_history"), "rollup-target")
    landed = filter_day(read_table(spark, tables_dir, "landed_changes"), ROLLUP_DAY)
    rollup_table.overwrite_table(spark, rollup_changes(landed), target)
    return rollup_table.read_rollup_table(spark, target)


def rollup_backfill_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every landed day over a copy of the rollup history; returns the target."""
    target = seed_target(spark, read_table(spark, tables_dir, "rollup_history"), "rollup-target")
    return rollup_backfill(spark, f"{tables_dir}/landed_changes.parquet", target)


def rollup_diff_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare day 20260303's fresh rollup with the history's rows of that day."""
    landed = filter_day(read_table(spark, tables_dir, "landed_changes"), ROLLUP_DAY)
    history = read_table(spark, tables_dir, "rollup_history")
    old = history.where(utc_day_key("ts") == F.lit(ROLLUP_DAY))
    return rollup_diff(rollup_changes(landed), old)


def approx_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day 20260303's rollup with estimated distinct comment counts."""
    landed = filter_day(read_table(spark, tables_dir, "landed_changes"), ROLLUP_DAY)
    return approx_rollup_changes(landed)


def rollup_once_per_event(landed: DataFrame, day: str) -> DataFrame:
    """The rollup of ``day`` counting an event only on the first day it landed.

    Rows of ``day`` whose non-null meta_id also landed on an earlier day are
    left out: the earliest day of each meta_id is found with a partial
    aggregate over days up to ``day`` and removed with an anti join, so a
    heavily replayed event is reduced map-side before any shuffle.
    """
    rows = filter_day(landed, day)
    earlier = (
        landed.where((F.col("ts") < F.lit(day)) & F.col("meta_id").isNotNull())
        .select("meta_id")
        .distinct()
    )
    kept = rows.join(earlier, "meta_id", "left_anti")
    return rollup_changes(kept)


def rollup_once_per_event_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day 20260303's rollup with replays of earlier-landed events left out."""
    return rollup_once_per_event(read_table(spark, tables_dir, "landed_changes"), ROLLUP_DAY)
