"""The rollup target: a Parquet folder partitioned by a DATE column ``day``.

``day`` is the UTC date of the rollup's ``ts`` (midnight of the processing
day). A DATE partition value reads back the same in every session time zone,
which a TIMESTAMP partition value would not. Readers get the six rollup
columns; ``day`` serves pruning.

The whole table is replaced by a new version of it, and single days within the
current version (see :mod:`changeline.sinks.versions`).
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.functions.time import utc_date
from changeline.schemas import ROLLUP_COLUMNS, ROLLUP_PARTITION, ROLLUP_SCHEMA, ROLLUP_TABLE_SCHEMA
from changeline.session import hadoop_delete_own, scratch_path
from changeline.sinks.versions import current_version, next_version


def _day(day: str) -> dt.date:
    return dt.datetime.strptime(day, "%Y%m%d").date()


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup rows with their ``day``, from a folder partitioned by it."""
    return spark.read.schema(ROLLUP_TABLE_SCHEMA).option("basePath", folder).parquet(folder)


def read_rollup_table(spark: SparkSession, table_path: str, day: str | None = None) -> DataFrame:
    """The rollup table's six columns, optionally one day only (pruned by partition)."""
    df = read_days(spark, current_version(spark, table_path) or table_path)
    if day is not None:
        df = df.where(F.col(ROLLUP_PARTITION) == F.lit(_day(day)))
    return df.select(*ROLLUP_COLUMNS)


def with_partition(df: DataFrame) -> DataFrame:
    """Rollup rows with their ``day`` partition value."""
    return df.select(*ROLLUP_COLUMNS, utc_date("ts").alias(ROLLUP_PARTITION))


def write_rollup_table(df: DataFrame, table_path: str) -> None:
    """Create or replace a whole rollup table from rollup rows."""
    with_partition(df).write.partitionBy(ROLLUP_PARTITION).parquet(next_version(df.sparkSession, table_path))


def overwrite_partition(df: DataFrame, table_path: str, day: str) -> None:
    """Replace one day of the rollup table with ``df``; other days stay as they were.

    Rows outside ``day`` are rejected (not written). The new rows are complete
    before the old ones go, so a failed run keeps the day as it was. An empty
    rollup clears the day.
    """
    spark, stage = df.sparkSession, scratch_path(df.sparkSession, "day-stage")
    df.where(utc_date("ts") == F.lit(_day(day))).select(*ROLLUP_COLUMNS).write.parquet(stage)
    staged = spark.read.schema(ROLLUP_SCHEMA).parquet(stage)
    current = current_version(spark, table_path)
    if current and staged.isEmpty():
        staged.write.mode("overwrite").parquet(f"{current}/{ROLLUP_PARTITION}={_day(day).isoformat()}")
    else:
        overwrite_days(staged, table_path)
    hadoop_delete_own(spark, stage)


def overwrite_days(df: DataFrame, table_path: str) -> None:
    """Replace exactly the days present in ``df``, each as a whole partition.

    A dynamic partition overwrite, scoped to this write: every day that has
    new rows is swapped in at commit, days without new rows are untouched.
    One job covers all days.
    """
    current = current_version(df.sparkSession, table_path)
    if current is None:
        write_rollup_table(df, table_path)
        return
    (
        with_partition(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ROLLUP_PARTITION)
        .parquet(current)
    )


def overwrite_table(spark: SparkSession, df: DataFrame, table_path: str) -> None:
    """Replace every row of the rollup table with ``df``, which may read the table.

    Readers see all old rows until the new ones are complete, and then only those.
    """
    write_rollup_table(df, table_path)
