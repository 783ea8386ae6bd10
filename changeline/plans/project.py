"""From the change feed to the daily rollup: relay, landing and rollup as one restartable job over named tables."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.operators.rollup import filter_day, rollup_changes
from changeline.schemas import ROLLUP_COLUMNS
from changeline.session import scratch_path
from changeline.sinks.partitions import replace_partition
from changeline.sources.messages import message_stream
from changeline.sources.tables import read_table
from changeline.streaming.landing_table import create_landing_table, land_into_table, rows_table
from changeline.streaming.relay import feed_line_stream, relay_to_topic

BOUNDED = {"availableNow": True}
# Property of the rollup table: the last landing batch that it has counted.
ROLLED = "rolled_batch"


def create_rollup_table(spark: SparkSession, name: str, location: str) -> None:
    """Create a named rollup table, partitioned by the processing day ``day``, if missing."""
    columns = "title STRING, title_url STRING, formatted_timestamp TIMESTAMP, is_bot STRING, count_comments INT, ts TIMESTAMP"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{location}'"
    )


def roll_up_new_days(spark: SparkSession, landing: str, rollup: str) -> list[str]:
    """Roll up every day that landed rows since the last call, each over its own partition of ``rollup``.

    Both tables are read and written by name. The last landing batch counted is
    noted when all of its days are written, so a run that failed is done again.
    Returns the days.
    """
    noted = spark.sql(f"SHOW TBLPROPERTIES {rollup}").where(F.col("key") == ROLLED).first()
    new = spark.table(rows_table(spark, landing)).where(F.col("batch") > int(noted.value if noted else -1))
    parts = new.select("batch", "ts").distinct().collect()
    days = sorted({part.ts for part in parts})
    for day in days:
        replace_partition(rollup_changes(filter_day(spark.table(landing), day)), rollup, "day", day)
    if parts:
        spark.sql(f"ALTER TABLE {rollup} SET TBLPROPERTIES ('{ROLLED}' = '{max(part.batch for part in parts)}')")
    return days


def feed_to_rollup(
    spark: SparkSession,
    lines: DataFrame,
    runs: DataFrame,
    landing: str,
    rollup: str,
    root: str,
    append_time: Column | None = None,
) -> DataFrame:
    """Relay, land and roll up all feed lines that arrived since the last call; returns the rollup table.

    ``lines`` is a stream of feed lines. Accepted payloads go to each feed's
    topic, kept as message files under ``root``; ``append_time`` (a column of
    ``runs``) stands for the time at which the topic takes them, by default the
    current time. They land in the table ``landing`` by the day of that time, and
    each day that got rows replaces its partition of the table ``rollup``.

    Every part goes on from its own checkpoint and reads only what the part before
    it has finished, so a call after a failure loses and repeats nothing.
    """
    create_landing_table(spark, landing, f"{root}/landing")
    create_rollup_table(spark, rollup, f"{root}/rollup")
    store = f"{root}/relay"
    relay = relay_to_topic(spark, lines, runs, store, f"{root}/relay-checkpoint", BOUNDED, append_time=append_time)
    relay.awaitTermination()
    topic = message_stream(spark, f"{store}/messages/*")
    land_into_table(spark, topic, landing, f"{root}/landing-checkpoint", trigger=BOUNDED).awaitTermination()
    roll_up_new_days(spark, landing, rollup)
    return spark.table(rollup).select(*ROLLUP_COLUMNS)


def feed_to_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole project over the captured feeds; the day of each feed's start stands for the processing day."""
    root, own = scratch_path(spark, "project"), uuid.uuid4().hex[:12]
    lines = feed_line_stream(spark, f"{tables_dir}/feed_lines.parquet")
    runs = read_table(spark, tables_dir, "feed_runs")
    return feed_to_rollup(spark, lines, runs, f"landing_{own}", f"rollup_{own}", root, F.col("started_at"))
