"""Landing jobs: the topic into the day-partitioned landing table, repairs and replays."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.functions.json import last_key_wins
from changeline.operators.landing import land_messages
from changeline.operators.reports import dedup_landed
from changeline.operators.rollup import filter_day, rollup_changes
from changeline.plans.rollup import ROLLUP_DAY
from changeline.schemas import CHANGE_COLUMNS, LANDING_COLUMNS
from changeline.session import hadoop_list, scratch_path
from changeline.sinks import rollup_table
from changeline.sources.messages import message_stream
from changeline.sources.tables import read_table
from changeline.streaming import landing_table
from changeline.streaming.landing import land_changes, land_changes_checked, read_landed

# The processing day repaired by the registered re-landing job.
RELAND_DAY = "20260305"
# Replay start of the registered replay job: 2026-03-05 00:00:00 UTC.
REPLAY_FROM = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)

BOUNDED = {"availableNow": True}


def day_bounds(day: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC start (inclusive) and end (exclusive) instants of a ``yyyyMMdd`` day."""
    start = dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def messages_of_day(messages: DataFrame, day: str) -> DataFrame:
    """Messages appended during the UTC day; a range predicate the scan can push down."""
    start, end = day_bounds(day)
    return messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def replay_starts(messages: DataFrame, start: dt.datetime) -> DataFrame:
    """Each topic partition's first offset appended at or after ``start``; partitions without one are left out."""
    late = messages.where(F.col("timestamp") >= F.lit(start))
    return late.groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"))


def replay_messages(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """A batch or stream of messages from each partition's start on (see :func:`replay_starts`).

    With Kafka, ``changeline.streaming.landing.replay_from_time`` has the broker find the offsets.
    """
    started = messages.join(starts, ["topic", "partition"])
    return started.where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def land_batch(spark: SparkSession, messages: DataFrame, day: str | None = None) -> DataFrame:
    """Land messages as a batch; ``day`` fixes the day key (for repairs), else the message time gives it."""
    with last_key_wins(spark):
        landed = land_messages(messages)
    if day is not None:
        landed = landed.withColumn("ts", F.lit(day))
    return landed


def write_landing(landed: DataFrame, path: str) -> None:
    """Create or replace a landing table partitioned by ``ts``."""
    landed.select(*LANDING_COLUMNS).write.mode("overwrite").partitionBy("ts").parquet(path)


class StreamSinkTable(ValueError):
    """A batch overwrite was aimed at a folder that a streaming file sink maintains."""


def refuse_stream_sink(spark: SparkSession, table: str) -> None:
    """Refuse to overwrite partitions of a folder written by a streaming file sink.

    Readers of such a folder list files through the sink's commit log, which
    a batch overwrite does not update: they would miss the new files and
    fail on the removed ones. Repair a streaming landing table by landing
    into a new table, or keep it in a table format with transactional
    overwrites.
    """
    if hadoop_list(spark, f"{table.rstrip('/')}/_spark_metadata"):
        raise StreamSinkTable(f"{table} is maintained by a streaming file sink")


def reland_day(spark: SparkSession, messages: DataFrame, table: str, day: str) -> DataFrame:
    """Repair one landing partition from the topic's messages of that processing day.

    Replaces only partition ``ts=day`` of the landing table at ``table``
    (overwriting that folder; other days and any streaming checkpoint stay
    untouched). The table must be one that readers list by folder, not the
    output folder of a streaming file sink (see :func:`refuse_stream_sink`).
    Returns the whole landing table afterwards.
    """
    refuse_stream_sink(spark, table)
    rows = land_batch(spark, messages_of_day(messages, day), day)
    rows.select(*CHANGE_COLUMNS).write.mode("overwrite").parquet(f"{table.rstrip('/')}/ts={day}")
    return read_landed(spark, table)


def repair_landed_day(spark: SparkSession, messages: DataFrame, name: str, checkpoint: str, day: str) -> None:
    """Rebuild one lost day of the table that a stopped landing stream writes; the stream can then resume.

    ``messages`` is the topic as a batch table, and ``name`` a table of
    :mod:`changeline.streaming.landing_table` landed by the messages' own times.
    """
    landing_table.replace_day(spark, messages_of_day(messages, day), name, checkpoint, day)


def land_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the captured topic into a fresh landing table from the earliest message; returns the table."""
    root = scratch_path(spark, "landing")
    src = message_stream(spark, f"{tables_dir}/change_messages.parquet")
    land_changes(spark, src, f"{root}/table", f"{root}/checkpoint", trigger=BOUNDED).awaitTermination()
    return read_landed(spark, f"{root}/table")


def land_changes_checked_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic with ingestion checks; returns the landed good rows."""
    root = scratch_path(spark, "landing-checked")
    src = message_stream(spark, f"{tables_dir}/change_messages.parquet")
    for q in land_changes_checked(
        spark, src, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint", trigger=BOUNDED
    ):
        q.awaitTermination()
    return read_landed(spark, f"{root}/table")


def replay_from_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic from 2026-03-05 00:00 UTC on into a new table, with a new checkpoint."""
    root = scratch_path(spark, "replay")
    starts = replay_starts(read_table(spark, tables_dir, "change_messages"), REPLAY_FROM).checkpoint()
    src = replay_messages(message_stream(spark, f"{tables_dir}/change_messages.parquet"), starts)
    land_changes(spark, src, f"{root}/table", f"{root}/checkpoint", trigger=BOUNDED).awaitTermination()
    return read_landed(spark, f"{root}/table")


def reland_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair day 20260305 of a copy of the landing table from the topic; returns the table."""
    path = scratch_path(spark, "landing-copy")
    write_landing(read_table(spark, tables_dir, "landed_changes"), path)
    return reland_day(spark, read_table(spark, tables_dir, "change_messages"), path, RELAND_DAY)


def messages_to_rollup(
    spark: SparkSession, messages: DataFrame, landing: str, target: str, day: str
) -> DataFrame:
    """Land one processing day of the topic, then roll it up into day ``day`` of the target.

    The day's messages are landed into partition ``ts=day`` of the landing
    table first; the rollup then reads that partition back. Returns the
    day's rollup rows as written.
    """
    refuse_stream_sink(spark, landing)
    rows = land_batch(spark, messages_of_day(messages, day))
    rows.select(*CHANGE_COLUMNS).write.mode("overwrite").parquet(f"{landing.rstrip('/')}/ts={day}")
    landed = filter_day(read_landed(spark, landing), day)
    rollup_table.overwrite_partition(rollup_changes(landed), target, day)
    return rollup_table.read_rollup_table(spark, target, day)


def messages_to_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw topic to day 20260303's rollup in a fresh target."""
    root = scratch_path(spark, "topic-rollup")
    return messages_to_rollup(
        spark, read_table(spark, tables_dir, "change_messages"), f"{root}/landing", f"{root}/rollup", ROLLUP_DAY
    )


def dedup_landed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landing row per event id from its earliest day, written as a ts-partitioned table."""
    path = scratch_path(spark, "dedup")
    write_landing(dedup_landed(read_table(spark, tables_dir, "landed_changes")), path)
    return read_landed(spark, path)
