"""Streaming landing of the change topic into a day-partitioned Parquet table.

The sink is Spark's file sink: each micro-batch's files are committed in the
sink's ``_spark_metadata`` log together with the source offsets in the
checkpoint, so a restart on the same checkpoint neither repeats nor loses
rows. Readers of the path see only committed files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeline.functions.json import last_key_wins
from changeline.functions.time import utc_day_key
from changeline.operators.landing import land_messages, land_parsed, with_parsed_value
from changeline.schemas import LANDING_SCHEMA
from changeline.session import hadoop_list
from changeline.sources.messages import kafka_source


class CheckpointMismatch(RuntimeError):
    """A new checkpoint was paired with a sink that already holds committed rows."""


def guard_checkpoint(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint on a sink that already holds rows, however they were written.

    A new checkpoint would start from the earliest offset again and append
    every message a second time (or skip batches the sink log already
    lists), so that pairing is an error. A checkpoint is in use from its first
    planned offsets on, so a run stopped within its first batch can resume.
    """
    in_use = hadoop_list(spark, f"{checkpoint}/offsets")
    held = [name for name in hadoop_list(spark, sink) if name != "_spark_metadata" and not name.startswith(".")]
    if not in_use and (held or hadoop_list(spark, f"{sink}/_spark_metadata")):
        raise CheckpointMismatch(f"sink {sink} already holds rows; resume with its own checkpoint")


def parquet_stream_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: str = "ts",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to Parquet at ``path``, partitioned by ``partition_by``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` for a bounded run, ``{"processingTime": "1
    minute"}`` to limit small files); the default runs micro-batches back to
    back.
    """
    w = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(partition_by)
        .outputMode("append")
    )
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def land_changes(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    checkpoint: str,
    clock: Column | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start landing a message stream as flat text rows partitioned by processing day.

    ``messages`` is a stream with the Kafka message columns (see
    :mod:`changeline.sources.messages`). ``clock`` stands for processing time;
    by default the message's append time gives the day, so replays of the
    same topic land identically. Returns the running query.
    """
    guard_checkpoint(spark, path, checkpoint)
    with last_key_wins(spark):
        landed = land_messages(messages, clock)
    return parquet_stream_sink(landed, path, checkpoint, "ts", trigger)


def land_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_offsets_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land a Kafka topic from its earliest offset: the landing job's entry point.

    ``max_offsets_per_trigger`` bounds each micro-batch (and so the files it
    writes); a checkpoint resumes where the last run committed.
    """
    source = kafka_source(spark, servers, topic, max_offsets_per_trigger=max_offsets_per_trigger)
    return land_changes(spark, source, path, checkpoint, trigger=trigger)


def land_changes_checked(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    quarantine: str,
    checkpoint: str,
    clock: Column | None = None,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land usable messages and quarantine unusable ones, each exactly once.

    A message is unusable when its value is null, empty, not UTF-8 JSON or
    not a JSON object. Good rows go to the day-partitioned table; unusable
    messages go with topic, partition, offset, raw value and problem to the
    quarantine (partitioned by day too). Each output is its own file-sink
    query with its own checkpoint under ``checkpoint``, so both are
    restartable without repeats.
    """
    good_ckpt, bad_ckpt = f"{checkpoint}/landed", f"{checkpoint}/quarantine"
    guard_checkpoint(spark, path, good_ckpt)
    guard_checkpoint(spark, quarantine, bad_ckpt)
    with last_key_wins(spark):
        checked = with_parsed_value(messages)
    good = land_parsed(checked.where(F.col("problem").isNull()), clock)
    bad = checked.where(F.col("problem").isNotNull()).select(
        "topic", "partition", "offset", "value", "problem", utc_day_key(F.col("timestamp")).alias("ts")
    )
    q1 = parquet_stream_sink(good, path, good_ckpt, "ts", trigger)
    q2 = parquet_stream_sink(bad, quarantine, bad_ckpt, "ts", trigger)
    return q1, q2


def replay_from_time(
    spark: SparkSession,
    servers: str,
    topic: str,
    start_millis: int,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Re-land a Kafka topic into a new table, each partition from its first offset at or after a time.

    Needs a new sink and a new checkpoint: the offsets found by time apply
    only to a query's first run, and :func:`guard_checkpoint` refuses a sink
    that already holds rows.
    """
    source = kafka_source(spark, servers, topic, starting_millis=start_millis)
    return land_changes(spark, source, path, checkpoint, trigger=trigger)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table with its declared schema (``ts`` as text, not an inferred int)."""
    return spark.read.schema(LANDING_SCHEMA).option("basePath", path).parquet(path)
