"""The change topic as a batch table or a stream.

A live deployment reads Kafka (:func:`kafka_source`). The same message
schema (key, value, topic, partition, offset, timestamp, timestampType) can be
read from Parquet files holding captured messages, as a batch table or a file
stream, so every job downstream of the source is the same in both cases.
"""

from pyspark.sql import DataFrame, SparkSession

from changeline.schemas import MESSAGE_SCHEMA
from changeline.sources.files import parquet_stream


def kafka_options(
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    starting_millis: int | None = None,
) -> dict[str, str]:
    """Settings of a subscription to one Kafka topic.

    ``starting`` is ``earliest``, ``latest`` or a JSON offsets map.
    ``starting_millis`` instead starts every partition at its first offset
    appended at or after that time; a partition without one starts at its end.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if starting_millis is None:
        options["startingOffsets"] = starting
    else:
        options["startingTimestamp"] = str(starting_millis)
        options["startingOffsetsByTimestampStrategy"] = "latest"
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_source(spark: SparkSession, servers: str, topic: str, **settings) -> DataFrame:
    """Subscribe to one Kafka topic as a stream, with the ``settings`` of :func:`kafka_options`.

    A checkpoint takes precedence over the starting place after the first run.
    ``max_offsets_per_trigger`` bounds micro-batch size (and so file sizes downstream).
    """
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **settings)).load()


def message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream captured topic messages from Parquet files under ``path``.

    ``path`` is a folder that receives message files, or one such file. Files
    are taken oldest first, so the first run starts from the earliest message,
    like ``startingOffsets=earliest``.
    """
    return parquet_stream(spark, MESSAGE_SCHEMA, path, max_files_per_trigger)


def messages_table(spark: SparkSession, path: str) -> DataFrame:
    """Captured topic messages as a batch table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
