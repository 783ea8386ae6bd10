"""The feed relay as a stream.

Every micro-batch of lines is one delivery for
:func:`changeline.plans.relay.relay_feed`, numbered by its batch. The relay's
store holds the read position and the gate's state of each feed, written at the
end of the batch; a batch that is run again after a failure starts from the
state before it and replaces what it had written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeline.plans.relay import relay_feed
from changeline.schemas import FEED_LINE_SCHEMA
from changeline.sources.files import parquet_stream
from changeline.streaming.landing import guard_checkpoint


def relay_to_topic(
    spark: SparkSession,
    lines: DataFrame,
    runs: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    **settings,
) -> StreamingQuery:
    """Relay a stream of feed lines continuously, with the ``settings`` of ``relay_feed``.

    A line that arrives twice within a micro-batch counts once. ``checkpoint``
    belongs to ``store``: a new one on a store that holds runs is refused.
    """
    guard_checkpoint(spark, store, checkpoint)

    def relay_batch(batch: DataFrame, batch_id: int) -> None:
        delivery = batch.dropDuplicates(["feed_id", "conn_id", "seq"])
        relay_feed(batch.sparkSession, delivery, runs, store, run=batch_id, **settings)

    writer = lines.writeStream.foreachBatch(relay_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def feed_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream captured feed lines from Parquet files under ``path`` (a folder or glob)."""
    return parquet_stream(spark, FEED_LINE_SCHEMA, path, max_files_per_trigger)
