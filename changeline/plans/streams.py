"""Streaming jobs over the project's tables, each run to completion with an available-now trigger."""

from pyspark.sql import DataFrame, SparkSession

from changeline.session import scratch_path
from changeline.sinks import rollup_table
from changeline.sources.messages import message_stream
from changeline.sources.tables import read_table
from changeline.streaming.counts import day_counts, read_day_counts
from changeline.sinks.relay_store import read_relayed
from changeline.streaming.relay import feed_line_stream, relay_to_topic
from changeline.streaming.rollup import landed_stream, streaming_rollup

BOUNDED = {"availableNow": True}


def streaming_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the rollup of every landed day from a stream of the landing table; returns the table."""
    root = scratch_path(spark, "stream-rollup")
    q = streaming_rollup(
        spark, landed_stream(spark, f"{tables_dir}/landed_changes.parquet"), f"{root}/rollup",
        f"{root}/checkpoint", BOUNDED,
    )
    q.awaitTermination()
    return rollup_table.read_rollup_table(spark, f"{root}/rollup")


def stream_day_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running message, event and unparsed counts per processing day over the topic stream."""
    root = scratch_path(spark, "day-counts")
    for q in day_counts(spark, message_stream(spark, f"{tables_dir}/change_messages.parquet"), root, BOUNDED):
        q.awaitTermination()
    return read_day_counts(spark, root)


def relay_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the captured feed lines as a stateful stream in one run; returns the relayed events."""
    root = scratch_path(spark, "relay-stream")
    lines = feed_line_stream(spark, f"{tables_dir}/feed_lines.parquet")
    relay_to_topic(spark, lines, read_table(spark, tables_dir, "feed_runs"), f"{root}/out", f"{root}/ckpt",
                  trigger=BOUNDED).awaitTermination()
    return read_relayed(spark, f"{root}/out")
