"""Running per-day counts of topic messages while the topic is read as a stream.

Two update-mode aggregates share the source: message and unparsed counts
per processing day, and distinct event ids per day (streaming deduplication
of (day, event id), then a count). Each merges its changed days into a small
table by key; both tables live next to their checkpoints, so a restart
continues the counts without double counting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeline.functions.json import last_key_wins
from changeline.functions.time import utc_day_key
from changeline.operators.landing import with_parsed_value
from changeline.session import hadoop_path_exists
from changeline.sinks.tables import read_whole_table
from changeline.streaming.merge import merge_small_table


def _start(df: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda b, _batch_id: merge_small_table(b, table, ["ts"]))
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def day_counts(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both counting queries; tables and checkpoints live under ``root``."""
    with last_key_wins(spark):
        # Parsed once per message, although the event count filters on the parse.
        parsed = with_parsed_value(messages.select("timestamp", "value"))
    m = parsed.select(
        utc_day_key(F.col("timestamp")).alias("ts"),
        F.col("problem").isNotNull().alias("unparsed"),
        F.try_variant_get("doc", "$.meta.id", "string").alias("event_id"),
    )
    per_day = m.groupBy("ts").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("unparsed").cast("long").alias("unparsed")
    )
    events = (
        m.where(F.col("event_id").isNotNull())
        .dropDuplicates(["ts", "event_id"])
        .groupBy("ts")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    q1 = _start(per_day, f"{root}/messages", f"{root}/checkpoints/messages", trigger)
    q2 = _start(events, f"{root}/events", f"{root}/checkpoints/events", trigger)
    return q1, q2


def read_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts per processing day: messages, distinct events and unparsed messages."""
    msgs = read_whole_table(spark, f"{root}/messages")
    if hadoop_path_exists(spark, f"{root}/events"):
        ev = read_whole_table(spark, f"{root}/events")
    else:
        ev = spark.createDataFrame([], "ts string, events bigint")
    j = msgs.join(ev, "ts", "left")
    return j.select(
        "ts",
        F.col("messages").cast("long").alias("messages"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.col("unparsed").cast("long").alias("unparsed"),
    )
