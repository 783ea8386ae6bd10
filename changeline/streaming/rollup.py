"""The comment rollup maintained as a streaming query over the growing landing table.

State: one entry per distinct (group, comment) pair, kept by streaming
deduplication in the checkpoint; the aggregate over it emits each changed
group's current distinct-comment count (update mode). Each micro-batch's
changed groups are merged into the rollup table by key, rewriting only the
touched day partitions. A restart resumes from the checkpoint without double
counting, and the final table does not depend on how rows were split into
micro-batches. For a long-lived deployment use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``): the pair state grows with
the number of distinct comments per group and day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeline.operators.rollup import rollup_inputs
from changeline.schemas import LANDING_SCHEMA, ROLLUP_COLUMNS, ROLLUP_KEYS
from changeline.sources.files import parquet_stream
from changeline.streaming.merge import merge_rollup_days


def rollup_counts_stream(landed: DataFrame) -> DataFrame:
    """Streaming distinct-comment counts per rollup group (to run in update mode)."""
    pairs = rollup_inputs(landed).dropDuplicates([*ROLLUP_KEYS, "comment"])
    counted = pairs.groupBy(*ROLLUP_KEYS).agg(F.count("comment").cast("int").alias("count_comments"))
    return counted.select(*ROLLUP_COLUMNS)


def streaming_rollup(
    spark: SparkSession,
    landed: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start maintaining the rollup table at ``target`` from a stream of landed rows."""
    w = (
        rollup_counts_stream(landed)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: merge_rollup_days(df, target, f"{checkpoint}/merged/batch={batch_id}"))
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed rows from Parquet files (a landing folder, glob or one file)."""
    return parquet_stream(spark, LANDING_SCHEMA, path, max_files_per_trigger)
