"""Streaming jobs: restarts, checkpoint pairing and independence from batch cuts."""

import pytest
from pyspark.sql import functions as F

from changeline.operators.rollup import rollup_changes
from changeline.sinks import rollup_table
from changeline.sources.messages import message_stream
from changeline.streaming.landing import CheckpointMismatch, guard_checkpoint, land_changes, read_landed
from changeline.streaming.rollup import landed_stream, streaming_rollup
from changeline.plans.relay import relay_feed_from_tables
from changeline.plans.streams import stream_day_counts_from_tables, streaming_rollup_from_tables
from tests.conftest import data_dir

ONCE = {"availableNow": True}


def split_into(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order``, one sub-folder each."""
    ranked = df.withColumn("_p", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_p") == p).drop("_p").write.parquet(f"{folder}/part-{p:03d}")


def test_land_restart_equals_one_run(spark, scratch):
    base = data_dir("sf0.001")
    msgs = spark.read.parquet(f"{base}/change_messages.parquet")
    inbox, sink, ckpt = f"{scratch}/inbox", f"{scratch}/sink", f"{scratch}/ckpt"
    split_into(msgs.where("offset % 2 = 0"), f"{inbox}/a", 2, ["partition", "offset"])
    land_changes(spark, message_stream(spark, f"{inbox}/*/*", 1), sink, ckpt, trigger=ONCE).awaitTermination()
    split_into(msgs.where("offset % 2 = 1"), f"{inbox}/b", 3, ["partition", "offset"])
    land_changes(spark, message_stream(spark, f"{inbox}/*/*", 1), sink, ckpt, trigger=ONCE).awaitTermination()
    land_changes(spark, message_stream(spark, f"{inbox}/*/*", 1), sink, ckpt, trigger=ONCE).awaitTermination()
    got = read_landed(spark, sink)
    assert got.count() == msgs.count()
    once = f"{scratch}/once"
    land_changes(spark, message_stream(spark, f"{base}/change_messages.parquet"), once, f"{scratch}/c2",
                 trigger=ONCE).awaitTermination()
    assert got.exceptAll(read_landed(spark, once)).count() == 0
    # A new checkpoint on a sink that holds rows is refused.
    with pytest.raises(CheckpointMismatch):
        land_changes(spark, message_stream(spark, f"{inbox}/*/*"), sink, f"{scratch}/fresh", trigger=ONCE)


def test_streaming_rollup_is_independent_of_batches(spark, scratch):
    base = data_dir("sf0.001")
    landed = spark.read.parquet(f"{base}/landed_changes.parquet")
    inbox = f"{scratch}/inbox"
    split_into(landed, inbox, 4, ["meta_id", "ts", "comment"])
    target, ckpt = f"{scratch}/rollup", f"{scratch}/ckpt"
    streaming_rollup(spark, landed_stream(spark, f"{inbox}/*", 1), target, ckpt, ONCE).awaitTermination()
    got = rollup_table.read_rollup_table(spark, target)
    want = rollup_changes(landed)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A restart with nothing new changes nothing.
    streaming_rollup(spark, landed_stream(spark, f"{inbox}/*", 1), target, ckpt, ONCE).awaitTermination()
    assert rollup_table.read_rollup_table(spark, target).exceptAll(want).count() == 0


def test_rollup_and_day_counts_over_one_run(spark, scratch):
    from changeline.streaming.counts import day_counts, read_day_counts

    base = data_dir("sf0.001")
    landed = spark.read.parquet(f"{base}/landed_changes.parquet")
    target = f"{scratch}/rollup"
    streaming_rollup(spark, landed_stream(spark, f"{base}/landed_changes.parquet"), target, f"{scratch}/c1",
                     ONCE).awaitTermination()
    got = rollup_table.read_rollup_table(spark, target)
    want = rollup_changes(landed)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    for q in day_counts(spark, message_stream(spark, f"{base}/change_messages.parquet"), scratch, ONCE):
        q.awaitTermination()
    messages = spark.read.parquet(f"{base}/change_messages.parquet").count()
    assert read_day_counts(spark, scratch).agg(F.sum("messages")).first()[0] == messages


def test_guard_allows_a_first_batch_to_resume_and_refuses_rows_of_a_batch_job(spark, scratch):
    sink, checkpoint = f"{scratch}/sink", f"{scratch}/checkpoint"
    guard_checkpoint(spark, sink, checkpoint)
    spark.range(3).write.parquet(sink)
    with pytest.raises(CheckpointMismatch):
        guard_checkpoint(spark, sink, checkpoint)
    # Offsets are planned before a batch is written and committed after it.
    spark.range(1).write.parquet(f"{checkpoint}/offsets")
    guard_checkpoint(spark, sink, checkpoint)


def test_landing_table_keeps_day_key_as_text(spark, scratch):
    base = data_dir("sf0.001")
    sink = f"{scratch}/sink"
    land_changes(spark, message_stream(spark, f"{base}/change_messages.parquet"), sink, f"{scratch}/ckpt",
                 trigger=ONCE).awaitTermination()
    landed = read_landed(spark, sink)
    assert dict(landed.dtypes)["ts"] == "string"
    assert landed.where(F.length("ts") != 8).count() == 0
    # Reading the folder without the declared schema would infer the day key as a number.
    assert dict(spark.read.parquet(sink).dtypes)["ts"] == "int"


def test_repair_refuses_a_streaming_sink_folder(spark, scratch):
    from changeline.plans.landing import StreamSinkTable, reland_day

    base = data_dir("sf0.001")
    sink = f"{scratch}/sink"
    land_changes(spark, message_stream(spark, f"{base}/change_messages.parquet"), sink, f"{scratch}/ckpt",
                 trigger=ONCE).awaitTermination()
    msgs = spark.read.parquet(f"{base}/change_messages.parquet")
    with pytest.raises(StreamSinkTable):
        reland_day(spark, msgs, sink, "20260305")
    assert read_landed(spark, sink).count() == msgs.count()


def test_checked_landing_splits_good_and_unusable(spark, scratch):
    from changeline.functions.json import last_key_wins
    from changeline.operators.reports import malformed_messages
    from changeline.streaming.landing import land_changes_checked

    base = data_dir("sf0.01")
    msgs = spark.read.parquet(f"{base}/change_messages.parquet")
    queries = land_changes_checked(
        spark, message_stream(spark, f"{base}/change_messages.parquet"), f"{scratch}/good",
        f"{scratch}/quarantine", f"{scratch}/ckpt", trigger=ONCE,
    )
    for q in queries:
        q.awaitTermination()
    good = read_landed(spark, f"{scratch}/good")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    with last_key_wins(spark):
        want_bad = malformed_messages(msgs)
    assert good.count() + bad.count() == msgs.count()
    assert bad.select("topic", "partition", "offset", "problem").exceptAll(want_bad).count() == 0
    assert want_bad.count() == bad.count()


def test_streams_read_a_table_of_several_files(spark, scratch):
    """A table's folder may be named like a file, as Spark names it after the table."""
    base = data_dir("sf0.001")
    for name in ("change_messages", "landed_changes"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (stream_day_counts_from_tables, streaming_rollup_from_tables):
        got, want = job(spark, scratch), job(spark, base)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
