"""The landing table with a name: replays, lost days and restarts."""

import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from changeline.functions.json import last_key_wins
from changeline.operators.landing import land_messages
from changeline.plans.landing import repair_landed_day
from changeline.sources.messages import message_stream
from changeline.streaming import landing_table
from changeline.streaming.landing import CheckpointMismatch
from changeline.streaming.landing_table import create_landing_table, drop_day, land_into_table
from tests.conftest import data_dir

ONCE = {"availableNow": True}


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_lost_day_is_repaired_wherever_the_stream_stopped(spark, scratch, monkeypatch, scale):
    messages = spark.read.parquet(f"{data_dir(scale)}/change_messages.parquet")
    with last_key_wins(spark):
        want = land_messages(messages)
    order = F.percent_rank().over(__import__("pyspark.sql").sql.Window.partitionBy("topic", "partition").orderBy("offset"))
    parts = messages.withColumn("part", F.least(F.floor(order * 4), F.lit(3))).checkpoint()
    name, checkpoint = f"landing_{uuid.uuid4().hex[:8]}", f"{scratch}/checkpoint"
    create_landing_table(spark, name, scratch)

    def arrive(part):
        parts.where(F.col("part") == part).drop("part").write.parquet(f"{scratch}/inbox/part-{part}")

    def land():
        land_into_table(spark, message_stream(spark, f"{scratch}/inbox/*", 1), name, checkpoint, trigger=ONCE).awaitTermination()

    arrive(0)
    arrive(1)
    land()
    assert spark.table(name).count() == parts.where("part < 2").count()
    # The next batch lands its rows and then fails, so that the stream will run it again.
    arrive(2)
    with monkeypatch.context() as patched:
        overwrite = landing_table._overwrite_batch

        def fail_at_offsets(rows, table, number):
            if table.endswith("_offsets"):
                raise RuntimeError("stopped")
            overwrite(rows, table, number)

        patched.setattr(landing_table, "_overwrite_batch", fail_at_offsets)
        with pytest.raises(Exception, match="stopped"):
            land()
    days = [r.ts for r in want.select("ts").distinct().collect()]
    middle = sorted(days)[len(days) // 2]
    for day in {middle, "20260303"}:
        drop_day(spark, name, day)
        repair_landed_day(spark, messages, name, checkpoint, day)
        landed = spark.table(name).where(F.col("ts") == day)
        with last_key_wins(spark):
            assert same_rows(landed, land_messages(parts.where("part < 2")).where(F.col("ts") == day))
    arrive(3)
    land()
    assert same_rows(spark.table(name), want)
    with pytest.raises(CheckpointMismatch):
        land_into_table(spark, message_stream(spark, f"{scratch}/inbox/*"), name, f"{scratch}/other", trigger=ONCE)


def test_a_repaired_day_is_written_by_many_tasks(spark, scratch):
    messages = spark.range(400, numPartitions=4).selectExpr(
        "CAST(null AS BINARY) AS key", "CAST('{}' AS BINARY) AS value", "'t' AS topic", "CAST(id % 1 AS INT) AS partition", "id AS offset",
        "TIMESTAMP '2026-03-03 10:00:00' AS timestamp", "0 AS timestampType",
    )
    name, checkpoint = f"landing_{uuid.uuid4().hex[:8]}", f"{scratch}/checkpoint"
    create_landing_table(spark, name, scratch)
    messages.where("offset < 350").write.parquet(f"{scratch}/inbox/first")
    land_into_table(spark, message_stream(spark, f"{scratch}/inbox/*"), name, checkpoint, trigger=ONCE).awaitTermination()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repair_landed_day(spark, messages, name, checkpoint, "20260303")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = spark.table(landing_table.rows_table(spark, name))
    assert rows.count() == 350
    assert rows.select("_metadata.file_path").distinct().count() == 4


def test_small_files_are_merged_while_the_stream_lives(spark, scratch, monkeypatch):
    messages = spark.read.parquet(f"{data_dir('odd')}/change_messages.parquet")
    with last_key_wins(spark):
        want = land_messages(messages)
    name, checkpoint = f"landing_{uuid.uuid4().hex[:8]}", f"{scratch}/checkpoint"
    create_landing_table(spark, name, scratch)

    def land(parts):
        for part in parts:
            messages.where(F.col("offset") % 6 == part).write.parquet(f"{scratch}/inbox/part-{part}")
        land_into_table(spark, message_stream(spark, f"{scratch}/inbox/*", 1), name, checkpoint, trigger=ONCE).awaitTermination()

    def files():
        found = spark.table(landing_table.rows_table(spark, name)).select("ts", "_metadata.file_path").distinct()
        return {r.ts: r["count"] for r in found.groupBy("ts").count().collect()}

    land(range(3))
    before, rows = files(), spark.table(name).collect()
    with monkeypatch.context() as patched:
        patched.setattr(landing_table, "_view", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landing_table.merge_small_files(spark, name, checkpoint)
    assert files() == before and sorted(map(str, spark.table(name).collect())) == sorted(map(str, rows))
    merged = landing_table.merge_small_files(spark, name, checkpoint)
    assert set(merged) == {day for day, n in before.items() if n > 1} and set(files().values()) == {1}
    assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, rows))
    assert landing_table.merge_small_files(spark, name, checkpoint) == []
    land(range(3, 6))
    assert same_rows(spark.table(name), want)
    day = want.where("ts is not null").first().ts
    drop_day(spark, name, day)
    repair_landed_day(spark, messages, name, checkpoint, day)
    assert same_rows(spark.table(name), want)
    landing_table.merge_small_files(spark, name, checkpoint)
    assert same_rows(spark.table(name), want) and set(files().values()) == {1}


def test_files_of_a_day_are_joined_without_moving_rows(spark, scratch):
    rows = spark.range(0, 90, 1, 9).selectExpr("id", "nullif(cast(id % 3 as string), '2') ts")
    rows.write.partitionBy("ts").parquet(f"{scratch}/days")
    rows = spark.read.schema("id long, ts string").parquet(f"{scratch}/days")
    days = [Row(ts="0", files=1), Row(ts=None, files=1)]
    with landing_table._days_apart(spark):
        joined = landing_table._joined_files(rows, days)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        found = joined.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in found) == [i for i in range(90) if i % 3 != 1]
    # Each day has a task of its own.
    assert len({(r.ts, r.task) for r in found}) == len({r.task for r in found}) == 2
