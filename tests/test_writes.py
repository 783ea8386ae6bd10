"""Partition and table overwrites, staff loads and the JSON archive."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from changeline.plans import documents
from changeline.plans.rollup import daily_rollup, seed_target
from changeline.schemas import ROLLUP_SCHEMA
from changeline.sinks import rollup_table
from tests.conftest import data_dir

UTC = dt.timezone.utc


def rollup_rows(spark, rows):
    return spark.createDataFrame(rows, ROLLUP_SCHEMA)


def day(d):
    return dt.datetime(2026, 3, d, tzinfo=UTC)


def test_overwrite_partition_keeps_other_days_and_clears_on_empty(spark, scratch):
    path = f"{scratch}/rollup"
    rollup_table.write_rollup_table(
        rollup_rows(spark, [("a", "u", None, "0", 1, day(1)), ("b", "u", None, "1", 2, day(2))]), path
    )
    rollup_table.overwrite_partition(rollup_rows(spark, [("c", "u", None, "0", 5, day(1))]), path, "20260301")
    got = sorted((r.title, r.count_comments) for r in rollup_table.read_rollup_table(spark, path).collect())
    assert got == [("b", 2), ("c", 5)]
    # Rows outside the named day are rejected, not written.
    rollup_table.overwrite_partition(rollup_rows(spark, [("x", "u", None, "0", 9, day(2))]), path, "20260301")
    got = sorted((r.title, r.count_comments) for r in rollup_table.read_rollup_table(spark, path).collect())
    assert got == [("b", 2)]


def test_daily_rollup_rerun_is_stable(spark):
    base = data_dir("sf0.01")
    target = seed_target(spark, spark.read.parquet(f"{base}/rollup_history.parquet"), "rollup-test")
    daily_rollup(spark, f"{base}/landed_changes.parquet", target, "20260303")
    first = sorted(map(tuple, rollup_table.read_rollup_table(spark, target).collect()), key=repr)
    daily_rollup(spark, f"{base}/landed_changes.parquet", target, "20260303")
    second = sorted(map(tuple, rollup_table.read_rollup_table(spark, target).collect()), key=repr)
    assert first == second


def test_rollup_reads_only_its_day(spark):
    base = data_dir("sf0.01")
    from changeline.operators.rollup import filter_day, rollup_changes
    from changeline.plans.rollup import read_landing

    df = rollup_changes(filter_day(read_landing(spark, f"{base}/landed_changes.parquet"), "20260303"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), EqualTo(ts,20260303)]" in plan
    assert "ReadSchema: struct<title:string,title_url:string,comment:string,timestamp:string,bot:string,ts:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_overwrite_table_failure_keeps_rows(spark, scratch):
    path = f"{scratch}/rollup"
    rollup_table.write_rollup_table(rollup_rows(spark, [("a", "u", None, "0", 1, day(1))]), path)
    bad = rollup_rows(spark, [("z", "u", None, "0", 1, day(3))]).withColumn(
        "count_comments", F.raise_error(F.lit("boom")).cast("int")
    )
    with pytest.raises(Exception):
        rollup_table.overwrite_table(spark, bad, path)
    assert [r.title for r in rollup_table.read_rollup_table(spark, path).collect()] == ["a"]


def test_archive_round_trip(spark, scratch):
    # Response bodies made up for the test.
    bodies = [
        (1, "/a", 200, '{"b": 1.0, "a": [1, {"x": "é"}], "a2": null}'),
        (2, "/b", 204, "[1, 2]"),
        (3, "/c", 200, '{"k": 1, "k": 2}'),
        (4, "/d", 200, "{broken"),
        (5, "/e", 500, '{"error": true}'),
        (6, "/f", 201, '  "text"  '),
    ]
    ts = dt.datetime(2026, 3, 1, tzinfo=UTC)
    df = spark.createDataFrame([(i, e, ts, s, b) for i, e, s, b in bodies],
                               "doc_id long, endpoint string, fetched_at timestamp, status int, body string")
    out = documents.archive_responses(spark, df, f"{scratch}/docs", f"{scratch}/rejects")
    got = {r.doc_id: json.loads(r.doc_json) for r in out.collect()}
    assert got == {1: {"b": 1, "a": [1, {"x": "é"}], "a2": None}, 2: [1, 2], 3: {"k": 2}, 6: "text"}
    assert [r.doc_id for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [4]
    lines = spark.read.text(f"{scratch}/docs").collect()
    assert len(lines) == 4 and all("\n" not in r.value for r in lines)


def test_backfill_day_by_day_equals_one_job(spark):
    from changeline.plans.rollup import rollup_backfill

    base = data_dir("sf0.01")
    history = spark.read.parquet(f"{base}/rollup_history.parquet")
    a = seed_target(spark, history, "backfill-a")
    b = seed_target(spark, history, "backfill-b")
    da = rollup_backfill(spark, f"{base}/landed_changes.parquet", a)
    db = rollup_backfill(spark, f"{base}/landed_changes.parquet", b, one_job=True)
    assert da.count() == db.count()
    assert da.exceptAll(db).count() == 0


def test_archive_matches_parsed_bodies(spark):
    """Every 2xx body that parses is archived with the same JSON value; no other body is."""
    base = data_dir("sf0.01")
    archived = {r.doc_id: json.loads(r.doc_json) for r in documents.archive_responses_from_tables(spark, base).collect()}
    expected = {}
    for r in spark.read.parquet(f"{base}/api_responses.parquet").collect():
        if r.status is None or not 200 <= r.status <= 299 or r.body is None:
            continue
        try:
            expected[r.doc_id] = json.loads(r.body)
        except ValueError:
            continue
    assert archived == expected


class Stopped(RuntimeError):
    """Stands for the loss of the driver between two steps of a write."""


def stop_at(monkeypatch, method, call):
    """Make the given call of a Parquet write fail, counted from 1, either before it starts or after its rows are written."""
    from pyspark.sql import DataFrameWriter

    write, calls = DataFrameWriter.parquet, []

    def parquet(writer, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == call and method == "before":
            raise Stopped
        write(writer, path, *args, **kwargs)
        if len(calls) == call:
            raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


def test_a_merge_that_failed_while_days_were_swapped_in_keeps_other_groups(spark, scratch, monkeypatch):
    from changeline.streaming import merge

    target, stage = f"{scratch}/rollup", f"{scratch}/merged/batch="
    first = rollup_rows(spark, [("a", "u", None, "0", 1, day(1)), ("b", "u", None, "0", 1, day(1))])
    merge.merge_rollup_days(first, target, f"{stage}0")
    changed = rollup_rows(spark, [("b", "u", None, "0", 2, day(1))])

    def lose_the_day(days, table):
        # The old files are gone and the new ones not yet in place.
        days.limit(0).drop("day").write.mode("overwrite").parquet(f"{table}/version=1/day=2026-03-01")
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(merge, "overwrite_days", lose_the_day)
        with pytest.raises(Stopped):
            merge.merge_rollup_days(changed, target, f"{stage}1")
    assert rollup_table.read_rollup_table(spark, target).count() == 0
    merge.merge_rollup_days(changed, target, f"{stage}1")
    got = sorted((r.title, r.count_comments) for r in rollup_table.read_rollup_table(spark, target).collect())
    assert got == [("a", 1), ("b", 2)]
