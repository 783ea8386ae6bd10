"""The freshness gate against a direct, line-by-line reading of its rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window

from changeline.operators import gate
from changeline.plans.relay import gate_feed

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def walk_gate(lines, starts, lookback=60):
    """Walk each feed's connections in order, exactly as the rules read."""
    import json

    out, cursor = [], {}
    by_feed = {}
    for f, c, s, line in sorted(lines):
        by_feed.setdefault(f, []).append((c, s, line))
    for f, rows in by_feed.items():
        cut = int((starts[f] - EPOCH).total_seconds() * 1_000_000) - lookback * 1_000_000
        conns = {}
        for c, s, line in rows:
            conns.setdefault(c, []).append((s, line))
        for c in sorted(conns):
            accepted, last, stopped = 0, None, False
            for s, line in conns[c]:
                if not line.startswith("data: "):
                    continue
                try:
                    doc = json.loads(line[6:])
                except ValueError:
                    continue
                t = doc.get("timestamp") if isinstance(doc, dict) else None
                if isinstance(t, bool) or not isinstance(t, (int, float)):
                    continue
                us = round(t * 1_000_000)
                if us < cut:
                    stopped = True
                    break
                out.append((f, c, s))
                accepted += 1
                last = us
            cursor[(f, c)] = (cut, accepted, stopped, last if last is not None else cut)
            cut = last if last is not None else cut
    return out, cursor


def run_gate(spark, lines, starts):
    ldf = spark.createDataFrame(lines, "feed_id long, conn_id long, seq long, line string")
    rdf = spark.createDataFrame([(f, t) for f, t in starts.items()], "feed_id long, started_at timestamp")
    events, cursor, _ = gate_feed(spark, ldf, rdf)
    acc = sorted(tuple(r) for r in gate.accepted_events(events, cursor).select("feed_id", "conn_id", "seq").collect())
    cur = {
        (r.feed_id, r.conn_id): (r.cutoff_us, r.accepted, r.stopped, r.next_cutoff_us)
        for r in cursor.collect()
    }
    return acc, cur


def data_line(t):
    return f'data: {{"timestamp": {t}, "comment": "c"}}'


def test_worked_example(spark):
    start = EPOCH + dt.timedelta(seconds=160)  # first cutoff 100
    times = {1: [100, 105, 103, 99, 110], 2: [103, 104], 3: [90, 200]}
    lines = []
    for c, ts in times.items():
        lines.append((1, c, 0, ":ok"))
        for i, t in enumerate(ts):
            lines.append((1, c, 2 * i + 1, "event: message"))
            lines.append((1, c, 2 * i + 2, data_line(t)))
    acc, cur = run_gate(spark, lines, {1: start})
    s = 1_000_000
    assert cur[(1, 1)] == (100 * s, 3, True, 103 * s)
    assert cur[(1, 2)] == (103 * s, 2, False, 104 * s)
    assert cur[(1, 3)] == (104 * s, 0, True, 104 * s)
    assert len(acc) == 5


def random_feed(seed, feeds=3, conns=4, lines_per=25):
    rnd = random.Random(seed)
    lines, starts = [], {}
    for f in range(feeds):
        base = 1_000_000 + f * 1000
        starts[f] = EPOCH + dt.timedelta(seconds=base + 60)
        t = base
        for c in range(conns):
            t -= rnd.randint(0, 5)
            for s in range(lines_per):
                kind = rnd.random()
                if kind < 0.1:
                    lines.append((f, c, s, "event: message"))
                elif kind < 0.15:
                    lines.append((f, c, s, 'data: {"timestamp": "12"}'))  # a string time: invalid
                elif kind < 0.18:
                    lines.append((f, c, s, "data: {"))  # broken JSON: invalid
                else:
                    t += rnd.choice([0, 1, 1, 2, 3])
                    jitter = rnd.choice([0] * 8 + [-2, -7, -40])
                    frac = rnd.choice(["", ".5", ".25"])
                    lines.append((f, c, s, data_line(f"{t + jitter}{frac}")))
    return lines, starts


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_gate_matches_direct_walk(spark, seed):
    lines, starts = random_feed(seed)
    want_acc, want_cur = walk_gate(lines, starts)
    acc, cur = run_gate(spark, lines, starts)
    assert acc == sorted(want_acc)
    assert cur == want_cur


def test_cursor_fold_across_small_batches(spark):
    """Connections and feeds spanning many Arrow batches give the same cursor."""
    lines, starts = random_feed(7, feeds=2, conns=5, lines_per=30)
    want_acc, want_cur = walk_gate(lines, starts)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        acc, cur = run_gate(spark, lines, starts)
    finally:
        spark.conf.set(key, old)
    assert acc == sorted(want_acc)
    assert cur == want_cur


def test_cursor_with_tiny_scan_blocks(spark):
    """A connection spread over many scan blocks gives the same stops."""
    from changeline.plans.relay import timed_payloads

    lines, starts = random_feed(11, feeds=1, conns=3, lines_per=60)
    want_acc, want_cur = walk_gate(lines, starts)
    ldf = spark.createDataFrame(lines, "feed_id long, conn_id long, seq long, line string")
    rdf = spark.createDataFrame([(f, t) for f, t in starts.items()], "feed_id long, started_at timestamp")
    events = timed_payloads(spark, ldf)
    cursor = gate.carry_cursor(ldf, events, gate.first_cutoffs(rdf), block_rows=4)
    acc = sorted(tuple(r) for r in gate.accepted_events(events, cursor).select("feed_id", "conn_id", "seq").collect())
    cur = {(r.feed_id, r.conn_id): (r.cutoff_us, r.accepted, r.stopped, r.next_cutoff_us) for r in cursor.collect()}
    assert acc == sorted(want_acc)
    assert cur == want_cur
