"""The relay over several deliveries: cut anywhere, repeated, late, strict and published."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from changeline.plans import relay
from changeline.plans.relay import feed_cursor_state_from_tables, relay_deliveries, relay_feed
from changeline.operators.gate import accepted_events
from tests.test_gate import EPOCH, random_feed

LINES = "feed_id long, conn_id long, seq long, line string"


def walk_deliveries(deliveries, start_us):
    """Read one feed's deliveries line by line, as the rules say; gives the outcome of each payload."""
    seen, position, found = set(), (-1, -1), []
    cutoff, conn, last, stopped = start_us - 60_000_000, None, None, False
    for lines in deliveries:
        before = position
        for c, s, line in sorted(lines):
            if (c, s) in seen:
                continue
            seen.add((c, s))
            payload = line[6:] if line.startswith("data: ") else None
            if (c, s) < before:
                found += [(c, s, "late")] if payload is not None else []
                continue
            position = (c, s)
            if c != conn:
                cutoff = cutoff if last is None else last
                conn, last, stopped = c, None, False
            number = payload and payload.removeprefix('{"timestamp": ').split(",")[0]
            if stopped or payload is None:
                continue
            if not payload.endswith("}") or number.startswith('"'):
                found.append((c, s, "invalid"))
            elif round(float(number) * 1_000_000) < cutoff:
                stopped = True
            else:
                last = round(float(number) * 1_000_000)
                found.append((c, s, "relayed"))
    return sorted(found)


@pytest.mark.parametrize("seed", [5, 6])
def test_repeated_and_late_deliveries(spark, scratch, seed):
    lines, starts = random_feed(seed, feeds=1, conns=3, lines_per=25)
    rnd, lines = random.Random(seed), sorted(line[1:] for line in lines)
    cuts = [0, *sorted(rnd.sample(range(1, len(lines)), 3)), len(lines)]
    held_back = set(rnd.sample(range(len(lines)), 12))
    deliveries = []
    for a, b in zip(cuts, cuts[1:]):
        late = [i for i in held_back if i < a and rnd.random() < 0.6]
        again = rnd.sample(range(a), min(a, 5))
        deliveries.append([lines[i] for i in {*(i for i in range(a, b) if i not in held_back), *late, *again}])
    rows = [(0, n, *line) for n, part in enumerate(deliveries) for line in part]
    table = spark.createDataFrame(rows, "feed_id long, delivery_id long, conn_id long, seq long, line string")
    runs = spark.createDataFrame([(0, starts[0], "changes")], "feed_id long, started_at timestamp, topic string")
    found = relay_deliveries(spark, table, runs, scratch).select("conn_id", "seq", "status")
    start_us = int((starts[0] - EPOCH).total_seconds()) * 1_000_000
    assert sorted(map(tuple, found.collect())) == walk_deliveries(deliveries, start_us)


def test_each_turn_reads_only_its_own_deliveries(spark, scratch, monkeypatch):
    # Made-up feed lines: two feeds with three deliveries of one line each.
    rows = [(feed, turn * 10, 1, turn, ": line") for feed in (1, 2) for turn in range(3)]
    spark.createDataFrame(rows, "feed_id long, delivery_id long, conn_id long, seq long, line string").write.parquet(f"{scratch}/in")
    runs, turns, relay_one = spark.createDataFrame([(1, "t", EPOCH), (2, "t", EPOCH)], "feed_id long, topic string, started_at timestamp"), [], relay.relay_feed

    def relay_feed_noted(spark, lines, *rest):
        turns.append((set(lines.inputFiles()), sorted(r.seq for r in lines.collect())))
        return relay_one(spark, lines, *rest)

    monkeypatch.setattr(relay, "relay_feed", relay_feed_noted)
    relay_deliveries(spark, spark.read.parquet(f"{scratch}/in"), runs, f"{scratch}/store")
    assert [seqs for _, seqs in turns] == [[0, 0], [1, 1], [2, 2]]
    assert not turns[0][0] & turns[1][0] and not turns[1][0] & turns[2][0]
