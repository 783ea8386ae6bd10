"""The freshness gate over captured feed lines.

A feed is one client of a server-sent-event stream; it reads connection after
connection (``conn_id`` order), each a sequence of lines (``seq`` order).
Payload lines carry JSON change events with an epoch-seconds ``timestamp``.

The gate accepts events at or after a cutoff and stops a connection at the
first stale event: that event and everything after it in the connection are
dropped. The next connection's cutoff is the time of the last accepted event
(not the largest), or unchanged when nothing was accepted.

Parallel plan. The first stale event for a cutoff ``c`` is always a *new
low*: an event earlier than every event before it in its connection. A
blocked ordered scan marks new lows with the time of the event before each
and the number of events before it, without holding a whole connection in one
task. Each connection is then summarised by its new lows, its event count and
its last event time. Only the cursor chain across a feed's connections is
sequential; it is a streaming fold over those compact summaries (one row per
connection plus its few new lows), sorted by feed and connection, that holds
one Arrow batch at a time, never the events nor a whole feed. Accepted events
are finally selected with a join against the per-connection result.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeline.functions.json import first_char, json_document, member_kind
from changeline.functions.once import evaluate_once
from changeline.functions.sse import sse_payload, sse_payload_strip_all
from changeline.functions.time import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from changeline.operators.scan import DEFAULT_BLOCK_ROWS, ordered_scan

FEED_KEYS = ["feed_id", "conn_id"]


def feed_payloads(lines: DataFrame, strip_all: bool = False) -> DataFrame:
    """Data lines of a feed as (feed_id, conn_id, seq, payload); other lines are ignored.

    By default only the leading ``'data: '`` is removed. ``strip_all=True``
    removes every ``'data: '`` in the line, as a plain text replace does.
    """
    payload = sse_payload_strip_all("line") if strip_all else sse_payload("line")
    return lines.select(*FEED_KEYS, "seq", payload.alias("payload")).where(F.col("payload").isNotNull())


def _payload_facts(doc: Column) -> Column:
    """(event_us, reason) of one parsed payload; see :func:`payload_times`."""
    ts = F.try_variant_get(doc, "$.timestamp", "variant")
    kind = member_kind(ts)
    secs = F.try_variant_get(ts, "$", "decimal(38,6)")
    is_object = doc.isNotNull() & (first_char("payload") == F.lit("{"))
    # Numbers too large for the decimal are null there.
    in_range = F.coalesce((secs >= MIN_EPOCH_SECONDS) & (secs < MAX_EPOCH_SECONDS + 1), F.lit(False))
    reason = (
        F.when(~is_object, F.lit("bad_json"))
        .when(kind.isin("absent", "null"), F.lit("no_timestamp"))
        .when(kind != F.lit("number"), F.lit("bad_timestamp"))
        .when(~in_range, F.lit("time_out_of_range"))
    )
    micros = F.when(reason.isNull(), (secs * F.lit(1_000_000)).cast("long"))
    return F.struct(micros.alias("event_us"), reason.alias("reason"))


def payload_times(payloads: DataFrame) -> DataFrame:
    """Add ``event_us`` (epoch microseconds), ``event_time``, ``valid`` and ``reason``.

    A payload is valid when it is a JSON object whose top-level ``timestamp``
    is a JSON number (a numeric string is not a number). Otherwise
    ``reason`` says why: ``bad_json`` (not valid JSON or not an object),
    ``no_timestamp`` (no top-level timestamp, or it is null),
    ``bad_timestamp`` (any other kind of value) or ``time_out_of_range`` (a
    number outside years 1-9999). A repeated key keeps its last value when the DataFrame is built
    inside :func:`changeline.functions.json.last_key_wins`. Each payload is
    parsed once, whatever filters follow.
    """
    cols = payloads.columns
    facts = evaluate_once(payloads, cols, json_document("payload"), _payload_facts)
    return facts.select(
        *cols,
        "event_us",
        F.timestamp_micros("event_us").alias("event_time"),
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def first_cutoffs(runs: DataFrame, lookback_seconds: int = 60) -> DataFrame:
    """Each feed's first cutoff: its start time minus the look-back, in epoch microseconds."""
    return runs.select(
        "feed_id",
        (F.unix_micros("started_at") - F.lit(lookback_seconds * 1_000_000)).alias("cutoff_us"),
    )


def fresh_events(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Valid events at or after their feed's first cutoff, with no stopping."""
    v = events.where("valid")
    return v.join(cutoffs, "feed_id").where(F.col("event_us") >= F.col("cutoff_us"))


def gate_fixed_cutoff(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Live prefix of each connection under one fixed cutoff per feed.

    The stop of a connection is its first valid event before the cutoff; all
    valid events before it are accepted. Computed with one grouped minimum and
    a join, so it is fully parallel.
    """
    v = events.where("valid").join(cutoffs, "feed_id")
    stops = (
        v.where(F.col("event_us") < F.col("cutoff_us"))
        .groupBy(*FEED_KEYS)
        .agg(F.min("seq").alias("stop_seq"))
    )
    j = v.join(stops, FEED_KEYS, "left")
    return j.where(F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq")))


def connection_summaries(
    lines: DataFrame, events: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Compact per-connection input of the cursor chain.

    One ``kind=0`` row per connection seen in ``lines`` (``n`` valid events,
    ``last_us`` time of the last one) and one ``kind=1`` row per new low
    (``seq``, ``t_us``, ``prev_us`` time of the valid event before it,
    ``rank`` number of valid events before it).

    The valid events' keys and times (a few numbers per event) are
    checkpointed once, so the scan, its block summaries and the counts read
    them back instead of parsing every payload again.
    """
    v = (
        events.where("valid")
        .select(*FEED_KEYS, "seq", F.col("event_us").alias("t_us"))
        .checkpoint(eager=True)
    )
    scanned = ordered_scan(v, FEED_KEYS, "seq", "t_us", block_rows=block_rows)
    lows = scanned.where(F.col("prev_min").isNull() | (F.col("t_us") < F.col("prev_min"))).select(
        *FEED_KEYS,
        F.lit(1).alias("kind"),
        "seq",
        "t_us",
        F.col("prev_value").alias("prev_us"),
        "rank",
        F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("long").alias("last_us"),
    )
    stats = v.groupBy(*FEED_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.max_by("t_us", "seq").alias("last_us")
    )
    conns = lines.select(*FEED_KEYS).distinct()
    heads = conns.join(stats, FEED_KEYS, "left").select(
        *FEED_KEYS,
        F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("t_us"),
        F.lit(None).cast("long").alias("prev_us"),
        F.lit(None).cast("long").alias("rank"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "last_us",
    )
    return heads.unionByName(lows)


CURSOR_SCHEMA = (
    "feed_id long, conn_id long, cutoff_us long, stop_seq long, accepted long, "
    "stopped boolean, next_cutoff_us long"
)
_CURSOR_COLUMNS = ["feed_id", "conn_id", "cutoff_us", "stop_seq", "accepted", "stopped", "next_cutoff_us"]


class _CursorChain:
    """Streaming fold of the cursor over summary rows sorted by (feed, conn, kind, seq).

    Holds only the connection being read: its cutoff, header counts and,
    once met, its stop. Rows arrive in Arrow batches, so a feed (or one
    connection) may span any number of batches without being held whole.
    """

    def __init__(self):
        self.feed = None
        self.conn = None
        self.cutoff = 0
        self.n = 0
        self.last = 0
        self.stop = None  # (stop_seq, accepted, next cutoff) once the stale event is met
        self.out = []

    def _close(self):
        if self.conn is None:
            return
        c = self.cutoff
        if self.stop is not None:
            seq, acc, nxt = self.stop
            self.out.append((self.feed, self.conn, c, seq, acc, True, nxt))
        else:
            nxt = self.last if self.n > 0 else c
            self.out.append((self.feed, self.conn, c, None, self.n, False, nxt))
        self.cutoff = nxt

    def _open(self, feed, conn, first_cutoff):
        self._close()
        if feed != self.feed:
            self.feed, self.cutoff = feed, first_cutoff
        self.conn, self.n, self.last, self.stop = conn, 0, 0, None

    def feed_batch(self, pdf: pd.DataFrame) -> None:
        """Advance over one batch of sorted summary rows, closing finished connections."""
        feed = pdf["feed_id"].to_numpy()
        conn = pdf["conn_id"].to_numpy()
        kind = pdf["kind"].to_numpy()
        seq = pdf["seq"].to_numpy()
        t = pdf["t_us"].to_numpy()
        prev = pdf["prev_us"].to_numpy()
        rank = pdf["rank"].to_numpy()
        n = pdf["n"].to_numpy()
        last = pdf["last_us"].to_numpy()
        first = pdf["cutoff_us"].to_numpy()
        change = np.r_[True, (feed[1:] != feed[:-1]) | (conn[1:] != conn[:-1])]
        starts = np.flatnonzero(change)
        ends = np.r_[starts[1:], len(feed)]
        for s, e in zip(starts, ends):
            if int(feed[s]) != self.feed or int(conn[s]) != self.conn:
                self._open(int(feed[s]), int(conn[s]), int(first[s]))
            lo = s
            if kind[s] == 0:
                self.n, self.last = int(n[s]), int(last[s])
                lo = s + 1
            if self.stop is not None or lo >= e:
                continue
            stale = np.flatnonzero(t[lo:e] < self.cutoff)
            if len(stale):
                j = lo + stale[0]
                acc = int(rank[j])
                self.stop = (int(seq[j]), acc, int(prev[j]) if acc > 0 else self.cutoff)

    def take(self, final: bool = False) -> pd.DataFrame:
        """Rows of the connections closed so far (and, when ``final``, the open one)."""
        if final:
            self._close()
            self.conn = None
        rows, self.out = self.out, []
        return pd.DataFrame(rows, columns=_CURSOR_COLUMNS).astype({"stop_seq": "Int64"})


def _chain_partition(batches):
    """Run the cursor over one partition's sorted summary rows, batch by batch."""
    chain = _CursorChain()
    for pdf in batches:
        chain.feed_batch(pdf)
        done = chain.take()
        if len(done):
            yield done
    yield chain.take(final=True)


def carry_cursor(lines: DataFrame, events: DataFrame, cutoffs: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per connection: cutoff, stop position, accepted count, stopped flag and next cutoff.

    ``lines`` gives every connection, ``events`` the payloads with times
    (:func:`payload_times`) and ``cutoffs`` each feed's first cutoff.

    The summaries are hash-partitioned by feed and sorted by (feed, conn,
    kind, seq); each partition is folded as a stream of Arrow batches, so
    memory stays at one batch however many connections a feed has.
    """
    summaries = connection_summaries(lines, events, block_rows).join(cutoffs, "feed_id")
    # Arrow hands nullable longs to pandas as floats; fill them so times stay exact.
    summaries = summaries.fillna(0, subset=["seq", "t_us", "prev_us", "rank", "n", "last_us"])
    ordered = summaries.repartition("feed_id").sortWithinPartitions("feed_id", "conn_id", "kind", "seq")
    return ordered.mapInPandas(_chain_partition, CURSOR_SCHEMA)


def before_stop(events: DataFrame, cursor: DataFrame) -> DataFrame:
    """Payloads, valid or not, that come before their connection's stop."""
    j = events.join(cursor.select(*FEED_KEYS, "stop_seq"), FEED_KEYS)
    return j.where(F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq"))).drop("stop_seq")


def accepted_events(events: DataFrame, cursor: DataFrame) -> DataFrame:
    """Valid events before their connection's stop: the events the gate lets through."""
    return before_stop(events.where("valid"), cursor)


def skipped_before_stop(events: DataFrame, cursor: DataFrame) -> DataFrame:
    """Invalid payloads met before their connection's stop (the relay's quarantine)."""
    return before_stop(events.where(~F.col("valid")), cursor)


def gate_drop_report(events: DataFrame, cursor: DataFrame) -> DataFrame:
    """Per connection: valid events seen, accepted, dropped, and dropped ones that were fresh.

    Events are joined to their connection's stop (the events on the left, so
    a connection holding most events can be split by adaptive skew handling)
    and counted with a partial aggregate; connections without valid events
    are added back from the small per-connection table with zero counts.
    """
    v = events.where("valid").select(*FEED_KEYS, "seq", "event_us")
    stops = cursor.select(*FEED_KEYS, "stop_seq", "cutoff_us")
    dropped = F.col("stop_seq").isNotNull() & (F.col("seq") >= F.col("stop_seq"))
    counts = v.join(stops, FEED_KEYS).groupBy(*FEED_KEYS).agg(
        F.count(F.lit(1)).alias("valid_events"),
        F.count_if(dropped).alias("dropped"),
        F.count_if(dropped & (F.col("event_us") >= F.col("cutoff_us"))).alias("fresh_dropped"),
    )
    j = cursor.select(*FEED_KEYS, "accepted").join(counts, FEED_KEYS, "left")
    return j.select(
        *FEED_KEYS,
        F.coalesce("valid_events", F.lit(0)).cast("long").alias("valid_events"),
        F.col("accepted").cast("long").alias("accepted"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
        F.coalesce("fresh_dropped", F.lit(0)).cast("long").alias("fresh_dropped"),
    )


def feed_cursor_state(cursor: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Each feed's gate state after all its connections.

    ``connections`` and ``accepted`` over all connections, and ``cursor_us``
    the cutoff after the last connection (the first cutoff when there are none).
    """
    per_feed = cursor.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("connections"),
        F.sum("accepted").alias("accepted"),
        F.max_by("next_cutoff_us", "conn_id").alias("after_us"),
    )
    j = cutoffs.join(per_feed, "feed_id", "left")
    return j.select(
        "feed_id",
        F.coalesce(F.col("connections"), F.lit(0)).cast("long").alias("connections"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("long").alias("accepted"),
        F.coalesce(F.col("after_us"), F.col("cutoff_us")).alias("cursor_us"),
    )


def first_failure(skipped: DataFrame) -> DataFrame:
    """Per feed, the first invalid payload in a live part (conn_id, then seq)."""
    return skipped.groupBy("feed_id").agg(
        F.min(F.struct("conn_id", "seq")).alias("_fail")
    ).select("feed_id", F.col("_fail.conn_id").alias("fail_conn"), F.col("_fail.seq").alias("fail_seq"))


def delivered_before_failure(rows: DataFrame, failures: DataFrame) -> DataFrame:
    """Lines or events that a strict relay reads before its feed's first invalid payload."""
    j = rows.join(failures, "feed_id", "left")
    before = (
        F.col("fail_conn").isNull()
        | (F.col("conn_id") < F.col("fail_conn"))
        | ((F.col("conn_id") == F.col("fail_conn")) & (F.col("seq") < F.col("fail_seq")))
    )
    return j.where(before).drop("fail_conn", "fail_seq")
