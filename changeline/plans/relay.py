"""Feed relay jobs: payload extraction, the freshness gate, and publishing to the topic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeline.functions.json import last_key_wins
from changeline.operators import gate, resume
from changeline.session import scratch_path
from changeline.sinks import relay_store
from changeline.sinks.messages import kafka_publish, shape_messages
from changeline.sources.tables import read_table

# The producer's initial look-back before its start time, in seconds.
LOOKBACK_SECONDS = 60


class RelayFailure(RuntimeError):
    """A strict relay met an invalid payload in a connection's live part."""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_runs")


def timed_payloads(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Payloads of data lines with their event times (repeated keys: last wins)."""
    with last_key_wins(spark):
        return gate.payload_times(gate.feed_payloads(lines))


def _with_cutoff_times(cursor: DataFrame) -> DataFrame:
    return cursor.select(
        "feed_id", "conn_id",
        F.timestamp_micros("cutoff_us").alias("cutoff"),
        "accepted", "stopped",
        F.timestamp_micros("next_cutoff_us").alias("next_cutoff"),
    )


def gate_feed(spark: SparkSession, lines: DataFrame, runs: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS):
    """Run the gate with cursor carry over whole feeds; returns (events, cursor, cutoffs)."""
    events = timed_payloads(spark, lines)
    cutoffs = gate.first_cutoffs(runs, lookback_seconds)
    return events, gate.carry_cursor(lines, events, cutoffs), cutoffs


def relay_feed(
    spark: SparkSession,
    lines: DataFrame,
    runs: DataFrame,
    store: str,
    topic: str | None = None,
    lookback_seconds: int = LOOKBACK_SECONDS,
    servers: str | None = None,
    topic_partitions: int = 1,
    strict: bool = False,
    run: int | None = None,
    append_time: Column | None = None,
) -> DataFrame:
    """Relay one delivery of captured feed lines to the topic through the freshness gate.

    ``lines`` may start and end anywhere, also inside a connection, but holds
    each line once. The gate goes on from the state that earlier runs left in
    the folder ``store``; lines that they read are skipped, whatever their text.
    Each accepted payload is published as one unkeyed UTF-8 message, in seq
    order per feed: to Kafka at ``servers``, in ``topic`` or else in the feed's
    own topic, or as message files in ``store`` when no server is named. All
    messages of a feed go to one of the topic's first ``topic_partitions``
    partitions. Files give each message the time ``append_time``, a column of
    ``runs``, or else the current time.

    ``store`` keeps what became of each payload (see :func:`changeline.sinks.relay_store.read_payloads`):
    ``relayed``, ``invalid`` (met before the connection's stop) or ``late`` (no
    earlier run read it, though the feed was already past it). The state is
    written last. A run that fails before that is done again from the same
    state: the store's tables then hold each payload once, but Kafka may get
    messages again.

    With ``strict=True`` a feed is read up to its first invalid payload before a
    stop, and the job raises :class:`RelayFailure` once the rest is relayed.
    ``run`` numbers the delivery, by default one above the last finished run.
    Returns the accepted events (feed_id, conn_id, seq, event_time, payload).
    """
    last = relay_store.last_run(spark, store, before=run)
    run = (-1 if last is None else last) + 1 if run is None else run
    state, ledger = relay_store.read_state(spark, store, last), relay_store.read_ledger(spark, store, last)
    cutoffs = gate.first_cutoffs(runs, lookback_seconds)

    def gated(delivery: DataFrame):
        new, behind = resume.split_delivery(delivery, state)
        events = timed_payloads(spark, new)
        return new, behind, events, resume.resume_cursor(new, events, cutoffs, state).checkpoint(eager=True)

    new, behind, events, cursor = gated(lines)
    failure = None
    if strict:
        failures = gate.first_failure(gate.skipped_before_stop(events, cursor)).checkpoint(eager=True)
        failure = failures.orderBy("feed_id").first()
        if failure:
            lines = gate.delivered_before_failure(lines, failures)
            new, behind, events, cursor = gated(lines)

    late = gate.feed_payloads(resume.late_lines(behind, ledger)).withColumn("status", F.lit("late"))
    status = F.when(F.col("valid"), F.lit("relayed")).otherwise(F.lit("invalid"))
    met = gate.before_stop(events, cursor).withColumn("status", status)
    relay_store.write_payloads(met.unionByName(late, allowMissingColumns=True), store, run)
    out = relay_store.read_run(spark, store, run, "relayed")
    stamp = None if servers else F.current_timestamp() if append_time is None else append_time
    messages = shape_messages(out, runs, True, topic_partitions, stamp)
    if servers:
        kafka_publish(messages, servers, topic)
    else:
        messages = messages.withColumn("topic", F.lit(topic)) if topic else messages
        relay_store.write_messages(messages, store, run)
    relay_store.write_state(
        resume.next_state(new, cursor, cutoffs, state), resume.lines_read(lines), store, run
    )
    if failure:
        raise RelayFailure(
            f"invalid payload in feed {failure.feed_id} connection {failure.fail_conn} line {failure.fail_seq}"
        )
    return out


def sse_payloads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of captured data lines, the leading 'data: ' removed."""
    return gate.feed_payloads(_lines(spark, tables_dir))


def sse_payloads_strip_all_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of captured data lines with every 'data: ' removed."""
    return gate.feed_payloads(_lines(spark, tables_dir), strip_all=True)


def payload_event_times_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload's event time, null when it cannot be read."""
    ev = timed_payloads(spark, _lines(spark, tables_dir))
    return ev.select("feed_id", "conn_id", "seq", "event_time", "valid")


def payload_rejects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads without a numeric event time, with the reason."""
    ev = timed_payloads(spark, _lines(spark, tables_dir))
    rejected = ~F.col("valid") & (F.col("reason") != "time_out_of_range")
    return ev.where(rejected).select("feed_id", "conn_id", "seq", "reason", "payload")


def fresh_events_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events at or after each feed's first cutoff, with no stale stop."""
    ev = timed_payloads(spark, _lines(spark, tables_dir))
    cut = gate.first_cutoffs(_runs(spark, tables_dir), LOOKBACK_SECONDS)
    return gate.fresh_events(ev, cut).select("feed_id", "conn_id", "seq", "event_time")


def gate_fixed_cutoff_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connection's live prefix under its feed's fixed first cutoff."""
    ev = timed_payloads(spark, _lines(spark, tables_dir))
    cut = gate.first_cutoffs(_runs(spark, tables_dir), LOOKBACK_SECONDS)
    return gate.gate_fixed_cutoff(ev, cut).select("feed_id", "conn_id", "seq", "event_time")


def carry_cursor_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's cursor per connection: cutoff, accepted, stopped and next cutoff."""
    _, cursor, _ = gate_feed(spark, _lines(spark, tables_dir), _runs(spark, tables_dir))
    return _with_cutoff_times(cursor)


def feed_cursor_state_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's saved cursor after all its captured connections."""
    _, cursor, cutoffs = gate_feed(spark, _lines(spark, tables_dir), _runs(spark, tables_dir))
    st = gate.feed_cursor_state(cursor, cutoffs)
    return st.select("feed_id", "connections", "accepted", F.timestamp_micros("cursor_us").alias("cursor"))


def gate_drop_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stale stop costs per connection."""
    events, cursor, _ = gate_feed(spark, _lines(spark, tables_dir), _runs(spark, tables_dir))
    return gate.gate_drop_report(events, cursor)


def publish_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay every feed and return the messages that reached the topic (topic, null key, UTF-8 value)."""
    store = scratch_path(spark, "publish")
    relay_feed(spark, _lines(spark, tables_dir), _runs(spark, tables_dir), store)
    return relay_store.read_messages(spark, store)


def relay_feed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay every feed: publish, quarantine and save the cursor; returns the accepted events."""
    return relay_feed(spark, _lines(spark, tables_dir), _runs(spark, tables_dir), scratch_path(spark, "relay"))


def relay_feed_strict_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay every feed strictly: ends with :class:`RelayFailure` if a live part holds an invalid payload."""
    store = scratch_path(spark, "relay-strict")
    return relay_feed(spark, _lines(spark, tables_dir), _runs(spark, tables_dir), store, strict=True)


def relay_deliveries(spark: SparkSession, deliveries: DataFrame, runs: DataFrame, store: str) -> DataFrame:
    """Relay feeds whose lines arrive in numbered deliveries, some again and some late.

    Each feed's deliveries are taken in ``delivery_id`` order, those of
    different feeds side by side. Lines are sorted by their turn once, in a folder
    of their own, so that each turn reads no others. Returns every payload's outcome.
    """
    feeds = Window.partitionBy("feed_id").orderBy("delivery_id")
    turns = deliveries.select("feed_id", "delivery_id").distinct().withColumn("turn", F.row_number().over(feeds))
    turns = turns.checkpoint(eager=True)
    lines = deliveries.join(turns, ["feed_id", "delivery_id"]).select("feed_id", "conn_id", "seq", "line", "turn")
    folder = scratch_path(spark, "relay-turns")
    lines.write.partitionBy("turn").parquet(folder)
    for turn in range(1, (turns.agg(F.max("turn")).first()[0] or 0) + 1):
        delivery = spark.read.schema(lines.drop("turn").schema).parquet(f"{folder}/turn={turn}")
        relay_feed(spark, delivery, runs, store)
    return relay_store.read_payloads(spark, store)


def relay_restart_out_of_order_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay repeated and late deliveries: each payload relayed once, and late ones reported."""
    deliveries = read_table(spark, tables_dir, "feed_deliveries")
    found = relay_deliveries(spark, deliveries, _runs(spark, tables_dir), scratch_path(spark, "relay-deliveries"))
    return found.where("status IN ('relayed', 'late')").select("feed_id", "conn_id", "seq", "status", "payload")


def relay_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid payloads the relay meets before each connection's stop, with the reason."""
    events, cursor, _ = gate_feed(spark, _lines(spark, tables_dir), _runs(spark, tables_dir))
    return gate.skipped_before_stop(events, cursor).select("feed_id", "conn_id", "seq", "reason", "payload")
