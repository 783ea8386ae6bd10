"""Aggregate reports over the landing table and the topic.

Every report is a grouped aggregate that Spark computes with partial
(map-side) aggregation; distinct counts are planned as two-stage aggregates
on (key, value) first, so a hot page or user is spread over many tasks
before its final count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeline.functions.flags import is_bot_change
from changeline.functions.time import (
    day_key_to_date,
    epoch_text_to_seconds,
    utc_date,
    utc_hour,
)
from changeline.operators.landing import with_message_problem
from changeline.operators.rollup import sketch_key
from changeline.operators.scan import ordered_scan
from changeline.schemas import CHANGE_COLUMNS, LANDING_COLUMNS


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot be landed as an event, with the problem.

    See :func:`changeline.operators.landing.message_problem`; build inside
    :func:`changeline.functions.json.last_key_wins` so objects with repeated
    keys still count as objects.
    """
    return with_message_problem(messages).where(F.col("problem").isNotNull()).select(
        "topic", "partition", "offset", "problem"
    )


def hourly_wiki_changes(landed: DataFrame) -> DataFrame:
    """Changes and bot-flagged changes per wiki and UTC event hour (null when unreadable)."""
    hour = utc_hour(F.timestamp_seconds(epoch_text_to_seconds("timestamp")))
    return (
        landed.select("wiki", hour.alias("hour"), is_bot_change("bot").alias("is_bot"))
        .groupBy("wiki", "hour")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("is_bot")).cast("long").alias("bot_changes"))
    )


def top_pages_by_day(landed: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` most changed (title, title_url) pairs of each processing day.

    Ties break by title then title_url ascending (null title_url first). The
    top-k runs in two steps: each of ``spread`` hash slices of a day keeps its
    own top ``k``, then the day's final ranking sees at most ``k * spread``
    candidates, so a day with millions of pages never sorts in one task.
    """
    counts = (
        landed.where(F.col("title").isNotNull())
        .groupBy("ts", "title", "title_url")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    order = [F.col("changes").desc(), F.col("title").asc(), F.col("title_url").asc_nulls_first()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("title", "title_url"), F.lit(spread)))
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("ts", "_slice").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("ts").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "ts", F.col("rank").cast("int").alias("rank"), "title", "title_url", "changes"
    )


def first_landing_per_event(landed: DataFrame, cols: list[str]) -> DataFrame:
    """One row per non-null meta_id: ``cols`` of a row with its smallest ts.

    ``min_by`` over a struct is a partial aggregate, so a meta_id landed many
    times is reduced map-side before the shuffle.
    """
    picked = (
        landed.where(F.col("meta_id").isNotNull())
        .groupBy("meta_id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("ts")).alias("_row"))
    )
    return picked.select("meta_id", *[F.col("_row").getField(c).alias(c) for c in cols if c != "meta_id"])


def event_day_page_changes(landed: DataFrame) -> DataFrame:
    """Distinct events and comments per event day and page, each event counted once.

    An event (meta_id) is taken from its earliest processing day; events
    with an unreadable time are dropped.
    """
    events = first_landing_per_event(landed, ["title", "title_url", "comment", "timestamp", "ts"])
    secs = epoch_text_to_seconds("timestamp")
    dated = events.where(secs.isNotNull()).select(
        utc_date(F.timestamp_seconds(secs)).alias("event_day"), "title", "title_url", "comment", "meta_id"
    )
    return dated.groupBy("event_day", "title", "title_url").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("comment").alias("comments")
    )


def user_day_changes(landed: DataFrame) -> DataFrame:
    """Changes, distinct pages and bot-flagged changes per processing day and user."""
    return landed.groupBy("ts", "user").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("title", "title_url").alias("distinct_pages"),
        F.count_if(is_bot_change("bot")).cast("long").alias("bot_changes"),
    )


def page_day_comments(landed: DataFrame) -> DataFrame:
    """Changes, distinct comments and distinct editors per processing day and page."""
    return landed.groupBy("ts", "title", "title_url").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("comment").alias("distinct_comments"),
        F.count_distinct("user").alias("distinct_users"),
    )


def wiki_day_changes(landed: DataFrame) -> DataFrame:
    """Changes, bot-flagged changes, distinct pages and users per processing day and wiki."""
    return landed.groupBy("ts", "wiki").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(is_bot_change("bot")).cast("long").alias("bot_changes"),
        F.count_distinct("title").alias("distinct_pages"),
        F.count_distinct("user").alias("distinct_users"),
    )


def approx_distinct_pages(landed: DataFrame, lg_k: int = 12) -> DataFrame:
    """Exact changes and sketch estimates of distinct pages and users per day and wiki.

    Uses HLL sketches (``hll_sketch_agg``) with ``2**lg_k`` buckets: a
    sketch keeps exact coupons while a group is small, so small counts come
    out exact, and large counts have a relative standard error of about
    ``1.04 / sqrt(2**lg_k)`` (1.6% at the default). Sketches are fixed-size
    and mergeable, so the aggregate is partial (map-side) like a plain count.
    """
    return landed.groupBy("ts", "wiki").agg(
        F.count(F.lit(1)).alias("changes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("title"), lg_k)).alias("pages"),
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("user"), lg_k)).alias("users"),
    )


def late_arrivals(landed: DataFrame) -> DataFrame:
    """Rows per (processing day, event day) and how many days late they landed."""
    secs = epoch_text_to_seconds("timestamp")
    day = utc_date(F.timestamp_seconds(secs))
    counted = landed.select("ts", day.alias("event_day")).groupBy("ts", "event_day").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.select(
        "ts", "event_day", "rows",
        F.date_diff(day_key_to_date("ts"), F.col("event_day")).cast("int").alias("days_late"),
    )


def row_digest(cols: list[str]) -> Column:
    """SHA-256 over a row's columns, nulls and empty texts told apart: equal only for equal rows."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def landed_quality_by_day(landed: DataFrame) -> DataFrame:
    """Data-quality counts per processing day.

    Exact repeats are counted by grouping rows on a digest of their content
    (:func:`row_digest`) within each day, so the shuffle carries one short text
    per row instead of all 26 columns. The other
    measures are per-row flags, equal for equal rows, summed with each
    distinct row's copy count.
    """
    empty = None
    for c in CHANGE_COLUMNS:
        e = F.col(c).isNull()
        empty = e if empty is None else (empty & e)
    flagged = landed.select(
        "ts",
        row_digest(LANDING_COLUMNS).alias("_row"),
        empty.alias("_empty"),
        (~empty & F.col("meta_id").isNull()).alias("_no_meta"),
        (~empty & epoch_text_to_seconds("timestamp").isNull()).alias("_bad_time"),
        (~empty & ~F.coalesce(F.col("bot").isin("true", "false"), F.lit(False))).alias("_odd_bot"),
    )
    copies = flagged.groupBy("ts", "_row").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(f).alias(f) for f in ("_empty", "_no_meta", "_bad_time", "_odd_bot")],
    )
    n = F.col("_n")

    def weighted(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), n).otherwise(F.lit(0))).cast("long")

    return copies.groupBy("ts").agg(
        F.sum(n).cast("long").alias("rows"),
        weighted("_empty").alias("empty_rows"),
        weighted("_no_meta").alias("no_meta"),
        weighted("_bad_time").alias("bad_time"),
        weighted("_odd_bot").alias("odd_bot"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeats"),
    )


def dedup_landed(landed: DataFrame) -> DataFrame:
    """One landing row per non-null meta_id, from its earliest processing day."""
    return first_landing_per_event(landed, LANDING_COLUMNS).select(*LANDING_COLUMNS)


def message_repeats(messages: DataFrame) -> DataFrame:
    """Message values delivered more than once, with copies, first and last time and days.

    One shuffle carries the values, each once per task; a value's set of days stays small.
    """
    m = messages.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    return (
        m.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.size(F.collect_set(utc_date("timestamp"))).cast("long").alias("days"),
        )
        .where(F.col("copies") >= 2)
    )


def topic_offset_audit(messages: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Per topic partition: messages, offset range, gaps, time range and out-of-order appends.

    A message is out of order when its timestamp is earlier than that of the
    message with the next lower offset. The comparison uses a blocked ordered
    scan, so one very large partition is still checked by many tasks.
    """
    keys = ["topic", "partition"]
    base = messages.select(*keys, "offset", F.unix_micros("timestamp").alias("_t"))
    kw = {"block_rows": block_rows} if block_rows else {}
    scanned = ordered_scan(base, keys, "offset", "_t", **kw)
    late = F.col("_t") < F.col("prev_value")
    return scanned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("gaps"),
        F.timestamp_micros(F.min("_t")).alias("first_time"),
        F.timestamp_micros(F.max("_t")).alias("last_time"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("long").alias("out_of_order"),
    )
