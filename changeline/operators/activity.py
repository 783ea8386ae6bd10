"""Editing activity: sessions of users, and how pages grow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeline.functions.once import evaluate_once
from changeline.functions.time import epoch_text_to_seconds, utc_date
from changeline.operators.landing import parse_message_value
from changeline.operators.scan import ordered_scan

SESSION_BREAK_SECONDS = 30 * 60
_DAY_SECONDS = 86_400
_LATER_THAN_ANY = 1 << 62


def editor_sessions(landed: DataFrame, break_seconds: int = SESSION_BREAK_SECONDS) -> DataFrame:
    """Runs of a user's changes with at most ``break_seconds`` between neighbours.

    Rows without a user or a readable time are dropped; repeated rows change
    nothing. Two ordered scans over a user's distinct times find where sessions
    start and which one each time belongs to. They cut a user's times by day, so
    a bot with a large share of all changes is spread over many tasks.
    """
    changes = landed.where(F.col("user").isNotNull()).select(
        "user", epoch_text_to_seconds("timestamp").alias("at"), "meta_id", "title_url"
    ).where(F.col("at").isNotNull())
    times = changes.select("user", "at").distinct()
    spaced = ordered_scan(times, ["user"], "at", "at", block_rows=_DAY_SECONDS)
    starts = F.col("prev_value").isNull() | (F.col("at") - F.col("prev_value") > break_seconds)
    # The latest start so far is the smallest of the negated ones.
    marked = spaced.select("user", "at", F.when(starts, -F.col("at")).otherwise(F.lit(_LATER_THAN_ANY)).alias("start"))
    scanned = ordered_scan(marked, ["user"], "at", "start", block_rows=_DAY_SECONDS)
    sessions = scanned.select("user", "at", (-F.least("start", "prev_min")).alias("start"))
    return changes.join(sessions, ["user", "at"]).groupBy("user", "start").agg(
        F.max("at").alias("end"),
        F.count_distinct("meta_id").alias("events"),
        F.count_distinct("title_url").alias("pages"),
    ).select(
        "user",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        "events",
        "pages",
    )


def _text_member(doc: Column, path: str) -> Column:
    """A member's text if it is a JSON string."""
    member = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(doc, path, "string"))


def _whole_number(doc: Column, path: str) -> Column:
    """A member of 1 to 18 digits, as JSON number or string."""
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    text = F.try_variant_get(doc, path, "string")
    return F.when(kind.isin("BIGINT", "STRING") & text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("long"))


def _edit(doc: Column) -> Column:
    new, old = _whole_number(doc, "$.length.new"), _whole_number(doc, "$.length.old")
    return F.struct(
        F.try_variant_get(doc, "$.meta.id", "string").alias("event"),
        _text_member(doc, "$.wiki").alias("wiki"),
        _text_member(doc, "$.title").alias("title"),
        (new - F.coalesce(old, F.lit(0))).alias("change"),
    )


def page_growth_by_day(messages: DataFrame) -> DataFrame:
    """Edits, bytes added and bytes removed for each page and processing day.

    An edit is a message whose document gives the page's new length; a missing
    old length counts as 0. Messages of one event count once, as the earliest
    of them. A sum beyond 64 bits is null. Build inside
    :func:`changeline.functions.json.last_key_wins`.
    """
    place = ["timestamp", "topic", "partition", "offset"]
    edits = evaluate_once(messages.select(*place, "value"), place, parse_message_value(F.col("value")), _edit)
    edits = edits.where(F.col("change").isNotNull())
    facts = [utc_date("timestamp").alias("day"), "wiki", "title", "change"]
    first = edits.where(F.col("event").isNotNull()).groupBy("event").agg(F.min(F.struct(*place, *facts)).alias("edit"))
    counted = first.select("edit.day", "edit.wiki", "edit.title", "edit.change")
    counted = counted.unionByName(edits.where(F.col("event").isNull()).select(*facts))
    change = F.col("change").cast("decimal(20,0)")
    total = lambda part: F.sum(F.greatest(part, F.lit(0))).try_cast("long")
    return counted.groupBy("day", "wiki", "title").agg(
        F.count(F.lit(1)).alias("edits"),
        total(change).alias("bytes_added"),
        total(-change).alias("bytes_removed"),
    )
