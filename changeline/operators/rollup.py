"""The daily comment rollup and its comparison with a target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeline.functions.flags import bot_flag
from changeline.functions.time import day_key_to_timestamp, epoch_text_to_timestamp
from changeline.schemas import ROLLUP_COLUMNS, ROLLUP_KEYS


def filter_day(landed: DataFrame, day: str) -> DataFrame:
    """Landed rows of one processing day, by equality with the day key.

    Applied before any derived column so the predicate reaches the scan as a
    partition or pushed filter.
    """
    return landed.where(F.col("ts") == F.lit(day))


def rollup_inputs(landed: DataFrame) -> DataFrame:
    """The five group keys and the comment of each landed row."""
    return landed.select(
        "title",
        "title_url",
        epoch_text_to_timestamp("timestamp").alias("formatted_timestamp"),
        bot_flag("bot").alias("is_bot"),
        day_key_to_timestamp("ts").alias("ts"),
        "comment",
    )


def distinct_count_by(df: DataFrame, keys: list[str], col: str, alias: str) -> DataFrame:
    """Exact count of distinct non-null ``col`` values per key; null keys group together."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(alias))


def project_rollup(df: DataFrame) -> DataFrame:
    """Rollup column order with the count narrowed to INT."""
    return df.select(
        "title", "title_url", "formatted_timestamp", "is_bot",
        F.col("count_comments").cast("int").alias("count_comments"), "ts",
    )


def rollup_changes(landed: DataFrame) -> DataFrame:
    """Distinct comments per (title, title_url, event second, bot flag, day).

    Works on any set of landed rows: one day, several days, or a stream.
    """
    counted = distinct_count_by(rollup_inputs(landed), ROLLUP_KEYS, "comment", "count_comments")
    return project_rollup(counted)


def approx_rollup_changes(landed: DataFrame, lg_k: int = 12) -> DataFrame:
    """The rollup with sketch estimates of distinct comments.

    One shuffle instead of the two of an exact distinct count: each group
    keeps an HLL sketch (``hll_sketch_agg``), which stays exact while the
    group is small and has about ``1.04 / sqrt(2**lg_k)`` relative error
    beyond that. An all-null group estimates 0.
    """
    counted = rollup_inputs(landed).groupBy(*ROLLUP_KEYS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("comment"), lg_k)).alias("count_comments")
    )
    return project_rollup(counted)


def sketch_key(col: str) -> F.Column:
    """Text fed to an HLL sketch: the value behind a fixed prefix.

    Sketches skip empty strings, but an empty comment or title is a value of
    its own; the prefix keeps ``''`` countable and distinct values distinct,
    and null stays null (skipped).
    """
    return F.concat(F.lit("v"), F.col(col))


def rollup_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Compare fresh rollup rows with a target's rows of the same day.

    Keys match with nulls equal. ``change`` is ``added``, ``removed``,
    ``changed`` or ``same``.
    """
    n = new.select(*[F.col(k).alias(f"n_{k}") for k in ROLLUP_KEYS], F.col("count_comments").alias("new_count"))
    o = old.select(*[F.col(k).alias(f"o_{k}") for k in ROLLUP_KEYS], F.col("count_comments").alias("old_count"))
    cond = None
    for k in ROLLUP_KEYS:
        c = F.col(f"n_{k}").eqNullSafe(F.col(f"o_{k}"))
        cond = c if cond is None else cond & c
    # Counts are never null, so a null count marks the side a key is missing from.
    j = n.join(o, cond, "full_outer")
    in_new, in_old = F.col("new_count").isNotNull(), F.col("old_count").isNotNull()
    change = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(~in_new & in_old, F.lit("removed"))
        .when(F.col("new_count") == F.col("old_count"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    keys = [F.when(in_new, F.col(f"n_{k}")).otherwise(F.col(f"o_{k}")).alias(k) for k in ROLLUP_KEYS]
    return j.select(
        *keys,
        F.col("old_count").cast("int").alias("old_count"),
        F.col("new_count").cast("int").alias("new_count"),
        change.alias("change"),
    )


__all__ = [
    "ROLLUP_COLUMNS",
    "approx_rollup_changes",
    "distinct_count_by",
    "filter_day",
    "project_rollup",
    "rollup_changes",
    "rollup_diff",
    "rollup_inputs",
]
