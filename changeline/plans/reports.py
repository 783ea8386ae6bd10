"""Report jobs over the landing table and the topic."""

from pyspark.sql import DataFrame, SparkSession

from changeline.functions.json import last_key_wins
from changeline.operators import activity, reports
from changeline.sources.tables import read_table


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_changes")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_messages")


def hourly_wiki_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes and bot changes per wiki and event hour over the whole landing table."""
    return reports.hourly_wiki_changes(_landed(spark, tables_dir))


def top_pages_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most changed pages of each processing day."""
    return reports.top_pages_by_day(_landed(spark, tables_dir))


def event_day_page_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and comments per event day and page, each event counted once."""
    return reports.event_day_page_changes(_landed(spark, tables_dir))


def user_day_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes, distinct pages and bot changes per user and processing day."""
    return reports.user_day_changes(_landed(spark, tables_dir))


def page_day_comments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes, distinct comments and editors per page and processing day."""
    return reports.page_day_comments(_landed(spark, tables_dir))


def wiki_day_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes, bot changes, distinct pages and users per wiki and processing day."""
    return reports.wiki_day_changes(_landed(spark, tables_dir))


def approx_distinct_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pages and users per wiki and processing day."""
    return reports.approx_distinct_pages(_landed(spark, tables_dir))


def late_arrivals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per processing day and event day, with days late."""
    return reports.late_arrivals(_landed(spark, tables_dir))


def landed_quality_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts for each landed processing day."""
    return reports.landed_quality_by_day(_landed(spark, tables_dir))


def malformed_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages whose value is not a JSON object."""
    with last_key_wins(spark):
        return reports.malformed_messages(_messages(spark, tables_dir))


def message_repeats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values delivered more than once."""
    return reports.message_repeats(_messages(spark, tables_dir))


def topic_offset_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-completeness audit of each topic partition."""
    return reports.topic_offset_audit(_messages(spark, tables_dir))


def editor_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editing sessions of every user, with the events and pages in each."""
    return activity.editor_sessions(_landed(spark, tables_dir))


def page_growth_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that edits added to and removed from each page, by processing day."""
    with last_key_wins(spark):
        return activity.page_growth_by_day(_messages(spark, tables_dir))
