"""Readers: Parquet tables, the message topic, staff CSV files and captured feeds."""

from changeline.sources.messages import kafka_source, message_stream, messages_table
from changeline.sources.tables import read_table, table_scan

__all__ = ["kafka_source", "message_stream", "messages_table", "read_table", "table_scan"]
