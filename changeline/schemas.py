"""Declared schemas of the change feed, the landing table, the rollup and staff files."""

from pyspark.sql import types as T

S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


# Fields lifted from the event's meta object, in landing order.
META_FIELDS = [
    "uri", "request_id", "id", "dt", "domain", "stream", "topic", "partition", "offset",
]

# Top-level event fields kept on landing, in landing order.
TOP_FIELDS = [
    "id", "type", "namespace", "title", "title_url", "comment", "timestamp", "user",
    "bot", "notify_url", "server_url", "server_name", "server_script_path", "wiki",
    "parsedcomment",
]

# The 25 flat text columns of a landed change, followed by the day key ts.
CHANGE_COLUMNS = ["schema"] + [f"meta_{f}" for f in META_FIELDS] + TOP_FIELDS
LANDING_COLUMNS = CHANGE_COLUMNS + ["ts"]
LANDING_SCHEMA = T.StructType(_strings(*LANDING_COLUMNS))

# Messages as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", S, True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

ROLLUP_KEYS = ["title", "title_url", "formatted_timestamp", "is_bot", "ts"]
ROLLUP_COLUMNS = ["title", "title_url", "formatted_timestamp", "is_bot", "count_comments", "ts"]
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("title", S, True),
        T.StructField("title_url", S, True),
        T.StructField("formatted_timestamp", T.TimestampType(), True),
        T.StructField("is_bot", S, True),
        T.StructField("count_comments", T.IntegerType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
)
# The rollup table on disk carries a DATE partition column derived from ts.
ROLLUP_PARTITION = "day"
ROLLUP_TABLE_SCHEMA = T.StructType(
    ROLLUP_SCHEMA.fields + [T.StructField(ROLLUP_PARTITION, T.DateType(), True)]
)

# Staff CSV exports: nine positional columns, salary a 64-bit integer.
STAFF_COLUMNS = [
    "first_name", "last_name", "job_title", "department", "email", "address",
    "phone_number", "salary", "password",
]
STAFF_HEADER = ",".join(STAFF_COLUMNS)
STAFF_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "salary" else S, True) for c in STAFF_COLUMNS]
)

# Captured feed lines and feed runs.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("conn_id", T.LongType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("line", S, True),
    ]
)
