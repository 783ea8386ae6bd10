"""Column functions: pure JVM expressions shared by batch and streaming jobs."""

from changeline.functions.flags import bot_flag, is_bot_change
from changeline.functions.json import (
    json_document,
    json_kind,
    member_kind,
)
from changeline.functions.sse import sse_payload, sse_payload_strip_all
from changeline.functions.time import (
    date_to_day_key,
    day_key_to_date,
    day_key_to_timestamp,
    epoch_text_to_seconds,
    epoch_text_to_timestamp,
    utc_date,
    utc_day_key,
    utc_hour,
)

__all__ = [
    "bot_flag",
    "is_bot_change",
    "json_document",
    "json_kind",
    "member_kind",
    "sse_payload",
    "sse_payload_strip_all",
    "date_to_day_key",
    "day_key_to_date",
    "day_key_to_timestamp",
    "epoch_text_to_seconds",
    "epoch_text_to_timestamp",
    "utc_date",
    "utc_day_key",
    "utc_hour",
]
