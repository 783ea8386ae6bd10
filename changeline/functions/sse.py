"""Server-sent-event line handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_PREFIX = "data: "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_data_line(line) -> Column:
    """True for lines that start exactly with ``'data: '``."""
    return _col(line).startswith(DATA_PREFIX)


def sse_payload(line) -> Column:
    """The line after its leading ``'data: '``; null for any other kind of line."""
    return F.when(is_data_line(line), F.substr(_col(line), F.lit(len(DATA_PREFIX) + 1)))


def sse_payload_strip_all(line) -> Column:
    """Every ``'data: '`` removed, left to right, from lines that start with it."""
    return F.when(is_data_line(line), F.replace(_col(line), F.lit(DATA_PREFIX), F.lit("")))
