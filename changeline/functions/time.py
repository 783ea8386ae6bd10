"""Time conversions that give the same answer in every session time zone.

All results are computed from epoch offsets, so a caller's
``spark.sql.session.timeZone`` never shifts a day or an hour.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the readable range.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# An optionally signed decimal: digits with an optional fraction.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_text_to_seconds(text) -> Column:
    """Whole epoch seconds from text such as ``" 1772400000.7"``.

    Surrounding blanks are trimmed; the text must be an optionally signed
    decimal, and the fraction is truncated toward zero. Anything else, or a
    value outside years 1-9999, gives null. Exponents (``1e3``) are rejected.
    """
    t = F.trim(_col(text))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    secs = F.when(t.rlike(_DECIMAL_TEXT), whole.try_cast("long"))
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs)


def epoch_text_to_timestamp(text) -> Column:
    """UTC timestamp of :func:`epoch_text_to_seconds`, null when unreadable."""
    return F.timestamp_seconds(epoch_text_to_seconds(text))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR
    return F.timestamp_micros(micros.cast("long"))


def date_to_day_key(d) -> Column:
    """``yyyyMMdd`` text of a DATE."""
    return F.date_format(_col(d), "yyyyMMdd")


def utc_day_key(ts) -> Column:
    """``yyyyMMdd`` text of a timestamp's UTC date: the landing day key."""
    return date_to_day_key(utc_date(ts))


def day_key_to_date(key) -> Column:
    """DATE named by ``yyyyMMdd`` text; null when the text is not such a day."""
    k = _col(key).cast("string")
    return F.when(k.rlike(r"^[0-9]{8}$"), F.call_function("try_to_date", k, F.lit("yyyyMMdd")))


def day_key_to_timestamp(key) -> Column:
    """Midnight UTC of the ``yyyyMMdd`` day key, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day_key_to_date(key)).cast("long") * 86_400)
