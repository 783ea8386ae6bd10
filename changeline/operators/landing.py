"""From topic messages to flat landed change rows (batch or streaming)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeline.functions.json import first_char, has_long_number, json_document
from changeline.functions.once import evaluate_once
from changeline.functions.time import utc_day_key
from changeline.schemas import META_FIELDS, TOP_FIELDS


# How a parsed document writes a number that it had to round.
_ROUNDED = r"^-?[0-9]\.[0-9]+E[0-9]+$"


def stamp_ingest_day(clock: Column | None = None) -> Column:
    """The processing day key ``yyyyMMdd`` in UTC.

    ``clock`` is the time that stands for processing time; the default is the
    query's current timestamp, fixed per micro-batch.
    """
    return utc_day_key(clock if clock is not None else F.current_timestamp()).alias("ts")


def _time_text(doc: Column) -> Column:
    """The event time as text; a number written with an exponent becomes plain digits if they keep its value."""
    number = F.try_variant_get(doc, "$.timestamp", "double")
    plain = F.try_variant_get(doc, "$.timestamp", "decimal(38,6)")
    exponent = F.schema_of_variant(F.try_variant_get(doc, "$.timestamp", "variant")) == "DOUBLE"
    return F.when(exponent & (plain.cast("double") == number), plain.cast("string")).otherwise(
        F.try_variant_get(doc, "$.timestamp", "string")
    )


def document_fields(doc: Column, raw: Column) -> list[Column]:
    """The 25 landing columns read from a parsed event document as text.

    Strings come as they are, integers and booleans as their JSON text,
    fractions as exact decimal text and nested values as compact JSON; keys
    match case-sensitively and a missing or non-object ``meta`` gives null
    ``meta_*`` fields. ``raw`` is the text that ``doc`` was parsed from; integers
    too long for the parsed document are taken from there.
    """
    def text(path: str) -> Column:
        found = F.try_variant_get(doc, path, "string")
        rounded = has_long_number(raw) & found.rlike(_ROUNDED)
        return F.when(rounded, F.get_json_object(raw, path)).otherwise(found)

    cols = [text("$['$schema']").alias("schema")]
    cols += [text(f"$.meta.{f}").alias(f"meta_{f}") for f in META_FIELDS]
    cols += [(_time_text(doc) if f == "timestamp" else text(f"$.{f}")).alias(f) for f in TOP_FIELDS]
    return cols


def land_messages(messages: DataFrame, clock: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse and flatten every message into the 26 landing columns.

    Null, empty, non-JSON and non-object values give 25 null fields; the row
    is kept. Works on batch and streaming DataFrames. With ``clock=None`` the
    message timestamp stands for the processing clock. Build inside
    :func:`changeline.functions.json.last_key_wins` so a repeated key keeps
    its last value.
    """
    day = stamp_ingest_day(clock if clock is not None else F.col("timestamp"))
    return messages.select(*keep, *document_fields(parse_message_value(F.col("value")), message_text(F.col("value"))), day)


def message_problem(value: Column, doc: Column, text: Column) -> Column:
    """Why a message value cannot be landed as an event, or null when it can.

    ``null`` (no value), ``empty`` (zero bytes), ``invalid_json`` (not UTF-8
    or not one well-formed JSON value) or ``not_object`` (valid JSON of
    another kind). ``doc`` is the value parsed with :func:`json_document`
    from ``text``, the value's UTF-8 text.
    """
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.octet_length(value) == 0, F.lit("empty"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(first_char(text) != F.lit("{"), F.lit("not_object"))
    )


def message_text(value: Column) -> Column:
    """Message bytes as text; null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_message_value(value: Column) -> Column:
    """Parse message bytes as one JSON document; null when not valid UTF-8 JSON."""
    return json_document(message_text(value))


def with_parsed_value(messages: DataFrame) -> DataFrame:
    """Add ``doc`` (the value parsed as one JSON document) and ``problem``.

    The value is decoded and parsed once per message, whatever filters on
    ``problem`` follow (see :func:`message_problem`).
    """
    cols = messages.columns

    def facts(text: Column) -> Column:
        doc = json_document(text)
        return F.struct(doc.alias("doc"), message_problem(F.col("value"), doc, text).alias("problem"))

    return evaluate_once(messages, cols, message_text(F.col("value")), facts)


def with_message_problem(messages: DataFrame) -> DataFrame:
    """Add ``problem`` (see :func:`message_problem`) to a message DataFrame."""
    return with_parsed_value(messages).drop("doc")


def land_parsed(parsed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Landing columns of messages already parsed by :func:`with_parsed_value`."""
    day = stamp_ingest_day(clock if clock is not None else F.col("timestamp"))
    return parsed.select(*document_fields(F.col("doc"), message_text(F.col("value"))), day)
