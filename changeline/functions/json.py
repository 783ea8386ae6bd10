"""Parsing JSON documents without a schema."""

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@contextmanager
def last_key_wins(spark: SparkSession):
    """Build document expressions inside this block so a repeated key keeps its last value.

    The setting is read when an expression is analysed, so DataFrames built
    inside the block keep the behaviour after the block ends; the caller's
    session setting is restored on exit.
    """
    old = spark.conf.get(_DUPLICATE_KEYS_CONF, None)
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(_DUPLICATE_KEYS_CONF, old)


# A JSON string holding one control character: the end marker appended to a
# text to prove the text held exactly one complete JSON value.
_END_MARK = r"\u0001"


def single_json_value(text) -> Column:
    """True when the text is exactly one JSON value, with nothing after it.

    Spark's JSON readers stop after the first complete value and ignore
    what follows (``{"a":1} x`` reads as an object). Wrapping the text as
    the first element of an array whose second element is an end marker
    shows whether the reader got through the whole text: it finds the marker
    at index 1 only then.
    """
    t = _col(text)
    wrapped = F.concat(F.lit("["), t, F.lit(',"' + _END_MARK + '"]'))
    return F.coalesce(F.get_json_object(wrapped, "$[1]") == F.lit("\x01"), F.lit(False))


def json_document(text) -> Column:
    """Schema-less parse of one JSON value (surrounding white space allowed).

    Returns a VARIANT, or SQL null when the text is not exactly one
    well-formed JSON value (trailing text included). Use inside
    :func:`last_key_wins` to accept repeated keys.
    """
    return F.when(single_json_value(text), F.try_parse_json(_col(text)))


def has_long_number(text) -> Column:
    """Whether the text has a run of digits that a parsed document may round (it keeps 38)."""
    return _col(text).rlike("[0-9]{39}")


def _scalar_kind(doc: Column) -> Column:
    s = F.schema_of_variant(doc)
    return (
        F.when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.rlike(_NUMBER_TYPES), F.lit("number"))
    )


def first_char(text) -> Column:
    """First character of the text after JSON white space."""
    return F.regexp_extract(_col(text), r"^[ \t\n\r]*(.)", 1)


def json_kind(doc, text) -> Column:
    """Kind of a parsed document's top-level value.

    One of ``object``, ``array``, ``string``, ``number``, ``boolean`` or
    ``null``; SQL null when the document did not parse. ``text`` is the
    parsed text: once a parse succeeded, its first character tells objects,
    arrays and strings apart without walking the document.
    """
    d = _col(doc)
    c = first_char(text)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(c == F.lit("{"), F.lit("object"))
        .when(c == F.lit("["), F.lit("array"))
        .when(c == F.lit('"'), F.lit("string"))
        .otherwise(_scalar_kind(d))
    )


def object_key_count(doc) -> Column:
    """Number of distinct top-level keys of an object document, else null."""
    members = F.try_variant_get(_col(doc), "$", "map<string,variant>")
    return F.when(members.isNotNull(), F.size(members))


def member_kind(member) -> Column:
    """Kind of a member taken with ``try_variant_get(doc, path, 'variant')``.

    ``absent`` when SQL null (no such key, or the document is not an
    object), ``null`` for a JSON null, ``number``, ``string``, ``boolean``,
    or ``nested`` for an object or array.
    """
    m = _col(member)
    s = F.schema_of_variant(m)
    return (
        F.when(m.isNull(), F.lit("absent"))
        .when(F.is_variant_null(m), F.lit("null"))
        .when(s.rlike(_NUMBER_TYPES), F.lit("number"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("nested"))
    )
