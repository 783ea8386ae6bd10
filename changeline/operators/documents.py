"""Schema-less JSON documents: HTTP response bodies parsed, classified and archived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeline.functions.json import has_long_number, json_document, json_kind, object_key_count


def decode_responses(responses: DataFrame) -> DataFrame:
    """Per response: whether the body parses as one JSON value, its kind and top-level key count.

    Build inside :func:`changeline.functions.json.last_key_wins` so a
    repeated key inside an object keeps its last value instead of failing.
    """
    doc = json_document("body")
    parsed = responses.select("doc_id", "status", "body", doc.alias("_doc"))
    return parsed.select(
        "doc_id",
        "status",
        F.col("_doc").isNotNull().alias("valid"),
        json_kind("_doc", "body").alias("kind"),
        object_key_count("_doc").alias("keys"),
    )


def successful(responses: DataFrame) -> DataFrame:
    """Responses with a 2xx status."""
    return responses.where(F.col("status").between(200, 299))


def parsed_successes(responses: DataFrame) -> DataFrame:
    """2xx responses with the body as one line of JSON in ``doc_json`` (null when it does not parse).

    A body with a number that parsing may round keeps its own text; only its line
    breaks, which JSON strings cannot hold, become blanks.
    """
    doc = json_document("body")
    own_text = F.when(doc.isNotNull(), F.translate("body", "\r\n", "  "))
    text = F.when(has_long_number("body"), own_text).otherwise(F.to_json(doc))
    return successful(responses).select("doc_id", "endpoint", "fetched_at", text.alias("doc_json"))
