"""JSON Lines archives of parsed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FACTS = "doc_id long, endpoint string, fetched_at timestamp"
# Keeps microseconds, which the default format cuts to milliseconds.
_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
# The document comes last. Text inside the fields before it cannot hold this key, as their quotes are escaped.
_DOC = ',"doc":'


def json_archive(docs: DataFrame, path: str) -> None:
    """Write one JSON object per line, replacing the destination.

    ``docs`` has ``doc_id``, ``endpoint``, ``fetched_at`` and ``doc_json``, the
    document as JSON text without line breaks. Each line carries it as nested
    JSON, not as an escaped string, with its numbers as written.
    """
    facts = F.to_json(F.struct("doc_id", "endpoint", "fetched_at"), _OPTIONS)
    line = F.concat(F.expr("substring(facts, 1, length(facts) - 1)"), F.lit(_DOC), F.col("doc_json"), F.lit("}"))
    docs.withColumn("facts", facts).select(line.alias("value")).write.mode("overwrite").text(path)


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back, each document as JSON text in ``doc_json``."""
    at = F.expr(f"instr(value, '{_DOC}')")
    facts = F.from_json(F.concat(F.expr("substring(value, 1, at - 1)"), F.lit("}")), _FACTS, _OPTIONS)
    doc = F.expr(f"substring(value, at + {len(_DOC)}, length(value) - at - {len(_DOC)})")
    return spark.read.text(path).withColumn("at", at).select(facts.alias("facts"), doc.alias("doc_json")).select("facts.*", "doc_json")
