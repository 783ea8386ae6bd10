"""HTTP response jobs: decoding and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.functions.json import last_key_wins
from changeline.operators import documents
from changeline.session import scratch_path
from changeline.sinks.json_archive import json_archive, read_json_archive
from changeline.sources.tables import read_table


def archive_responses(
    spark: SparkSession, responses: DataFrame, destination: str, rejects: str | None = None
) -> DataFrame:
    """Archive 2xx response bodies as JSON Lines at ``destination``, replacing it.

    Bodies that do not parse are not archived; their doc_ids are written to
    ``rejects`` when given. The parsed set is checkpointed once so the archive
    and the reject list come from one parse. Returns the archive as written.
    """
    with last_key_wins(spark):
        parsed = documents.parsed_successes(responses).checkpoint(eager=True)
    json_archive(parsed.where(F.col("doc_json").isNotNull()), destination)
    if rejects:
        parsed.where(F.col("doc_json").isNull()).select("doc_id").write.mode("overwrite").parquet(rejects)
    return read_json_archive(spark, destination)


def decode_responses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, kind and top-level key count of every response body."""
    with last_key_wins(spark):
        return documents.decode_responses(read_table(spark, tables_dir, "api_responses"))


def archive_responses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive successful response bodies to a fresh destination; returns the archive."""
    root = scratch_path(spark, "archive")
    return archive_responses(
        spark, read_table(spark, tables_dir, "api_responses"), f"{root}/docs", f"{root}/rejects"
    )
