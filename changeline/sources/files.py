"""Parquet files read as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeline.session import hadoop_is_folder


def parquet_stream(
    spark: SparkSession, schema: StructType, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path`` against a declared schema.

    ``path`` is a folder (or glob) that receives files, whatever its name, or one
    ``.parquet`` file. Files are taken oldest first, so the first run starts from the
    earliest data; ``max_files_per_trigger`` bounds each micro-batch.
    """
    p = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if p.endswith(".parquet") and not hadoop_is_folder(spark, p):
        folder, _, name = p.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(p)
