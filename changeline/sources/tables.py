"""Parquet table readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name_or_path: str, schema: StructType | None = None) -> DataFrame:
    """Read a catalog table by name, or a Parquet folder by path.

    A path is read against ``schema`` when given, so partition columns such
    as the landing day key keep their declared type instead of an inferred one.
    """
    if "/" not in name_or_path and ":" not in name_or_path:
        return spark.read.table(name_or_path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", name_or_path).parquet(name_or_path)
