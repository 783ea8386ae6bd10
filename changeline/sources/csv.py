"""CSV files read against a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StringType, StructType

from changeline.operators.staff import CSV_OPTIONS


def csv_scan(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    header: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read CSV files against a positional schema, skipping each file's first row.

    Quoted fields may span lines (files are then read whole, one task per
    file). With ``strict=True`` a record that does not fit the schema fails
    the read; otherwise it is kept with its text in ``_corrupt``.
    """
    opts = dict(CSV_OPTIONS)
    if strict:
        opts["mode"] = "FAILFAST"
        opts.pop("columnNameOfCorruptRecord")
    else:
        schema = StructType(schema.fields + [StructField("_corrupt", StringType(), True)])
    return spark.read.options(**opts).schema(schema).csv(paths, header=header, multiLine=True)
