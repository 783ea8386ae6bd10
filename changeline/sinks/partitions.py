"""Replacing one partition of a catalog table by changing where it lies.

New rows are written to a folder of their own. One catalog change then moves the
partition there, so readers see all of its old rows or all of its new ones, and a
run that fails leaves it as it was. The old folder stays for readers still at it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, table: str, label: str) -> str:
    """A fresh folder beside the table's own."""
    facts = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()
    return f"{facts.data_type.rstrip('/')}_moved/{label}-{uuid.uuid4().hex[:12]}"


def replace_partition(rows: DataFrame, table: str, column: str, value: str) -> None:
    """Replace partition ``column = value`` of ``table``, created if missing, by ``rows`` (without that column)."""
    spark = rows.sparkSession
    folder = new_folder(spark, table, value)
    rows.write.parquet(folder)
    part = f"PARTITION ({column} = '{value}')"
    if spark.sql(f"SHOW PARTITIONS {table} {part}").isEmpty():
        spark.sql(f"ALTER TABLE {table} ADD {part} LOCATION '{folder}'")
    else:
        spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
