"""Readers: declared schemas for partitioned folders and strict CSV files."""

import pytest

from changeline.schemas import LANDING_SCHEMA, STAFF_SCHEMA
from changeline.sources.csv import csv_scan
from changeline.sources.tables import table_scan
from tests.conftest import data_dir


def test_table_scan_keeps_declared_partition_type(spark, scratch):
    landed = spark.read.parquet(f"{data_dir('sf0.001')}/landed_changes.parquet")
    landed.write.partitionBy("ts").parquet(f"{scratch}/landing")
    df = table_scan(spark, f"{scratch}/landing", LANDING_SCHEMA)
    assert dict(df.dtypes)["ts"] == "string"
    assert df.where("ts = '20260303'").count() == landed.where("ts = '20260303'").count()


def test_csv_scan_strict_and_lenient(spark, scratch):
    # A made-up export: one good record, then one whose salary is not a number.
    path = f"{scratch}/staff.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("first_name,last_name,job_title,department,email,address,phone_number,salary,password\n")
        fh.write('Ann,Lee,Clerk,Ops,a@example.com,"1 Main St, Unit 2",,100,pw\n')
        fh.write("Bo,Kay,Clerk,Ops,b@example.com,x,,N/A,pw\n")
    lenient = csv_scan(spark, [path], STAFF_SCHEMA, strict=False).collect()
    assert [r.salary for r in lenient] == [100, None]
    assert lenient[0]._corrupt is None and lenient[1]._corrupt is not None
    with pytest.raises(Exception):
        csv_scan(spark, [path], STAFF_SCHEMA, strict=True).collect()
