import collections
import datetime as dt
import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = [
    "change_messages", "landed_changes", "feed_lines", "feed_runs",
    "staff_lines", "api_responses", "rollup_history",
]


def data_dir(scale: str) -> str:
    """Folder of one table set; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="changeline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("changeline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture()
def scratch(spark):
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck_rows(sql: str, base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(df, sql: str, base: str):
    """The DataFrame holds exactly the SQL result's rows (as a multiset) and columns."""
    cols, expected = duck_rows(sql, base)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    assert list(df.columns) == cols
    a, b = collections.Counter(got), collections.Counter(expected)
    only_got, only_expected = a - b, b - a
    assert not only_got and not only_expected, (
        f"{sum(only_got.values())} unexpected rows, e.g. {list(only_got)[:2]}; "
        f"{sum(only_expected.values())} missing rows, e.g. {list(only_expected)[:2]}"
    )
