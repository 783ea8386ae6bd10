"""The landing stream into a catalog table that can be repaired while the stream lives.

``<name>_rows`` is partitioned by micro-batch and processing day. A batch that
runs again after a failure overwrites its own partitions and no others, so no
message is landed twice. ``<name>_offsets`` keeps the last offset that each batch
read of every topic partition. Readers use the view ``<name>``, which has the
landing columns only and names the table of rows that is in use: merging small
files makes a new one and then switches the view to it.

Messages of one topic partition must arrive in offset order, as Kafka delivers them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeline.functions.json import last_key_wins
from changeline.operators.landing import land_messages
from changeline.schemas import CHANGE_COLUMNS, LANDING_COLUMNS
from changeline.session import hadoop_list
from changeline.sinks.partitions import new_folder
from changeline.streaming.landing import CheckpointMismatch

SOURCE = ["topic_name", "topic_partition", "topic_offset"]
SOURCE_TYPES = "topic_name STRING, topic_partition INT, topic_offset BIGINT"

# The folder name that Spark gives to rows without a partition value.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _create_rows(spark: SparkSession, table: str, location: str) -> None:
    columns = ", ".join(f"`{c}` STRING" for c in CHANGE_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {SOURCE_TYPES}, batch BIGINT, ts STRING) "
        f"USING parquet PARTITIONED BY (batch, ts) LOCATION '{location}'"
    )


def _view(name: str, table: str) -> str:
    columns = ", ".join(f"`{c}`" for c in LANDING_COLUMNS)
    return f"{name} TBLPROPERTIES ('rows' = '{table}') AS SELECT {columns} FROM {table}"


def create_landing_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the tables and the view of a landing table, with its files under ``location``, if missing."""
    if not spark.catalog.tableExists(name):
        _create_rows(spark, f"{name}_rows", f"{location}/rows")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_offsets ({SOURCE_TYPES}, batch BIGINT) "
        f"USING parquet PARTITIONED BY (batch) LOCATION '{location}/offsets'"
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {_view(name, f'{name}_rows')}")


def rows_table(spark: SparkSession, name: str) -> str:
    """The table of rows that the landing table ``name`` uses now."""
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('rows')").first().value


def _overwrite_batch(rows: DataFrame, table: str, number: int) -> None:
    """Replace the partitions of one micro-batch by ``rows``, whose order of columns is the table's."""
    more = ", ts" if "ts" in rows.columns else ""
    insert = f"INSERT OVERWRITE {table} PARTITION (batch = {number}{more}) SELECT * FROM {{rows}}"
    rows.sparkSession.sql(insert, rows=rows)


def _landed(messages: DataFrame, clock: Column | None) -> DataFrame:
    named = messages.withColumns(dict(zip(SOURCE, map(F.col, ("topic", "partition", "offset")))))
    with last_key_wins(messages.sparkSession):
        return land_messages(named, clock, keep=tuple(SOURCE))


def finished_offsets(landed: DataFrame) -> DataFrame:
    """The last offset of every topic partition among ``landed`` rows."""
    return landed.groupBy("topic_name", "topic_partition").agg(F.max("topic_offset").alias("topic_offset"))


def write_batch(rows: DataFrame, name: str, number: int) -> None:
    """Put the rows of one micro-batch in the landing table ``name``, in place of what an earlier try left.

    ``rows`` have the landing columns and those of ``SOURCE``.
    """
    spark = rows.sparkSession
    table = rows_table(spark, name)
    _overwrite_batch(rows.select(*CHANGE_COLUMNS, *SOURCE, "ts"), table, number)
    landed = spark.table(table).where(F.col("batch") == number)
    _overwrite_batch(finished_offsets(landed), f"{name}_offsets", number)


def land_into_table(
    spark: SparkSession,
    messages: DataFrame,
    name: str,
    checkpoint: str,
    clock: Column | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start landing a message stream in the table ``name`` (see :func:`create_landing_table`).

    ``clock`` is as for :func:`changeline.streaming.landing.land_changes`. A new
    checkpoint on a table that holds rows is refused, as it would count its
    batches from 0 again.
    """
    if not hadoop_list(spark, f"{checkpoint}/offsets") and not spark.sql(f"SHOW PARTITIONS {rows_table(spark, name)}").isEmpty():
        raise CheckpointMismatch(f"table {name} already holds rows; resume with its own checkpoint")

    def land(batch: DataFrame, number: int) -> None:
        write_batch(_landed(batch, clock), name, number)

    writer = messages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def finished_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last batch that a stopped query will not run again, or -1."""
    return max((int(name) for name in hadoop_list(spark, f"{checkpoint}/commits") if name.isdigit()), default=-1)


def drop_day(spark: SparkSession, name: str, day: str) -> None:
    """Take a processing day out of a landing table; its files stay where they are."""
    table = rows_table(spark, name)
    shown = spark.sql(f"SHOW PARTITIONS {table} PARTITION (ts = '{day}')").collect()
    batches = [row.partition.split("/")[0].removeprefix("batch=") for row in shown]
    if batches:
        parts = ", ".join(f"PARTITION (batch = {batch}, ts = '{day}')" for batch in batches)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def replace_day(spark: SparkSession, messages: DataFrame, name: str, checkpoint: str, day: str) -> None:
    """Rebuild partition ``day`` of a landing table from ``messages``, the topic's messages of that day.

    Stop the stream first. Only messages that its finished batches had read are
    landed; the stream brings the rest when it resumes, also those of a batch that
    it had begun. The new rows are complete before the day's old partitions leave
    the table. If the run fails between the two, the day is empty until the repair
    is run again. Files of the old partitions stay where they are.
    """
    last = finished_batch(spark, checkpoint)
    read = spark.table(f"{name}_offsets").where(F.col("batch") <= last)
    read = finished_offsets(read).toDF("topic", "partition", "read_to")
    # One row for each topic partition: messages stay in their own tasks, and only those to be landed are parsed.
    messages = messages.join(F.broadcast(read), ["topic", "partition"]).where("offset <= read_to")
    stage = new_folder(spark, f"{name}_offsets", day)
    _landed(messages, None).select(*CHANGE_COLUMNS, *SOURCE).write.parquet(stage)
    drop_day(spark, name, day)
    if last >= 0:
        spark.sql(f"ALTER TABLE {rows_table(spark, name)} ADD PARTITION (batch = {last}, ts = '{day}') LOCATION '{stage}'")


def _partition(batch: int | str, day: str | None) -> str:
    """A partition of a table of rows in SQL."""
    return f"PARTITION (batch = {batch}, ts = {'null' if day is None else repr(day)})"


def _days_to_merge(rows: DataFrame, file_bytes: int) -> list[Row]:
    """Days (``ts``) with more files than their bytes need, and the number of files they need."""
    files = rows.select("ts", "_metadata.file_path", "_metadata.file_size").distinct().groupBy("ts")
    needed = F.ceil(F.sum("file_size") / file_bytes).alias("files")
    return files.agg(F.count("*").alias("found"), needed).where("found > files").select("ts", "files").collect()


def _joined_files(rows: DataFrame, plan: list[Row]) -> DataFrame:
    """The rows of the days in ``plan``, each in as many partitions as it needs files.

    Files are joined as they are read: no row moves, and no task reads more than it writes.
    """
    days = [rows.where(F.col("ts").eqNullSafe(F.lit(r.ts))).coalesce(r.files) for r in plan]
    return reduce(DataFrame.union, days)


@contextmanager
def _days_apart(spark: SparkSession) -> Iterator[None]:
    """Keep a union from putting days of one partition each into the same task."""
    setting = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def merge_small_files(spark: SparkSession, name: str, checkpoint: str, file_bytes: int = 128 << 20) -> list[str | None]:
    """Merge the files of each processing day into as few as hold about ``file_bytes`` each; returns the days merged.

    Stop the stream first; it can resume afterwards. Only batches that it will not
    run again are merged. The merged days and the partitions left alone form a new
    table of rows, and one change of the view then puts it in use: a run that fails
    before leaves the landing table as it was. Old files stay for readers still at
    them. A day that is merged already is left alone.
    """
    last, table = finished_batch(spark, checkpoint), rows_table(spark, name)
    finished = spark.table(table).where(F.col("batch") <= last)
    plan = _days_to_merge(finished, file_bytes)
    if not plan:
        return []
    merged = _joined_files(finished, plan)
    stage = new_folder(spark, f"{name}_offsets", "merged")
    with _days_apart(spark):
        merged.select(*CHANGE_COLUMNS, *SOURCE, "ts").write.partitionBy("ts").parquet(stage)

    merged_days = {row.ts for row in plan}
    parts = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        batch, day = (value.split("=", 1)[1] for value in row.partition.split("/"))
        day = None if day in (NO_DAY, "null") else day
        if int(batch) > last or day not in merged_days:
            facts = spark.sql(f"DESCRIBE FORMATTED {table} {_partition(batch, day)}")
            # The partition's own location comes before the table's.
            parts.append((batch, day, facts.where("col_name = 'Location'").first().data_type))
    parts += [(last, day, f"{stage}/ts={NO_DAY if day is None else day}") for day in merged_days]
    new = f"{name}_rows_{uuid.uuid4().hex[:12]}"
    _create_rows(spark, new, new_folder(spark, f"{name}_offsets", "rows"))
    added = " ".join(f"{_partition(batch, day)} LOCATION '{folder}'" for batch, day, folder in parts)
    spark.sql(f"ALTER TABLE {new} ADD {added}")
    spark.sql(f"CREATE OR REPLACE VIEW {_view(name, new)}")
    return sorted(merged_days, key=str)
