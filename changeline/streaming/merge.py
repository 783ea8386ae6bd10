"""Key-based merges of micro-batch results into Parquet tables.

Streaming aggregates in update mode emit, per micro-batch, the groups that
changed with their new totals. These helpers upsert such rows into a table
by key, replacing earlier values. Rows carry absolute values, so replaying a
micro-batch after a failure gives the same table: the merge is idempotent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeline.schemas import ROLLUP_KEYS, ROLLUP_PARTITION
from changeline.session import hadoop_path_exists
from changeline.sinks.rollup_table import overwrite_days, read_days, with_partition
from changeline.sinks.tables import truncate_load
from changeline.sinks.versions import current_version


def _same_key(keys: list[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def upsert_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` whose key (nulls equal) is not in ``new``, plus all of ``new``."""
    kept = old.alias("o").join(new.select(*keys).alias("n"), _same_key(keys, "o", "n"), "left_anti")
    return kept.unionByName(new.select(*old.columns))


def merge_small_table(batch: DataFrame, path: str, keys: list[str]) -> None:
    """Upsert a micro-batch into a small unpartitioned table (a few rows per key)."""
    current = current_version(batch.sparkSession, path)
    truncate_load(upsert_rows(batch.sparkSession.read.parquet(current), batch, keys) if current else batch, path)


def merge_rollup_days(batch: DataFrame, target: str, stage: str) -> None:
    """Upsert a micro-batch of rollup rows into the rollup table, rewriting only the days it touches.

    The merged days are written to the folder ``stage`` first, one for each
    micro-batch, then swapped in. A batch that failed while its days were swapped
    in is done again from there, so the rows it does not bring again are kept.
    """
    spark = batch.sparkSession
    if not hadoop_path_exists(spark, f"{stage}/_SUCCESS"):
        # The micro-batch is read twice (its days, then the merge); keep it
        # instead of running the streaming plan again.
        new = with_partition(batch).persist()
        try:
            touched = [r[0] for r in new.select(ROLLUP_PARTITION).distinct().collect()]
            current = current_version(spark, target)
            if current:
                old = read_days(spark, current).where(F.col(ROLLUP_PARTITION).isin(touched))
                new = upsert_rows(old, new, ROLLUP_KEYS)
            new.write.mode("overwrite").partitionBy(ROLLUP_PARTITION).parquet(stage)
        finally:
            new.unpersist()
    overwrite_days(read_days(spark, stage), target)
