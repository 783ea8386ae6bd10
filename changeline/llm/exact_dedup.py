"""Exact deduplication of documents that stays even when one text fills much of the table.

Copies are combined where they are read, then in salted groups, then across
salts. Every one of these steps groups by the digest and the whole normalised
text, so documents are only ever merged after their contents compared equal.

Salting costs a second shuffle of the text, so only hot texts are salted: those
with more than one in ``HOT_SHARE`` of all rows. There are fewer than
``HOT_SHARE`` of them whatever the size of the table, which is what makes their
list safe to broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.text import ascii_lower
from changeline.session import shared_root
from changeline.sources.tables import read_table

HOT_SHARE = 1000
SALTS = 64


def sha256_digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text in UTF-8."""
    return F.sha2(text, 256)


def _normalised(docs: DataFrame, digest: Callable[[Column], Column], row: Column) -> DataFrame:
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return docs.select(row.alias("row"), text.alias("body")).withColumn("digest", digest(F.col("body")))


def _hot_digests(digests: DataFrame) -> DataFrame:
    """Digests that hold more than one in HOT_SHARE of all rows."""
    counted = digests.groupBy("digest").agg(F.count("*").alias("n"))
    total = digests.agg(F.count("*").alias("total"))
    return counted.join(F.broadcast(total), F.col("n") * HOT_SHARE > F.col("total")).where("n > 1").select("digest")


def _combine(rows: DataFrame, hot: DataFrame, first: dict[str, Column], again: dict[str, Column]) -> DataFrame:
    """One row for each distinct body, with the aggregates ``first`` and, across salts, ``again``."""
    named = lambda aggregates: [value.alias(name) for name, value in aggregates.items()]
    cold = rows.join(F.broadcast(hot), "digest", "left_anti").groupBy("digest", "body").agg(*named(first))
    salt = F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt")
    salted = rows.join(F.broadcast(hot), "digest", "left_semi").select("*", salt)
    salted = salted.groupBy("digest", "salt", "body").agg(*named(first))
    return cold.unionByName(salted.groupBy("digest", "body").agg(*named(again)))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """Say for each document which copy of its text stays.

    Returns one row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    largest doc_id with the same text), ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal when they match after lower-casing A-Z. A
    null text counts as empty. A null doc_id loses to every other; where the
    winning doc_id itself is repeated, exactly one of its rows is kept. Columns
    other than doc_id and text are ignored. An empty table gives no rows.

    ``digest`` only narrows the search for equal texts: different texts that
    share a digest are told apart by their contents.
    """
    shared_root(docs.sparkSession)
    ids = _normalised(docs, digest, F.col("doc_id"))
    ids = ids.select(F.col("row").alias("doc_id"), "digest", F.sha2("body", 256).alias("text_sha256"))
    ids = ids.checkpoint()
    rows = _normalised(docs, digest, F.col("doc_id"))
    groups = _combine(
        rows,
        _hot_digests(ids),
        {"keep_id": F.max("row"), "group_size": F.count("*")},
        {"keep_id": F.max("keep_id"), "group_size": F.sum("group_size")},
    )
    groups = groups.select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    # Rows that repeat one doc_id and text are alike, so they travel as one row with a count.
    ids = ids.groupBy("doc_id", "digest", "text_sha256").agg(F.count("*").cast("int").alias("n"))
    joined = ids.join(groups, ["digest", "text_sha256"])
    copy = F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return joined.select("*", copy).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest doc_id.

    All columns come back unchanged. Rows with equal text and doc_id are
    ordered by their other columns, so reruns keep the same one.
    """
    shared_root(docs.sparkSession)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    digests = _normalised(docs, sha256_digest, F.lit(None)).select("digest").checkpoint()
    rows = _normalised(docs, sha256_digest, whole)
    small = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    order = F.struct(F.col("row.doc_id"), F.struct(F.lit(0), *small).cast("string").alias("others"), F.col("row.text"))
    rows = rows.withColumn("rank", order)
    best = {"row": F.max_by("row", "rank"), "rank": F.max("rank")}
    return _combine(rows, _hot_digests(digests), best, best).select("row.*")


def find_copies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(read_table(spark, tables_dir, "documents"))
