"""From raw documents to packed training batches, in five stages.

Each stage reads what the one before it kept and returns the same columns; only
the last returns batches. Stages hand over written tables, so a failure costs
one stage and no plan grows from stage to stage.
"""

from pyspark.sql import DataFrame, SparkSession

from changeline.llm.exact_dedup import drop_copies
from changeline.llm.mixing import mixed_documents
from changeline.llm.packing import packed_texts
from changeline.llm.quality_rules import keep_good
from changeline.llm.simhash import drop_near_duplicates
from changeline.session import scratch_path
from changeline.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def weighted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def training_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts packed into padded batches."""
    return packed_texts(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mix", weighted_documents),
    ("packing", training_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next one starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
