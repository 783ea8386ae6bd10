"""Packing texts into padded training batches with as little padding as possible.

The histogram of text lengths decides where length buckets end: dynamic
programming finds the boundaries that minimise padding over all texts. Each
bucket is then cut into batches that hold at most ``batch_words`` padded words.
Texts longer than the longest sequence are cut between words, never shortened.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeline.session import shared_root
from changeline.sources.tables import read_table

LONGEST = 2048
BUCKETS = 16
BATCH_WORDS = 1 << 16
SLICES = 1024

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` bucket ends, taken from ascending ``lengths``, that give the least padding."""
    n = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    # padded[i, j]: words after padding if lengths i..j form one bucket. Real words are the same for every choice.
    padded = (n[None, 1:] - n[:-1, None]) * lengths[None, :]
    padded[np.tril_indices(len(lengths), -1)] = np.inf
    cost, starts = padded[0], [np.zeros(len(lengths), int)]
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate([[0.0], cost[:-1]])[:, None] + padded
        starts.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    ends, at = [], len(lengths) - 1
    for start in reversed(starts):
        ends.append(int(lengths[at]))
        at = int(start[at]) - 1
        if at < 0:
            break
    return ends[::-1]


def cut_text(text: str | None, longest: int) -> list[tuple[int, int, int]]:
    """Pieces of at most ``longest`` words: first character, end, and number of words.

    Pieces join up to the whole text. A text without words is one piece.
    """
    text = text or ""
    words = len(text.encode("utf-8", "surrogatepass").split())
    if words <= longest:
        return [(0, len(text), words)]
    starts = [m.start() for i, m in enumerate(_WORD.finditer(text)) if i % longest == 0]
    starts[0] = 0
    return [
        (a, b, min(longest, words - i * longest)) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(text)]))
    ]


def _pieces(docs: DataFrame, longest: int, with_text: bool) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, i, a, b, n, *([(text or "")[a:b]] if with_text else []))
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for i, (a, b, n) in enumerate(cut_text(text, longest))
            ]
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "piece", "first_char", "end_char", "n_words"] + ["text"] * with_text
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, first_char int, end_char int, n_words int" + ", text string" * with_text
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def pack(
    docs: DataFrame,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    batch_words: int = BATCH_WORDS,
    seed: int = 42,
    with_text: bool = False,
) -> DataFrame:
    """Assign every text, or every piece of a long one, to a batch of texts of similar length.

    Returns ``doc_id``, ``piece``, ``first_char``, ``end_char``, ``n_words``,
    ``padded_words`` (the length that its bucket pads to), ``batch`` and
    ``slot`` (its place in the batch), and the piece's ``text`` if asked for. A
    batch holds at most ``batch_words`` padded words. Null texts count as empty
    and travel in the shortest bucket. Repeated rows are packed separately.
    Columns other than doc_id and text are ignored. An empty table gives no rows.
    """
    if batch_words < longest:
        raise ValueError("a batch must hold at least one sequence of the greatest length")
    spark = docs.sparkSession
    shared_root(spark)
    pieces = _pieces(docs, longest, with_text)
    slim = _pieces(docs, longest, False)
    slice_of = F.pmod(F.xxhash64("doc_id", "piece", F.lit(seed)), F.lit(SLICES))
    counted = slim.groupBy("n_words", slice_of.alias("slice")).agg(F.count("*").alias("n")).checkpoint()
    # At most longest + 1 lengths reach the driver, and then SLICES rows for each bucket, at any scale.
    histogram = counted.groupBy("n_words").agg(F.sum("n").alias("n")).orderBy("n_words").toPandas()
    ends = best_boundaries(histogram["n_words"].to_numpy(), histogram["n"].to_numpy(), buckets) if len(histogram) else [0]
    bucket = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("n_words")), 1).cast("long")
    cells = counted.groupBy(bucket.alias("padded_words"), "slice").agg(F.sum("n").alias("n"))
    cells = cells.orderBy("padded_words", "slice").toPandas().astype("int64")
    cells["before"] = cells.groupby("padded_words")["n"].cumsum() - cells["n"]
    cells["per_batch"] = batch_words // np.maximum(1, cells["padded_words"])
    sizes = cells.groupby("padded_words").agg(n=("n", "sum"), per_batch=("per_batch", "first"))
    batches = -(-sizes["n"] // sizes["per_batch"])
    cells["first_batch"] = cells["padded_words"].map(batches.cumsum() - batches)
    names = ["padded_words", "slice", "before", "per_batch", "first_batch"]
    places = spark.createDataFrame(cells[names].to_numpy().tolist(), ", ".join(f"{n} long" for n in names))
    rows = pieces.withColumns({"padded_words": bucket, "slice": slice_of})
    rows = rows.join(F.broadcast(places), ["padded_words", "slice"])
    order = Window.partitionBy("padded_words", "slice").orderBy(F.xxhash64("doc_id", "piece"), "doc_id", "piece")
    rows = rows.withColumn("place", F.col("before") + F.row_number().over(order) - 1)
    batch = F.col("first_batch") + F.floor(F.col("place") / F.col("per_batch"))
    slot = F.pmod(F.col("place"), F.col("per_batch"))
    return rows.select(
        "doc_id", "piece", "first_char", "end_char", "n_words", "padded_words",
        batch.alias("batch"), slot.cast("int").alias("slot"), *["text"] * with_text,
    )


def packed_texts(docs: DataFrame) -> DataFrame:
    """All texts packed into batches, each row with its piece of text."""
    return pack(docs, with_text=True)


def packing_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch and place of every piece of all documents."""
    return pack(read_table(spark, tables_dir, "documents"))
