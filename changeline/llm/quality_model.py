"""Quality classifier: gradient-boosted trees over document statistics.

Spark trains the trees on histograms of the statistics, over all labelled rows
at once. The fitted trees are flattened into arrays, so scoring walks all
documents of a batch down a tree together.
"""

from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.session import shared_root
from changeline.sources.tables import read_table

STATISTICS = (
    "log_words", "word_length", "capitals", "digits", "symbols", "marks", "exclamations", "spaces",
    "distinct_words", "stutters", "commonest_word", "repeated_lines", "line_words", "words_with_symbols",
)
TREES, DEPTH = 20, 4
CUT = 0.3


def _byte_class(members: str) -> np.ndarray:
    table = np.zeros(256)
    table[list(members.encode())] = 1
    return table


# One row for each class of characters, so that a byte histogram gives all their shares at once.
_CLASSES = np.stack([
    _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_class("0123456789"), _byte_class("#*$%&|<>{}[]=\\^~_@"),
    _byte_class(".,;:?'\"()-"), _byte_class("!"), _byte_class(" \t\n\v\f\r"),
])


def statistics_of(text: str | None) -> list[float]:
    """The numbers in STATISTICS for one whole text; all zero for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    shares = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    counted = Counter(words)
    lines = [line for line in raw.split(b"\n") if not line.isspace() and line]
    # Counted on distinct words, which are far fewer than all words in a long text.
    marked = sum(k for w, k in counted.items() if w[-1] in b"#*$%&|<>!")
    return [
        float(np.log1p(n)), (len(raw) - shares[5] * len(raw)) / n, *shares.tolist(), len(counted) / n,
        sum(map(eq, words, words[1:])) / n, max(counted.values()) / n, 1 - len(set(lines)) / len(lines),
        n / len(lines), marked / n,
    ]


class FlatTrees(NamedTuple):
    """Trees as arrays of shape (tree, node); a leaf leads back to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, left, right, value in zip(*self[:5]):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = np.where(rows[each, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return 1 / (1 + np.exp(-2 * total))


def flatten(model) -> FlatTrees:
    """The trees of a fitted GBTClassifier as arrays, their weights included in the leaf values."""
    size = max(tree.numNodes for tree in model.trees)
    kinds = (np.int64, np.float64, np.int64, np.int64, np.float64)
    feature, threshold, left, right, value = (np.zeros((len(model.trees), size), k) for k in kinds)
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        waiting, used = [(tree._call_java("rootNode"), 0)], 1
        while waiting:
            node, at = waiting.pop()
            left[t, at] = right[t, at] = at
            value[t, at] = weight * node.prediction()
            if node.subtreeDepth():
                feature[t, at], threshold[t, at] = node.split().featureIndex(), node.split().threshold()
                left[t, at], right[t, at] = used, used + 1
                waiting += [(node.leftChild(), used), (node.rightChild(), used + 1)]
                used += 2
    return FlatTrees(feature, threshold, left, right, value, max(tree.depth for tree in model.trees))


def fit_quality(examples: DataFrame, seed: int = 42) -> FlatTrees:
    """Fit on ``examples(statistics, label)``; with fewer than two different labels every score is their smoothed share."""
    share = examples.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).first()
    ones = share.ones or 0
    if ones in (0, share.n):
        odds = np.log((ones + 1) / (share.n - ones + 1)) / 2
        none = np.zeros((1, 1), np.int64)
        return FlatTrees(none, none * 0.0, none, none, np.full((1, 1), odds), 0)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=64, stepSize=0.3, minInstancesPerNode=5, seed=seed)
    rows = examples.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double"))
    return flatten(trees.fit(rows))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score each document's quality with trees learned from the labelled rows that are not ``held_out``.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``score`` (0 to 1) and ``predicted`` (1 from CUT up). Only the text enters
    the score. Null and empty texts have all-zero statistics. Null labels and
    null doc_ids teach nothing; a null doc_id is not held out. Only doc_id and
    text of ``docs`` are read. An empty table gives no rows.
    """
    shared_root(docs.sparkSession)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [statistics_of(t) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInPandas(measure, f"doc_id {kind}, statistics array<double>")
    measured = measured.withColumn("held_out", F.coalesce(held_out, F.lit(False))).checkpoint()
    known = labels.where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    trees = fit_quality(measured.where("not held_out").join(known, "doc_id"))

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    found = measured.select("doc_id", "held_out", scored("statistics").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, a fifth of the labels held out."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return score_quality(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
