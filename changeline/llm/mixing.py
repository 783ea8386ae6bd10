"""Mixing sources to target weights by fitting whole documents to each source's word budget.

A source is taken in full as often as its budget allows. What remains is a
subset-sum problem on the histogram of document lengths, not on documents:
every length gives its even share, and a bounded knapsack spends what is left
of the budget. Seeded hashes then pick that many documents of each length, so
reruns agree and no group is sorted in one task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeline.llm.text import words_of
from changeline.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SLICES = 256
# Words freed for the knapsack to spend; its table holds at most twice as many.
KNAPSACK_WORDS = 1 << 16


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come near ``budget``.

    Every length gives its even share, the longest first, and each makes good
    what rounding left open before it. One document of each length then goes
    back, and a bounded knapsack spends the words so freed as fully as it can.
    """
    lengths, counts = lengths.astype(np.int64), counts.astype(np.int64)
    total = int((lengths * counts).sum())
    take = counts * 0
    if total <= 0 or budget <= 0:
        return take
    if budget >= total:
        return counts.copy()
    order = [i for i in np.argsort(-lengths) if lengths[i]]
    rest, due = int(budget), 0.0
    for i in order:
        due += int(lengths[i] * counts[i]) * (budget / total)
        share = round((due - (budget - rest)) / int(lengths[i]))
        take[i] = max(0, min(share, int(counts[i]), rest // int(lengths[i])))
        rest -= int(take[i] * lengths[i])
    freed = 0
    for i in reversed(order):
        if freed + lengths[i] > KNAPSACK_WORDS:
            break
        if take[i]:
            take[i], freed = take[i] - 1, freed + int(lengths[i])
    take += _fill(lengths, counts - take, rest + freed)
    gap, spare = int(budget - (lengths * take).sum()), np.flatnonzero((take < counts) & (lengths > 0))
    nearest = spare[np.argmin(lengths[spare])]
    if abs(gap - lengths[nearest]) < gap:
        take[nearest] += 1
    return take


def _fill(lengths: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: of ``spare`` documents of each length, those with the most words within ``budget``."""
    spare = np.where((lengths > 0) & (lengths <= budget), spare, 0)
    if (lengths * spare).sum() <= budget:
        return spare
    reached, came_by, steps = np.zeros(budget + 1, bool), np.full(budget + 1, -1), []
    reached[0] = True
    for i in np.argsort(-lengths):
        left, step = min(int(spare[i]), budget // max(1, int(lengths[i]))), 1
        while left > 0 and not reached[budget]:
            n = min(step, left)
            words = n * int(lengths[i])
            if words <= budget:
                new = np.zeros(budget + 1, bool)
                new[words:] = reached[: budget + 1 - words]
                new &= ~reached
                reached |= new
                came_by[new] = len(steps)
                steps.append((i, n))
            left, step = left - n, step * 2
    take, at = spare * 0, int(np.flatnonzero(reached)[-1])
    while at:
        i, n = steps[came_by[at]]
        take[i] += n
        at -= n * int(lengths[i])
    return take


def _targets(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target``: each source's weighted share of all words, at most MOST_REPEATS times its own.

    Sources are capped in the order in which they fill up; what they cannot
    take is shared by weight among the others.
    """
    by_name = Window.orderBy(F.col("key") == "", "key")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = (F.col("source_size") * MOST_REPEATS).cast("double")
    fills = Window.orderBy("fill", "key")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = sources.withColumns({"weight": weight, "limit": limit}).withColumn("fill", F.col("limit") / F.col("weight"))
    found = found.withColumn("level", level).withColumn("open", F.when(F.col("fill") > F.col("level"), F.col("level")))
    # All sources that stay below their limit share the level of the first of them.
    first_open = F.min(F.when(F.col("open").isNotNull(), F.struct("fill", "key", "open"))).over(everything)["open"]
    target = F.when(F.col("open").isNull(), F.col("limit")).otherwise(F.col("weight") * first_open)
    return found.select("key", "source_size", target.alias("target"))


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """The take of each length for one source's histogram."""
    size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    full = min(MOST_REPEATS, int(target // size)) if size else 0
    take = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), round(target - full * size))
    return pd.DataFrame({"key": lengths["key"], "size": lengths["size"], "full": full, "take": take})


def mix_sources(
    docs: DataFrame, columns: list[str], weights: tuple[int, ...] = WEIGHTS, seed: int = 42
) -> DataFrame:
    """How often each document is taken so that each source comes near its target share of words.

    Sources in code point order, null last, weigh ``weights``, repeating. Returns
    one row for each row of ``docs``: ``row`` (a struct of ``columns``),
    ``size`` in words, ``source_size``, ``target``, ``times`` and ``taken``
    (times x size). A null text has no words; documents without words are never
    taken. Equal documents are told apart by their place in the seeded order, and
    which of two rows that repeat one doc_id comes first does not matter. An
    empty table gives no rows.
    """
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source")))
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        key.alias("key"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"),
        order.alias("order"),
        F.pmod(order, F.lit(SLICES)).alias("slice"),
    )
    cells = sized.groupBy("key", "size", "slice").agg(F.count("*").alias("n"))
    lengths = cells.groupBy("key", "size").agg(F.sum("n").alias("n"))
    sources = _targets(lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights)
    plan = lengths.join(sources, "key").groupBy("key").applyInPandas(
        _fit_source, "key string, size long, full long, take long"
    )
    earlier = Window.partitionBy("key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    cells = cells.join(plan, ["key", "size"]).join(sources, "key").drop("n")
    place = F.row_number().over(Window.partitionBy("key", "size", "slice").orderBy("order"))
    times = F.col("full") + F.when(F.col("before") + F.col("place") <= F.col("take"), 1).otherwise(0)
    mixed = sized.join(cells, ["key", "size", "slice"]).withColumn("place", place)
    mixed = mixed.withColumn("times", F.when(F.col("size") > 0, times).otherwise(0).cast("int"))
    return mixed.select("row", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns unchanged."""
    mixed = mix_sources(docs, docs.columns).where("times > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def source_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of each of all documents."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "times")
