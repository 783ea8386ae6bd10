"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

Two fingerprints within ``max_bits`` (k) differing bits agree on at least one
of k + 1 blocks of bits. For each block, fingerprints are rotated so that it
leads and sorted by Gray rank, which puts those that share it side by side: the
shared block is their top node. Below it, runs of fingerprints form nodes that
hold the bit pattern all of them share. A pair of nodes whose shared patterns
already differ in more than k bits is pruned as a whole.

A top node of more than ``NODE_LIMIT`` fingerprints would be too much for one
task. Its members take another exact way: fingerprints within two bits reach a
common value by one flip each, so they meet on that value, at most 65 in one
place.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.components import connected_components
from changeline.session import shared_root
from changeline.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
NODE_LIMIT = 4096
LEAF = 32


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - size].tolist()]
    counts, total, step = np.zeros(BITS, np.int64), len(starts), 1 << 15
    stops = (ends[size - 1 :] - 1).tolist()
    for at in range(0, total, step):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + step], stops[at : at + step])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``: the SimHash of its text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).astype(np.int64))

    return docs.withColumn("fingerprint", of("text"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of ``codes`` (sorted by Gray rank) within ``max_bits``, each member of a run linked.

    Nodes are built bottom up, two children to a parent. The search walks down
    pairs of nodes from the root and drops each pair whose shared bits differ
    too much.
    """
    all_ones, none = np.uint64(2**64 - 1), np.uint64(0)
    # An unused leaf place repeats the last code, so it never widens a node.
    leaves = 1 << max(0, int(np.ceil(np.log2(max(1, len(codes) / LEAF)))))
    padded = np.concatenate([codes, np.full(leaves * LEAF - len(codes), codes[-1])]).reshape(leaves, LEAF)
    ones, zeros = np.bitwise_and.reduce(padded, axis=1), np.bitwise_and.reduce(~padded, axis=1)
    levels = [(ones, zeros)]
    while len(levels[0][0]) > 1:
        ones, zeros = levels[0]
        levels.insert(0, (ones[::2] & ones[1::2], zeros[::2] & zeros[1::2]))
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for depth, (ones, zeros) in enumerate(levels):
        if depth:
            a, b = (np.concatenate(x) for x in ((2 * a, 2 * a, 2 * a + 1, 2 * a + 1), (2 * b, 2 * b + 1, 2 * b, 2 * b + 1)))
            a, b = a[a <= b], b[a <= b]
        apart = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
        a, b = a[apart <= max_bits], b[apart <= max_bits]
    found = []
    for at in range(0, len(a), 1024):
        x, y = a[at : at + 1024], b[at : at + 1024]
        near = np.bitwise_count(padded[x][:, :, None] ^ padded[y][:, None, :]) <= max_bits
        pair, i, j = np.nonzero(near)
        i, j = x[pair] * LEAF + i, y[pair] * LEAF + j
        found.append(np.stack([i, j])[:, (i < j) & (j < len(codes))])
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _spanning(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each position the smallest one it is linked to through the given pairs."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def _index_links(max_bits: int):
    """A function that links the fingerprints of each top node, over partitions sorted by top node."""

    def links_of(codes: np.ndarray, top: np.ndarray) -> pd.DataFrame:
        edges = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1], [True]]))
        out = []
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first < 2:
                continue
            run = codes[first:last]
            run = run[np.argsort(gray_rank(run), kind="stable")]
            root = _spanning(*near_pairs(run, max_bits), len(run))
            joined = root != np.arange(len(run))
            out.append(np.stack([run[joined], run[root[joined]]]))
        pairs = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.uint64)
        return pd.DataFrame({"a": pairs[0].astype(np.int64), "b": pairs[1].astype(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            top = rest["top"].to_numpy()
            # The last top node may go on in the next batch; it holds NODE_LIMIT rows at most.
            done = int(np.searchsorted(top, top[-1])) if len(top) else 0
            yield links_of(rest["code"].to_numpy()[:done].astype(np.uint64), top[:done])
            rest = rest.iloc[done:]
        if rest is not None and len(rest):
            yield links_of(rest["code"].to_numpy().astype(np.uint64), rest["top"].to_numpy())

    return run


def _meet_halfway(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links between ``codes`` within ``max_bits`` (1 or 2) bits, through the values one flip away from each.

    Codes that meet on a value differ from it in one bit at most, so any two of
    them are within two bits. Within one bit, they only link to the value itself.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {i})") for i in range(BITS)])
    around = codes.select("code", F.explode(F.transform(flips, lambda f: F.col("code").bitwiseXOR(f))).alias("value"))
    met = around.groupBy("value").agg(F.sort_array(F.collect_list("code")).alias("codes")).where("size(codes) > 1")
    centre = F.col("codes")[0] if max_bits == 2 else F.col("value")
    met = met.withColumn("b", centre).where(F.array_contains("codes", F.col("b")))
    return met.select(F.explode(F.array_remove("codes", F.col("b"))).alias("a"), "b")


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that join every two distinct fingerprints in ``code`` within ``max_bits`` bits (2 at most).

    Each pair is linked directly or through others that are as close, so
    connected components of the links equal those of all pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    shared_root(codes.sparkSession)
    codes = codes.distinct().checkpoint()
    blocks = max_bits + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def top(i: int) -> Column:
        mask = ((1 << (edges[i + 1] - edges[i])) - 1) << edges[i]
        mask = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        return F.struct(F.lit(i).alias("block"), F.col("code").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))

    nodes = codes.select("code", F.explode(F.array(*[top(i) for i in range(blocks)])).alias("node"))
    nodes = nodes.select("code", "node.block", "node.bits")
    sizes = nodes.groupBy("block", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = nodes.join(sizes, ["block", "bits"]).checkpoint()
    small = shared.where(F.col("n") <= node_limit).withColumn("top", F.xxhash64("block", "bits"))
    small = small.repartition("top").sortWithinPartitions("top").select("code", "top")
    found = small.mapInPandas(_index_links(max_bits), "a long, b long")
    large = shared.where(F.col("n") > node_limit).select("code").distinct()
    return found.unionByName(_meet_halfway(large, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    A component holds all documents that near fingerprints join, directly or
    through others; its id is its smallest doc_id. One row for each row of
    ``docs``. Null and empty texts and texts of white space have fingerprint
    zero and are linked like any other. A null doc_id is never a component's id
    unless all of its doc_ids are null. Only doc_id and text are read. An empty
    table gives no rows.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = link_fingerprints(prints.select(F.col("fingerprint").alias("code")), max_bits)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = least.join(parts, "fingerprint", "left")
    classes = classes.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(ids, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(labels, "fingerprint").select("doc_id", digits, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest doc_id.

    All columns come back unchanged. Different texts that share a doc_id are told
    apart by their hash; rows that repeat both doc_id and text stay together.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("text"))
    known = near_duplicates(docs.select(own.alias("doc_id"), "text"), shingle_words, max_bits)
    first = known.where("doc_id = component_id").select(F.col("doc_id").alias("first_of_component")).distinct()
    return docs.join(first, own == F.col("first_of_component"), "left_semi")


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
