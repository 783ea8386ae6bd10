"""Documents whose sets of word shingles are alike, found by a join of parity sketches.

A set's parity sketch flips one bit for each of its shingles, so two sketches
differ in at most as many bits as there are shingles in one set only. Sets of a
size band that are alike enough differ in ``difference`` shingles at most.
Sketches are cut into more blocks than that: two such sets agree on at least
``1 + SPARE`` blocks, and a join on blocks finds them. Blocks without any
shingle say nothing; a set leaves them out unless it has more than ``SPARE``.

Candidates are compared by a short sketch first and then by their whole sets.
The first pass compares each set with the one it shares most blocks with, which
joins large groups of near copies by few comparisons. The second compares all
other pairs that share a block and are not yet in one component.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.components import connected_components
from changeline.session import shared_root
from changeline.sources.tables import read_table

SHINGLE_WORDS = 4
# Sets are linked if 100 times their intersection reaches this many times their union.
PERCENT = 85
BAND_RATIO = 1.4
SPARE = 2
# Bits of the short sketch, and members of a block that one task compares with each other.
SHORT_BITS = 1024
TILE = 1024
# Rows of two or three short columns that a join may broadcast.
BROADCAST_ROWS = 1_000_000
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(30))) * _MIX[1]
    codes = (codes ^ (codes >> np.uint64(27))) * _MIX[2]
    return codes ^ (codes >> np.uint64(31))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of one text.

    A text of fewer words has its whole sequence as its only shingle, and a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(shingle_words, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total * _MIX[0] + codes[i : len(codes) - size + 1 + i])
    return np.unique(total)


def most_different(smaller: float, percent: int = PERCENT) -> int:
    """Shingles in one set only, at most, for two linked sets whose smaller one has ``smaller`` shingles."""
    return int(smaller * (100 - percent) / percent)


def bands_of(size: int, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Size bands in which a set of ``size`` shingles meets others, each with its largest difference.

    A band holds sets from its lower edge up to the largest partner of its upper edge.
    """
    found, band = [], 0
    while (upper := int(BAND_RATIO ** (band + 1))) * 100 < size * percent:
        band += 1
    while int(BAND_RATIO**band) <= size:
        found.append((band, most_different(int(BAND_RATIO ** (band + 1)), percent)))
        band += 1
    return found


def block_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """A hash of each sketch block of one set, in every size band it belongs to."""
    keys = []
    for band, difference in bands_of(len(shingles), percent):
        spare = SPARE + difference // 16
        blocks = np.uint64(difference + 1 + spare)
        place = (shingles >> np.uint64(32)) % blocks
        order = np.argsort(place, kind="stable")
        filled, starts = np.unique(place[order], return_index=True)
        # A block's flipped bits are told by the sum modulo 2 of its shingles' hashes.
        parity = np.bitwise_xor.reduceat(shingles[order], starts)
        if int(blocks) - len(filled) > spare:
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), filled)
            filled, parity = np.concatenate([filled, empty]), np.concatenate([parity, np.zeros(len(empty), np.uint64)])
        keys.append(_mixed(parity + _mixed(filled + np.uint64(band << 40))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def short_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each of SHORT_BITS bits."""
    flips = np.bincount((shingles % np.uint64(SHORT_BITS)).astype(np.int64), minlength=SHORT_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _sketched(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                sets = [shingle_set(t, shingle_words) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "n": [len(s) for s in sets],
                    "digest": pd.Series([xxhash.xxh128_digest(s.tobytes()) for s in sets], dtype=object),
                    "sketch": pd.Series([short_sketch(s) for s in sets], dtype=object),
                    "keys": pd.Series([block_keys(s, percent).astype(np.int64) for s in sets], dtype=object),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, digest binary, sketch binary, keys array<long>"
    return docs.select("doc_id", "text").mapInPandas(sketch, schema)


def _shared_blocks(blocks: DataFrame) -> DataFrame:
    """The rows of ``blocks`` (key, node) whose key others have too, with the smallest node of the key as ``hub``.

    Keys are read in order, so a key of any number of rows needs no memory.
    """

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last row waits for the next batch, which may hold more rows of its key.
        held, joined = np.zeros((3, 0), np.int64), False
        for batch in batches:
            key = np.concatenate([held[0], batch["key"].to_numpy()])
            node = np.concatenate([held[1], batch["node"].to_numpy()])
            if not len(key):
                continue
            goes_on = np.concatenate([[False], key[1:] == key[:-1]])
            start = np.maximum.accumulate(np.where(goes_on, 0, np.arange(len(key))))
            hub = node[start]
            if held.size:
                hub[start == 0] = held[2]
            with_more = np.concatenate([goes_on[1:], [False]])
            goes_on[0] = joined
            keep = (goes_on | with_more)[:-1]
            yield pd.DataFrame({"key": key[:-1][keep], "node": node[:-1][keep], "hub": hub[:-1][keep]})
            held, joined = np.array([[key[-1]], [node[-1]], [hub[-1]]]), bool(goes_on[-1])
        if joined:
            yield pd.DataFrame(held.T, columns=["key", "node", "hub"])

    ordered = blocks.repartition("key").sortWithinPartitions("key", "node")
    return ordered.mapInPandas(shared, "key long, node long, hub long")


def _bits_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)


def _words(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, SHORT_BITS // 64)


def _may_link(n_a: np.ndarray, n_b: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes, with sketches so many bits apart, can be alike enough."""
    shared = (n_a + n_b - np.maximum(apart, np.abs(n_a - n_b))) / 2
    return 100 * shared >= percent * (n_a + n_b - shared)


def _tiles(members: DataFrame) -> DataFrame:
    """``members`` (key, node, label, n, sketch), each once for every pair of tiles of its key that it is in."""
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    own = members.join(sizes, "key").withColumn("own", F.expr("int(pmod(xxhash64(node), tiles))"))
    pairs = own.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    task = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return pairs.select(task.alias("task"), "node", "label", "n", "sketch")


def _pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that share a block, may be linked, and have different labels."""

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        task, node, label = (rows[c].to_numpy() for c in ("task", "node", "label"))
        n, sketches = rows["n"].to_numpy(), _words(rows["sketch"])
        left = np.searchsorted(task, task, side="right") - np.arange(len(task))
        step, at = 1, np.flatnonzero(left > 1)
        while len(at):
            new = at[label[at] != label[at + step]]
            ok = _may_link(n[new], n[new + step], _bits_apart(sketches[new], sketches[new + step]), percent)
            a, b = node[new[ok]], node[new[ok] + step]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
            step += 1
            at = at[left[at] > step]

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            task = rest["task"].to_numpy()
            done = int(np.argmax(task == task[-1])) if len(task) else 0
            if done:
                yield from compare(rest.iloc[:done])
                rest = rest.iloc[done:]
        if rest is not None and len(rest):
            yield from compare(rest)

    return _tiles(members).repartition("task").sortWithinPartitions("task").mapInPandas(pairs, "a long, b long").distinct()


def _if_small(table: DataFrame) -> DataFrame:
    """``table``, already written, marked for a broadcast if it has few rows; otherwise a join shuffles it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets are alike enough.

    Sets are made again from the texts of ``docs``. Rows that share a doc_id are
    told apart by the digest of their set.
    """

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t, shingle_words) for t in batch["text"]]
            own = [xxhash.xxh128_digest(s.tobytes()) == d for s, d in zip(found, batch["digest"])]
            shingles = pd.Series([s.astype(np.int64) for s in found], dtype=object)
            yield pd.DataFrame({"node": batch["node"].to_numpy(), "shingles": shingles})[own]

    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.select("node", F.col("doc_id").alias("id"), "digest").join(ends, "node").checkpoint()
    texts = docs.select("doc_id", "text").join(_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("id")))
    known = texts.select("node", "digest", "text").mapInPandas(sets, "node long, shingles array<long>")
    known = known.dropDuplicates(["node"])
    both = pairs.join(known.toDF("a", "of_a"), "a").join(known.toDF("b", "of_b"), "b")
    both = both.withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    alike = 100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared"))
    return both.where(alike).select("a", "b").checkpoint()


def _links(docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the same nodes as all pairs of sets that are alike enough."""
    shared = _shared_blocks(nodes.select(F.explode("keys").alias("key"), "node")).checkpoint()
    faces = nodes.select("node", "n", "sketch")

    @F.pandas_udf("boolean")
    def may_link(n_a: pd.Series, n_b: pd.Series, of_a: pd.Series, of_b: pd.Series) -> pd.Series:
        apart = _bits_apart(_words(of_a), _words(of_b))
        return pd.Series(_may_link(n_a.to_numpy(), n_b.to_numpy(), apart, percent))

    hubs = shared.where("node != hub").groupBy(F.col("hub").alias("a"), F.col("node").alias("b")).count()
    hubs = hubs.join(faces.toDF("a", "n_a", "of_a"), "a").join(faces.toDF("b", "n_b", "of_b"), "b")
    hubs = hubs.where(may_link("n_a", "n_b", "of_a", "of_b")).groupBy("b").agg(F.max_by("a", "count").alias("a"))
    links = _verified(hubs.select("a", "b"), nodes, docs, shingle_words, percent)

    labels = connected_components(links).withColumnRenamed("component", "label")
    members = shared.select("key", "node").join(labels, "node", "left")
    members = members.withColumn("label", F.coalesce("label", "node")).checkpoint()
    open_keys = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    members = members.join(open_keys.where("low != high").select("key"), "key").join(faces, "node")
    return links.unionByName(_verified(_pairs_apart(members, percent), nodes, docs, shingle_words, percent))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    A component holds all documents that links join, directly or through others;
    its id is its smallest doc_id. Two documents link if their sets of distinct
    shingles share at least ``percent`` percent of their union. Words are compared
    with A-Z in lower case.

    One row for each row of ``docs``, repeated rows included. Texts that are null,
    empty or white space have no shingles and link with nothing: their component
    is their own doc_id. A null doc_id is no component's id unless all doc_ids in
    the component are null. Only doc_id and text are read. An empty table gives no
    rows. Shingles are told apart by 64-bit hashes.
    """
    shared_root(docs.sparkSession)
    prints = _sketched(docs, shingle_words, percent)
    # Rows are numbered once they are written, so numbers stay when tasks run again.
    prints = prints.checkpoint().withColumn("row", F.monotonically_increasing_id())
    classes = prints.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"))
    classes = classes.checkpoint()
    nodes = prints.join(_if_small(classes.select(F.col("node").alias("row"))), "row").withColumnRenamed("row", "node")
    parts = connected_components(_links(docs, nodes, shingle_words, percent))
    parts = classes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = parts.join(ids, "component").select("digest", "component_id")
    linked = prints.where("n > 0").select("doc_id", "n", "digest").join(labels, "digest")
    alone = prints.where("n = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("n").alias("n_shingles"), "component_id"]
    return linked.select(*columns).unionByName(alone.select(*columns))


def similar_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents with similar shingle sets, over all documents."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
