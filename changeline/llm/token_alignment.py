"""How the tokens of two tokenizers align over whole texts, and how usual each document's alignments are.

A first pass over the documents writes each one's distinct pairs of overlapping
tokens. A minimal perfect hash gives every pair of ids a place in a dense vector.
Tasks count into vectors of their own, which are summed as a tree. A second pass
aligns the documents again and looks their pairs up.
"""

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.session import scratch_path
from changeline.sources.tables import read_table

SPACE = "▁"
# Pairs indexed at once, about 16 bytes each on every task; more pairs take further passes.
PAIRS = 8_000_000
# Characters of text aligned at once; a longer text is aligned alone.
TOGETHER = 1_000_000
# Counts in a piece of a vector, and vectors summed in one step.
PIECE, SUMMED = 1 << 16, 16
# How the byte-level tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligned:
    """The aligned tokens of several texts.

    ``counts`` has one row for each text: its tokens of both kinds, groups and
    links. ``links`` are the overlapping pairs of all texts in order, and
    ``last`` tells where each text's links end.
    """

    def __init__(self, a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], size_b: int) -> None:
        """``a`` and ``b``: the ids of all texts' tokens, the bytes up to each one's end, and each text's tokens."""
        (ids_a, ends_a, n_a), (ids_b, ends_b, n_b) = self.a, self.b = a, b
        at_a, at_b = np.zeros((2, (ends_a[-1] if len(ends_a) else 0) + 1), bool)
        at_a[ends_a], at_b[ends_b] = True, True
        # Tokens of each side that end up to a byte.
        self.up_to = np.cumsum(at_a), np.cumsum(at_b)
        # Every place where either side ends a token closes one overlap.
        ends = np.flatnonzero(at_a | at_b)
        self.links = ids_a[(self.up_to[0] - at_a)[ends]] * size_b + ids_b[(self.up_to[1] - at_b)[ends]]
        self.common = at_a & at_b
        text_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
        self.last = np.cumsum(at_a | at_b)[text_ends]
        groups = np.cumsum(self.common)[text_ends]
        self.counts = np.stack([n_a, n_b, np.diff(groups, prepend=0), np.diff(self.last, prepend=0)], axis=1)

    def of_texts(self, links: np.ndarray) -> Iterator[np.ndarray]:
        """``links`` (one row for each link) split by text."""
        return (links[i:j] for i, j in zip([0, *self.last.tolist()], self.last.tolist()))

    def groups(self, names: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """Each text's ids between common ends, as ``a1,a2|b1;a3|b2``, from the ``names`` of the aligner."""
        (ids_a, ends_a, n_a), (ids_b, ends_b, n_b) = self.a, self.b
        edges = np.concatenate([[0], np.flatnonzero(self.common)])
        group = np.cumsum(self.common) - self.common
        # A token comes after all of its side and, of the other side, those in groups before it (A) or up to its own (B).
        place_a = np.arange(len(ids_a)) + self.up_to[1][edges[group[ends_a]]]
        place_b = np.arange(len(ids_b)) + self.up_to[0][edges[group[ends_b] + 1]]
        texts = np.empty(len(ids_a) + len(ids_b), object)
        for place, ids, ends, marked in ((place_a, ids_a, ends_a, names[0]), (place_b, ids_b, ends_b, names[1])):
            texts[place] = marked[2 * ids + self.common[ends]]
        texts, stops = texts.tolist(), np.cumsum(n_a + n_b).tolist()
        return ["".join(texts[i:j])[:-1] for i, j in zip([0, *stops], stops)]


class Aligner:
    """Aligns texts by a byte-level tokenizer whose ids follow its merge order (A) and a sentencepiece model (B)."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        values, rules = byte_values(), json.loads(byte_tokenizer)
        special = {token["content"] for token in rules["added_tokens"]}
        entries = {token: i for token, i in rules["model"]["vocab"].items() if token not in special}
        ranks = {bytes(map(values.__getitem__, token)): i for token, i in entries.items()}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.size_b = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes_a[list(ranks.values())] = list(map(len, ranks))
        self.sizes = sizes_a, np.array(list(map(len, self.bytes_b)))
        # Each id as text twice: within a group, and at its end.
        self.names = tuple(
            np.array([f"{i}{end}" for i in range(len(sizes)) for end in ("," + mark)], object)
            for sizes, mark in zip(self.sizes, "|;")
        )

    def align(self, texts: list[str | None]) -> Aligned:
        """Align each text after a space; one that a tokenizer does not spell exactly has no tokens."""
        spaced = [" " + text if text else "" for text in texts]
        a = [self.a.encode_ordinary(text) for text in spaced]
        b = [ids if text else [] for ids, text in zip(self.b.encode([text or "" for text in texts], num_threads=1), texts)]
        for i, text in enumerate(spaced):
            if not self.a.decode_bytes(a[i]) == text.encode() == b"".join(map(self.bytes_b.__getitem__, b[i])):
                a[i], b[i] = [], []
        sides = []
        for ids, sizes in zip((a, b), self.sizes):
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, n.sum())
            sides.append((flat, np.cumsum(sizes[flat]), n))
        return Aligned(*sides, self.size_b)

    def runs(self, texts: pd.Series) -> Iterator[tuple[slice, Aligned]]:
        """Align ``texts`` in runs of about TOGETHER characters."""
        run = np.cumsum([len(text or "") for text in texts]) // TOGETHER
        edges = np.flatnonzero(np.diff(run, prepend=-1, append=-1)).tolist()
        for i, j in zip(edges[:-1], edges[1:]):
            yield slice(i, j), self.align(texts.iloc[i:j].tolist())


class PairIndex:
    """A minimal perfect hash of distinct numbers: each has its own place from 0 to their count.

    At every level the numbers left are hashed to twice as many bits. Those
    alone on a bit keep it, and the others go on to the next level. A number's
    place is the count of bits set before its own.
    """

    def __init__(self, numbers: np.ndarray) -> None:
        self.sizes, words, left = [], [], numbers
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            spot = self._spot(left, len(self.sizes), size)
            alone = np.bincount(spot, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            left = left[~alone[spot]]
        self.bits = np.concatenate([*words, np.zeros(1, np.uint64)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        self.numbers = np.zeros(len(numbers), np.int64)
        self.numbers[self._place(numbers)] = numbers

    @staticmethod
    def _spot(numbers: np.ndarray, level: int, size: int) -> np.ndarray:
        code = (numbers.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((code ^ (code >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _place(self, numbers: np.ndarray) -> np.ndarray:
        place, left, start = np.zeros(len(numbers), np.int64), np.arange(len(numbers)), 0
        for level, size in enumerate(self.sizes):
            bit = start + self._spot(numbers[left], level, size)
            word, shift = bit >> 6, (bit & 63).astype(np.uint64)
            found = (self.bits[word] >> shift & np.uint64(1)).astype(bool)
            lower = self.bits[word] & ((np.uint64(1) << shift) - np.uint64(1))
            place[left[found]] = (self.before[word] + np.bitwise_count(lower))[found]
            left, start = left[~found], start + size
        return place

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number, or -1 for one that is not in the index."""
        if not len(self.numbers):
            return np.full(len(numbers), -1)
        place = self._place(numbers)
        return np.where(self.numbers[place] == numbers, place, -1)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """The distinct numbers in the arrays ``pairs``, reduced within each task first."""

    def unique(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            seen = np.union1d(seen, np.concatenate([seen[:0], *batch["pairs"]]))
            if len(seen) > PAIRS:
                yield pd.DataFrame({"pair": seen})
                seen = seen[:0]
        yield pd.DataFrame({"pair": seen})

    return pairs.mapInPandas(unique, "pair long").distinct()


def _count_pairs(pairs: DataFrame, index: PairIndex) -> np.ndarray:
    """How many rows of ``pairs`` hold each number of ``index``, by its place."""
    shared = pairs.sparkSession.sparkContext.broadcast(index)
    schema = "piece int, source int, counts binary"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value.numbers), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                places = shared.value.places(np.concatenate([total[:0], *batch["pairs"].iloc[at : at + 1000]]))
                np.add.at(total, places[places >= 0], 1)
        for piece, at in enumerate(range(0, len(total), PIECE)):
            if total[at : at + PIECE].any():
                counts = total[at : at + PIECE].tobytes()
                yield pd.DataFrame({"piece": [piece], "source": [TaskContext.get().partitionId()], "counts": [counts]})

    def add(key: tuple, vectors: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, np.int64) for v in vectors["counts"])
        return pd.DataFrame({"piece": [key[0]], "source": [key[1]], "counts": [total.tobytes()]})

    vectors, sources = pairs.mapInPandas(count, schema), pairs.rdd.getNumPartitions()
    while sources > 1:
        step = F.expr(f"int(source div {SUMMED})").alias("source")
        vectors, sources = vectors.groupBy("piece", step).applyInPandas(add, schema), -(-sources // SUMMED)
    counts = np.zeros(len(index.numbers), np.int64)
    for row in vectors.toLocalIterator():
        part = np.frombuffer(row.counts, np.int64)
        counts[row.piece * PIECE : row.piece * PIECE + len(part)] = part
    return counts


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """How two tokenizers' tokens align over each whole text of ``docs``.

    ``byte_tokenizer`` is the JSON of a byte-level tokenizer (A) whose ids
    follow its merge order, and ``piece_model`` the content of a sentencepiece
    model file (B) that starts texts with a space. A reads each text after a
    space too. Special tokens are plain text.

    Columns: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups`` between places
    where both end a token; ``n_links``, the pairs of tokens that overlap;
    ``n_best``, the links whose pair of ids stands in as many documents as any
    pair of its A id; ``count_sum``, those documents summed over links; and
    ``groups_sha256``, the hash of all groups as ``a1,a2|b1;a3|b2``.

    One row for each row of ``docs``, repeated rows included. Texts that are null
    or empty, or that one tokenizer does not spell exactly, have zeros and an
    empty ``groups_sha256``. Only doc_id and text are read. An empty table gives
    no rows.
    """
    spark = docs.sparkSession
    tokenizers = spark.sparkContext.broadcast((byte_tokenizer, piece_model))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*tokenizers.value)
        for batch in batches:
            for _, found in aligner.runs(batch["text"]):
                pairs = [np.unique(links) for links in found.of_texts(found.links) if len(links)]
                yield pd.DataFrame({"pairs": pd.Series(pairs, dtype=object)})

    path = scratch_path(spark, "token-pairs")
    docs.select("text").mapInPandas(link, "pairs array<long>").write.parquet(path)
    pairs = spark.read.schema("pairs array<long>").parquet(path)
    distinct = _distinct_pairs(pairs).checkpoint()
    parts = max(1, -(-distinct.count() // PAIRS))
    size_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()

    def look_up(index):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            aligner, (places, values) = Aligner(*tokenizers.value), index.value
            for batch in batches:
                for run, found in aligner.runs(batch["text"]):
                    out = batch.iloc[run].copy()
                    place = places.places(found.links)
                    sums = np.cumsum(np.where((place < 0)[:, None], 0, values[place]), axis=0)
                    sums = np.concatenate([np.zeros((1, 2), np.int64), sums])[found.last]
                    out[COUNTS[:4]] = found.counts
                    out[COUNTS[4:]] += np.diff(sums, axis=0, prepend=0)
                    digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in found.groups(aligner.names)]
                    out["groups_sha256"] = pd.Series(digests, index=out.index, dtype=object)
                    yield out

        return run

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string"
    result = docs.select("doc_id", "text", *[F.lit(0).cast("long").alias(c) for c in COUNTS], F.lit("").alias("groups_sha256"))
    for part in range(parts):
        # All pairs of an A id stand in one part, so its largest count is known there.
        own = distinct.where(F.expr(f"pmod(pair div {size_b}, {parts}) = {part}")).toPandas()["pair"].to_numpy(np.int64)
        index = PairIndex(own)
        counts = _count_pairs(pairs, index)
        ids = index.numbers // size_b
        highest = np.zeros(ids.max(initial=0) + 1, np.int64)
        np.maximum.at(highest, ids, counts)
        # A last row of zeros serves an index without pairs.
        values = np.concatenate([np.stack([counts == highest[ids], counts], axis=1), np.zeros((1, 2))]).astype(np.int64)
        shared = spark.sparkContext.broadcast((index, values))
        result = result.mapInPandas(look_up(shared), schema)
    return result.drop("text")


def token_alignment_from_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Token alignment of all documents, with the tokenizer files in ``folder`` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            return align_tokens(read_table(spark, tables_dir, "documents"), a.read(), b.read())
