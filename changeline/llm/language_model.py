"""Score texts with a hashed maximum-entropy language model.

Every word has a path of classes. Frequent words have one of their own, all
others one from the hash of the whole word. The probability of a word is the
product of the probabilities of its steps, each a softmax over 32 choices in the
context: the word before, the two words before, and the second and the third word
before by themselves, each hashed with the place on the path into a table of
weights. Words that share a whole path share its probability by frequency, so
every word of any corpus has one. Table and paths grow with the number of distinct
words.

Word counts are exact and cover the whole training corpus; they are joined to
the texts by word, save for the most frequent ones, whose number is bounded.
Trainers each stream over their own part of the corpus; what they learn is merged
in a tree after every round.
"""

import re
from collections.abc import Callable, Iterator
from math import log2
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.session import shared_root
from changeline.sources.tables import read_table

WIDTH = 32
# Of the first choices on a path, this many lead to frequent words and the others to all other words.
FREQUENT_CLASSES = 16
FREQUENT_WORDS = FREQUENT_CLASSES * WIDTH
# Every task holds the counts of words that make up more than one in so many; there are never more of them than
# this number. Rarer words are joined.
KNOWN_SHARE = 500_000
ROUNDS = 2
STEP_WORDS = 4096
# So many rows of scores stay in a processor's own cache.
CACHED_ROWS = 1024
RATE = 0.2
# Weights are whole numbers of such parts, of at most LIMIT, so that the sum of four of them fits 16 bits.
PARTS, LIMIT = 1024, 8191
# The exponential of every sum of weights, by its 16 bits: looking one up takes less time than computing it.
EXP = np.exp(np.arange(1 << 16, dtype=np.uint16).view(np.int16) / PARTS).astype(np.float32)
# Random numbers made at once, and how many blocks of draws take theirs from them, each from another place.
NOISE, NOISE_BLOCKS = 1 << 18, 256
# Squared slopes that every weight starts with: weights that are seldom used stay small.
CALM = 10
BLOCKS = 16
# Input partitions for each trainer, and models merged in one task.
TRAINER_PARTITIONS, MERGED_AT_ONCE = 2, 64
END = b""
START = FREQUENT_WORDS
BACK = 3
MIX, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
# Texts that are numbered at once, and texts whose words are looked up at once.
STREAM_TEXTS, COUNTED_TEXTS = 256, 1024
# Bytes of text whose words are hashed at once.
PIECE = 1 << 14
SPACE = re.compile(rb"\s")
# White space is 0, and A-Z are as a-z.
CODES = np.array([0 if SPACE.match(bytes([b])) else bytes([b]).lower()[0] + 1 for b in range(256)], np.uint64)


def tokens_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, then one end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


# Words are hashed as polynomials of their bytes, all words of a piece of text at once.
POWERS, INVERSES = _powers(int(MIX), 2 * PIECE), _powers(pow(int(MIX), -1, 1 << 64), 2 * PIECE)


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``data`` start, and their hashes of 62 bits with A-Z in lower case."""
    codes, n = CODES.take(np.frombuffer(data, np.uint8)), len(data)
    powers, inverses = (POWERS, INVERSES) if n <= 2 * PIECE else (_powers(int(MIX), n), _powers(int(INVERSES[1]), n))
    edges = np.flatnonzero(np.diff(codes > 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.multiply(codes, powers[:n], out=codes), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    for factor in (STEP, MIX):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * factor
    return starts, ((hashes ^ (hashes >> np.uint64(32))) >> np.uint64(2)).astype(np.int64)


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_hash_piece`, for any length: in pieces that end at white space."""
    found, at = [], 0
    while at < len(data) or not found:
        space = SPACE.search(data, at + PIECE)
        end = space.start() if space else len(data)
        starts, hashes = _hash_piece(data[at:end])
        found.append((starts + at, hashes))
        at = end
    return tuple(map(np.concatenate, zip(*found)))


class WordIds:
    """Numbers of words: their rank for the frequent ones, a hash above all ranks for any other."""

    def __init__(self, frequent: dict[bytes, int]) -> None:
        words = [word for word in frequent if word != END]
        hashes = hash_words(b"\n".join(words))[1]
        order = np.argsort(hashes)
        # The last entry is above all hashes, so that every search ends at an entry.
        self.hashes = np.append(hashes[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.array([frequent[word] for word in words], np.int64)[order], 0)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[at] == hashes, self.ranks[at], hashes + (START + 1))

    def __getitem__(self, word: bytes) -> int:
        return int(self.of(hash_words(word)[1])[0]) if word else 0


def path_steps(ids: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each step on the paths of words: which words take it, where they stand, and what they choose."""
    rare, hashes = ids > START, ids - START - 1
    # Both numbers are powers of two, so a remainder is the low bits, which take less time.
    node = np.where(rare, FREQUENT_CLASSES + (hashes & (FREQUENT_CLASSES - 1)), ids // WIDTH)
    choice = np.where(rare, hashes >> 4, ids) & (WIDTH - 1)
    every = np.arange(len(ids))
    yield every, np.zeros(len(ids), np.int64), node
    yield every, node, choice
    left = np.flatnonzero(rare)
    node, hashes, choice = node[left], hashes[left] >> 9, choice[left]
    for _ in range(depth - 2):
        node, choice, hashes = node * WIDTH + choice, hashes & (WIDTH - 1), hashes >> 5
        yield left, node, choice


def leaf_of(ids: np.ndarray, depth: int) -> np.ndarray:
    """The end of each word's path; a frequent word is alone at its own."""
    leaves = ids * WIDTH ** (depth - 2)
    *_, (rare, node, choice) = path_steps(ids, depth)
    leaves[rare] = node * WIDTH + choice
    return leaves


class Weights(NamedTuple):
    """What is learned (in PARTS), by hashed context and place, and the log shares of all choices by word counts alone."""

    table: np.ndarray
    priors: list[np.ndarray]


def contexts(ids: np.ndarray) -> np.ndarray:
    """Keys of the contexts at each place of ``ids``: the three words before, each by itself, and the last two together."""
    ids = ids.astype(np.uint64)
    back = [np.concatenate([np.full(k, START, np.uint64), ids[:-k]])[: len(ids)] for k in range(1, BACK + 1)]
    # The two highest bits, which no word's number needs, say how far back a single word stands.
    single = [words + np.uint64(k << 62) for k, words in enumerate(back, 1)]
    keys = np.stack([*single, back[0] * STEP + back[1]]) * MIX
    return keys ^ (keys >> np.uint64(29))


def _rows(keys: np.ndarray, node: np.ndarray, step: int, size: int) -> np.ndarray:
    place = (node + (step << 40)).astype(np.uint64) * STEP
    return ((keys + place) * MIX >> np.uint64(65 - size.bit_length())).astype(np.int64)


Reader = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _steps(table: np.ndarray, priors: list[np.ndarray], keys: np.ndarray, ids: np.ndarray, read: Reader):
    """For each step: the words that take it, their rows of the table, their choice, and what ``read`` makes of the weights.

    ``read`` gets the sums of weights and the priors of all choices, and the words' own choices, for some of the
    words at a time.
    """
    for step, (which, node, choice) in enumerate(path_steps(ids, len(priors))):
        rows = _rows(keys if len(which) == len(ids) else keys.take(which, axis=1), node, step, len(table))
        found = []
        for at in range(0, len(which), CACHED_ROWS):
            part = slice(at, at + CACHED_ROWS)
            # No place is out of range; in this mode numpy takes rows without a copy between.
            total = table.take(rows[0, part], axis=0, mode="clip")
            for r in rows[1:, part]:
                total += table.take(r, axis=0, mode="clip")
            prior = priors[step].take(node[part], axis=0, mode="clip") if step else priors[0]
            found.append(read(total, prior, choice[part]))
        yield which, rows, choice, np.concatenate(found) if found else np.zeros(0, np.int64)


def _noise(rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Blocks of Gumbel noise in PARTS, one number for each choice of CACHED_ROWS words."""
    size = CACHED_ROWS * WIDTH
    while True:
        pool = rng.standard_exponential(NOISE, np.float32)
        # The smallest number that can come up is zero, which has no logarithm.
        np.log(np.maximum(pool, np.float32(1e-30), out=pool), out=pool)
        pool *= np.float32(-PARTS)
        for at in rng.integers(0, NOISE - size, NOISE_BLOCKS, endpoint=True):
            yield pool[at : at + size].reshape(CACHED_ROWS, WIDTH)


def drawer(rng: np.random.Generator) -> Reader:
    """Draws one choice for each row of scores, in PARTS, with the probability that its softmax gives.

    The highest score with Gumbel noise is such a draw. It needs no exponentials and no running sums.
    """
    noise = _noise(rng)
    return lambda total, prior, _: np.add(total + prior, next(noise)[: len(total)]).argmax(axis=1)


def train_on(weights: Weights, batches: Iterator[np.ndarray], seed: int = 42) -> tuple[np.ndarray, np.ndarray, int]:
    """Adagrad steps over streams of word numbers: the new table, the slopes' squared sums, and the words seen.

    The model's side of the gradient is one draw from its distribution for each
    choice. Its mean is the exact gradient, at the cost of two cells instead of a
    whole row for each context. Changes are rounded up or down at random, so that
    small ones count in the mean.
    """
    # Arrays from another process have a copy of numpy's type object, with which np.add.at takes 20 times as long.
    table, priors = weights.table.astype(np.int16), [prior * np.float32(PARTS) for prior in weights.priors]
    seen = np.full(table.size, CALM, np.float32)
    cells, rng, words = table.reshape(-1), np.random.default_rng(seed), 0
    draw = drawer(rng)
    for stream in batches:
        real, keys = np.flatnonzero(stream != START), contexts(stream)
        for at in range(0, len(real), STEP_WORDS):
            part = real[at : at + STEP_WORDS]
            for _, rows, choice, drawn in _steps(table, priors, keys.take(part, axis=1), stream[part], draw):
                off = np.flatnonzero(drawn != choice)
                rows = rows.take(off, axis=1) * WIDTH
                for add, chosen in ((np.add, choice), (np.subtract, drawn)):
                    used = (rows + chosen[off]).ravel()
                    np.add.at(seen, used, np.float32(1))
                    change = seen.take(used, mode="clip")
                    np.divide(np.float32(RATE * PARTS), np.sqrt(change, out=change), out=change)
                    change += rng.random(len(used), np.float32)
                    add.at(cells, used, change.astype(np.int16))
            words += len(part)
        np.clip(cells, -LIMIT, LIMIT, out=cells)
    return table, seen.reshape(table.shape) - CALM, words


def _stream(texts: list[str | None], number: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of several texts in a row, and where each text begins.

    Starts stand in front of each text, so that contexts never cross texts, and an end after it.
    """
    data = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    starts, hashes = hash_words(b"\n".join(data))
    # The place of every text's first byte, then that of every text's first word.
    first = np.cumsum([0, *(len(text) + 1 for text in data)])
    words = np.searchsorted(starts, first)
    begins = words + np.arange(len(words)) * (BACK + 1)
    out = np.full(begins[-1], START, np.int64)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(data)) * (BACK + 1) + BACK, np.diff(words))] = number.of(hashes)
    out[begins[1:] - 1] = 0
    return out, begins[:-1]


def _streams(texts: list[str | None], number: WordIds) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (_stream(texts[at : at + STREAM_TEXTS], number) for at in range(0, len(texts), STREAM_TEXTS))


def _split(texts: pa.Array) -> pa.ListArray:
    """The words of each text with A-Z in lower case, and empty ones where white space begins or ends a text."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its exact count ``n`` over all texts, one end for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.list_flatten(_split(batch.column(0)))
            found = words.filter(pc.not_equal(words, "")).value_counts()
            counts = [(found.field("values"), found.field("counts")), (pa.array([""], words.type), pa.array([len(batch)]))]
            for word, n in counts:
                yield pa.RecordBatch.from_arrays([word.cast(pa.binary()), n.cast(pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class LanguageModel(NamedTuple):
    """A trained model: its weights, the counts of known words, the frequent words, and the corpus totals."""

    weights: Weights
    known: dict[bytes, int]
    ids: dict[bytes, int]
    leaf_sizes: np.ndarray
    n_words: int
    n_distinct: int


def model_size(n_distinct: int) -> tuple[int, int]:
    """Rows of the weight table and steps of a path for a number of distinct words.

    Every task holds the table, so its rows grow with the root of that number, up to 65,536 (8 MB).
    """
    return 1 << min(max(int(log2(n_distinct + 1) / 2) + 7, 10), 16), 3 if n_distinct < 1 << 24 else 4


def _leaf_sizes(counts: DataFrame, known: dict[bytes, int], ids: dict[bytes, int], depth: int) -> np.ndarray:
    """At the end of every path: the counts of its words, one more for each, and one for words never seen."""
    tails = FREQUENT_CLASSES * WIDTH ** (depth - 1)

    def by_low_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # All digits of a path lie in this many low bits of the hash, so there are never more groups than paths.
        found = np.zeros(tails, np.int64)
        for batch in batches:
            np.add.at(found, hash_words(b"\n".join(batch["word"]))[1] % tails, batch["n"].to_numpy() + 1)
        low = np.flatnonzero(found)
        yield pd.DataFrame({"low": low, "n": found[low]})

    found = counts.where(F.length("word") > 0).mapInPandas(by_low_bits, "low long, n long")
    found = found.groupBy("low").agg(F.sum("n").alias("n")).toPandas()
    sizes = np.zeros(WIDTH**depth)
    sizes[tails:] = 1
    sizes[leaf_of(found["low"].to_numpy(np.int64) + START + 1, depth)] += found["n"].to_numpy()
    for word, i in ids.items():
        if word in known and word != END:
            sizes[leaf_of(np.array([WordIds({})[word]]), depth)] -= known[word] + 1
        sizes[i * WIDTH ** (depth - 2)] = known.get(word, 0) + 1
    return sizes


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    """One change of a block of weights from several, each cell by how much every trainer saw of it."""
    total = weight = 0
    for change, seen in zip(parts["change"], parts["seen"]):
        seen = np.frombuffer(seen, np.float16).astype(np.float32)
        total, weight = total + np.frombuffer(change, np.float16) * seen, weight + seen
    change = (total / np.maximum(weight, 1e-9)).astype(np.float16)
    first = parts[["block", "trainer"]].iloc[:1].reset_index(drop=True)
    return first.assign(change=[change.tobytes()], seen=[weight.astype(np.float16).tobytes()])


def fit_language_model(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Train on all texts of ``docs``, whose word counts are ``counts``."""
    spark = docs.sparkSession
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    top = counts.where((F.col("n") * KNOWN_SHARE > (totals.n or 0)) | (F.length("word") == 0)).collect()
    known = {bytes(r.word): r.n for r in sorted(top, key=lambda r: (-r.n, bytes(r.word)))}
    ids = {word: i for i, word in enumerate([END, *(w for w in known if w != END)][:FREQUENT_WORDS])}
    n_rows, depth = model_size(totals.v)
    sizes = _leaf_sizes(counts, known, ids, depth)
    priors = []
    for step in range(depth):
        share = np.maximum(sizes.reshape(WIDTH ** (step + 1), -1).sum(axis=1).reshape(-1, WIDTH), 1e-6)
        priors.append(np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32))
    weights = Weights(np.zeros((n_rows, WIDTH), np.int16), priors)

    def trainer(now):
        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            number, old = WordIds(ids), Weights(*now.value)
            streams = (stream for batch in batches for stream, _ in _streams(batch["text"], number))
            place = TaskContext.get().partitionId()
            table, seen, words = train_on(old, streams, place)
            if words:
                changes = [p.astype(np.float16).tobytes() for p in np.split(table - old.table, BLOCKS)]
                shares = [p.astype(np.float16).tobytes() for p in np.split(np.sqrt(seen / words), BLOCKS)]
                yield pd.DataFrame({"block": range(BLOCKS), "trainer": place, "change": changes, "seen": shares})

        return train

    schema = "block int, trainer int, change binary, seen binary"
    partitions = (docs.select(F.spark_partition_id().alias("p")).agg(F.max("p")).first()[0] or 0) + 1
    trainers = -(-partitions // TRAINER_PARTITIONS)
    for turn in range(ROUNDS):
        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text").coalesce(trainers)
        # Plain tuples, which workers can read without this package.
        now = spark.sparkContext.broadcast(tuple(weights))
        learned, left = part.mapInPandas(trainer(now), schema), trainers
        while left > 1:
            learned = learned.withColumn("trainer", F.floor(F.col("trainer") / MERGED_AT_ONCE).cast("int"))
            learned, left = learned.groupBy("block", "trainer").applyInPandas(_merge, schema), -(-left // MERGED_AT_ONCE)
        changes = sorted(learned.select("block", "change").collect(), key=lambda r: r.block)
        if changes:
            change = np.concatenate([np.frombuffer(r.change, np.float16) for r in changes])
            table = np.rint(weights.table + change.reshape(n_rows, WIDTH).astype(np.float32))
            weights = weights._replace(table=np.clip(table, -LIMIT, LIMIT).astype(np.int16))
    return LanguageModel(weights, known, ids, sizes, int(totals.n or 0), totals.v)


def _log10_model(model: LanguageModel, stream: np.ndarray) -> np.ndarray:
    """For each place of a stream, log10 of its word's probability, or of its path's share by 1/size for rare words."""
    out, real, keys = np.zeros(len(stream)), np.flatnonzero(stream != START), contexts(stream)
    ones, shares = np.ones(WIDTH, np.float32), [np.exp(prior) for prior in model.weights.priors]

    def log_share(total: np.ndarray, share: np.ndarray, choice: np.ndarray) -> np.ndarray:
        # Weights stay small, so nothing overflows here.
        heap = EXP.take(total.view(np.uint16), mode="clip")
        heap *= share
        return np.log(heap[np.arange(len(heap)), choice] / (heap @ ones))

    for at in range(0, len(real), STEP_WORDS):
        part = real[at : at + STEP_WORDS]
        ids = stream[part]
        score = np.zeros(len(ids))
        for which, _, _, logs in _steps(model.weights.table, shares, keys.take(part, axis=1), ids, log_share):
            score[which] += logs
        rare = np.flatnonzero(ids > START)
        score[rare] -= np.log(model.leaf_sizes[leaf_of(ids[rare], len(shares))])
        out[part] = score / np.log(10)
    return out


class KnownWords:
    """Looks up the words of texts among those whose counts every task holds."""

    def __init__(self, known: dict[bytes, int]) -> None:
        self.words = pa.array([word for word in known if word != END], pa.binary())
        # The last entry is for all other words.
        self.logs = np.log10([*(n + 1 for word, n in known.items() if word != END), 1])
        self.ends = known.get(END, 0)

    def count(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """For each text: its tokens, those found, the sum of log10(count + 1) over these, and all others with their times."""
        lists = _split(texts.fill_null(""))
        place, coded = pc.list_parent_indices(lists).to_numpy().astype(np.int64), pc.list_flatten(lists).dictionary_encode()
        code, words = coded.indices.to_numpy(), coded.dictionary.cast(pa.binary())
        found = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        real = pc.binary_length(words).to_numpy() > 0
        rare = real & (found == len(self.words))

        def sums(values: np.ndarray) -> np.ndarray:
            return np.bincount(place, values[code], len(texts))

        others = np.flatnonzero(rare[code])
        pairs, times = np.unique(place[others] * len(words) + code[others], return_counts=True)
        begins = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(words)), pa.int32())
        return {
            "n_tokens": sums(real).astype(np.int64) + 1,
            "n_known": sums(real & ~rare).astype(np.int64) + (self.ends > 0),
            "base": sums(self.logs[found]) + np.log10(self.ends + 1),
            "rare": pa.ListArray.from_arrays(begins, words.take(pa.array(pairs % len(words)))),
            "times": pa.ListArray.from_arrays(begins, pa.array(times, pa.int64())),
        }


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score each text with a model trained on all texts that are not ``held_out``.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts
    alone) and ``score`` (the model's). A null text is empty and holds only its
    end. A null doc_id is not held out. Only doc_id and text are read. Without
    training texts every token is unknown. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_root(spark)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = docs.where("not held_out")
    counts = count_words(train).checkpoint()
    model = fit_language_model(train, counts)
    shared = spark.sparkContext.broadcast((tuple(model.weights), *model[1:]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, *rest = shared.value
        model, row = LanguageModel(Weights(*weights), *rest), TaskContext.get().partitionId() << 40
        number, known = WordIds(model.ids), KnownWords(model.known)
        # By word number; starts and words that are not frequent count nothing.
        frequent = np.zeros(START + 1)
        frequent[: len(model.ids)] = [np.log10(model.known.get(word, 0) + 1) for word in model.ids]
        for batch in batches:
            for at in range(0, len(batch), COUNTED_TEXTS):
                some = batch.slice(at, COUNTED_TEXTS)
                # The model has no place for single words but the frequent ones: others take their share of a path.
                by_model = np.concatenate([
                    np.add.reduceat(_log10_model(model, stream) - frequent[np.minimum(stream, START)], begins)
                    for stream, begins in _streams(some.column("text").to_pylist(), number)
                ])
                counted = known.count(some.column("text"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column("doc_id"), "held_out": some.column("held_out"),
                    "row": np.arange(row, row + len(some)), "model": by_model + counted["base"], **counted,
                })
                row += len(some)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, row long, model double, n_tokens long, n_known long, base double"
    # Row numbers hold only for this run of the tasks, so they are written before anything is joined by them.
    scored = docs.mapInArrow(score, schema + ", rare array<binary>, times array<long>").checkpoint()
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    rare = rare.toDF("row", "word", "times").join(counts, "word").groupBy("row")
    rare = rare.agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("extra"))
    extra, more = (F.coalesce(F.col(c), F.lit(0)) for c in ("extra", "more"))
    size = float(np.log10(model.n_words + model.n_distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(model.n_words).cast("long").alias("train_tokens"),
        (F.col("base") + extra - F.col("n_tokens") * size).alias("base_score"),
        (F.col("model") + extra).alias("score"),
    )


def text_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, a seventh of them held out."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
