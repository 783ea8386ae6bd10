"""Spelling variants: words that differ by one letter, grouped under the form that is far more common.

Two words one edit apart agree outside one stretch of letters. Every word is
cut into ``SEGMENTS`` segments and joins, for each of them, the block of words
of its length and of the next length that agree outside that segment. Within a
block, a matrix product of letter counts gives the squared distances between
words. One edit moves it by two at most, so only closer pairs are compared
letter by letter.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.text import UPPER
from changeline.session import shared_root
from changeline.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# One run in THINNED loses a letter, which makes rare misspellings of common words.
THINNED = 31
# A form is at least this many times as common as its variant.
DOMINANCE = 10
SEGMENTS = 4
# Words of a task's counter before it is handed on, and rows of a block multiplied at once.
COUNTED, ROWS = 500_000, 512
# Letter counts up to this length have squares that single precision holds exactly.
EXACT_SINGLE = 4096
_LOWER = str.maketrans(UPPER, UPPER.lower())
# Column of each character in the letter counts: a-z, then the accented letters.
_COLUMN = np.zeros(256, np.int64)
_COLUMN[97:123] = np.arange(26)
_COLUMN[192:] = np.arange(26, 90)


def word_forms(doc_id: str | None, text: str | None) -> Counter:
    """Occurrences of each word of one text, after the thinning of runs, words of under MIN_LETTERS left out."""
    text = text or ""
    runs = re.findall(f"[{LETTERS}]{{{MIN_LETTERS},}}", text.lower() if text.isascii() else text.translate(_LOWER))
    start, found = zlib.crc32(f"{doc_id or ''}:".encode()), Counter()
    for word, n in Counter(runs).items():
        code = zlib.crc32(word.encode(), start)
        if code % THINNED == 0:
            at = code % len(word)
            word = word[:at] + word[at + 1 :]
        if len(word) >= MIN_LETTERS:
            found[word] += n
    return found


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the words of all texts that occur MIN_COUNT times or more."""

    def table(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                total.update(word_forms(doc_id, text))
                if len(total) > COUNTED:
                    yield table(total)
                    total = Counter()
        yield table(total)

    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _blocks(words: DataFrame) -> DataFrame:
    """Each word once for every block it belongs to.

    ``size`` is the block's shorter length, ``longer`` tells whether the word has
    one letter more, and ``first`` to ``last`` is the segment left out.
    """
    longer = F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")
    sized = words.select("word", "n", longer).withColumn("size", F.length("word") - F.col("longer"))
    segment = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment")
    cut = sized.where(F.col("size") >= MIN_LETTERS).select("*", segment)
    cut = cut.withColumn("first", F.expr(f"int(size * segment div {SEGMENTS})"))
    cut = cut.withColumn("last", F.expr(f"int(size * (segment + 1) div {SEGMENTS})"))
    around = F.expr("xxhash64(size, segment, substring(word, 1, first), substring(word, last + longer + 1))")
    return cut.select("word", "n", "longer", "first", "last", around.alias("block"))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts for each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    columns = _COLUMN[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    cells = np.repeat(np.arange(len(words)) * 90, lengths) + columns
    kind = np.float32 if lengths.max(initial=0) <= EXACT_SINGLE else np.float64
    return np.bincount(cells, minlength=90 * len(words)).reshape(-1, 90).astype(kind)


def edit_place(short: str, long: str) -> int | None:
    """Where ``long`` has another letter than ``short``, or one more; None if they differ in more than that."""
    at = len(commonprefix((short, long)))
    return at if short[at + (len(short) == len(long)) :] == long[at + 1 :] else None


def _near_in_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of whole blocks, in both directions."""
    block, longer = rows["block"].to_numpy(), rows["longer"].to_numpy()
    first, last = rows["first"].to_numpy(), rows["last"].to_numpy()
    words, counts, found = rows["word"].tolist(), rows["n"].to_numpy(), []
    ends = np.searchsorted(block, block, side="right")
    at = 0
    while at < len(rows):
        # Rows at .. stop against all rows of their blocks; small blocks share one product.
        stop = min(at + ROWS, len(rows))
        end = ends[stop - 1]
        letters = letter_counts(words[at:end])
        squares = np.einsum("ij,ij->i", letters, letters)
        apart = squares[: stop - at, None] + squares - 2 * (letters[: stop - at] @ letters.T)
        i, j = np.nonzero(apart <= 2)
        i, j = i + at, j + at
        # A block lists its shorter words first. Two longer ones meet in the block of their own length.
        ok = (i < j) & (block[i] == block[j]) & (longer[i] == 0)
        for a, b in zip(i[ok].tolist(), j[ok].tolist()):
            place = edit_place(words[a], words[b])
            # A letter added to a run of equal ones has several places; the first decides the segment.
            if place is not None and (first[a] <= place < last[a] or place == last[a] == len(words[a])):
                found.append((a, b))
        at = stop
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    names = pd.Series(words, dtype=object).to_numpy()
    near = {"word": pd.Series(names[one], dtype=object), "near": pd.Series(names[other], dtype=object)}
    return pd.DataFrame(near | {"near_n": counts[other]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of the distinct ``words`` (word, n) that are one edit apart."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            block = rest["block"].to_numpy()
            # The last block may go on in the next batch.
            done = int(np.argmax(block == block[-1])) if len(block) else 0
            if done:
                yield _near_in_blocks(rest.iloc[:done])
                rest = rest.iloc[done:]
        if rest is not None and len(rest):
            yield _near_in_blocks(rest)

    sorted_blocks = _blocks(words).repartition("block").sortWithinPartitions("block", "longer")
    return sorted_blocks.mapInPandas(pairs, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form it leads to, for each row of ``forms`` (word, root).

    Every pass doubles the steps taken. Forms grow tenfold with each step, so few passes do.
    """
    while True:
        forms = forms.checkpoint()
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = forms.join(further, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return forms
        forms = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each word of ``docs`` with its count, its near words and the form it is a variant of.

    Words are the runs of Latin letters that occur twice or more and have seven
    letters or more; only A-Z change to lower case. One run in 31 loses a letter,
    by a checksum of its doc_id and itself. Words are near if one letter replaced,
    added or left out turns one into the other.

    Columns: ``word``, ``form`` (its near word of largest count, the smallest of
    equals, if that count is ten times its own; else null), ``root`` (the last
    form that forms lead to, or the word itself), ``n``, ``n_near`` and ``form_n``.
    Null and empty texts have no words, a null doc_id counts as empty text, and
    repeated rows count again. Only doc_id and text are read. An empty table
    gives no rows.
    """
    shared_root(docs.sparkSession)
    words = count_words(docs).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left")
    form_n = F.when(-F.col("best.less") >= DOMINANCE * F.col("n"), -F.col("best.less"))
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n"), "best")
    known = known.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.near"))).drop("best").checkpoint()
    roots = _roots(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    full = known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return full.select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))
