"""Token counts of whole texts, by a sentencepiece model file or a unigram vocabulary.

A model file counts by its own search: a BPE model merges pairs in its merge
order, so counts equal the tokens that training sees. The scores of such a file
are merge ranks and no probabilities.

A vocabulary of pieces with log probabilities is counted without building the
tokens. An Aho-Corasick automaton lists every piece that ends at a character,
and dynamic programming carries the best score and its piece count from one
character to the next. Ties go to the piece that starts first, as in the
tokenizer's own search. Texts are split only where no piece can cross, and each
part is solved once in a task.
"""

import os
import re
from collections.abc import Callable, Iterator
from math import inf

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from changeline.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Parts remembered by a task before it starts afresh.
REMEMBERED = 1_000_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a unigram sentencepiece model file, without its control and unknown pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]


class PieceCounter(dict):
    """Number of pieces of each part and the space before it, filled in as parts are asked for.

    A character that no piece covers counts as one piece for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.covered = {piece for piece, _ in vocabulary if len(piece) == 1}
        # Pieces of several spaces are common; a piece that goes on after a word's end keeps texts whole.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)
        self.parts = re.compile(f"(?s){SPACE}(.*)" if crossing else f"{SPACE}({SPACE}*[^{SPACE}]*)")
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, part: str) -> int:
        text = SPACE + part
        # Matches come by their end, the longest first.
        found = self.automaton.iter(text) if len(self.automaton) else ()
        if not self.covered.issuperset(text):
            size = lambda c: len(c.encode("utf-8", "surrogatepass"))
            single = [(i, (1, self.unknown, size(c))) for i, c in enumerate(text) if c not in self.covered]
            found = sorted([*found, *single], key=lambda match: (match[0], -match[1][0]))
        best, count = [-inf] * (len(text) + 1), [0] * (len(text) + 1)
        best[0] = 0.0
        for end, (length, score, pieces) in found:
            start = end + 1 - length
            # A piece that starts later must be better to replace one that starts first.
            if best[start] + score > best[end + 1]:
                best[end + 1] = best[start] + score
                count[end + 1] = count[start] + pieces
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = count[-1]
        return count[-1]

    def of(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for a null or empty one."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.parts.findall(SPACE + text.replace(" ", SPACE))))


def counter_of(tokenizer: bytes | list[tuple[str, float]]) -> Callable[[str | None], int]:
    """The function that counts a text's tokens; a null or empty text has none."""
    if not isinstance(tokenizer, bytes):
        return PieceCounter(tokenizer).of
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
    return lambda text: len(model.encode(text)) if text else 0


def count_tokens(docs: DataFrame, tokenizer: bytes | list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_chars`` of each whole text of ``docs``.

    ``tokenizer`` is the content of a sentencepiece model file, or a unigram
    vocabulary of pieces with their log probabilities.
    One row for each row of ``docs``, repeated rows included. Null and empty
    texts have no tokens. Only doc_id and text are read. An empty table gives no
    rows, and an empty vocabulary counts bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count_of = counter_of(shared.value)
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_tokens": [count_of(t) for t in batch["text"]],
                "n_chars": [len(t or "") for t in batch["text"]],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n_tokens long, n_chars long")


def token_counts_from_tables(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with the model file in TOKENIZER_DIR unless a path is given."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return count_tokens(read_table(spark, tables_dir, "documents"), file.read())
