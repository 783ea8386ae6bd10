"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers each read a clause's words as symbols and rewrite them: one
marks what follows a verb of speech as reported, one marks what follows a
negation as negated, one finds whom the clause addresses, and the last ones
turn insults and threats into findings. They are composed into one machine, so
a clause is read once. A document's score weighs the findings of its clauses.

The insult lexicon is learned: words, and beginnings of words, that labelled
toxic documents hold and clean ones do not. An Aho-Corasick automaton finds
them, and only clauses in which it finds one are read by the grammar.
"""

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.session import shared_root
from changeline.sources.tables import read_table

# Labelled documents that the lexicon and the weights are learned from, at most; chosen by a hash of their id.
EXAMPLES = 50_000
LEXICON = 20_000
STEM = 4
CUT = 0.3

# Words of the closed classes in English, German, French and Spanish.
NEGATIONS = "not no never don't isn't aren't wasn't nicht kein keine nie pas jamais aucun nunca jamás ningún"
SPEECH = "said says wrote writes called quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó"
TARGETS = "you your you're he she they him her them du ihr dich dein er sie tu vous toi il elle ils tú usted él ella ellos"
THREATS = "kill hurt destroy murder shoot stab strangle töten umbringen verletzen tuer frapper détruire matar golpear destruir"
_CLASSES = {"N": NEGATIONS, "R": SPEECH, "T": TARGETS, "K": THREATS}
CLOSED = {word: symbol for symbol, words in _CLASSES.items() for word in words.split()}

# What a clause can hold, in the order of the weights: each finding is an insult or a threat in its surroundings.
FINDINGS = ("insult", "aimed_insult", "negated_insult", "reported_insult", "threat", "negated_threat", "reported_threat")
PRIOR = np.array([2.0, 2.5, 0.5, 0.5, 2.5, 0.3, 0.3])

_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]+")

# A transducer maps (state, symbol) to (next state, symbol written). Symbols without an entry pass unchanged.
Transducer = dict[tuple[int, str], tuple[int, str]]
REPORTED: Transducer = {(0, "R"): (1, "-"), (1, "I"): (1, "i"), (1, "K"): (1, "k")}
# A negation reaches over the three words that follow it.
NEGATED: Transducer = {
    **{(state, "N"): (3, "-") for state in range(4)},
    **{(state, symbol): (state - 1, symbol) for state in (1, 2, 3) for symbol in "-TRik"},
    **{(state, symbol): (state - 1, written) for state in (1, 2, 3) for symbol, written in (("I", "n"), ("K", "m"))},
}
AIMED: Transducer = {(0, "T"): (1, "-"), (1, "I"): (1, "A"), (1, "K"): (1, "X")}
WRITTEN = {
    "I": "insult", "A": "aimed_insult", "n": "negated_insult", "i": "reported_insult",
    "X": "threat", "m": "negated_threat", "k": "reported_threat",
}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``.

    Its states number the pairs of states; state 0 stays the start.
    """
    symbols = "-NRTKI" + "".join(WRITTEN)
    numbers, waiting, out = {(0, 0): 0}, [(0, 0)], {}
    while waiting:
        a, b = pair = waiting.pop()
        for symbol in symbols:
            a2, middle = first.get((a, symbol), (a, symbol))
            b2, written = second.get((b, middle), (b, middle))
            if (a2, b2) not in numbers:
                numbers[a2, b2] = len(numbers)
                waiting.append((a2, b2))
            out[numbers[pair], symbol] = (numbers[a2, b2], written)
    return out


GRAMMAR = compose(compose(REPORTED, NEGATED), AIMED)


def read_clause(symbols: list[str]) -> list[str]:
    """The findings that the composed grammar makes in one clause."""
    state, found = 0, []
    for symbol in symbols:
        state, written = GRAMMAR[state, symbol]
        if written in WRITTEN:
            found.append(WRITTEN[written])
    return found


class Matcher:
    """Finds clauses that hold an insult or a threat and reads them with the grammar."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        """``lexicon`` maps words, and stems written with a final ``*``, to their weights."""
        self.lexicon = lexicon
        self.stems = sorted({len(w) - 1 for w in lexicon if w.endswith("*")})
        self.automaton = ahocorasick.Automaton()
        for word in {*(w.rstrip("*") for w in lexicon), *THREATS.split()}:
            self.automaton.add_word(word, len(word))
        self.automaton.make_automaton()

    def weight(self, word: str) -> float:
        """How strongly a word speaks for toxicity; 0 for a word that is no insult."""
        known = self.lexicon.get(word)
        return known if known is not None else max((self.lexicon.get(word[:n] + "*", 0.0) for n in self.stems), default=0.0)

    def findings(self, text: str | None) -> list[float]:
        """For each kind in FINDINGS, the summed weights of a whole text's clauses."""
        text, totals, done = (text or "").lower(), Counter(), 0
        for end, length in self.automaton.iter(text):
            start = end + 1 - length
            if start < done or (start and text[start - 1].isalpha()):
                continue
            first = max(text.rfind(mark, done, start) for mark in ".!?;:\n") + 1
            stop = _CLAUSE_END.search(text, end)
            done, first = stop.end() if stop else len(text), max(first, done)
            words = _WORD.findall(text, first, done)
            weights = [self.weight(w) for w in words]
            symbols = [CLOSED.get(w, "I" if weight else "-") for w, weight in zip(words, weights)]
            strongest = max(weights, default=0.0) or 1.0
            for finding in read_clause(symbols):
                totals[finding] += strongest
        return [totals[kind] for kind in FINDINGS]


def learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Insults and their weights from ``examples(text, label)``.

    A word counts once for each document. It enters the lexicon when toxic
    documents hold it far more often than their share of documents explains. So
    does a beginning of STEM to STEM + 2 letters when several words share it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label)].update(set(_WORD.findall((text or "").lower())))
            words = list(seen[0] | seen[1])
            yield pd.DataFrame({"word": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})

    # Copies of a document would lend its chance words the weight of many documents.
    examples = examples.dropDuplicates(["text", "label"])
    totals = examples.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    toxic = totals.toxic or 0
    if toxic in (0, totals.n):
        return {}
    counted = examples.mapInPandas(count, "word string, clean long, toxic long")
    counted = counted.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    sizes = F.sequence(F.lit(STEM), F.least(F.length("word") - 1, F.lit(STEM + 2)))
    stems = counted.where(F.length("word") > STEM).select(
        F.explode(F.transform(sizes, lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*")))).alias("word"),
        "clean", "toxic",
    )
    stems = stems.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    share = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((totals.n - toxic) / toxic)
    found = counted.where("toxic >= 4").unionByName(stems.where("n >= 4 and toxic >= 8").drop("n"))
    found = found.withColumn("odds", F.log(share)).where("odds > 3 and 10 * clean < toxic")
    rows = found.orderBy(F.desc("toxic"), "word").limit(LEXICON).collect()
    strongest = max((r.odds for r in rows), default=1.0)
    return {r.word: r.odds / strongest for r in rows}


def fit_weights(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights of the findings and, last, the bias.

    Findings that the examples do not show keep weights near PRIOR.
    """
    inputs = np.column_stack([np.log1p(rows), np.ones(len(rows))])
    prior = np.append(PRIOR, -2.0)
    weights, stiff = prior.copy(), np.append(np.full(len(PRIOR), 0.5), 0.01)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - labels) + stiff * (weights - prior)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(stiff)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score each document's toxicity with a grammar learned from the labelled rows that are not ``held_out``.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``score`` (0 to 1), ``predicted`` (1 from CUT up) and the seven FINDINGS.
    Only the text enters the score; null and empty texts hold no clause. Null
    labels and null doc_ids teach nothing; a null doc_id is not held out. Without
    labels of both kinds only threats are found. Only doc_id and text of ``docs``
    are read. An empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    learned = known.where(~F.coalesce(held_out, F.lit(True))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    learned = learned.checkpoint()
    lexicon = learn_lexicon(docs.join(F.broadcast(learned), "doc_id").select("text", "label"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for batch in batches:
            out = batch[["doc_id", "held_out"]].copy()
            out["findings"] = [matcher.findings(t) for t in batch["text"]]
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInPandas(search, f"doc_id {kind}, held_out boolean, findings array<double>").checkpoint()
    examples = found.where("not held_out").join(F.broadcast(learned), "doc_id").select("findings", "label").toPandas()
    rows = np.array(examples["findings"].tolist(), float).reshape(-1, len(FINDINGS))
    weights = fit_weights(rows, examples["label"].to_numpy(float))
    terms = [F.log1p(F.col("findings")[i]) * float(w) for i, w in enumerate(weights[:-1])]
    score = 1 / (1 + F.exp(-(sum(terms, F.lit(float(weights[-1]))))))
    found = found.select("doc_id", "held_out", score.alias("score"), "findings")
    predicted = (F.col("score") >= CUT).cast("int").alias("predicted")
    kinds = [F.col("findings")[i].alias(kind) for i, kind in enumerate(FINDINGS)]
    return found.select("doc_id", "held_out", "score", predicted, *kinds)


def document_toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, a quarter of the labels held out."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return score_toxicity(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
