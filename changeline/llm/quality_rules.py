"""Quality rules for documents, evaluated once and kept as a ledger of failure bits.

The ledger holds each document's measurements and one bit for each rule that it
fails. Policies are named, versioned sets of rules: applying another policy, or
asking what a rule costs, is bit arithmetic on the ledger and reads no text.
Everything is built from SQL functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.functions.once import evaluate_once
from changeline.llm.text import words_of
from changeline.sources.tables import read_table

WINDOW = 8

# Rules by name; the position of a rule is its bit. Add new rules at the end, so stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "stuttering": "100 * n_stutters > 25 * n_words",
    "overlong_words": "word_chars > 40 * n_words",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_passages"),
    "web-1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _repeated_words(hashes: Column) -> Column:
    """Words covered by a window of WINDOW words that the document holds twice or more.

    Windows are compared by 64-bit hash. Only documents in which some hash
    repeats pay for sorting their windows.
    """
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(ordered: Column) -> Column:
        same = lambda i, other: F.get(ordered, i)["h"].eqNullSafe(F.get(ordered, other)["h"])
        repeats = F.filter(ordered, lambda _, i: same(i, i - 1) | same(i, i + 1))
        at = F.array_sort(F.transform(repeats, lambda x: x["i"]))
        # Each window adds the words up to the start of the next one, WINDOW words at most.
        step = lambda a: F.transform(a, lambda v, k: F.least(F.lit(WINDOW), F.coalesce(F.get(a, k + 1) - v, F.lit(WINDOW))))
        return _let(at, lambda a: F.aggregate(step(a), F.lit(0), lambda x, y: x + y))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(ordered, covered))

    return F.when(F.size(hashes) < WINDOW, 0).otherwise(_let(windows, count))


# Measurements that results list first.
BASE_NUMBERS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements that the rules use, from each whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.struct(
        words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"),
    )

    def numbers(p: Column) -> Column:
        hashes = F.transform(p["words"], lambda w: F.xxhash64(w))
        counted = lambda h: F.struct(
            _repeated_words(h).alias("n_repeat_words"),
            F.size(F.filter(h, lambda x, i: F.get(h, i - 1).eqNullSafe(x))).alias("n_stutters"),
        )
        values = {
            "n_words": F.size(p["words"]),
            "word_chars": F.length(F.array_join(p["words"], "")),
            "n_symbols": p["n_symbols"],
            "n_dup_lines": F.size(p["lines"]) - F.size(F.array_distinct(p["lines"])),
            "n_lines": F.size(p["lines"]),
            "n_capitals": p["n_capitals"],
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in values.items()], _let(hashes, counted).alias("repeats"))

    found = evaluate_once(docs.select("doc_id", "text"), ["doc_id"], parts, numbers)
    return found.select(
        "*", *[F.col(f"repeats.{k}").cast("long").alias(k) for k in ("n_repeat_words", "n_stutters")]
    ).drop("repeats")


def build_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed_rules`` (a bit for each failed rule) of every document.

    One row for each row of ``docs``, repeated rows included. A null text has
    no words and so fails ``few_words``. Only doc_id and text are read, so other
    columns may have any name. An empty table gives no rows.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failed_rules", reduce(Column.bitwiseOR, bits))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """``ledger`` with ``kept``: true where no rule of ``policy`` failed."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(policy_mask(policy)) == 0)


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and documents that no other rule would reject.

    Documents are first counted by their failure bits, at most one count for
    each combination of rules, so what follows is small at any scale.
    """
    mask = policy_mask(policy)
    counted = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    one = {rule: 1 << list(RULES).index(rule) for rule in POLICIES[policy]}
    rows = [
        F.struct(
            F.lit(rule).alias("rule"),
            total(F.col("bits").bitwiseAND(bit) != 0).alias("n_failed"),
            total(F.col("bits") == bit).alias("n_failed_alone"),
        )
        for rule, bit in one.items()
    ]
    return counted.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))


def keep_good(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """``docs`` without the documents that ``policy`` rejects, every column unchanged."""
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), F.col("text")
    )
    return apply_policy(build_ledger(packed), policy).where("kept").select("doc_id.*")


def quality_verdicts(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """Each document's measurements, its failures, whether the base rules failed, and whether ``policy`` keeps it."""
    failed = F.col("failed_rules").bitwiseAND(policy_mask("base-1")) != 0
    verdicts = apply_policy(build_ledger(docs), policy).withColumn("base_failed", failed)
    verdicts = verdicts.withColumn("kept", F.col("kept") & ~F.col("base_failed"))
    first = ["doc_id", *BASE_NUMBERS, "base_failed", "kept"]
    return verdicts.select(*first, *[c for c in verdicts.columns if c not in first])


def quality_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
