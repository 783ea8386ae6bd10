"""Replace personal data in texts by surrogates of the same kind and format.

Every character of a detected entity moves within its own alphabet (digits,
vowels, consonants, accented letters, Greek, Cyrillic), so lengths, separators,
letter case and script stay. How far it moves depends on a secret key, on its
place and on the other half of the entity; the halves take turns. The mapping can
therefore be undone by a holder of the key, which means that different entities
never share a surrogate, and one entity has the same surrogate wherever it occurs. Titles and the last letter of a name, which carry
gender in many languages, are kept.

A name is found by its title and has up to eight words. Its words are then replaced wherever they stand in
the same text, so a person's mentions with and without title agree.

A surrogate could still equal another person's real data. Those cases are found
over all texts, word by word for names, and mapped with further keys until they
are free.
Everything is built from SQL functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.session import shared_root
from changeline.sources.tables import read_table

_EDGE, _OCTET = r"(?<![\p{L}\p{N}])", r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_TITLES = "Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Srta|Г-н|Г-жа"
_TITLE = rf"(?:(?:{_TITLES})\.? )"
# Words in lower case that stand within names; they are kept.
_PARTICLE = r"(?:(?:van|von|vom|zu|zum|zur|der|den|dem|de|del|della|di|da|do|dos|das|du|la|las|le|los|ten|ter|bin|ibn|al|el|y|e) )"
# One capitalized word of a name, such as Weber, McDonald or O'Brien, or an initial with its dot.
_WORD = (
    rf"(?!(?:{_TITLES})(?![\p{{L}}\p{{N}}]))\p{{Lu}}"
    r"(?:\.(?= )|[\p{L}\p{M}]*+(?:['’](?!(?:ll|re|ve)(?!\p{L}))\p{L}[\p{L}\p{M}]++)*+)"
)
# Kinds of personal data, tried in this order at each place of a text. Repeated groups never give back
# what they took (a second +), so long runs need no stack.
PATTERNS: dict[str, str] = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": _EDGE + r"(?=[A-Za-z_-]*+\d)[A-Za-z0-9_-]{20,}+(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:" + _OCTET + r"\.){3}" + _OCTET + r"(?![\p{L}\p{N}]|\.\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    + "|" + _EDGE + r"\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "account": _EDGE + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?![\p{L}\p{N}])",
    "card": _EDGE + r"\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "social": _EDGE + r"\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}])",
    "name": _EDGE + rf"{_TITLE}++{_PARTICLE}*+{_WORD}(?:[ -]{_PARTICLE}*+{_WORD}){{0,7}}+",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What every entity holds; texts without it are passed over quickly.
HINT = rf"\d[ -]?\d|@|{_TITLE}\p{{L}}|\d\.\d|[A-Za-z0-9_-]{{20}}"

_LATIN = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "ñçß", "αβγδεζηθικλμνξοπρστυφχψω",
          "абвгдежзийклмнопрстуфхцчшщъыьэюя"]
ALPHABETS = ["0123456789", *_LATIN, *(a.replace("ß", "").upper() for a in _LATIN)]
HEX = ["0123456789abcdef"]
# Turns in which an entity looks for a surrogate of its own length that is nobody's real data.
ATTEMPTS = 8


def _shift(key: Column, at: Column) -> Column:
    """A keyed number below 2^32 for the place or text ``at``."""
    return F.conv(F.substring(F.sha2(F.concat(key, F.lit("|"), at), 256), 1, 8), 16, 10).cast("long")


def _move(text: Column, key: Column, alphabets: list[str]) -> Column:
    """Each character moved within its alphabet, by the key and its place."""

    def moved(char: Column, i: Column) -> Column:
        out, by = char, _shift(key, i.cast("string"))
        for letters in reversed(alphabets):
            at = F.call_function("instr", F.lit(letters), char)
            step = (F.pmod(at - 1 + by, F.lit(len(letters))) + 1).cast("int")
            out = F.when((char != "") & (at > 0), F.substring(F.lit(letters), step, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _scramble(text: Column, key: Column, alphabets: list[str] = ALPHABETS) -> Column:
    """``text`` with every character depending on the key and on all others."""

    def turn(moving: Column, other: Column, number: int) -> Column:
        return _let(F.sha2(F.concat(key, F.lit(f"<{number}<"), other), 256), lambda seed: _move(moving, seed, alphabets))

    middle = F.floor(F.length(text) / 2).cast("int")
    first, second = F.substring(text, F.lit(1), middle), F.substring(text, middle + 1, F.length(text))
    swapped = lambda b: _let(turn(first, b, 2), lambda a: F.concat(a, turn(b, a, 3)))
    return _let(turn(second, first, 1), swapped)


def _ip(address: Column, key: Column) -> Column:
    parts = F.split(address, r"\.")
    octet = lambda p, i: F.pmod(p.cast("long") + _shift(key, F.array_join(F.slice(parts, F.lit(1), i), ".")), F.lit(256))
    return F.array_join(F.transform(parts, lambda p, i: octet(p, i).cast("string")), ".")


def _name_parts(name: Column) -> tuple[Column, Column]:
    """The titles of a name, and its words with the separators between them."""
    title = F.regexp_extract(name, f"^{_TITLE}++", 0)
    rest = F.substring(name, F.length(title) + 1, F.length(name))
    return title, F.regexp_extract_all(rest, F.lit("[^ -]+|[ -]"), F.lit(0))


def _name(name: Column, key: Column, others: Column | None) -> Column:
    """The name's words mapped one by one, so a surname keeps its surrogate with and without a first name."""
    title, parts = _name_parts(name)
    # The last letter stays, unless it is the only one.
    body, ending = (lambda w, i=i: F.regexp_extract(w, r"^(.+?)(\p{L}?\P{L}*)$", i) for i in (1, 2))

    def word(w: Column) -> Column:
        own = F.concat(_scramble(body(w), key), ending(w))
        return F.when(w.rlike(r"^\p{Lu}"), own if others is None else F.coalesce(others[w], own)).otherwise(w)

    return F.concat(title, F.array_join(F.transform(parts, word), ""))


def _is_name(entity: Column) -> Column:
    """Names are the only personal data without digits and @."""
    return ~entity.rlike(r"[\d@]")


def _identities(entity: Column) -> Column:
    """What must not be taken for someone else's: each word of a name without initials, or the whole entity."""
    words = F.filter(_name_parts(entity)[1], lambda w: w.rlike(r"^\p{Lu}[^.]+$"))
    return F.when(_is_name(entity), words).otherwise(F.array(entity))


def surrogate(entity: Column, key: str, others: Column | None = None) -> Column:
    """The surrogate of one detected entity.

    Emails move to the reserved domain ending ``.example``. Country codes of phone numbers are kept.
    ``others`` maps single entities and words of names to surrogates that go before their own.
    """
    secret, code = F.lit(key), F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)
    number = F.substring(entity, F.length(code) + 1, F.length(entity))
    own = (
        F.when(entity.contains("@"), F.concat(_scramble(entity, secret), F.lit(".example")))
        .when(entity.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"), _ip(entity, secret))
        .when(entity.rlike("^(?:[0-9a-f]{20,}|[0-9A-F]{20,})$"), F.when(
            entity.rlike("[A-F]"), F.upper(_scramble(F.lower(entity), secret, HEX))
        ).otherwise(_scramble(entity, secret, HEX)))
        .otherwise(F.concat(code, _scramble(number, secret)))
    )
    return F.when(_is_name(entity), _name(entity, secret, others)).otherwise(
        own if others is None else F.coalesce(others[entity], own)
    )


def find_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_replaced``, all personal data in ``text`` in order, and ``pattern_of_text``, which finds it."""
    none = F.array().cast("array<string>")
    first = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).otherwise(none)
    words = F.array_distinct(F.flatten(F.transform(F.filter("n_replaced", _is_name), _identities)))
    # Longer words stand before their own beginnings. A genitive s may follow.
    either = F.concat(F.lit("(?:"), F.array_join(F.sort_array(words, asc=False), "|"), F.lit(r")(?=s?(?![\p{L}\p{N}]))"))
    bare = F.concat(F.lit(f"{ENTITY}|{_EDGE}"), either, F.lit("(?:[ -]"), either, F.lit(")*+"))
    named = F.exists("n_replaced", _is_name) & (F.size(words) > 0)
    docs = docs.withColumn("n_replaced", first).withColumn("pattern_of_text", F.when(named, bare))
    again = F.regexp_extract_all("text", F.col("pattern_of_text"), F.lit(0))
    return docs.withColumns({
        "n_replaced": F.when(F.col("pattern_of_text").isNotNull(), again).otherwise(F.col("n_replaced")),
        "pattern_of_text": F.coalesce("pattern_of_text", F.lit(ENTITY)),
    })


def _lengthened(other: Column, key: str, letters: int) -> Column:
    """``other`` with keyed letters of its first character's alphabet behind that character."""
    start = F.substring(other, 1, 1)
    more = _scramble(F.repeat(F.lower(start), F.lit(letters)), F.concat(F.lit(key), other))
    return F.concat(start, more, F.substring(other, F.lit(2), F.length(other)))


def find_clashes(docs: DataFrame, key: str, replace: Callable[[Column, str], Column] = surrogate) -> DataFrame:
    """``entity`` and a free ``other`` surrogate for each entity whose own surrogate is real data in ``docs``.

    The words of names count one by one. Each attempt maps these entities with a
    new key, so they stay distinct among themselves, and accepts what no entity
    and no surrogate equals. Very short names may find none free in ATTEMPTS
    turns; from then on their surrogates grow by a letter a turn.
    """
    shared_root(docs.sparkSession)
    real = find_entities(docs.select("text")).select(F.explode("n_replaced").alias("entity")).distinct()
    real = real.select(F.explode(_identities(F.col("entity"))).alias("entity")).distinct()
    real = real.withColumn("other", replace(F.col("entity"), key)).checkpoint()
    taken = real.select(F.col("entity").alias("other"))
    open_ = real.join(taken, "other", "left_semi").checkpoint()
    taken, found = taken.union(real.select("other")), docs.sparkSession.createDataFrame([], "entity string, other string")
    turn = 0
    while not open_.isEmpty():
        moved = open_.select("entity", replace(F.col("entity"), f"{key}|{turn}").alias("other")).checkpoint()
        if turn >= ATTEMPTS:
            longer = _lengthened(F.col("other"), f"{key}|{turn}", turn - ATTEMPTS + 1)
            moved = moved.select("entity", longer.alias("other")).checkpoint()
        free = moved.join(taken, "other", "left_anti").select("entity", "other").checkpoint()
        open_ = moved.join(free, "entity", "left_anti").checkpoint()
        taken, found = taken.union(free.select("other")), found.union(free)
        turn += 1
    return found


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of replacements.

    All other columns come back unchanged, one row for each row of ``docs``; a
    column of the name n_replaced is overwritten. Null texts stay null with 0
    replacements, and texts without personal data stay as they are. An empty
    table gives no rows. The same ``key`` gives the same surrogates in every run.
    """
    clashes = find_clashes(docs, key).checkpoint()
    # The columns travel as one, so that none has the name of a column made here.
    columns = [c for c in docs.columns if c.lower() != "n_replaced"]
    found = find_entities(docs.select(F.struct(*columns).alias("row_of_text"), "text"))
    if clashes.isEmpty():
        found = _rebuilt(found, F.transform("n_replaced", lambda e: surrogate(e, key)))
    else:
        # Texts that hold a clashing entity bring their exceptions along, found by the text's digest.
        digest = F.sha2("text", 256).alias("digest_of_text")
        texts = find_entities(docs.select("text")).select(digest, F.explode(F.array_distinct("n_replaced")).alias("entity"))
        texts = texts.select("digest_of_text", F.explode(_identities(F.col("entity"))).alias("entity")).distinct()
        pairs = texts.join(clashes, "entity").groupBy("digest_of_text")
        pairs = pairs.agg(F.map_from_entries(F.collect_list(F.struct("entity", "other"))).alias("other_surrogates"))
        found = found.join(pairs, F.sha2("text", 256) == F.col("digest_of_text"), "left")
        found = _rebuilt(found, F.transform("n_replaced", lambda e: surrogate(e, key, F.col("other_surrogates"))))
    return found.select(*[F.col("text") if c == "text" else F.col("row_of_text")[c].alias(c) for c in columns], "n_replaced")


def _rebuilt(found: DataFrame, surrogates: Column) -> DataFrame:
    """Put the text's gaps and its surrogates back together."""
    gaps = F.split("text", F.col("pattern_of_text"), -1)
    text = F.array_join(F.zip_with(gaps, surrogates, lambda gap, s: F.concat(gap, F.coalesce(s, F.lit("")))), "")
    n = F.coalesce(F.size("n_replaced"), F.lit(0))
    text = F.when(F.size("n_replaced") > 0, text).otherwise(F.col("text"))
    return found.withColumns({"text": text, "n_replaced": F.greatest(n, F.lit(0))}).drop("pattern_of_text")


def private_texts_from_tables(spark: SparkSession, tables_dir: str, key: str = "changeline") -> DataFrame:
    """All documents with their personal data replaced."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), key)
