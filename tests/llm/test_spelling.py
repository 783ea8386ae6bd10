"""Spelling variants against a comparison of every two words."""

import re
import zlib
from collections import Counter

from changeline.llm.spelling import edit_place, spelling_variants
from tests.llm.odd_rows import no_documents, odd_documents

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            code = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if code % 31 == 0:
                at = code % len(word)
                word = word[:at] + word[at + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and v != w and one_edit(v, w)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


def test_variants_equal_the_comparison_of_all_words(spark):
    # Made-up words: common ones, and rarer ones an edit or two away, in runs of equal letters too.
    texts = ["Morning bridges " * 150 + "mornings morningss", "morninh bridgess " * 12, "mmorning morninhh " * 2]
    texts += ["lanterns " * 300, "lanternsz " * 20, "lanternszz " * 2]
    texts += ["aaaaaaa aaaaaaaa aaaaaaaaa " * 3, "abababab babababa ababababa " * 2, "ÉCOLIERS écoliers Écoliers " * 4]
    texts += ["morning-bridges " * 40 + "x" * 9000 + " " + "x" * 9001, "x" * 9000 + " " + "x" * 9001, None, "", " \n"]
    texts += [f"bridg{a}s bri{b}ges {a}bridges bridges{b}" for a in "aeiou" for b in "klmno"] * 2
    rows = list(enumerate(texts)) + [(None, "morning bridges"), (3, "aaaaaaa aaaaaaa")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(4)
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = found.collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows))
    assert any(r.root != r.form for r in found if r.form)


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    assert {tuple(r) for r in spelling_variants(odd).collect()} == expected([(r.doc_id, r.text) for r in odd.collect()])
    assert spelling_variants(no_documents(spark)).count() == 0


def test_edit_place():
    assert edit_place("bridge", "bridges") == 6 and edit_place("abc", "abd") == 2
    assert edit_place("abcd", "abdc") is None and edit_place("aab", "aaab") == 2
