"""The shingle join against a comparison of every two documents."""

import random

import numpy as np
import pytest

from changeline.llm import shingle_join
from changeline.llm.shingle_join import bands_of, similar_documents
from tests.llm.odd_rows import PROSE, no_documents, odd_documents


def shingles(text, size=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, percent=85):
    sets = [shingles(text) for _, text in rows]
    part = list(range(len(rows)))

    def find(i):
        while part[i] != i:
            i = part[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                part[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    least = {g: min((d for d in ids if d is not None), default=None) for g, ids in groups.items()}
    return sorted(((d, len(s), least[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def variants(rng, words, copies, changes):
    """Made-up near copies: some words replaced, left out or added."""
    for _ in range(copies):
        text = list(words)
        for _ in range(rng.randrange(changes)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = [f"w{rng.randrange(900)}"] * rng.randrange(2) or text[at : at + 1]
        yield " ".join(text)


@pytest.mark.parametrize("tile", [1024, 3])
def test_components_equal_the_comparison_of_all_documents(spark, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE", tile)
    rng, texts = random.Random(5), []
    for size in (1, 3, 4, 7, 12, 30, 80, 200, 600):
        words = [f"w{rng.randrange(900)}" for _ in range(size)]
        texts += variants(rng, words, 14, max(3, size // 12))
    texts += [PROSE, PROSE.upper(), f"{PROSE} {PROSE}", None, "", " \n", "one two", "One  two", "one two three"] * 2
    rows = list(enumerate(texts, 3)) + [(None, PROSE), (None, "a row without an id"), (3, "the same id again")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, node string")
    found = similar_documents(docs.repartition(4))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_linked_sizes_share_a_band_that_allows_their_difference():
    for a in [*range(1, 400), 999, 5000]:
        for b in range(a, a * 100 // 85 + 1):
            most = (15 * (a + b)) // 185
            assert any(band in bands_of(b) and band[1] >= most for band in bands_of(a)), (a, b)


def test_shared_blocks_do_not_depend_on_batches(spark):
    rows = [(k, n) for k, size in enumerate([1, 5, 1, 1, 2, 9, 1]) for n in range(size)]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for batch in ("1", "2", "3", "100"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            found = shingle_join._shared_blocks(spark.createDataFrame(rows, "key long, node long")).collect()
            assert sorted(map(tuple, found)) == [(k, n, 0) for k, n in rows if k in (1, 4, 5)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    want = expected([(r.doc_id, r.text) for r in odd.collect()])
    assert sorted(map(tuple, similar_documents(odd).collect()), key=repr) == want
    assert similar_documents(no_documents(spark)).count() == 0
    assert len(np.unique(shingle_join.shingle_set("a b c d e a b c d"))) == 5
