"""Token alignment against a walk over whole texts by both tokenizers' own output."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from changeline.llm import token_alignment
from changeline.llm.token_alignment import PairIndex, align_tokens, byte_values
from tests.llm.odd_rows import PROSE, no_documents, odd_documents

TEXTS = [
    PROSE, f"{PROSE}.\n\n{PROSE}!", "don't stop,  now   ", " ", "  \n  ", "日本語 のテキスト🎉🎉", "a▁b plain", "<0x41> <|endoftext|> x",
    "if x:\n        return\ty\r\n", "é\u00a0e\u3000 f \u2028 g", "nul \x00 \x1c here \x1c and", "aaaaaaa" * 400, "x" * 3 + " " * 40 + "y", "</s><s> <unk>",
    "2024-01-01 12:00:00.000001", "\ufeffmark \u200bzero", "e\u0301 combining", PROSE, "ends in a space ", "two  ",
]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def expected(rows):
    byte_tokenizer, piece_model = files()
    a, b = Tokenizer.from_str(byte_tokenizer), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    a.encode_special_tokens = True
    values, links, facts = byte_values(), [], []
    for _, text in rows:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = [bytes(values[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(spelled) == b"".join(pieces) == (" " + text).encode():
            ids_a, ids_b, spelled, pieces = [], [], [], []
        ends_a, ends_b = np.cumsum([0, *map(len, spelled)]), np.cumsum([0, *map(len, pieces)])
        cuts = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
        groups = []
        for low, high in zip(cuts, cuts[1:]):
            one = [str(t) for t, e in zip(ids_a, ends_a[1:]) if low < e <= high]
            other = [str(t) for t, e in zip(ids_b, ends_b[1:]) if low < e <= high]
            groups.append(",".join(one) + "|" + ",".join(other))
        links.append([
            (x, y) for i, x in enumerate(ids_a) for j, y in enumerate(ids_b)
            if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]
        ])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        facts.append((len(ids_a), len(ids_b), len(groups), len(links[-1]), digest))
    count = Counter(pair for found in links for pair in set(found))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return sorted((
        (doc_id, *fact[:4], sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), fact[4])
        for (doc_id, _), found, fact in zip(rows, links, facts)
    ), key=repr)


@pytest.mark.parametrize("limits", [{}, {"PAIRS": 90, "PIECE": 16, "SUMMED": 2, "TOGETHER": 40}])
def test_alignment_equals_the_walk(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(token_alignment, name, value)
    rows = [*enumerate(TEXTS), (None, "no id"), (3, None), (3, "")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n_a int, pair string")
    found = align_tokens(docs.repartition(5), *files())
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    want = expected([(r.doc_id, r.text) for r in odd.collect()])
    assert sorted(map(tuple, align_tokens(odd, *files()).collect()), key=repr) == want
    assert align_tokens(no_documents(spark), *files()).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 50_000])
def test_index_gives_each_number_its_own_place(size):
    numbers = np.random.default_rng(3).choice(10**9, size, replace=False).astype(np.int64)
    index = PairIndex(numbers)
    assert sorted(index.places(numbers).tolist()) == list(range(size))
    assert (index.places(np.arange(10**9, 10**9 + 99)) == -1).all()
