"""Near-duplicate search, token counts and the learned models against brute force and held-out rows."""

import math
import os
import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from changeline.llm import language_model, quality_model, simhash, token_counts, toxicity
from changeline.llm.components import connected_components
from tests.llm.odd_rows import PROSE, ROWS, no_documents, odd_documents


def components(codes, max_bits):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for i, a in enumerate(codes):
        for b in codes[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {c: find(c) for c in codes}


@pytest.mark.parametrize("max_bits, node_limit", [(0, 4096), (1, 4096), (1, 8), (2, 4096), (2, 8)])
def test_index_links_all_near_fingerprints(spark, max_bits, node_limit):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for c in centres for _ in range(40)}
    codes = sorted(c - 2**64 if c >> 63 else c for c in codes)
    links = simhash.link_fingerprints(spark.createDataFrame([(c,) for c in codes], "code long"), max_bits, node_limit)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {c: found.get(c, c) for c in codes} == components(codes, max_bits)


def test_long_chains_are_one_component(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))).collect()
    assert Counter(r.component for r in found) == {1: 300, 900: 2}


def test_fingerprints_follow_the_definition(spark):
    found = simhash.near_duplicates(odd_documents(spark)).collect()
    assert len(found) == len(ROWS)
    texts = {r[0]: r[1] for r in ROWS}
    for r in found:
        words = (texts[r.doc_id] or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}"
    part = {r.doc_id: r.component_id for r in found}
    assert part[1] == part[2] == 1 and part[3] == part[4] == part[5] == 3
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


SPACED = [" ", "  a", "a  b ", "▁x y", "日本語🎉 \x00 é\n\nfoo", "<0x41> a", "a\tb", "aaaaaaaaa" * 9, "if x:\n        return  y   "]


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    exact = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = file.read()
    texts = {r[0]: r[1] for r in ROWS}
    for r in token_counts.count_tokens(odd_documents(spark), model).collect():
        assert r.n_tokens == len(exact.encode(texts[r.doc_id] or ""))
    count = token_counts.counter_of(model)
    assert count("International standardization of telecommunications") == 7
    assert count(" " * 15 + "x") < 5
    assert [count(text) for text in SPACED] == [len(exact.encode(text)) for text in SPACED]


def test_vocabulary_counts_equal_a_unigram_tokenizer(spark):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r[0]: r[1] for r in ROWS}
    for pieces in (vocabulary, [*vocabulary, ("a▁▁b", -1.0)]):
        exact = Tokenizer(models.Unigram([("<none>", -1e9), *pieces], 0, True))
        exact.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", False)
        # The tokenizer adds no space to a text that starts with one.
        count = lambda text: len(exact.encode("▁" + text, add_special_tokens=False).ids) if text else 0
        for r in token_counts.count_tokens(odd_documents(spark), pieces).collect():
            assert r.n_tokens == count(texts[r.doc_id])
        counter = token_counts.PieceCounter(pieces)
        assert [counter.of(text) for text in SPACED] == [count(text) for text in SPACED]


def test_ties_go_to_the_piece_that_starts_first():
    counter = token_counts.PieceCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -1.0)])
    assert counter["abc"] == 3
    assert counter["ab"] == 2


def labelled(spark, kind, texts, column):
    rows = [(i, t, int(label)) for i, (t, label) in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {column} int")
    return docs.drop(column), docs.drop("text")


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def test_toxic_documents_are_found_among_held_out_ones(spark):
    rng, words = random.Random(5), PROSE.lower().split()
    # Invented insults, so that only learning can find them.
    insults = ["glorbish", "glorbent", "snarvik", "glorbox"]
    texts = []
    for i in range(400):
        text, toxic = rng.choices(words, k=40), i % 5 == 0
        texts.append((" ".join([*text, *rng.sample(insults, 2), *text[:5]] if toxic else text), toxic))
    docs, labels = labelled(spark, "toxic", texts, "toxic")
    found = [r for r in toxicity.score_toxicity(docs, labels, held_out()).collect() if r.held_out]
    assert found and all(r.predicted == texts[r.doc_id][1] for r in found)
    odd = toxicity.score_toxicity(odd_documents(spark), labels.limit(0), held_out()).collect()
    assert len(odd) == len(ROWS) and all(r.predicted == 0 for r in odd)


def test_grammar_reads_clauses_not_words():
    matcher = toxicity.Matcher({"fool": 1.0, "clott*": 0.5})
    kinds = lambda text: {k for k, v in zip(toxicity.FINDINGS, matcher.findings(text)) if v}
    assert kinds("What a fool.") == {"insult"}
    assert kinds("You are a clottish one") == {"aimed_insult"}
    assert kinds("He is not a fool.") == {"negated_insult"}
    assert kinds("She said they met a fool. Fine") == {"reported_insult"}
    assert kinds("They will hurt you") == {"threat"}
    assert kinds("It may hurt. You know") == set()
    assert kinds("foolish and befool") == set()


def test_quality_is_learned_and_holds_on_held_out_documents(spark):
    rng, words = random.Random(6), PROSE.split()
    texts = [(" ".join(w + "###" * (i % 4 == 0) for w in rng.choices(words, k=30)), i % 4 > 0) for i in range(300)]
    docs, labels = labelled(spark, "quality", texts, "quality")
    found = [r for r in quality_model.score_quality(docs, labels, held_out()).collect() if r.held_out]
    assert found and all(r.predicted == texts[r.doc_id][1] for r in found)
    odd = quality_model.score_quality(odd_documents(spark), labels.limit(0), held_out()).collect()
    assert len(odd) == len(ROWS) and {round(r.score, 6) for r in odd} == {0.5}


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng, nouns = random.Random(8), [f"noun{i}" for i in range(20)]
    # Every noun is followed by its own verb, which word counts alone can't know.
    say = lambda: " ".join(f"{n} verb{n[4:]}" for n in rng.choices(nouns, k=60))
    rows = [(i, say()) for i in range(400)] + [(1000, None), (None, ""), (1001, "unseen words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    out = held_out()
    found = language_model.score_texts(docs, out).collect()
    assert len(found) == len(rows)
    texts, apart = dict(rows), {r.doc_id for r in found if r.held_out}
    tokens = lambda i: [*(texts[i] or "").lower().split(), None]
    counts = Counter(w for i in texts if i not in apart for w in tokens(i))
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        expected = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(r.doc_id))
        assert r.base_score == pytest.approx(expected)
        assert (r.n_known, r.train_tokens) == (sum(counts[w] > 0 for w in tokens(r.doc_id)), total)
    unseen = [r for r in found if r.held_out and r.doc_id < 1000]
    assert unseen and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert np.isfinite([r.score for r in found]).all()


def test_language_model_gives_every_word_its_own_share(spark):
    rng = random.Random(9)
    # Invented words: most are rare, and each of a few rare ones has its own follower.
    common = [f"common{i}" for i in range(600)]
    texts = [" ".join([*rng.choices(common, k=30), f"rare{i % 8}", f"next{i % 8}"]) for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    counts = language_model.count_words(docs)
    model = language_model.fit_language_model(docs, counts)
    n = {bytes(r.word): r.n for r in counts.collect()}
    number = language_model.WordIds(model.ids)
    start, depth = language_model.START, len(model.weights.priors)

    def chances(before):
        """The chance of each word after ``before``, then those of unseen words by the end of their path."""
        words = [number[w] for w in n] + list(range(start + 1, start + 1 + 16 * 32 ** (depth - 1)))
        stream = np.array([[start, start, number[before], w] for w in words]).ravel()
        times = [1 if w in model.ids else n[w] + 1 for w in n] + [1] * (len(words) - len(n))
        return 10 ** language_model._log10_model(model, stream)[3::4] * times

    for before in (b"rare3", b"common5", b"unseen"):
        assert chances(before).sum() == pytest.approx(1, abs=1e-3)
    after = dict(zip(n, chances(b"rare3")))
    assert after[b"next3"] > 5 * after[b"next4"]


def test_words_have_the_same_number_wherever_they_stand():
    """Texts of any length, with white space of every kind, give the numbers that their words have by themselves."""
    number = language_model.WordIds({b"": 0, b"the": 1, b"\xc3\x89a": 2})
    texts = [None, "", " \t", "The end\x0b\x0cÉA the\x00", "long" * 20_000 + " Word", "a bc\n" * 20_000, "É\u2003x"]
    stream, begins = language_model._stream(texts, number)
    start, ends = language_model.START, [*begins[1:], len(stream)]
    for text, begin, end in zip(texts, begins, ends):
        words = language_model.tokens_of(text)
        own = {word: number[word] for word in set(words)}
        assert stream[begin:end].tolist() == [start] * 3 + [own[word] for word in words]
    assert number[b"the"] == 1 and number[b"end"] > start and len({number[b"%d" % i] for i in range(1000)}) == 1000
    assert language_model.WordIds({})[b"the"] > start


def test_trained_weights_stay_within_their_16_bits():
    """One word said over and over pushes a few weights as far as they go, and its chance comes near one."""
    start, priors = language_model.START, [np.full((32**step, 32), -np.log(32), np.float32) for step in range(3)]
    weights = language_model.Weights(np.zeros((1024, 32), np.int16), priors)
    stream = np.array([start] * 3 + [40] * 50_000)
    table, seen, words = language_model.train_on(weights, iter([stream] * 4))
    assert (table.dtype, seen.shape, words) == (np.int16, table.shape, 200_000)
    assert np.abs(table.astype(int)).max() <= language_model.LIMIT
    model = language_model.LanguageModel(weights._replace(table=table), {}, {}, np.ones(32**3), 1, 1)
    assert 10 ** language_model._log10_model(model, stream)[-1] > 0.9


def test_language_model_sees_single_words_further_back():
    """A word two or three places back has a context of its own, whatever stands between."""
    start = language_model.START
    one = language_model.contexts(np.array([start] * 3 + [7, 8, 9, 5]))[:, -1]
    other = language_model.contexts(np.array([start] * 3 + [7, 8, 4, 5]))[:, -1]
    third = language_model.contexts(np.array([start] * 3 + [7, 3, 4, 5]))[:, -1]
    assert len(set(one) & set(other)) == 2 and len(set(other) & set(third)) == 2 and len(set(one) & set(third)) == 1


def test_words_are_counted_as_they_are_split(spark):
    texts = ["", None, " \t a  A\x0bb\x0c\r\n", "É é\x1cé\u00a0x\u2003y \x00", "A" * 300, *PROSE.split("."), *(r[1] for r in ROWS)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = {bytes(r.word): r.n for r in language_model.count_words(docs).collect()}
    assert found == Counter(word for text in texts for word in language_model.tokens_of(text))
    assert language_model.count_words(docs.limit(0)).where("n > 0").isEmpty()


def test_draws_follow_the_softmax_of_their_scores():
    """Weights and priors add up, and every choice comes up as often as its share says, unlikely ones too."""
    rng, rows, parts = np.random.default_rng(3), language_model.CACHED_ROWS, language_model.PARTS
    weights, priors = rng.integers(-3 * parts, 3 * parts, 32).astype(np.int16), np.log(rng.dirichlet(np.ones(32)))
    draw, total = language_model.drawer(rng), np.tile(weights, (rows, 1))
    drawn = np.concatenate([draw(total, (priors * parts).astype(np.float32)[None], None) for _ in range(2000)])
    share = np.exp(weights / parts + priors)
    share /= share.sum()
    found = np.bincount(drawn, minlength=32) / len(drawn)
    assert found == pytest.approx(share, rel=0.05, abs=2e-4)


def test_words_of_many_texts_are_looked_up_at_once():
    texts = ["", None, " \t a  A\x0bb\x0c\r\n", "É é\x1cé\u00a0x\u2003y \x00 a b zz zz", *(r[1] for r in ROWS), "zz a"]
    known = {b"": 9, b"a": 5, "é".encode(): 1, b"the": 30}
    found = language_model.KnownWords(known).count(pa.array(texts, pa.string()))
    rare, times = found["rare"].to_pylist(), found["times"].to_pylist()
    for i, text in enumerate(texts):
        words = Counter(language_model.tokens_of(text))
        assert dict(zip(rare[i], times[i], strict=True)) == {w: n for w, n in words.items() if w not in known}
        assert (found["n_tokens"][i], found["n_known"][i]) == (words.total(), sum(words[w] for w in known))
        assert found["base"][i] == pytest.approx(sum(words[w] * math.log10(n + 1) for w, n in known.items()))
    nothing = language_model.KnownWords({}).count(pa.array([None, "a"], pa.string()))
    assert nothing["n_known"].tolist() == [0, 0] and nothing["n_tokens"].tolist() == [1, 2]


def test_weights_from_another_process_train_like_new_ones():
    """In-place sums are fast only with numpy's own type object, which arrays lose on their way to a worker."""
    start, priors = language_model.START, [np.full((32**step, 32), -np.log(32), np.float32) for step in range(3)]
    new = language_model.Weights(np.zeros((1024, 32), np.int16), priors)
    sent = language_model.Weights(*pickle.loads(pickle.dumps(tuple(new), protocol=5)))
    stream = np.array([start] * 3 + [40, 50, 60] * 1000)
    (table, *_), (other, *_) = (language_model.train_on(weights, iter([stream])) for weights in (new, sent))
    assert np.array_equal(table, other) and table.any() and not sent.table.any()
    assert other.dtype is np.dtype(np.int16)
