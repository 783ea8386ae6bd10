"""Personal data of any length, made up for the tests."""

import random
import string
import time

from changeline.llm.surrogates import replace_personal_data


def test_long_names_and_secrets_take_seconds(spark):
    rng = random.Random(2)
    words = " ".join("".join(rng.choices(string.ascii_lowercase, k=6)).title() for _ in range(100_000))
    secret = "a1" + "".join(rng.choices(string.ascii_letters + string.digits, k=999_998))
    texts = [f"Dr. {words}", secret, "a@b" + ".c" * 50_000, "Dr. " * 50_000 + "Weber", "Dr. Weber" + " Weber" * 50_000]
    docs = spark.createDataFrame([(i, t, "p", "d", "o", "r") for i, t in enumerate(texts)],
                                 "doc_id int, text string, pattern_of_text string, digest_of_text string, "
                                 "other_surrogates string, row_of_text string")
    start = time.monotonic()
    rows = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert time.monotonic() - start < 120
    assert all(r.n_replaced >= 1 for r in rows.values())
    assert len(rows[1].text) == 1_000_000 and sum(a == b for a, b in zip(rows[1].text, secret)) < 100_000
    assert "Weber" not in rows[3].text + rows[4].text
    assert {(r.pattern_of_text, r.digest_of_text, r.other_surrogates, r.row_of_text) for r in rows.values()} == {("p", "d", "o", "r")}


def test_distinct_secrets_keep_distinct_surrogates(spark):
    # All keys that differ in their last two digits, a third of them in their first two instead.
    secrets = [f"k{a:02d}x_abcdefghijklmnop{b:02d}" for a in (0, 1, 50) for b in range(100)]
    docs = spark.createDataFrame([(s,) for s in secrets], "text string")
    found = [r.text for r in replace_personal_data(docs, "key").collect()]
    assert len(set(found)) == len(secrets) and not set(found) & set(secrets)
