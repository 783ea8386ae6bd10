"""Page growth at the limits of 64 bits."""

import datetime as dt
import json

from changeline.functions.json import last_key_wins
from changeline.operators.activity import page_growth_by_day


def test_growth_beyond_64_bits_is_null_and_stops_nothing(spark):
    # Made-up edits of the largest length that counts: nine of them fit in 64 bits, ten do not.
    value = lambda title: json.dumps({"title": title, "length": {"new": 999_999_999_999_999_999}}).encode()
    titles = ["fits"] * 9 + ["beyond"] * 10
    at = dt.datetime(2026, 3, 2, 12)
    rows = [(value(title), "changes", 0, i, at) for i, title in enumerate(titles)]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    with last_key_wins(spark):
        found = {r.title: (r.edits, r.bytes_added, r.bytes_removed) for r in page_growth_by_day(messages).collect()}
    assert found == {"fits": (9, 8_999_999_999_999_999_991, 0), "beyond": (10, None, 0)}
