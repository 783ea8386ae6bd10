"""Edge cases of the column functions, on small rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from changeline.functions import (
    bot_flag,
    day_key_to_timestamp,
    epoch_text_to_timestamp,
    sse_payload,
    sse_payload_strip_all,
    utc_day_key,
)
from changeline.functions.json import json_document, json_kind, last_key_wins, object_key_count
from changeline.operators.landing import land_messages, with_message_problem


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_epoch_text_to_timestamp(spark):
    values = ["1736380800", "1736380800.7", " 1736380800 ", "-1.5", "+5", "abc", "", None,
              "99999999999999999", "1e3", "1.", "253402300799", "253402300800"]
    got = [r[0] for r in one_col(spark, values).select(epoch_text_to_timestamp("v")).collect()]
    jan9 = dt.datetime(2025, 1, 9)
    assert got[:5] == [jan9, jan9, jan9, dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1, 0, 0, 5)]
    assert got[5:10] == [None] * 5
    assert got[10] == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert got[11] == dt.datetime(9999, 12, 31, 23, 59, 59)
    assert got[12] is None


def test_bot_flag(spark):
    got = [r[0] for r in one_col(spark, ["false", "true", None, "False", "0", "no"]).select(bot_flag("v")).collect()]
    assert got == ["0", "1", "1", "1", "1", "1"]


def test_day_keys_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("20260303",)], "d string").select(
            day_key_to_timestamp("d").alias("midnight"),
            utc_day_key(F.timestamp_seconds(F.lit(1772582399))).alias("last_second"),
            utc_day_key(F.timestamp_seconds(F.lit(1772582400))).alias("next_day"),
            F.unix_seconds(day_key_to_timestamp("d")).alias("epoch"),
        )
        row = df.first()
        assert row["epoch"] == 1772496000
        assert row["last_second"] == "20260303"
        assert row["next_day"] == "20260304"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sse_payloads(spark):
    # Feed lines made up for the test, one of each kind.
    lines = ["event: message", "id: 7", ":ok", "", "data:{}", "retry: 3000",
             'data: {"timestamp":100,"comment":"Wikidata: fix"}', "Data: x"]
    df = one_col(spark, lines).select(sse_payload("v").alias("p"), sse_payload_strip_all("v").alias("s"))
    rows = [r for r in df.collect() if r.p is not None]
    assert len(rows) == 1
    assert rows[0].p == '{"timestamp":100,"comment":"Wikidata: fix"}'
    assert rows[0].s == '{"timestamp":100,"comment":"Wikifix"}'


def test_json_kinds_and_repeated_keys(spark):
    # Bodies made up for the test, including broken and non-JSON text.
    bodies = ['{"a":1,"a":2,"b":3}', "[1,2]", '"s"', "1.0", "true", "null", " {} ", "{", "", None, "<html>"]
    with last_key_wins(spark):
        df = one_col(spark, bodies).select(
            "v", json_document("v").alias("d")
        ).select("v", json_kind("d", "v").alias("k"), object_key_count("d").alias("n"), F.to_json("d").alias("j"))
    rows = df.collect()
    assert [r.k for r in rows] == ["object", "array", "string", "number", "boolean", "null", "object",
                                   None, None, None, None]
    assert rows[0].n == 2 and rows[0].j == '{"a":2,"b":3}'
    assert rows[6].n == 0


def test_landing_of_odd_messages(spark):
    # Message values made up for the test: odd keys, non-objects and broken JSON.
    values = [
        b'{"id":12,"bot":false,"$schema":"v"}',
        b'{"id":1,"log_params":[],"title":"A","timestamp":1772400000.7}',
        b'{"Title":"A","extra":1}',
        b"junk",
        b'{"title":"trunc',
        b"",
        None,
        b"[1,2]",
        b'{"title":"a","title":"b","meta":{"id":"m1","offset":9}}',
        b"\xff\xfe",
    ]
    ts = dt.datetime(2026, 3, 3, 12, 0, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame([(v, ts) for v in values], "value binary, timestamp timestamp")
    with last_key_wins(spark):
        landed = land_messages(msgs).collect()
        problems = [r.problem for r in with_message_problem(msgs).collect()]
    assert landed[0]["id"] == "12" and landed[0]["bot"] == "false" and landed[0]["schema"] == "v"
    assert landed[0]["meta_id"] is None
    assert landed[1]["id"] == "1" and landed[1]["title"] == "A" and landed[1]["timestamp"] == "1772400000.7"
    for r in landed[2:8] + landed[9:]:
        assert all(r[c] is None for c in r.asDict() if c != "ts")
    assert landed[8]["title"] == "b" and landed[8]["meta_id"] == "m1" and landed[8]["meta_offset"] == "9"
    assert {r["ts"] for r in landed} == {"20260303"}
    assert problems == [None, None, None, "invalid_json", "invalid_json", "empty", "null",
                        "not_object", None, "invalid_json"]


def test_row_digest_separates_nulls_and_empties(spark):
    from changeline.operators.reports import row_digest

    rows = [("a", None, "b"), (None, "a", "b"), ("", None, "b"), (None, None, "b"), ("a", None, "b"),
            ("ab", "c", None), ("a", "bc", None)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    prints = [tuple(r) for r in df.select(row_digest(["x", "y", "z"])).collect()]
    assert prints[0] == prints[4]
    assert len({prints[i] for i in (0, 1, 2, 3, 5, 6)}) == 6


def test_text_after_one_json_value_is_not_json(spark):
    # Made-up bodies: valid values, then values followed by stray text.
    bodies = ['{"a":1}', ' [1, 2] ', '"s"', '{"a":1} x', '[1] 2', "1 2", '{"a":1}]', '1,2],[3', '{"a":1},2']
    with last_key_wins(spark):
        got = [r[0] for r in one_col(spark, bodies).select(json_document("v").isNotNull()).collect()]
    assert got == [True, True, True, False, False, False, False, False, False]


def test_day_keys_reject_malformed_text(spark):
    from changeline.functions.time import day_key_to_date

    got = [r[0] for r in one_col(spark, ["20260303", "2026030", "abcdefgh", "20261301", None, " 20260303"])
           .select(day_key_to_date("v")).collect()]
    assert got == [dt.date(2026, 3, 3), None, None, None, None, None]


def test_event_times_with_exponents_land_as_plain_digits(spark):
    from changeline.functions.json import last_key_wins
    from changeline.functions.time import epoch_text_to_seconds
    from changeline.operators.landing import land_messages

    texts = ["1.7724e9", "1e300", "1e-9", "5.25", '"7"', "null"]
    rows = spark.createDataFrame([(f'{{"timestamp":{t}}}',) for t in texts], "text string")
    messages = rows.select(F.encode("text", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"))
    with last_key_wins(spark):
        landed = land_messages(messages).select("timestamp", epoch_text_to_seconds("timestamp").alias("at"))
    found = landed.collect()
    assert [r["at"] for r in found] == [1772400000, None, None, 5, 7, None]
    assert float(found[1]["timestamp"]) == 1e300 and float(found[2]["timestamp"]) == 1e-9


def test_long_integers_land_and_archive_as_written(spark, scratch):
    from changeline.functions.json import last_key_wins
    from changeline.operators.landing import land_messages
    from changeline.plans.documents import archive_responses

    number = "123456789012345678901234567890123456789012"
    text = f'{{"id": {number}, "meta": {{"offset": -{number}}}, "title": "1.2E41", "type": 1.5,\n "comment": "{number}"}}'
    messages = spark.sql("SELECT encode({text}, 'UTF-8') AS value, timestamp_seconds(0) AS timestamp", text=text)
    with last_key_wins(spark):
        row = land_messages(messages).first()
    assert (row.id, row.meta_offset, row.title, row.type, row.comment) == (number, f"-{number}", "1.2E41", "1.5", number)
    responses = spark.sql(
        "SELECT 1L AS doc_id, '/a,\"doc\":' AS endpoint, timestamp_micros(1) AS fetched_at, 200 AS status, {text} AS body", text=text
    )
    archived = archive_responses(spark, responses, f"{scratch}/archive").first()
    assert json.loads(archived.doc_json) == json.loads(text) and archived.endpoint == '/a,"doc":'


def test_event_times_cover_years_1_to_9999(spark):
    from changeline.operators.gate import payload_times

    times = {"-62135596800": True, "-62135596801": False, "-100000000000": False, "253402300799.5": True, "253402300800": False}
    rows = spark.createDataFrame([(f'{{"timestamp": {t}}}',) for t in times], "payload string")
    assert {r.payload[14:-1]: r.valid for r in payload_times(rows).select("payload", "valid").collect()} == times
