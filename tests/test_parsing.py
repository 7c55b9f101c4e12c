"""Strict parsing of times, numbers and JSON bodies, on made-up inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.parse import parse_rfc3339, parse_strict_float, shortest_double_text
from fleetscope.functions.text import trim_ws
from fleetscope.sources.messages import message_decode

UTC = dt.timezone.utc

TIME_CASES = [
    ("2026-05-04T10:00:00Z", dt.datetime(2026, 5, 4, 10, 0, 0)),
    ("2026-05-04T10:00:00.123456789Z", dt.datetime(2026, 5, 4, 10, 0, 0, 123456)),
    ("2026-05-04T10:00:00.5+05:30", dt.datetime(2026, 5, 4, 4, 30, 0, 500000)),
    ("2026-05-04T10:00:00-01:00", dt.datetime(2026, 5, 4, 11, 0, 0)),
    ("2026-05-04T10:00:00+00:00", dt.datetime(2026, 5, 4, 10, 0, 0)),
    ("2025-01-01", None),
    ("2026-05-04 10:00:00Z", None),
    ("2026-05-04T10:00:00", None),
    ("2026-05-04T10:00:60Z", None),
    ("2026-02-30T10:00:00Z", None),
    ("2026-05-04t10:00:00z", None),
    ("2026-05-04T10:00:00,5Z", None),
    (" 2026-05-04T10:00:00Z", None),
    ("not-a-timestamp", None),
    ("", None),
]

FLOAT_CASES = [
    ("1234.5", 1234.5), ("-0", -0.0), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
    ("0x1p-2", 0.25), ("+Inf", math.inf), ("-infinity", -math.inf), ("NaN", math.nan),
    ("nan", math.nan), ("1e999", None), ("1d", None), ("1f", None), (" 1", None),
    ("1 ", None), ("1,5", None), ("1_000", None), ("not-a-float", None), ("", None), ("+nan", None),
]


def test_rfc3339_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIME_CASES], "s string")
    got = [r[0] for r in df.select(parse_rfc3339(F.col("s"))).collect()]
    assert got == [e for _, e in TIME_CASES]


def test_strict_float_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in FLOAT_CASES], "s string")
    got = [r[0] for r in df.select(parse_strict_float(F.col("s"))).collect()]
    for (text, want), value in zip(FLOAT_CASES, got):
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want and math.copysign(1, value) == math.copysign(1, want), text


def test_shortest_double_text_round_trips(spark):
    values = [55.0, 0.1, 1234.5, -0.0, 1e21, 1.5e-7, 123456789.0, math.inf, -math.inf, math.nan]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(shortest_double_text(F.col("v"))).collect()]
    assert texts[0] == "55" and texts[1] == "0.1" and texts[-3:] == ["+Inf", "-Inf", "NaN"]
    for v, t in zip(values[:-3], texts[:-3]):
        assert float(t) == v


def test_trim_unicode_white_space(spark):
    cases = [(" \t x y　\r\n",), (" GPU-1 ",), ("",), ("   ",)]
    got = [r[0] for r in spark.createDataFrame(cases, "s string").select(trim_ws("s")).collect()]
    assert got == ["x y", "GPU-1", "", ""]


# Made-up publish bodies covering each admission rule.
BODIES = [
    (1, '{"timestamp":"t","metric_name":"m","uuid":"u","value":"1"}', None),
    (2, '{"timestamp":"t"}', "missing_field"),
    (3, '{"timestamp":"t","metric_name":"m","uuid":"u","value":55}', "bad_type"),
    (4, "{'timestamp':'t'}", "bad_json"),
    (5, '[{"timestamp":"t"}]', "bad_json"),
    (6, '{"timestamp":"t","metric_name":"m","uuid":"u"', "bad_json"),
    (7, '{"timestamp":"t","metric_name":"m","UUID":"u","value":"1","message_id":"x"}', None),
    (8, '{"timestamp":"t","metric_name":"m","uuid":"a","value":"1","uuid":"b"}', None),
    (9, ' {"timestamp":"t","metric_name":"m","uuid":"u","value":" 1 ","hostname":null} ', None),
    (10, '{"timestamp":"t","metric_name":"m","uuid":"u","value":""}', "missing_field"),
    (11, '{"timestamp":"t","metric_name":"m","uuid":"u","value":"1","labels_raw":"' + "x" * 70000 + '"}',
     "too_large"),
    (12, '{"timestamp":"t","metric_name":"m","uuid":"u","value":"1","gpu_id":true}', "bad_type"),
    (13, '{"timestamp":"t","metric_name":"m","uuid":"u","value":"1"} x', "bad_json"),
    (14, '{"timestamp":"t","metric_name":"m","uuid":"u","value":"1"} {"a":"b"}', "bad_json"),
    (15, '{"timestamp":"t","metric_name":"m","uuid":"u","value":"1"}}', "bad_json"),
    (16, '{"timestamp":"t}x","metric_name":"{m]","uuid":"u\\"}","value":"1","labels_raw":{"k":["v"]}}', "bad_type"),
    (17, '{"timestamp":"t}x","metric_name":"{m]","uuid":"u\\"}","value":"1","extra":{"k":["v",{}]}}', None),
]


def test_message_admission(spark):
    df = spark.createDataFrame([(i, b) for i, b, _ in BODIES], "arrival_id bigint, body string")
    got = {r["arrival_id"]: r for r in message_decode(df).collect()}
    for i, _, reason in BODIES:
        assert got[i]["reason"] == reason, i
    assert got[7]["uuid"] == "u"
    assert got[8]["uuid"] == "b"
    assert got[9]["value"] == " 1 " and got[9]["hostname"] == "" and got[9]["labels_raw"] == ""
    assert got[2]["timestamp"] is None


@pytest.mark.parametrize("text,ok", [("2026-05-04T10:00:00Z", True), ("2026-13-01T00:00:00Z", False)])
def test_single_time(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    assert (df.select(parse_rfc3339("s")).first()[0] is not None) == ok


def _random_texts(seed, alphabet, pieces, n):
    import random

    rnd = random.Random(seed)
    out = set()
    while len(out) < n:
        out.add("".join(rnd.choice(pieces) if rnd.random() < 0.3 else rnd.choice(alphabet)
                        for _ in range(rnd.randint(0, 12))))
    return sorted(out)


def test_float_parser_fuzz_matches_python(spark):
    from tests.test_messages import parse_float

    texts = _random_texts(11, "0123456789.eE+-xXpPabcdf_ ,", ["inf", "nan", "Infinity", "0x1", "e9", "1e999"], 3000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.v for r in df.select("s", parse_strict_float("s").alias("v")).collect()}
    for t in texts:
        want = parse_float(t)
        v = got[t]
        if want is None:
            assert v is None, t
        else:
            assert v is not None and (v == want or (math.isnan(v) and math.isnan(want))), t


def test_time_parser_fuzz_matches_python(spark):
    import random

    from tests.test_messages import parse_time

    rnd = random.Random(5)
    texts = set()
    while len(texts) < 3000:
        y = rnd.choice(["2026", "2024", "1999", "0000"])
        mo, d = rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        frac = rnd.choice(["", ".5", ".123456789", ".1234567890", ".", ",5"])
        zone = rnd.choice(["Z", "z", "+05:30", "-01:00", "+24:00", "+00:60", "", "+0530"])
        sep = rnd.choice(["T", "T", "T", " ", "t"])
        texts.add(f"{y}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}")
    texts = sorted(t for t in texts if not t.startswith("0000"))
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.t for r in df.select("s", parse_rfc3339("s").alias("t")).collect()}
    for t in texts:
        assert got[t] == parse_time(t), t
