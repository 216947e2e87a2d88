"""Column rules: lenient answer parsing, text timestamps, avatars, search and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.functions import (app_round, half_up, lenient_int, text_timestamp)
from vigil.functions.parse import answer_map, is_json, is_json_object, string_array


def _answers(spark, payload: str, keys: list[str]):
    df = spark.createDataFrame([(payload,)], "p string").select(answer_map(F.col("p")).alias("m"))
    row = df.select(*[lenient_int(F.try_element_at("m", F.lit(k))).alias(k) for k in keys]).collect()[0]
    return [row[k] for k in keys]


def test_lenient_answers_read_like_parse_int(spark):
    payload = ('{"a": 2, "b": "2", "c": " 2", "d": "2abc", "e": 2.9, "f": "0x2", "g": "x", "h": null,'
               ' "i": true, "j": [2], "k": "-0x2", "l": "+3", "m": -0.5, "n": "", "o": "0x", "p": "\\t7z"}')
    keys = list("abcdefghijklmnop") + ["absent"]
    got = dict(zip(keys, _answers(spark, payload, keys)))
    assert [got[k] for k in "abcdef"] == [2, 2, 2, 2, 2, 2]
    assert got["g"] is None and got["h"] is None and got["absent"] is None
    assert got["i"] is None and got["j"] is None and got["n"] is None
    assert got["k"] == -2 and got["l"] == 3 and got["m"] == 0
    assert got["o"] == 0  # '0x' without digits reads the leading 0
    assert got["p"] == 7


def test_answer_map_only_for_objects(spark):
    df = spark.createDataFrame([('{"a":1}',), ("[1]",), ("{oops",), (None,), ('{"a":1,"a":2}',)], "p string")
    rows = df.select(answer_map(F.col("p")).isNotNull().alias("m"), is_json_object(F.col("p")).alias("o"),
                     is_json(F.col("p")).alias("j")).collect()
    assert [r.m for r in rows] == [True, False, False, False, True]
    assert [r.o for r in rows] == [True, False, False, False, True]
    assert [r.j for r in rows] == [True, True, False, False, True]


def test_text_timestamps(spark):
    texts = ["2026-11-30 23:59:59", "2026-11-30T23:59:59.000Z", "2026-11-30T23:59:59.25Z", "2026-11-30T23:59:59Z",
             "datetime('now')", "2024-02-30 00:00:00", "2026-11-30 23:59", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(text_timestamp(F.col("s")).alias("t")).collect()]
    base = dt.datetime(2026, 11, 30, 23, 59, 59)
    assert got[:4] == [base, base, base.replace(microsecond=250000), base]
    assert got[4:] == [None, None, None, None]


def test_two_roundings(spark):
    df = spark.createDataFrame([(23, 40, 72.5, -2.5)], "c int, n int, a double, b double")
    row = df.select(app_round(F.col("c") / F.col("n") * F.lit(100.0)).alias("score"),
                    half_up(F.col("a")).alias("a"), half_up(F.col("b")).alias("b"),
                    half_up(F.lit(85.25), 1).alias("c")).collect()[0]
    assert row.score == 57 and row.a == 73 and row.b == -3 and row.c == 85.3


def test_string_arrays(spark):
    df = spark.createDataFrame([('["a","b"]',), ('["a",1]',), ("[]",), ('"a"',), ("bad",)], "o string")
    got = [r.a for r in df.select(string_array(F.col("o")).alias("a")).collect()]
    assert got == [["a", "b"], None, [], None, None]


def test_only_complete_json_counts(spark):
    texts = ['{"a":1}', '  {"a":1} ', "null", "1", '{"a":1} junk', "1 2", '{"a":1}{"b":2}', '{"a":', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: (r.ok, r.obj) for r in df.select("i", is_json(F.col("t")).alias("ok"),
                                                   is_json_object(F.col("t")).alias("obj")).collect()}
    assert [bool(found[i][0]) for i in range(len(texts))] == [True] * 4 + [False] * 6
    assert [found[i][1] for i in range(len(texts))] == [True] * 2 + [False] * 8


def test_the_last_of_repeated_keys_counts(spark):
    df = spark.createDataFrame([('{"q": 1, "q": 2}',)], "t string")
    assert df.select(answer_map(F.col("t"))["q"].cast("int")).first()[0] == 2
