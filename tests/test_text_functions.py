"""Tokenizer and UTF-8 repair against Java's split and Unicode's replacement practice."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from logtally.functions.keys import counter_key, digits_to_long, is_partition_text, kv_offset_key, zk_offset_path
from logtally.functions.text import decode_utf8, is_blank, replacement_count, token_count, tokenize

# Edge cases of splitting on single spaces, with the tokens Java's String.split(" ") gives.
SPLIT_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\nb c", ["a\nb", "c"]),
    ("a \n", ["a", "\n"]),
    ("A a a.", ["A", "a", "a."]),
    ("你好 世界", ["你好", "世界"]),
    ("a　b", ["a　b"]),
    ("a b", ["a b"]),
    ("﻿a b", ["﻿a", "b"]),
    ("a\r\nb", ["a\r\nb"]),
    ("  a  b  ", ["", "", "a", "", "b"]),
    (None, []),
]


def test_tokenize_matches_java_split(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(SPLIT_CASES)], "i int, v string")
    got = {r["i"]: (list(r["t"]), r["n"]) for r in df.select("i", tokenize("v").alias("t"), token_count("v").alias("n")).collect()}
    for i, (_, expected) in enumerate(SPLIT_CASES):
        assert got[i] == (expected, len(expected))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from([" ", "a", "b", "\t", "　"]), max_size=12), min_size=1, max_size=20))
def test_tokenize_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [list(r[0]) for r in df.select(tokenize("v")).collect()]
    assert got == [brute.java_split(t) for t in texts]


# Byte strings with invalid UTF-8 (made up for the test) and the repaired text.
DECODE_CASES = [
    (b"a\xffb", "a�b", 1),
    (b"\xff\xfe", "��", 2),
    (b"\xe2\x82", "�", 1),
    (b"a\xe2\x82\xe2\x82\xac", "a�€", 1),
    (b"\xc0\xaf", "��", 2),
    (b"\xed\xa0\x80", "���", 3),
    (b"\xef\xbf\xbd", "�", 0),
    (b"\xef\xbf\xbd\xff", "��", 1),
    (b"\xf0\x9f\x98\x80", "\U0001f600", 0),
    (b"\xf0\x9f\x98", "�", 1),
    (b"", "", 0),
]


def test_decode_and_replacement_count(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(DECODE_CASES)], "i int, b binary")
    rows = {r["i"]: (r["s"], r["n"]) for r in df.select("i", decode_utf8("b").alias("s"), replacement_count("b").alias("n")).collect()}
    for i, (_, text, n) in enumerate(DECODE_CASES):
        assert rows[i] == (text, n)


def test_replacement_count_random_bytes(spark):
    rng = random.Random(7)
    alphabet = [0x20, 0x61, 0x80, 0xBF, 0xC2, 0xE2, 0x82, 0xAC, 0xED, 0xA0, 0xEF, 0xBD, 0xF0, 0x9F, 0xF4, 0x90, 0xFF]
    samples = [bytes(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(samples)], "i int, b binary")
    got = {r["i"]: (r["s"], r["n"]) for r in df.select("i", decode_utf8("b").alias("s"), replacement_count("b").alias("n")).collect()}
    for i, b in enumerate(samples):
        assert got[i] == (b.decode("utf-8", "replace"), brute.replacements(b))


def test_blank_and_key_formats(spark):
    df = spark.createDataFrame([(" ",), ("  ",), ("",), ("\t",), (" a",), (None,)], "v string")
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, False, False, False, None]
    keys = spark.createDataFrame([("g", "t", 3, "a:b")], "g string, t string, p int, w string").select(
        kv_offset_key("g", "t", "p"), zk_offset_path("g", "t", "p"),
        counter_key(F.lit("wordcount:"), "w"), counter_key(F.lit("wordcount:"), F.lit("")),
    ).first()
    assert tuple(keys) == ("g:t:3", "/consumers/g/offsets/t/3", "wordcount:a:b", "wordcount:")
    nums = spark.createDataFrame([("5",), (" 5",), ("5\n",), ("x",), ("99999999999999999999",), (None,)], "v string")
    assert [r[0] for r in nums.select(digits_to_long("v")).collect()] == [5, None, None, None, None, None]
    parts = spark.createDataFrame([("0",), ("123456789",), ("1234567890",), ("meta",), ("",)], "v string")
    assert [r[0] for r in parts.select(is_partition_text("v")).collect()] == [True, True, False, False, False]
