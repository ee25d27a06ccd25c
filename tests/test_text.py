"""Cleaner and filters on hand-built rows, including awkward characters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topicloom.functions import text as tx

STOP = ["the", "and", "yang", "dan"]

# (input, expected tokens); inputs use Python escapes
CASES = [
    (None, []),
    ("", []),
    ("The Quick FOX and the fox", ["quick", "fox", "fox"]),
    ("lihat https://a.id/x?y=1 dan www.b.id selesai", ["lihat", "selesai"]),
    ("awwwards httpd http www", ["http", "www"]),
    ("foo<br>bar", ["foobar"]),
    ('<a href="http://x.id">teks</a> satu <b>dua</b>', ["dua"]),
    ("laba-laba don't", ["laba", "laba", "don"]),
    ("abc123def 2024 h2o", ["abcdef"]),
    ("snake_case ___", ["snake_case", "___"]),
    ("Éléphant straße niño", ["éléphant", "straße", "niño"]),
    ("ab abc " + "x" * 20 + " " + "y" * 21, ["abc", "x" * 20]),
    ("www.a.id\u00a0satu dua", ["satu", "dua"]),
    ("km\u00b2 cafe\u0301s", ["km\u00b2", "cafe"]),
    ("aaa < bbb\nccc > ddd", ["aaa", "ddd"]),
    ("the1 dan2 yang", []),
]


@pytest.fixture(scope="module")
def case_rows(spark):
    rows = [(i, t) for i, (t, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "i int, text string")


def test_tokenizer_cases(case_rows):
    got = {r.i: r.t for r in case_rows.select("i", tx.tokens("text", STOP).alias("t")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, (i, CASES[i][0], got[i])


def test_stepwise_cleaner_equals_fused_words(case_rows):
    stepwise = tx.split_words(tx.clean_text("text"))
    rows = case_rows.select(stepwise.alias("a"), tx.words("text").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_blank_punctuation_keeps_length(spark):
    df = spark.createDataFrame([("a.b, c!\u00e9\u00b2_e\u0301",)], "t string")
    r = df.select(F.length("t").alias("n"),
                  F.length(tx.blank_punctuation("t")).alias("m"),
                  tx.blank_punctuation("t").alias("s")).first()
    assert r.n == r.m and r.s == "a b  c \u00e9\u00b2_e "


def test_squeeze_blanks(spark):
    df = spark.createDataFrame([(" \t a  \r\n b  ",), (" \n ",)], "t string")
    got = [r[0] for r in df.select(tx.squeeze_blanks("t")).collect()]
    assert got == ["a b", ""]


def test_split_of_empty_is_empty_array(spark):
    df = spark.createDataFrame([("",), ("a b",)], "t string")
    got = [r[0] for r in df.select(tx.split_words("t")).collect()]
    assert got == [[], ["a", "b"]]


def test_text_length_bounds(spark):
    rows = [(None,), ("x" * 99,), ("x" * 100,), ("x" * 50000,), ("x" * 50001,)]
    df = spark.createDataFrame(rows, "text string")
    kept = df.where(tx.text_length_ok("text", 100, 50000)).select(F.length("text")).collect()
    assert sorted(r[0] for r in kept) == [100, 50000]


def test_lang_key(spark):
    df = spark.createDataFrame([("ID",), (" id",), ("id-ID",), (None,)], "lang string")
    got = [r[0] for r in df.select(tx.lang_key("lang")).collect()]
    assert got == ["id", "id", "id-id", None]


def test_stopwords_inlined_as_hash_set(spark):
    words = [f"w{i}" for i in range(50)]
    df = spark.createDataFrame([("a b",)], "text string")
    plan = df.select(tx.tokens("text", words))._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan.upper()
