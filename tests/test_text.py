"""Tokenizer, stripping and decoding expressions against golden cases and a
plain-Python model of a regex split on non-word runs."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.text import STRIP_CHARS, decode_utf8, strip_blanks, tokens

NON_WORD_RUN = regex.compile(r"[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]+")


def split_model(line: str) -> list[str]:
    """A split on runs of non-word characters with the usual JVM rules: an
    empty input gives one empty token, a leading separator gives a leading
    empty token, and trailing empty tokens are removed."""
    if line == "":
        return [""]
    parts = NON_WORD_RUN.split(line.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def spark_tokens(spark, lines: list[str]) -> list[list[str]]:
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", tokens("line").alias("t")).orderBy("i").collect()
    return [r["t"] for r in rows]


GOLDEN = [
    ("hello world", ["hello", "world"]),
    ("Hello, World!", ["hello", "world"]),
    ("*** Start of the book", ["", "start", "of", "the", "book"]),
    ("***", []),
    ("", [""]),
    ("   ", []),
    ("don't stop", ["don", "t", "stop"]),
    ("well-known_fact 42", ["well", "known_fact", "42"]),
    ("Größe über", ["größe", "über"]),
    ("ΑΒΓ δέλτα", ["αβγ", "δέλτα"]),
    ("日本語 テキスト", ["日本語", "テキスト"]),
    ("x²", ["x"]),
    ("café", ["café"]),
    ("ｆｕｌｌ　ｗｉｄｔｈ", ["ｆｕｌｌ", "ｗｉｄｔｈ"]),
    ("trailing...", ["trailing"]),
    ("\tleading tab", ["", "leading", "tab"]),
]


def test_tokens_golden(spark):
    got = spark_tokens(spark, [g[0] for g in GOLDEN])
    assert got == [g[1] for g in GOLDEN]


def test_tokens_null_gives_no_rows(spark):
    df = spark.createDataFrame([(None,), ("a b",)], "line string")
    assert df.select(F.explode(tokens("line")).alias("w")).count() == 2


# Letters from several scripts, digits, marks and separators, so that runs
# of word and non-word characters of every kind are generated.
ALPHABET = st.sampled_from(list("aZßéΣσ日ア9_́²Ⅻ -'.,*\t|–’"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=40))
def test_tokens_match_split_model(spark, lines):
    assert spark_tokens(spark, lines) == [split_model(s) for s in lines]


def test_strip_blanks_removes_ascii_space_and_nul(spark):
    df = spark.createDataFrame([(" \t\x00 x y \r\n\x0b\x0c",), (" x ",)], "s string")
    got = [r[0] for r in df.select(strip_blanks("s")).collect()]
    assert got == ["x y", " x "]
    assert set(STRIP_CHARS) == {" ", "\t", "\n", "\x0b", "\x0c", "\r", "\x00"}


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ok \xff\xfe end"),), (bytearray("żółw".encode()),)],
                               "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got[1] == "żółw"
    assert got[0].startswith("ok ") and got[0].endswith(" end") and "�" in got[0]
