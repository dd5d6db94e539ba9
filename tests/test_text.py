"""Golden cases for the text cleaning steps and their order."""

from __future__ import annotations

import pytest

from topicsift.functions import text as T


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


CLEAN_CASES = [
    ("RT @user: Hello World", " @user hello world"),
    ("rtx starts", "x starts"),
    ("no rt here rt", "no rt here rt"),
    ("Price 100% up", "price  up"),
    ("see https://a.example/x?q=1 now", "see  now"),
    ("http://x.example/1a2", ""),
    ("a [+1234 chars] b", "a  b"),
    ("[Photo:\nsplit] kept", "[photosplit] kept"),
    ("one\ntwo", "onetwo"),
    ("a/b:c%d", "abcd"),
    ("h1ttp://x", ""),
    ("[a1] [b]", " "),
    ("", ""),
    ("   ", "   "),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", CLEAN_CASES)
def test_clean_text_golden(spark, raw, expected):
    assert _apply(spark, T.clean_text, [raw]) == [expected]


def test_clean_text_sql_matches_expression(spark):
    values = [c[0] for c in CLEAN_CASES] + ["Ünïcode ΣΑΣ İ \r\n [x\r] rt"]
    df = spark.createDataFrame([(v,) for v in values], "summary string")
    expr = [r[0] for r in df.select(T.clean_text("summary")).collect()]
    sql = [r[0] for r in df.selectExpr(T.clean_text_sql("summary")).collect()]
    assert expr == sql


def test_steps_one_by_one(spark):
    assert _apply(spark, T.lowercase, ["AbC", None]) == ["abc", None]
    assert _apply(spark, T.strip_retweet_prefix, ["rt a", "RT a", " rt a"]) == [" a", "RT a", " rt a"]
    assert _apply(spark, T.strip_digits, ["a1b22c"]) == ["abc"]
    assert _apply(spark, T.strip_urls, ["x https://a b http://c", "ftp://x"]) == ["x  b ", "ftp://x"]
    assert _apply(spark, T.strip_bracketed, ["a[b]c[d]", "[a\nb]"]) == ["ac", "[a\nb]"]
    assert _apply(spark, T.strip_symbols, ["a/b:c%d,e"]) == ["abcd,e"]
    assert _apply(spark, T.strip_newlines, ["a\nb\r\nc"]) == ["ab\rc"]


def test_cleaning_is_not_idempotent(spark):
    once = _apply(spark, T.clean_text, ["rtrt hello"])[0]
    twice = _apply(spark, T.clean_text, [once])[0]
    assert once == "rt hello" and twice == " hello"


def test_digits_go_before_urls(spark):
    # 'h1ttps://' only becomes a URL once the digit is gone, and the URL
    # then swallows the rest of the word.
    assert _apply(spark, T.clean_text, ["h1ttps://site.example/a b"]) == [" b"]


def test_optional_patterns(spark):
    out = _apply(spark, T.clean_text_with_options, ["Buy +[ad] now", "abc1 def", "x -, y", None])
    assert out == ["buy  now", " def", "x  y", None]
