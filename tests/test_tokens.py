"""Token expressions agree with MLlib's Tokenizer, StopWordsRemover, NGram and RegexTokenizer."""

from __future__ import annotations

from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover, Tokenizer
from topicsift.functions import tokens as K
from topicsift.functions.stopwords import ENGLISH_STOP_WORDS

ODD_TEXTS = [
    "A  b",
    "",
    "   ",
    " lead",
    "trail  ",
    "tab\tand\nnewline\r\nend",
    "The quick the. THE fox",
    "ünïcode ΣΑΣ words",
    "one",
    "x y",
    "a\x0bb",
]


def _frame(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "id int, text string")


def test_tokenize_matches_tokenizer(spark):
    df = _frame(spark)
    ours = df.select("id", K.tokenize("text").alias("t")).orderBy("id").collect()
    theirs = Tokenizer(inputCol="text", outputCol="t").transform(df).select("id", "t").orderBy("id").collect()
    assert ours == theirs


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([("A  b",), ("",), ("   ",), (None,)], "text string")
    got = [r[0] for r in df.select(K.tokenize("text")).collect()]
    assert got == [["a", "", "b"], [""], [], None]


def test_stop_words_match_remover(spark):
    assert len(ENGLISH_STOP_WORDS) == 181
    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == ENGLISH_STOP_WORDS
    df = Tokenizer(inputCol="text", outputCol="t").transform(_frame(spark))
    ours = df.select("id", K.remove_stop_words("t").alias("w")).orderBy("id").collect()
    theirs = StopWordsRemover(inputCol="t", outputCol="w").transform(df).select("id", "w").orderBy("id").collect()
    assert ours == theirs


def test_bigrams_match_ngram(spark):
    df = Tokenizer(inputCol="text", outputCol="t").transform(_frame(spark))
    ours = df.select("id", K.bigrams("t").alias("b")).orderBy("id").collect()
    theirs = NGram(n=2, inputCol="t", outputCol="b").transform(df).select("id", "b").orderBy("id").collect()
    assert ours == theirs
    got = spark.createDataFrame([(["", "b"],), (["a"],), (None,)], "t array<string>").select(K.bigrams("t")).collect()
    assert [r[0] for r in got] == [[" b"], [], None]


def test_regex_tokenize_matches_regex_tokenizer(spark):
    df = _frame(spark)
    ours = df.select("id", K.regex_tokenize("text").alias("t")).orderBy("id").collect()
    stage = RegexTokenizer(inputCol="text", outputCol="t", pattern=r"\s+", gaps=True, minTokenLength=1)
    theirs = stage.transform(df).select("id", "t").orderBy("id").collect()
    assert ours == theirs


def test_token_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b",), ("",), (None,)], "text string")
    got = [r[0] for r in df.select(K.token_count(K.tokenize("text"))).collect()]
    assert got == [3, 1, None]


def test_stop_word_filter_is_a_hash_set(spark):
    df = spark.createDataFrame([(["a", "the"],)], "t array<string>")
    plan = df.select(K.remove_stop_words("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert "inset" in plan.lower()
