"""Hashed counts, IDF, vocabularies, bag of words and lemmas."""

from __future__ import annotations

import math

from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF
from pyspark.sql import functions as F

from topicsift.operators import features as FT
from topicsift.plans import tokens as token_jobs

DOCS = [
    (1, ["a", "b", "a", ""]),
    (2, ["b", "c"]),
    (3, []),
    (4, ["a", "Á", "á", "a"]),
    (5, None),
    (6, ["z", "y", "x", "y"]),
]


def _docs(spark, parts=1):
    return spark.createDataFrame(DOCS, "id int, tokens array<string>").repartition(parts)


def test_hashed_counts_match_hashing_tf_and_sum_to_token_count(spark):
    df = _docs(spark)
    counts = FT.hashed_counts(df, "id", "tokens").collect()
    by_doc = {}
    for r in counts:
        by_doc.setdefault(r["id"], {})[r["bucket"]] = r["count"]
    present = df.where(F.col("tokens").isNotNull())
    theirs = HashingTF(inputCol="tokens", outputCol="v", numFeatures=100).transform(present).collect()
    for r in theirs:
        expected = {int(i): float(v) for i, v in zip(r["v"].indices, r["v"].values)}
        assert by_doc.get(r["id"], {}) == expected
        assert sum(expected.values()) == len(r["tokens"])
    assert 5 not in by_doc


def test_idf_table_matches_mllib_idf(spark):
    df = _docs(spark).where(F.col("tokens").isNotNull())
    counts = FT.hashed_counts(df, "id", "tokens")
    n = df.count()
    ours = {r["bucket"]: r["idf"] for r in FT.idf_table(counts, "bucket", n).collect()}
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=100).transform(df)
    weights = IDF(inputCol="tf", outputCol="w").fit(tf).idf.toArray()
    for bucket, idf in ours.items():
        assert math.isclose(idf, weights[bucket], rel_tol=1e-12)
        assert math.isclose(idf, math.log((n + 1) / (1 + sum(1 for _, t in DOCS if t and bucket in _buckets(spark, t)))), rel_tol=1e-12)


def _buckets(spark, tokens):
    row = spark.createDataFrame([(tokens,)], "t array<string>")
    v = HashingTF(inputCol="t", outputCol="v", numFeatures=100).transform(row).first()["v"]
    return set(int(i) for i in v.indices)


def test_vocabulary_order_and_partition_independence(spark):
    expected = [("a", 4), ("y", 2), ("b", 2), ("", 1), ("c", 1), ("x", 1), ("z", 1), ("á", 1), ("Á", 1)]
    expected = sorted(expected, key=lambda p: (-p[1], p[0]))
    for parts in (1, 3, 7):
        got = FT.build_vocabulary(_docs(spark, parts), "tokens").orderBy("idx").collect()
        assert [(r["term"], r["n"]) for r in got] == expected
        assert [r["idx"] for r in got] == list(range(len(expected)))


def test_vocabulary_cap_and_document_frequency(spark):
    got = FT.build_vocabulary(_docs(spark), "tokens", size=2, doc_col="id").orderBy("idx").collect()
    assert [(r["term"], r["n"], r["df"]) for r in got] == [("a", 4, 2), ("b", 2, 2)]


def test_bag_of_words_matches_count_vectorizer(spark):
    df = _docs(spark).where(F.col("tokens").isNotNull())
    vocab = FT.build_vocabulary(df, "tokens", size=4)
    ours = {(r["id"], r["idx"]): r["count"] for r in FT.bag_of_words(df, "id", "tokens", vocab).collect()}
    terms = FT.vocabulary_terms(vocab)
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="v")
    theirs = {}
    for r in cv.transform(df).collect():
        for i, v in zip(r["v"].indices, r["v"].values):
            theirs[(r["id"], int(i))] = float(v)
    assert ours == theirs


def test_lemmatize_golden(spark):
    lemmas = spark.createDataFrame(
        [(w,) for w in ["cat", "bus", "box", "church", "woman", "city", "axis", "ax", "glass", "cats", "wish"]] + [("cat",)],
        "lemma string",
    )
    exceptions = spark.createDataFrame(
        [("axes", "axis"), ("axes", "ax"), ("geese", "goose"), ("axes", "axis")], "form string, lemma string"
    )
    docs = spark.createDataFrame(
        [
            (1, ["cats", "buses", "boxes", "churches", "women", "cities", "axes", "glasses", "wishes", "dogs"]),
            (2, []),
            (3, None),
            (4, ["geese", "cat", "s", ""]),
        ],
        "id int, tokens array<string>",
    )
    got = {r["id"]: r["tokens"] for r in FT.lemmatize(docs, "id", "tokens", lemmas, exceptions).collect()}
    assert got[1] == ["cat", "bus", "box", "church", "woman", "city", "ax", "glass", "wish", "dogs"]
    assert got[2] == []
    assert got[3] is None
    assert got[4] == ["geese", "cat", "s", ""]


def test_weighted_counts_clean_the_text_once(spark, odd_dir):
    weighted = token_jobs.vocabulary_tfidf(spark, odd_dir)
    assert "regexp_replace" not in weighted._jdf.queryExecution().optimizedPlan().toString()
