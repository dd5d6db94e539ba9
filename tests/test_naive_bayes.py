"""The DataFrame naive Bayes agrees with the formulas and with MLlib's NaiveBayes."""

from __future__ import annotations

import dataclasses
import math
from collections import Counter

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import functions as F

from topicsift.operators import naive_bayes as NB
from topicsift.operators.skew import hot_key_join

TRAIN = [
    (1, "sport", ["goal", "match", "goal", ""]),
    (2, "sport", ["match", "team"]),
    (3, "tech", ["chip", "code", "code"]),
    (4, "tech", ["code", "", "team"]),
    (5, "food", ["bread"]),
    (6, "sport", ["goal"]),
]
TEST = [
    (10, ["goal", "code"]),
    (11, ["unknown", "words"]),
    (12, []),
    (13, None),
    (14, ["code", "code", "chip", "goal"]),
    (15, ["bread", "bread", "team"]),
]


def _brute(train, doc):
    classes = Counter(c for _, c, _ in train)
    vocab = {t for _, _, ts in train for t in ts}
    n, k = len(train), len(classes)
    counts = {c: Counter() for c in classes}
    for _, c, ts in train:
        counts[c].update(ts)
    scores = {}
    for c in classes:
        total = sum(counts[c].values())
        s = math.log((classes[c] + 1) / (n + k))
        for t in doc:
            if t in vocab:
                s += math.log((counts[c][t] + 1) / (total + len(vocab)))
        scores[c] = s
    order = sorted(classes, key=lambda c: (-scores[c], -classes[c], c))
    best = order[0]
    z = sum(math.exp(v - scores[best]) for v in scores.values())
    return best, 1.0 / z


def test_predictions_match_brute_force(spark):
    train = spark.createDataFrame(TRAIN, "id int, category string, tokens array<string>")
    test = spark.createDataFrame(TEST, "id int, tokens array<string>")
    model = NB.fit_naive_bayes(train, "category", "tokens")
    got = {r["id"]: (r["predicted"], r["probability"]) for r in NB.predict_naive_bayes(model, test, "id", "tokens").collect()}
    assert set(got) == {t[0] for t in TEST}
    for i, doc in TEST:
        if doc is None:
            assert got[i] == (None, None)
            continue
        best, p = _brute(TRAIN, doc)
        assert got[i][0] == best
        assert math.isclose(got[i][1], p, rel_tol=1e-9)


def test_model_table_formulas(spark):
    train = spark.createDataFrame(TRAIN, "id int, category string, tokens array<string>")
    model = NB.fit_naive_bayes(train, "category", "tokens")
    rows = NB.model_table(model).collect()
    vocab = {t for _, _, ts in TRAIN for t in ts}
    assert len(rows) == 3 * len(vocab)
    r = next(x for x in rows if x["category"] == "tech" and x["term"] == "code")
    assert math.isclose(r["log_prior"], math.log((2 + 1) / (6 + 3)))
    assert math.isclose(r["log_theta"], math.log((3 + 1) / (6 + len(vocab))))


def test_matches_mllib_naive_bayes(spark):
    train = spark.createDataFrame(TRAIN, "id int, category string, tokens array<string>")
    test = spark.createDataFrame([t for t in TEST if t[1] is not None], "id int, tokens array<string>")
    cv = CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0).fit(train)
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    mllib = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(indexer.transform(cv.transform(train)))
    theirs = {r["id"]: indexer.labels[int(r["prediction"])] for r in mllib.transform(cv.transform(test)).collect()}
    ours_model = NB.fit_naive_bayes(train, "category", "tokens")
    ours = {r["id"]: r["predicted"] for r in NB.predict_naive_bayes(ours_model, test, "id", "tokens").collect()}
    assert ours == theirs


def test_other_smoothing_and_fewer_classes_need_no_new_fit(spark):
    train = spark.createDataFrame(TRAIN, "id int, category string, tokens array<string>")
    test = spark.createDataFrame([(1, ["goal", "code"]), (2, []), (3, None)], "id int, tokens array<string>")
    model = NB.fit_naive_bayes(train, "category", "tokens")
    refitted = NB.fit_naive_bayes(train, "category", "tokens", 0.1)
    first, second = (
        sorted(NB.predict_naive_bayes(m, test, "id", "tokens").collect())
        for m in (dataclasses.replace(model, smoothing=0.1), refitted)
    )
    assert first == second
    limited = NB.predict_naive_bayes(model, test, "id", "tokens", classes=["food", "tech"])
    assert {r["id"]: r["predicted"] for r in limited.collect()} == {1: "tech", 2: "tech", 3: None}
    assert all(r["predicted"] is None for r in NB.predict_naive_bayes(model, test, "id", "tokens", classes=[]).collect())


def test_one_unknown_token_in_every_document(spark):
    train = spark.createDataFrame(TRAIN, "id int, category string, tokens array<string>")
    model = NB.fit_naive_bayes(train, "category", "tokens")
    plain = spark.range(500).select("id", F.array(F.when(F.col("id") % 2 == 0, "goal").otherwise("code")).alias("tokens"))
    noisy = plain.withColumn("tokens", F.concat("tokens", F.array_repeat(F.lit("unseen"), 20)))
    expected, got = (sorted(NB.predict_naive_bayes(model, d, "id", "tokens").collect()) for d in (plain, noisy))
    assert got == expected and {r["predicted"] for r in got} == {"sport", "tech"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_equals_plain_join(spark, how):
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 70}") for i in range(3000)], "i int, term string")
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{j}", float(j)) for j in range(50)], "term string, v double")
    got = hot_key_join(big, small, "term", max_hot=4, how=how).collect()
    assert sorted(got, key=str) == sorted(big.join(small, "term", how).collect(), key=str)
