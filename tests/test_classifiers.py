"""Classifiers against the majority share of their test part and against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from topicsift.functions.text import clean_text
from topicsift.operators.split import hash_bucket
from topicsift.plans import classify, topics, tuning, webroute


@pytest.fixture(scope="module")
def split_rows(spark, small_dir):
    rows = classify.split_tokens(spark, small_dir).withColumn("bucket", hash_bucket("article_id"))
    return rows.collect()


def _majority(rows) -> float:
    counts = Counter(r["category"] for r in rows)
    return max(counts.values()) / sum(counts.values())


@pytest.mark.parametrize("job", ["train_logistic_counts", "train_random_forest", "train_boosted_trees_ovr"])
def test_predictions_reach_the_majority_share(spark, small_dir, split_rows, job):
    test = {r["article_id"]: r["category"] for r in split_rows if r["part"] == "test"}
    trained = {r["category"] for r in split_rows if r["part"] == "train"}
    predicted = getattr(classify, job)(spark, small_dir).collect()
    assert {r["article_id"]: r["category"] for r in predicted} == test and len(predicted) == len(test)
    assert {r["predicted"] for r in predicted} <= trained
    assert sum(r["predicted"] == r["category"] for r in predicted) / len(test) >= _majority(predicted)


def test_title_and_summary_report(spark, small_dir):
    rows = classify.P.usable_articles(classify.articles(spark, small_dir))
    tokens = classify.FT.token_table(rows).withColumn("bucket", hash_bucket("article_id")).collect()
    train = [r for r in tokens if r["bucket"] < 70]
    test = [r for r in tokens if r["bucket"] >= 70]
    words = sum(len({t for r in train for t in r[c]}) for c in ("title", "summary"))
    together = classify.title_summary_logistic(spark, small_dir).first()
    alone = classify.bigram_logistic_classifier(spark, small_dir).first()
    assert tuple(together)[:3] == (len(train), len(test), 200 + words)
    assert tuple(alone)[:2] == (len(train), len(test))
    assert together["accuracy"] >= _majority(test) and alone["accuracy"] >= _majority(test)


def _bayes_hits(train, test, s: float) -> int:
    docs = Counter(r["category"] for r in train)
    counts = defaultdict(Counter)
    for r in train:
        counts[r["category"]].update(r["tokens"])
    vocabulary = set().union(*counts.values())
    totals = {c: sum(counts[c].values()) for c in docs}

    def score(c, tokens):
        prior = math.log((docs[c] + s) / (len(train) + s * len(docs)))
        known = (math.log((counts[c][t] + s) / (totals[c] + s * len(vocabulary))) for t in tokens if t in vocabulary)
        return prior + sum(known)

    return sum(min(docs, key=lambda c: (-score(c, r["tokens"]), -docs[c], c)) == r["category"] for r in test)


def test_tuning_matches_plain_cross_validation(spark, small_dir, split_rows, tmp_path):
    train = [r for r in split_rows if r["part"] == "train"]
    test = [r for r in split_rows if r["part"] == "test"]
    got = {r["candidate"]: r for r in tuning.tune_classifier(spark, small_dir, str(tmp_path / "model")).collect()}
    for name, s in tuning.SMOOTHINGS.items():
        hits = sum(
            _bayes_hits([r for r in train if r["bucket"] % 4 != k], [r for r in train if r["bucket"] % 4 == k], s)
            for k in range(4)
        )
        assert got[name]["cv_accuracy"] == pytest.approx(hits / len(train))
    chosen = [r for r in got.values() if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in got.values())
    assert all(r["holdout_accuracy"] is None for r in got.values() if not r["chosen"])
    if chosen[0]["candidate"] in tuning.SMOOTHINGS:
        hits = _bayes_hits(train, test, tuning.SMOOTHINGS[chosen[0]["candidate"]])
        assert chosen[0]["holdout_accuracy"] == pytest.approx(hits / len(test))
    assert any((tmp_path / "model").iterdir())
    assert all(got[name]["cv_accuracy"] >= _majority(train) for name in tuning.PENALTIES)


def test_a_chosen_logistic_regression_is_saved_with_its_terms(spark, tmp_path):
    rows = [(i, "ab"[i % 2], [["x", "y"], ["z"]][i % 2], "test" if i > 15 else "train") for i in range(20)]
    df = spark.createDataFrame(rows, "article_id long, category string, tokens array<string>, part string")
    assert tuning.correct_predictions(df, ["logistic_0.01"], str(tmp_path / "m")) == {"logistic_0.01": 4}
    assert spark.read.parquet(str(tmp_path / "m" / "terms")).count() == 3
    assert (tmp_path / "m" / "model").exists()
    weights = {r["term"]: r["weights"] for r in spark.read.parquet(str(tmp_path / "m" / "model")).collect()}
    assert weights.keys() == {" ", "x", "y", "z"} and weights["x"][0] > weights["x"][1] and weights["z"][1] > weights["z"][0]


def test_message_accuracy_follows_from_the_scores(spark, odd_dir):
    labels = spark.read.parquet(f"{odd_dir}/message_labels.parquet").select("msg_id", clean_text("category")).collect()
    channels = {r["msg_id"]: r["channel"] for r in spark.read.parquet(f"{odd_dir}/messages.parquet").collect()}
    scores = [
        {r["msg_id"]: r["category"] for r in job(spark, odd_dir).collect()}
        for job in (classify.score_messages_naive_bayes, webroute.score_message_batch)
    ]
    expected = defaultdict(list)
    for msg_id, label in labels:
        if msg_id in channels and label is not None and label.strip(" ") not in ("", "news", "nation"):
            expected[channels[msg_id]].append([(s[msg_id] or "").strip(" ") == label.strip(" ") for s in scores])
    got = {r["channel"]: tuple(r)[1:] for r in topics.message_accuracy(spark, odd_dir).collect()}
    assert got == {
        c: (len(hits), *(pytest.approx(sum(h[i] for h in hits) / len(hits)) for i in (0, 1)))
        for c, hits in expected.items()
    }
