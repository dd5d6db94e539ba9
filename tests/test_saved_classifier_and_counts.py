"""Reuse of the saved classifier, complete word counts and edge cases of tokens and counts."""

from __future__ import annotations

import os

from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from topicsift.functions.tokens import tokenize
from topicsift.operators import features, labels, prepare
from topicsift.plans import collection, webroute


def test_scoring_uses_the_saved_model_until_the_articles_change(spark, data_root, tmp_path, monkeypatch):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "articles.parquet"))
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "messages.parquet"))
    rows.write.parquet(str(tmp_path / "articles.parquet"))
    messages.write.parquet(str(tmp_path / "messages.parquet"))
    webroute.train_and_save_classifier(spark, str(tmp_path))
    trained = []
    monkeypatch.setattr(webroute, "train_and_save", lambda *a: trained.append(a) or {"model_dir": "new"})
    scored = webroute.score_message_batch(spark, str(tmp_path))
    assert scored.count() == messages.select("msg_id").distinct().count() and not trained
    rows.limit(5).write.mode("append").parquet(str(tmp_path / "articles.parquet"))
    assert webroute.saved_classifier(spark, str(tmp_path)) == "new"


def test_word_counts_keep_every_term(spark):
    rows = [(1, ["a", "b", "a"]), (2, []), (3, [f"t{i}" for i in range(50)])]
    df = spark.createDataFrame(rows, "id long, tokens array<string>")
    out = {r["id"]: r["counts"] for r in features.add_word_counts(df, "id", {"tokens": "counts"}).collect()}
    assert {k: float(v.values.sum()) for k, v in out.items()} == {1: 3.0, 2: 0.0, 3: 50.0}
    assert out[1].size == 52 and out[1][0] == 2.0


def test_tokens_before_a_final_line_terminator(spark):
    texts = ["a b " + end for end in ("", "\n", *map(chr, (0x85, 0x2028, 0x2029)))]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("own", tokenize("text"))
    assert all(r["own"] == r["stock"] for r in Tokenizer(inputCol="text", outputCol="stock").transform(df).collect())


def test_distinct_counts_of_a_column_without_values(spark):
    df = spark.createDataFrame([("x", None), ("y", None), ("x", None)], "a string, b string")
    assert {tuple(r) for r in prepare.distinct_counts(df, ["a", "b"]).collect()} == {("a", 2), ("b", 0)}


def test_models_have_as_many_classes_as_labels(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",)], "category string")
    found = labels.indexer(["x", "y"]).transform(df)
    assert found.schema["label"].metadata["ml_attr"]["vals"] == ["x", "y"]


def test_counting_rows_does_not_shuffle_them(spark, odd_dir):
    plan = collection.row_count(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan
    assert collection.row_count(spark, odd_dir).first()["n"] == spark.read.parquet(f"{odd_dir}/articles.parquet").agg(F.count("*")).first()[0]
