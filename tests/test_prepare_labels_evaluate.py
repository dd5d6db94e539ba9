"""Row filters, label numbering and evaluation on small hand-made rows."""

from __future__ import annotations

import math

from topicsift.operators import evaluate as E
from topicsift.operators import labels as L
from topicsift.operators import prepare as P

ROWS = [
    (1, "sport", "T", "s"),
    (2, "news", "T", "s"),
    (3, "News", "T", "s"),
    (4, None, "T", "s"),
    (5, "nation", None, "s"),
    (6, "tech", "", ""),
    (7, "tech", "T", None),
    (8, " Tech", "T", "s"),
]
SCHEMA = "article_id long, category string, title string, summary string"


def test_filters_and_funnel(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(r[0] for r in P.drop_null_rows(df).collect()) == [1, 2, 3, 6, 8]
    assert sorted(r[0] for r in P.drop_null_subset(df).collect()) == [1, 2, 3, 5, 6, 7, 8]
    assert sorted(r[0] for r in P.exclude_categories(df).collect()) == [1, 3, 6, 7, 8]
    funnel = {r["stage"]: r["n"] for r in P.cleaning_funnel(df).collect()}
    assert funnel == {"loaded": 8, "no_nulls": 5, "no_excluded": 4}
    usable = {r["article_id"]: r["category"] for r in P.usable_articles(df).collect()}
    assert usable == {1: "sport", 3: "news", 6: "tech", 8: " tech"}


def test_null_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(path)
    plan = P.drop_null_rows(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(article_id), IsNotNull(category)" in plan


def test_label_order_ties_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("b",), ("a",), ("d",), (None,)], "category string")
    assert L.label_counts(df) == [("a", 2), ("b", 2), ("c", 2), ("d", 1)]
    indexed = L.index_labels(df)
    got = {r["category"]: r["label"] for r in indexed.collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": 2.0, "d": 3.0, None: None}


def test_fixed_labels(spark):
    df = spark.createDataFrame([("science",), ("travel",), ("health",), (None,)], "c string")
    assert [r[0] for r in df.select(L.map_fixed_labels("c")).collect()] == [0.0, 13.0, None, None]


def test_metrics(spark):
    pred = spark.createDataFrame(
        [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a"), ("c", None)], "category string, predicted string"
    )
    per = {r["category"]: r for r in E.class_metrics(pred).collect()}
    assert (per["a"]["support"], per["a"]["predicted_n"], per["a"]["tp"]) == (2, 2, 1)
    assert math.isclose(per["b"]["precision"], 2 / 3) and per["b"]["recall"] == 1.0
    assert per["c"]["f1"] == 0.0
    w = E.weighted_metrics(pred).first()
    assert w["n"] == 6 and math.isclose(w["accuracy"], 3 / 6)
    f1_b = 2 * (2 / 3) / (2 / 3 + 1)
    assert math.isclose(w["weighted_f1"], (2 * 0.5 + 2 * f1_b + 0) / 6)
    assert E.accuracy(pred).first()["accuracy"] == 0.5
    assert sorted(tuple(r) for r in E.confusion_counts(pred).collect() if r[1]) == [("a", "a", 1), ("a", "b", 1), ("b", "b", 2), ("c", "a", 1)]
