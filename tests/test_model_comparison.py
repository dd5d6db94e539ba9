"""The three models of the comparison learn from the shared features."""

from __future__ import annotations

import pytest

from topicsift.plans import classify


def test_models_beat_the_largest_class(spark, small_dir):
    found = {r["model"]: r["accuracy"] for r in classify.model_comparison(spark, small_dir).collect()}
    predicted = classify.naive_bayes_holdout(spark, small_dir).select("category", "predicted").collect()
    same = sum(r["category"] == r["predicted"] for r in predicted) / len(predicted)
    sizes = [sum(r["category"] == c for r in predicted) for c in {r["category"] for r in predicted}]
    assert found["naive_bayes"] == pytest.approx(same)
    assert min(found.values()) > max(sizes) / len(predicted)
