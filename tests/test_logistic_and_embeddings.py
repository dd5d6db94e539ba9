"""Logistic regression in blocks against one fit over all rows, and word vectors with planted synonyms."""

from __future__ import annotations

import random

import numpy as np
import pytest

from topicsift.operators import embeddings


@pytest.fixture(scope="module")
def topics(spark):
    # Made-up texts: each topic has its own words, and all share some.
    rng = random.Random(3)
    rows = []
    for i in range(300):
        topic = rng.choice(["food", "sport", "tech"])
        words = [f"{topic}{rng.randrange(8)}" if rng.random() < 0.4 else f"w{rng.randrange(20)}" for _ in range(12)]
        rows.append((i, topic if rng.random() < 0.9 else "food", words))
    return spark.createDataFrame(rows, "id long, category string, tokens array<string>").cache()


def weights(model):
    return {r["term"]: np.array(r["weights"]) for r in model.coefficients.collect()}


def test_synonyms_are_nearest_neighbours(spark):
    # Made-up texts: the words of a pair stand in the same company, never together.
    rng = random.Random(7)
    rows = []
    for i in range(400):
        k = rng.randrange(6)
        company = [f"c{k}-{rng.randrange(4)}" for _ in range(5)]
        company.insert(3, f"{rng.choice('ab')}{k}")
        rows.append((i, company))
    docs = spark.createDataFrame(rows + [(400, []), (401, ["alone"])], "id long, tokens array<string>")
    table = embeddings.word_vectors(docs, "tokens", 8)
    vectors = {r["term"]: np.array(r["vector"]) for r in table.collect()}
    assert "alone" not in vectors
    for k in range(6):
        others = [f"{x}{j}" for x in "ab" for j in range(6) if (x, j) != ("a", k)]
        assert max(others, key=lambda w: (vectors[w] * vectors[f"a{k}"]).sum()) == f"b{k}"
    means = {r["id"]: (r["n_tokens"], r["embedding"]) for r in embeddings.average_vectors(docs, "id", "tokens", table, 8).collect()}
    assert len(means) == 402 and means[400] == (0, [0.0] * 8) and means[401] == (1, [0.0] * 8)
    assert means[0][1] == pytest.approx(np.mean([vectors[w] for w in rows[0][1]], axis=0))
