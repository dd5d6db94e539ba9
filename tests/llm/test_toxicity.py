"""Toxicity: exact search against brute force, held-out accuracy, odd rows."""

from __future__ import annotations

import os
import pickle
import random

import numpy as np
from pyspark.sql import functions as F

from topicsift.llm import toxicity


WORDS = [f"w{last}" for last in "abcdefghijklmnopqrstuvwxyz"]


def random_index(rng, examples, terms):
    rows = []
    for example in range(examples):
        at = sorted(rng.sample(range(terms), rng.randint(1, 6)))
        weight = np.array([rng.choice([1.0, 2.0, 3.0]) for _ in at])
        rows += [(t, example, w) for t, w in zip(at, weight / np.linalg.norm(weight))]
    postings = tuple(np.array(x) for x in zip(*rows))
    words = np.array([int.from_bytes(word.encode(), "little") for word in WORDS[:terms]])
    label = np.array([rng.randint(0, 1) for _ in range(examples)], float)
    return toxicity.ExampleIndex(words, np.ones(terms), list(range(examples)), label, np.ones(examples), postings)


def test_nearest_examples_are_those_of_brute_force():
    rng = random.Random(3)
    index = pickle.loads(pickle.dumps(random_index(rng, 700, 20)))
    dense = np.zeros((20, 700))
    dense[index.postings[:2]] = index.postings[2]
    for _ in range(50):
        text = " ".join(rng.choices(WORDS[:20], k=rng.randint(1, 12)))
        at, weight = index.vector(text)
        scores = np.round(weight @ dense[at], 5)
        near, similar = index.nearest(text)
        best = np.sort(scores[scores > 0])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(similar, best, atol=2e-5)
        assert np.allclose(similar, scores[near], atol=2e-5)
        if len(near):
            scores[near[0]] = 0
            others = np.sort(scores[scores > 0])[::-1][: toxicity.NEIGHBOURS]
            assert np.allclose(index.nearest(text, int(near[0]))[1], others, atol=2e-5)


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL")
    right = rows.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    found = rows.where("toxic = 1").agg(F.avg("predicted")).first()[0]
    assert right > 0.97 and found > 0.85


def test_odd_rows_and_missing_labels(spark):
    # Texts made up for the test; "zzgrr" stands for an insult.
    rows = [(i, f"plain words number {i % 7} here" + (" zzgrr you" if i % 3 == 0 else "")) for i in range(60)]
    rows += [(100, None), (101, ""), (None, "zzgrr you"), (102, "zzgrr " * 20_000), (3, "plain words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "'x' AS label")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(7, None), (999, 1)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in kept.collect())
    assert ids == sorted([-1, 100, 101, *[i for i in range(60) if i % 3]])
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == len(rows)
    assert toxicity.drop_toxic(docs, labels.where("toxic = 0")).count() == len(rows)
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_a_copy_of_an_example_finds_it_by_rare_terms(spark):
    # Texts made up for the test; each "zz" word stands for an insult met only once.
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"zz{letters[i % 26]}{letters[i // 26]}" if i % 2 else f"plain{letters[i % 26]}{letters[i // 26]} words") for i in range(80)]
    docs = spark.createDataFrame(rows + [(100, rows[7][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels)).where("doc_id = 100").first()
    assert found["neighbours"][0] == 7 and found["similarities"][0] > 0.999
