"""Learning from labels, intervals of differences, and distinct counts over days."""

from __future__ import annotations

import os
import random
import re
from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

from topicsift.operators import evaluate, prepare
from topicsift.operators import naive_bayes as NB
from topicsift.operators.split import hash_bucket
from topicsift.plans import collection, daily
from topicsift.sources.tables import read_table
from topicsift.streaming import learning, scoring


def test_intervals_against_resampling_rows():
    rows = [1] * 30 + [-1] * 12 + [0] * 58
    rng = random.Random(1)
    drawn = sorted(sum(rng.choices(rows, k=100)) / 100 for _ in range(4000))
    low, high = evaluate.difference_interval(100, 30, 12)
    assert low == pytest.approx(drawn[100], abs=0.02) and high == pytest.approx(drawn[3900], abs=0.02)
    assert evaluate.difference_interval(7, 0, 0) == (0.0, 0.0)
    assert evaluate.difference_interval(3, 1, 2)[0] == -1.0


def test_distinct_counts_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert {tuple(r) for r in prepare.distinct_counts(empty, ["a", "b"]).collect()} == {("a", 0), ("b", 0)}


def test_distinct_counts_over_days_against_exact_ones(spark, odd_dir):
    rows = read_table(spark, odd_dir, "articles").select("fetched_at", "link", "source", "author").collect()
    days = [(r["fetched_at"].astimezone(timezone.utc).date() if r["fetched_at"].tzinfo else r["fetched_at"].date(), r) for r in rows]
    found = {(r["day"], r["column"]): r["n"] for r in collection.rolling_distinct_counts(spark, odd_dir).collect()}
    assert len(found) == 4 * len({d for d, _ in days})
    for day in sorted({d for d, _ in days})[::20]:
        near = [r for d, r in days if day - timedelta(29) <= d <= day]
        for column in ("link", "source", "author"):
            assert found[day, column] == pytest.approx(len({r[column] for r in near} - {None}), rel=0.05)
        assert found[day, "term"] >= 0


def test_labels_are_learned_once_in_any_order(spark, tmp_path):
    # Messages and labels made up for the test; some come twice, late, or without the other.
    topics = ["food", "Sport ", "news", "", None]
    messages = [(i, None if i % 17 == 0 else f"word{i % 7} {topics[i % 2]} again") for i in range(120)]
    labels = [(i, topics[i % 5]) for i in range(10, 140, 1)]
    base = spark.createDataFrame([("food", ["food", "tasty"]), ("tech", ["chip"])], "category string, tokens array<string>")
    model = NB.fit_naive_bayes(base, "category", "tokens")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
    folder, checkpoint = f"{tmp_path}/learned", f"{tmp_path}/checkpoint"

    def run():
        streams = [scoring.message_stream(spark, f"{tmp_path}/{n}", s) for n, s in (("messages", "msg_id long, message string"), ("labels", "msg_id long, category string"))]
        query = learning.start_learning(*streams, folder, checkpoint)
        query.awaitTermination()
        return query.lastProgress

    write(messages[60:], "msg_id long, message string", "messages")
    write(labels[:70], "msg_id long, category string", "labels")
    progress = run()
    assert any("rocksdb" in k for k in progress["stateOperators"][0]["customMetrics"])
    write(messages[:60] + messages[90:100], "msg_id long, message string", "messages")
    write(labels[70:], "msg_id long, category string", "labels")
    run()
    # The last batch wasn't noted as done, so it runs again.
    last = max((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    run()

    texts = dict(messages)
    kept = [(i, c.strip().lower(), re.sub(r"\d", "", texts[i]).lower().split(" ")) for i, c in labels if c in ("food", "Sport ") and texts.get(i)]
    rows = spark.createDataFrame(kept, "msg_id long, category string, tokens array<string>").withColumn("b", hash_bucket("msg_id"))
    held_out = {r["msg_id"] for r in rows.where("b >= 80").collect()}
    found = learning.held_out_messages(spark, folder)
    assert sorted(r["msg_id"] for r in found.collect()) == sorted(held_out) and held_out
    train = rows.where("b < 80").select("category", F.filter("tokens", lambda t: t != "again").alias("tokens"))
    whole = NB.fit_naive_bayes(base.union(train), "category", "tokens")
    after = learning.learned_model(model, spark, folder)
    assert (after.classes, after.docs, after.tokens, after.vocabulary_size) == (whole.classes, whole.docs, whole.tokens, whole.vocabulary_size)
    assert {r["term"]: r["counts"] for r in after.terms.collect()} == {r["term"]: r["counts"] for r in whole.terms.collect()}
    compared = learning.compare_on_held_out(model, after, found).collect()
    assert {r["msg_id"] for r in compared} == held_out and {r["before"] for r in compared} <= {"food", "tech"}


def test_a_repeated_day_leaves_the_same_table(spark, odd_dir, tmp_path):
    usable = daily.dated_articles(read_table(spark, odd_dir, "articles")).cache()
    days = sorted(r["day"] for r in usable.select("day").distinct().collect())
    first, middle, last = days[0], days[-3], days[-1]
    table = lambda: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/features").collect()))
    daily.load_days(usable, str(tmp_path), first, middle)
    before = table()
    old_files = {p for p in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        daily.load_days(usable, str(tmp_path), middle + timedelta(1), last)
    after = table()
    assert [r for r in after if r[-1] <= middle] == before and len(after) > len(before)
    assert len({r[:3] for r in after}) == len(after)
    assert all(p.exists() for p in old_files)
    assert daily.loaded_until(spark, str(tmp_path)) == last
