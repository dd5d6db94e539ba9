"""Vocabulary coverage and the message report against brute-force Python.

Both run on the odd tables (nulls, repeated rows, repeated keys).  The
brute-force versions recompute the result from the rows Spark hands over
(split tokens, scored messages) with plain dictionaries and counters.
"""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from topicsift.plans import classify
from topicsift.sources.tables import read_table


def test_vocabulary_coverage_matches_brute_force(spark, odd_dir):
    got = {r["article_id"]: r for r in classify.vocabulary_coverage(spark, odd_dir).collect()}
    rows = classify.split_tokens(spark, odd_dir).collect()
    vocab = {t for r in rows if r["part"] == "train" for t in r["tokens"]}
    test = [r for r in rows if r["part"] == "test"]
    assert set(got) == {r["article_id"] for r in test}
    for r in test:
        known = sum(1 for t in r["tokens"] if t in vocab)
        g = got[r["article_id"]]
        assert (g["tokens"], g["known"]) == (len(r["tokens"]), known)
        expected = known / len(r["tokens"]) if r["tokens"] else None
        assert g["coverage"] == expected or abs(g["coverage"] - expected) < 1e-12


def test_message_report_counts_each_distinct_message_once(spark, odd_dir):
    report = classify.message_category_counts(spark, odd_dir)
    assert report.columns == ["channel", "day", "category", "messages"]
    scored = {r["msg_id"]: r["category"] for r in classify.score_messages_naive_bayes(spark, odd_dir).collect()}
    msgs = read_table(spark, odd_dir, "messages").select(
        "msg_id", "channel", F.unix_seconds("sent_at").alias("s")
    ).collect()
    first = {}
    for m in msgs:
        first.setdefault(m["msg_id"], m)
    epoch = datetime.date(1970, 1, 1)
    expected = Counter(
        (m["channel"], epoch + datetime.timedelta(days=m["s"] // 86400), scored[i])
        for i, m in first.items()
    )
    got = {(r["channel"], r["day"], r["category"]): r["messages"] for r in report.collect()}
    assert got == dict(expected)
