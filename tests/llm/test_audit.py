"""The filter audit against running every order row by row."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

from topicsift.llm import audit


def brute_force(rows, marks):
    """``rows`` of (doc_id, source, text), ``marks`` of doc_id to (quality, toxic)."""
    texts = defaultdict(list)
    for i, _, text in rows:
        texts[text or ""].append(i)
    failing = []
    for i, source, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        if len(words) < 200:
            fails.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if min(texts[text]) < i:
            fails.add("E")
        failing.append((source or "", fails, marks.get(i, (None, None))))
    found, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in failing}:
            left = [(fails, mark) for p, fails, mark in failing if p == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                fail = sum(name in r[0] for r in everyone)
                found[part, order, step] = (
                    len(left), len(gone), fail - len(gone), sum(r[0] == {name} for r in everyone),
                    sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone),
                )
                shapley[part, name] += len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def as_found(result):
    rows = result.collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_documents_against_brute_force(spark, odd_dir):
    read = lambda t, *c: [tuple(r) for r in spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).select(*c).collect()]
    marks = {i: (q, t) for i, q, t in read("labels", "doc_id", "quality", "toxic")}
    expected = brute_force(read("documents", "doc_id", "source", "text"), marks)
    assert as_found(audit.filter_interactions(spark, odd_dir)) == expected


def test_small_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [
        (1, "s", "copy"), (2, "t", "copy"), (3, None, "copy"), (4, "s", None), (5, "s", ""), (6, "s", long),
        (7, "t", long + " $"), (8, "t", "\x0b x\t\n" * 100_000), (9, "", "ÀÉ A"), (10, "s", long), (11, "s", " " + long + "\n"),
    ]
    marks = [(2, 1, 0), (3, None, 1), (10, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS mask", "2 AS part", "3 AS n")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    from pyspark.sql import functions as F

    run = lambda d, l: audit.audit_cells(audit.count_cells(d, l, audit.text_failures(F.col("text"))), "ABCDE")
    expected = brute_force(rows, {i: m for i, *m in marks})
    assert as_found(run(docs, labels)) == expected
    # Labels that come twice count once; rows that come twice are copies.
    assert as_found(run(docs, labels.union(labels))) == expected
    twice = {k: v for k, v in as_found(run(docs.union(docs), labels)).items() if k[1] == "EABCD" and k[2] == 1}
    assert sum(v[1] for v in twice.values()) == 2 * len(rows) - 7
    assert run(docs.limit(0), labels).count() == 0
    no_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert len(as_found(run(no_ids, labels.limit(0)))) == 3 * 600
