"""Splits are disjoint, complete, sized as promised and independent of partitioning."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from topicsift.operators import split as S
from topicsift.operators.ranking import global_rank


def _bucket(i: int, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) % 100


def test_hash_bucket_matches_python_md5(spark):
    ids = [0, 1, 2, 7100000000002, 2**40 + 5, -3]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r["id"]: r["b"] for r in df.select("id", S.hash_bucket("id").alias("b")).collect()}
    assert got == {i: _bucket(i) for i in ids}


def test_weighted_split_is_disjoint_complete_and_stable(spark):
    base = spark.range(0, 5000).withColumnRenamed("id", "k")
    results = []
    for parts in (1, 5, 13):
        train, test = S.weighted_split(base.repartition(parts), "k", (0.7, 0.3))
        a = {r[0] for r in train.collect()}
        b = {r[0] for r in test.collect()}
        assert not a & b and len(a | b) == 5000
        results.append((a, b))
        assert a == {i for i in range(5000) if _bucket(i) < 70}
    assert all(r == results[0] for r in results)


def test_exact_holdout_size(spark):
    for n in (1, 7, 100, 1234):
        base = spark.range(0, n).withColumnRenamed("id", "k").repartition(4)
        train, test = S.exact_holdout(base, "k", 0.2)
        test_ids = {r[0] for r in test.collect()}
        assert len(test_ids) == math.ceil(0.2 * n)
        assert train.count() == n - len(test_ids)
        digests = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i in range(n))
        assert test_ids == {i for _, i in digests[: math.ceil(0.2 * n)]}


def test_global_rank_is_exact(spark):
    rows = [(i % 17, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, i int").repartition(9)
    ranked = global_rank(df, [F.desc("g"), F.asc("i")], "r", num_partitions=6).collect()
    expected = sorted(rows, key=lambda p: (-p[0], p[1]))
    got = sorted(ranked, key=lambda r: r["r"])
    assert [r["r"] for r in got] == list(range(2000))
    assert [(r["g"], r["i"]) for r in got] == expected
