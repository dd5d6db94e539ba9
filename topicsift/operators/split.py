"""Reproducible splits keyed by a row id.

A row's bucket is the first 8 hex digits of ``md5('<seed>:<id>')`` read as
an unsigned integer, modulo 100.  It depends only on the id and the seed,
so the split does not change with partitioning, file layout or retries,
unlike ``randomSplit``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def digest(id_col: str, seed: int = 42) -> Column:
    """Lower-case hex md5 of ``'<seed>:' + decimal id``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def hash_bucket(id_col: str, seed: int = 42, buckets: int = 100) -> Column:
    prefix = F.conv(F.substring(digest(id_col, seed), 1, 8), 16, 10).cast("long")
    return F.pmod(prefix, F.lit(buckets))


def weighted_split_column(id_col: str, weights=(0.7, 0.3), names=("train", "test"), seed: int = 42) -> Column:
    """Part name per row: bucket below 100 * cumulative weight picks the part."""
    total = float(sum(weights))
    bucket = hash_bucket(id_col, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(round(acc * 100))
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(bucket < bound, F.lit(name)).otherwise(expr)
    return expr


def weighted_split(df: DataFrame, id_col: str, weights=(0.7, 0.3), seed: int = 42) -> list[DataFrame]:
    """Disjoint parts of approximately the given weights."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = df.withColumn("_part", weighted_split_column(id_col, weights, names, seed))
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]


def _bucket_walk(counts: dict[str, int], position: int) -> tuple[str, int]:
    """The bucket holding the ``position``-th row (1-based) in key order,
    and the row's position inside it."""
    for key in sorted(counts):
        if position <= counts[key]:
            return key, position
        position -= counts[key]
    raise ValueError("position beyond the counted rows")


def holdout_cut(df: DataFrame, id_col: str, n_test: int, seed: int = 42):
    """The ``(digest, id)`` key of the ``n_test``-th row in digest order.

    ``id_col`` must be unique.  md5 digests are uniform, so the rows are
    located by prefix histograms instead of a sort: the first four hex
    digits give at most 65,536 counts, the next four narrow the cut to one
    eight-digit bucket, whose few keys (about n / 2**32) are read and
    ordered.  Each pass reads only the id column.
    """
    keyed = df.select(F.col(id_col).alias("_id"), digest(id_col, seed).alias("_digest"))
    first = F.substring("_digest", 1, 4)
    counts = {r["p"]: r["n"] for r in keyed.groupBy(first.alias("p")).count().withColumnRenamed("count", "n").collect()}
    p1, k = _bucket_walk(counts, n_test)
    inner = keyed.where(first == p1)
    second = F.substring("_digest", 5, 4)
    counts = {r["p"]: r["n"] for r in inner.groupBy(second.alias("p")).count().withColumnRenamed("count", "n").collect()}
    p2, k = _bucket_walk(counts, k)
    keys = sorted(
        (r["_digest"], r["_id"])
        for r in inner.where(second == p2).select("_digest", "_id").collect()
    )
    return keys[k - 1]


def exact_holdout_column(df: DataFrame, id_col: str, test_size: float = 0.2, seed: int = 42, part_col: str = "part") -> DataFrame:
    """Mark exactly ``ceil(test_size * n)`` rows as ``test``, the rest ``train``.

    Rows are ordered by the md5 digest of ``'<seed>:' + id``, ties by id;
    ``id_col`` must be unique.  The cut key is found from small prefix
    histograms (``holdout_cut``), so the rows themselves are never sorted,
    shuffled or rewritten: each row compares its own key with the cut.
    """
    n = df.count()
    n_test = math.ceil(test_size * n)
    if n_test == 0:
        return df.withColumn(part_col, F.lit("train"))
    cut_digest, cut_id = holdout_cut(df, id_col, n_test, seed)
    d = digest(id_col, seed)
    in_test = (d < F.lit(cut_digest)) | ((d == F.lit(cut_digest)) & (F.col(id_col) <= F.lit(cut_id)))
    return df.withColumn(part_col, F.when(in_test, F.lit("test")).otherwise(F.lit("train")))


def exact_holdout(df: DataFrame, id_col: str, test_size: float = 0.2, seed: int = 42):
    """``(train, test)`` with a test part of exactly ``ceil(test_size * n)`` rows."""
    tagged = exact_holdout_column(df, id_col, test_size, seed, "_part")
    return (
        tagged.where(F.col("_part") == "train").drop("_part"),
        tagged.where(F.col("_part") == "test").drop("_part"),
    )
