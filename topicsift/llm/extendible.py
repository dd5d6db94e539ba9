"""Extendible-hash directory: which prefix of a hash names a row's bucket.

A bucket is a prefix of the 64-bit hash.  Only a bucket whose weight is
above the limit splits, on one more bit, so light regions keep short
prefixes and heavy ones get long ones.  The weights are summed by Spark;
the driver sees sums per prefix, a small multiple of ``total / limit``
numbers, never rows.

A bucket is written as a node number: a leading 1 bit followed by the
prefix, so node 1 is the whole hash space and node ``n`` splits into
``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 62
_BROADCAST_BUCKETS = 500_000  # 16 bytes each: at most 8 MB


def node_at(key_hash: Column, depth: int) -> Column:
    """Node of ``key_hash`` among the buckets of ``depth`` bits."""
    if depth == 0:
        return F.lit(1).cast("long")
    return F.shiftrightunsigned(key_hash, 64 - depth) + F.lit(1 << depth)


def build_directory(rows: DataFrame, hash_col: str, weight_col: str, limit: int) -> dict[int, int]:
    """Buckets as ``{node: weight}``, split until none is above ``limit``.

    ``rows`` is read once per round of splits, so pass a stored table or a
    cheap plan.  Rows that share one hash can't be told apart by any bit:
    a bucket that holds a single hash value stays whole, whatever its weight.
    Without rows there is one bucket of weight 0.
    """
    h = F.col(hash_col)
    total = rows.agg(F.sum(weight_col)).first()[0] or 0
    depth = min(HASH_BITS, math.ceil(math.log2(max(1, total / limit))) + 2)
    leaves: dict[int, int] = {}
    roots = [1]
    while roots:
        inside = rows if roots == [1] else _inside(rows, h, roots)
        found = {
            r["node"]: (r["weight"] or 0, r["lo"] == r["hi"])
            for r in inside.groupBy(node_at(h, depth).alias("node"))
            .agg(F.sum(weight_col).alias("weight"), F.min(h).alias("lo"), F.max(h).alias("hi"))
            .collect()
        }
        weight: dict[int, int] = {}
        for node, (w, _) in found.items():
            while node:
                weight[node] = weight.get(node, 0) + w
                node //= 2
        heavy, waiting = [], list(roots)
        while waiting:
            node = waiting.pop()
            w = weight.get(node, 0)
            if w <= limit or found.get(node, (0, False))[1]:
                leaves[node] = w
            elif node in found:
                heavy.append(node)
            else:
                waiting += [2 * node, 2 * node + 1]
        if depth == HASH_BITS:
            leaves.update({node: weight[node] for node in heavy})
            heavy = []
        depth = min(HASH_BITS, depth + 4)
        roots = heavy
    return leaves


def _inside(rows: DataFrame, h: Column, nodes: list[int]) -> DataFrame:
    """Rows whose hash lies in one of ``nodes``, which all have one depth."""
    wanted = rows.sparkSession.createDataFrame([(n,) for n in nodes], "_node long")
    at = node_at(h, nodes[0].bit_length() - 1)
    return rows.join(_sized(wanted, len(nodes)), at == F.col("_node"), "left_semi")


def _sized(table: DataFrame, buckets: int) -> DataFrame:
    return F.broadcast(table) if buckets <= _BROADCAST_BUCKETS else table


def in_hash_order(directory: dict[int, int]) -> dict[int, int]:
    """``{node: position}`` of the buckets, counted from 0 in the order of their hashes."""
    return {n: i for i, n in enumerate(sorted(directory, key=lambda n: n << (64 - n.bit_length())))}


def own_prefix(df: DataFrame) -> str:
    """Underscores that begin no column name of ``df``."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def locate(
    df: DataFrame, key_hash: Column, directory: dict[int, int], bucket_col: str, **numbers: dict[int, int]
) -> DataFrame:
    """Add each row's bucket (a node number) and, under the names given, further numbers of the bucket.

    One lookup per prefix length in use; each is broadcast while the
    directory is small and a plain join beyond that.
    """
    by_depth: dict[int, list[tuple[int, ...]]] = {}
    for node in directory:
        by_depth.setdefault(node.bit_length() - 1, []).append((node, *(n[node] for n in numbers.values())))
    own = own_prefix(df)
    added = [bucket_col, *numbers]
    out = df.withColumn(f"{own}hash", key_hash)
    for depth, leaves in by_depth.items():
        columns = [f"{own}{i}_{depth}" for i in range(len(added))]
        table = df.sparkSession.createDataFrame(leaves, ", ".join(f"{c} long" for c in columns))
        out = out.join(_sized(table, len(leaves)), node_at(F.col(f"{own}hash"), depth) == F.col(columns[0]), "left")
    found = {name: F.coalesce(*[F.col(f"{own}{i}_{d}") for d in by_depth]) for i, name in enumerate(added)}
    return out.withColumns(found).drop(f"{own}hash", *[f"{own}{i}_{d}" for i in range(len(added)) for d in by_depth])


def prefix_bits(node: Column) -> Column:
    """A node number as its prefix in binary digits; empty for the whole space."""
    return F.substring(F.bin(node), 2, 64)
