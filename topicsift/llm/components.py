"""Connected components of a graph given as a table of links.

Alternating stars: every node points its larger neighbours to the smallest
node it knows, then its smaller ones, until each component is one star
around its smallest node.  The number of rounds grows with the logarithm of
the longest path.  A node with very many links costs each task one row in
the aggregate, and its rows in the join can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsift.session import checkpoint_root


def _point(links: DataFrame, larger: bool) -> DataFrame:
    """One half round over links ``(u, v)`` with ``u > v``."""
    if larger:  # each node with all its neighbours
        near = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:  # each node with its smaller neighbours
        near = links
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = near.join(least, "u")
    if larger:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return out.unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
    out = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link to another node.

    ``component`` is the smallest node it can reach, itself included.  Nodes
    are of any ordered type.  Repeated links, links of a node to itself and
    links with a null end change nothing.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("x"), F.col(b).alias("y"))
    now = ends.where("x <> y").select("u", "v").distinct().checkpoint()
    seen = None
    while True:
        # A fixed point: the same links again, told by their number and a sum over their hashes.
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark[0] == 0 or mark == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = mark
        now = _point(_point(now, larger=True), larger=False).checkpoint()
