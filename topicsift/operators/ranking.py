"""Exact global ranks without funnelling rows through one task.

A window ``row_number()`` with no partition key moves every row into one
task.  Here the rows are range-partitioned and sorted instead, each row
gets its position inside its partition, and the per-partition row counts
(one small row per partition) become offsets.  The rank is exact, the
sort is distributed, and only the partition counts reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicsift.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based rank by ``order``, which must be a total order.

    The sorted data is checkpointed to the session's checkpoint folder so
    the counting pass and the ranking pass see identical partitions, and
    so a lost executor cannot change the ranks.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    positioned = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftrightunsigned(F.col("_row_id"), _POSITION_BITS)
    counts = dict(
        (r["pid"], r["n"])
        for r in positioned.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    width = max(counts) + 1 if counts else 1
    sizes = [counts.get(p, 0) for p in range(width)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (pid + 1).cast("int"))
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return positioned.withColumn(rank_col, offset_of + position).drop("_row_id")
