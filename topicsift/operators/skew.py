"""Joins that stay balanced when one key holds a large share of the rows.

Token streams are heavily skewed: a handful of terms (the empty token, the
commonest words, or one word the model never saw) can make up a third of
all rows.  A plain shuffle join on the term sends all of a hot term's rows
to one task.  ``hot_key_join`` looks the most frequent keys up in a
broadcast table of at most ``max_hot`` rows.  Any other key holds less than
``1 / max_hot`` of the rows, so the rest can go through the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsift.session import fresh_folder

DEFAULT_MAX_HOT = 4096


def hot_key_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    max_hot: int = DEFAULT_MAX_HOT,
    how: str = "inner",
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` (``how``: inner or left), broadcasting hot keys.

    ``small`` has one row per key.  The hot keys are the ``max_hot`` most
    frequent of ``big``, whether ``small`` knows them or not.  ``big`` is
    read more than once, so it is first written to the session's checkpoint
    folder and never computed again.
    """
    spark = big.sparkSession
    folder = fresh_folder(spark, "join-rows")
    big.write.parquet(folder)
    rows = spark.read.parquet(folder)
    hot = rows.groupBy(key).count().orderBy(F.desc("count"), key).limit(max_hot).select(key)
    flagged = rows.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    rows_hot = flagged.where(F.col("_hot")).drop("_hot")
    rows_cold = flagged.where(F.col("_hot").isNull()).drop("_hot")
    small_hot = small.join(F.broadcast(hot), key)
    return rows_hot.join(F.broadcast(small_hot), key, how).unionByName(rows_cold.join(small, key, how))
