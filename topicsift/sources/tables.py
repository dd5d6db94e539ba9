"""Parquet tables of a data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``: ``articles``, ``messages``, ``news_csv``, ``lemmas``
and ``lemma_exceptions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; columns are pruned by later selects."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism if its scan has fewer splits.

    A table stored in a few large row groups is read by a few tasks, and
    the text cleaning that follows is CPU-bound, so its rows are first
    spread over every core.  A table read in at least as many splits as
    the session's default parallelism (any large table on a cluster) is
    returned unchanged, with no extra shuffle.  Filters and column pruning
    still reach the scan through the repartition.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article table, spread over the session's cores for text work."""
    return spread(read_table(spark, tables_dir, "articles"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table, spread over the session's cores for scoring."""
    return spread(read_table(spark, tables_dir, "messages"))
