"""Outer-generator helpers equal the inner generators; spreading keeps rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from topicsift.operators.generate import explode_rows, inline_rows
from topicsift.sources.tables import spread

ROWS = [
    (1, ["a", "b", "a"]),
    (2, []),
    (3, None),
    (4, ["", None, "c"]),
    (5, ["x"]),
]


def test_explode_rows_equals_explode(spark):
    df = spark.createDataFrame(ROWS, "id int, t array<string>")
    got = sorted(explode_rows(df, ["id"], "t", "term").collect(), key=repr)
    want = sorted(df.select("id", F.explode("t").alias("term")).collect(), key=repr)
    assert got == want


def test_inline_rows_equals_inline(spark):
    df = spark.createDataFrame(
        [(1, [(0, 1.0), (3, 2.0)]), (2, []), (3, None)],
        "id int, e array<struct<index:int,value:double>>",
    )
    got = sorted(inline_rows(df, ["id"], "e").collect(), key=repr)
    want = sorted(df.select("id", F.inline("e")).collect(), key=repr)
    assert got == want
    assert inline_rows(df, ["id"], "e").columns == ["id", "index", "value"]


def test_spread_keeps_every_row(spark):
    df = spark.createDataFrame(ROWS, "id int, t array<string>").coalesce(1)
    spread_df = spread(df)
    assert spread_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(spread_df.collect(), key=repr) == sorted(df.collect(), key=repr)
    wide = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
