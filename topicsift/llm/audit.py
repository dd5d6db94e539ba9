"""How quality filters overlap, for every order in which they could run.

A filter that runs late seems to remove little, since earlier ones took its
rows already.  The audit runs all orders at once.  Each row has a mask of the
filters it fails, and all rows of one part and one mask behave alike, so they
are counted first.  Every such cell is then folded over the array of all
orders, a constant of the plan: in each order its rows go at the first filter
they fail.  This gives one struct of counts for each order and step, and the
structs of a part's cells are added up.

The work after the first count grows with parts and masks, not with rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicsift.llm.text import WHITE_SPACE
from topicsift.sources.tables import read_table, spread

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failure_mask(failures: list[Column]) -> Column:
    """Bit ``i`` is set if the row fails filter ``i``; an unknown result is no failure."""
    bits = [F.when(failed, F.lit(1 << i)).otherwise(0) for i, failed in enumerate(failures)]
    return sum(bits[1:], bits[0])


def audit_cells(cells: DataFrame, filters: str) -> DataFrame:
    """Effect of each filter at each step of every order, per part.

    ``cells`` holds ``part``, ``mask``, and the numbers of its rows in ``n``,
    of good ones in ``good`` and of toxic ones in ``toxic``; the letters of
    ``filters`` name the bits of ``mask``.  The result has one row per part,
    order and step, zeros included.  ``shapley`` adds up what the step's filter
    removes over all orders.
    """
    orders = list(permutations(range(len(filters))))
    order_array = F.array(*[F.array(*[F.lit(f) for f in order]) for order in orders])

    def step(rows: Column, filter_: Column) -> Column:
        fails = F.getbit("mask", filter_) == 1
        alive = rows["alive"]

        def counted(condition: Column, weight: str = "n") -> Column:
            return F.when(condition, F.col(weight)).otherwise(0)

        counts = F.struct(
            counted(alive & ~fails).alias("kept"),
            counted(alive & fails).alias("removed"),
            counted(~alive & fails).alias("redundant"),
            counted(fails & (F.bit_count("mask") == 1)).alias("unique_fails"),
            counted(alive & fails, "good").alias("good_lost"),
            counted(alive & fails, "toxic").alias("toxic_lost"),
        )
        return F.struct((alive & ~fails).alias("alive"), F.concat(rows["steps"], F.array(counts)).alias("steps"))

    no_steps = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    start = F.struct(F.lit(True).alias("alive"), no_steps.alias("steps"))
    folded = F.flatten(F.transform(order_array, lambda order: F.aggregate(order, start, step, lambda rows: rows["steps"])))
    summed = (
        cells.select("part", F.posexplode(folded).alias("place", "counts"))
        .groupBy("part", "place")
        .agg(*[F.sum(f"counts.{c}").alias(c) for c in COUNTS])
    )
    names = F.array(*[F.lit("".join(filters[f] for f in order)) for order in orders])
    order_name = F.element_at(names, (F.floor(F.col("place") / len(filters)) + 1).cast("int"))
    at = (F.col("place") % len(filters) + 1).cast("int")
    named = summed.select("part", order_name.alias("filter_order"), at.alias("step"), *COUNTS)
    same_filter = Window.partitionBy("part", F.substr("filter_order", "step", F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(same_filter))


def count_cells(docs: DataFrame, labels: DataFrame, own_failures: list[Column]) -> DataFrame:
    """Cells of ``docs`` by source and failed filters, the last of which is repeating an earlier text.

    ``own_failures`` are the filters that look at a row alone.  The first row
    of a text, by ``doc_id`` and then ``source``, repeats nothing; a null
    ``doc_id`` comes first.  Texts are compared by SHA-256.  A text's copies
    are counted per source before they meet, so a text with any number of
    copies stays small.
    """
    flags = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    rows = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"),
        failure_mask(own_failures).alias("own"),
    )
    cell = ["digest", "own", "part", "good", "toxic"]
    copies = (
        rows.join(flags, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy(*cell)
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id")).alias("first"))
    )
    order = Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")
    firsts = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    repeated = 1 << len(own_failures)
    split = F.array(
        F.struct((F.col("own") + repeated).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")),
        F.struct(F.col("own").alias("mask"), F.col("firsts").cast("long").alias("n")),
    )
    return (
        copies.withColumn("firsts", firsts)
        .select("part", "good", "toxic", F.inline(split))
        .where("n > 0")
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def text_failures(text: Column) -> list[Column]:
    """Too few words, too repetitive, too many capitals, and signs of markup; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of five filters on ``documents``.

    A: under 200 words; B: under half of the words distinct; C: over 2 %
    capitals; D: any of ``#$%&*|``; E: repeats the text of a smaller ``doc_id``.
    """
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    labels = read_table(spark, tables_dir, "labels")
    return audit_cells(count_cells(docs, labels, text_failures(F.col("text"))), "ABCDE")
