"""Exact duplicates of documents, found through an extendible-hash index.

Copies of a text are first combined into a few entries, whatever their
number.  An entry is addressed by a 64-bit hash of its text.  The directory
splits the buckets that hold too many entries, and one task owns the key
range of each bucket: it compares the bytes of the entries with one hash,
merges equal texts and chains different ones.  The index that this gives lies
on shared files, and every row finds its text through its bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicsift.llm.extendible import build_directory, locate
from topicsift.llm.text import without_white_space
from topicsift.session import fresh_folder
from topicsift.sources.tables import read_table

_TOP_ID = "9223372036854775807BD"  # largest long
_STEP = "20000000000000000000BD"  # more than all longs there are
_MAX_TASKS = 20_000  # beyond so many buckets, a task owns several
_ENTRIES = 8  # most entries that copies of one text are combined into


def _rank(text: Column, doc_id: Column) -> Column:
    """One number that is largest for the longest text, then the smallest id.

    Spark aggregates numbers in place, but not structs.  Null for a null id.
    """
    points = F.coalesce(F.length(text), F.lit(0)).cast("decimal(10,0)")
    return (points * F.expr(_STEP) + (F.expr(_TOP_ID) - doc_id.cast("decimal(19,0)"))).cast("decimal(38,0)")


def _build_index(
    docs: DataFrame, id_col: str, text_col: str, bucket_entries: int, text_hash: Callable[[Column], Column]
) -> tuple[DataFrame, dict[int, int]]:
    """Write the index of ``docs`` to the shared folder; return it with its directory.

    One row per distinct text: ``bucket``; ``text_hash`` and ``text_sha256``
    of the text without white space; ``chain``, its position among the texts
    of one hash; ``keep_id`` and ``group_size``.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "copies-index")
    plain = without_white_space(F.col(text_col))
    (
        docs.select(plain.alias("plain"), _rank(F.col(text_col), F.col(id_col)).alias("rank"), F.col(id_col).alias("id"))
        .groupBy(text_hash(F.col("plain")).alias("text_hash"), "plain", F.pmod(F.xxhash64("id"), F.lit(_ENTRIES)).alias("part"))
        .agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("copies"))
        .select("text_hash", "plain", "rank", "copies", F.lit(1).alias("entries"))
        .write.parquet(f"{folder}/entries")
    )
    entries = spark.read.parquet(f"{folder}/entries")
    directory = build_directory(entries, "text_hash", "entries", bucket_entries)
    chained = Window.partitionBy("bucket", "text_hash").orderBy("text_sha256")
    (
        locate(entries.drop("entries"), F.col("text_hash"), directory, "bucket")
        .repartition(min(len(directory), _MAX_TASKS), "bucket")
        .groupBy("bucket", "text_hash", "plain")
        .agg(F.max("rank").alias("rank"), F.sum("copies").alias("group_size"))
        .select(
            "bucket",
            "text_hash",
            F.sha2("plain", 256).alias("text_sha256"),
            (F.expr(_TOP_ID) - F.col("rank") % F.expr(_STEP)).cast("long").alias("keep_id"),
            "group_size",
        )
        .withColumn("chain", F.row_number().over(chained))
        .write.parquet(f"{folder}/index")
    )
    return spark.read.parquet(f"{folder}/index"), directory


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_entries: int = 100_000,
    text_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Each row of ``docs`` with the copy that stays.

    Texts are equal when they are identical without white space; null counts
    as empty.  Of equal texts the one with the most code points stays, then
    the one with the smallest id.  Returns the id, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` and ``chain`` for every row,
    dropped ones too; ``chain`` is above 1 where another text has the same
    ``text_hash``.  Repeated ids: each row with the kept id counts as kept.  A
    group whose ids are all null has a null ``keep_id``, and its rows are kept.
    """
    index, directory = _build_index(docs, id_col, text_col, bucket_entries, text_hash)
    plain = without_white_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), text_hash(plain).alias("text_hash"), F.sha2(plain, 256).alias("text_sha256")
    )
    rows = locate(rows, F.col("text_hash"), directory, "bucket")
    return rows.join(index, ["bucket", "text_hash", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "chain",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the exact copies in ``documents``."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
