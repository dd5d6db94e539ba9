"""Shards of bounded size, addressed by prefixes of a hash.

Extendible hashing: a shard is a prefix of the documents' hash, and only a
shard above the byte limit splits on another bit.  Adding documents later
therefore leaves the light shards where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.llm.extendible import build_directory, in_hash_order, locate, own_prefix, prefix_bits
from topicsift.session import fresh_folder
from topicsift.sources.tables import read_table

SHARD_BYTES = 64 << 20
MAX_TASKS = 20_000


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``docs`` with ``shard``, ``shard_bytes`` and ``text_bytes``.

    ``shard`` is the prefix in binary digits, ``shard_bytes`` the UTF-8 bytes
    of all its texts (null: 0), at most ``max_bytes``.  The hash covers id and
    text, so rows that only share an id still spread.  The exceptions are a
    single text above the limit and identical rows that together exceed it:
    no hash separates those, and they get a shard that holds nothing else.
    Columns of ``docs`` with one of the three new names are replaced.

    All rows of a shard lie in one partition, and up to ``MAX_TASKS`` shards
    have a partition each, so that each is written as one file.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    folder = fresh_folder(spark, "shard-sizes")
    docs.select(key.alias("key"), size.alias("bytes")).write.parquet(folder)
    directory = build_directory(spark.read.parquet(folder), "key", "bytes", max_bytes)
    places = in_hash_order(directory)
    tasks = min(len(places), MAX_TASKS)
    others = docs.drop("shard", "shard_bytes", "text_bytes")
    task = f"{own_prefix(docs)}task"
    numbers = {"shard_bytes": directory, task: {node: place * tasks // len(places) for node, place in places.items()}}
    placed = locate(docs.select(*others.columns, size.alias("text_bytes")), key, directory, "shard", **numbers)
    placed = placed.withColumn("shard", prefix_bits(F.col("shard"))).repartitionById(tasks, F.col(task).cast("int"))
    if tasks < len(places):
        placed = placed.sortWithinPartitions("shard")
    return placed.select(*others.columns, "shard_bytes", "shard", "text_bytes")


def write_shards(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write ``assign_shards`` as Parquet to ``folder``, one file in a subfolder for each shard; return what is there."""
    named = assign_shards(docs, id_col, text_col, max_bytes)
    named.write.partitionBy("shard").parquet(folder)
    # The schema keeps the digits from being read as numbers; an undivided table has one shard without digits.
    return docs.sparkSession.read.schema(named.schema).parquet(folder).withColumn("shard", F.coalesce("shard", F.lit("")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` in shards and list the shard of every document."""
    written = write_shards(read_table(spark, tables_dir, "documents"), fresh_folder(spark, "shards"))
    return written.select("doc_id", "shard", "text_bytes", "shard_bytes")
