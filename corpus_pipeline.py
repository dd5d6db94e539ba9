"""From raw documents to the shards of a training corpus.

Five stages, each written as Parquet in the shared folder and read again by
the next: toxic documents go, one document of each group of near duplicates
stays, documents that hold benchmark items go, the sources are mixed to their
target weights, and what is left is dealt out to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicsift.llm.benchmarks import drop_contaminated
from topicsift.llm.mixing import take_copies
from topicsift.llm.shards import assign_shards
from topicsift.llm.simhash import keep_one_of_each
from topicsift.llm.text import held_out
from topicsift.llm.toxicity import drop_toxic
from topicsift.session import fresh_folder
from topicsift.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled examples call toxic."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, labels.where(~held_out("doc_id")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return take_copies(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the shard of each document."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
