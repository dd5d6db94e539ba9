"""Keep a naive Bayes model learning from the categories that readers give to messages.

Messages and labels arrive as two streams, in any order, and are joined by
``msg_id``.  Each micro-batch writes its labelled messages and their term
counts to a folder of its own, named by the batch, so a batch that is replayed
after a failure replaces what it wrote before.  The counts of all batches added
to those of a fitted model give the model that a fit on all rows would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicsift.functions import tokens as K
from topicsift.functions.text import clean_text
from topicsift.operators import naive_bayes as NB
from topicsift.operators.prepare import is_topic
from topicsift.operators.split import hash_bucket
from topicsift.streaming.scoring import start_on_disk

LABEL_SCHEMA = "msg_id bigint, category string, labelled_at timestamp"
ROWS_SCHEMA = "msg_id bigint, category string, tokens array<string>, batch bigint"
COUNTS_SCHEMA = "class string, term string, c bigint, batch bigint"
TRAINING_SHARE = 80


def labelled_messages(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """``(msg_id, category, tokens)`` of messages with text whose label is a topic, each once."""
    once = messages.dropDuplicates(["msg_id"]).where(F.col("message").isNotNull())
    tokens = K.remove_stop_words(K.tokenize(clean_text("message")))
    named = labels.select("msg_id", F.trim(clean_text("category")).alias("category")).where(is_topic(F.col("category")))
    return once.select("msg_id", tokens.alias("tokens")).join(named, "msg_id").select("msg_id", "category", "tokens")


def start_learning(messages: DataFrame, labels: DataFrame, folder: str, checkpoint_dir: str) -> StreamingQuery:
    """Learn from what has arrived in the two streams, then stop; a restart goes on from there."""

    def learn(batch: DataFrame, number: int) -> None:
        rows = f"{folder}/rows/batch={number}"
        batch.write.mode("overwrite").parquet(rows)
        stored = batch.sparkSession.read.schema(ROWS_SCHEMA).parquet(rows)
        train = stored.where(hash_bucket("msg_id") < TRAINING_SHARE)
        NB.class_counts(train, "category", "tokens").write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    writer = (
        labelled_messages(messages, labels)
        .writeStream.foreachBatch(learn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return start_on_disk(messages.sparkSession, writer)


def learned_model(model: NB.NaiveBayesModel, spark: SparkSession, folder: str) -> NB.NaiveBayesModel:
    """``model`` with all that was learned into ``folder``; it is stored for later scoring."""
    return NB.updated_model(model, spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts"))


def held_out_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled messages that no model learns from."""
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{folder}/rows")
    return rows.where(hash_bucket("msg_id") >= TRAINING_SHARE).select("msg_id", "category", "tokens")


def compare_on_held_out(before: NB.NaiveBayesModel, after: NB.NaiveBayesModel, held_out: DataFrame) -> DataFrame:
    """``(msg_id, category, before, after)``: what both models take the held-out messages to be."""
    first = NB.predict_naive_bayes(before, held_out, "msg_id", "tokens", keep=["category"])
    second = NB.predict_naive_bayes(after, held_out, "msg_id", "tokens")
    return first.select("msg_id", "category", F.col("predicted").alias("before")).join(
        second.select("msg_id", F.col("predicted").alias("after")), "msg_id"
    )
