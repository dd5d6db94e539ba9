"""Score messages as they arrive.

The stream reads a folder of message files (Parquet by default) in file
arrival order, drops redelivered copies, applies a saved text classifier
and appends ``(msg_id, sent_at, category)`` rows to a file sink.

Redelivered copies are identical in every column.  By default every
``msg_id`` seen is kept in the checkpointed state store, which is exact
whatever the delay between copies; the state is partitioned by
``msg_id`` across the shuffle partitions and lies on disk in RocksDB, so it
may outgrow the executors' memory.  With ``dedup_horizon`` (for
example ``"7 days"``) the state is bounded instead: a watermark on
``sent_at`` lets Spark forget ids older than the horizon, which is exact
only if every copy and every late message arrives within it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from topicsift.plans.webroute import PREDICTED, TEXT

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MESSAGE_SCHEMA = "msg_id bigint, sent_at timestamp, channel string, message string"


def message_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str = MESSAGE_SCHEMA,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a message folder, oldest files first."""
    reader = spark.readStream.format(format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def scored_messages(model: PipelineModel, stream: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """``(msg_id, sent_at, category)`` per distinct message of ``stream``."""
    if dedup_horizon:
        distinct = stream.withWatermark("sent_at", dedup_horizon).dropDuplicatesWithinWatermark(["msg_id"])
    else:
        distinct = stream.dropDuplicates(["msg_id"])
    renamed = distinct.select("msg_id", "sent_at", F.col("message").alias(TEXT))
    return model.transform(renamed).select("msg_id", "sent_at", F.col(PREDICTED).alias("category"))


def start_scoring(
    model: PipelineModel,
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    dedup_horizon: str | None = None,
) -> StreamingQuery:
    """Start the checkpointed append of scored messages to a Parquet sink.

    ``available_now`` processes what has arrived, in as many micro-batches
    as the source's limits give, and stops; otherwise the query runs on a
    ``processing_time`` trigger until stopped.
    """
    writer = (
        scored_messages(model, stream, dedup_horizon)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_on_disk(stream.sparkSession, writer, sink_dir)


def start_on_disk(spark: SparkSession, writer: DataStreamWriter, sink_dir: str | None = None) -> StreamingQuery:
    """Start a query whose state store is RocksDB; other queries of the session keep their setting.

    A query that restarts from a checkpoint keeps the store it began with.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start(sink_dir)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
