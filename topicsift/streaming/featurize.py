"""Featurize articles as they arrive.

Each arriving article row is filtered and cleaned as in the batch jobs
(no null column, category not ``news`` or ``nation``, then cleaned text),
and its summary tokens and bigrams are appended to a file sink.  Every
step is per row, so the stream keeps no state; the checkpointed source
offsets and the sink's commit log give each row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from topicsift.operators import features as FT
from topicsift.operators import prepare as P

OUTPUT_COLUMNS = ("article_id", "category", "summary", "summary_bi")


def article_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of an article folder with a fixed schema."""
    reader = spark.readStream.format(format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def featurized_articles(stream: DataFrame) -> DataFrame:
    """``(article_id, category, summary, summary_bi)`` of usable rows."""
    usable = P.usable_articles(stream)
    return FT.token_table(usable).select(*OUTPUT_COLUMNS)


def start_featurizing(
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the checkpointed append of token rows to a Parquet sink."""
    writer = (
        featurized_articles(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink_dir)
