"""Document-store collections.

A collection is read through Spark's data source API with a format name
and options kept separate (a live store such as MongoDB takes its
connector's format and connection options; an export is read as JSON
lines).  Without a schema, the schema is inferred from every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARTICLE_FIELDS = ("article_id", "category", "title", "summary")


def scan_collection(
    spark: SparkSession,
    path: str | None = None,
    format: str = "json",
    options: dict | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load a whole collection; JSON exports infer types from all lines."""
    reader = spark.read.format(format)
    opts = dict(options or {})
    if format == "json" and schema is None:
        opts.setdefault("samplingRatio", "1.0")
    reader = reader.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def _field(df: DataFrame, name: str, type_: str) -> Column:
    """A top-level field, or null of ``type_`` when no record holds it."""
    if name in df.columns:
        return F.col(f"`{name}`").cast(type_)
    return F.lit(None).cast(type_)


def document_id(df: DataFrame, field: str = "_id") -> Column:
    """The store's document id: a nested ``{"$oid": ...}`` or a plain string."""
    if field not in df.columns:
        return F.lit(None).cast("string")
    dtype = df.schema[field].dataType
    if isinstance(dtype, StructType):
        return F.col(field).getField("$oid")
    return F.col(field).cast("string")


def collection_articles(df: DataFrame) -> DataFrame:
    """``(article_id, oid, category, title, summary)`` of a loaded collection."""
    return df.select(
        _field(df, "article_id", "bigint").alias("article_id"),
        document_id(df).alias("oid"),
        *[_field(df, c, "string").alias(c) for c in ARTICLE_FIELDS[1:]],
    )
