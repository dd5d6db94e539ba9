"""Appends to tables and model folders.

Appends keep array and vector columns when the target is Parquet (vectors
are stored as their struct type and read back as vectors).  Formats
without a vector type get the vectors unwrapped into plain structs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def unwrap_vectors(df: DataFrame) -> DataFrame:
    """Replace vector columns by their plain ``struct<type,size,indices,values>``."""
    return df.select(
        *[F.unwrap_udt(F.col(f.name)).alias(f.name) if isinstance(f.dataType, VectorUDT) else F.col(f.name)
          for f in df.schema.fields]
    )


def append_table(df: DataFrame, path: str | None = None, format: str = "parquet", options: dict | None = None) -> None:
    """Append ``df`` to a table; format and connection options stay separate."""
    out = df if format == "parquet" else unwrap_vectors(df)
    writer = out.write.format(format).mode("append").options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)


def save_model(model: PipelineModel, path: str) -> None:
    """Write a fitted pipeline; it loads back with ``PipelineModel.load``."""
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved pipeline, through ``spark`` if given (else the active session)."""
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)
