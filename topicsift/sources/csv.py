"""CSV exports.

Exports are Latin-1 (ISO-8859-1; Spark rejects the alias ``latin-1``),
carry a header, quote fields with double quotes, double inner quotes and
may break quoted fields across lines.  Such files are read with
``multiLine``, which Spark cannot split inside one file, so large exports
should be written as many files.  Spark reads ``NA`` as text, so the
usual missing-value markers are turned into nulls explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Field values read as missing, besides the empty field.
MISSING_MARKERS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>")


def scan_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    schema: StructType | str | None = None,
    missing=MISSING_MARKERS,
) -> DataFrame:
    """Read a headed CSV export; empty fields and ``missing`` markers become null."""
    reader = spark.read.options(
        header=True, encoding=encoding, multiLine=True, quote='"', escape='"', mode="PERMISSIVE",
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    markers = list(missing) + [""]
    return df.select(
        *[F.when(F.col(f"`{c}`").isin(*markers), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns]
    )
