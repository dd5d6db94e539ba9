"""Category labels.

Categories are numbered 0.0, 1.0, ... by descending row count, ties in
code-point order (MLlib's ``StringIndexer`` ordering).  Tables of labels are
ranked by Spark and take any number of categories.  A classifier needs its
label list on the driver, so that list is checked against ``MAX_LABELS``.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicsift.operators.ranking import global_rank

MAX_LABELS = 100_000

# The fixed category dictionary of the web route, in code order 0 to 13.
FIXED_LABELS = (
    "science", "business", "economics", "finance", "tech", "gaming",
    "entertainment", "sport", "beauty", "politics", "world", "energy",
    "food", "travel",
)


def label_counts(df: DataFrame, col: str = "category") -> list[tuple[str, int]]:
    """``[(category, n)]`` in label order; fails beyond ``MAX_LABELS`` labels."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels in {col!r}")
    return sorted(((r[col], r["n"]) for r in rows), key=lambda p: (-p[1], p[0]))


def label_frame(df: DataFrame, col: str = "category") -> DataFrame:
    """``(label, category, n)`` for every category of ``df``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.desc("n"), F.asc(col)], "label")
    return ranked.select(F.col("label").cast("double").alias("label"), col, "n")


def index_labels(df: DataFrame, col: str = "category", out: str = "label") -> DataFrame:
    """``df`` with each row's label in ``out``; null for a null category."""
    return df.join(label_frame(df, col).select(col, F.col("label").alias(out)), col, "left")


def indexer(labels: list[str], col: str = "category", out: str = "label") -> StringIndexerModel:
    """MLlib indexer for a fitted label list, which must cover every row."""
    return StringIndexerModel.from_labels(labels, inputCol=col, outputCol=out, handleInvalid="error")


def decoder(labels: list[str], col: str = "prediction", out: str = "predicted") -> IndexToString:
    return IndexToString(inputCol=col, outputCol=out, labels=labels)


def decode(index: Column | str, labels: list[str]) -> Column:
    """Category name of a 0-based label index, as a column expression."""
    idx = F.col(index) if isinstance(index, str) else index
    return F.element_at(F.array(*[F.lit(x) for x in labels]), idx.cast("int") + 1)


def map_fixed_labels(c: Column | str) -> Column:
    """Code of the fixed 14-category dictionary; anything else gives null."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for code, name in enumerate(FIXED_LABELS):
        pairs += [F.lit(name), F.lit(float(code))]
    return F.try_element_at(F.create_map(*pairs), col)
