"""Evaluation of predictions: accuracy, per-class metrics, confusion counts.

All are aggregations over ``(category, predicted)`` rows in one pass each;
categories compare exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(pred: DataFrame, label_col: str = "category", pred_col: str = "predicted") -> DataFrame:
    hit = (F.col(label_col) == F.col(pred_col)) & F.col(pred_col).isNotNull()
    return pred.agg(F.avg(F.coalesce(hit, F.lit(False)).cast("double")).alias("accuracy"))


def confusion_counts(pred: DataFrame, label_col: str = "category", pred_col: str = "predicted") -> DataFrame:
    return pred.groupBy(label_col, pred_col).agg(F.count(F.lit(1)).alias("n"))


def class_metrics(pred: DataFrame, label_col: str = "category", pred_col: str = "predicted") -> DataFrame:
    """Per category: support, predicted_n, tp, precision, recall and F1.

    Each row contributes to its true and its predicted category, so one
    grouped sum gives all three counts.  Zero denominators give 0.
    """
    tp = (F.col(label_col) == F.col(pred_col)).cast("long")
    roles = F.array(
        F.struct(F.col(label_col).alias("category"), F.lit(1).cast("long").alias("s"), F.lit(0).cast("long").alias("p"), tp.alias("t")),
        F.struct(F.col(pred_col).alias("category"), F.lit(0).cast("long").alias("s"), F.lit(1).cast("long").alias("p"), F.lit(0).cast("long").alias("t")),
    )
    counts = (
        pred.select(F.inline(roles))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("s").alias("support"), F.sum("p").alias("predicted_n"), F.sum("t").alias("tp"))
    )
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted_n")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    with_pr = counts.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return with_pr.withColumn("f1", f1)


def weighted_metrics(pred: DataFrame, label_col: str = "category", pred_col: str = "predicted") -> DataFrame:
    """``n``, accuracy and support-weighted precision, recall and F1."""
    per_class = class_metrics(pred, label_col, pred_col)
    sums = per_class.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("hits"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return sums.select(
        n.alias("n"),
        F.try_divide(F.col("hits"), n).cast("double").alias("accuracy"),
        F.try_divide(F.col("wp"), n).alias("weighted_precision"),
        F.try_divide(F.col("wr"), n).alias("weighted_recall"),
        F.try_divide(F.col("wf"), n).alias("weighted_f1"),
    )


def difference_interval(n: int, better: int, worse: int, samples: int = 100_000, seed: int = 42) -> tuple[float, float]:
    """2.5th and 97.5th percentile of ``(better - worse) / n`` over samples of ``n`` rows drawn with replacement.

    How often a sample holds rows of each of the three kinds depends on their
    numbers alone, so the samples are drawn from those and not from the rows.
    """
    drawn = np.random.default_rng(seed).multinomial(n, [better / n, worse / n, (n - better - worse) / n], samples)
    low, high = np.percentile((drawn[:, 0] - drawn[:, 1]) / n, [2.5, 97.5])
    return float(low), float(high)
