"""The batch featurizing job and its sinks.

Usable articles are cleaned and turned into a token table (title and
summary as stop-word-free token arrays, plus their bigrams) and a feature
table (the token table plus, for title and summary, 100-bucket hashed
counts, their IDF weights and word counts over all terms, and the
category label).  All fitted state - the IDF weights, the two vocabularies
and the label list - is fitted on every usable row.  The two tables are
appended to their targets; vector and array columns keep their types in
Parquet.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.operators import features as FT
from topicsift.operators import labels as L
from topicsift.operators import prepare as P
from topicsift.session import fresh_folder
from topicsift.sources import sinks
from topicsift.sources.tables import articles

ID = "article_id"
TEXTS = ("title", "summary")
TOKEN_COLUMNS = (ID, "category", "title", "summary", "title_bi", "summary_bi")

log = logging.getLogger(__name__)


def feature_table(tokens: DataFrame):
    """Feature columns for a token table; returns ``(features, labels)``.

    ``tokens`` is read once per fit (two IDF fits, two vocabularies and the
    labels), so callers should persist it.
    """
    out = FT.add_word_counts(tokens, ID, {c: f"{c}_cv" for c in TEXTS})
    for c in TEXTS:
        out = HashingTF(inputCol=c, outputCol=f"{c}_tf", numFeatures=FT.HASH_BUCKETS).transform(out)
    for c in TEXTS:
        out = IDF(inputCol=f"{c}_tf", outputCol=f"{c}_tfidf").fit(out).transform(out)
    labels = [c for c, _ in L.label_counts(tokens.select("category"))]
    out = L.indexer(labels, "category", "label").transform(out)
    return out, labels


def process_news(
    usable: DataFrame,
    feature_target: str,
    token_target: str,
    format: str = "parquet",
    options: dict | None = None,
) -> list[str]:
    """Append the feature and token tables of ``usable`` rows; returns the labels.

    ``usable`` holds cleaned ``article_id, category, title, summary`` rows.
    The label list, in index order, is also logged.
    """
    tokens = FT.token_table(usable).select(*TOKEN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features, labels = feature_table(tokens)
        log.info("learned categories in index order: %s", labels)
        sinks.append_table(features, feature_target, format, options)
        sinks.append_table(tokens, token_target, format, options)
    finally:
        tokens.unpersist()
    return labels


def _targets(spark: SparkSession) -> tuple[str, str]:
    return fresh_folder(spark, "features"), fresh_folder(spark, "tokens")


def processed_news_append(spark, tables_dir):
    """Token rows of usable articles, as appended to the token table."""
    feature_target, token_target = _targets(spark)
    process_news(P.usable_articles(articles(spark, tables_dir)), feature_target, token_target)
    return spark.read.parquet(token_target).select(*TOKEN_COLUMNS)


def _append_twice(spark: SparkSession, df: DataFrame) -> DataFrame:
    target = fresh_folder(spark, "appended")
    sinks.append_table(df, target)
    sinks.append_table(df, target)
    return spark.read.parquet(target)


def append_feature_vectors(spark, tables_dir):
    """Feature rows appended twice to one Parquet target and read back.

    Per article: copies read back and the sums of the summary's hashed and
    word-count vectors, computed on the stored vectors without densifying.
    """
    feature_target, token_target = _targets(spark)
    process_news(P.usable_articles(articles(spark, tables_dir)), feature_target, token_target)
    back = _append_twice(spark, spark.read.parquet(feature_target))

    def total(c: str):
        values = F.unwrap_udt(F.col(c))["values"]
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    return back.groupBy(ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(total("summary_tf")).alias("summary_tf_total"),
        F.max(total("summary_cv")).alias("summary_cv_total"),
    )


def append_token_arrays(spark, tables_dir):
    """Token rows appended twice to one Parquet target and read back."""
    feature_target, token_target = _targets(spark)
    process_news(P.usable_articles(articles(spark, tables_dir)), feature_target, token_target)
    back = _append_twice(spark, spark.read.parquet(token_target))
    return back.groupBy(ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("summary").alias("summary"),
        F.first("summary_bi").alias("summary_bi"),
    )
