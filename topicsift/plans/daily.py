"""The nightly feature table: each day's articles, weighted by what was known that day.

A run loads one or more UTC days of ``fetched_at``.  Its tables are partitioned
by day and a run replaces whole days, so a run that failed half-way can simply
be repeated, and earlier days are never written again.  Besides the features a
table of document frequencies per day is kept, from which later runs take what
came before them instead of reading the articles again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicsift.functions import text_sql as Q
from topicsift.functions import tokens as K
from topicsift.operators import prepare as P
from topicsift.operators.generate import inline_rows
from topicsift.session import fresh_folder
from topicsift.sources.tables import articles

ID = "article_id"
FIELDS = ("title", "summary")

# Frequencies count the rows up to and with an article's day.
DAILY_FEATURE_LOAD_SQL = f"""
WITH usable AS ({Q.usable_articles()}),
dated AS (
  SELECT u.*, DATE '1970-01-01' + CAST(floor(epoch(a.fetched_at) / 86400) AS INTEGER) AS day
  FROM usable u JOIN articles a ON a.article_id = u.article_id
),
texts AS (
  SELECT article_id, day, 'title' AS field, title AS text FROM dated
  UNION ALL SELECT article_id, day, 'summary', summary FROM dated
),
words AS (SELECT article_id, day, field, unnest({Q.remove_stop_words(Q.tokenize('text'))}) AS term FROM texts),
counts AS (SELECT article_id, field, term, day, count(*) AS count FROM words GROUP BY ALL),
known AS (SELECT *, count(*) OVER (PARTITION BY field, term ORDER BY day) AS df FROM counts),
days AS (SELECT DISTINCT day, count(*) OVER (ORDER BY day) AS n FROM dated)
SELECT k.article_id, k.field, k.term, k.day, k.count, k.count * ln((d.n + 1.0) / (k.df + 1.0)) AS weight
FROM known k JOIN days d ON d.day = k.day
"""


def _write_days(df: DataFrame, path: str) -> None:
    """Replace the days that ``df`` holds; large days are spread over several files."""
    spread = df.repartitionByRange("day", *[c for c in df.columns if c in (ID, "term")])
    spread.write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def dated_articles(raw: DataFrame) -> DataFrame:
    """Usable articles with the UTC ``day`` on which they were fetched."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    return P.usable_articles(raw, [ID, *FIELDS, day.alias("day")])


def load_days(usable: DataFrame, folder: str, first: date, last: date) -> None:
    """Add the articles of the days from ``first`` to ``last`` to the tables in ``folder``.

    Days before ``first`` must be loaded already.
    """
    spark = usable.sparkSession
    days = usable.where(F.col("day").between(first, last))
    texts = F.array(*[F.struct(F.lit(c).alias("field"), K.remove_stop_words(K.tokenize(F.col(c))).alias("tokens")) for c in FIELDS])
    # A null term in each article counts the articles themselves.
    article = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("term"))
    words = F.flatten(F.transform(texts, lambda t: F.transform(t["tokens"], lambda w: F.struct(t["field"].alias("field"), w.alias("term")))))
    staged = fresh_folder(spark, "daily-counts")
    inline_rows(days, [ID, "day"], F.concat(F.array(article), words)).groupBy(ID, "day", "field", "term").agg(
        F.count(F.lit(1)).alias("count")
    ).write.parquet(staged)
    counts = spark.read.parquet(staged)
    _write_days(counts.groupBy("day", "field", "term").agg(F.count(F.lit(1)).alias("df")), f"{folder}/frequencies")

    so_far = Window.partitionBy("field", "term").orderBy("day")
    frequencies = spark.read.parquet(f"{folder}/frequencies").where(F.col("day") <= last)
    earlier = frequencies.where(F.col("day") < first).groupBy("field", "term").agg(F.lit(first - timedelta(1)).alias("day"), F.sum("df").alias("df"))
    known = earlier.unionByName(frequencies.where(F.col("day") >= first)).withColumn("df", F.sum("df").over(so_far))
    articles_so_far = known.where(F.col("term").isNull() & F.col("field").isNull()).select("day", F.col("df").alias("n"))
    every_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    articles_so_far = articles_so_far.withColumn("n", F.max("n").over(every_day))
    weight = F.col("count") * F.log((F.col("n") + 1.0) / (F.col("df") + 1.0))
    features = (
        counts.where(F.col("term").isNotNull())
        .join(known, ["day", "field", "term"])
        .join(F.broadcast(articles_so_far), "day")  # one row per day
        .select(ID, "field", "term", "count", weight.alias("weight"), "day")
    )
    _write_days(features, f"{folder}/features")


def loaded_until(spark, folder: str) -> date | None:
    """The last day in ``folder``; None before the first run."""
    try:
        return spark.read.parquet(f"{folder}/features").agg(F.max("day")).first()[0]
    except AnalysisException:
        return None


def daily_feature_load(spark, tables_dir, folder: str | None = None):
    """The feature table after all days: older ones loaded together, the last two by a nightly run each."""
    usable = dated_articles(articles(spark, tables_dir))
    folder = folder or fresh_folder(spark, "daily-features")
    first, last = usable.agg(F.min("day"), F.max("day")).first()
    if first is None:
        columns = "article_id bigint, field string, term string, day date, count bigint, weight double"
        return spark.createDataFrame([], columns)
    nights = [d for d in (last - timedelta(1), last) if d > first]
    load_days(usable, folder, first, nights[0] - timedelta(1) if nights else last)
    for night in nights:
        load_days(usable, folder, night, night)
    return spark.read.parquet(f"{folder}/features").select(ID, "field", "term", "day", "count", "weight")
