"""Jobs that put the trained models to use: topics for unfiled articles, agreement with readers.

``news`` and ``nation`` say where a story was filed, not what it is about, so
they are no topics; neither is an empty category.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column
from pyspark.sql import functions as F

from topicsift.functions import text_sql as Q
from topicsift.functions import tokens as K
from topicsift.functions.text import clean_text
from topicsift.operators import naive_bayes as NB
from topicsift.operators.prepare import NO_TOPICS, is_topic
from topicsift.plans import classify, webroute
from topicsift.session import fresh_folder
from topicsift.sources import sinks
from topicsift.sources.tables import articles, messages, read_table

ID = "article_id"

# Filed topics stay; other articles take the naive Bayes class with the
# highest score among the classes that are topics.
COMPLETE_CATEGORIES_SQL = f"""
WITH {classify.NAIVE_BAYES_STATE},
filed AS (
  SELECT article_id, {Q.clean_text('category')} AS category, summary,
         coalesce(trim({Q.clean_text('category')}) NOT IN ('', 'news', 'nation'), false) AS is_topic
  FROM articles
),
docs AS (
  SELECT article_id AS doc_id, {Q.remove_stop_words(Q.tokenize(Q.clean_text('summary')))} AS tokens
  FROM filed WHERE NOT is_topic
),
doc_terms AS (
  SELECT doc_id, term, count(*) AS m
  FROM (SELECT doc_id, unnest(tokens) AS term FROM docs)
  WHERE term IN (SELECT term FROM vocabulary) GROUP BY doc_id, term
),
{classify.NAIVE_BAYES_SCORES},
best AS (
  SELECT doc_id, first(cls ORDER BY score DESC, docs DESC, cls) AS category
  FROM scores WHERE trim(cls) NOT IN ('', 'news', 'nation') GROUP BY doc_id
)
SELECT article_id, category, false AS predicted FROM filed WHERE is_topic
UNION ALL
SELECT d.doc_id, CASE WHEN d.tokens IS NOT NULL THEN b.category END, true
FROM docs d LEFT JOIN best b ON b.doc_id = d.doc_id
"""


def complete_categories(spark, tables_dir):
    """Every article with a topic: the filed one, or else the naive Bayes model's.

    A null summary gives a null category where none is filed.
    """
    model, _ = classify.fit_flagship(spark, tables_dir)
    topics = [c for c in model.classes if c.strip(" ") not in NO_TOPICS]
    rows = articles(spark, tables_dir).select(ID, "summary", clean_text("category").alias("category"))
    filed = rows.where(is_topic(F.col("category"))).select(ID, "category", F.lit(False).alias("predicted"))
    open_rows = rows.where(~is_topic(F.col("category"))).select(
        ID, K.remove_stop_words(K.tokenize(clean_text("summary"))).alias("tokens")
    )
    found = NB.predict_naive_bayes(model, open_rows, ID, "tokens", classes=topics)
    return filed.unionByName(found.select(ID, F.col("predicted").alias("category"), F.lit(True).alias("predicted")))


def reader_labels(spark, tables_dir):
    """``(msg_id, label)``: the categories readers gave to messages, where they are topics."""
    label = F.trim(clean_text("category"))
    labels = read_table(spark, tables_dir, "message_labels").select("msg_id", label.alias("label"))
    return labels.where(is_topic(F.col("label")))


def message_accuracy(spark, tables_dir, model_dir: str | None = None):
    """Per channel, how often both models agree with the categories that readers gave to messages.

    Only labelled messages are scored, each once.  Labels that are no topics
    are left out, and a message without text counts as wrong.  Without
    ``model_dir`` the classifier saved for the current articles is used.
    """
    msgs = messages(spark, tables_dir).select("msg_id", "channel", "message").dropDuplicates(["msg_id"])
    labelled = msgs.join(reader_labels(spark, tables_dir), "msg_id")

    bayes, _ = classify.fit_flagship(spark, tables_dir)
    tokens = K.remove_stop_words(K.tokenize(clean_text("message"))).alias("tokens")
    by_bayes = NB.predict_naive_bayes(
        bayes, labelled.select("msg_id", "channel", "label", tokens), "msg_id", "tokens", keep=["channel", "label"]
    )
    saved = sinks.load_model(model_dir or webroute.saved_classifier(spark, tables_dir))
    by_saved = webroute.score_messages(saved, labelled)

    def share(prediction: str) -> Column:
        return F.avg(F.coalesce(F.trim(prediction) == F.col("label"), F.lit(False)).cast("double"))

    return by_bayes.join(by_saved, "msg_id", "left").groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        share("predicted").alias("naive_bayes_accuracy"),
        share("category").alias("classifier_accuracy"),
    )


def message_confidence(spark, tables_dir, model_dir: str | None = None):
    """Every distinct message with the saved classifier's category and how far it can be trusted.

    A classifier's own probability is often too high or too low.  Isotonic
    regression turns it into the share of readers who agree where the
    classifier is that sure.  Without labels there is no confidence.
    """
    saved = sinks.load_model(model_dir or webroute.saved_classifier(spark, tables_dir))
    msgs = messages(spark, tables_dir).select("msg_id", F.col("message").alias(webroute.TEXT)).dropDuplicates(["msg_id"])
    has_text = F.col(webroute.TEXT).isNotNull()
    scored = saved.transform(msgs).select(
        "msg_id",
        F.col(webroute.PREDICTED).alias("category"),
        F.when(has_text, F.array_max(vector_to_array("probability"))).alias("probability"),
    )
    folder = fresh_folder(spark, "message-probabilities")
    scored.write.parquet(folder)
    scored = spark.read.parquet(folder)
    agrees = F.coalesce(F.trim("category") == F.col("label"), F.lit(False)).cast("double")
    labelled = scored.where("probability IS NOT NULL").join(reader_labels(spark, tables_dir), "msg_id")
    labelled = labelled.select("probability", agrees.alias("label"))
    if labelled.isEmpty():
        return scored.withColumn("confidence", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="probability", labelCol="label", predictionCol="confidence").fit(labelled)
    known = curve.transform(scored.where("probability IS NOT NULL"))
    unknown = scored.where("probability IS NULL").withColumn("confidence", F.lit(None).cast("double"))
    return known.union(unknown.select(known.columns))
