"""Training and evaluation jobs on usable articles.

Usable rows are split by the md5 hash of their id (80/20 unless stated),
so every job sees the same parts whatever the partitioning.  Feature state
(vocabulary, IDF, class counts) is fitted on training rows only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.functions import text_sql as Q
from topicsift.functions import tokens as K
from topicsift.functions.text import clean_text
from topicsift.operators import evaluate as E
from topicsift.operators import features as FT
from topicsift.operators import labels as L
from topicsift.operators import logistic as LR
from topicsift.operators import models as M
from topicsift.operators import naive_bayes as NB
from topicsift.operators import prepare as P
from topicsift.operators.generate import explode_rows
from topicsift.operators.split import weighted_split_column
from topicsift.session import stored
from topicsift.sources.tables import articles, messages

ID = "article_id"

# DuckDB statements over the same tables stating each job's result.
# Naive Bayes state: usable rows split 80/20 by id hash, summary tokens,
# class rows and tokens, per-class term counts and the training vocabulary.
NAIVE_BAYES_STATE = f"""
usable AS ({Q.usable_articles()}),
tagged AS (
  SELECT article_id, category, {Q.remove_stop_words(Q.tokenize('summary'))} AS tokens,
         {Q.hash_bucket('article_id')} < 80 AS train
  FROM usable
),
train_terms AS (SELECT category, unnest(tokens) AS term FROM tagged WHERE train),
vocabulary AS (SELECT DISTINCT term FROM train_terms),
v AS (SELECT count(*) AS size FROM vocabulary),
classes AS (SELECT category, count(*) AS docs FROM tagged WHERE train GROUP BY category),
nk AS (SELECT sum(docs) AS n, count(*) AS k FROM classes),
class_tokens AS (
  SELECT c.category, coalesce(t.total, 0) AS total
  FROM classes c LEFT JOIN (SELECT category, count(*) AS total FROM train_terms GROUP BY category) t
  ON c.category = t.category
),
term_counts AS (SELECT category, term, count(*) AS cnt FROM train_terms GROUP BY category, term),
priors AS (
  SELECT c.category, c.docs, ln((c.docs + 1.0) / (nk.n + nk.k)) AS log_prior,
         ln(ct.total + v.size) AS log_denominator
  FROM classes c JOIN class_tokens ct ON c.category = ct.category, nk, v
)"""

# Scores of every (document, class): prior plus the known tokens' log likelihoods.
NAIVE_BAYES_SCORES = """
scores AS (
  SELECT d.doc_id, p.category AS cls, p.docs,
         p.log_prior + coalesce(sum(t.m * (ln(coalesce(tc.cnt, 0) + 1.0) - p.log_denominator)), 0) AS score
  FROM docs d CROSS JOIN priors p
  LEFT JOIN doc_terms t ON t.doc_id = d.doc_id
  LEFT JOIN term_counts tc ON tc.category = p.category AND tc.term = t.term
  GROUP BY d.doc_id, p.category, p.docs, p.log_prior
)"""

NAIVE_BAYES_HOLDOUT_SQL = f"""
WITH {NAIVE_BAYES_STATE},
docs AS (SELECT article_id AS doc_id, category, tokens FROM tagged WHERE NOT train),
doc_terms AS (
  SELECT doc_id, term, count(*) AS m
  FROM (SELECT doc_id, unnest(tokens) AS term FROM docs)
  WHERE term IN (SELECT term FROM vocabulary) GROUP BY doc_id, term
),
{NAIVE_BAYES_SCORES}
SELECT d.doc_id AS article_id, d.category, first(s.cls ORDER BY s.score DESC, s.docs DESC, s.cls) AS predicted
FROM docs d JOIN scores s ON s.doc_id = d.doc_id
GROUP BY d.doc_id, d.category
"""

TRAIN_NAIVE_BAYES_SQL = f"""
WITH {NAIVE_BAYES_STATE}
SELECT p.category, w.term, p.log_prior,
       ln(coalesce(tc.cnt, 0) + 1.0) - p.log_denominator AS log_theta
FROM priors p CROSS JOIN vocabulary w
LEFT JOIN term_counts tc ON tc.category = p.category AND tc.term = w.term
"""

SCORE_MESSAGES_NAIVE_BAYES_SQL = f"""
WITH {NAIVE_BAYES_STATE},
docs AS (
  SELECT DISTINCT msg_id AS doc_id,
         {Q.remove_stop_words(Q.tokenize(Q.clean_text('message')))} AS tokens
  FROM messages
),
doc_terms AS (
  SELECT doc_id, term, count(*) AS m
  FROM (SELECT doc_id, unnest(tokens) AS term FROM docs)
  WHERE term IN (SELECT term FROM vocabulary) GROUP BY doc_id, term
),
{NAIVE_BAYES_SCORES},
best AS (
  SELECT doc_id, max(score) AS top, first(cls ORDER BY score DESC, docs DESC, cls) AS category
  FROM scores GROUP BY doc_id
),
spread AS (
  SELECT s.doc_id, sum(exp(s.score - b.top)) AS z FROM scores s JOIN best b ON s.doc_id = b.doc_id GROUP BY s.doc_id
)
SELECT d.doc_id AS msg_id,
       CASE WHEN d.tokens IS NULL THEN NULL ELSE b.category END AS category,
       CASE WHEN d.tokens IS NULL THEN NULL ELSE 1.0 / z.z END AS probability
FROM docs d JOIN best b ON b.doc_id = d.doc_id JOIN spread z ON z.doc_id = d.doc_id
"""

MESSAGE_CATEGORY_COUNTS_SQL = f"""
WITH scored AS ({SCORE_MESSAGES_NAIVE_BAYES_SQL}),
msg AS (
  SELECT DISTINCT msg_id, channel,
         DATE '1970-01-01' + CAST(floor(epoch(sent_at) / 86400) AS INTEGER) AS day
  FROM messages
)
SELECT m.channel, m.day, s.category, count(*) AS messages
FROM msg m JOIN scored s ON s.msg_id = m.msg_id
GROUP BY m.channel, m.day, s.category
"""

VOCABULARY_COVERAGE_SQL = f"""
WITH {NAIVE_BAYES_STATE},
capped AS (SELECT term FROM train_terms GROUP BY term ORDER BY count(*) DESC, term LIMIT 262144),
test AS (SELECT article_id, tokens FROM tagged WHERE NOT train),
known AS (
  SELECT article_id, count(*) AS known
  FROM (SELECT article_id, unnest(tokens) AS term FROM test)
  WHERE term IN (SELECT term FROM capped) GROUP BY article_id
)
SELECT t.article_id, CAST(len(t.tokens) AS BIGINT) AS tokens, coalesce(k.known, 0) AS known,
       CASE WHEN len(t.tokens) > 0 THEN coalesce(k.known, 0) / len(t.tokens) END AS coverage
FROM test t LEFT JOIN known k ON k.article_id = t.article_id
"""

CONFUSION_COUNTS_SQL = f"""
SELECT category, predicted, count(*) AS n FROM ({NAIVE_BAYES_HOLDOUT_SQL}) GROUP BY category, predicted
"""

CLASS_METRICS_SQL = f"""
WITH pairs AS ({NAIVE_BAYES_HOLDOUT_SQL}),
names AS (SELECT category AS name FROM pairs UNION SELECT predicted FROM pairs),
counted AS (
  SELECT n.name AS category,
         (SELECT count(*) FROM pairs p WHERE p.category = n.name) AS support,
         (SELECT count(*) FROM pairs p WHERE p.predicted = n.name) AS predicted_n,
         (SELECT count(*) FROM pairs p WHERE p.category = n.name AND p.predicted = n.name) AS tp
  FROM names n
),
rates AS (
  SELECT *, CASE WHEN predicted_n = 0 THEN 0.0 ELSE tp / predicted_n END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM counted
)
SELECT category, support, predicted_n, tp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM rates
"""

HOLDOUT_ACCURACY_SQL = f"""
WITH metrics AS ({CLASS_METRICS_SQL}),
total AS (SELECT count(*) AS n, avg(CASE WHEN category = predicted THEN 1.0 ELSE 0.0 END) AS accuracy
          FROM ({NAIVE_BAYES_HOLDOUT_SQL}))
SELECT t.n, t.accuracy,
       sum(m.precision * m.support) / t.n AS weighted_precision,
       sum(m.recall * m.support) / t.n AS weighted_recall,
       sum(m.f1 * m.support) / t.n AS weighted_f1
FROM metrics m, total t GROUP BY t.n, t.accuracy
"""


def split_tokens(spark: SparkSession, tables_dir: str, weights=(0.8, 0.2)) -> DataFrame:
    """Usable rows with summary ``tokens`` and ``part`` ('train' or 'test')."""
    rows = P.usable_articles(articles(spark, tables_dir)).select(ID, "category", "summary")
    toks = FT.summary_tokens(rows, cleaned=True).drop("summary")
    return toks.withColumn("part", weighted_split_column(ID, weights))


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("part") == "train")


def _test(df: DataFrame) -> DataFrame:
    return df.where(F.col("part") == "test")


def fit_flagship(spark: SparkSession, tables_dir: str):
    """Naive Bayes fitted on the training part; returns ``(model, split rows)``."""
    tagged = split_tokens(spark, tables_dir)
    return NB.fit_naive_bayes(_train(tagged), "category", "tokens"), tagged


def naive_bayes_holdout(spark, tables_dir):
    """Held-out usable articles with their naive Bayes predicted category."""
    model, tagged = fit_flagship(spark, tables_dir)
    pred = NB.predict_naive_bayes(model, _test(tagged), ID, "tokens", keep=["category"])
    return pred.select(ID, "category", "predicted")


def train_naive_bayes(spark, tables_dir):
    """Class priors and term likelihoods of the flagship naive Bayes model."""
    model, _ = fit_flagship(spark, tables_dir)
    return NB.model_table(model)


def holdout_accuracy(spark, tables_dir):
    """Accuracy and weighted precision, recall and F1 of the flagship."""
    return E.weighted_metrics(naive_bayes_holdout(spark, tables_dir))


def class_metrics(spark, tables_dir):
    """Per-category precision, recall and F1 of the flagship."""
    return E.class_metrics(naive_bayes_holdout(spark, tables_dir))


def confusion_counts(spark, tables_dir):
    """Flagship predictions counted per true and predicted category."""
    return E.confusion_counts(naive_bayes_holdout(spark, tables_dir))


def score_messages_naive_bayes(spark, tables_dir):
    """Every distinct message with the flagship's category and posterior.

    Redelivered copies are identical, so one row per ``msg_id`` is kept;
    the de-duplication combines copies map-side before its shuffle.
    """
    model, _ = fit_flagship(spark, tables_dir)
    msgs = messages(spark, tables_dir).select("msg_id", "message").dropDuplicates(["msg_id"])
    toks = msgs.select("msg_id", K.remove_stop_words(K.tokenize(clean_text("message"))).alias("tokens"))
    pred = NB.predict_naive_bayes(model, toks, "msg_id", "tokens")
    return pred.select("msg_id", F.col("predicted").alias("category"), "probability")


def message_category_counts(spark, tables_dir):
    """Distinct messages per channel, UTC day and flagship-predicted category.

    The report that follows scoring: which categories arrive on which
    channel each day.  A message with null text has a null category, which
    is counted as its own group.  The day is taken from the instant in UTC,
    whatever the session time zone.
    """
    model, _ = fit_flagship(spark, tables_dir)
    msgs = (
        messages(spark, tables_dir)
        .select("msg_id", "channel", "sent_at", "message")
        .dropDuplicates(["msg_id"])
    )
    toks = msgs.select(
        "msg_id",
        "channel",
        F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int")).alias("day"),
        K.remove_stop_words(K.tokenize(clean_text("message"))).alias("tokens"),
    )
    pred = NB.predict_naive_bayes(model, toks, "msg_id", "tokens", keep=["channel", "day"])
    return pred.groupBy("channel", "day", F.col("predicted").alias("category")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def vocabulary_coverage(spark, tables_dir):
    """How much of each held-out article the training vocabulary knows.

    One row per held-out usable article: ``tokens`` (stop-word-free summary
    tokens), ``known`` (those whose term is in the vocabulary built from the
    training part, capped at 262,144 terms) and ``coverage`` (their share,
    null for an article without tokens).  Low coverage on unseen text means
    a larger cap or hash width is worth its memory.

    The vocabulary is capped, so its term list is broadcast; occurrences
    are combined per article before the lookup.
    """
    tagged = split_tokens(spark, tables_dir)
    vocab = FT.build_vocabulary(_train(tagged), "tokens").select("term")
    test = _test(tagged)
    known = (
        explode_rows(test, [ID], "tokens", "term")
        .groupBy(ID, "term").agg(F.count(F.lit(1)).alias("c"))
        .join(F.broadcast(vocab), "term")
        .groupBy(ID).agg(F.sum("c").alias("known"))
    )
    totals = test.select(ID, F.size("tokens").cast("long").alias("tokens"))
    joined = totals.join(known, ID, "left").fillna(0, ["known"])
    return joined.select(
        ID, "tokens", "known",
        F.when(F.col("tokens") > 0, F.col("known") / F.col("tokens")).alias("coverage"),
    )


def counted_rows(tagged: DataFrame):
    """Split rows with a ``label`` and counts of all training terms in ``features``; ``(rows, labels)``."""
    tokens = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = [c for c, _ in L.label_counts(tokens.select("category"))]
        counted = FT.add_word_counts(tokens, ID, {"tokens": "features"}, F.col("part") == "train")
    finally:
        tokens.unpersist()
    return L.indexer(labels).transform(counted), labels


def train_logistic_counts(spark, tables_dir):
    """Held-out predictions of logistic regression on counts of all summary words."""
    tagged = stored(split_tokens(spark, tables_dir), "split-tokens")
    labels = [c for c, _ in L.label_counts(tagged.select("category"))]
    model = LR.fit_logistic(_train(tagged), ID, "category", "tokens", labels)
    return LR.predict_logistic(model, _test(tagged), ID, "tokens", keep=["category"])


def _tree_predictions(spark, tables_dir, estimator, vocabulary_size: int):
    tagged = split_tokens(spark, tables_dir)
    labels = [c for c, _ in L.label_counts(tagged.select("category"))]
    indexed = L.indexer(labels).transform(tagged)
    train, test = M.word_count_features(_train(indexed), [_test(indexed)], "tokens", vocabulary_size)
    return M.predict_categories(estimator.fit(train), test, labels, [ID, "category"])


def train_random_forest(spark, tables_dir, vocabulary_size: int = M.TREE_VOCABULARY):
    """Held-out predictions of a seeded random forest on the ``vocabulary_size`` most frequent words."""
    return _tree_predictions(spark, tables_dir, M.random_forest(), vocabulary_size)


def train_boosted_trees_ovr(spark, tables_dir, vocabulary_size: int = M.TREE_VOCABULARY):
    """Held-out predictions of one-vs-rest boosted trees on the ``vocabulary_size`` most frequent words."""
    return _tree_predictions(spark, tables_dir, M.boosted_trees_ovr(), vocabulary_size)


COMPARED = ("logistic_regression", "naive_bayes", "random_forest")


def _comparison(spark, tables_dir, tree_vocabulary: int, counts):
    """One row of ``counts`` over the test rows, of which column ``m`` says whether model ``m`` is right.

    One vocabulary and one stored vector column serve all three models.  Its
    slots are ordered by frequency, so the forest takes the first
    ``tree_vocabulary`` ones.
    """
    ready, labels = counted_rows(split_tokens(spark, tables_dir))
    ready = ready.drop("tokens").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if _train(ready).isEmpty() or _test(ready).isEmpty():
            return None
        width = ready.first()["features"].size
        frequent = VectorSlicer(
            inputCol="features", outputCol="frequent", indices=list(range(min(tree_vocabulary, width)))
        )
        rows = frequent.transform(ready)
        judged = _test(rows)
        estimators = (M.logistic_regression(), NaiveBayes(smoothing=1.0), M.random_forest(features="frequent"))
        for name, estimator in zip(COMPARED, estimators):
            judged = estimator.fit(_train(rows)).transform(judged)
            right = L.decode(F.col("prediction"), labels) == F.col("category")
            judged = judged.withColumn(name, right).drop("prediction", "rawPrediction", "probability")
        return judged.agg(*counts).first()
    finally:
        ready.unpersist()


def model_comparison(spark, tables_dir, tree_vocabulary: int = M.TREE_VOCABULARY):
    """Held-out accuracy of logistic regression, naive Bayes and random forest."""
    found = _comparison(spark, tables_dir, tree_vocabulary, [F.avg(F.col(m).cast("double")).alias(m) for m in COMPARED])
    return spark.createDataFrame([(m, found and found[m]) for m in COMPARED], "model string, accuracy double")


def model_difference_intervals(spark, tables_dir, tree_vocabulary: int = M.TREE_VOCABULARY):
    """Accuracy differences of the compared models on the same test rows, each with a 95 % interval.

    ``none`` gets no row right, so a difference from it is an accuracy.
    """
    names = [*COMPARED, "none"]
    right = {m: F.col(m) for m in COMPARED} | {"none": F.lit(False)}
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    counts = [F.count(F.lit(1)).alias("n")]
    for a, b in pairs:
        counts += [F.count_if(right[a] & ~right[b]).alias(f"{a}>{b}"), F.count_if(right[b] & ~right[a]).alias(f"{b}>{a}")]
    found = _comparison(spark, tables_dir, tree_vocabulary, counts)
    rows = []
    for a, b in pairs if found else []:
        n, better, worse = found["n"], found[f"{a}>{b}"], found[f"{b}>{a}"]
        rows.append((a, b, n, better, worse, (better - worse) / n, *E.difference_interval(n, better, worse)))
    columns = "model string, other string, n bigint, better bigint, worse bigint, difference double, low double, high double"
    return spark.createDataFrame(rows, columns)


def title_summary_features(spark: SparkSession, tables_dir: str):
    """Usable rows split 70/30 with all title and summary features; ``(rows, labels)``.

    Title and summary each get hashed bigram counts (100 buckets) with IDF
    weights in ``<text>_idf`` and counts of all words in ``<text>_cv``.  IDF
    and vocabularies are fitted on training rows.
    """
    rows = FT.token_table(P.usable_articles(articles(spark, tables_dir)))
    rows = rows.select(ID, "category", "title", "summary", "title_bi", "summary_bi")
    tokens = rows.withColumn("part", weighted_split_column(ID, (0.7, 0.3))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = [c for c, _ in L.label_counts(tokens.select("category"))]
        out = FT.add_word_counts(tokens, ID, {"title": "title_cv", "summary": "summary_cv"}, F.col("part") == "train")
    finally:
        tokens.unpersist()
    for c in ("title", "summary"):
        out = HashingTF(inputCol=f"{c}_bi", outputCol=f"{c}_tf", numFeatures=FT.HASH_BUCKETS).transform(out)
        out = IDF(inputCol=f"{c}_tf", outputCol=f"{c}_idf").fit(_train(out)).transform(out)
    return L.indexer(labels).transform(out), labels


def _logistic_report(rows: DataFrame, labels: list[str], features: str):
    """Fit on the training part; ``(n_train, n_test, accuracy)``."""
    model = LR.fit_logistic(_train(rows), ID, "category", features, labels)
    test = _test(rows).withColumn("row", F.monotonically_increasing_id())
    accuracy = E.accuracy(LR.predict_logistic(model, test, "row", features, keep=["category"])).first()["accuracy"]
    sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    return sizes.get("train", 0), sizes.get("test", 0), accuracy


def bigram_logistic_classifier(spark, tables_dir):
    """70/30 batch job: all title and summary features, then logistic regression on summary word counts."""
    rows, labels = title_summary_features(spark, tables_dir)
    report = _logistic_report(rows, labels, "summary_cv")
    return spark.createDataFrame([report], "n_train bigint, n_test bigint, accuracy double")


def title_summary_logistic(spark, tables_dir):
    """70/30 batch job: one logistic regression on all title and summary features together."""
    rows, labels = title_summary_features(spark, tables_dir)
    together = VectorAssembler(inputCols=["title_idf", "summary_idf", "title_cv", "summary_cv"], outputCol="features")
    rows = together.transform(rows)
    n_train, n_test, accuracy = _logistic_report(rows, labels, "features")
    return spark.createDataFrame(
        [(n_train, n_test, rows.first()["features"].size, accuracy)],
        "n_train bigint, n_test bigint, n_features bigint, accuracy double",
    )
