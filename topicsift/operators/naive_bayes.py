"""Multinomial naive Bayes as Spark aggregations and joins.

Fitting counts documents per class and term occurrences per (class, term) in
one pass over the text.  The vocabulary V is every distinct training token,
without a cap, so the counts are a table in the session's checkpoint folder;
only the per-class numbers (K rows) reach the driver.

With smoothing s, N training rows, K classes, ``docs_c`` rows and
``tokens_c`` token occurrences in class c, and ``count_ct`` occurrences of
term t in class c:

    log_prior_c   = ln((docs_c + s) / (N + K s))
    log_theta_ct  = ln((count_ct + s) / (tokens_c + |V| s))

A document scores ``log_prior_c + sum over its tokens in V of log_theta_ct``;
unknown tokens are ignored, so a document without known tokens gets the
prior.  The best class wins, ties to the class with more training rows,
then alphabetical.  Scoring sums ``n * ln(count_ct + s)`` over a document's
known terms and subtracts ``L * ln(tokens_c + |V| s)`` once, where ``L`` is
the number of known tokens, so only the terms a document holds are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicsift.operators.generate import explode_rows
from topicsift.operators.labels import MAX_LABELS
from topicsift.operators.skew import hot_key_join
from topicsift.session import fresh_folder


@dataclass
class NaiveBayesModel:
    classes: list[str]          # in tie-break order: more rows first, then name
    docs: list[int]
    tokens: list[int]
    vocabulary_size: int
    smoothing: float            # may be replaced without a new fit
    terms: DataFrame            # (term, counts map<class, occurrences>)

    @property
    def n_docs(self) -> int:
        return sum(self.docs)

    @property
    def log_prior(self) -> list[float]:
        k, s = len(self.classes), self.smoothing
        return [math.log((d + s) / (self.n_docs + k * s)) for d in self.docs]

    @property
    def log_denominator(self) -> list[float]:
        s = self.smoothing
        return [math.log(t + self.vocabulary_size * s) for t in self.tokens]

    @property
    def log_numerators(self) -> Column:
        """``ln(count_ct + s)`` of a row of ``terms``, as an array in class order."""
        return F.transform(
            _lits(self.classes, "array<string>"),
            lambda k: F.log(F.coalesce(F.element_at(F.col("counts"), k), F.lit(0)) + F.lit(self.smoothing)),
        )


def _lits(values, cast: str | None = None):
    arr = F.array(*[F.lit(v) for v in values])
    return arr.cast(cast) if cast else arr


def class_counts(rows: DataFrame, label_col: str, tokens_col: str) -> DataFrame:
    """``(class, term, c)``: occurrences of each term in a class; those of the null term are its documents.

    Rows without tokens array or label are skipped.  Counts of several sets
    of rows may be put together before a model is made of them.
    """
    kept = rows.where(F.col(tokens_col).isNotNull() & F.col(label_col).isNotNull())
    marked = F.concat(F.array(F.lit(None).cast("string")), F.array_compact(tokens_col))
    return (
        explode_rows(kept, [F.col(label_col).alias("class")], marked, "term")
        .groupBy("class", "term")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def fit_naive_bayes(train: DataFrame, label_col: str, tokens_col: str, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on rows of ``(label_col, tokens_col)``; rows in which either is null are skipped."""
    return model_of_counts(class_counts(train, label_col, tokens_col), smoothing)


def model_of_counts(counts: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Model of ``class_counts``, with one row per class and term."""
    spark = counts.sparkSession
    folder = fresh_folder(spark, "naive-bayes")
    (
        counts.groupBy("term")
        .agg(F.map_from_entries(F.collect_list(F.struct("class", "c"))).alias("counts"))
        .write.parquet(folder)
    )
    stored = spark.read.parquet(folder)
    is_doc = F.col("term").isNull()
    stats = (
        stored.select("term", F.explode("counts").alias("class", "c"))
        .groupBy("class")
        .agg(F.sum(F.when(is_doc, F.col("c"))).alias("docs"), F.sum(F.when(~is_doc, F.col("c"))).alias("tokens"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(stats) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} classes")
    stats = sorted(stats, key=lambda r: (-r["docs"], r["class"]))
    terms = stored.where(~is_doc)
    return NaiveBayesModel(
        classes=[r["class"] for r in stats],
        docs=[r["docs"] for r in stats],
        tokens=[r["tokens"] or 0 for r in stats],
        vocabulary_size=terms.count(),
        smoothing=float(smoothing),
        terms=terms,
    )


def updated_model(model: NaiveBayesModel, more: DataFrame) -> NaiveBayesModel:
    """The model that a fit on the old rows and those of ``more``, given as ``class_counts``, would give."""
    docs = more.sparkSession.createDataFrame(list(zip(model.classes, model.docs)), "class string, c bigint")
    old = model.terms.select(F.explode("counts").alias("class", "c"), "term").select("class", "term", "c")
    counts = old.union(docs.select("class", F.lit(None).cast("string"), "c")).union(more.select("class", "term", "c"))
    return model_of_counts(counts.groupBy("class", "term").agg(F.sum("c").alias("c")), model.smoothing)


def model_table(model: NaiveBayesModel, label_col: str = "category") -> DataFrame:
    """``(category, term, log_prior, log_theta)`` for every class and term in V."""
    per_class = F.arrays_zip(
        _lits(model.classes, "array<string>").alias("cls"),
        _lits(model.log_prior, "array<double>").alias("prior"),
        _lits(model.log_denominator, "array<double>").alias("den"),
        model.log_numerators.alias("num"),
    )
    return model.terms.select("term", F.inline(per_class)).select(
        F.col("cls").alias(label_col),
        "term",
        F.col("prior").alias("log_prior"),
        (F.col("num") - F.col("den")).alias("log_theta"),
    )


def predict_naive_bayes(
    model: NaiveBayesModel, docs: DataFrame, id_col: str, tokens_col: str, keep=(), classes: list[str] | None = None
) -> DataFrame:
    """``(id, *keep, predicted, probability)`` for every row of ``docs``.

    A null token array gives null prediction and probability; an empty one,
    or one with no known term, gets the class with the highest prior.
    ``classes`` limits the choice to those classes; with none of them in the
    model the prediction is null.

    Term occurrences are combined per document before the join with the
    model, and each class's score is a sum that combines before the last
    shuffle.  Every document adds an empty term that counts for nothing, so
    documents without known terms stay, and the text is read once.
    """
    keep = list(keep)
    chosen = [i for i, c in enumerate(model.classes) if classes is None or c in classes]
    if not chosen:
        nothing = F.lit(None)
        return docs.select(
            id_col, *keep, nothing.cast("string").alias("predicted"), nothing.cast("double").alias("probability")
        )
    padded = F.concat(F.array(F.lit("")), F.coalesce(tokens_col, F.array().cast("array<string>")))
    occurrences = (
        docs.select(id_col, *keep, F.col(tokens_col).isNull().alias("_null"), F.posexplode_outer(padded).alias("_pos", "_term"))
        .withColumn("term", F.coalesce("_term", F.lit("")))
        .groupBy(id_col, *keep, "_null", "term")
        .agg(F.count(F.when((F.col("_pos") > 0) & F.col("_term").isNotNull(), 1)).alias("n"))
    )
    numerators = model.terms.select("term", model.log_numerators.alias("log_num"))
    joined = hot_key_join(occurrences, numerators, "term", how="left")
    per_doc = joined.groupBy(id_col).agg(
        *[F.first(c).alias(c) for c in keep],
        F.max("_null").alias("_null"),
        F.sum(F.when(F.col("log_num").isNotNull(), F.col("n")).otherwise(0)).alias("_known"),
        *[F.coalesce(F.sum(F.col("n") * F.col("log_num")[i]), F.lit(0.0)).alias(f"_sum{i}") for i in chosen],
    )
    prior, den = model.log_prior, model.log_denominator
    scores = F.array(*[F.lit(prior[i]) + F.col(f"_sum{i}") - F.col("_known") * F.lit(den[i]) for i in chosen])
    scored = per_doc.select(id_col, *keep, "_null", scores.alias("_scores"))
    best = F.array_max("_scores")
    position = F.array_position("_scores", best).cast("int")
    total = F.aggregate("_scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - best))
    names = _lits([model.classes[i] for i in chosen], "array<string>")
    return scored.select(
        id_col,
        *keep,
        F.when(~F.col("_null"), F.element_at(names, position)).alias("predicted"),
        F.when(~F.col("_null"), 1.0 / total).alias("probability"),
    )
