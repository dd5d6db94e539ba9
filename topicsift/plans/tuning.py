"""Choice of the summary classifier by cross-validation.

A training row's fold is its split number modulo the number of folds, so the
folds do not depend on partitioning.  Vocabularies and models of a fold are
fitted on the other folds; held-out rows are read only after the choice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsift.operators import features as FT
from topicsift.operators import labels as L
from topicsift.operators import logistic as LR
from topicsift.operators import naive_bayes as NB
from topicsift.operators.split import hash_bucket
from topicsift.plans.classify import ID, split_tokens
from topicsift.session import fresh_folder, stored

FOLDS = 4
SMOOTHINGS = {"naive_bayes_1": 1.0, "naive_bayes_0.1": 0.1, "naive_bayes_0.01": 0.01}
PENALTIES = {"logistic_0": 0.0, "logistic_0.01": 0.01}


def _hits(predicted: DataFrame) -> int:
    return predicted.where(F.col("category") == F.col("predicted")).count()


def correct_predictions(rows: DataFrame, candidates: list[str], save_to: str | None = None) -> dict[str, int]:
    """Rows of the test part that each candidate predicts correctly when fitted on the train part.

    ``rows`` holds ``article_id, category, tokens, part``.  With ``save_to``
    the fitted model is saved there: the weights of a logistic regression with
    its labels and terms, or the table of naive Bayes likelihoods.
    """
    train, test = (rows.where(F.col("part") == p) for p in ("train", "test"))
    hits = {}
    if any(c in SMOOTHINGS for c in candidates):
        fitted = NB.fit_naive_bayes(train, "category", "tokens")
        for name in (c for c in candidates if c in SMOOTHINGS):
            model = replace(fitted, smoothing=SMOOTHINGS[name])
            hits[name] = _hits(NB.predict_naive_bayes(model, test, ID, "tokens", keep=["category"]))
            if save_to:
                NB.model_table(model).write.parquet(save_to)
    if any(c in PENALTIES for c in candidates):
        labels = [c for c, _ in L.label_counts(rows)]
        numbered = test.withColumn("row", F.monotonically_increasing_id())
        for name in (c for c in candidates if c in PENALTIES):
            model = LR.fit_logistic(train, ID, "category", "tokens", labels, penalty=PENALTIES[name])
            hits[name] = _hits(LR.predict_logistic(model, numbered, "row", "tokens", keep=["category"]))
            if save_to:
                model.coefficients.write.parquet(f"{save_to}/model")
                rows.sparkSession.createDataFrame(list(enumerate(labels)), "label int, category string").write.parquet(
                    f"{save_to}/labels"
                )
                FT.build_vocabulary(train, "tokens", None).write.parquet(f"{save_to}/terms")
    return hits


def tune_classifier(spark, tables_dir, model_dir: str | None = None):
    """Cross-validated accuracy of each candidate, and the held-out accuracy of the best one.

    The best candidate (ties: the earlier one) is refitted on all training
    rows and saved in ``model_dir``, a new folder by default.
    """
    candidates = [*SMOOTHINGS, *PENALTIES]
    rows = stored(split_tokens(spark, tables_dir).withColumn("fold", F.pmod(hash_bucket(ID), F.lit(FOLDS))), "split-tokens")
    train = rows.where(F.col("part") == "train")
    folds = [
        train.withColumn("part", F.when(F.col("fold") == k, "test").otherwise("train")) for k in range(FOLDS)
    ]
    with ThreadPoolExecutor(FOLDS) as pool:
        hits = list(pool.map(lambda fold: correct_predictions(fold, candidates), folds))
    n_train = max(train.count(), 1)
    scores = {c: sum(h[c] for h in hits) / n_train for c in candidates}
    best = max(candidates, key=scores.get)
    held_out = correct_predictions(rows, [best], model_dir or fresh_folder(spark, "tuned-classifier"))[best]
    n_test = rows.where(F.col("part") == "test").count()
    return spark.createDataFrame(
        [(c, scores[c], c == best, held_out / n_test if c == best and n_test else None) for c in candidates],
        "candidate string, cv_accuracy double, chosen boolean, holdout_accuracy double",
    )
