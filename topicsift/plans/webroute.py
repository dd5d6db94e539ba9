"""The saved classifier: train once, save, then score text in later jobs.

The model takes raw summary text.  Its stages are: a SQL cleaning stage,
``Tokenizer``, ``StopWordsRemover``, word counts over a vocabulary fitted
on training rows, IDF fitted on training rows, multinomial logistic
regression with an L2 penalty of ``1 / n_train`` on unstandardized
features (fitted in blocks of rows, see ``operators.logistic``), decoding of the predicted label to the category name with the
model's own label list, and a final SQL stage giving null text a null
category.  Every stage is a stock MLlib class, so the saved folder loads
without custom code.

Training rows: category not exactly ``news`` or ``nation``, category and
summary present; the category is cleaned.  An exact holdout puts the
``ceil(0.2 n)`` rows with the smallest md5 digests of ``'42:' + id`` in
the test part.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.functions import tokens as K
from topicsift.functions.text import clean_text, clean_text_sql
from topicsift.operators import evaluate as E
from topicsift.operators import features as FT
from topicsift.operators import labels as L
from topicsift.operators import logistic as LR
from topicsift.operators import models as M
from topicsift.operators import prepare as P
from topicsift.operators.ranking import global_rank
from topicsift.operators.split import exact_holdout_column
from topicsift.session import checkpoint_root, fresh_folder, stored
from topicsift.sources import sinks
from topicsift.sources.csv import scan_csv
from topicsift.sources.tables import articles, messages, read_table

ID = "article_id"
TEXT = "summary"
PREDICTED = "predicted_category"


def route_rows(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Rows the web route trains on, with cleaned category and raw summary."""
    kept = P.exclude_categories(df.select(id_col, "category", TEXT))
    kept = P.drop_null_subset(kept, ["category", TEXT])
    return kept.withColumn("category", clean_text("category"))


def _cleaning_stage() -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, coalesce({clean_text_sql(TEXT)}, '') AS _clean FROM __THIS__"
    )


def _null_text_stage() -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, CASE WHEN {TEXT} IS NULL THEN NULL ELSE _decoded END AS {PREDICTED} FROM __THIS__"
    )


def fit_text_classifier(train: DataFrame, id_col: str = ID):
    """Fit the pipeline on ``(id, category, summary)`` training rows.

    Returns ``(PipelineModel, vocabulary DataFrame)``.  The vocabulary and
    its document frequencies are computed once with Spark aggregations and
    reused for the IDF stage and the feature listing.
    """
    stages_pre = [
        _cleaning_stage(),
        Tokenizer(inputCol="_clean", outputCol="_tokens"),
        StopWordsRemover(inputCol="_tokens", outputCol="_words"),
    ]
    prepared = train
    for s in stages_pre:
        prepared = s.transform(prepared)
    prepared = stored(prepared.select(id_col, "category", "_words"), "classifier-words")  # read by every fit below
    vocab = FT.build_vocabulary(prepared, "_words", FT.VOCABULARY_CAP, doc_col=id_col)
    terms = FT.vocabulary_terms(vocab)
    cv = FT.count_vector_model(terms, "_words", "_counts")
    counted = cv.transform(prepared)
    idf = IDF(inputCol="_counts", outputCol="_features").fit(counted)
    labels = [c for c, _ in L.label_counts(prepared)]
    weights = LR.fit_logistic(
        idf.transform(counted), id_col, "category", "_features", labels,
        penalty=1.0 / max(prepared.count(), 1), standardized=False, steps=100,
    )
    lr = M.logistic_stage(weights, len(terms), "_features")
    model = PipelineModel(stages=stages_pre + [
        cv, idf, lr, L.decoder(labels, "prediction", "_decoded"), _null_text_stage(),
    ])
    return model, vocab


def score_text(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the model's predicted category for ``summary``."""
    return model.transform(df).select(*keep, F.col(PREDICTED).alias("category"))


def holdout_rows(rows: DataFrame, id_col: str = ID) -> DataFrame:
    """``rows`` with ``part``: exactly ``ceil(0.2 n)`` test rows by md5 digest."""
    return exact_holdout_column(rows, id_col, 0.2, 42, "part")


def fit_and_evaluate(tagged: DataFrame, id_col: str = ID):
    """Fit on the ``train`` part of ``tagged``, score its ``test`` part.

    Returns ``(model, vocabulary, n_train, n_test, accuracy)``.
    """
    train = tagged.where(F.col("part") == "train").select(id_col, "category", TEXT)
    test = tagged.where(F.col("part") == "test")
    model, vocab = fit_text_classifier(train, id_col)
    pred = score_text(model, test, [id_col, F.col("category").alias("actual")])
    acc = E.accuracy(pred, "actual", "category").first()["accuracy"]
    sizes = {r["part"]: r["count"] for r in tagged.groupBy("part").count().collect()}
    return model, vocab, sizes.get("train", 0), sizes.get("test", 0), acc


def train_and_save(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> dict:
    """Fit on the exact 80/20 holdout of the articles and save the model.

    Returns ``model``, ``model_dir``, ``tagged`` (the split rows),
    ``n_train``, ``n_test`` and ``accuracy``.
    """
    tagged = holdout_rows(route_rows(articles(spark, tables_dir)))
    model, _, n_train, n_test, acc = fit_and_evaluate(tagged)
    model_dir = model_dir or fresh_folder(spark, "text-classifier")
    sinks.save_model(model, model_dir)
    saved = spark.createDataFrame([(model_dir,)], "model_dir string").withColumn("saved_at", F.current_timestamp())
    saved.write.mode("append").parquet(_published(spark, tables_dir))
    return {
        "model": model, "model_dir": model_dir, "tagged": tagged,
        "n_train": n_train, "n_test": n_test, "accuracy": acc,
    }


def _published(spark: SparkSession, tables_dir: str) -> str:
    """Table that names the models saved for the article files as they are now."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = read_table(spark, tables_dir, "articles").select(file.alias("f")).distinct()
    mark = files.agg(F.md5(F.array_join(F.array_sort(F.collect_list(F.md5(F.to_json("f")))), ""))).first()[0]
    return f"{checkpoint_root(spark)}/topicsift/classifiers-{mark}"


def saved_classifier(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the newest model saved for these articles; trains one only if there is none."""
    try:
        saved = spark.read.parquet(_published(spark, tables_dir)).orderBy(F.desc("saved_at")).first()
    except AnalysisException:
        saved = None
    return saved["model_dir"] if saved else train_and_save(spark, tables_dir)["model_dir"]


def _summary_row(spark: SparkSession, n_train: int, n_test: int, acc: float) -> DataFrame:
    return spark.createDataFrame(
        [(n_train, n_test, acc)], "n_train bigint, n_test bigint, accuracy double"
    )


def train_and_save_classifier(spark, tables_dir, model_dir: str | None = None):
    """Train the text classifier once, save it and report held-out accuracy."""
    r = train_and_save(spark, tables_dir, model_dir)
    return _summary_row(spark, r["n_train"], r["n_test"], r["accuracy"])


def fit_feature_stages(spark, tables_dir):
    """Vocabulary and IDF state fitted on the training rows only.

    One row per kept term: ``term, idx, n, df, idf``.
    """
    tagged = holdout_rows(route_rows(articles(spark, tables_dir)))
    train = tagged.where(F.col("part") == "train")
    toks = train.select(ID, K.remove_stop_words(K.tokenize(clean_text(TEXT))).alias("tokens"))
    n_train = train.count()
    vocab = FT.build_vocabulary(toks, "tokens", FT.VOCABULARY_CAP, doc_col=ID)
    return vocab.select(
        "term", "idx", "n", F.col("df").cast("long"),
        F.log(F.lit(n_train + 1.0) / (F.col("df") + 1)).alias("idf"),
    )


def model_save_reload(spark, tables_dir):
    """Test-row predictions of the fitted model and of its saved copy.

    The copy is loaded from its folder in a new session of the same
    application.  Both models run over one scan of the test rows: the
    original's output is narrowed to the id, the raw text and its
    prediction before the reloaded model is applied, so no join is needed.
    """
    r = train_and_save(spark, tables_dir)
    test = r["tagged"].where(F.col("part") == "test").select(ID, TEXT)
    first = score_text(r["model"], test, [ID, TEXT]).withColumnRenamed("category", "original")
    reloaded = sinks.load_model(r["model_dir"], spark.newSession())
    return reloaded.transform(first).select(ID, "original", F.col(PREDICTED).alias("reloaded"))


def score_messages(model: PipelineModel, msgs: DataFrame) -> DataFrame:
    """``(msg_id, category)`` for each distinct message of ``msgs``.

    Redelivered copies are identical, so one row per ``msg_id`` is kept; the
    de-duplication combines copies map-side before its shuffle.
    """
    distinct = msgs.select("msg_id", F.col("message").alias(TEXT)).dropDuplicates(["msg_id"])
    return score_text(model, distinct, ["msg_id"])


def score_message_batch(spark, tables_dir, model_dir: str | None = None):
    """Every distinct message with the saved model's predicted category.

    Without ``model_dir`` the model saved for the current articles is used.
    """
    model_dir = model_dir or saved_classifier(spark, tables_dir)
    return score_messages(sinks.load_model(model_dir), messages(spark, tables_dir))


def csv_rows(df: DataFrame, id_col: str = "row") -> DataFrame:
    """Rows of a read CSV export numbered ``1..n`` in file order.

    Files are taken in path order and records in their order within a
    file (a multi-line CSV file is read start to end by one task).  The
    numbering is a distributed global rank.
    """
    keyed = df.select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        "category", TEXT,
    )
    ranked = global_rank(keyed, [F.col("_file"), F.col("_pos")], "_rank")
    return ranked.select((F.col("_rank") + 1).alias(id_col), "category", TEXT)


def train_on_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Train and evaluate the text classifier on a Latin-1 CSV export.

    Rows without category or text are dropped; no category is excluded and
    repeated records stay.  The kept rows are numbered in file order and
    split by the exact holdout on that number.
    """
    raw = scan_csv(spark, csv_path)
    kept = csv_rows(P.drop_null_subset(raw, ["category", TEXT]), "row").withColumn("category", clean_text("category"))
    tagged = holdout_rows(kept, "row")
    _, _, n_train, n_test, acc = fit_and_evaluate(tagged, "row")
    return _summary_row(spark, n_train, n_test, acc)
