"""Text features: token tables, hashed counts, IDF, vocabularies, lemmas.

Per-article features are returned either as MLlib vector columns (for
training) or as long tables of ``(id, bucket | term, value)`` rows, which
are what a reader or a SQL check wants to see.  Fitted state - IDF
weights per bucket or term, the vocabulary - is computed with Spark
aggregations; what reaches the driver is bounded by the bucket count or
the vocabulary cap.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from topicsift.functions.text import clean_text
from topicsift.functions.tokens import bigrams, remove_stop_words, tokenize
from topicsift.operators.generate import explode_rows, inline_rows
from topicsift.operators.ranking import global_rank
from topicsift.operators.skew import hot_key_join
from topicsift.session import fresh_folder

VOCABULARY_CAP = 262_144
HASH_BUCKETS = 100


def summary_tokens(df: DataFrame, text_col: str = "summary", out: str = "tokens", cleaned: bool = False) -> DataFrame:
    """Stop-word-free tokens of the (cleaned) text in ``out``."""
    text = F.col(text_col) if cleaned else clean_text(text_col)
    return df.withColumn(out, remove_stop_words(tokenize(text)))


def hashed_vector(df: DataFrame, tokens_col: str, out: str, num_features: int = HASH_BUCKETS) -> DataFrame:
    """MLlib ``HashingTF`` counts: MurmurHash3 x86-32, seed 42, UTF-8, modulo.

    ``HashingTF`` rejects a null array, so null arrays give a null vector.
    """
    tmp = f"_{out}_in"
    hashed = HashingTF(inputCol=tmp, outputCol=out, numFeatures=num_features).transform(
        df.withColumn(tmp, F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
    )
    return hashed.withColumn(
        out, F.when(F.col(tokens_col).isNull(), F.lit(None)).otherwise(F.col(out))
    ).drop(tmp)


def vector_entries(vec: Column | str) -> Column:
    """Array of ``(index, value)`` structs of a sparse vector, without densifying."""
    v = F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)
    return F.arrays_zip(v["indices"].alias("index"), v["values"].alias("value"))


def hashed_counts(df: DataFrame, id_col: str, tokens_col: str, num_features: int = HASH_BUCKETS) -> DataFrame:
    """Long table ``(id, bucket, count)``, one row per non-empty bucket."""
    vec = hashed_vector(df.select(id_col, tokens_col), tokens_col, "_tf", num_features)
    return inline_rows(vec, [id_col], vector_entries("_tf")).select(
        id_col, F.col("index").alias("bucket"), F.col("value").alias("count")
    )


def idf_table(counts: DataFrame, key: str, n_docs: int | Column, key_values: DataFrame | None = None) -> DataFrame:
    """``(key, df, idf)`` with ``idf = ln((N + 1) / (df + 1))``.

    ``counts`` holds one row per document and key with a nonzero count.
    ``key_values`` lists keys that must appear even with df 0.
    """
    freq = counts.groupBy(key).agg(F.count(F.lit(1)).alias("df"))
    if key_values is not None:
        freq = key_values.join(freq, key, "left").fillna(0, ["df"])
    n = F.lit(n_docs) if not isinstance(n_docs, Column) else n_docs
    return freq.withColumn("idf", F.log((n + 1) / (F.col("df") + 1)))


def term_counts(df: DataFrame, tokens_col: str) -> DataFrame:
    """``(term, n)``: occurrences of every term; hot terms combine map-side."""
    return (
        explode_rows(df, [], tokens_col, "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def build_vocabulary(df: DataFrame, tokens_col: str, size: int | None = VOCABULARY_CAP, doc_col: str | None = None) -> DataFrame:
    """The ``size`` most frequent terms (None: all) as ``(term, idx, n[, df])``.

    With ``doc_col`` the table also carries ``df``, the number of distinct
    ``doc_col`` values whose tokens hold the term.

    Ranked by count descending, ties by term in code-point order (Spark
    compares strings by UTF-8 bytes, which orders code points), with a
    distributed global rank, so the result never depends on partitioning.
    """
    if doc_col:
        stats = (
            explode_rows(df, [doc_col], tokens_col, "term")
            .groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("c"))
            .groupBy("term").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("df"))
        )
    else:
        stats = term_counts(df, tokens_col)
    ranked = global_rank(stats, [F.desc("n"), F.asc("term")], "idx")
    cols = ["term", F.col("idx").cast("int").alias("idx"), "n"] + (["df"] if doc_col else [])
    return (ranked if size is None else ranked.where(F.col("idx") < size)).select(*cols)


def vocabulary_terms(vocabulary: DataFrame, limit: int | None = None) -> list[str]:
    """Terms in index order, for an MLlib ``CountVectorizerModel``.

    The vocabulary is capped, so the list is bounded by the cap.
    """
    v = vocabulary if limit is None else vocabulary.where(F.col("idx") < limit)
    rows = v.select("idx", "term").collect()
    return [r["term"] for r in sorted(rows, key=lambda r: r["idx"])]


def count_vector_model(terms: list[str], input_col: str, output_col: str) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def bag_of_words(df: DataFrame, id_col: str, tokens_col: str, vocabulary: DataFrame) -> DataFrame:
    """``(id, idx, term, count)`` for vocabulary terms in each row's tokens.

    Occurrences are combined per (id, term) first; the vocabulary is capped,
    so it is broadcast and the join needs no shuffle and cannot skew.
    """
    occurrences = (
        explode_rows(df, [id_col], tokens_col, "term")
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).cast("double").alias("count"))
    )
    return occurrences.join(F.broadcast(vocabulary.select("term", "idx")), "term").select(
        id_col, "idx", "term", "count"
    )


def add_word_counts(df: DataFrame, id_col: str, tokens_cols: dict[str, str], fit_on: Column | None = None) -> DataFrame:
    """``df`` with a vector of word counts over all terms for each tokens column.

    ``tokens_cols`` maps tokens columns to new vector columns; ``id_col`` is
    unique.  The terms are those of the rows that meet ``fit_on`` (None: all
    rows), the most frequent first; other terms are not counted.  The terms
    never meet on the driver: counts are joined with the numbered terms and
    gathered per row in the layout in which Spark stores sparse vectors.  The
    rows are written once and read back with the vector type.
    """
    spark = df.sparkSession
    out = df
    for tokens_col, new in tokens_cols.items():
        fitted = df if fit_on is None else df.where(fit_on)
        terms = build_vocabulary(fitted, tokens_col, None).select("term", "idx")
        size = terms.count()
        occurrences = (
            explode_rows(df, [id_col], tokens_col, "term")
            .groupBy(id_col, "term")
            .agg(F.count(F.lit(1)).cast("double").alias("n"))
        )
        entries = (
            hot_key_join(occurrences, terms, "term")
            .groupBy(id_col)
            .agg(F.array_sort(F.collect_list(F.struct("idx", "n"))).alias("_entries"))
        )
        vector = F.struct(
            F.lit(0).cast("tinyint").alias("type"),
            F.lit(size).cast("int").alias("size"),
            F.coalesce(F.col("_entries.idx"), F.array().cast("array<int>")).alias("indices"),
            F.coalesce(F.col("_entries.n"), F.array().cast("array<double>")).alias("values"),
        )
        out = out.join(entries, id_col, "left").withColumn(new, vector).drop("_entries")
    folder = fresh_folder(spark, "word-counts")
    out.write.parquet(folder)
    vectors = set(tokens_cols.values())
    schema = StructType([StructField(f.name, VectorUDT() if f.name in vectors else f.dataType) for f in out.schema])
    return spark.read.schema(schema).parquet(folder)


# WordNet's noun suffix rules: inflected ending -> base ending.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def lemma_map(lemmas: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``(form, lemma)`` for every token that lemmatization changes.

    Derived from the lexicon alone: a token changes only if one of its
    candidates is a listed lemma, so each changing form is a lemma with a
    suffix rule run backwards, or a listed exception form.  The map has at
    most ``len(rules) * |lemmas| + |exceptions|`` rows whatever the corpus
    size.  Per form the shortest candidate lemma wins, ties in code-point
    order; the form itself is a candidate when it is a lemma.
    """
    lem = lemmas.select(F.col("lemma")).distinct()
    inverted = []
    for inflected, base in NOUN_SUFFIX_RULES:
        cond = F.col("lemma").endswith(base) if base else F.lit(True)
        stem = F.expr(f"substring(lemma, 1, length(lemma) - {len(base)})")
        inverted.append(
            lem.where(cond & (F.length("lemma") >= len(base)))
            .select(F.concat(stem, F.lit(inflected)).alias("form"), "lemma")
        )
    rule_pairs = inverted[0]
    for extra in inverted[1:]:
        rule_pairs = rule_pairs.unionByName(extra)
    exc = exceptions.select("form", "lemma").distinct()
    # Forms listed as exceptions take their candidates from the exceptions only.
    rule_pairs = rule_pairs.join(exc.select("form").distinct(), "form", "left_anti")
    exc_pairs = exc.join(lem, "lemma", "left_semi")
    candidates = rule_pairs.unionByName(exc_pairs)
    forms = candidates.select("form").distinct()
    self_pairs = forms.join(lem.withColumnRenamed("lemma", "form"), "form", "left_semi").withColumn("lemma", F.col("form"))
    ranked = candidates.unionByName(self_pairs).distinct().groupBy("form").agg(
        F.min(F.struct(F.length("lemma").alias("len"), F.col("lemma"))).alias("best")
    )
    return ranked.select("form", F.col("best.lemma").alias("lemma")).where(F.col("form") != F.col("lemma"))


def lemmatize(df: DataFrame, id_col: str, tokens_col: str, lemmas: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``(id, tokens)`` with tokens replaced by noun lemmas, length and order kept.

    Tokens are exploded with their positions, looked up in the lemma map
    (which Spark broadcasts only while the lexicon is small, see
    ``lemma_map``) and regrouped by id in one shuffle.  Null arrays stay null and empty arrays stay empty.
    """
    mapping = lemma_map(lemmas, exceptions)
    exploded = df.select(
        id_col,
        F.col(tokens_col).isNull().alias("_null"),
        F.posexplode_outer(tokens_col).alias("pos", "form"),
    )
    mapped = exploded.join(mapping, "form", "left").select(
        id_col, "_null", "pos", F.coalesce("lemma", "form").alias("tok")
    )
    pair = F.when(F.col("pos").isNotNull(), F.struct("pos", "tok"))
    grouped = mapped.groupBy(id_col).agg(
        F.max("_null").alias("_null"), F.array_sort(F.collect_list(pair)).alias("_pairs")
    )
    tokens = F.when(F.col("_null"), F.lit(None)).otherwise(F.transform("_pairs", lambda p: p["tok"]))
    return grouped.select(id_col, tokens.alias(tokens_col))


def lemma_counts(df: DataFrame, id_col: str, tokens_col: str, lemmas: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``(id, idx, term, count, changed)`` for the lemmas of each row's tokens.

    ``idx`` numbers all lemmas by their occurrences in ``df``, ties in
    code-point order.  ``changed`` counts the occurrences that were another
    token before.  Each row's equal tokens are counted before the lookup.
    """
    forms = (
        explode_rows(df, [id_col], tokens_col, "form")
        .groupBy(id_col, "form")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    looked_up = hot_key_join(forms, lemma_map(lemmas, exceptions), "form", how="left")
    counts = (
        looked_up.groupBy(id_col, F.coalesce("lemma", "form").alias("term"))
        .agg(F.sum("n").alias("count"), F.sum(F.when(F.col("lemma").isNotNull(), F.col("n")).otherwise(0)).alias("changed"))
    )
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    ranked = global_rank(totals, [F.desc("total"), F.asc("term")], "idx").select("term", F.col("idx").cast("int"))
    return hot_key_join(counts, ranked, "term").select(
        id_col, "idx", "term", F.col("count").cast("double"), F.col("changed").cast("double")
    )


def token_table(usable: DataFrame) -> DataFrame:
    """Token arrays and bigrams of title and summary for usable (cleaned) rows."""
    out = usable
    for c in ("title", "summary"):
        out = out.withColumn(c, remove_stop_words(tokenize(F.col(c))))
        out = out.withColumn(f"{c}_bi", bigrams(F.col(c)))
    return out
