"""Token and feature jobs over article summaries.

Summary tokens are ``remove_stop_words(tokenize(clean_text(summary)))``
unless a job says otherwise; every article row takes part, and a null
summary gives null tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicsift.functions import tokens as K
from topicsift.functions import text_sql as Q
from topicsift.functions.text import clean_text
from topicsift.operators import embeddings as W
from topicsift.operators import features as FT
from topicsift.operators.generate import explode_rows
from topicsift.operators import prepare as P
from topicsift.session import stored
from topicsift.sources.tables import articles, read_table

ID = "article_id"

# DuckDB statements over the same tables stating each job's result.
_CLEANED_SQL = f"SELECT article_id, {Q.clean_text('summary')} AS text FROM articles"
_TOKENS_SQL = f"SELECT article_id, {Q.tokenize('text')} AS tokens FROM ({_CLEANED_SQL})"
_STOP_FREE_SQL = f"SELECT article_id, {Q.remove_stop_words('tokens')} AS tokens FROM ({_TOKENS_SQL})"

TOKENIZE_TEXT_SQL = _TOKENS_SQL
REMOVE_STOP_WORDS_SQL = _STOP_FREE_SQL
REGEX_TOKENIZE_SQL = f"SELECT article_id, {Q.regex_tokenize('text')} AS tokens FROM ({_CLEANED_SQL})"
TOKEN_COUNT_SQL = f"SELECT article_id, CAST(len(tokens) AS INTEGER) AS n_tokens FROM ({_TOKENS_SQL})"
TOKEN_BIGRAMS_SQL = f"SELECT article_id, {Q.bigrams('tokens')} AS bigrams FROM ({_STOP_FREE_SQL})"

# Each token position's candidates: the token, then its exception lemmas or,
# for tokens not listed as a form, its suffix rewrites; the shortest candidate
# found in the lexicon wins, ties in code-point order.
LEMMATIZE_TOKENS_SQL = f"""
WITH stop_free AS ({_STOP_FREE_SQL}),
positions AS (
  SELECT article_id, i, tokens[i] AS token
  FROM (SELECT article_id, tokens, unnest(range(1, len(tokens) + 1)) AS i FROM stop_free)
),
forms AS (SELECT DISTINCT form, lemma FROM lemma_exceptions),
rewrites AS (
  SELECT p.article_id, p.i, p.token, r.candidate
  FROM positions p,
  LATERAL (SELECT unnest([
    CASE WHEN suffix(p.token, 's') THEN left(p.token, length(p.token) - 1) END,
    CASE WHEN suffix(p.token, 'ses') THEN left(p.token, length(p.token) - 2) END,
    CASE WHEN suffix(p.token, 'xes') THEN left(p.token, length(p.token) - 2) END,
    CASE WHEN suffix(p.token, 'zes') THEN left(p.token, length(p.token) - 2) END,
    CASE WHEN suffix(p.token, 'ches') THEN left(p.token, length(p.token) - 2) END,
    CASE WHEN suffix(p.token, 'shes') THEN left(p.token, length(p.token) - 2) END,
    CASE WHEN suffix(p.token, 'men') THEN left(p.token, length(p.token) - 3) || 'man' END,
    CASE WHEN suffix(p.token, 'ies') THEN left(p.token, length(p.token) - 3) || 'y' END
  ]) AS candidate) r
  WHERE p.token NOT IN (SELECT form FROM forms)
),
candidates AS (
  SELECT article_id, i, token AS candidate FROM positions
  UNION ALL
  SELECT p.article_id, p.i, f.lemma FROM positions p JOIN forms f ON p.token = f.form
  UNION ALL
  SELECT article_id, i, candidate FROM rewrites WHERE candidate IS NOT NULL
),
best AS (
  SELECT c.article_id, c.i, first(c.candidate ORDER BY length(c.candidate), c.candidate) AS lemma
  FROM candidates c JOIN (SELECT DISTINCT lemma FROM lemmas) l ON c.candidate = l.lemma
  GROUP BY c.article_id, c.i
),
replaced AS (
  SELECT p.article_id, list(coalesce(b.lemma, p.token) ORDER BY p.i) AS tokens
  FROM positions p LEFT JOIN best b ON p.article_id = b.article_id AND p.i = b.i
  GROUP BY p.article_id
)
SELECT s.article_id,
       CASE WHEN s.tokens IS NULL THEN NULL
            WHEN len(s.tokens) = 0 THEN []::VARCHAR[]
            ELSE r.tokens END AS tokens
FROM stop_free s LEFT JOIN replaced r ON s.article_id = r.article_id
"""

LEMMA_BAG_OF_WORDS_SQL = f"""
WITH pairs AS (
  SELECT s.article_id, unnest(s.tokens) AS token, unnest(l.tokens) AS term
  FROM ({_STOP_FREE_SQL}) s JOIN ({LEMMATIZE_TOKENS_SQL}) l ON s.article_id = l.article_id
),
vocabulary AS (
  SELECT term, CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INTEGER) AS idx FROM pairs GROUP BY term
)
SELECT p.article_id, v.idx, p.term, CAST(count(*) AS DOUBLE) AS count,
       CAST(count(*) FILTER (WHERE p.token <> p.term) AS DOUBLE) AS changed
FROM pairs p JOIN vocabulary v ON p.term = v.term
GROUP BY p.article_id, v.idx, p.term
"""

# Terms of all rows ranked by total occurrences, ties in code-point order.
BUILD_VOCABULARY_SQL = f"""
WITH terms AS (SELECT unnest(tokens) AS term FROM ({_STOP_FREE_SQL})),
counted AS (SELECT term, count(*) AS n FROM terms GROUP BY term),
ranked AS (SELECT term, CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS idx, n FROM counted)
SELECT term, idx, n FROM ranked WHERE idx < 262144
"""

BAG_OF_WORDS_SQL = f"""
WITH stop_free AS ({_STOP_FREE_SQL}),
vocabulary AS ({BUILD_VOCABULARY_SQL}),
terms AS (SELECT article_id, unnest(tokens) AS term FROM stop_free)
SELECT t.article_id, v.idx, v.term, CAST(count(*) AS DOUBLE) AS count
FROM terms t JOIN vocabulary v ON t.term = v.term
GROUP BY t.article_id, v.idx, v.term
"""

VOCABULARY_TFIDF_SQL = f"""
WITH stop_free AS ({_STOP_FREE_SQL}),
bag AS ({BAG_OF_WORDS_SQL}),
n AS (SELECT count(*) AS n FROM articles WHERE summary IS NOT NULL),
df AS (SELECT idx, count(DISTINCT article_id) AS df FROM bag GROUP BY idx)
SELECT b.article_id, b.idx, b.count * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
FROM bag b JOIN df ON b.idx = df.idx, n
"""

TOP_TERMS_PER_CATEGORY_SQL = f"""
WITH usable AS ({Q.usable_articles()}),
tokens AS (
  SELECT category, {Q.remove_stop_words(Q.tokenize('summary'))} AS tokens FROM usable
),
counted AS (SELECT category, unnest(tokens) AS term FROM tokens),
totals AS (SELECT category, term, count(*) AS n FROM counted GROUP BY category, term),
ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
  FROM totals
)
SELECT category, rank, term, n FROM ranked WHERE rank <= 10
"""


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(article_id, tokens)`` for every article."""
    a = articles(spark, tables_dir).select(ID, "summary")
    return a.select(ID, K.remove_stop_words(K.tokenize(clean_text("summary"))).alias("tokens"))


def _n_docs(spark: SparkSession, tables_dir: str) -> int:
    """Articles with a non-null summary (the IDF document count)."""
    return articles(spark, tables_dir).where(F.col("summary").isNotNull()).count()


def tokenize_text(spark, tables_dir):
    """Lower-case whitespace tokens of each cleaned summary."""
    a = articles(spark, tables_dir)
    return a.select(ID, K.tokenize(clean_text("summary")).alias("tokens"))


def remove_stop_words(spark, tables_dir):
    """Summary tokens without English stop words."""
    return _tokens(spark, tables_dir)


def regex_tokenize(spark, tables_dir):
    """Tokens split at whitespace runs, no empty tokens."""
    a = articles(spark, tables_dir)
    return a.select(ID, K.regex_tokenize(clean_text("summary")).alias("tokens"))


def token_count(spark, tables_dir):
    """Number of tokens (empty ones included) per cleaned summary."""
    a = articles(spark, tables_dir)
    return a.select(ID, K.token_count(K.tokenize(clean_text("summary"))).alias("n_tokens"))


def token_bigrams(spark, tables_dir):
    """Adjacent pairs of stop-word-free summary tokens."""
    return _tokens(spark, tables_dir).select(ID, K.bigrams("tokens").alias("bigrams"))


def lemmatize_tokens(spark, tables_dir):
    """Summary tokens replaced by noun lemmas from the lexicon tables."""
    lemmas = read_table(spark, tables_dir, "lemmas")
    exceptions = read_table(spark, tables_dir, "lemma_exceptions")
    return FT.lemmatize(_tokens(spark, tables_dir), ID, "tokens", lemmas, exceptions)


def lemma_bag_of_words(spark, tables_dir):
    """Vocabulary and per-article counts of summary lemmas, with how many lemmatizing moved there."""
    lemmas = read_table(spark, tables_dir, "lemmas")
    exceptions = read_table(spark, tables_dir, "lemma_exceptions")
    return FT.lemma_counts(_tokens(spark, tables_dir), ID, "tokens", lemmas, exceptions)


def hashed_term_counts(spark, tables_dir):
    """``(article_id, bucket, count)`` of summary tokens in 100 buckets."""
    return FT.hashed_counts(_tokens(spark, tables_dir), ID, "tokens")


def hashed_bigram_counts(spark, tables_dir):
    """``(article_id, bucket, count)`` of summary bigrams in 100 buckets."""
    bi = _tokens(spark, tables_dir).select(ID, K.bigrams("tokens").alias("bigrams"))
    return FT.hashed_counts(bi, ID, "bigrams")


def _bucket_idf(spark: SparkSession, tables_dir: str, counts: DataFrame) -> DataFrame:
    buckets = spark.range(FT.HASH_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    return FT.idf_table(counts, "bucket", _n_docs(spark, tables_dir), buckets)


def idf_weights(spark, tables_dir):
    """``(bucket, df, idf)`` for all 100 buckets of the summary tokens."""
    counts = hashed_term_counts(spark, tables_dir)
    return _bucket_idf(spark, tables_dir, counts).select("bucket", F.col("df").cast("long"), "idf")


def hashed_tfidf(spark, tables_dir):
    """IDF-weighted hashed summary counts; the IDF table (100 rows) is broadcast."""
    counts = hashed_term_counts(spark, tables_dir)
    idf = _bucket_idf(spark, tables_dir, counts)
    return counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        ID, "bucket", (F.col("count") * F.col("idf")).alias("weight")
    )


def build_vocabulary(spark, tables_dir):
    """The 262,144 most frequent summary terms, numbered by frequency."""
    return FT.build_vocabulary(_tokens(spark, tables_dir), "tokens")


def bag_of_words(spark, tables_dir):
    """``(article_id, idx, term, count)`` over the collection vocabulary."""
    toks = stored(_tokens(spark, tables_dir), "summary-tokens")
    return FT.bag_of_words(toks, ID, "tokens", FT.build_vocabulary(toks, "tokens"))


def vocabulary_tfidf(spark, tables_dir):
    """IDF-weighted vocabulary term counts per article.

    The text is cleaned once, and document frequencies come with the vocabulary.
    """
    toks = stored(_tokens(spark, tables_dir), "summary-tokens")
    vocabulary = FT.build_vocabulary(toks, "tokens", doc_col=ID)
    n_docs = toks.where(F.col("tokens").isNotNull()).count()
    idf = vocabulary.select("idx", F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))
    # The vocabulary is capped, so it can be broadcast.
    return FT.bag_of_words(toks, ID, "tokens", vocabulary).join(F.broadcast(idf), "idx").select(
        ID, "idx", (F.col("count") * F.col("idf")).alias("weight")
    )


def top_terms_per_category(spark, tables_dir):
    """Ten most frequent summary terms per usable category.

    The ``row_number() <= 10`` filter lets Spark cut each category to ten
    rows per task before the window's shuffle, so a large category never
    lands whole in one task.
    """
    rows = FT.summary_tokens(P.usable_articles(articles(spark, tables_dir)), cleaned=True)
    pairs = (
        explode_rows(rows, ["category"], "tokens", "term")
        .groupBy("category", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("n"), F.asc("term"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 10)
        .select("category", F.col("rank").cast("int"), "term", "n")
    )


def approx_distinct_tokens(spark, tables_dir):
    """HyperLogLog++ estimate of the number of distinct summary terms (2% rsd)."""
    toks = explode_rows(_tokens(spark, tables_dir), [], "tokens", "term")
    return toks.agg(F.approx_count_distinct("term", 0.02).cast("long").alias("n_terms"))


def approx_token_count_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile of tokens per summary."""
    qs = [0.5, 0.9, 0.99]
    a = articles(spark, tables_dir).where(F.col("summary").isNotNull())
    n = K.token_count(K.tokenize(clean_text("summary")))
    agg = a.agg(F.percentile_approx(n, qs, 10_000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return agg.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("long"))


def assemble_title_summary(spark, tables_dir):
    """Title (slots 0-99) and summary (slots 100-199) hashed TF-IDF weights.

    IDF is fitted over usable rows for each text separately; one row per
    article and slot with a nonzero count.
    """
    rows = P.usable_articles(articles(spark, tables_dir))
    n_docs = rows.count()
    parts = []
    for offset, c in ((0, "title"), (FT.HASH_BUCKETS, "summary")):
        toks = rows.select(ID, K.remove_stop_words(K.tokenize(F.col(c))).alias("tokens"))
        counts = FT.hashed_counts(toks, ID, "tokens")
        idf = FT.idf_table(counts, "bucket", n_docs)
        weighted = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
            ID, (F.col("bucket") + offset).alias("slot"), (F.col("count") * F.col("idf")).alias("value")
        )
        parts.append(weighted)
    return parts[0].unionByName(parts[1])


def word_embeddings(spark, tables_dir, vector_size: int = 50):
    """Average learned word vector per usable article."""
    rows = FT.summary_tokens(P.usable_articles(articles(spark, tables_dir)).select(ID, "summary"), cleaned=True)
    vectors = W.word_vectors(rows, "tokens", vector_size)
    return W.average_vectors(rows, ID, "tokens", vectors, vector_size)
