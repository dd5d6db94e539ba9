"""Jobs over the article collection: filters, counts, labels and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.functions import text_sql as Q
from topicsift.functions import tokens as K
from topicsift.functions.text import clean_text
from topicsift.operators import labels as L
from topicsift.operators import prepare as P
from topicsift.operators import split as S
from topicsift.operators.generate import inline_rows
from topicsift.session import fresh_folder
from topicsift.sources.tables import articles, read_table

ID = "article_id"
DISTINCT_COLUMNS = ("category", "title", "summary", "link", "source", "author", "lang")

# DuckDB statements over the same tables stating each job's result.
_NO_NULLS = " AND ".join(
    f"{c} IS NOT NULL" for c in (
        "article_id", "oid", "category", "title", "summary", "link", "source", "author",
        "lang", "country", "source_rank", "published_at", "fetched_at", "media", "tags",
    )
)
_USABLE_SQL = Q.usable_articles()
DROP_NULL_ROWS_SQL = f"SELECT * FROM articles WHERE {_NO_NULLS}"
DROP_NULL_CATEGORY_SQL = "SELECT * FROM articles WHERE category IS NOT NULL"
EXCLUDE_CATEGORIES_SQL = "SELECT * FROM articles WHERE category IS NOT NULL AND category NOT IN ('news', 'nation')"
CLEAN_COLUMNS_SQL = (
    f"SELECT article_id, {Q.clean_text('category')} AS category, "
    f"{Q.clean_text('title')} AS title, {Q.clean_text('summary')} AS summary FROM articles"
)
ROW_COUNT_SQL = "SELECT count(*) AS n FROM articles"
CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS n FROM articles GROUP BY category"
CLEANING_FUNNEL_SQL = f"""
SELECT 'loaded' AS stage, count(*) AS n FROM articles
UNION ALL SELECT 'no_nulls', count(*) FROM articles WHERE {_NO_NULLS}
UNION ALL SELECT 'no_excluded', count(*) FROM articles WHERE {_NO_NULLS} AND category NOT IN ('news', 'nation')
"""
PREVIEW_ROWS_SQL = "SELECT article_id, category, title, summary FROM articles ORDER BY article_id LIMIT 5"
DISTINCT_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, count(DISTINCT {c}) AS n_distinct FROM articles" for c in DISTINCT_COLUMNS
)
CATEGORY_COUNTS_REPORT_SQL = f"SELECT category, count(*) AS n FROM ({_USABLE_SQL}) GROUP BY category"
MAP_FIXED_LABELS_SQL = (
    f"SELECT article_id, category, CAST(list_position([{', '.join(Q.quote(c) for c in L.FIXED_LABELS)}], category) - 1 AS DOUBLE) AS code "
    f"FROM (SELECT article_id, {Q.clean_text('category')} AS category FROM articles)"
)
_LABELS_SQL = f"""
SELECT category, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS label
FROM ({_USABLE_SQL}) GROUP BY category
"""
INDEX_LABELS_SQL = f"""
SELECT u.article_id, u.category, l.label
FROM ({_USABLE_SQL}) u JOIN ({_LABELS_SQL}) l ON u.category = l.category
"""
LABEL_TABLE_SQL = f"SELECT label, category, n FROM ({_LABELS_SQL})"
WEIGHTED_SPLIT_SQL = (
    f"SELECT article_id, CASE WHEN {Q.hash_bucket('article_id')} < 70 THEN 'train' ELSE 'test' END AS part "
    "FROM articles"
)
EXACT_HOLDOUT_SQL = """
SELECT article_id,
       CASE WHEN row_number() OVER (ORDER BY md5('42:' || CAST(article_id AS VARCHAR)), article_id)
                 <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS part
FROM articles
"""
SPLIT_CLASS_BALANCE_SQL = f"""
SELECT CASE WHEN {Q.hash_bucket('article_id')} < 80 THEN 'train' ELSE 'test' END AS part, category, count(*) AS n
FROM ({_USABLE_SQL}) GROUP BY ALL
"""


def usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable articles: no null column, not excluded, text cleaned."""
    return P.usable_articles(articles(spark, tables_dir))


def drop_null_rows(spark, tables_dir):
    """Articles with no null in any column, all columns kept."""
    return P.drop_null_rows(read_table(spark, tables_dir, "articles"))


def drop_null_category(spark, tables_dir):
    """Articles whose category is present, all columns kept."""
    return P.drop_null_subset(read_table(spark, tables_dir, "articles"), ["category"])


def exclude_categories(spark, tables_dir):
    """Articles not filed under ``news`` or ``nation`` (SQL over a view)."""
    return P.exclude_categories(read_table(spark, tables_dir, "articles"))


def clean_columns(spark, tables_dir):
    """Every article with category, title and summary cleaned."""
    return P.clean_columns(articles(spark, tables_dir).select(ID, *P.TEXT_COLUMNS))


def row_count(spark, tables_dir):
    """Number of article rows."""
    return P.row_count(read_table(spark, tables_dir, "articles"))


def category_counts(spark, tables_dir):
    """Rows per raw category value, null included."""
    return P.category_counts(read_table(spark, tables_dir, "articles"))


def cleaning_funnel(spark, tables_dir):
    """Row counts: loaded, without nulls, without excluded categories."""
    return P.cleaning_funnel(read_table(spark, tables_dir, "articles"))


def preview_rows(spark, tables_dir):
    """The five articles with the smallest ids."""
    return P.preview_rows(read_table(spark, tables_dir, "articles").select(ID, *P.TEXT_COLUMNS), ID, 5)


def distinct_counts(spark, tables_dir):
    """Exact distinct non-null values of the main article columns."""
    return P.distinct_counts(read_table(spark, tables_dir, "articles"), DISTINCT_COLUMNS)


def collection_schema_listing(spark, tables_dir):
    """Columns and types of the stored article collection."""
    return P.schema_listing(read_table(spark, tables_dir, "articles"))


def category_counts_report(spark, tables_dir):
    """Usable articles per cleaned category."""
    return P.category_counts(usable(spark, tables_dir))


def map_fixed_labels(spark, tables_dir):
    """Every article's cleaned category with its fixed dictionary code."""
    cat = clean_text("category")
    return articles(spark, tables_dir).select(ID, cat.alias("category"), L.map_fixed_labels(cat).alias("code"))


def index_labels(spark, tables_dir):
    """Usable articles with their category's frequency-ordered label."""
    return L.index_labels(usable(spark, tables_dir).select(ID, "category")).select(ID, "category", "label")


def label_table(spark, tables_dir):
    """Learned categories in label order with their usable row counts."""
    return L.label_frame(usable(spark, tables_dir).select("category"))


def weighted_split(spark, tables_dir):
    """Every article's 70/30 hash-split part."""
    return read_table(spark, tables_dir, "articles").select(ID, S.weighted_split_column(ID, (0.7, 0.3)).alias("part"))


def exact_holdout(spark, tables_dir):
    """Every article's part in an exact 20% holdout."""
    return S.exact_holdout_column(read_table(spark, tables_dir, "articles").select(ID), ID, 0.2, 42, "part")


def split_class_balance(spark, tables_dir):
    """Usable rows per part of the 80/20 split and cleaned category."""
    rows = usable(spark, tables_dir).select(ID, "category")
    tagged = rows.withColumn("part", S.weighted_split_column(ID, (0.8, 0.2)))
    return tagged.groupBy("part", "category").agg(F.count(F.lit(1)).alias("n"))


SKETCHED_COLUMNS = ("link", "source", "author")
SKETCH_BITS = 14  # standard error of 0.8 %


def daily_sketches(spark, tables_dir):
    """``(day, column, sketch)``: what was fetched each UTC day, small enough to keep for good.

    The sketches of any days can be united to count their distinct values
    without the articles.  ``term`` stands for the words of the summaries.
    Values enter by their hash, since a sketch leaves out empty strings.
    """
    def entry(column, value):
        return F.struct(F.lit(column).alias("column"), value.alias("value"))

    tokens = K.remove_stop_words(K.tokenize(clean_text("summary")))
    terms = F.transform(F.coalesce(tokens, F.array().cast("array<string>")), lambda t: entry("term", F.xxhash64(t)))
    no_value = F.lit(None).cast("long")
    single = [entry(c, F.when(F.col(c).isNotNull(), F.xxhash64(c))) for c in SKETCHED_COLUMNS]
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    rows = articles(spark, tables_dir).select(day.alias("day"), "summary", *SKETCHED_COLUMNS)
    values = inline_rows(rows, ["day"], F.concat(F.array(*single, entry("term", no_value)), terms))
    return values.groupBy("day", "column").agg(F.hll_sketch_agg("value", F.lit(SKETCH_BITS)).alias("sketch"))


def distinct_over_days(sketches: DataFrame, days: int) -> DataFrame:
    """``(day, column, n)``: distinct values of each day and the ``days - 1`` before it, for days with articles."""
    reach = sketches.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "column", "sketch")
    united = reach.join(sketches.select("day", "column"), ["day", "column"], "left_semi").groupBy("day", "column")
    return united.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n"))


def rolling_distinct_counts(spark, tables_dir, days: int = 30):
    """Estimated distinct links, publishers, authors and summary terms of the last ``days`` days, for every day."""
    folder = fresh_folder(spark, "daily-sketches")
    daily_sketches(spark, tables_dir).write.parquet(folder)
    return distinct_over_days(spark.read.parquet(folder), days)
