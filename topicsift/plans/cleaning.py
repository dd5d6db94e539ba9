"""Per-article text cleaning jobs: one row per article, ``(article_id, value)``.

Each step can be run on its own to inspect what it removes; ``clean_text``
chains them in the fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.functions import text as T
from topicsift.functions import text_sql as Q
from topicsift.sources.tables import articles


def _summary_sql(step) -> str:
    return f"SELECT article_id, {step('summary')} AS value FROM articles"


# DuckDB statements over the ``articles`` table stating each job's result.
LOWERCASE_TEXT_SQL = _summary_sql(Q.lower)
STRIP_RETWEET_PREFIX_SQL = _summary_sql(Q.strip_retweet_prefix)
STRIP_DIGITS_SQL = _summary_sql(Q.strip_digits)
STRIP_URLS_SQL = _summary_sql(Q.strip_urls)
STRIP_BRACKETED_SQL = _summary_sql(Q.strip_bracketed)
STRIP_SYMBOLS_SQL = _summary_sql(Q.strip_symbols)
STRIP_NEWLINES_SQL = _summary_sql(Q.strip_newlines)
CLEAN_TEXT_SQL = _summary_sql(Q.clean_text)
STRIP_OPTIONAL_PATTERNS_SQL = _summary_sql(Q.clean_text_with_options)


def _summary_values(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    return articles(spark, tables_dir).select("article_id", fn(F.col("summary")).alias("value"))


def lowercase_text(spark, tables_dir):
    """Summary in lower case (full Unicode mapping)."""
    return _summary_values(spark, tables_dir, T.lowercase)


def strip_retweet_prefix(spark, tables_dir):
    """Summary without a leading ``rt``."""
    return _summary_values(spark, tables_dir, T.strip_retweet_prefix)


def strip_digits(spark, tables_dir):
    """Summary without ASCII digits."""
    return _summary_values(spark, tables_dir, T.strip_digits)


def strip_urls(spark, tables_dir):
    """Summary without http(s) URLs."""
    return _summary_values(spark, tables_dir, T.strip_urls)


def strip_bracketed(spark, tables_dir):
    """Summary without ``[...]`` spans inside one line."""
    return _summary_values(spark, tables_dir, T.strip_bracketed)


def strip_symbols(spark, tables_dir):
    """Summary without ``/``, ``:`` and ``%``."""
    return _summary_values(spark, tables_dir, T.strip_symbols)


def strip_newlines(spark, tables_dir):
    """Summary without line feeds."""
    return _summary_values(spark, tables_dir, T.strip_newlines)


def clean_text(spark, tables_dir):
    """Summary after the full cleaning chain."""
    return _summary_values(spark, tables_dir, T.clean_text)


def strip_optional_patterns(spark, tables_dir):
    """Summary after the cleaning chain with the three optional rules on."""
    return _summary_values(spark, tables_dir, T.clean_text_with_options)
