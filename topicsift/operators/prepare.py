"""Row filters, cleaning of columns and simple collection statistics.

The batch jobs first drop every row with a null in any column, then remove
the categories ``news`` and ``nation`` (exact, case-sensitive, before
cleaning, so ``News`` passes and becomes ``news``), and only then clean the
category, title and summary text.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicsift.functions.text import clean_text

EXCLUDED_CATEGORIES = ("news", "nation")
TEXT_COLUMNS = ("category", "title", "summary")

# These say where a story was filed, not what it is about.
NO_TOPICS = ("", *EXCLUDED_CATEGORIES)


def _all_present(df: DataFrame, cols: list[str] | None = None) -> Column:
    cols = list(cols or df.columns)
    return reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in cols])


def is_topic(category: Column) -> Column:
    """Whether a cleaned category names a topic; false for null."""
    return F.coalesce(~F.trim(category).isin(*NO_TOPICS), F.lit(False))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no null top-level column.

    Written as ``isNotNull`` terms rather than ``na.drop`` so the filter is
    pushed into the Parquet scan.  A present struct or array counts as
    present even if its fields or elements are null.
    """
    return df.where(_all_present(df))


def drop_null_subset(df: DataFrame, cols=("category",)) -> DataFrame:
    """Keep rows whose named columns are all non-null."""
    return df.where(_all_present(df, list(cols)))


def exclude_categories(
    df: DataFrame, values=EXCLUDED_CATEGORIES, column: str = "category"
) -> DataFrame:
    """SQL ``NOT IN`` filter over a session view of ``df``.

    Null categories go too, as ``NOT IN`` is not true for them.  The view
    gets a unique name so concurrent jobs in one session do not collide.
    """
    spark = df.sparkSession
    view = f"articles_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return spark.sql(f"SELECT * FROM {view} WHERE `{column}` NOT IN ({listed})")


def clean_columns(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Replace each named column by its cleaned text."""
    return df.withColumns({c: clean_text(c) for c in cols})


def usable_articles(articles: DataFrame, columns=None) -> DataFrame:
    """Rows the batch jobs train on: no nulls, not excluded, text cleaned.

    The null check covers every top-level column of ``articles``; the
    result keeps ``article_id`` plus the cleaned category, title and
    summary (or ``columns`` if given, after cleaning).
    """
    kept = drop_null_rows(articles).where(
        ~F.col("category").isin(*EXCLUDED_CATEGORIES)
    )
    cleaned = clean_columns(kept)
    return cleaned.select(*(columns or ("article_id",) + TEXT_COLUMNS))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def category_counts(df: DataFrame, column: str = "category") -> DataFrame:
    """Rows per exact category value; null is its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def cleaning_funnel(df: DataFrame) -> DataFrame:
    """Row counts before and after the null drop and the category exclusion.

    One pass: a single aggregate of conditional counts, then an unpivot.
    """
    no_nulls = _all_present(df)
    kept = no_nulls & ~F.col("category").isin(*EXCLUDED_CATEGORIES)
    counts = df.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(no_nulls).alias("no_nulls"),
        F.count_if(kept).alias("no_excluded"),
    )
    return counts.unpivot([], ["loaded", "no_nulls", "no_excluded"], "stage", "n")


def distinct_counts(df: DataFrame, cols) -> DataFrame:
    """Exact number of distinct non-null values per column.

    The columns are unpivoted into ``(column, digest)`` pairs and
    de-duplicated in one shuffle, which moves 256-bit digests rather than
    whole texts; hot values collapse before it.  A column without any value
    counts 0.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.sha2(F.col(c).cast("string"), 256).alias("value")) for c in cols])
        ).alias("p")
    ).select("p.column", "p.value")
    # A null for each column, so that an empty table counts 0 as well.
    empty = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column"), F.lit(None).cast("string").alias("value"))
    return pairs.union(empty).distinct().groupBy("column").agg(F.count("value").alias("n_distinct"))


def preview_rows(df: DataFrame, id_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ids (a top-k, not a full sort)."""
    return df.orderBy(id_col).limit(n)


def schema_listing(df: DataFrame) -> DataFrame:
    """Top-level columns with their position and simple-string type."""
    spark = df.sparkSession
    rows = [
        (i, f.name, f.dataType.simpleString().replace(" ", "").lower())
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column string, type string")
