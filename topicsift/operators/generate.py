"""One output row per array element, without re-running the array's inputs.

For an inner ``explode`` or ``inline`` Spark's optimizer infers the filter
``size(array) > 0 AND array IS NOT NULL`` and pushes it below the
projection that builds the array.  When the array is a token list built
from text by regular expressions, that filter runs the whole cleaning and
tokenizing chain again for every row just to test the size.  The outer
generators infer no filter; a null-position filter after them gives
exactly the rows of the inner form (null and empty arrays give no row,
null elements stay).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keep) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in keep]


def explode_rows(df: DataFrame, keep, array_col: str | Column, alias: str) -> DataFrame:
    """``keep`` columns and one ``alias`` row per element of ``array_col``."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return (
        df.select(*_cols(keep), F.posexplode_outer(arr).alias("_pos", alias))
        .where(F.col("_pos").isNotNull())
        .drop("_pos")
    )


def inline_rows(df: DataFrame, keep, array_col: str | Column) -> DataFrame:
    """``keep`` columns and the fields of each struct element of ``array_col``."""
    exploded = explode_rows(df, keep, array_col, "_elem")
    return exploded.select(*[c for c in exploded.columns if c != "_elem"], "_elem.*")
