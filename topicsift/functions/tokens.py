"""Tokens, stop words and bigrams as column expressions.

``tokenize`` reproduces MLlib's ``Tokenizer``: lower case, then a split at
every single whitespace character (Java ``\\s``: space, tab, LF, VT, FF,
CR).  Adjacent separators give empty tokens, a leading separator gives a
leading ``''``, trailing empty tokens are dropped, ``''`` gives ``['']``
and non-empty blank text gives ``[]``.  SQL ``split`` alone keeps trailing
empty tokens, hence the extra steps.

All functions map null to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicsift.functions.stopwords import ENGLISH_STOP_WORDS

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty() -> Column:
    return F.array().cast("array<string>")


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at each whitespace character (``Tokenizer``)."""
    text = F.lower(_col(c))
    body = F.regexp_replace(text, r"\s+\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(body == "", _empty())
        .otherwise(F.split(body, r"\s", -1))
    )


def regex_tokenize(c: Column | str) -> Column:
    """Lower-case and split at runs of whitespace, keeping no empty token."""
    return F.filter(F.split(F.lower(_col(c)), r"\s+", -1), lambda t: t != "")


def remove_stop_words(
    c: Column | str, words: tuple[str, ...] = ENGLISH_STOP_WORDS
) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats stay.

    The word list becomes a hash-set lookup (``InSet``) in the optimized plan.
    """
    lowered = tuple(sorted({w.lower() for w in words}))
    return F.filter(_col(c), lambda t: ~F.lower(t).isin(*lowered))


def bigrams(c: Column | str, sep: str = " ") -> Column:
    """Adjacent pairs ``t[i] + ' ' + t[i+1]``; fewer than two tokens give ``[]``."""
    arr = _col(c)
    n = F.size(arr)
    pairs = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.concat(F.element_at(arr, i), F.lit(sep), F.element_at(arr, i + 1)),
    )
    return (
        F.when(arr.isNull(), F.lit(None).cast("array<string>"))
        .when(n < 2, _empty())
        .otherwise(pairs)
    )


def token_count(c: Column | str) -> Column:
    """Number of tokens, empty tokens included; null for a null array."""
    arr = _col(c)
    return F.when(arr.isNull(), F.lit(None).cast("int")).otherwise(F.size(arr))
