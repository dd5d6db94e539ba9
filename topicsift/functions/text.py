"""Text cleaning as column expressions.

``clean_text`` applies, in this order: lower case, removal of a leading
``rt``, of ASCII digits, of http(s) URLs, of ``[...]`` spans within one
line, of the characters ``/``, ``:`` and ``%``, and of line feeds.  The
order matters (digits go before URLs, URLs before brackets, brackets
before line feeds), nothing is trimmed or collapsed, and the cleaning is
not idempotent, so it is applied exactly once.  Null maps to null.

Regex patterns are Java regexes: ``\\s`` is space, tab, LF, VT, FF and CR;
``.`` excludes the line terminators LF, CR, U+0085, U+2028 and U+2029.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the cleaning deletes outright: the three symbols and the line feed.
SYMBOLS = "/:%"
DIGITS = "0123456789"

# Patterns of the cleaning steps.
RETWEET_PREFIX = r"^rt"
URL = r"https?://\S+"
BRACKETED = r"\[.*?\]"
# Optional rules, off by default.
AD_MARKER = r"\+\[.*?\]"
DIGIT_WORD = r"\w*\d\w*"
DASH_COMMA = "-,"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Locale-independent full Unicode lower case."""
    return F.lower(_col(c))


def strip_retweet_prefix(c: Column | str) -> Column:
    """Drop a leading lower-case ``rt``; no word boundary, only at the very start."""
    return F.regexp_replace(_col(c), RETWEET_PREFIX, "")


def strip_digits(c: Column | str) -> Column:
    """Delete the ASCII digits 0-9, inside words too."""
    return F.translate(_col(c), DIGITS, "")


def strip_urls(c: Column | str) -> Column:
    """Delete ``http://`` or ``https://`` with the non-whitespace run after it."""
    return F.regexp_replace(_col(c), URL, "")


def strip_bracketed(c: Column | str) -> Column:
    """Delete each shortest ``[...]`` span that does not cross a line terminator."""
    return F.regexp_replace(_col(c), BRACKETED, "")


def strip_symbols(c: Column | str, chars: str = SYMBOLS) -> Column:
    """Delete each of ``chars``; other punctuation stays."""
    return F.translate(_col(c), chars, "")


def strip_newlines(c: Column | str) -> Column:
    """Delete line feeds, joining the words on either side."""
    return F.translate(_col(c), "\n", "")


def clean_text(c: Column | str) -> Column:
    """The full cleaning chain as one nested expression.

    The symbol and line-feed deletions share one ``translate``.
    """
    x = lowercase(c)
    x = strip_retweet_prefix(x)
    x = strip_digits(x)
    x = strip_urls(x)
    x = strip_bracketed(x)
    return F.translate(x, SYMBOLS + "\n", "")


def clean_text_with_options(
    c: Column | str,
    ad_marker: bool = True,
    digit_words: bool = True,
    dash_comma: bool = True,
) -> Column:
    """``clean_text`` with the optional rules switched on.

    ``ad_marker`` removes ``+[...]`` right after lower-casing, ``digit_words``
    removes runs of ASCII word characters holding a digit right after the
    retweet prefix, and ``dash_comma`` removes the literal ``-,`` last.
    """
    x = lowercase(c)
    if ad_marker:
        x = F.regexp_replace(x, AD_MARKER, "")
    x = strip_retweet_prefix(x)
    if digit_words:
        x = F.regexp_replace(x, DIGIT_WORD, "")
    x = strip_digits(x)
    x = strip_urls(x)
    x = strip_bracketed(x)
    x = F.translate(x, SYMBOLS + "\n", "")
    if dash_comma:
        x = F.replace(x, F.lit(DASH_COMMA), F.lit(""))
    return x


def clean_text_sql(column: str) -> str:
    """``clean_text`` as a Spark SQL expression over ``column``.

    Used where a SQL statement must carry the cleaning, such as the first
    stage of a saved pipeline, which then loads without custom classes.
    """
    return (
        "translate(regexp_replace(regexp_replace(translate(regexp_replace("
        f"lower({column}), '^rt', ''), '0123456789', ''), "
        "'https?://\\\\S+', ''), '\\\\[.*?\\\\]', ''), '/:%\\n', '')"
    )
