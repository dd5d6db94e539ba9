"""The cleaning and token rules as DuckDB SQL text.

These builders state the same rules as ``text`` and ``tokens`` in a
second dialect, so a job's output can be compared with an independent
SQL statement over the same Parquet tables.  Each takes a SQL expression
and returns a SQL expression.

DuckDB's regexes are RE2: ``\\s`` there lacks the vertical tab and ``.``
excludes only LF, so the Java classes are spelled out.  DuckDB's
``lower`` uses the simple case mapping, so the two full-mapping cases of
Java's lower-casing are applied first: dotted capital I becomes ``i``
plus a combining dot above, and a capital sigma that ends a word becomes
the final form.
"""

from __future__ import annotations

from topicsift.functions.stopwords import ENGLISH_STOP_WORDS

# Java's \s: space, tab, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\v\f\r]"
# Anything but a Java line terminator or a closing bracket.
SAME_LINE_NOT_CLOSE = r"[^\]\n\r\x{85}\x{2028}\x{2029}]"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def lower(x: str) -> str:
    return (
        "lower(regexp_replace(replace("
        f"{x}, 'İ', 'i' || chr(775)), "
        r"'(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'))"
    )


def strip_retweet_prefix(x: str) -> str:
    return f"regexp_replace({x}, '^rt', '')"


def strip_digits(x: str) -> str:
    return f"regexp_replace({x}, '[0-9]', '', 'g')"


def strip_urls(x: str) -> str:
    return f"regexp_replace({x}, 'https?://[^ \\t\\n\\v\\f\\r]+', '', 'g')"


def strip_bracketed(x: str) -> str:
    return f"regexp_replace({x}, '\\[{SAME_LINE_NOT_CLOSE}*\\]', '', 'g')"


def strip_symbols(x: str) -> str:
    return f"translate({x}, '/:%', '')"


def strip_newlines(x: str) -> str:
    return f"replace({x}, chr(10), '')"


def clean_text(x: str) -> str:
    """Lower case, retweet prefix, digits, URLs, brackets, symbols, line feeds."""
    for step in (lower, strip_retweet_prefix, strip_digits, strip_urls,
                 strip_bracketed, strip_symbols, strip_newlines):
        x = step(x)
    return x


def clean_text_with_options(x: str) -> str:
    """``clean_text`` plus the ``+[...]`` marker, digit-bearing words and ``-,``."""
    x = lower(x)
    x = f"regexp_replace({x}, '\\+\\[{SAME_LINE_NOT_CLOSE}*\\]', '', 'g')"
    x = strip_retweet_prefix(x)
    x = f"regexp_replace({x}, '[A-Za-z0-9_]*[0-9][A-Za-z0-9_]*', '', 'g')"
    for step in (strip_digits, strip_urls, strip_bracketed, strip_symbols, strip_newlines):
        x = step(x)
    return f"replace({x}, '-,', '')"


def tokenize(x: str) -> str:
    """Split at each whitespace character; trailing empty tokens dropped."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN {x} = '' THEN [''] "
        f"WHEN regexp_full_match({x}, '{WHITESPACE}+') THEN []::VARCHAR[] "
        f"ELSE string_split_regex(regexp_replace({x}, '{WHITESPACE}+$', ''), '{WHITESPACE}') END"
    )


def regex_tokenize(x: str) -> str:
    """Split at runs of whitespace, keeping no empty token."""
    return f"list_filter(string_split_regex({x}, '{WHITESPACE}+'), lambda t: t <> '')"


def remove_stop_words(tokens: str) -> str:
    words = ", ".join(quote(w) for w in ENGLISH_STOP_WORDS)
    return f"list_filter({tokens}, lambda t: lower(t) NOT IN ({words}))"


def bigrams(tokens: str) -> str:
    return (
        f"CASE WHEN {tokens} IS NULL THEN NULL "
        f"WHEN len({tokens}) < 2 THEN []::VARCHAR[] "
        f"ELSE list_transform(range(1, len({tokens})), "
        f"lambda i: {tokens}[i] || ' ' || {tokens}[i + 1]) END"
    )


def usable_articles() -> str:
    """Articles with no null column, not filed as news or nation, text cleaned."""
    present = " AND ".join(
        f"{c} IS NOT NULL" for c in (
            "article_id", "oid", "category", "title", "summary", "link", "source",
            "author", "lang", "country", "source_rank", "published_at",
            "fetched_at", "media", "tags",
        )
    )
    return (
        f"SELECT article_id, {clean_text('category')} AS category, "
        f"{clean_text('title')} AS title, {clean_text('summary')} AS summary "
        f"FROM articles WHERE {present} AND category NOT IN ('news', 'nation')"
    )


def hash_bucket(id_sql: str, seed: int = 42) -> str:
    """First 8 hex digits of md5('<seed>:<id>') as an unsigned integer, mod 100."""
    return f"(('0x' || left(md5('{seed}:' || CAST({id_sql} AS VARCHAR)), 8))::UBIGINT % 100)"
