"""Allow and block rules for web addresses that follow redirects.

A rule names a host and the start of a path.  Sites escape such rules by
serving the same page under other addresses, so a page without a rule of its
own takes the decision of its aliases: the addresses that redirects and
canonical links connect it with, over any number of steps.  Among aliases an
explicit allow outweighs every block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.llm.components import connected_components
from topicsift.sources.tables import read_table

# (host and path, verdict): the rules of the registered job.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    name = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps carried out; an empty one is ``/``."""
    steps = F.split(path, "/")
    done = F.aggregate(
        F.slice(steps, F.lit(2), F.size(steps)),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    folder = F.element_at(steps, -1).isin(".", "..") & (F.size(done) > 0)
    followed = F.concat(F.lit("/"), F.array_join(done, "/"), F.when(folder, "/").otherwise(""))
    return F.when(path == "", "/").when(path.contains("/."), followed).otherwise(path)


def alias_key(url: Column) -> Column:
    """``url`` without what never changes the page: scheme, fragment, dot steps; null if it has no host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), without_dots(path(url)), query))


def unescaped(link: Column) -> Column:
    """``link`` with its character references replaced: any number and ``&amp;``."""

    def replaced(done, found):
        is_hex = F.lower(F.substring(found, 3, 1)) == "x"
        digits = F.regexp_extract(found, "[0-9a-fA-F]+", 0)
        point = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("int")
        is_character = point.between(1, 0xD7FF) | point.between(0xE000, 0x10FFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(F.when(is_character, point).otherwise(0xFFFD)), 8, "0")), "UTF-32")
        return F.replace(done, found, character)

    numbers = F.regexp_extract_all(link, F.lit(r"&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"), F.lit(0))
    return F.replace(F.aggregate(F.array_distinct(numbers), link, replaced), F.lit("&amp;"), F.lit("&"))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target`` urls of all canonical links and page redirects in ``pages``.

    Relative links are completed from the page's url.
    """
    url, html = F.col(url_col), F.col(html_col)
    found = [F.regexp_extract_all(html, F.lit(pattern), F.lit(1)) for pattern in (_CANONICAL, _REFRESH)]
    links = pages.where(html.isNotNull() & url.isNotNull()).select(
        url.alias("source"), F.explode(F.array_distinct(F.concat(*found))).alias("link")
    )
    to, source = F.col("link"), F.col("source")
    page = F.regexp_extract(source, r"(?s)^(.*?://[^?#]*)", 1)
    site = F.regexp_extract(source, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.when(page == site, F.concat(site, F.lit("/"))).otherwise(F.regexp_extract(page, "(?s)^(.*/)", 1))
    full = (
        F.when(to.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), to)
        .when(to.startswith("//"), F.concat(F.regexp_extract(source, r"(?s)^(.*?:)//", 1), to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.startswith("?"), F.concat(page, to))
        .otherwise(F.concat(folder, to))
    )
    links = links.select("source", unescaped(to).alias("link")).where((to != "") & ~to.startswith("#"))
    return links.select("source", full.alias("target"))


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` for the addresses that a rule fits.

    ``addresses`` has distinct ``host, path``; ``rules`` has ``rule`` and
    ``verdict``.  A rule fits its host and all subdomains if the path starts
    with the rule's.  The longest rule wins, of equally long ones an allow.
    """
    parts = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    listed = rules.select(
        F.lower(F.regexp_extract("rule", "^[^/]*", 0)).alias("rule_host"),
        F.regexp_extract("rule", "(?s)/.*", 0).alias("rule_path"),
        "rule",
        "verdict",
    )
    fits = (
        addresses.select("host", "path", F.explode(ends).alias("rule_host"))
        .join(listed, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
    )
    best = F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "allow").alias("allowed"), "rule", "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_addresses(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    ``links`` has ``source, target`` urls.  Without a rule of its own a page
    is allowed if one of its aliases is by a rule, else blocked if one is
    blocked, else allowed.  Pages with a null url or none with a host have no
    rule and no aliases.  Addresses that only occur in links count as aliases
    too.  Repeated rows are all judged, addresses count at any length, and an
    empty table gives no rows.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    rows = rows.select("id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), alias_key(F.col("url")).alias("node"))
    own = matching_rules(rows.select("host", "path").distinct(), rules).where("host <> ''").withColumn("spread", F.lit(0))
    # Rows without a host match nothing in the joins below; numbers spread them over the tasks.
    number = F.pmod(F.xxhash64("id"), F.lit(10_000)).cast("int") + 1
    rows = rows.withColumn("spread", F.when(F.col("host") == "", number).otherwise(0))
    rows = rows.withColumn("node", F.coalesce("node", F.concat(F.lit("?"), F.col("spread").cast("string"))))

    edges = links.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("target")).alias("b"))
    members = connected_components(edges)
    as_url = F.concat(F.lit("://"), F.col("node"))
    members = members.select("node", "component", host(as_url).alias("host"), path(as_url).alias("path"))
    ruled = members.join(matching_rules(members.select("host", "path").distinct(), rules), ["host", "path"])
    decided = ruled.groupBy("component").agg(F.min("verdict").alias("alias_verdict"))  # allow sorts before block
    inherited = members.select("node", "component").join(decided, "component").select("node", "alias_verdict")

    return (
        rows.join(own, ["host", "path", "spread"], "left")
        .join(inherited, "node", "left")
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "rule",
            F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        )
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page by ``RULES`` and the links between the pages."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_addresses(pages, spark.createDataFrame(RULES, "rule string, verdict string"), page_links(pages))
